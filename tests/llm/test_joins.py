"""Tests for semi and anti joins on key sets too large to broadcast. The password is synthetic."""

import pytest
from pyspark.sql import functions as F

from postlytics.llm import joins
from postlytics.llm.near_dedup import drop_near_duplicates
from postlytics.llm.secret_scan import BlobLedger, scan_history
from tests.llm.corpus import documents, edited, sort_rows, make_document_rows, prose
from tests.support import collect_sorted_rows


@pytest.fixture
def no_key_broadcast(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)


@pytest.mark.parametrize(
    ("n_keys", "max_words"),
    [(300, 1000), (300, 10), (300, 1), (0, 1000)],
    ids=["roomy filter", "crowded filter", "no filter", "no keys"],
)
def test_key_filters_match_semi_and_anti_joins(
    spark, monkeypatch, no_key_broadcast, n_keys, max_words
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", max_words)
    df = spark.range(2000).withColumn("key", F.nullif(F.col("id") % 900, F.lit(0)))
    keys = spark.range(n_keys).select(
        F.nullif(F.col("id") % 250 * 5, F.lit(0)).alias("key")
    )
    for join_fn, how in [
        (joins.rows_among, "left_semi"),
        (joins.rows_not_among, "left_anti"),
    ]:
        assert collect_sorted_rows(join_fn(df, keys, "key")) == collect_sorted_rows(
            df.join(keys, "key", how)
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates, non_matches = joins.split_by_bloom_filter(
        spark.range(110_000), spark.range(10_000), "id"
    )
    ids = {row.id for row in candidates.collect()}
    assert ids >= set(range(10_000))
    assert len(ids) < 10_000 + 1500
    assert non_matches.count() == 110_000 - len(ids)


def test_drops_near_duplicates_with_bloom_filter(spark, no_key_broadcast):
    originals = [prose(seed, 200) for seed in range(20)]
    rows = make_document_rows(
        [*originals, None, edited(originals[0], 0, 2), originals[1]]
    )
    deduplicated = drop_near_duplicates(documents(spark, [*rows, rows[2]])).collect()
    assert sort_rows(deduplicated) == sort_rows(rows[:21])


def test_incremental_secret_scan_with_bloom_filter(spark, tmp_path, no_key_broadcast):
    rows = make_document_rows([*map(prose, range(20)), "password = made-up-word"])
    ledger = BlobLedger(spark, str(tmp_path))
    scan_history(documents(spark, rows[:-1]), ledger, ["doc_id"])
    findings = scan_history(documents(spark, rows), ledger, ["doc_id"])
    assert collect_sorted_rows(findings.select("doc_id", F.inline("spans"))) == [
        (20, "assign", 0, 23)
    ]
