"""Tests for Golomb coding, the fingerprint exchange, and exact deduplication versus brute force."""

import uuid
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from postlytics.llm import fingerprints, plans, plans_sql
from postlytics.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from postlytics.llm.fingerprints import flag_duplicate_candidates
from postlytics.llm.golomb import decode_sorted, encode_sorted
from postlytics.session import session_settings
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_document_rows,
    prose,
    sha256,
    read_stored_texts,
    split_words,
)
from tests.support import assert_same_table, open_tables


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    groups, result = defaultdict(list), []
    for doc_id, text, *_ in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for key, members in groups.items():
        ids = [doc_id for *_, doc_id in sorted(members)]
        result += [
            (member_id, ids[0], len(ids), i == 0, sha256(key))
            for i, member_id in enumerate(ids)
        ]
    return sort_rows(result)


@settings(deadline=None, database=None)
@given(strategies.lists(strategies.integers(0, 2**62) | strategies.integers(0, 9)))
def test_golomb_coding_round_trips(numbers):
    values = np.array(sorted(numbers), np.int64)
    assert decode_sorted(encode_sorted(values)).tolist() == sorted(numbers)


def test_encoded_fingerprints_average_under_twelve_bits():
    values = np.sort(np.random.default_rng(0).integers(10**7, size=10**4))
    assert 8 * len(encode_sorted(values)) < 12 * len(values)


def test_duplicate_groups_match_brute_force_and_sql(spark, data_dir):
    groups = plans.exact_duplicates(spark, data_dir)
    assert sort_rows(groups.collect()) == reference_duplicate_groups(
        read_stored_texts(data_dir)
    )
    sql_result = open_tables(data_dir).sql(plans_sql.EXACT_DUPLICATES).to_arrow_table()
    assert_same_table(groups.toArrow(), sql_result)


@pytest.mark.parametrize(
    "false_alarm_rate", [0.001, 500], ids=["usual", "all colliding"]
)
def test_dedup_handles_skew_ties_and_fingerprint_collisions(spark, false_alarm_rate):
    similar_texts = ["a b", "ab ", "a\n\tb", "A b", "a b", "a\x1cb", "b a"]
    rows = make_document_rows(
        [*similar_texts, *["hot text"] * 400, *(prose(n % 50, 3) for n in range(90))]
    )
    rows += [rows[2], (None, "a  b", None, None, None)]
    docs = documents(spark, rows, 5)
    expected = reference_duplicate_groups(rows)
    assert (
        sort_rows(find_exact_duplicate_groups(docs, false_alarm_rate).collect())
        == expected
    )
    retained_ids = {doc_id for doc_id, _, _, is_retained, _ in expected if is_retained}
    deduplicated = drop_exact_duplicates(docs, false_alarm_rate).collect()
    assert sort_rows(deduplicated) == sort_rows(
        {row for row in rows if row[0] in retained_ids}
    )


def test_flags_all_duplicates_with_few_false_positives(spark):
    df = spark.range(40_000, numPartitions=5)
    candidates = (
        flag_duplicate_candidates(df, F.col("id") % 39_900)
        .filter("is_suspect")
        .collect()
    )
    assert {row.id for row in candidates} >= {*range(100), *range(39_900, 40_000)}
    assert len(candidates) < 200 + 80


def test_flags_all_duplicates_when_partitioning_changes_between_passes(spark, tmp_path):
    spark.range(1000, numPartitions=4).write.parquet(f"{tmp_path}/rows")
    flagged = flag_duplicate_candidates(
        spark.read.parquet(f"{tmp_path}/rows"), F.col("id") % 990
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        candidate_ids = {row.id for row in flagged.filter("is_suspect").collect()}
    assert candidate_ids >= {*range(10), *range(990, 1000)}


@pytest.fixture
def mailbox_that_only_spark_opens(spark, tmp_path, monkeypatch):
    mount = f"mount{uuid.uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount}.link./shared"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    monkeypatch.setattr(
        fingerprints, "scratch_path", lambda *_: f"viewfs://{mount}/shared/mail"
    )


@pytest.mark.usefixtures("mailbox_that_only_spark_opens")
def test_prunes_candidates_when_tasks_cannot_access_scratch_dir(spark):
    flagged = flag_duplicate_candidates(
        spark.range(40_000, numPartitions=5), F.col("id") % 39_900
    )
    candidate_ids = {row.id for row in flagged.filter("is_suspect").collect()}
    assert (flagged.columns, flagged.count()) == (["id", "is_suspect"], 40_000)
    assert candidate_ids >= {*range(100), *range(39_900, 40_000)}
    assert len(candidate_ids) < 0.02 * 40_000


@pytest.mark.usefixtures("mailbox_that_only_spark_opens")
def test_duplicate_groups_unchanged_when_tasks_cannot_access_scratch_dir(
    spark, data_dir
):
    groups = plans.exact_duplicates(spark, data_dir)
    assert sort_rows(groups.collect()) == reference_duplicate_groups(
        read_stored_texts(data_dir)
    )
