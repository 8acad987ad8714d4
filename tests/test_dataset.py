"""Tests for vocabulary building, encoding, sampling, splitting and batching."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postlytics.errors import InputError
from postlytics.labeling.protocol import prompt_texts
from postlytics.operators import dataset, profiling
from postlytics.operators.vocabulary import (
    Vocabulary,
    build_vocab,
    embed_tokens,
    encode_tokens,
)
from postlytics.plans import dataset_sql, labeling, shared_sql, text
from postlytics.plans import dataset as plans
from postlytics.sources.tables import read_table
from tests.support import open_tables, collect_sorted_rows

LABELED_SCHEMA = "id_str string, cleaned_text string, sentiment_label string"


def usable_texts(data_dir) -> dict:
    sql = f"WITH {shared_sql.USABLE_POSTS} SELECT id_str, cleaned_text FROM usable"
    return dict(open_tables(data_dir).sql(sql).fetchall())


def group_into_batches(rows, max_batch_size) -> list[list]:
    batches = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.pos):
        batches[row.batch_id].append(row)
    for batch in batches.values():
        assert [row.pos for row in batch] == list(range(len(batch)))
        assert len(batch) <= max_batch_size
    return list(batches.values())


def test_vocabulary_ranks_by_count_then_token_and_encodes(spark):
    texts_df = spark.createDataFrame(
        [("b a b c",), ("a b d d e",)], "cleaned_text string"
    )
    vocab_df = build_vocab(texts_df)
    assert collect_sorted_rows(vocab_df, "token_id", "token") == list(
        enumerate(["<PAD>", "<UNK>", "b", "a", "d"])
    )
    assert build_vocab(texts_df, size=1).count() == 3
    encoded_df = encode_tokens(texts_df, Vocabulary.of(vocab_df)).withColumn(
        "batch_id", F.lit(0)
    )
    padded_df = dataset.pad_sequences(encoded_df, by=["batch_id"])
    assert collect_sorted_rows(padded_df, "length", "padded_ids") == [
        (4, [2, 3, 2, 1, 0]),
        (5, [3, 2, 4, 4, 1]),
    ]


def test_vocabulary_requires_both_special_tokens(spark):
    with pytest.raises(InputError, match="lacks <UNK>"):
        Vocabulary.of(
            spark.createDataFrame([("<PAD>", 0)], "token string, token_id long")
        )


@pytest.mark.parametrize(
    ("n", "sizes"), [(0, (0, 0, 0)), (1, (0, 0, 1)), (11, (8, 1, 2))]
)
def test_split_sizes_round_down(spark, n, sizes):
    split_df = dataset.split_dataset(
        spark.createDataFrame([(None, "t", "Neutral")] * n, LABELED_SCHEMA)
    )
    counts = Counter(row.split for row in split_df.collect())
    assert (counts["train"], counts["validation"], counts["test"]) == sizes


def test_split_is_exact_balanced_and_independent_of_partitioning(spark, large_dir):
    duplicates_df = spark.createDataFrame(
        [("0", "one viral text", "Positive")] * 7000, LABELED_SCHEMA
    )
    labeled_df = plans.trainable_posts(spark, large_dir).union(duplicates_df)
    split_rows = collect_sorted_rows(dataset.split_dataset(labeled_df))
    assert Counter(row[:3] for row in split_rows) == Counter(
        collect_sorted_rows(labeled_df)
    )
    split_sizes = Counter(row[3] for row in split_rows)
    class_counts = Counter(row[2] for row in split_rows)
    assert split_sizes["train"] == len(split_rows) * 8 // 10
    assert split_sizes["validation"] == (len(split_rows) - split_sizes["train"]) // 2
    for (label, split), n in Counter(row[2:] for row in split_rows).items():
        assert n / split_sizes[split] == pytest.approx(
            class_counts[label] / len(split_rows), abs=0.04
        )
    assert (
        collect_sorted_rows(dataset.split_dataset(labeled_df.repartition(13)))
        == split_rows
    )
    assert collect_sorted_rows(dataset.split_dataset(labeled_df, seed=7)) != split_rows


def test_scoring_batches_contain_each_post_exactly_once(spark, small_dir):
    rows = plans.padded_scoring_batches(spark, small_dir).collect()
    for batch in group_into_batches(rows, 128):
        assert {len(row.padded_ids) for row in batch} == {
            max(row.length for row in batch)
        }
    expected = open_tables(small_dir).sql(dataset_sql.ENCODE_POSTS).fetchall()
    assert sorted(
        (r.id_str, r.padded_ids[: r.length], r.length) for r in rows
    ) == sorted(expected)


def test_labeling_batches_are_nearly_all_full(spark, large_dir):
    rows = labeling.batch_posts_for_labeling(spark, large_dir).collect()
    batches = group_into_batches(rows, 20)
    assert sorted(row[:2] for row in rows) == sorted(usable_texts(large_dir).items())
    assert all(row.batch_size == len(batch) for batch in batches for row in batch)
    assert len(rows) / len(batches) > 19.5


def test_planned_requests_pair_ids_with_their_texts(spark, tiny_dir):
    requests = labeling.planned_requests(spark, tiny_dir).collect()
    id_text_pairs = [
        pair
        for r in requests
        for pair in zip(r.ids, prompt_texts(r.prompt), strict=True)
    ]
    assert sorted(id_text_pairs) == sorted(usable_texts(tiny_dir).items())


def test_chunks_contain_each_row_exactly_once(spark):
    chunks = [
        collect_sorted_rows(chunk_df)
        for chunk_df in dataset.portions(spark.range(1000), 300)
    ]
    assert len(chunks) == 4
    assert sorted(row for chunk in chunks for row in chunk) == [
        (n,) for n in range(1000)
    ]
    assert list(dataset.portions(spark.range(0), 300, at_least=2)) == []


def test_profiling_keeps_half_missing_columns_and_counts_nan_as_missing(spark):
    rows = [
        ("", float("nan"), []),
        (None, None, []),
        ("x", float("nan"), None),
        (None, 1.0, []),
    ]
    df = spark.createDataFrame(rows, "`a.b` string, score double, items array<int>")
    assert profiling.missing_percentages(df) == {
        "a.b": 50.0,
        "score": 75.0,
        "items": 25.0,
    }
    assert profiling.drop_sparse_columns(df).columns == ["a.b", "items"]
    assert profiling.drop_sparse_columns(df, 10, keep=["score"]).columns == ["score"]
