"""Tests that the skew and ordering operators return exact results on skewed data."""

import random
import statistics
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from postlytics.operators.ordering import (
    consecutive_gaps,
    cut_points,
    grouped_median,
    top_k,
)
from postlytics.operators.skew import (
    join_partitioned,
    filter_by_keys,
    number_duplicates,
    salted_join,
)
from postlytics.session import session_settings
from tests.support import collect_sorted_rows


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def shuffling(spark):
    """Disable auto-broadcast and partition coalescing so small tables shuffle like large ones."""
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        yield


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, shuffling, how):
    key = F.when(F.col("id") < 1500, 0).when(F.col("id") < 1900, F.col("id") % 50)
    facts = spark.range(2000).withColumn("key", key)
    lookup = spark.createDataFrame(
        [(0, "a"), (0, "b"), (7, "c"), (None, "d")], "key long, v string"
    )
    joined = salted_join(facts, lookup, "key", how, rows_per_task=50)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        facts.join(lookup, "key", how)
    )
    assert largest_task_share(joined) < 0.35


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(("hash_limit", "hashed"), [(100, False), (1000, True)])
def test_partitioned_join_matches_plain_join_and_uses_hash_join_only_within_limit(
    spark, shuffling, capsys, how, hash_limit, hashed
):
    key = F.when(F.col("id") < 1500, 0).when(F.col("id") < 1900, F.col("id") % 50)
    facts = spark.range(2000).withColumn("key", key)
    rows = [(0, "a"), (0, "b"), (7, "c"), (7, "d"), (8, None), (99, "e"), (None, "f")]
    lookup = spark.createDataFrame(rows, "key long, v string").repartition("key")
    joined = join_partitioned(
        facts, lookup, "key", how, rows_per_task=50, hash_limit=hash_limit
    )
    joined.explain()
    assert ("ShuffledHashJoin" in capsys.readouterr().out) == hashed
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        facts.join(lookup, "key", how)
    )
    assert largest_task_share(joined) < 0.35
    assert (
        collect_sorted_rows(join_partitioned(facts.limit(0), lookup, "key", how)) == []
    )


@pytest.mark.parametrize("limit", [0, 10**6])
def test_filter_by_keys_returns_same_rows_with_and_without_broadcast(spark, limit):
    facts = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 2), (None, 3)], "key string, v int"
    )
    keys = spark.createDataFrame([("a",), ("a",), ("c",), (None,)], "key string")
    assert collect_sorted_rows(filter_by_keys(facts, keys, "key", limit)) == [
        ("a", 1),
        ("a", 1),
    ]


def test_duplicates_are_numbered_consecutively_and_spread_across_partitions(
    spark, shuffling
):
    rows = [("hot",)] * 1001 + [(None,)] * 2 + [("edge",)] * 50
    numbered = number_duplicates(
        spark.createDataFrame(rows, "v string"), "copy", rows_per_task=50
    )
    expected = {
        (value, index) for (value,), n in Counter(rows).items() for index in range(n)
    }
    assert Counter(collect_sorted_rows(numbered)) == Counter(expected)
    assert largest_task_share(numbered) < 0.35


def test_top_k_overall_and_per_group(spark):
    df = spark.range(10).withColumn("odd", F.col("id") % 2)
    assert collect_sorted_rows(top_k(df, 2, [F.desc("id")]), "rank", "id") == [
        (1, 9),
        (2, 8),
    ]
    assert collect_sorted_rows(top_k(df, 1, ["id"], per=["odd"]), "rank", "id") == [
        (1, 0),
        (1, 1),
    ]


def test_cut_points_are_exact_for_densely_clustered_values(spark):
    rng = random.Random(1)
    values = sorted(
        {*range(2**40, 2**40 + 300), *(rng.getrandbits(63) for _ in range(300))}
    )
    ranks = [0, 1, 150, 300, 450, len(values) - 1]
    cuts = cut_points(
        spark.createDataFrame([(v,) for v in values], "v long"), "v", ranks
    )
    assert [sum(value < cut for value in values) for cut in cuts] == ranks


def test_grouped_median_matches_exact_median(spark):
    rng = random.Random(2)
    samplers = [
        lambda: rng.randint(-3, 3),
        lambda: 10**12 + rng.randint(0, 99),
        lambda: rng.getrandbits(45),
    ]
    groups = {
        key: [samplers[key % 3]() for _ in range(key // 3 + 1)] for key in range(90)
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame([*rows, (0, None)], "key long, value long")
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert collect_sorted_rows(grouped_median(df, "key", "value")) == expected


def test_consecutive_gaps_within_and_across_buckets(spark):
    rng = random.Random(3)
    groups = {
        key: [rng.randint(-60, 60) for _ in range(key**3 + 1)] for key in range(7)
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    gaps = consecutive_gaps(
        spark.createDataFrame(rows, "key long, t long"), "key", "t", 10
    )
    expected = Counter(
        (key, later - earlier)
        for key, values in groups.items()
        for earlier, later in pairwise(sorted(values))
    )
    totals = gaps.groupBy("key", "gap").sum("n").collect()
    assert {(key, gap): n for key, gap, n in totals} == expected
