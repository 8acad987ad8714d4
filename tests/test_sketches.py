"""Tests that sketch estimates stay within their stated error bounds."""

import pytest
from pyspark.sql import functions as F

from postlytics.operators import sketches
from postlytics.plans import text


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_estimates_distinct_count_for_date_range_from_daily_sketches(spark):
    occurrences = spark.range(90_000).select(
        F.date_add(F.lit("2024-03-01"), (F.col("id") / 30_000).cast("int")).alias(
            "day"
        ),
        F.lit("url").alias("kind"),
        (F.col("id") % 40_000).cast("string").alias("token"),
    )
    daily_sketches = sketches.daily_distinct_sketches(occurrences)
    estimate = (
        sketches.distinct_between(daily_sketches, "2024-03-02", "2024-03-03")
        .first()
        .n_distinct
    )
    assert estimate == pytest.approx(40_000, rel=0.05)


def assert_heavy_hitters(estimates, exact_counts: dict):
    total = sum(exact_counts.values())
    frequent_tokens = {token for token, n in exact_counts.items() if n >= 0.002 * total}
    assert frequent_tokens <= {row.token for row in estimates}
    for row in estimates:
        assert row.n_total == total
        assert exact_counts[row.token] >= 0.001 * total
        assert abs(row.n_estimate - exact_counts[row.token]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    token = F.when(F.col("id") % 2 == 0, -(F.col("id") % 500)).otherwise(F.col("id"))
    occurrences = spark.range(400_000).select(token.cast("string").alias("token"))
    exact_counts = dict(occurrences.groupBy("token").count().collect())
    assert_heavy_hitters(sketches.heavy_hitters(occurrences).collect(), exact_counts)
