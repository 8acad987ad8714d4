"""Fixed-size, mergeable sketches of token counts and text lengths."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions.text import tokenize_cleaned_text, language_or_unknown

# 2**14 registers give a standard error of 0.8% in 16 KiB.
HLL_LOG_REGISTERS = 14

# With these dimensions, the probability of overestimating by 0.002% of all tokens is below 0.2%.
COUNT_MIN_DEPTH = 4
COUNT_MIN_WIDTH = 2**18

HEAVY_SHARE = 0.002
LENGTH_PERCENTS = (50, 90, 95, 99)

_MERGE_GROUPS = 256


def daily_distinct_sketches(occurrences: DataFrame) -> DataFrame:
    """Return ``(day, kind, n, sketch)`` with exact row counts and HyperLogLog token sketches."""
    return occurrences.groupBy("day", "kind").agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg("token", HLL_LOG_REGISTERS).alias("sketch"),
    )


def distinct_by_day(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct token counts for each kind."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("kind").orderBy("day")
    )
    return sketches.select(
        "day",
        "kind",
        "n",
        F.hll_sketch_estimate("sketch").alias("distinct_day"),
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_to_date"),
    )


def distinct_between(sketches: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Return ``(kind, n_distinct)`` estimates for an inclusive date range."""
    return (
        sketches.filter(F.col("day").between(start_date, end_date))
        .groupBy("kind")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_distinct"))
    )


def heavy_hitters(occurrences: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Return ``(token, n_estimate, n_total)`` for the most frequent tokens.

    Includes every token with at least ``share`` of the rows and none with less than half that.
    The frequent-items sketches are sized to keep the error below a quarter of ``share``, and are
    merged in two stages so that no task receives a sketch from every input split.
    """
    top_k = math.ceil(2 / share)
    max_tracked = math.ceil(20 / share)
    accumulate = F.call_function(
        "approx_top_k_accumulate", F.col("token"), F.lit(max_tracked)
    )
    combine = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    # The final merge groups by a constant because a global aggregate fails on an empty partition.
    return (
        occurrences.withColumn(
            "group", F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
        )
        .groupBy("group")
        .agg(accumulate.alias("sketch"), F.count("*").alias("n"))
        .groupBy(F.lit("all"))
        .agg(combine.alias("sketch"), F.sum("n").alias("n_total"))
        .select(F.inline(top_items).alias("token", "n_estimate"), "n_total")
        .filter(F.col("n_estimate") >= 0.75 * share * F.col("n_total"))
    )


def count_min_sketch(occurrences: DataFrame) -> DataFrame:
    """Build a count-min sketch of non-zero ``(cell, n)`` counters. Merge sketches by summing."""
    return (
        occurrences.select(_explode_count_min_cells().alias("cell"))
        .groupBy("cell")
        .agg(F.count("*").alias("n"))
    )


def estimate_counts(sketch: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return ``(token, n_estimate, n_total)`` for distinct ``tokens``. Never underestimates."""
    first_hash_row = sketch.filter(F.col("cell") < COUNT_MIN_WIDTH)
    n_total = first_hash_row.agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    # Safe to broadcast: the sketch never exceeds COUNT_MIN_DEPTH * COUNT_MIN_WIDTH rows.
    return (
        tokens.select("token", _explode_count_min_cells().alias("cell"))
        .join(F.broadcast(sketch), "cell", "left")
        .groupBy("token")
        .agg(F.min(F.coalesce("n", F.lit(0))).alias("n_estimate"))
        .withColumn("n_total", n_total)
    )


def length_quantiles(
    cleaned: DataFrame, percentiles: Sequence[int] = LENGTH_PERCENTS
) -> DataFrame:
    """Return token count percentiles as ``(lang, pct, n_rows, n_tokens)``, within 0.01% in rank."""
    token_count = F.size(tokenize_cleaned_text("cleaned_text"))
    quantiles = F.percentile_approx(
        token_count, [pct / 100 for pct in percentiles], 10_000
    )
    return (
        cleaned.groupBy(language_or_unknown().alias("lang"))
        .agg(F.count("*").alias("n_rows"), quantiles.alias("n_tokens"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select("lang", "n_rows", F.inline(F.arrays_zip("pct", "n_tokens")))
        .select("lang", "pct", "n_rows", "n_tokens")
    )


def _explode_count_min_cells() -> Column:
    cells = [
        row * COUNT_MIN_WIDTH
        + F.pmod(F.xxhash64(F.lit(row), "token"), F.lit(COUNT_MIN_WIDTH))
        for row in range(COUNT_MIN_DEPTH)
    ]
    return F.explode(F.array(*cells))
