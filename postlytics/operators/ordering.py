"""Exact ranks, medians and gaps, computed without sorting a whole group in one task."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions.columns import ColumnOrName, floor_div

_MERGE_GROUPS = 64
_RADIX_BITS = 16
_BANDS_PER_LOG_UNIT = 1024


def first_rows(df: DataFrame, k: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the exact first ``k`` rows sorted by ``order_by``.

    Each partition's top ``k`` rows are shuffled into a fixed number of merge groups and reduced to
    the top ``k`` again, so the final merge does not grow with the input.
    """
    partition_offset = F.monotonically_increasing_id() % 2**33
    local_top_k = df.sortWithinPartitions(*order_by).filter(partition_offset < k)
    merge_group = F.spark_partition_id() % _MERGE_GROUPS
    return (
        local_top_k.withColumn("_to", merge_group)
        .repartition("_to")
        .orderBy(*order_by)
        .limit(k)
        .drop("_to")
    )


def top_k(
    df: DataFrame, k: int, order_by: Sequence[ColumnOrName], per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, overall or ``per`` group, with a 1-based ``rank``.

    In both cases the limit is applied within each partition before the shuffle.
    """
    candidates = df if per else first_rows(df, k, order_by)
    rank = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def cut_points(df: DataFrame, column: str, ranks: Sequence[int]) -> list[int]:
    """Return, for each rank, a threshold with exactly that many values of ``column`` below it.

    Values must be distinct non-negative longs, and their count must exceed every rank. Uses radix
    selection instead of sorting: each pass builds a histogram of the next 16 bits of the values
    near a threshold, so there are at most four passes, each collecting at most 65,536 counts per
    rank. Triggers Spark jobs.
    """
    thresholds = [0] * len(ranks)
    remaining = list(ranks)
    for shift in range(64 - _RADIX_BITS, -1, -_RADIX_BITS):
        unresolved = [index for index, count in enumerate(remaining) if count]
        if not unresolved:
            break
        prefix = F.shiftright(column, shift)
        parent_prefixes = {
            index: thresholds[index] >> (shift + _RADIX_BITS) for index in unresolved
        }
        candidates = df.filter(
            F.shiftright(prefix, _RADIX_BITS).isin(*parent_prefixes.values())
        )
        histogram = (
            candidates.groupBy(prefix.alias("prefix"))
            .count()
            .toArrow()
            .sort_by("prefix")
        )
        prefixes = histogram["prefix"].to_numpy()
        counts = histogram["count"].to_numpy()
        for index, parent_prefix in parent_prefixes.items():
            prefix_mask = prefixes >> _RADIX_BITS == parent_prefix
            counts_below = np.cumsum(counts[prefix_mask]) - counts[prefix_mask]
            position = np.searchsorted(counts_below, remaining[index], side="right") - 1
            thresholds[index] = int(prefixes[prefix_mask][position]) << shift
            remaining[index] -= int(counts_below[position])
    return thresholds


def grouped_median(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return ``(key, median)`` with the exact median of integer column ``value``, ignoring nulls.

    Values are first counted in narrow logarithmic bands, fewer than 90,000 over all longs. Only
    the distinct values in the one or two bands containing a group's median are then sorted.
    """
    band = F.signum(value) * F.floor(F.log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
    value_counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(key, value)
        .agg(F.count("*").alias("n"))
        .withColumn("band", band.cast("int"))
    )
    lower_rank = floor_div(F.col("total") + 1, 2)
    upper_rank = floor_div("total", 2) + 1
    contains_median = (F.col("below") < upper_rank) & (
        F.col("below") + F.col("n") >= lower_rank
    )

    group_window = Window.partitionBy(key)
    median_bands = (
        value_counts.groupBy(key, "band")
        .agg(F.sum("n").alias("n"))
        .withColumn("below", F.sum("n").over(group_window.orderBy("band")) - F.col("n"))
        .withColumn("total", F.sum("n").over(group_window))
        .filter(contains_median)
        .drop("n")
    )
    offset_in_band = F.sum("n").over(
        Window.partitionBy(key, "band").orderBy(value)
    ) - F.col("n")
    return (
        value_counts.join(median_bands, [key, "band"])
        .withColumn("below", F.col("below") + offset_in_band)
        .filter(contains_median)
        .groupBy(key)
        .agg((F.min(value) / 2 + F.max(value) / 2).alias("median"))
    )


def consecutive_gaps(
    df: DataFrame, key: str, value: str, bucket_width: int
) -> DataFrame:
    """Return the differences between consecutive sorted values per group as ``(key, gap, n)``.

    Each row represents ``n`` equal gaps. Distinct values are sorted within buckets of
    ``bucket_width``, and only each bucket's minimum and maximum are compared across buckets.
    """
    bucket_window = Window.partitionBy(key, "slot")
    with_gaps = (
        df.groupBy(key, value)
        .agg(F.count("*").alias("n_rows"))
        .withColumn("slot", floor_div(value, bucket_width))
        .withColumn(
            "gap", F.col(value) - F.lag(value).over(bucket_window.orderBy(value))
        )
        .withColumn("slot_end", F.max(value).over(bucket_window))
        .withColumn("slot_ties", F.sum(F.col("n_rows") - 1).over(bucket_window))
    )
    within_buckets = with_gaps.select(key, "gap", F.lit(1).cast("bigint").alias("n"))
    previous_end = F.lag("slot_end").over(Window.partitionBy(key).orderBy(value))
    per_bucket = (
        with_gaps.filter(F.col("gap").isNull())
        .withColumn("gap", F.col(value) - previous_end)
        .selectExpr(key, "stack(2, gap, 1L, 0L, slot_ties) AS (gap, n)")
    )
    return within_buckets.unionByName(per_bucket).filter(
        F.col("gap").isNotNull() & (F.col("n") > 0)
    )
