"""General DataFrame and query plan helpers."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SMALL_BYTES_PER_CORE = 4 * 2**20


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if later filters reference it.

    Predicate pushdown inlines a projected expression into every predicate that uses it, so a regex
    chain or JSON parse would run several times per row. Wrapping it in a generator prevents this.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Spark sizes partitions by bytes, so a few megabytes would run on a single core. Larger inputs
    already have enough partitions and are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(cores) if estimated_bytes < cores * _SMALL_BYTES_PER_CORE else df
    )


def task_count(
    spark: SparkSession, size: int, min_per_task: int, max_per_task: int
) -> int:
    """Return the number of tasks for a workload of the given ``size``.

    Targets one task per core, adjusted so each gets roughly ``min_per_task`` to ``max_per_task``.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(
        1, min(cores, math.ceil(size / min_per_task)), math.ceil(size / max_per_task)
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
