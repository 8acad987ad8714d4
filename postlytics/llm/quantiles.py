"""Mergeable quantile sketches, stored as a table of bucket counts.

A sketch counts values in buckets of geometrically growing width (Masson, Rim and Lee, "DDSketch",
2019). Merging sums the counts, so the result is independent of order and partitioning, and sketches
of separate crawls can be stored and merged later. Every quantile is accurate to within
``RELATIVE_ERROR``, and a sketch has a few hundred rows regardless of input size.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

# Values at or below this threshold are treated as zero.
SMALLEST_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Build a sketch per key of the non-negative values in ``column``: ``(*keys, bucket, n)``."""
    scaled = F.greatest(F.col(column) / SMALLEST_VALUE, F.lit(1.0))
    bucket = F.ceil(F.log(scaled) / math.log(_BUCKET_GROWTH_FACTOR)).alias("bucket")
    non_null_df = df.filter(F.col(column).isNotNull())
    return non_null_df.groupBy(*keys, bucket).agg(F.count("*").alias("n"))


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def sketch_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's value count ``n`` and a quantile column per ``probabilities`` entry."""
    sketch_window = Window.partitionBy(*keys)
    ranked_df = sketches.withColumns(
        {
            "rank": F.sum("n").over(sketch_window.orderBy("bucket")),
            "total": F.sum("n").over(sketch_window),
        }
    )
    bucket_center = (
        SMALLEST_VALUE
        * (1 - RELATIVE_ERROR)
        * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket")
    )
    estimate = F.when(F.col("bucket") > 0, bucket_center).otherwise(0.0)
    quantiles = [
        F.min(F.when(F.col("rank") >= probability * F.col("total"), estimate)).alias(
            name
        )
        for name, probability in probabilities.items()
    ]
    return ranked_df.groupBy(*keys).agg(F.sum("n").alias("n"), *quantiles)
