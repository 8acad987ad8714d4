"""Training data preparation: filtering, splitting, encoding, batching and padding labelled posts."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions.columns import floor_div
from postlytics.functions.labels import CLASSES, encode_labels, is_valid_class
from postlytics.operators.ordering import cut_points
from postlytics.operators.posts import SEED
from postlytics.operators.skew import number_duplicates
from postlytics.operators.vocabulary import Vocabulary, encode_tokens
from postlytics.sources.scratch import materialize, scratch_path
from postlytics.sources.storage import list_names
from postlytics.sources.tables import LABELED_COLUMNS, require_columns

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
TRAIN_PERCENT = 80
TRAINING_BATCH_SIZE = 64
SCORING_BATCH_SIZE = 128

_BATCHES_PER_BUCKET = 100


def is_trainable(classes: Sequence[str] = CLASSES) -> Column:
    """Return whether a row has non-empty text and a label exactly matching one of ``classes``."""
    return (F.col("cleaned_text") != "") & is_valid_class("sentiment_label", classes)


def filter_trainable(labeled: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Validate that the text and label columns exist and return the trainable rows."""
    return require_columns(labeled, LABELED_COLUMNS).filter(is_trainable(classes))


def encode_labeled(trainable: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the text and label columns with ``token_ids``, ``length`` and ``label_id``."""
    encoded = encode_tokens(trainable, vocabulary)
    return encoded.withColumn("label_id", encode_labels("sentiment_label")).drop(
        *LABELED_COLUMNS
    )


def split_dataset(
    df: DataFrame, seed: int = SEED, train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Add ``split``: exactly ``train_percent`` train, the rest halved into validation and test.

    Rows are assigned by a seeded hash of their content, so the result does not depend on row order
    or partitioning. The two hash thresholds are found by counting. Triggers Spark jobs.
    """
    # Hashing skips nulls, so add null flags to distinguish rows such as (a, null) and (null, a).
    hash_inputs = [
        expr for name in df.columns for expr in (F.isnull(name), F.col(name))
    ]
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *hash_inputs, "_copy"), 1)
    hashed = number_duplicates(df, "_copy").select(*df.columns, row_hash.alias("_draw"))
    hashed = materialize(hashed, "shuffled")

    n_rows = hashed.count()
    n_train = n_rows * train_percent // 100
    ranks = [n_train, n_train + (n_rows - n_train) // 2]
    train_end, validation_end = cut_points(hashed, "_draw", ranks)
    split = (
        F.when(F.col("_draw") < train_end, TRAIN)
        .when(F.col("_draw") < validation_end, VALIDATION)
        .otherwise(TEST)
    )
    return hashed.select(*df.columns, split.alias("split"))


def batch_rows(
    df: DataFrame, size: int, key: Sequence[str], expected_rows: int | None = None
) -> DataFrame:
    """Add ``bucket``, ``batch_id``, ``pos`` and ``batch_size`` for batches of up to ``size`` rows.

    Rows are hashed on their unique ``key`` into buckets of about 100 batches. Each bucket is
    batched in key order, leaving at most one partial batch. Put a length column first in the key to
    group rows of similar length. Triggers a count job unless ``expected_rows`` is given.
    """
    n_rows = df.count() if expected_rows is None else expected_rows
    n_buckets = max(1, math.ceil(n_rows / (size * _BATCHES_PER_BUCKET)))
    window = Window.partitionBy("bucket").orderBy(*key)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = df.withColumn(
        "bucket", F.pmod(F.xxhash64(*key), F.lit(n_buckets))
    ).withColumns(
        {
            "_index": F.row_number().over(window) - 1,
            "_rows": F.count("*").over(full_window),
        }
    )
    batch_index = floor_div("_index", size)
    return numbered.select(
        *df.columns,
        "bucket",
        (batch_index * n_buckets + F.col("bucket")).alias("batch_id"),
        (F.col("_index") - batch_index * size).cast("int").alias("pos"),
        F.least(F.col("_rows") - batch_index * size, F.lit(size))
        .cast("int")
        .alias("batch_size"),
    )


def pad_sequences(
    batched: DataFrame, pad_id: int = 0, by: Sequence[str] = ("bucket", "batch_id")
) -> DataFrame:
    """Replace ``token_ids`` with ``padded_ids``, right-padded to the longest sequence in the batch.

    Adds no shuffle directly after ``batch_rows``, as the data is already partitioned by bucket.
    """
    pad_length = F.max(F.size("token_ids")).over(Window.partitionBy(*by)) - F.size(
        "token_ids"
    )
    padding = F.array_repeat(F.lit(pad_id).cast("bigint"), pad_length)
    return batched.withColumn("padded_ids", F.concat("token_ids", padding)).drop(
        "token_ids"
    )


def portions(
    df: DataFrame, rows_per_shard: int, at_least: int = 1
) -> Iterator[DataFrame]:
    """Yield round-robin shards of a materialized table, each up to about ``rows_per_shard`` rows.

    The shards are written once as separate partitions, so reading one does not scan the others.
    """
    n_rows = df.count()
    n_shards = min(n_rows, max(at_least, math.ceil(n_rows / rows_per_shard)))
    if n_shards <= 1:
        yield from [df] * n_shards
        return
    spark = df.sparkSession
    scratch_dir = scratch_path(spark, "portions")
    round_robin_id = F.monotonically_increasing_id() + F.spark_partition_id()
    sharded = df.withColumn("portion", round_robin_id % n_shards).hint(
        "rebalance", "portion"
    )
    sharded.write.partitionBy("portion").parquet(scratch_dir)
    for name in list_names(spark, scratch_dir):
        yield spark.read.schema(df.schema).parquet(f"{scratch_dir}/{name}")
