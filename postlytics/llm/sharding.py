"""Split a corpus into contiguous shards balanced by byte size, using only DataFrame functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.errors import InputError
from postlytics.llm.batches import text_or_empty
from postlytics.llm.joins import broadcast_if_small
from postlytics.sources.scratch import materialize
from postlytics.sources.tables import save_table

# Per-record overhead in addition to the text: one 64-bit id.
RECORD_OVERHEAD_BYTES = 8

# The input partition id is the last sort key, so even duplicate rows can spread across partitions.
_SORT_COLUMNS = ("key", "text_hash", "origin")


def assign_shards(
    docs: DataFrame, n_shards: int, order_by: Column | str = "doc_id"
) -> DataFrame:
    """Add each row's ``size``, ``shard`` and ``slot`` (index in the shard). Triggers Spark jobs.

    Rows are range-partitioned and sorted, which is the only shuffle of the text. Partition totals
    give each row's byte offset in the corpus, and a row is assigned to the shard containing its
    midpoint. A shard therefore deviates from the mean size by less than the largest row, and may be
    empty next to a very long text or in a small table. Slots are consecutive, starting at 0.

    Null text counts as zero bytes. Null keys sort first, ties are broken by a hash of the text, and
    duplicate rows each get a slot. Existing ``size``, ``shard`` and ``slot`` columns are replaced.
    """
    return _assign_shard_slots(_build_records(docs, order_by, F.struct("*")), n_shards)


def build_shard_manifest(
    docs: DataFrame, n_shards: int, order_by: Column | str = "doc_id"
) -> DataFrame:
    """Return the assignments of ``assign_shards`` as ``doc_id, text_crc32, size, shard, slot``.

    The text is read once and never shuffled or materialized. Triggers Spark jobs.
    """
    manifest_entry = F.struct(
        "doc_id", F.crc32(text_or_empty("text")).alias("text_crc32")
    )
    return _assign_shard_slots(
        materialize(_build_records(docs, order_by, manifest_entry), "records"), n_shards
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write ``assign_shards`` output as new ``shard=N`` Parquet partitions, without a shuffle."""
    return save_table(
        sharded_df.sortWithinPartitions("shard", "slot"), path, partition_by=["shard"]
    )


def _build_records(
    docs: DataFrame, order_by: Column | str, payload: Column
) -> DataFrame:
    size = F.octet_length(text_or_empty("text")).cast("long") + RECORD_OVERHEAD_BYTES
    records = docs.select(
        order_by, F.xxhash64("text"), F.spark_partition_id(), size, payload
    )
    return records.toDF(*_SORT_COLUMNS, "size", "row")


def _assign_shard_slots(records: DataFrame, n_shards: int) -> DataFrame:
    if n_shards < 1:
        raise InputError("there must be at least one shard")
    sorted_df = materialize(_range_partition_and_sort(records), "ranges")
    boundaries = materialize(
        _compute_shard_boundaries(
            sorted_df.select("part", "position", "size"), n_shards
        ),
        "runs",
    )
    in_shard_range = F.col("position").between(F.col("first"), F.col("last"))
    assigned_df = sorted_df.join(broadcast_if_small(boundaries), "part").filter(
        in_shard_range
    )
    slot = F.col("first_slot") + F.col("position") - F.col("first")
    payload = F.col("row").dropFields("size", "shard", "slot").alias("row")
    return assigned_df.select(payload, "size", "shard", slot.alias("slot")).select(
        "row.*", "size", "shard", "slot"
    )


def _range_partition_and_sort(records: DataFrame) -> DataFrame:
    sorted_df = records.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(
        *_SORT_COLUMNS
    )
    partition_id = F.spark_partition_id()
    position = F.monotonically_increasing_id()
    return sorted_df.select(
        "row", "size", partition_id.alias("part"), position.alias("position")
    )


def _compute_shard_boundaries(row_sizes: DataFrame, n_shards: int) -> DataFrame:
    """Return the first and last row position and the starting slot per partition and shard."""
    # One row per partition, so the global window and the broadcast do not grow with the row count.
    partition_sizes = row_sizes.groupBy("part").agg(F.sum("size").alias("bytes"))
    cumulative_window = Window.orderBy("part")
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_offsets = partition_sizes.select(
        "part",
        (F.sum("bytes").over(cumulative_window) - F.col("bytes")).alias("offset"),
        F.sum("bytes").over(unbounded_window).alias("total"),
    )
    end_offset = F.col("offset") + F.sum("size").over(
        Window.partitionBy("part").orderBy("position")
    )
    doubled_midpoint = (2 * end_offset - F.col("size")).cast("decimal(20, 0)")
    shard = F.call_function(
        "div", doubled_midpoint * n_shards, 2 * F.col("total")
    ).cast("int")
    boundaries = (
        row_sizes.join(F.broadcast(partition_offsets), "part")
        .withColumn("shard", shard)
        .groupBy("part", "shard")
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
    )
    n_rows = F.col("last") - F.col("first") + 1
    cumulative_rows = F.sum(n_rows).over(Window.partitionBy("shard").orderBy("part"))
    return boundaries.withColumn("first_slot", cumulative_rows - n_rows)
