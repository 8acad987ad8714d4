"""Read text files as DataFrames of lines, and write line archives back to text files.

A line archive is a ``(line_id, file_name, line)`` table that stores raw files as one row per line.
``restore_files`` writes each file as a ``file_name=<name>`` partition of ordered part files, so a
large file never goes through a single task. The readers treat each such partition as one file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.sources.storage import require_path

READING_ORDER = ("part", "offset", "serial")

_BYTE_ORDER_MARK = "\ufeff"


def scan_text(spark: SparkSession, path: str, with_place: bool = False) -> DataFrame:
    """Read the files at ``path`` as ``(file_name, line)`` rows, including blank lines.

    ``with_place`` adds the ``READING_ORDER`` columns: ``part`` (a sort key that orders files by
    path and part files by number), ``offset`` (the split's byte offset) and ``serial`` (consecutive
    within a split). It also adds ``modified``, the file's modification time.
    """
    df = spark.read.text(require_path(spark, path))
    if "file_name" in df.columns:
        df = spark.read.schema("value string, file_name string").text(path)
        file_name = F.coalesce("file_name", F.lit(""))
    else:
        file_name = F.url_decode(
            F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        )
    columns = [file_name.alias("file_name"), F.col("value").alias("line")]
    if with_place:
        columns += [
            _sortable_path().alias("part"),
            F.col("_metadata.file_block_start").alias("offset"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("_metadata.file_modification_time").alias("modified"),
        ]
    return df.select(*columns)


def restore_files(archive: DataFrame, folder: str, mode: str = "errorifexists") -> str:
    """Write an archive's files under ``folder``, preserving file names and line order."""
    sorted_lines = archive.orderBy("file_name", "line_id").select(
        "file_name", _line_with_bom_guard()
    )
    sorted_lines.write.mode(mode).partitionBy("file_name").text(folder)
    return folder


def export_lines(archive: DataFrame, folder: str, mode: str = "errorifexists") -> str:
    """Write an archive's lines under ``folder`` without a sort or shuffle, dropping file names."""
    archive.select(_line_with_bom_guard()).write.mode(mode).text(folder)
    return folder


def _sortable_path() -> Column:
    # Spark pads part numbers to only five digits, so part-100000 would sort before part-99999.
    path = F.col("_metadata.file_path")
    file_name = F.substring_index(path, "/", -1)
    part_number = F.lpad(F.regexp_extract(file_name, "^part-([0-9]+)", 1), 10, "0")
    parent_dir = F.left(path, F.length(path) - F.length(file_name))
    padded_path = F.concat(parent_dir, F.lit("part-"), part_number, file_name)
    return F.when(file_name.startswith("part-"), padded_path).otherwise(path)


def _line_with_bom_guard() -> Column:
    # Readers strip a BOM at the start of a part file, so double any that belongs to the data there.
    line = F.col("line")
    is_first_in_partition = F.monotonically_increasing_id() % 2**33 == 0
    needs_bom = is_first_in_partition & line.startswith(_BYTE_ORDER_MARK)
    return (
        F.when(needs_bom, F.concat(F.lit(_BYTE_ORDER_MARK), line))
        .otherwise(line)
        .alias("line")
    )
