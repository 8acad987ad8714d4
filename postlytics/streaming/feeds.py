"""Streaming file sources, and helpers that replay stored tables through them."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from postlytics.functions.columns import ColumnOrName, as_column
from postlytics.sources.lines import restore_files
from postlytics.sources.storage import require_path

# Larger backlogs are split into several micro-batches. No live table depends on batch boundaries.
BATCH_BYTES_SETTING = "spark.postlytics.streaming.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 256 * 2**30

# By default Spark skips files over a week older than the newest, but backfilled dumps must be read.
_MAX_FILE_AGE = "36500d"


def read_text_stream(spark: SparkSession, directory: str) -> DataFrame:
    """Stream ``(file_name, line)`` rows from the text files under ``directory``."""
    lines = _file_reader(spark).text(require_path(spark, directory))
    return lines.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def read_parquet_stream(spark: SparkSession, directory: str) -> DataFrame:
    """Stream the Parquet files under ``directory``, inferring the schema from existing files."""
    existing = spark.read.parquet(
        require_path(spark, directory), recursiveFileLookup=True
    )
    return _file_reader(spark).schema(existing.schema).parquet(directory)


def split_into_batches(
    df: DataFrame, order_by: ColumnOrName, n_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``n_batches`` consecutive ranges of non-null ``order_by`` for backfills."""
    sort_key = as_column(order_by).cast("bigint")
    quantiles = F.percentile_approx(
        sort_key, [i / n_batches for i in range(1, n_batches + 1)]
    )
    boundaries = (df.agg(quantiles).first()[0] or [0] * n_batches)[:-1]
    return [
        df.filter(sort_key.between(low, high - 1))
        for low, high in pairwise([-(2**63), *boundaries, 2**63])
    ]


def replay(
    df: DataFrame, order_by: ColumnOrName, directory: str, n_batches: int
) -> Iterator[DataFrame]:
    """Append ``df`` to ``directory`` in batches, yielding a stream over it after each write."""
    for batch in split_into_batches(df, order_by, n_batches):
        batch.write.mode("append").parquet(directory)
        yield _file_reader(df.sparkSession).schema(df.schema).parquet(directory)


def replay_files(
    archive: DataFrame, directory: str, n_batches: int
) -> Iterator[DataFrame]:
    """Like ``replay``, but each batch restores complete text files from a line archive."""
    for batch in split_into_batches(archive, F.hash("file_name"), n_batches):
        restore_files(batch, directory, "append")
        yield read_text_stream(archive.sparkSession, directory)


def _file_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge=_MAX_FILE_AGE,
        maxBytesPerTrigger=spark.conf.get(
            BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)
        ),
    )
