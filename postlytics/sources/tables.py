"""Parquet table I/O and input validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from postlytics.errors import InputError
from postlytics.sources.storage import get_overwrite_writer, require_path

LABELED_COLUMNS = ("cleaned_text", "sentiment_label")


def read_parquet(
    spark: SparkSession, path: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read the table at ``path``, validating that it exists and has ``required_columns``."""
    return require_columns(
        spark.read.parquet(require_path(spark, path)), required_columns
    )


def save_table(
    df: DataFrame,
    path: str,
    replace: bool = False,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. Overwriting earlier output requires ``replace``."""
    writer = get_overwrite_writer(df, path) if replace else df.write
    writer.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name))


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read fetched posts, requiring the columns needed to find each post's latest text."""
    return read_parquet(spark, path, ("id_str", "collected_at", "full_text"))


def scan_labeled_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read labeled posts, requiring the columns needed for training."""
    return read_parquet(spark, path, LABELED_COLUMNS)


def write_labeled_parquet(labeled: DataFrame, path: str) -> bool:
    """Overwrite the labeled table unless ``labeled`` is empty. Return whether it was written."""
    if labeled.isEmpty():
        return False
    get_overwrite_writer(labeled, path).parquet(path)
    return True


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``InputError`` listing all missing required columns."""
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise InputError(f"missing required columns: {', '.join(missing_columns)}")
    return df


def require_non_empty(df: DataFrame, error_message: str) -> DataFrame:
    """Return ``df``, or raise ``InputError`` with ``error_message`` if it has no rows."""
    if df.isEmpty():
        raise InputError(error_message)
    return df
