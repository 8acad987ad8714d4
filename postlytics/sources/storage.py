"""Hadoop FileSystem utilities for paths and small files."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from postlytics.errors import InputError


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, raising ``InputError`` unless it exists or is a glob with a match."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path) and not fs.globStatus(hadoop_path):
        raise InputError(f"input path does not exist: {path}")
    return path


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = resolve_hadoop_path(spark, require_path(spark, path))
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically by renaming a temporary file. ``path`` must not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"file already exists: {path}")
    parent_dir = fs.makeQualified(hadoop_path).getParent()
    _, temp_path = resolve_hadoop_path(spark, f"{parent_dir}/.draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")


def get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer for an output that each run replaces.

    The first run creates a hidden ownership marker file next to the path. An existing path without
    a marker is rejected, so a mistyped argument cannot overwrite unrelated data.
    """
    fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
    marker_path = f"{fs.makeQualified(hadoop_path).getParent()}/.{hadoop_path.getName()}.postlytics"
    if not exists(df.sparkSession, marker_path):
        require_absent(df.sparkSession, path)
        write_bytes_atomically(df.sparkSession, marker_path, b"")
    return df.write.mode("overwrite")
