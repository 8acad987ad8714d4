"""Scratch space on shared storage, where intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from postlytics.errors import InputError
from postlytics.sources.storage import resolve_hadoop_path
from postlytics.sources.tables import save_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_block")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory set by ``spark.checkpoint.dir``."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise InputError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = _local_scratch_root()
    path = f"{root.rstrip('/')}/postlytics/{purpose}-{uuid.uuid4().hex}"
    _scoped_scratch_paths.get([]).append(path)
    return path


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to a scratch table, truncating its lineage.

    Unlike a cache, the table survives executor loss and gives the optimizer accurate size
    statistics.
    """
    return save_table(df, scratch_path(df.sparkSession, purpose))


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created within this context.

    DataFrames backed by those directories are invalid afterwards.
    """
    created_paths: list[str] = []
    token = _scoped_scratch_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in created_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="postlytics-")
