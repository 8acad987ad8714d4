"""Checkpoint the output of pipeline stages so that an interrupted run can resume."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.errors import InputError
from postlytics.sources.scratch import temporary_scratch
from postlytics.sources.storage import exists, write_bytes_atomically, read_bytes
from postlytics.sources.tables import read_parquet, save_table


def write_stage(
    spark: SparkSession, compute: Callable[[], DataFrame], path: str
) -> DataFrame:
    """Write the result of ``compute`` to ``path``, then immediately clean up its scratch tables."""
    with temporary_scratch(spark):
        return save_table(compute(), path)


class StageCheckpoints:
    """Stage checkpoints in ``checkpoint_dir`` for one run over the file-backed table ``source``.

    Each stage attempt writes its own table, which is committed only once a marker points to it.
    Interrupted attempts are therefore never read, and nothing is overwritten or deleted. A directory
    created for different input files is rejected. Code changes do not invalidate checkpoints.
    """

    def __init__(self, checkpoint_dir: str, source: DataFrame):
        self._spark = source.sparkSession
        self._folder = checkpoint_dir
        marker_path = f"{checkpoint_dir}/source"
        digest = _files_digest(source)
        if not exists(self._spark, marker_path):
            write_bytes_atomically(self._spark, marker_path, digest)
        elif read_bytes(self._spark, marker_path) != digest:
            raise InputError(
                f"{checkpoint_dir} holds the stages of other input files; take a new folder"
            )

    def read_or_compute(
        self, stage_name: str, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the stage's output, calling ``compute`` only if it has no committed checkpoint."""
        marker_path = f"{self._folder}/finished/{stage_name}"
        if not exists(self._spark, marker_path):
            attempt_id = f"{stage_name}-{uuid.uuid4().hex}"
            write_stage(self._spark, compute, f"{self._folder}/{attempt_id}")
            write_bytes_atomically(self._spark, marker_path, attempt_id.encode())
        committed_attempt_id = read_bytes(self._spark, marker_path).decode()
        return read_parquet(self._spark, f"{self._folder}/{committed_attempt_id}")


def _files_digest(df: DataFrame) -> bytes:
    """Fingerprint the input files from their metadata, without reading any data columns.

    The digest changes when a file containing rows is added, removed or rewritten.
    """
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    file_hashes = df.select(F.xxhash64(*metadata_cols).alias("file")).distinct()
    n_files, digest = file_hashes.agg(F.count("*"), F.bit_xor("file")).first()
    return f"{n_files} files, digest {digest}".encode()
