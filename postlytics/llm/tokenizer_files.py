"""Helpers for locating and reading the vocabulary files of pretrained tokenizers."""

import os

from pyspark.sql import SparkSession

from postlytics.errors import InputError
from postlytics.sources.storage import resolve_hadoop_path, read_bytes, require_path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Lookup tables built from the file are broadcast, so this also limits the broadcast size.
MAX_FILE_BYTES = 64 * 2**20


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise InputError(f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return f"{directory.rstrip('/')}/{name}"


def read_tokenizer_file(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a URI or a local path on the driver."""
    uri = path if "://" in path else f"file://{os.path.abspath(path)}"
    file_system, hadoop_path = resolve_hadoop_path(spark, require_path(spark, uri))
    if file_system.getFileStatus(hadoop_path).getLen() > MAX_FILE_BYTES:
        raise InputError(
            f"tokenizer file is larger than {MAX_FILE_BYTES} bytes: {path}"
        )
    return read_bytes(spark, uri)
