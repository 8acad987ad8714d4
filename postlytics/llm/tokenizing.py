"""Batch tokenization within a Spark task, encoding each distinct word only once."""

from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import SparkSession

from postlytics.errors import InputError
from postlytics.llm.batches import (
    Converter,
    as_list,
    from_byte_buffers,
    to_byte_buffers,
)
from postlytics.llm.tokenizer_files import read_tokenizer_file
from postlytics.llm.word_memory import get_or_compute
from postlytics.llm.words import split_chunks

ID_BYTES = 4

# Split these off so that a word is not re-encoded for each trailing punctuation mark.
_TRAILING_PUNCTUATION = b".,"
_CHUNKING_PROBE_TEXT = "Odd  cuts:\n\n it's 12 o'clock.\nYes, etc. \t no"


class TextTokenizer(Protocol):
    """A tokenizer that has been broadcast to the executors."""

    def encoder(self) -> Converter:
        """Return a function that maps an array of texts to token id lists. Call within a task."""


class LibraryTokenizer:
    """A ``tokenizers`` library wrapper for ``tokenizer.json`` files. Adds no special tokens."""

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = load_chunkable_tokenizer(read_tokenizer_file(spark, path))
        self._shared = spark.sparkContext.broadcast((tokenizer, []))

    def encoder(self) -> Converter:
        """See ``TextTokenizer``."""
        tokenizer, cache = self._shared.value

        def encode_chunks(chunks: list[str]) -> pa.Array:
            encoding = tokenizer.encode(
                chunks, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(chunks) + 1))
            return from_byte_buffers(
                np.array(encoding.ids, np.int32), ID_BYTES * offsets
            )

        return make_chunk_encoder(encode_chunks, cache)


def load_chunkable_tokenizer(content: bytes) -> tokenizers.Tokenizer:
    """Load a tokenizer, disable padding and truncation, and verify it supports chunked encoding."""
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    probe = split_chunks(pa.array([_CHUNKING_PROBE_TEXT]), _TRAILING_PUNCTUATION)
    chunks = as_list(probe.distinct.take(probe.codes))
    chunked_encoding = tokenizer.encode(
        chunks, is_pretokenized=True, add_special_tokens=False
    )
    if (
        chunked_encoding.ids
        != tokenizer.encode(_CHUNKING_PROBE_TEXT, add_special_tokens=False).ids
    ):
        raise InputError(
            "the tokenizer must end words at spaces and punctuation and add no prefix"
        )
    return tokenizer


def make_chunk_encoder(
    encode_chunks: Callable[[list[str]], pa.Array], cache: list[pa.RecordBatch]
) -> Converter:
    """Build a text encoder from ``encode_chunks``, which returns packed 32-bit ids per chunk."""

    def encode(texts: pa.Array) -> pa.ListArray:
        chunks = split_chunks(texts, _TRAILING_PUNCTUATION)
        encoded = get_or_compute(
            chunks.distinct, encode_chunks, pa.large_binary(), cache
        )
        data, byte_offsets = to_byte_buffers(encoded.take(chunks.codes))
        list_offsets = pa.array(byte_offsets[chunks.bounds] // ID_BYTES, pa.int32())
        return pa.ListArray.from_arrays(list_offsets, data.view(np.int32))

    return encode
