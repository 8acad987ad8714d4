"""Pack tokenized documents into training sequences using bounded-space online bin packing.

Each partition keeps a bounded number of windows (bins) open. Pieces are placed by best fit; if no
window has room, the fullest is evicted (Csirik and Johnson, "Bounded Space On-Line Bin
Packing: Best Is Better than First", 2001). Only windows that remain open are shuffled.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postlytics.errors import InputError
from postlytics.functions.columns import floor_div
from postlytics.llm.batches import (
    bounded_slices,
    configure_arrow_batch_size,
    to_valid_utf8,
)
from postlytics.llm.tokenizing import ID_BYTES, TextTokenizer
from postlytics.operators.frames import union_all
from postlytics.sources.scratch import materialize

SEQUENCE_LENGTH = 1024
OPEN_WINDOWS = 256
MERGE_FAN_IN = 8

_MAX_LEVELS = 64
_WINDOWS_PER_BATCH = 512
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_WINDOW_SCHEMA = pa.schema(
    {
        "is_open": pa.bool_(),
        "tokens": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)


class Piece(NamedTuple):
    """A slice of ``length`` token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    tokens: bytes


Window = list[Piece]


class OpenWindows:
    """Best-fit packer holding at most ``limit`` open windows, sorted from fullest to emptiest."""

    def __init__(self, capacity: int, limit: int):
        self.windows: list[Window] = []
        self._room: list[int] = []
        self._capacity, self._limit = capacity, limit

    def place(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Place each piece by best fit, yielding windows as they fill up or are evicted."""
        for piece in pieces:
            best_index = bisect_left(self._room, piece.length)
            remaining, window = (
                self._take(best_index)
                if best_index < len(self._room)
                else (self._capacity, [])
            )
            window.append(piece)
            remaining -= piece.length
            if not remaining:
                yield window
                continue
            if len(self.windows) == self._limit:
                yield self._take(0)[1]
            insert_index = bisect_left(self._room, remaining)
            self._room.insert(insert_index, remaining)
            self.windows.insert(insert_index, window)

    def _take(self, index: int) -> tuple[int, Window]:
        return self._room.pop(index), self.windows.pop(index)


def pack_documents(
    docs: DataFrame,
    tokenizer: TextTokenizer,
    eos_id: int,
    length: int = SEQUENCE_LENGTH,
    open_windows: int = OPEN_WINDOWS,
    fan_in: int = MERGE_FAN_IN,
) -> DataFrame:
    """Pack documents into rows of ``sequence_id, n_tokens, tokens, pieces``. Triggers Spark jobs.

    Each document is tokenized and terminated with ``eos_id``. Only those longer than ``length`` are
    split, into full sequences and a remainder. ``tokens`` holds little-endian 32-bit ids, padded to
    ``length`` with ``eos_id`` unless ``n_tokens`` is a power of two. Each entry in ``pieces`` has the
    ``doc_id``, ``start``, ``length`` and ``doc_tokens`` of a ``Piece``, plus its sequence ``offset``.

    Null and empty texts produce only the EOS token. All rows are packed, including duplicates and
    rows with a null id; empty input produces no sequences. Best-fit ties go to the most recently
    used window. Sequence ids are unique but not consecutive, and which pieces share a sequence
    depends on the input partitioning.
    """
    if length < 1 or open_windows < 1 or fan_in < 2:
        raise InputError(
            "packing needs a length, an open window and a fan-in of at least 2"
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = OpenWindows(length, open_windows)
        pieces = _split_documents(batches, tokenizer, eos_id, length)
        yield from _to_record_batches(packer.place(pieces), is_open=False)
        yield from _to_record_batches(packer.windows, is_open=True)

    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), to_valid_utf8("text"))
    packed = texts.mapInArrow(pack_partition, from_arrow_schema(_WINDOW_SCHEMA))
    levels = [
        _materialize_windows(
            packed.withColumn("origin", F.spark_partition_id()), level=0
        )
    ]
    while (
        max_origin := levels[-1].where("is_open").agg(F.max("origin")).first()[0]
    ) is not None:
        max_open = open_windows if max_origin >= fan_in else 0
        merged = _repack_open_windows(
            levels[-1].where("is_open"), length, fan_in, max_open
        )
        levels.append(_materialize_windows(merged, len(levels)))

    closed = union_all(*levels).where(~F.col("is_open"))
    n_tokens = floor_div(F.octet_length("tokens"), ID_BYTES)
    padded = F.concat("tokens", _padding(n_tokens, length, eos_id)).alias("tokens")
    return closed.select("sequence_id", n_tokens.alias("n_tokens"), padded, "pieces")


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id`` and ``tokens`` slice."""
    pieces = sequences.select("sequence_id", F.inline("pieces"), "tokens")
    first_byte = ID_BYTES * F.col("offset") + 1
    n_bytes = ID_BYTES * F.col("length")
    return pieces.withColumn("tokens", F.substring("tokens", first_byte, n_bytes))


def _split_documents(
    batches: Iterable[pa.RecordBatch],
    tokenizer: TextTokenizer,
    eos_id: int,
    length: int,
) -> Iterator[Piece]:
    encode = tokenizer.encoder()
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    for doc_ids, texts in (batch.columns for batch in batches):
        for row_slice in bounded_slices(pc.binary_length(texts).to_numpy()):
            for doc_id, token_ids in zip(
                doc_ids[row_slice].to_pylist(), encode(texts[row_slice]), strict=True
            ):
                tokens = token_ids.values.to_numpy().astype("<u4").tobytes() + eos_bytes
                n_tokens = len(tokens) // ID_BYTES
                for start in range(0, n_tokens, length):
                    chunk = tokens[ID_BYTES * start : ID_BYTES * (start + length)]
                    yield Piece(doc_id, start, len(chunk) // ID_BYTES, n_tokens, chunk)


def _repack_open_windows(
    partial_windows: DataFrame, length: int, fan_in: int, max_open: int
) -> DataFrame:
    """Repack the open windows from each group of ``fan_in`` source partitions, longest piece first.

    Only the ``max_open`` emptiest windows stay open for the next level, which limits each task
    there to ``fan_in * max_open`` windows.
    """

    def repack(group_key: tuple, windows: pa.Table) -> pa.Table:
        pieces = [
            piece for window in windows.to_pylist() for piece in _unpack_window(window)
        ]
        pieces.sort(key=lambda piece: (-piece.length, piece.doc_id or 0, piece.tokens))
        packer = OpenWindows(length, len(pieces))
        closed = list(packer.place(pieces))
        n_to_close = max(0, len(packer.windows) - max_open)
        batches = [
            *_to_record_batches(closed + packer.windows[:n_to_close], is_open=False),
            *_to_record_batches(packer.windows[n_to_close:], is_open=True),
        ]
        merged = pa.Table.from_batches(batches)
        return merged.append_column("origin", pa.repeat(group_key[0], len(merged)))

    groups = partial_windows.withColumn("origin", floor_div("origin", fan_in)).groupBy(
        "origin"
    )
    return groups.applyInArrow(
        repack, from_arrow_schema(_WINDOW_SCHEMA).add("origin", "long")
    )


def _to_record_batches(
    windows: Iterable[Window], is_open: bool
) -> Iterator[pa.RecordBatch]:
    def build_piece_metadata(window: Window) -> list[tuple]:
        offsets = accumulate((piece.length for piece in window), initial=0)
        return [
            (*piece[:-1], offset)
            for piece, offset in zip(window, offsets, strict=False)
        ]

    for batch in batched(windows, _WINDOWS_PER_BATCH):
        tokens = [b"".join(piece.tokens for piece in window) for window in batch]
        columns = [
            [is_open] * len(batch),
            tokens,
            list(map(build_piece_metadata, batch)),
        ]
        yield pa.record_batch(columns, schema=_WINDOW_SCHEMA)


def _unpack_window(window: dict) -> Iterator[Piece]:
    for doc_id, start, length, doc_tokens, offset in map(dict.values, window["pieces"]):
        tokens = window["tokens"][ID_BYTES * offset : ID_BYTES * (offset + length)]
        yield Piece(doc_id, start, length, doc_tokens, tokens)


def _materialize_windows(windows: DataFrame, level: int) -> DataFrame:
    sequence_id = F.monotonically_increasing_id() * _MAX_LEVELS + level
    return materialize(windows.withColumn("sequence_id", sequence_id), "windows")


def _padding(n_tokens: Column, length: int, pad_id: int) -> Column:
    n_pad_tokens = F.when(F.bit_count(n_tokens) == 1, 0).otherwise(length - n_tokens)
    pad_hex = pad_id.to_bytes(ID_BYTES, "little").hex()
    return F.unhex(F.repeat(F.lit(pad_hex), n_pad_tokens.cast("int")))
