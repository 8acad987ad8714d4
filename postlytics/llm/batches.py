"""Apply vectorized functions to a text column in size-bounded slices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.columns import ColumnOrName, as_column

SLICE_BYTES = 4 * 2**20

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark ends a batch only after exceeding the limit. The headroom lets most batches fit one slice.
BATCH_BYTES = SLICE_BYTES * 7 // 8

Converter = Callable[[pa.Array], pa.Array]


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def to_valid_utf8(text: ColumnOrName) -> Column:
    """Apply ``text_or_empty`` and replace invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(text_or_empty(text))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice, unless the session already sets a batch size.

    Both the JVM and the Python worker hold each batch off-heap. The setting is left on the session
    because Spark only reads it at execution time. It does not affect results.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def map_texts(
    text: ColumnOrName, create_converter: Callable[[], Converter], return_type: str
) -> Column:
    """Map each text to a ``return_type`` value with an Arrow UDF, treating null as empty.

    ``create_converter`` runs once per task and returns the function that converts a slice of texts.
    Also calls ``configure_arrow_batch_size`` on the active session.
    """
    configure_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(return_type)
    def convert_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = create_converter()
        for texts in batches:
            for row_slice in bounded_slices(pc.binary_length(texts).to_numpy()):
                yield convert(texts[row_slice])

    return convert_texts(to_valid_utf8(text))


def bounded_slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``. An oversized row gets its own slice.

    Unused memory is released after each slice is processed, before the next is yielded.
    """
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        limit_index = np.searchsorted(
            end_offsets, end_offsets[start] - sizes[start] + limit, side="right"
        )
        stop = max(start + 1, int(limit_index))
        yield slice(start, stop)
        release_memory()
        start = stop


def release_memory() -> None:
    """Release unused pool memory to the operating system.

    Arrow and NumPy retain freed memory in separate pools, and Python workers are reused across
    tasks, so a worker would otherwise hold the sum of both peaks for the rest of the job.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets (each start, then the final end)."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from bytes and offsets. Inverse of ``to_byte_buffers``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
