"""A cache of values computed per distinct word, local to each Python worker."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postlytics.llm.batches import as_list

# Cache size limit per worker. Does not affect results.
MAX_CACHE_BYTES = 48 * 2**20

_WORDS_PER_CALL = 8192


def get_or_compute(
    distinct_words: pa.Array,
    compute: Callable[[list[str]], pa.Array],
    value_type: pa.DataType,
    cache: list[pa.RecordBatch],
) -> pa.Array:
    """Return the value for each of ``distinct_words``, computing only those missing from ``cache``.

    A Python worker deserializes a broadcast variable only once, so broadcasting an empty list
    provides a cache shared by all of that worker's tasks.
    """
    schema = pa.schema({"word": distinct_words.type, "value": value_type})
    cached = pa.Table.from_batches(cache, schema)
    indices = pc.index_in(cached["word"], distinct_words)
    hit_indices = indices.drop_null().to_numpy()
    miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
    value_chunks = cached["value"].filter(indices.is_valid()).chunks
    remaining_bytes = MAX_CACHE_BYTES - cached.nbytes
    for start in range(0, len(miss_indices), _WORDS_PER_CALL):
        word_batch = distinct_words.take(miss_indices[start : start + _WORDS_PER_CALL])
        value_chunks.append(compute(as_list(word_batch)))
        remaining_bytes -= word_batch.nbytes + value_chunks[-1].nbytes
        if remaining_bytes > 0:
            cache.append(pa.record_batch([word_batch, value_chunks[-1]], schema))
    values = pa.chunked_array(value_chunks, value_type).combine_chunks()
    return values.take(np.argsort(np.concatenate([hit_indices, miss_indices])))
