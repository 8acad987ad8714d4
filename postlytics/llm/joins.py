"""Joining a corpus to a lookup table without moving its texts, where the table's size allows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.operators.skew import ROW_OVERHEAD_BYTES

BROADCAST_LIMIT_BYTES = 32 * 2**20

# A Bloom filter is a table of at most this many 64-bit words, which bounds its broadcast.
MAX_FILTER_WORDS = 2**22

# At the first load about 1% of the other rows pass the filter, and at the second nearly half.
KEYS_PER_WORD = 4
MAX_KEYS_PER_WORD = 32

_BITS_PER_KEY = 3
_PLACE_WIDTH = 6


def fits_broadcast(stored: DataFrame) -> bool:
    """Whether a stored table is within ``BROADCAST_LIMIT_BYTES``. This runs a job."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + ROW_OVERHEAD_BYTES
    return (stored.select(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """The table, marked for broadcast if it fits.

    A larger one is joined by a shuffle. Being stored, it has no aggregate below the join, so
    adaptive execution can split the partitions of hot keys.
    """
    return F.broadcast(stored) if fits_broadcast(stored) else stored


def rows_among(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is in a stored table; a null key is in none. This runs jobs.

    Keys that fit are broadcast. Beyond that, only the rows that pass their Bloom filter are
    shuffled, and all rows once there are too many keys for a filter. The result is always exact.
    """
    keys = stored.select(key)
    if fits_broadcast(keys):
        return rows.join(F.broadcast(keys), key, "left_semi")
    passed, _ = split_by_bloom_filter(rows, keys, key)
    return passed.join(keys, key, "left_semi")


def rows_not_among(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The ``rows`` that ``rows_among`` leaves out, found the same way. This runs jobs."""
    keys = stored.select(key)
    if fits_broadcast(keys):
        return rows.join(F.broadcast(keys), key, "left_anti")
    passed, cleared = split_by_bloom_filter(rows, keys, key)
    return passed.join(keys, key, "left_anti").unionByName(cleared)


def split_by_bloom_filter(
    rows: DataFrame, stored: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` that ``probe_rows`` passes, and those that it clears. This runs a job."""
    probed = flag_bloom_matches(rows, stored, key, "_passes")
    passes = F.col("_passes")
    return probed.filter(passes).drop("_passes"), probed.filter(~passes).drop("_passes")


def flag_bloom_matches(
    rows: DataFrame, stored: DataFrame, key: str, flag: str
) -> DataFrame:
    """``rows`` with a column ``flag``, false only if their ``key`` is not in a stored table.

    All bits of a key lie in one word of the filter, so a row takes one lookup (Putze, Sanders and
    Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). This runs a job.
    """
    n_keys = stored.count()
    if n_keys > MAX_KEYS_PER_WORD * MAX_FILTER_WORDS:
        return rows.withColumn(flag, F.lit(True))
    n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    *places, rest = (
        F.shiftrightunsigned(F.xxhash64(key), _PLACE_WIDTH * n)
        for n in range(_BITS_PER_KEY + 1)
    )
    word = (rest % n_words).alias("_word")
    own_bits = reduce(_set_bit, places, F.lit(0))
    words = stored.groupBy(word).agg(F.bit_or(own_bits).alias("_bits"))
    probed = rows.select("*", word).join(F.broadcast(words), "_word", "left")
    passes = F.col("_bits").bitwiseAND(own_bits).eqNullSafe(own_bits)
    return probed.withColumn(flag, passes).drop(*words.columns)


def _set_bit(bits: Column, place: Column) -> Column:
    shift = (place % 2**_PLACE_WIDTH).cast("int")
    return bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), shift))
