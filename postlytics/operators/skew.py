"""Skew-aware joins and row numbering for tables with hot keys or heavily duplicated rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 100_000
BROADCAST_LIMIT_BYTES = 128 * 2**20
ROW_OVERHEAD_BYTES = 32

# Caps the broadcast in salted_join at this many keys, two longs each. Any remaining key is
# joined unsalted and accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000

# More salts would replicate lookup rows further without improving task balance.
SALTS_PER_TASK = 4

# A hash join cannot spill. This many narrow rows take about half of BROADCAST_LIMIT_BYTES.
HASHED_ROWS_PER_TASK = 500_000


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Perform an inner or left equi-join, salting hot keys in ``facts`` to spread them over tasks.

    Only the ``lookup`` rows for hot keys are replicated. This also handles skewed joins that
    adaptive query execution cannot split, such as those with an aggregate on one side. ``facts``
    is scanned twice; the first scan reads only the join key.
    """
    hot_keys = _hot_keys(facts, key, rows_per_task)

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", F.xxhash64(key)).join(hot_keys, "_hash", "left")

    n_salts = F.coalesce("_salts", F.lit(1))
    # Unlike a random salt, this one is deterministic across task retries.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *facts.columns), n_salts)
    exploded_salt = F.explode(F.sequence(F.lit(0).cast("bigint"), n_salts - 1))
    left = with_salt_count(facts).select(*facts.columns, salt.alias("_salt"))
    right = with_salt_count(lookup).select(
        *lookup.columns, exploded_salt.alias("_salt")
    )
    return left.join(right, [key, "_salt"], how).drop("_salt")


def join_partitioned(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    hash_limit: int = HASHED_ROWS_PER_TASK,
) -> DataFrame:
    """Join narrow, possibly skewed ``facts`` to a ``lookup`` already partitioned by ``key``.

    A plain ``salted_join`` would reshuffle all of ``lookup``. Instead, hot keys, if any, go through
    a separate salted join that rescans both sides, and the other rows keep their partitioning.

    Triggers a Spark job to count ``facts``. Up to ``hash_limit`` rows per shuffle partition, it is
    the build side of a shuffled hash join; above that, a sort-merge join is used.
    """
    hot_keys = _hot_keys(facts, key, rows_per_task)
    is_hot = F.xxhash64(key) == F.col("_hash")
    hot_facts, hot_lookup = (
        df.join(hot_keys, is_hot, "left_semi") for df in (facts, lookup)
    )
    hot_joined = salted_join(hot_facts, hot_lookup, key, how, rows_per_task)
    non_hot_facts = facts.join(hot_keys, is_hot, "left_anti")
    if facts.count() <= hash_limit * _num_shuffle_partitions(facts):
        non_hot_facts = non_hot_facts.hint("shuffle_hash")
    return non_hot_facts.join(lookup, key, how).unionByName(hot_joined)


def filter_by_keys(
    facts: DataFrame,
    keys: DataFrame,
    key: str,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Filter ``facts`` to rows whose string ``key`` appears in the materialized ``keys`` table.

    Triggers a Spark job to estimate the size of ``keys``. Within ``broadcast_limit``, the keys are
    broadcast to avoid shuffling ``facts``; otherwise a salted join is used.
    """
    n_bytes = keys.agg(F.sum(F.octet_length(key) + ROW_OVERHEAD_BYTES)).first()[0] or 0
    if n_bytes <= broadcast_limit:
        return facts.join(F.broadcast(keys.select(key)), key, "left_semi")
    return salted_join(facts, keys.select(key).distinct(), key)


def number_duplicates(
    df: DataFrame, col_name: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Add ``col_name``, a zero-based index within each group of duplicates, to make rows unique.

    Duplicates are collapsed to a count before the shuffle and expanded in chunks afterwards, so
    no single task receives or produces every copy of a heavily duplicated row.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    is_hot = F.col("_copies") > rows_per_task
    zero = F.lit(0).cast("bigint")
    chunk_starts = F.sequence(zero, F.col("_copies") - 1, F.lit(rows_per_task))
    hot_chunks = (
        row_counts.filter(is_hot)
        .withColumn("_first", F.explode(chunk_starts))
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    chunks = (
        row_counts.filter(~is_hot).withColumn("_first", zero).unionByName(hot_chunks)
    )
    chunk_end = F.least(F.col("_first") + rows_per_task, "_copies") - 1
    return chunks.select(
        *df.columns, F.explode(F.sequence("_first", chunk_end)).alias(col_name)
    )


def _hot_keys(facts: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """Return a broadcast ``(_hash, _salts)`` table of keys with over ``rows_per_task`` rows."""
    n_tasks = _num_shuffle_partitions(facts)
    required_salts = F.ceil(F.count("*") / rows_per_task)
    return F.broadcast(
        facts.groupBy(F.xxhash64(key).alias("_hash"))
        .agg(F.least(required_salts, F.lit(SALTS_PER_TASK * n_tasks)).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), "_hash")
        .limit(MAX_HOT_KEYS)
    )


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
