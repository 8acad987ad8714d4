"""Exact deduplication: a fingerprint exchange finds suspects, and only their texts are compared.

Two texts are equal if they are the same bytes once all ASCII white space is deleted, so null,
empty and blank texts form one group. Of a group, the row with the most code points stays, then the
one with the smallest id, null ids last. Of rows that still tie, such as repeated ones, exactly one
stays. Texts of any length are compared whole, and an empty table gives an empty result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.functions.columns import ColumnOrName
from postlytics.llm.batches import text_or_empty
from postlytics.llm.fingerprints import FALSE_ALARM_RATE, flag_duplicate_candidates
from postlytics.operators.skew import salted_join
from postlytics.sources.scratch import materialize

WHITE_SPACE = " \t\n\v\f\r"

# Rows hold whole texts, so a group of copies is split far sooner than a group of narrow rows.
COPIES_PER_SLICE = 100


def remove_white_space(text: ColumnOrName) -> Column:
    """The form in which texts are compared."""
    return reduce(
        lambda rest, char: F.replace(rest, F.lit(char)),
        WHITE_SPACE,
        text_or_empty(text),
    )


def find_exact_duplicate_groups(
    docs: DataFrame, false_alarm_rate: float = FALSE_ALARM_RATE
) -> DataFrame:
    """For every row: ``doc_id, keep_id, group_size, kept, text_sha256``. This runs jobs.

    ``keep_id`` is the id of the row that stays, and the digest is that of the compared form.
    ``false_alarm_rate`` trades the size of fingerprints against needless comparisons, and changes
    no result.
    """
    rows = docs.select(
        "doc_id",
        _dedup_sort_key().alias("rank"),
        remove_white_space("text").alias("form"),
    )
    screened = flag_duplicate_candidates(rows, F.col("form"), false_alarm_rate).select(
        "doc_id",
        F.sha2("form", 256).alias("text_sha256"),
        F.col("rank").withField("row", F.monotonically_increasing_id()).alias("rank"),
        F.when(F.col("is_suspect"), F.col("form")).alias("form"),
        "is_suspect",
    )
    screened = materialize(screened, "screened")
    suspects = screened.filter("is_suspect")
    groups = suspects.groupBy("form").agg(
        F.min("rank").alias("best"), F.count("*").alias("size")
    )
    verified = salted_join(suspects, groups, "form", rows_per_task=COPIES_PER_SLICE)
    alone = screened.filter(~F.col("is_suspect")).withColumns(
        {"best": F.col("rank"), "size": F.lit(1).cast("long")}
    )
    return verified.unionByName(alone).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("rank.row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, false_alarm_rate: float = FALSE_ALARM_RATE
) -> DataFrame:
    """The row that stays of each group, with all the columns of ``docs``. This runs jobs.

    Each task reduces its copies of a text to one before the shuffle.
    """
    rows = docs.select(F.struct("*").alias("row"), _dedup_sort_key().alias("rank"))
    form = remove_white_space("row.text")
    screened = materialize(
        flag_duplicate_candidates(rows, form, false_alarm_rate), "screened"
    )
    best = (
        screened.filter("is_suspect")
        .groupBy(form)
        .agg(F.min_by("row", "rank").alias("row"))
    )
    return (
        screened.filter(~F.col("is_suspect"))
        .select("row.*")
        .union(best.select("row.*"))
    )


def _dedup_sort_key() -> Column:
    """Sorts the rows of a group so that the one to keep comes first."""
    return F.struct(
        (-F.length(text_or_empty("text"))).alias("shortness"),
        F.col("doc_id").isNull().alias("lacks_id"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
