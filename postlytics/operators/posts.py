"""Post deduplication, schema mapping, cleaning and sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.functions.entities import extract_hashtags, extract_urls, hashtag_set
from postlytics.functions.text import MIN_USEFUL_LENGTH, clean_text, is_long_enough
from postlytics.functions.times import parse_post_time
from postlytics.operators.frames import with_column_once
from postlytics.operators.ordering import first_rows

LABELING_BUDGET = 1500
SEED = 42
LINE_POSITION = "line_place"


def fetch_order(posts: DataFrame) -> Column:
    """Return the sort key for a post's versions: collection time, then dump line if available."""
    if LINE_POSITION in posts.columns:
        return F.struct("collected_at", LINE_POSITION)
    return F.col("collected_at")


def latest_versions(posts: DataFrame, *columns: str, **derived: Column) -> DataFrame:
    """Return ``id_str``, ``columns`` and the ``derived`` columns of each post's latest version.

    Columns are derived and versions are partially aggregated before the shuffle, so neither wide
    rows nor frequently fetched posts inflate it.
    """
    projected = posts.withColumn("_fetched", fetch_order(posts)).withColumns(derived)
    latest_values = [
        F.max_by(name, "_fetched").alias(name) for name in (*columns, *derived)
    ]
    return projected.groupBy("id_str").agg(*latest_values)


def latest_hashtags(posts: DataFrame, *columns: str, **derived: Column) -> DataFrame:
    """Return ``latest_versions`` with each post's distinct lowercase ``hashtags``."""
    return latest_versions(posts, *columns, hashtags=hashtag_set(), **derived)


def with_cleaned_text(posts: DataFrame) -> DataFrame:
    """Replace ``full_text`` with ``cleaned_text``."""
    return with_column_once(posts, "cleaned_text", clean_text("full_text")).drop(
        "full_text"
    )


def filter_min_length(
    cleaned: DataFrame, longer_than: int = MIN_USEFUL_LENGTH
) -> DataFrame:
    """Keep rows whose ``cleaned_text`` has more than ``longer_than`` code points."""
    return cleaned.filter(is_long_enough("cleaned_text", longer_than))


def usable_rows(posts: DataFrame) -> DataFrame:
    """Clean the text and keep rows whose ``cleaned_text`` is long enough."""
    return filter_min_length(with_cleaned_text(posts))


def usable_posts(posts: DataFrame, *columns: str, **derived: Column) -> DataFrame:
    """Apply ``usable_rows`` to each post's latest version, with no fallback to older versions."""
    return usable_rows(latest_versions(posts, "full_text", *columns, **derived))


def is_post(record: Column) -> Column:
    """Return whether a parsed dump record has a non-empty post id; false for notices and null."""
    return F.coalesce(record["id_str"] != "", F.lit(False))


def typed_post(record: Column) -> list[Column]:
    """Map a parsed dump record to the columns of the typed post table."""
    return [
        record["id_str"].alias("id_str"),
        parse_post_time(record["created_at"]).alias("created_at"),
        record["user"]["id"].alias("user_id"),
        record["full_text"].alias("full_text"),
        record["lang"].alias("lang"),
        extract_hashtags(record["entities"]).alias("hashtags"),
        extract_urls(record["entities"]).alias("urls"),
        record["repost_count"].alias("repost_count"),
        record["favorite_count"].alias("favorite_count"),
    ]


def limit_rows(cleaned: DataFrame, n: int = LABELING_BUDGET) -> DataFrame:
    """Return the first ``n`` rows, ordered by id and text so the result is deterministic."""
    return first_rows(cleaned, n, ["id_str", "cleaned_text"])


def sample_rows(
    posts: DataFrame, n: int = LABELING_BUDGET, seed: int = SEED
) -> DataFrame:
    """Sample ``n`` posts uniformly by taking those with the lowest seeded hash of their id.

    Takes one pass, needs no count, and does not depend on row order or partitioning.
    """
    return first_rows(posts, n, [F.xxhash64(F.lit(seed), "id_str"), "id_str"])
