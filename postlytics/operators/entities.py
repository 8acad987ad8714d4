"""Flattening, filtering and counting the hashtags and URLs in posts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions.entities import (
    HASHTAG,
    URL,
    extract_hashtags,
    extract_urls,
    hashtags_in_text,
    extract_raw_hashtags,
    extract_raw_urls,
    urls_in_text,
)

HISTOGRAM_BINS = 50


def with_entity_lists(posts: DataFrame) -> DataFrame:
    """Replace ``entities`` with the array columns ``hashtags`` and ``urls``."""
    entity_lists = F.struct(
        extract_hashtags().alias("hashtags"), extract_urls().alias("urls")
    )
    return posts.select("*", F.inline(F.array(entity_lists))).drop("entities")


def has_both_entities() -> Column:
    """Return whether ``hashtags`` and ``urls`` are both non-empty."""
    return (F.size("hashtags") > 0) & (F.size("urls") > 0)


def filter_both_entities(df: DataFrame) -> DataFrame:
    """Keep rows where both ``hashtags`` and ``urls`` are non-empty."""
    return df.filter(has_both_entities())


def filter_any_entity(df: DataFrame) -> DataFrame:
    """Keep rows where ``hashtags`` or ``urls`` is non-empty."""
    return df.filter(F.size("hashtags") + F.size("urls") > 0)


def explode_entities(
    posts: DataFrame, *keep_cols: str, lowercase: bool = True
) -> DataFrame:
    """Explode ``entities`` into one ``(*keep_cols, kind, pos, entity, token)`` row per occurrence.

    ``pos`` is the index in the original array and ``token`` is the key used for counting.
    """
    occurrences = _explode_kinds(
        posts, keep_cols, extract_raw_hashtags(), extract_raw_urls(), "entity"
    )
    token = F.lower("entity") if lowercase else F.col("entity")
    return occurrences.filter(F.col("entity") != "").withColumn("token", token)


def explode_text_entities(posts: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``(*keep_cols, kind, pos, token)`` for each hashtag and URL found in ``full_text``."""
    hashtags = hashtags_in_text("full_text")
    urls = urls_in_text("full_text")
    return _explode_kinds(posts, keep_cols, hashtags, urls, "token")


def entity_counts(posts: DataFrame, lowercase: bool = True) -> DataFrame:
    """Return ``(token, n)`` occurrence counts, with hashtags and URLs sharing one key space."""
    occurrences = explode_entities(posts, lowercase=lowercase)
    return occurrences.groupBy("token").agg(F.count("*").alias("n"))


def entity_counts_by_kind(posts: DataFrame) -> DataFrame:
    """Return ``(kind, token, n)`` occurrence counts, with hashtags and URLs counted separately."""
    return explode_entities(posts).groupBy("kind", "token").agg(F.count("*").alias("n"))


def compare_count_routes(posts: DataFrame) -> DataFrame:
    """Compare each token's total count to its case variants in posts with both entity kinds."""
    flagged = posts.withColumn(
        "both", (F.size(extract_hashtags()) > 0) & (F.size(extract_urls()) > 0)
    )
    spelling_counts = (
        explode_entities(flagged, "both")
        .groupBy("token", F.when(F.col("both"), F.col("entity")).alias("spelling"))
        .agg(F.count("*").alias("n"))
    )
    has_both_kinds = F.col("spelling").isNotNull()
    sort_key = F.when(has_both_kinds, F.struct(-F.col("n"), "spelling"))
    return spelling_counts.groupBy("token").agg(
        F.sum("n").alias("n_all"),
        F.sum(F.when(has_both_kinds, F.col("n")).otherwise(0)).alias("n_both"),
        F.count("spelling").alias("n_spellings"),
        F.min(sort_key)["spelling"].alias("top_spelling"),
    )


def entities_per_post_histogram(df: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build equal-width histograms of the ``hashtags`` and ``urls`` sizes, including empty bins.

    Posts are counted per size in one pass; the bins are then derived from that small aggregate.
    """
    sizes = F.create_map(F.lit(HASHTAG), F.size("hashtags"), F.lit(URL), F.size("urls"))
    size = F.col("size").cast("bigint")
    low = F.col("low")
    high = F.col("high")
    kind_window = Window.partitionBy("kind")
    bin_index = F.least(
        F.call_function("div", bins * (size - low), high - low), F.lit(bins - 1)
    )
    size_counts = (
        df.select(F.explode(sizes).alias("kind", "size"))
        .groupBy("kind", "size")
        .count()
        .withColumns(
            {
                "low": F.min(size).over(kind_window),
                "high": F.max(size).over(kind_window),
            }
        )
        .withColumn("own_bin", F.when(low < high, bin_index).otherwise(bins // 2))
    )
    # If all sizes are equal, use a range of width 1 centred on that value.
    start = F.when(low < high, low).otherwise(low - 0.5)
    width = F.greatest(high - low, F.lit(1))
    count_in_bin = F.when(F.col("bin") == F.col("own_bin"), F.col("count")).otherwise(0)
    return (
        size_counts.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .groupBy(
            "kind",
            "bin",
            (start + F.col("bin") * width / bins).alias("bin_low"),
            (start + (F.col("bin") + 1) * width / bins).alias("bin_high"),
        )
        .agg(F.sum(count_in_bin).alias("n_posts"))
    )


def _explode_kinds(
    posts: DataFrame,
    keep_cols: tuple[str, ...],
    hashtags: Column,
    urls: Column,
    output_col: str,
) -> DataFrame:
    by_kind = F.stack(F.lit(2), F.lit(HASHTAG), hashtags, F.lit(URL), urls)
    stacked = posts.select(*keep_cols, by_kind.alias("kind", "items"))
    return stacked.select(
        *keep_cols, "kind", F.posexplode("items").alias("pos", output_col)
    )
