"""Plans for hashtags and URLs in the post store. Repeated fetches are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.entities import (
    extract_hashtags,
    extract_urls,
    fill_empty_entities,
)
from postlytics.jobs import summaries
from postlytics.operators import entities, sketches
from postlytics.operators.counting import merge_counts, top_terms
from postlytics.plans.inputs import post_texts
from postlytics.sources.counts import select_valid_counts, parse_count_lines
from postlytics.sources.scratch import scratch_path
from postlytics.sources.tables import read_table, table_path

TOP_ENTITIES = 20


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each lowercased hashtag and URL."""
    return entities.entity_counts(read_table(spark, data_dir, "posts"))


def entity_counts_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each lowercased hashtag and URL, grouped by kind."""
    return entities.entity_counts_by_kind(read_table(spark, data_dir, "posts"))


def all_time_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the post store's entity counts with count files from earlier dumps."""
    prior = select_valid_counts(
        parse_count_lines(read_table(spark, data_dir, "count_lines"))
    )
    return merge_counts(
        entity_counts(spark, data_dir), prior.withColumn("token", F.lower("token"))
    )


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent hashtags and URLs."""
    return top_terms(entity_counts(spark, data_dir), TOP_ENTITIES)


def post_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each fetched post's hashtags as a string array."""
    posts = read_table(spark, data_dir, "posts")
    return posts.select("id_str", extract_hashtags().alias("hashtags"))


def post_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each fetched post's expanded URLs as a string array."""
    return read_table(spark, data_dir, "posts").select(
        "id_str", extract_urls().alias("urls")
    )


def filled_entity_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched post's hashtags and URLs, filling empty arrays with a placeholder."""
    filled_cols = {name: fill_empty_entities(name) for name in ("hashtags", "urls")}
    return _entity_lists(spark, data_dir).withColumns(filled_cols)


def posts_with_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashtag and URL arrays for posts that have either."""
    return entities.filter_any_entity(_entity_lists(spark, data_dir))


def explode_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the base table for entity queries, with one row per hashtag or URL in post metadata."""
    return entities.explode_entities(read_table(spark, data_dir, "posts"), "id_str")


def extract_entities_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per hashtag or URL from post text, ignoring entity metadata."""
    return entities.explode_text_entities(
        post_texts(spark, data_dir, "id_str"), "id_str"
    )


def posts_with_any_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts with a hashtag or URL, with counts and a placeholder in any empty array."""
    return posts_with_entities(spark, data_dir).select(
        "id_str",
        fill_empty_entities("hashtags").alias("hashtags"),
        fill_empty_entities("urls").alias("urls"),
        F.size("hashtags").alias("n_hashtags"),
        F.size("urls").alias("n_urls"),
        entities.has_both_entities().alias("has_both"),
    )


def posts_with_both_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashtag and URL arrays for posts that have both."""
    return entities.filter_both_entities(_entity_lists(spark, data_dir))


def entities_per_post_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of hashtag and URL counts per post, for posts that have both."""
    return entities.entities_per_post_histogram(
        posts_with_both_entities(spark, data_dir)
    )


def count_route_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lowercased counts for all posts to case-sensitive counts for posts with both kinds."""
    return entities.compare_count_routes(read_table(spark, data_dir, "posts"))


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct hashtag and URL counts from saved daily sketches."""
    posts_path = table_path(data_dir, "posts")
    output_path = scratch_path(spark, "daily-sketches")
    return sketches.distinct_by_day(
        summaries.sketch_entities(spark, posts_path, output_path).rows
    )


def approx_heavy_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy-hitter hashtags and URLs without counting every distinct value."""
    return sketches.heavy_hitters(
        entities.explode_entities(read_table(spark, data_dir, "posts"))
    )


def _entity_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_table(spark, data_dir, "posts")
    return entities.with_entity_lists(posts.select("id_str", "entities"))
