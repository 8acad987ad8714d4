"""Plans that ingest the dump, maintain the post store and profile both."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.columns import count_leaves
from postlytics.functions.labels import is_valid_class
from postlytics.functions.text import clean_text, is_long_enough
from postlytics.jobs import store
from postlytics.operators import profiling
from postlytics.operators.frames import (
    repartition_if_small,
    union_all,
    with_column_once,
)
from postlytics.plans.inputs import export_archive, restore_archive
from postlytics.sources.dumps import parse_lines, project_post_schema
from postlytics.sources.lines import export_lines
from postlytics.sources.scratch import scratch_path
from postlytics.sources.tables import read_table, table_path

_PREVIEW_FIELDS = {
    "id_str": "string",
    "user": "struct<id: bigint>",
    "reposted_status": "struct<id_str: string, full_text: string>",
    "entities": "struct<user_mentions: array<struct<screen_name: string>>, "
    "urls: array<struct<url: string>>>",
}


def post_store_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump into a typed table of posts, quarantining the lines that are not posts."""
    dump = restore_archive(spark, data_dir, "post_lines")
    output = scratch_path(spark, "ingest")
    posts = store.ingest_posts(
        spark, dump, f"{output}/posts", f"{output}/quarantine"
    ).rows
    return posts.select(
        "id_str", "created_at", "user_id", "full_text", "lang", "hashtags", "urls"
    )


def dump_to_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the dump to a nested table; return each row's preview fields and leaf value count."""
    dump = export_archive(spark, data_dir, "post_lines")
    output = scratch_path(spark, "dump-table")
    table = store.dump_to_table(spark, dump, output).rows

    def get_field(name: str) -> Column:
        if name not in table.columns:
            return F.lit(None).cast(_PREVIEW_FIELDS[name])
        return F.try_variant_get(
            F.to_variant_object(F.array(name)), "$[0]", _PREVIEW_FIELDS[name]
        )

    def drop_empty_items(values: Column) -> Column:
        return F.coalesce(F.filter(values, lambda value: value != ""), F.array())

    n_values = count_leaves(F.col("row"), table.schema).alias("n_values")
    df = table.withColumn("row", F.struct("*"))
    return df.select(
        *(get_field(name).alias(name) for name in _PREVIEW_FIELDS), n_values
    ).select(
        "id_str",
        F.col("user.id").alias("user_id"),
        F.col("reposted_status.id_str").alias("original_id"),
        F.col("reposted_status.full_text").alias("original_text"),
        drop_empty_items(F.col("entities.user_mentions.screen_name")).alias("mentions"),
        drop_empty_items(F.col("entities.urls.url")).alias("short_urls"),
        "n_values",
    )


def post_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dump into the post store, keeping only the latest version of each post."""
    ordered_lines = read_table(spark, data_dir, "post_lines").orderBy("line_id")
    dump = export_lines(ordered_lines, scratch_path(spark, "post_lines"))
    store_path = scratch_path(spark, "post-store")
    store.create_post_store(spark, table_path(data_dir, "posts"), store_path)
    posts = store.upsert_posts(spark, dump, store_path).rows
    return posts.select(
        "id_str", "full_text", "lang", "repost_count", "favorite_count", "outcome"
    )


def dump_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each field path and JSON type in the dump."""
    lines = repartition_if_small(
        read_table(spark, data_dir, "post_lines").select("line")
    )
    return profiling.json_path_profile(lines)


def dump_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump lines that are not a single JSON object.

    Each row includes the rejection reason so the line can be repaired or refetched.
    """
    lines = repartition_if_small(read_table(spark, data_dir, "post_lines"))
    invalid_lines = store.write_lines_by_verdict(
        lines, scratch_path(spark, "sorted-lines")
    )
    return invalid_lines.select("line_id", "file_name", "reason", "line")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values for each column of the post store."""
    profile = profiling.null_profile(read_table(spark, data_dir, "posts"))
    return profile.select("column_name", "n_missing", "null_pct")


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the post store without its mostly null columns, and profile the copy."""
    posts_path = table_path(data_dir, "posts")
    output = scratch_path(spark, "narrow-posts")
    profile = profiling.null_profile(store.narrow_table(spark, posts_path, output).rows)
    n_present = (F.col("n_rows") - F.col("n_missing")).alias("n_present")
    return profile.select("column_name", "column_index", "n_rows", n_present)


def row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each stage of dump cleaning and training data preparation."""
    lines = repartition_if_small(
        read_table(spark, data_dir, "post_lines").select("line")
    )
    parsed = parse_lines(lines, project_post_schema("full_text"))
    cleaning_funnel = profiling.row_funnel(
        with_column_once(parsed, "cleaned_text", clean_text("record.full_text")),
        {
            "lines": F.lit(True),
            "objects": F.isnotnull("record"),
            "has_text": F.isnotnull("record.full_text"),
            "cleaned": F.isnotnull("cleaned_text"),
            "long_enough": is_long_enough("cleaned_text"),
        },
    )
    training_funnel = profiling.row_funnel(
        read_table(spark, data_dir, "labeled_posts"),
        {
            "loaded": F.lit(True),
            "has_text": F.col("cleaned_text") != "",
            "has_class": is_valid_class("sentiment_label"),
        },
    )
    return union_all(
        cleaning_funnel.select(F.lit("clean").alias("job"), "*"),
        training_funnel.select(F.lit("train").alias("job"), "*"),
    )
