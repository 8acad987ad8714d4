"""Plans that read archived source files and round-trip data through the file writers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators.labels import split_label_errors
from postlytics.operators.profiling import null_profile
from postlytics.plans.entities import posts_with_both_entities
from postlytics.plans.inputs import export_archive, restore_archive
from postlytics.plans.text import frequent_terms
from postlytics.sources import counts, dumps, tables
from postlytics.sources.lines import scan_text
from postlytics.sources.scratch import scratch_path


def dump_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values for each dump field, using an inferred schema."""
    records = dumps.scan_json_inferred(
        spark, export_archive(spark, data_dir, "post_lines")
    )
    return null_profile(records).select("column_name", "n_missing", "null_pct")


def dump_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ID and text of each dump record without parsing the other fields."""
    schema = dumps.project_post_schema("id_str", "full_text")
    return dumps.scan_json_projected(
        spark, export_archive(spark, data_dir, "post_lines"), schema
    )


def dump_file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that are and are not valid JSON objects in each dump file."""
    dump_path = restore_archive(spark, data_dir, "post_lines")
    parsed = dumps.scan_json_tolerant(
        spark, dump_path, dumps.project_post_schema("id_str")
    )
    return parsed.groupBy("file_name").agg(
        F.count("record").alias("n_good"), F.count_if(F.isnull("record")).alias("n_bad")
    )


def text_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived text files and read all their lines."""
    return scan_text(spark, restore_archive(spark, data_dir, "text_lines"))


def count_file_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read token-count pairs from the count files, skipping malformed lines."""
    return counts.scan_counts_tsv(
        spark, export_archive(spark, data_dir, "count_lines"), strict=False
    )


def checked_labeled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labeled posts and validate that the columns required for training exist."""
    return tables.scan_labeled_parquet(
        spark, tables.table_path(data_dir, "labeled_posts")
    )


def saved_entity_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the entity list for stored posts with both hashtags and URLs, and read it back."""
    path = scratch_path(spark, "entity-list")
    counts.write_entity_list(posts_with_both_entities(spark, data_dir), path)
    return scan_text(spark, path).select("line")


def saved_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the frequent terms as TSV count files and read them back in strict mode."""
    path = scratch_path(spark, "term-counts")
    counts.write_counts_tsv(frequent_terms(spark, data_dir), path)
    return counts.scan_counts_tsv(spark, path)


def saved_labeled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labeled posts to Parquet, excluding error rows, and read them back."""
    succeeded, _ = split_label_errors(checked_labeled_posts(spark, data_dir))
    path = scratch_path(spark, "labeled")
    written = tables.write_labeled_parquet(succeeded, path)
    return tables.scan_labeled_parquet(spark, path) if written else succeeded
