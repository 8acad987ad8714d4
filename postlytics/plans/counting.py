"""Plans that run the counting jobs on archived files and the post store."""

from pyspark.sql import DataFrame, SparkSession

from postlytics.jobs import counting
from postlytics.plans.inputs import export_archive, restore_archive
from postlytics.sources.scratch import scratch_path
from postlytics.sources.tables import table_path


def entity_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lowercased hashtags and URLs in the dump and write sorted count files."""
    dump_path = export_archive(spark, data_dir, "post_lines")
    return counting.count_entities(
        spark, dump_path, scratch_path(spark, "entity-counts")
    ).rows


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a case-sensitive word count on the text files and write sorted count files."""
    texts_path = export_archive(spark, data_dir, "text_lines")
    return counting.count_words(
        spark, texts_path, scratch_path(spark, "word-counts")
    ).rows


def entity_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the dump, then list and word-count the entities of posts with a hashtag and a URL."""
    dump_path = export_archive(spark, data_dir, "post_lines")
    return counting.list_entities(
        spark, dump_path, scratch_path(spark, "entity-list")
    ).rows


def entity_files_by_kind_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored posts' hashtags and URLs to separate files and count each kind."""
    posts_path = table_path(data_dir, "posts")
    output_path = scratch_path(spark, "entities-by-kind")
    return counting.split_entities_by_kind(spark, posts_path, output_path).rows


def count_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge count files from earlier runs into one total per token, skipping malformed lines."""
    counts_path = export_archive(spark, data_dir, "count_lines")
    return counting.merge_count_files(
        spark, counts_path, scratch_path(spark, "totals")
    ).rows


def count_files_strict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each count file and merge only those with no malformed lines."""
    counts_path = restore_archive(spark, data_dir, "count_lines")
    return counting.merge_valid_count_files(
        spark, counts_path, scratch_path(spark, "totals")
    ).rows
