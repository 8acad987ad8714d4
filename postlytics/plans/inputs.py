"""Input loaders shared by multiple plans."""

from pyspark.sql import DataFrame, SparkSession

from postlytics.models.sequence import SequenceModel
from postlytics.operators.frames import repartition_if_small
from postlytics.operators.posts import usable_rows
from postlytics.operators.vocabulary import Vocabulary
from postlytics.sources.lines import export_lines, restore_files
from postlytics.sources.scratch import scratch_path
from postlytics.sources.tables import read_table, table_path


def export_archive(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Export an archive table's lines to a directory, ignoring file names and line order."""
    lines = repartition_if_small(read_table(spark, data_dir, table_name).select("line"))
    return export_lines(lines, scratch_path(spark, table_name))


def restore_archive(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Restore an archive table's files to a directory, preserving file names and line order."""
    return restore_files(
        read_table(spark, data_dir, table_name), scratch_path(spark, table_name)
    )


def post_texts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return ``columns`` and ``full_text`` for all post versions, repartitioned for parallelism."""
    return repartition_if_small(
        read_table(spark, data_dir, "posts").select(*columns, "full_text")
    )


def usable_texts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return ``columns`` and ``cleaned_text`` for post versions long enough after cleaning."""
    return usable_rows(post_texts(spark, data_dir, *columns))


def stored_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Load the stored model's vocabulary."""
    return Vocabulary.load(spark, table_path(data_dir, "model_vocab"))


def model_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths to the stored model's vocabulary and weights."""
    return table_path(data_dir, "model_vocab"), table_path(data_dir, "model_weights")


def stored_model(spark: SparkSession, data_dir: str) -> SequenceModel:
    """Load the stored sequence model."""
    return SequenceModel.load(spark, *model_paths(data_dir))
