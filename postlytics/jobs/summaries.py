"""Jobs that aggregate the post store into small summary tables for downstream use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.text import tokenize_cleaned_text
from postlytics.functions.times import utc_day
from postlytics.jobs.result import JobResult
from postlytics.operators.counting import MIN_TERM_FREQUENCY
from postlytics.operators.entities import explode_entities
from postlytics.operators.frames import repartition_if_small
from postlytics.operators.posts import usable_rows
from postlytics.operators.sketches import count_min_sketch, daily_distinct_sketches
from postlytics.operators.vocabulary import VOCABULARY_SIZE, Vocabulary, build_vocab
from postlytics.sources.tables import read_parquet, save_table


def build_vocabulary(
    spark: SparkSession,
    posts_path: str,
    output_path: str,
    size: int = VOCABULARY_SIZE,
    min_freq: int = MIN_TERM_FREQUENCY,
) -> JobResult:
    """Save the most frequent tokens in usable texts with their ids, overwriting earlier output."""
    table = build_vocab(_read_usable_texts(spark, posts_path), size, min_freq)
    vocabulary = Vocabulary.save(table, output_path)
    return JobResult(vocabulary.table, {"vocabulary_size": vocabulary.size})


def sketch_terms(spark: SparkSession, posts_path: str, output_path: str) -> JobResult:
    """Save a fixed-size count-min sketch for estimating the frequency of any token."""
    tokens = F.explode(tokenize_cleaned_text("cleaned_text")).alias("token")
    sketch = count_min_sketch(_read_usable_texts(spark, posts_path).select(tokens))
    return JobResult(save_table(sketch, output_path))


def sketch_entities(
    spark: SparkSession, posts_path: str, output_path: str
) -> JobResult:
    """Save daily sketches for estimating distinct hashtag and URL counts over any date range."""
    posts = read_parquet(spark, posts_path, ["created_at", "entities"])
    occurrences = explode_entities(
        posts.withColumn("day", utc_day("created_at")), "day"
    )
    return JobResult(save_table(daily_distinct_sketches(occurrences), output_path))


def _read_usable_texts(spark: SparkSession, posts_path: str) -> DataFrame:
    return usable_rows(
        repartition_if_small(
            read_parquet(spark, posts_path, ["full_text"]).select("full_text")
        )
    )
