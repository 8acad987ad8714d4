"""Text cleaning, tokenization, term counts and row selection for labeling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.text import WHITE_SPACE, is_long_enough, tokenize
from postlytics.jobs import summaries
from postlytics.operators import counting, posts, sketches, vocabulary
from postlytics.operators.frames import repartition_if_small
from postlytics.plans.inputs import post_texts, usable_texts
from postlytics.sources.dumps import (
    select_valid_records,
    parse_lines,
    project_post_schema,
)
from postlytics.sources.scratch import scratch_path
from postlytics.sources.tables import read_table, table_path


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each fetch's text and flag whether it is long enough for labeling and training."""
    cleaned = posts.with_cleaned_text(post_texts(spark, data_dir, "id_str"))
    return cleaned.withColumn("long_enough", is_long_enough("cleaned_text"))


def long_enough_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id and cleaned text of every fetch that is long enough to use."""
    return usable_texts(spark, data_dir, "id_str")


def raw_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each fetch's full text on whitespace, without normalization."""
    texts = post_texts(spark, data_dir, "id_str")
    return texts.select("id_str", tokenize("full_text").alias("tokens"))


def raw_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case-sensitive word counts over all raw post text."""
    return counting.word_count(post_texts(spark, data_dir).toDF("line"), WHITE_SPACE)


def frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that occur at least twice in the usable texts."""
    return counting.frequent_terms(usable_texts(spark, data_dir))


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 10,000 most frequent terms in the usable texts."""
    return counting.top_terms(
        frequent_terms(spark, data_dir), vocabulary.VOCABULARY_SIZE
    )


def build_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign IDs to the top 10,000 terms and the special tokens, then save and reload them."""
    input_path = table_path(data_dir, "posts")
    output_path = scratch_path(spark, "vocabulary")
    return summaries.build_vocabulary(spark, input_path, output_path).rows


def limit_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically limit usable rows to the labeling budget of 1,500."""
    return posts.limit_rows(usable_texts(spark, data_dir, "id_str"))


def limit_dump_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit usable records from the newer dump to the same budget as ``limit_posts``."""
    lines = repartition_if_small(
        read_table(spark, data_dir, "post_lines").select("line")
    )
    records = select_valid_records(
        parse_lines(lines, project_post_schema("id_str", "full_text"))
    )
    return posts.limit_rows(posts.usable_rows(records))


def sample_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 1,500 usable posts."""
    usable_posts = posts.usable_posts(
        read_table(spark, data_dir, "posts"), "lang", "created_at"
    )
    return posts.sample_rows(
        usable_posts.select("id_str", "cleaned_text", "lang", "created_at")
    )


def approx_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate current counts of the stored vocabulary terms from a saved sketch of all terms."""
    input_path = table_path(data_dir, "posts")
    output_path = scratch_path(spark, "term-sketch")
    is_term = ~F.col("token").isin(vocabulary.PAD, vocabulary.UNK)
    terms = read_table(spark, data_dir, "model_vocab").filter(is_term)
    return sketches.estimate_counts(
        summaries.sketch_terms(spark, input_path, output_path).rows, terms
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate token count percentiles per language, for sizing batches and padding."""
    return sketches.length_quantiles(usable_texts(spark, data_dir, "lang"))
