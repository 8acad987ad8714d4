"""``(token, n)`` count tables. All counts use map-side aggregation before the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions.text import ASCII_WHITE_SPACE, tokenize_cleaned_text, tokenize
from postlytics.operators.frames import union_all
from postlytics.operators.ordering import top_k

MIN_TERM_FREQUENCY = 2


def count_tokens(df: DataFrame, tokens: Column) -> DataFrame:
    """Count occurrences of each element of the ``tokens`` array across all rows."""
    return (
        df.select(F.explode(tokens).alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("n"))
    )


def word_count(lines: DataFrame, separators: str = ASCII_WHITE_SPACE) -> DataFrame:
    """Count the words in ``line``, preserving case and attached punctuation."""
    return count_tokens(lines, tokenize("line", separators=separators))


def merge_counts(*counts: DataFrame) -> DataFrame:
    """Sum the counts per token across any number of count tables."""
    return union_all(*counts).groupBy("token").agg(F.sum("n").alias("n"))


def frequent_terms(cleaned: DataFrame, min_freq: int = MIN_TERM_FREQUENCY) -> DataFrame:
    """Return counts for the words in ``cleaned_text`` that occur at least ``min_freq`` times."""
    return count_tokens(cleaned, tokenize_cleaned_text("cleaned_text")).filter(
        F.col("n") >= min_freq
    )


def top_terms(counts: DataFrame, k: int) -> DataFrame:
    """Return ``(rank, token, n)`` for the ``k`` most frequent tokens, with ties in byte order."""
    return top_k(counts, k, [F.desc("n"), "token"]).select("rank", "token", "n")


def check_count_files(parsed_lines: DataFrame) -> DataFrame:
    """Return one validation result per file, given parsed count lines with position metadata.

    Each input split is aggregated locally. A line number is the line's position in its split plus
    the line counts of all preceding splits, so no file has to be sorted or read by a single task.
    """
    is_invalid = F.col("n").isNull()
    row_id = F.col("serial")
    split_stats = parsed_lines.groupBy("file_name", "part", "offset").agg(
        F.count("*").alias("n_lines"),
        F.count_if(is_invalid).alias("n_bad"),
        (F.min(F.when(is_invalid, row_id)) - F.min(row_id) + 1).alias("first_bad"),
        F.sum(F.col("n").cast("decimal(28, 0)")).alias("total"),
    )
    file_window = Window.partitionBy("file_name").orderBy("part", "offset")
    line_offset = F.sum("n_lines").over(file_window) - F.col("n_lines")
    is_accepted = F.sum("n_bad") == 0
    return (
        split_stats.withColumn("first_bad", line_offset + F.col("first_bad"))
        .groupBy("file_name")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_bad").alias("n_bad"),
            F.min("first_bad").alias("first_bad_line"),
            is_accepted.alias("accepted"),
            F.when(is_accepted, F.sum("total").cast("bigint")).alias("total"),
        )
    )
