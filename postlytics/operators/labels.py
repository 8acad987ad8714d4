"""Sentiment label deduplication, distributions, conflicts and distinctive terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.labels import (
    CLASSES,
    class_counts,
    decode_labels,
    encode_labels,
    is_valid_class,
    is_error,
)
from postlytics.functions.scores import argmax
from postlytics.operators.ordering import top_k
from postlytics.operators.vocabulary import model_tokens

_CLASS_COUNTS = [f"n_{name.lower()}" for name in CLASSES]


def split_label_errors(labeled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into successfully labeled rows and error rows. Null labels are excluded from both."""
    return labeled.filter(~is_error("sentiment_label")), labeled.filter(
        is_error("sentiment_label")
    )


def standing_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate labels to one ``(id_str, sentiment_label, labeled_at)`` row per post.

    Prefers a valid class over an error, then the latest label, then the first in byte order.
    Labels that are neither a class nor an error are ignored. Applying this incrementally gives
    the same result, so it can be used to merge new labels into a store.
    """
    label = F.col("sentiment_label")
    precedence = F.struct(
        ~is_valid_class(label), -F.unix_micros("labeled_at"), label, "labeled_at"
    )
    return (
        labels.filter(is_valid_class(label) | is_error(label))
        .groupBy("id_str")
        .agg(F.min(precedence).alias("winner"))
        .select("id_str", "winner.sentiment_label", "winner.labeled_at")
    )


def with_known_class(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each distinct post's latest valid class as ``sentiment_label``, or null if it has none."""
    valid_labels = standing_labels(
        labels.filter(is_valid_class("sentiment_label"))
    ).drop("labeled_at")
    return posts.join(valid_labels, "id_str", "left")


def label_distribution(labeled: DataFrame) -> DataFrame:
    """Return ``(sentiment_label, n, share)`` per label, excluding nulls and errors."""
    succeeded, _ = split_label_errors(labeled)
    counts = succeeded.groupBy("sentiment_label").agg(F.count("*").alias("n"))
    return counts.withColumn("share", F.col("n") / counts.agg(F.sum("n")).scalar())


def error_distribution(labeled: DataFrame) -> DataFrame:
    """Count rows and distinct posts per error label as ``(sentiment_label, n, n_posts)``."""
    _, failed = split_label_errors(labeled)
    return failed.groupBy("sentiment_label").agg(
        F.count("*").alias("n"), F.count_distinct("id_str").alias("n_posts")
    )


def conflicting_labels(examples: DataFrame) -> DataFrame:
    """Return texts labeled with more than one class, with the majority class and its share."""
    counts = F.array(*_CLASS_COUNTS)
    return (
        examples.groupBy("cleaned_text")
        .agg(*class_counts("sentiment_label"), F.count("*").alias("n"))
        .filter(F.array_max(counts) < F.col("n"))
        .withColumn("majority_label", decode_labels(argmax(counts)))
        .withColumn("agreement", F.array_max(counts) / F.col("n"))
        .drop("n")
    )


def distinctive_terms(examples: DataFrame, k: int, min_count: int = 2) -> DataFrame:
    """Return the top ``k`` tokens per class by one-vs-rest count ratio, with add-one smoothing."""
    label_id = F.col("label_id")
    counts = [F.count_if(label_id == index) for index in range(len(CLASSES))]
    ratios = (
        examples.withColumn("label_id", encode_labels("sentiment_label"))
        .select(label_id, F.explode(model_tokens()).alias("token"))
        .groupBy("token")
        .agg(F.array(*counts).alias("counts"), F.count("*").alias("n"))
        .select("token", "n", F.posexplode("counts").alias("label_id", "n_class"))
        .filter(F.col("n_class") >= min_count)
        .withColumn("n_other", F.col("n") - F.col("n_class"))
        .withColumn("ratio", (F.col("n_class") + 1) / (F.col("n_other") + 1))
    )
    top_terms = top_k(ratios, k, [F.desc("ratio"), "token"], per=["label_id"])
    label = decode_labels(label_id).alias("sentiment_label")
    return top_terms.select(label, "rank", "token", "n_class", "n_other", "ratio")
