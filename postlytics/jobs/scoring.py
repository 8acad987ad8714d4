"""Batch inference jobs for saved models, and shared evaluation reporting."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.errors import InputError
from postlytics.functions.scores import confidence
from postlytics.jobs.result import JobResult
from postlytics.models.sequence import SequenceModel
from postlytics.operators import evaluation
from postlytics.operators.dataset import is_trainable
from postlytics.operators.frames import repartition_if_small
from postlytics.operators.posts import usable_posts
from postlytics.sources.reports import write_metrics, write_predictions_csv
from postlytics.sources.scratch import materialize
from postlytics.sources.tables import read_posts, save_table, scan_labeled_parquet

log = logging.getLogger(__name__)


def score_posts(
    spark: SparkSession,
    posts_path: str,
    vocabulary_path: str,
    weights_path: str,
    output_path: str,
) -> JobResult:
    """Predict the sentiment of every usable stored post, overwriting any previous output."""
    model = SequenceModel.load(spark, vocabulary_path, weights_path)
    scored = evaluation.predict_labels(
        model.score(usable_posts(read_posts(spark, posts_path)))
    )
    predictions = scored.select(
        "id_str",
        "predicted_label",
        confidence("logits").alias("confidence"),
        "n_tokens",
        "n_unknown",
    )
    return JobResult(save_table(predictions, output_path, replace=True))


def evaluate_checkpoint(
    spark: SparkSession,
    labeled_path: str,
    vocabulary_path: str,
    weights_path: str,
    output_path: str,
) -> JobResult:
    """Score held-out labelled posts with a saved model, and write predictions and reports."""
    model = SequenceModel.load(spark, vocabulary_path, weights_path)
    trainable = read_trainable(spark, labeled_path).select(
        "cleaned_text", "sentiment_label"
    )
    return write_evaluation(model.score(repartition_if_small(trainable)), output_path)


def read_trainable(spark: SparkSession, labeled_path: str) -> DataFrame:
    """Read the trainable rows of a labelled table.

    Raises ``InputError`` if there are none, and logs a warning if fewer than half are trainable.
    """
    labeled = scan_labeled_parquet(spark, labeled_path)
    n_rows, n_trainable = labeled.agg(F.count("*"), F.count_if(is_trainable())).first()
    if not n_trainable:
        raise InputError(f"no trainable rows in {labeled_path}")
    if 2 * n_trainable < n_rows:
        log.warning(
            "only %d of the %d rows in %s are trainable",
            n_trainable,
            n_rows,
            labeled_path,
        )
    return labeled.filter(is_trainable())


def write_evaluation(scored: DataFrame, output_path: str) -> JobResult:
    """Write ``predictions``, ``class_report``, ``confusion_matrix`` and ``metrics``.

    The reports are computed from the saved predictions, so inference runs only once.
    """
    predicted = evaluation.predict_labels(
        scored.withColumnRenamed("sentiment_label", "true_label")
    )
    predictions = write_predictions_csv(
        predicted.select("cleaned_text", *evaluation.PREDICTION_COLUMNS),
        f"{output_path}/predictions",
    )
    confusion_counts = materialize(
        evaluation.confusion_matrices(predictions), "tallies"
    )
    write_metrics(
        evaluation.classification_report(confusion_counts),
        f"{output_path}/class_report",
    )
    write_metrics(
        evaluation.confusion_matrix(confusion_counts), f"{output_path}/confusion_matrix"
    )
    summary = write_metrics(
        evaluation.summary_metrics(confusion_counts), f"{output_path}/metrics"
    )
    return JobResult(predictions, summary.first().asDict())
