"""Plans that evaluate training runs from their stored logits and training logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators import evaluation, history
from postlytics.operators.skew import filter_by_keys
from postlytics.sources.reports import write_metrics, write_predictions_csv
from postlytics.sources.scratch import materialize, scratch_path
from postlytics.sources.tables import read_table

WORST_ERRORS = 100

_PER_RUN = ["run_name"]


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and true class for each test row, and export them as CSV."""
    columns = ["run_name", "id_str", *evaluation.PREDICTION_COLUMNS]
    predictions = _predictions(spark, data_dir, "test").select(*columns)
    write_predictions_csv(predictions, scratch_path(spark, "predictions"))
    return predictions


def saved_validation_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each epoch's usable validation predictions as CSV and read them back."""
    predictions = _predictions(spark, data_dir, "validation").filter(
        evaluation.is_usable()
    )
    columns = ["run_name", "epoch", *evaluation.PREDICTION_COLUMNS]
    return write_predictions_csv(
        predictions.select(*columns), scratch_path(spark, "predictions")
    )


def saved_validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each epoch's summary validation metrics as JSON and read them back."""
    matrices = evaluation.confusion_matrices(
        _predictions(spark, data_dir, "validation"), [*_PER_RUN, "epoch"]
    )
    return write_metrics(
        evaluation.summary_metrics(matrices), scratch_path(spark, "metrics")
    )


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's test loss, overall and per true class."""
    return evaluation.cross_entropy(_predictions(spark, data_dir, "test"), _PER_RUN)


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation loss, accuracy and weighted F1 per run and epoch."""
    predictions = _predictions(spark, data_dir, "validation")
    return evaluation.epoch_metrics(predictions, [*_PER_RUN, "epoch"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's test rows by true and predicted class."""
    return evaluation.confusion_matrix(_test_confusion_matrices(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each run's precision, recall, F1 and support, per class and averaged."""
    report = evaluation.classification_report(_test_confusion_matrices(spark, data_dir))
    return write_metrics(report, scratch_path(spark, "class-report"))


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return one row of summary test metrics per run."""
    summary = evaluation.summary_metrics(_test_confusion_matrices(spark, data_dir))
    return write_metrics(summary, scratch_path(spark, "metrics"))


def most_confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top 100 misclassified test posts by margin, with their text."""
    predictions = _predictions(spark, data_dir, "test")
    errors = evaluation.most_confident_errors(predictions, WORST_ERRORS, _PER_RUN)
    errors = materialize(errors, "confident-errors")
    labeled = filter_by_keys(
        read_table(spark, data_dir, "labeled_posts"), errors, "id_str"
    )
    texts = labeled.groupBy("id_str").agg(F.min("cleaned_text").alias("cleaned_text"))
    columns = ["run_name", "rank", "id_str", "true_label", "margin", "cleaned_text"]
    return errors.join(texts, "id_str", "left").select(*columns)


def select_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the two checkpoints with the lowest validation loss for each trial."""
    return history.select_checkpoints(read_table(spark, data_dir, "training_log"))


def history_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial's loss and accuracy curves in long format, one row per data point."""
    return history.history_long(read_table(spark, data_dir, "training_log"))


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean, last value and trailing means per trial and metric."""
    return history.history_summary(read_table(spark, data_dir, "training_log"))


def overfitting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trial's gap from best to final result and how long it trained past its best."""
    return history.overfitting_report(read_table(spark, data_dir, "training_log"))


def _predictions(spark: SparkSession, data_dir: str, phase: str) -> DataFrame:
    scores = read_table(spark, data_dir, "model_scores").filter(F.col("phase") == phase)
    return evaluation.predict_labels(scores)


def _test_confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrices(
        _predictions(spark, data_dir, "test"), _PER_RUN
    )
