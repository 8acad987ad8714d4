"""Classifier metrics.

Predictions are aggregated in one pass into one confusion matrix row per group. Reports are then
computed from that row, with no further shuffle.
"""

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.functions.columns import ColumnOrName, ratio_or_zero
from postlytics.functions.labels import CLASSES, decode_labels, encode_labels
from postlytics.functions.scores import is_valid_logits, argmax, log_loss, margin
from postlytics.operators.ordering import top_k

PREDICTION_COLUMNS = (
    "true_label_id",
    "predicted_label_id",
    "true_label",
    "predicted_label",
)

_MEASURES = ("precision", "recall", "f1")


def predict_labels(scored: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Add ``predicted_label_id`` and ``predicted_label``, null where ``logits`` are invalid.

    Also adds ``true_label_id`` if the input has a ``true_label`` column.
    """
    if "true_label" in scored.columns:
        scored = scored.withColumn(
            "true_label_id", encode_labels("true_label", classes)
        )
    predicted_id = F.when(is_valid_logits("logits", len(classes)), argmax("logits"))
    return scored.withColumn("predicted_label_id", predicted_id).withColumn(
        "predicted_label", decode_labels("predicted_label_id", classes)
    )


def is_usable() -> Column:
    """Return whether a row has both a prediction and a true class, as the metrics require."""
    return F.col("predicted_label_id").isNotNull() & (F.col("true_label_id") >= 0)


def confusion_matrices(
    predictions: DataFrame, by: Sequence[str] = (), classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Return a confusion matrix ``(*by, n, cells)`` for each group with a usable row.

    Counts are indexed as ``cells[true][predicted]``.
    """
    return (
        predictions.filter(is_usable())
        .groupBy(*by)
        .agg(*_confusion_aggregates(classes))
        .filter("n > 0")
    )


def confusion_matrix(
    matrices: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Explode each matrix into ``(true_label, predicted_label, n)`` rows, including zero counts."""
    cells = [
        F.struct(
            F.lit(true_label).alias("true_label"),
            F.lit(predicted_label).alias("predicted_label"),
            F.col("cells")[row][column].alias("n"),
        )
        for (row, true_label), (column, predicted_label) in product(
            enumerate(classes), repeat=2
        )
    ]
    return matrices.select(*_group_columns(matrices), F.inline(F.array(*cells)))


def summary_metrics(matrices: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Compute accuracy and the weighted and macro F1, precision and recall per group."""
    metrics = ("f1", "precision", "recall")
    return _with_class_rows(matrices, classes).select(
        *_group_columns(matrices),
        _accuracy_column().alias("accuracy"),
        *(_weighted(metric).alias(f"{metric}_weighted") for metric in metrics),
        *(_macro(metric).alias(f"{metric}_macro") for metric in metrics),
    )


def classification_report(
    matrices: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Return ``(label, precision, recall, f1, support)`` per class, plus accuracy and averages."""
    null_metric = F.lit(None).cast("double")
    summary_rows = F.array(
        _report_row(
            "accuracy", [null_metric, null_metric, _accuracy_column()], F.col("n")
        ),
        _report_row("macro avg", [_macro(metric) for metric in _MEASURES], F.col("n")),
        _report_row(
            "weighted avg", [_weighted(metric) for metric in _MEASURES], F.col("n")
        ),
    )
    rows = F.inline(F.concat("per_class", summary_rows))
    return _with_class_rows(matrices, classes).select(*_group_columns(matrices), rows)


def cross_entropy(
    predictions: DataFrame, by: Sequence[str] = (), classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Return ``(*by, true_label, n, loss)``: the mean loss per true class and overall (``all``)."""
    return (
        predictions.filter(is_usable())
        .withColumn("loss", log_loss("logits", "true_label_id", len(classes)))
        .withColumn("true_label", F.explode(F.array("true_label", F.lit("all"))))
        .groupBy(*by, "true_label")
        .agg(F.count("*").alias("n"), F.avg("loss").alias("loss"))
    )


def epoch_metrics(
    predictions: DataFrame,
    by: Sequence[str] = ("epoch",),
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Compute loss, accuracy and weighted F1 per group.

    Groups with no usable rows get infinite loss and zero accuracy and F1.
    """
    loss = F.avg(F.when(is_usable(), log_loss("logits", "true_label_id", len(classes))))
    matrices = predictions.groupBy(*by).agg(
        *_confusion_aggregates(classes), loss.alias("loss")
    )
    return _with_class_rows(matrices, classes).select(
        *by,
        "n",
        F.coalesce("loss", F.lit(float("inf"))).alias("evaluation_loss"),
        _accuracy_column().alias("evaluation_accuracy"),
        _weighted("f1").alias("evaluation_f1"),
    )


def most_confident_errors(
    predictions: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` posts per group by the predicted class's margin over the true class."""
    by_margin = F.struct(
        (-margin("logits", "true_label_id")).alias("shortfall"),
        "true_label_id",
        "true_label",
    )
    errors = (
        predictions.filter(is_usable() & F.col("id_str").isNotNull())
        .filter(margin("logits", "true_label_id") > 0)
        .groupBy(*by, "id_str")
        .agg(F.min(by_margin).alias("worst"))
        .select(
            *by,
            "id_str",
            "worst.true_label",
            (-F.col("worst.shortfall")).alias("margin"),
        )
    )
    return top_k(errors, k, [F.desc("margin"), "id_str"], by)


def _confusion_aggregates(classes: Sequence[str]) -> list[Column]:
    class_ids = range(len(classes))
    true_id = F.col("true_label_id")
    predicted_id = F.col("predicted_label_id")
    rows = [
        F.array(
            *(
                F.count_if((true_id == row) & (predicted_id == column))
                for column in class_ids
            )
        )
        for row in class_ids
    ]
    return [F.count_if(is_usable()).alias("n"), F.array(*rows).alias("cells")]


def _group_columns(matrices: DataFrame) -> list[str]:
    return [name for name in matrices.columns if name not in ("n", "cells")]


def _array_sum(
    items: ColumnOrName, value_fn: Callable[[Column], Column], data_type: str
) -> Column:
    return F.aggregate(
        items, F.lit(0).cast(data_type), lambda total, item: total + value_fn(item)
    )


def _report_row(
    label: Column | str, values: Sequence[Column], support: Column
) -> Column:
    metric_columns = [
        value.alias(metric) for metric, value in zip(_MEASURES, values, strict=True)
    ]
    return F.struct(
        F.lit(label).alias("label"), *metric_columns, support.alias("support")
    )


def _class_row(label: Column, own: Column) -> Column:
    cells = F.col("cells")
    true_positives = cells[own][own]
    support = _array_sum(cells[own], lambda n: n, "bigint")
    n_predicted = _array_sum(cells, lambda row: row[own], "bigint")
    values = [
        ratio_or_zero(true_positives, n_predicted),
        ratio_or_zero(true_positives, support),
        ratio_or_zero(2 * true_positives, n_predicted + support),
    ]
    return _report_row(label, values, support)


def _with_class_rows(matrices: DataFrame, classes: Sequence[str]) -> DataFrame:
    return matrices.withColumn(
        "per_class", F.transform(F.lit(list(classes)), _class_row)
    )


def _accuracy_column() -> Column:
    diagonal = F.transform("cells", lambda row, own: row[own])
    return ratio_or_zero(_array_sum(diagonal, lambda n: n, "bigint"), F.col("n"))


def _macro(metric: str) -> Column:
    return _array_sum("per_class", lambda row: row[metric], "double") / F.size(
        "per_class"
    )


def _weighted(metric: str) -> Column:
    weighted_sum = _array_sum(
        "per_class", lambda row: row[metric] * row["support"], "double"
    )
    return ratio_or_zero(weighted_sum, F.col("n"))
