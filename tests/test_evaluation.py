"""Tests for evaluation metrics against a hand-computed confusion matrix."""

import numpy as np
import pytest

from postlytics.functions.labels import CLASSES
from postlytics.operators import evaluation
from tests.support import collect_sorted_rows

# Rows are true classes and columns are predicted classes, both ordered by class ID.
CONFUSION_MATRIX = [[62, 18, 3], [13, 31, 3], [9, 4, 7]]
CASES = [
    (true_id, [float(index == predicted_id) for index in range(3)])
    for true_id, counts in enumerate(CONFUSION_MATRIX)
    for predicted_id, n in enumerate(counts)
    for _ in range(n)
]


@pytest.fixture(scope="module")
def predictions(spark):
    rows = [(0, CLASSES[true_id], logits) for true_id, logits in CASES]
    scored_df = spark.createDataFrame(
        rows, "epoch int, true_label string, logits array<double>"
    )
    return evaluation.predict_labels(scored_df)


def test_confusion_matrix(predictions):
    cells = collect_sorted_rows(
        evaluation.confusion_matrix(evaluation.confusion_matrices(predictions))
    )
    assert [n for _, _, n in cells] == [
        n for counts in CONFUSION_MATRIX for n in counts
    ]


def test_classification_report(predictions):
    rows = evaluation.classification_report(
        evaluation.confusion_matrices(predictions)
    ).collect()
    report = {label: values for label, *values in rows}
    assert report["Negative"] == pytest.approx([62 / 84, 62 / 83, 124 / 167, 83])
    assert report["Neutral"] == pytest.approx([31 / 53, 31 / 47, 0.62, 47])
    assert report["Positive"] == pytest.approx([7 / 13, 0.35, 14 / 33, 20])
    assert report["accuracy"] == [None, None, 100 / 150, 150]
    assert report["macro avg"] == pytest.approx([0.6205, 0.5855, 0.5956, 150], abs=5e-5)
    assert report["weighted avg"] == pytest.approx(
        [0.6635, 0.6667, 0.6617, 150], abs=5e-5
    )


def test_summary_metrics(predictions):
    expected = {
        "accuracy": 2 / 3,
        "f1_weighted": 0.661690606665457,
        "precision_weighted": 0.6634780104591426,
        "recall_weighted": 2 / 3,
        "f1_macro": 0.5955857981007682,
        "precision_macro": 0.620487478978045,
        "recall_macro": 0.5855208066307784,
    }
    summary = (
        evaluation.summary_metrics(evaluation.confusion_matrices(predictions))
        .first()
        .asDict()
    )
    assert summary == pytest.approx(expected, abs=1e-12)


def test_macro_average_with_custom_classes_includes_absent_classes(spark):
    classes = ["no", "yes"]
    scored_df = spark.createDataFrame(
        [("no", [1.0, 0.0])], "true_label string, logits array<double>"
    )
    matrices = evaluation.confusion_matrices(
        evaluation.predict_labels(scored_df, classes), classes=classes
    )
    summary = evaluation.summary_metrics(matrices, classes).first()
    assert (summary.f1_weighted, summary.f1_macro) == (1.0, 0.5)
