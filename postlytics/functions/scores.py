"""Expressions that compute probabilities, the predicted class and loss from an array of logits.

For numerical stability, the largest logit is subtracted before exponentiating, so finite logits
always give finite results.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlytics.functions.columns import ColumnOrName, as_column, is_finite
from postlytics.functions.labels import CLASSES


def is_valid_logits(logits: ColumnOrName, n_classes: int = len(CLASSES)) -> Column:
    """Return whether the array contains exactly one finite value per class; false for null."""
    finite_checks = [is_finite(F.get(logits, index)) for index in range(n_classes)]
    return reduce(operator.and_, finite_checks, F.size(logits) == n_classes)


def argmax(scores: ColumnOrName) -> Column:
    """Return the index of the largest score, breaking ties by lowest index."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def margin(logits: ColumnOrName, label_id: ColumnOrName) -> Column:
    """Return the largest logit minus the logit of class ``label_id``, in double precision."""
    return F.array_max(logits).cast("double") - F.get(logits, as_column(label_id)).cast(
        "double"
    )


def softmax(logits: ColumnOrName, n_classes: int = len(CLASSES)) -> list[Column]:
    """Return one probability column per class."""
    normalizer = _softmax_denominator(logits, n_classes)
    return [
        F.exp(-margin(logits, F.lit(index))) / normalizer for index in range(n_classes)
    ]


def confidence(logits: ColumnOrName, n_classes: int = len(CLASSES)) -> Column:
    """Return the probability of the most likely class."""
    return 1 / _softmax_denominator(logits, n_classes)


def log_loss(
    logits: ColumnOrName, label_id: ColumnOrName, n_classes: int = len(CLASSES)
) -> Column:
    """Return the negative log-likelihood (natural log) of class ``label_id``."""
    return margin(logits, label_id) + F.log(_softmax_denominator(logits, n_classes))


def _softmax_denominator(logits: ColumnOrName, n_classes: int) -> Column:
    terms = [F.exp(-margin(logits, F.lit(index))) for index in range(n_classes)]
    return reduce(operator.add, terms)
