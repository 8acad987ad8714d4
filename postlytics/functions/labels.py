"""Sentiment classes, label encoding, and the error labels used when labelling fails."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlytics.functions.columns import ColumnOrName, as_column
from postlytics.functions.text import trim_white_space

# Ordered by class id.
CLASSES = ("Negative", "Neutral", "Positive")
NEGATIVE, NEUTRAL, POSITIVE = CLASSES

ERROR_PREFIX = "Error:"


def is_valid_class(label: ColumnOrName, classes: Sequence[str] = CLASSES) -> Column:
    """Return whether the label exactly matches a class name."""
    return as_column(label).isin(*classes)


def is_error(label: ColumnOrName) -> Column:
    """Return whether the label indicates a labelling failure."""
    return as_column(label).startswith(ERROR_PREFIX)


def encode_labels(label: ColumnOrName, classes: Sequence[str] = CLASSES) -> Column:
    """Map a class name to its id, or to -1 if it is null or unrecognised."""
    position = F.array_position(F.lit(list(classes)), as_column(label))
    return (F.coalesce(position, F.lit(0)) - 1).cast("int")


def decode_labels(label_id: ColumnOrName, classes: Sequence[str] = CLASSES) -> Column:
    """Map a class id to its name, or to null if it is out of range."""
    return F.get(F.lit(list(classes)), as_column(label_id))


def normalize_labels(
    label: ColumnOrName, classes: Sequence[str] = CLASSES, default: str = NEUTRAL
) -> Column:
    """Match a label to a class, ignoring case and surrounding whitespace, or return ``default``."""
    label_id = encode_labels(
        F.lower(trim_white_space(label)), [name.lower() for name in classes]
    )
    exact_match = F.when(is_valid_class(label, classes), as_column(label))
    return F.coalesce(exact_match, decode_labels(label_id, classes), F.lit(default))


def class_counts(label: ColumnOrName) -> list[Column]:
    """Return the aggregate expressions ``n_negative``, ``n_neutral`` and ``n_positive``."""
    return [
        F.count_if(as_column(label) == name).alias(f"n_{name.lower()}")
        for name in CLASSES
    ]
