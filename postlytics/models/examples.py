"""Labelled texts encoded as training examples."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.errors import InputError
from postlytics.functions.labels import encode_labels
from postlytics.operators.dataset import TRAIN, VALIDATION
from postlytics.operators.vocabulary import Vocabulary, model_tokens
from postlytics.sources.scratch import materialize


def store_examples(dataset: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Materialize the train and validation rows as ``(is_train, label, positions)``."""
    examples = dataset.filter(F.col("split").isin(TRAIN, VALIDATION)).select(
        (F.col("split") == TRAIN).alias("is_train"),
        encode_labels("sentiment_label").alias("label"),
        vocabulary.positions(model_tokens()).alias("positions"),
    )
    return materialize(examples, "examples")


def describe_examples(examples: DataFrame) -> dict[str, int]:
    """Return ``n_train``, ``n_validation`` and a ``fingerprint`` to identify the data on resume."""
    stats = examples.agg(
        F.count_if("is_train").alias("n_train"),
        F.count_if(~F.col("is_train")).alias("n_validation"),
        F.bit_xor(F.xxhash64(*examples.columns)).alias("fingerprint"),
    ).first()
    if not stats.n_train:
        raise InputError("there are no rows to train on")
    return stats.asDict()


def unpack_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
