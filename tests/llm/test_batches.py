"""Tests for batching the texts sent to Python UDFs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from postlytics.llm.batches import (
    BATCH_SETTING,
    SLICE_BYTES,
    bounded_slices,
    configure_arrow_batch_size,
)
from postlytics.session import session_settings


def test_slices_cover_all_rows_and_isolate_oversized_rows():
    slices = bounded_slices(np.array([4, 6, 1, 25, 0, 10]), limit=10)
    assert list(slices) == [slice(0, 2), slice(2, 3), slice(3, 4), slice(4, 6)]


def test_arrow_batches_do_not_exceed_slice_size(spark):
    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(pc.sum(pc.binary_length(texts)), len(texts))

    spark.conf.unset(BATCH_SETTING)
    configure_arrow_batch_size(spark)
    texts = spark.range(3000, numPartitions=1).select(
        F.rpad("id", 4000, "x").alias("text")
    )
    assert texts.select(F.max(batch_bytes("text"))).first()[0] <= SLICE_BYTES


def test_preserves_explicitly_configured_batch_size(spark):
    with session_settings(spark, {BATCH_SETTING: "20m"}):
        configure_arrow_batch_size(spark)
        assert spark.conf.get(BATCH_SETTING) == "20m"
