"""Track training trials from a stream of progress reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.operators.history import is_checkpoint_candidate
from postlytics.streaming.live_table import LiveTable


class BestCheckpoints(LiveTable):
    """Tracks each trial's report count, last step and best checkpoint, regardless of arrival order.

    Reported steps are stored in 64-bit bitmaps, so duplicates are detected however late they
    arrive. A typical trial needs one small row, and a very long one does not create a hot key.
    """

    stored_schema = (
        "trial_id string, block int, steps_seen bigint, last_step int, "
        "best struct<best_loss double, best_step int, best_checkpoint string>"
    )

    def transform(self, reports: DataFrame) -> DataFrame:
        candidate = F.struct(
            F.col("evaluation_loss").alias("best_loss"),
            F.col("step").alias("best_step"),
            F.col("checkpoint_dir_name").alias("best_checkpoint"),
        )
        return reports.select(
            "trial_id",
            F.shiftright("step", 6).alias("block"),
            F.expr("shiftleft(1L, step & 63)").alias("steps_seen"),
            F.col("step").alias("last_step"),
            F.when(is_checkpoint_candidate(), candidate).alias("best"),
        )

    def merge(self, changes: DataFrame) -> DataFrame:
        return changes.groupBy("trial_id", "block").agg(
            F.bit_or("steps_seen").alias("steps_seen"),
            F.max("last_step").alias("last_step"),
            F.min("best").alias("best"),
        )

    def read(self) -> DataFrame:
        trials = (
            super()
            .read()
            .groupBy("trial_id")
            .agg(
                F.sum(F.bit_count("steps_seen")).alias("n_reports"),
                F.max("last_step").alias("last_step"),
                F.min("best").alias("best"),
            )
        )
        best_columns = [f"best.best_{name}" for name in ("step", "loss", "checkpoint")]
        return trials.select("trial_id", "n_reports", "last_step", *best_columns)
