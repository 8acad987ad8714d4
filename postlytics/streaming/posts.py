"""Live tables built from a stream of fetched posts, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.scores import confidence
from postlytics.functions.times import utc_hour
from postlytics.models.sequence import SequenceModel
from postlytics.operators.evaluation import predict_labels
from postlytics.operators.frames import repartition_if_small
from postlytics.operators.posts import fetch_order, usable_rows
from postlytics.streaming.live_table import LiveTable

_VERSIONED_COLUMNS = (
    "collected_at",
    "full_text",
    "repost_count",
    "favorite_count",
    "fetch_order",
)


class LatestPosts(LiveTable):
    """Maintains the latest fetched version of each post and the time it was first fetched."""

    stored_schema = (
        "id_str string, first_collected_at timestamp, collected_at timestamp, "
        "full_text string, repost_count bigint, favorite_count bigint"
    )

    def transform(self, posts: DataFrame) -> DataFrame:
        return posts.withColumn("fetch_order", fetch_order(posts)).select(
            "id_str",
            F.col("collected_at").alias("first_collected_at"),
            *_VERSIONED_COLUMNS,
        )

    def merge(self, changes: DataFrame) -> DataFrame:
        return changes.groupBy("id_str").agg(
            F.min("first_collected_at").alias("first_collected_at"),
            *(F.max_by(name, "fetch_order").alias(name) for name in _VERSIONED_COLUMNS),
        )

    def read(self) -> DataFrame:
        return super().read().drop("fetch_order")


class HourlySentiment(LiveTable):
    """Maintains the row count and mean confidence per creation hour and predicted label.

    Each batch adds partial sums to the table, so arbitrarily late rows count in the correct hour.
    """

    stored_schema = (
        "hour_start timestamp, predicted_label string, n bigint, confidence double"
    )

    def __init__(self, spark: SparkSession, path: str, model: SequenceModel):
        super().__init__(spark, path)
        self.model = model

    def transform(self, posts: DataFrame) -> DataFrame:
        return posts.select(utc_hour("created_at").alias("hour_start"), "full_text")

    def commit(self, batch: DataFrame, version: int) -> None:
        scored = predict_labels(
            self.model.score(usable_rows(repartition_if_small(batch)))
        )
        increments = scored.withColumns(
            {"n": F.lit(1), "confidence": confidence("logits")}
        )
        self.table.upsert(self.merge(increments), version)

    def merge(self, changes: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("n", "confidence")]
        return changes.groupBy("hour_start", "predicted_label").agg(*sums)

    def read(self) -> DataFrame:
        mean = F.col("confidence") / F.col("n")
        return super().read().withColumn("mean_confidence", mean).drop("confidence")
