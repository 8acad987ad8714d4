"""Base class for tables that are incrementally updated by a streaming query."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postlytics.sources.merge_table import MergeTable


class LiveTable(ABC):
    """Streaming sink that versions each commit by micro-batch id, making retries idempotent.

    The table and streaming checkpoint are both stored under ``path`` and must be kept together.
    All state is held in tables rather than the state store, so no watermark can drop a row.
    """

    stored_schema: str

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.table = MergeTable(spark, f"{path}/table", self.merge)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the streaming DataFrame to commit."""

    @abstractmethod
    def merge(self, changes: DataFrame) -> DataFrame:
        """Merge changes from any number of batches into one row per key."""

    def commit(self, batch: DataFrame, version: int) -> None:
        """Commit a batch. Write side outputs first, as the main table write marks it complete."""
        self.table.upsert(self.merge(batch), version)

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Commit a batch unless already committed. Version 0 is reserved for the initial load."""
        if batch_id + 1 > self.table.version:
            self.commit(batch, batch_id + 1)

    def read(self) -> DataFrame:
        """Return the current table contents, or an empty DataFrame before the first commit."""
        if self.table.exists():
            return self.table.read()
        return self.spark.createDataFrame([], self.stored_schema)

    def side_output(self, name: str, sorted_by: str | None = None) -> MergeTable:
        """Return an append-only table stored alongside the main table.

        Compacted data is ordered by ``sorted_by``, so filters on that column skip most files.
        """

        def apply_sort(df: DataFrame) -> DataFrame:
            return df.orderBy(sorted_by) if sorted_by else df

        return MergeTable(self.spark, f"{self.path}/{name}", apply_sort)

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or using ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(*streams)
            .writeStream.foreachBatch(self.handle_batch)
            .trigger(**trigger)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .start()
        )

    def run(self, *streams: DataFrame, interval: str | None = None) -> None:
        """Start the query and block until it terminates, propagating any failure."""
        query = self.start(*streams, interval=interval)
        try:
            query.awaitTermination()
        finally:
            query.stop()
