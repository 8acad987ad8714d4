"""Streaming jobs that label posts and monitor the labelling service's replies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.times import MICROS_PER_SECOND
from postlytics.labeling.calls import label_in_waves
from postlytics.labeling.services import LabelService
from postlytics.operators.frames import persisted
from postlytics.operators.labels import split_label_errors
from postlytics.operators.posts import is_post, usable_rows
from postlytics.operators.skew import filter_by_keys
from postlytics.sources.dumps import parse_lines, project_post_schema
from postlytics.sources.scratch import materialize, temporary_scratch
from postlytics.streaming.live_table import LiveTable

REPLY_DEADLINE_MICROS = 600 * MICROS_PER_SECOND


class LabeledVersions(LiveTable):
    """Maintains one labelled row per distinct post id and cleaned text from streamed dump lines.

    The table itself tracks progress: each sub-batch is committed as it completes, so a restart
    sends only unlabelled rows. Failed rows go to ``errors`` and are retried if they arrive again.

    Rows are stored sorted by id, with a digest of their text. Deduplication reads only those two
    columns, and only from files whose id range overlaps the batch.
    """

    stored_schema = "id_str string, cleaned_text string, sentiment_label string"

    def __init__(self, spark: SparkSession, path: str, service: LabelService):
        super().__init__(spark, path)
        self.service = service

    def transform(self, lines: DataFrame) -> DataFrame:
        parsed = parse_lines(lines, project_post_schema("id_str", "full_text"))
        return usable_rows(parsed.filter(is_post(F.col("record"))).select("record.*"))

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_scratch(self.spark):
            for sub_batch in label_in_waves(self._unseen(batch), self.service):
                succeeded, failed = split_label_errors(
                    materialize(sub_batch, "answers")
                )
                if not failed.isEmpty():
                    self.side_output("errors").upsert(failed)
                self.table.upsert(self.merge(succeeded.withColumn("digest", _digest())))

    def merge(self, changes: DataFrame) -> DataFrame:
        return changes.orderBy("id_str")

    def read(self) -> DataFrame:
        return (
            self.table.read_unmerged().drop("digest")
            if self.table.exists()
            else super().read()
        )

    def saved_keys(self, versions: DataFrame) -> DataFrame:
        """Return labelled ``(id_str, digest)`` keys for posts in the materialized ``versions``."""
        in_range = F.col("id_str").between(
            *versions.agg(F.min("id_str"), F.max("id_str")).first()
        )
        keys = self.table.read_unmerged().filter(in_range).select("id_str", "digest")
        return filter_by_keys(keys, versions, "id_str")

    def _unseen(self, batch: DataFrame) -> DataFrame:
        versions = materialize(batch.distinct(), "versions")
        if not self.table.exists():
            return versions
        with_digest = versions.withColumn("digest", _digest())
        unseen = with_digest.join(
            self.saved_keys(versions), ["id_str", "digest"], "left_anti"
        )
        return materialize(unseen.drop("digest"), "unseen")


class ReplyMatches(LiveTable):
    """Matches each labelling request to the replies received within ten minutes of sending.

    The two streams may arrive in any order. Both are recorded in ``events``, sorted by time. Each
    batch recomputes the affected results from events near its own time range. A request can only
    gain replies, so the stored result with the most replies is authoritative.
    """

    stored_schema = "batch_id bigint, sent bigint, n_replies bigint, first_reply bigint"

    def transform(self, requests: DataFrame, replies: DataFrame) -> DataFrame:
        sent = requests.select("batch_id", F.unix_micros("sent_at").alias("time"))
        received = replies.select(
            "batch_id", F.unix_micros("received_at").alias("time"), "attempt"
        )
        return sent.unionByName(received, allowMissingColumns=True)

    def commit(self, batch: DataFrame, version: int) -> None:
        events = self.side_output("events", sorted_by="time")
        time = F.col("time")
        with persisted(batch.distinct()) as incoming:
            events.upsert(incoming, version)
            bounds = (
                F.min(time) - REPLY_DEADLINE_MICROS,
                F.max(time) + REPLY_DEADLINE_MICROS,
            )
            candidates = events.read_unmerged().filter(
                time.between(*incoming.agg(*bounds).first())
            )
            affected = candidates.join(
                incoming.select("batch_id").distinct(), "batch_id", "left_semi"
            )
            requests = affected.filter(F.isnull("attempt")).select(
                "batch_id", time.alias("sent")
            )
            joined = requests.join(
                affected.filter(F.isnotnull("attempt")), "batch_id", "left"
            )
            within_deadline = (time - F.col("sent")).between(0, REPLY_DEADLINE_MICROS)
            reply_stats = joined.groupBy("batch_id", "sent").agg(
                F.count_distinct(F.when(within_deadline, F.col("attempt"))).alias(
                    "n_replies"
                ),
                F.min(F.when(within_deadline, time)).alias("first_reply"),
            )
            self.table.upsert(reply_stats, version)

    def merge(self, changes: DataFrame) -> DataFrame:
        return changes.groupBy("batch_id", "sent").agg(
            F.max("n_replies").alias("n_replies"),
            F.min("first_reply").alias("first_reply"),
        )

    def read(self, complete_until: Column | None = None) -> DataFrame:
        """Return ``(batch_id, n_replies, first_reply_at, timed_out)``, assuming complete inputs.

        For active streams, set ``complete_until`` to the time up to which all replies have arrived.
        ``timed_out`` is then null for unanswered requests whose ten-minute deadline is later.
        """
        timed_out = F.col("n_replies") == 0
        if complete_until is not None:
            is_expired = F.col("sent") + REPLY_DEADLINE_MICROS <= F.unix_micros(
                complete_until
            )
            timed_out = F.when(~timed_out | is_expired, timed_out)
        first_reply = F.timestamp_micros("first_reply").alias("first_reply_at")
        reply_stats = super().read()
        return reply_stats.select(
            "batch_id", "n_replies", first_reply, timed_out.alias("timed_out")
        )


def _digest() -> Column:
    return F.unhex(F.sha2("cleaned_text", 256))
