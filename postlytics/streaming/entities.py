"""Streaming counts of hashtags and URLs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.functions.entities import hashtag_set
from postlytics.functions.times import MICROS_PER_HOUR, utc_hour
from postlytics.operators.entities import entity_counts, entity_counts_by_kind
from postlytics.operators.frames import persisted
from postlytics.sources.dumps import (
    bad_lines,
    select_valid_records,
    parse_lines,
    project_post_schema,
)
from postlytics.streaming.live_table import LiveTable


class EntityCounts(LiveTable):
    """Maintains ``(kind, token, n)`` from streamed dump lines. Malformed lines go to ``bad_lines``.

    Each batch adds its counts to the table, keeping the unbounded set of URLs out of stream state.
    """

    stored_schema = "kind string, token string, n bigint"

    def transform(self, lines: DataFrame) -> DataFrame:
        parsed = parse_lines(lines, project_post_schema("entities"))
        return parsed.withColumn("line", F.when(F.isnull("record"), F.col("line")))

    def commit(self, batch: DataFrame, version: int) -> None:
        with persisted(batch):
            self.side_output("bad_lines").upsert(bad_lines(batch), version)
            self.table.upsert(
                entity_counts_by_kind(select_valid_records(batch)), version
            )

    def merge(self, changes: DataFrame) -> DataFrame:
        return changes.groupBy("kind", "token").agg(F.sum("n").alias("n"))


class EntityTotals(LiveTable):
    """Maintains ``(token, n_before, n_added, n)``: initial totals plus counts from new dump files.

    The streaming checkpoint tracks processed files, so each file is counted exactly once.
    """

    stored_schema = "token string, n_before bigint, n_added bigint"

    def start_from(self, counts: DataFrame) -> None:
        """Initialize totals from ``(token, n)``, lowercasing tokens. No-op if the table exists."""
        zero = F.lit(0).cast("bigint").alias("n_added")
        initial = counts.select(
            F.lower("token").alias("token"), F.col("n").alias("n_before"), zero
        )
        self.table.upsert(self.merge(initial), 0)

    def transform(self, lines: DataFrame) -> DataFrame:
        return select_valid_records(parse_lines(lines, project_post_schema("entities")))

    def commit(self, batch: DataFrame, version: int) -> None:
        zero = F.lit(0).cast("bigint").alias("n_before")
        increments = entity_counts(batch).select(
            "token", zero, F.col("n").alias("n_added")
        )
        self.table.upsert(increments, version)

    def merge(self, changes: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("n_before", "n_added")]
        return changes.groupBy("token").agg(*sums)

    def read(self) -> DataFrame:
        return super().read().withColumn("n", F.col("n_before") + F.col("n_added"))


class HashtagWindows(LiveTable):
    """Maintains ``(hour_start, hashtag, n_posts)`` from fetched posts, regardless of arrival order.

    Rows fetched more than an hour after creation go to the ``late`` side output. Counted posts are
    recorded in ``uses``, sorted by hour. Each batch is deduplicated against only the hours it spans.
    """

    stored_schema = "hour_start timestamp, hashtag string, n_posts bigint"

    def transform(self, posts: DataFrame) -> DataFrame:
        return posts

    def commit(self, batch: DataFrame, version: int) -> None:
        hour = F.unix_seconds(utc_hour("created_at"))
        on_time = batch.filter(~_is_late())
        history = self.side_output("uses", sorted_by="hour")
        with persisted(batch):
            self.side_output("late").upsert(batch.filter(_is_late()), version)
            uses = on_time.select(hour, F.explode(hashtag_set()), "id_str").distinct()
            uses = uses.toDF("hour", "hashtag", "id_str")
            if history.exists():
                in_range = F.col("hour").between(
                    *on_time.agg(F.min(hour), F.max(hour)).first()
                )
                uses = uses.join(
                    history.read_unmerged().filter(in_range), uses.columns, "left_anti"
                )
            history.upsert(
                uses.withColumn("version", F.lit(version).cast("bigint")), version
            )
        new_uses = history.read_unmerged().filter(F.col("version") == version)
        count_columns = {"hour_start": F.timestamp_seconds("hour"), "n_posts": F.lit(1)}
        self.table.upsert(self.merge(new_uses.withColumns(count_columns)), version)

    def merge(self, changes: DataFrame) -> DataFrame:
        return changes.groupBy("hour_start", "hashtag").agg(
            F.sum("n_posts").alias("n_posts")
        )


def _is_late() -> Column:
    return F.unix_micros("collected_at") - F.unix_micros("created_at") > MICROS_PER_HOUR
