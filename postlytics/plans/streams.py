"""Streaming table backfills: replay a stored table in micro-batches, restarting after each."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from postlytics.labeling.services import keyword_service
from postlytics.plans.inputs import stored_model
from postlytics.sources.counts import select_valid_counts, parse_count_lines
from postlytics.sources.scratch import scratch_path
from postlytics.sources.tables import read_table
from postlytics.streaming.entities import EntityCounts, EntityTotals, HashtagWindows
from postlytics.streaming.feeds import replay, replay_files
from postlytics.streaming.labels import LabeledVersions, ReplyMatches
from postlytics.streaming.live_table import LiveTable
from postlytics.streaming.posts import HourlySentiment, LatestPosts
from postlytics.streaming.trials import BestCheckpoints

NUM_MICRO_BATCHES = 3


def entity_counts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the totals from previous runs, counting each dump file once."""
    totals = EntityTotals(spark, scratch_path(spark, "entity-totals"))
    totals.start_from(
        select_valid_counts(
            parse_count_lines(read_table(spark, data_dir, "count_lines"))
        )
    )
    return _backfill(totals, _replay_dump(spark, data_dir))


def stream_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running hashtag and URL counts as dump files arrive."""
    counts = EntityCounts(spark, scratch_path(spark, "entity-counts"))
    return _backfill(counts, _replay_dump(spark, data_dir))


def stream_clean_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each version of a post's text once with the stub service as dump files arrive."""
    labeled = LabeledVersions(
        spark, scratch_path(spark, "labeled-versions"), keyword_service()
    )
    return _backfill(labeled, _replay_dump(spark, data_dir))


def stream_hashtag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per hashtag and hour, dropping duplicates and quarantining late events."""
    windows = HashtagWindows(spark, scratch_path(spark, "hashtag-windows"))
    feed = _replay_table(
        spark, data_dir, "posts", "collected_at", "id_str", "created_at", "entities"
    )
    return _backfill(windows, feed)


def stream_post_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each post from a stream with duplicates and refetches."""
    latest_posts = LatestPosts(spark, scratch_path(spark, "newest-posts"))
    columns = "id_str", "full_text", "repost_count", "favorite_count"
    return _backfill(
        latest_posts, _replay_table(spark, data_dir, "posts", "collected_at", *columns)
    )


def stream_sentiment_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream with the saved model and count predictions per hour and class."""
    model = stored_model(spark, data_dir)
    hourly_sentiment = HourlySentiment(
        spark, scratch_path(spark, "hourly-sentiment"), model
    )
    feed = _replay_table(
        spark, data_dir, "posts", "collected_at", "created_at", "full_text"
    )
    return _backfill(hourly_sentiment, feed)


def stream_match_label_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join labeling requests to replies, flagging requests that time out after ten minutes."""
    return _backfill(
        ReplyMatches(spark, scratch_path(spark, "reply-matches")),
        _replay_table(spark, data_dir, "label_requests", "sent_at"),
        _replay_table(spark, data_dir, "label_replies", "received_at"),
    )


def stream_best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each trial's best checkpoint as training log records arrive."""
    best_checkpoints = BestCheckpoints(spark, scratch_path(spark, "best-checkpoints"))
    return _backfill(
        best_checkpoints, _replay_table(spark, data_dir, "training_log", "logged_at")
    )


def _backfill(live_table: LiveTable, *feeds: Iterator[DataFrame]) -> DataFrame:
    for streams in zip(*feeds, strict=True):
        live_table.run(*streams)
    return live_table.read()


def _replay_table(
    spark: SparkSession, data_dir: str, table_name: str, order_by: str, *columns: str
) -> Iterator[DataFrame]:
    df = read_table(spark, data_dir, table_name)
    df = df.select(order_by, *columns) if columns else df
    return replay(df, order_by, scratch_path(spark, table_name), NUM_MICRO_BATCHES)


def _replay_dump(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    archive = read_table(spark, data_dir, "post_lines")
    return replay_files(archive, scratch_path(spark, "post_lines"), NUM_MICRO_BATCHES)
