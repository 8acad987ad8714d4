"""Streaming jobs that incrementally update a live table from input directories.

With a trigger ``interval`` such as ``"1 minute"`` they run until stopped. Without one they process
the available data and return, which suits scheduled runs. In both modes, a restart resumes where
the previous run stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from postlytics.jobs.result import JobResult
from postlytics.labeling.services import LabelService
from postlytics.models.sequence import SequenceModel
from postlytics.sources.counts import scan_counts_tsv
from postlytics.streaming.entities import EntityCounts, EntityTotals, HashtagWindows
from postlytics.streaming.feeds import read_text_stream, read_parquet_stream
from postlytics.streaming.labels import LabeledVersions, ReplyMatches
from postlytics.streaming.live_table import LiveTable
from postlytics.streaming.posts import HourlySentiment, LatestPosts
from postlytics.streaming.trials import BestCheckpoints


def follow_entity_counts(
    spark: SparkSession, input_path: str, output_path: str, interval: str | None = None
) -> JobResult:
    """Maintain running hashtag and URL counts as dump files arrive."""
    return _run_streams(
        EntityCounts(spark, output_path), interval, read_text_stream(spark, input_path)
    )


def follow_entity_totals(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    counts_path: str | None = None,
    interval: str | None = None,
) -> JobResult:
    """Add each new dump file's counts once to stored totals, optionally seeded from count files."""
    totals = EntityTotals(spark, output_path)
    if counts_path:
        totals.start_from(scan_counts_tsv(spark, counts_path, strict=False))
    return _run_streams(totals, interval, read_text_stream(spark, input_path))


def follow_labels(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    service: LabelService,
    interval: str | None = None,
) -> JobResult:
    """Clean posts as dump files arrive, and label each version of a post's text once."""
    labeled = LabeledVersions(spark, output_path, service)
    return _run_streams(labeled, interval, read_text_stream(spark, input_path))


def follow_hashtag_hours(
    spark: SparkSession, posts_path: str, output_path: str, interval: str | None = None
) -> JobResult:
    """Count posts per hashtag and hour, dropping duplicates and quarantining late data."""
    return _run_streams(
        HashtagWindows(spark, output_path),
        interval,
        read_parquet_stream(spark, posts_path),
    )


def follow_newest_posts(
    spark: SparkSession, posts_path: str, output_path: str, interval: str | None = None
) -> JobResult:
    """Maintain the latest version of each post from a stream with duplicate and refetched posts."""
    return _run_streams(
        LatestPosts(spark, output_path),
        interval,
        read_parquet_stream(spark, posts_path),
    )


def follow_sentiment(
    spark: SparkSession,
    posts_path: str,
    vocabulary_path: str,
    weights_path: str,
    output_path: str,
    interval: str | None = None,
) -> JobResult:
    """Score a stream of posts with a saved model and maintain hourly counts per class."""
    model = SequenceModel.load(spark, vocabulary_path, weights_path)
    hourly_sentiment = HourlySentiment(spark, output_path, model)
    return _run_streams(
        hourly_sentiment, interval, read_parquet_stream(spark, posts_path)
    )


def follow_replies(
    spark: SparkSession,
    requests_path: str,
    replies_path: str,
    output_path: str,
    interval: str | None = None,
) -> JobResult:
    """Match labelling requests with their replies and flag those unanswered after ten minutes."""
    streams = read_parquet_stream(spark, requests_path), read_parquet_stream(
        spark, replies_path
    )
    return _run_streams(ReplyMatches(spark, output_path), interval, *streams)


def follow_trials(
    spark: SparkSession, log_path: str, output_path: str, interval: str | None = None
) -> JobResult:
    """Track the best checkpoint of each training trial as log records arrive."""
    return _run_streams(
        BestCheckpoints(spark, output_path),
        interval,
        read_parquet_stream(spark, log_path),
    )


def _run_streams(
    live_table: LiveTable, interval: str | None, *streams: DataFrame
) -> JobResult:
    live_table.run(*streams, interval=interval)
    return JobResult(live_table.read(), {"table_version": live_table.table.version})
