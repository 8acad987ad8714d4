"""Reports on hashtags, hosts, accounts and sentiment over deduplicated posts."""

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators import activity, hashtags, sentiment, threads
from postlytics.sources.tables import read_table


def sentiment_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of negative, neutral and positive posts per hashtag."""
    labels = read_table(spark, data_dir, "post_labels")
    return sentiment.sentiment_by_hashtag(read_table(spark, data_dir, "posts"), labels)


def sentiment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by day and language, with a rolling seven-day net sentiment."""
    labels = read_table(spark, data_dir, "post_labels")
    return sentiment.sentiment_by_day(read_table(spark, data_dir, "posts"), labels)


def reply_thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each reply thread's size, depth and sentiment, with its root post's label."""
    labels = read_table(spark, data_dir, "post_labels")
    return threads.thread_sentiment(read_table(spark, data_dir, "posts"), labels)


def link_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate links by host, with distinct post and account counts."""
    return activity.link_host_counts(read_table(spark, data_dir, "posts"))


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hashtag usage and posting frequency per account."""
    return activity.account_activity(read_table(spark, data_dir, "posts"))


def most_reposted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most reposted posts, with the number of entities in their reposts."""
    return activity.most_reposted_posts(read_table(spark, data_dir, "posts"))


def daily_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hashtags per day, with their counts for the previous day."""
    return hashtags.daily_top_hashtags(read_table(spark, data_dir, "posts"))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for hashtag pairs."""
    return hashtags.hashtag_pairs(read_table(spark, data_dir, "posts"))


def hashtag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hashtags into topics using connected components of the co-occurrence graph."""
    return hashtags.hashtag_clusters(read_table(spark, data_dir, "posts"))


def hashtag_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hashtags by PageRank on the co-occurrence graph."""
    return hashtags.hashtag_rank(read_table(spark, data_dir, "posts"))


def hashtag_extraction_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hashtags extracted from the text with those in the post metadata, per language."""
    return hashtags.extraction_agreement(read_table(spark, data_dir, "posts"))
