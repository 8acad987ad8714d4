"""Who and what drives the counts: accounts, web hosts and reposts, in each post's latest fetch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.entities import (
    extract_hashtags,
    extract_urls,
    link_host,
    extract_raw_urls,
)
from postlytics.functions.times import MICROS_PER_MINUTE, MICROS_PER_SECOND
from postlytics.operators.frames import with_column_once
from postlytics.operators.ordering import consecutive_gaps, top_k
from postlytics.operators.posts import latest_hashtags, latest_versions
from postlytics.sources.scratch import materialize


def link_host_counts(posts: DataFrame) -> DataFrame:
    """Per web host: its link occurrences and its distinct links, posts and accounts."""
    latest = latest_versions(posts, "user_id", urls=extract_raw_urls())
    links = latest.withColumn("url", F.explode("urls"))
    return (
        with_column_once(links, "host", link_host("url"))
        .filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("n_links"),
            F.count_distinct("url").alias("n_urls"),
            F.count_distinct("id_str").alias("n_posts"),
            F.count_distinct("user_id").alias("n_accounts"),
        )
    )


def account_activity(posts: DataFrame) -> DataFrame:
    """Per account: its posts, reposts, hashtags and the median time between posts. This runs jobs.

    No step holds all posts of an account, so a bot with much of the table is no bottleneck.
    """
    latest = latest_hashtags(
        posts,
        "user_id",
        written=F.unix_micros("created_at"),
        is_repost=F.isnotnull("repost_of"),
    )
    latest = materialize(latest.drop("id_str"), "account-posts")
    volume = latest.groupBy("user_id").agg(
        F.count("*").alias("n_posts"), F.count_if("is_repost").alias("n_reposts")
    )
    most_used = F.min(F.struct(-F.col("count"), "hashtag"))["hashtag"]
    hashtags = (
        latest.select("user_id", F.explode("hashtags").alias("hashtag"))
        .groupBy("user_id", "hashtag")
        .count()
        .groupBy("user_id")
        .agg(F.count("*").alias("n_hashtags"), most_used.alias("top_hashtag"))
    )
    gaps = consecutive_gaps(latest, "user_id", "written", MICROS_PER_MINUTE)
    # The percentile keeps one count per distinct gap. Gaps add up to the time span, so however many
    # posts there are, a month holds at most 2.3 million distinct ones in microseconds.
    median_gap = F.percentile("gap", 0.5, F.col("n")) / MICROS_PER_SECOND
    pace = gaps.groupBy("user_id").agg(median_gap.alias("median_gap_s"))
    with_hashtags = volume.join(hashtags, "user_id", "left").fillna(0, "n_hashtags")
    return with_hashtags.join(pace, "user_id", "left")


def most_reposted_posts(posts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` originals with the most reposts, with their text if stored. This runs jobs."""
    n_entities = F.size(extract_hashtags()) + F.size(extract_urls())
    originals = (
        latest_versions(posts, "repost_of", "user_id", n_entities=n_entities)
        .filter(F.col("repost_of").isNotNull())
        .groupBy(F.col("repost_of").alias("id_str"))
        .agg(
            F.count("*").alias("n_reposts"),
            F.count_distinct("user_id").alias("n_accounts"),
            F.sum("n_entities").alias("n_entities"),
        )
    )
    top = materialize(
        top_k(originals, k, [F.desc("n_reposts"), "id_str"]), "most-reposted"
    )
    # At most k ids are broadcast, so only their texts are ever shuffled.
    fetches = posts.join(F.broadcast(top.select("id_str")), "id_str", "left_semi")
    texts = latest_versions(fetches, "full_text", is_stored=F.lit(True))
    return top.join(texts, "id_str", "left").select(
        "rank",
        F.col("id_str").alias("original_id"),
        "n_reposts",
        "n_accounts",
        "n_entities",
        F.isnotnull("is_stored").alias("is_stored"),
        "full_text",
    )
