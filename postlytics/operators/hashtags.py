"""Hashtag trends and topics. Each post counts once per hashtag, in its latest fetch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions.entities import hashtag_set, hashtags_in_text, lowercase_set
from postlytics.functions.text import language_or_unknown
from postlytics.functions.times import utc_day
from postlytics.operators.frames import with_column_once
from postlytics.operators.graph import (
    connected_components,
    frequent_cooccurrence_edges,
    page_rank,
    spanning_cooccurrence_edges,
)
from postlytics.operators.ordering import top_k
from postlytics.operators.posts import latest_hashtags, latest_versions
from postlytics.operators.skew import salted_join
from postlytics.sources.scratch import materialize

MIN_SHARED_POSTS = 2


def daily_top_hashtags(posts: DataFrame, k: int = 20) -> DataFrame:
    """Each UTC day's ``k`` most used hashtags, with their accounts and the day before's use."""
    use = (
        latest_hashtags(posts, "user_id", day=utc_day("created_at"))
        .withColumn("hashtag", F.explode("hashtags"))
        .groupBy("day", "hashtag")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_distinct("user_id").alias("n_accounts"),
        )
    )
    day_before = (
        Window.partitionBy("hashtag").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    use = use.withColumn(
        "before", F.coalesce(F.sum("n_posts").over(day_before), F.lit(0))
    )
    return top_k(use, k, [F.desc("n_posts"), "hashtag"], per=["day"]).select(
        "day",
        "rank",
        "hashtag",
        "n_posts",
        "n_accounts",
        F.col("before").alias("n_posts_day_before"),
    )


def hashtag_pairs(posts: DataFrame, min_posts: int = MIN_SHARED_POSTS) -> DataFrame:
    """Hashtags that share ``min_posts`` posts, and their lift over chance. This runs jobs."""
    tagged = _materialize_hashtag_sets(posts)
    pairs = frequent_cooccurrence_edges(tagged, "hashtags", min_posts)
    pairs = materialize(
        pairs.toDF("hashtag_a", "hashtag_b", "n_posts"), "hashtag-pairs"
    )
    use = tagged.select(F.explode("hashtags")).groupBy("col").count()
    for side in ("a", "b"):
        pairs = salted_join(
            pairs, use.toDF(f"hashtag_{side}", f"n_{side}"), f"hashtag_{side}"
        )
    lift = F.col("n_posts") / F.col("n_a") * tagged.count() / F.col("n_b")
    return pairs.select(
        "hashtag_a", "hashtag_b", "n_posts", "n_a", "n_b", lift.alias("lift")
    )


def hashtag_clusters(posts: DataFrame, min_posts: int = MIN_SHARED_POSTS) -> DataFrame:
    """Every hashtag with the name and size of its cluster of joint use. This runs jobs."""
    tagged = _materialize_hashtag_sets(posts)
    members = connected_components(
        spanning_cooccurrence_edges(tagged, "hashtags", min_posts)
    )
    hashtags = tagged.select(F.explode("hashtags").alias("node")).distinct()
    assigned = hashtags.join(members, "node", "left").select(
        F.col("node").alias("hashtag"), F.coalesce("root", "node").alias("cluster_tag")
    )
    sizes = assigned.groupBy("cluster_tag").agg(F.count("*").alias("cluster_size"))
    sized = salted_join(assigned, sizes, "cluster_tag")
    return sized.select("hashtag", "cluster_tag", "cluster_size")


def hashtag_rank(posts: DataFrame) -> DataFrame:
    """Every linked hashtag's PageRank in the network of joint use. This runs jobs."""
    return page_rank(latest_hashtags(posts), "hashtags").withColumnRenamed(
        "node", "hashtag"
    )


def extraction_agreement(posts: DataFrame) -> DataFrame:
    """Per language, how the hashtags found in the text compare with those listed for the post."""
    found, listed = F.col("found"), F.col("listed")
    latest = latest_versions(
        posts, "full_text", lang=language_or_unknown(), listed=hashtag_set()
    )
    overlaps = {
        "n_both": F.size(F.array_intersect(found, listed)),
        "n_text_only": F.size(F.array_except(found, listed)),
        "n_listed_only": F.size(F.array_except(listed, found)),
    }
    return (
        with_column_once(latest, "found", lowercase_set(hashtags_in_text("full_text")))
        .withColumns(overlaps)
        .groupBy("lang")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if(F.col("n_text_only") + F.col("n_listed_only") == 0).alias(
                "n_equal"
            ),
            *(F.sum(name).alias(name) for name in overlaps),
        )
    )


def _materialize_hashtag_sets(posts: DataFrame) -> DataFrame:
    tagged = latest_hashtags(posts).filter(F.size("hashtags") > 0).select("hashtags")
    return materialize(tagged, "hashtag-sets")
