"""Discussion threads, rebuilt from chains of replies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.labels import class_counts
from postlytics.operators.frames import union_all
from postlytics.operators.labels import with_known_class
from postlytics.operators.posts import latest_versions
from postlytics.operators.skew import salted_join
from postlytics.sources.scratch import materialize


def thread_roots(stored: DataFrame) -> DataFrame:
    """``(id_str, root_id, depth)`` for each distinct post that reaches a root. This runs jobs.

    A root's ``reply_to`` is null or names no stored post. Every pass doubles how far up a post
    has looked, so a chain of a million replies takes twenty. Cycles reach no root.
    """
    ids = stored.select(F.col("id_str").alias("reply_to"), F.lit(1).alias("depth"))
    replies = salted_join(stored.select("id_str", "reply_to").dropna(), ids, "reply_to")
    climbing = materialize(replies.withColumnRenamed("reply_to", "above"), "replies")
    roots = stored.select("id_str").join(climbing, "id_str", "left_anti")
    arrived = [roots.withColumns({"above": F.col("id_str"), "depth": F.lit(0)})]
    while True:
        known = union_all(
            *(part.withColumn("at_root", F.lit(True)) for part in arrived),
            climbing.withColumn("at_root", F.lit(False)),
        )
        ahead = known.select("id_str", "above", "depth", "at_root")
        ahead = ahead.toDF("above", "further", "steps", "at_root")
        jumped = salted_join(climbing, ahead, "above").select(
            "id_str",
            F.col("further").alias("above"),
            (F.col("depth").cast("bigint") + F.col("steps")).alias("depth"),
            "at_root",
        )
        jumped = materialize(jumped, "replies")
        n_arrived, n_jumped = jumped.agg(F.count_if("at_root"), F.count("*")).first()
        arrived.append(jumped.filter("at_root").drop("at_root"))
        climbing = jumped.filter(~F.col("at_root")).drop("at_root")
        if n_arrived in (0, n_jumped):
            return union_all(*arrived).withColumnRenamed("above", "root_id")


def thread_sentiment(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Per root with a reply: its label, and its thread's replies, accounts, depth and classes."""
    latest = materialize(latest_versions(posts, "user_id", "reply_to"), "latest-posts")
    members = with_known_class(thread_roots(latest).join(latest, "id_str"), labels)
    is_reply = F.col("depth") > 0
    label = F.col("sentiment_label")
    threads = members.groupBy("root_id").agg(
        F.max(F.when(~is_reply, label)).alias("root_label"),
        F.count_if(is_reply).alias("n_replies"),
        F.count_distinct("user_id").alias("n_accounts"),
        F.max("depth").cast("int").alias("depth"),
        *class_counts(F.when(is_reply, label)),
    )
    return threads.filter(F.col("n_replies") > 0)
