"""Gathering candidates in groups, and cutting large groups into tiles that fit a task.

A member is a row ``(hood, node, load, n_members, n_blocks, may_shrink)``. Its ``load`` is the share
of a block that it fills. A tile is a pair of blocks of one neighbourhood, and a node takes part in
it by a row ``(hood, node, block, other_block, component)``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.sources.scratch import materialize

HUBS_PER_NEIGHBOURHOOD = 16


def build_neighbourhoods(entries: DataFrame, nodes: DataFrame) -> DataFrame:
    """Members, such that any two nodes with an entry in one ``bucket`` share a neighbourhood.

    A bucket's leader is its smallest node. The whole bucket goes to the smallest leader that its
    own leader has anywhere, which brings together the buckets of one group of near copies.

    Entries that name a ``hood`` and its ``n_members`` are gathered within it. A crowded part
    ``may_shrink`` further unless it still holds over half of that. This runs jobs.
    """
    if "hood" not in entries.columns:
        everything = {
            "hood": F.array().cast("array<long>"),
            "n_members": F.lit(2**63 - 1),
        }
        entries = entries.withColumns(everything)
    ends = entries.groupBy(F.struct("hood", "n_members").alias("parent"), "bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    shared = materialize(ends.filter(F.col("leader") < F.col("last")), "buckets")
    followers = (
        entries.join(shared, "bucket")
        .groupBy("parent", "node")
        .agg(F.collect_set("leader").alias("leaders"))
        .join(nodes.select("node", "load"), "node")
    )
    followers = materialize(followers, "followers")

    hood = F.array_append("parent.hood", F.array_min("leaders")).alias("hood")
    homes = followers.select("parent", F.col("node").alias("leader"), hood)
    members = followers.withColumn("leader", F.explode("leaders")).join(
        homes, ["parent", "leader"]
    )
    members = materialize(
        members.select("parent", "hood", "node", "load").distinct(), "members"
    )

    n_members = F.count("*")
    n_blocks = F.ceil(F.sum("load"))
    sizes = members.groupBy("hood").agg(
        n_members.alias("n_members"),
        n_blocks.alias("n_blocks"),
        ((n_blocks > 1) & (2 * n_members <= F.max("parent.n_members"))).alias(
            "may_shrink"
        ),
    )
    return members.drop("parent").join(materialize(sizes, "sizes"), "hood")


def build_block_tiles(members: DataFrame) -> DataFrame:
    """Every block on its own, together with a few hubs that all blocks of its neighbourhood get."""
    is_hub = F.pmod(F.xxhash64("hood", "node"), "n_members") < HUBS_PER_NEIGHBOURHOOD
    own = F.array(_block_id(F.col("n_blocks")))
    blocks = F.when(is_hub, F.sequence(F.lit(0), F.col("n_blocks") - 1)).otherwise(own)
    placed = members.select(
        "hood",
        "n_members",
        "node",
        is_hub.alias("is_hub"),
        F.explode(blocks).alias("block"),
    )
    return placed.withColumns(
        {"other_block": F.col("block"), "component": F.col("node")}
    )


def build_unmatched_tiles(members: DataFrame) -> DataFrame:
    """The blocks of nodes outside a neighbourhood's main ``component``, against all its blocks."""
    parts = members.groupBy("hood", "component").agg(F.sum("load").alias("load"))
    layouts = parts.groupBy("hood").agg(
        F.max_by("component", F.struct("load", "component")).alias("main"),
        F.ceil(F.max("load")).alias("n_inside"),
        F.ceil(F.sum("load") - F.max("load")).alias("n_outside"),
    )
    n_inside = F.col("n_inside")
    n_outside = F.col("n_outside")
    is_inside = F.col("component") == F.col("main")
    block = F.when(is_inside, n_outside + _block_id(n_inside)).otherwise(
        _block_id(n_outside)
    )
    n_met = F.when(is_inside, n_outside).otherwise(n_outside + n_inside)
    return members.join(
        materialize(layouts.filter(n_outside > 0), "layouts"), "hood"
    ).select(
        "hood",
        "node",
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), n_met - 1)).alias("other_block"),
        "component",
    )


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)
