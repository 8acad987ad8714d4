"""The network of items that are used together: its links, clusters and central nodes.

A link is a row ``(a, b, weight)`` with ``a < b``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.operators.skew import ROWS_PER_TASK, salted_join
from postlytics.sources.scratch import materialize

DAMPING = 0.85
RANK_ITERATIONS = 20

_TILE = 64
_ITERATIONS_PER_LINEAGE = 5


def cooccurrence_edges(sets: DataFrame, column: str, tile: int = _TILE) -> DataFrame:
    """Links between items of the same set ``column``, weighted by the rows that hold both.

    Equal sets, such as those of reposts, are counted first and paired once. Pairs are formed
    within a row, never by a join, so a frequent item makes no hot partition. A set of more than
    ``tile`` items is cut into tiles of at most ``tile`` squared pairs, which go to different tasks.
    """
    return _count_pairs(_distinct_sets(sets, column), tile)


def frequent_cooccurrence_edges(
    stored: DataFrame, column: str, min_weight: int, tile: int = _TILE
) -> DataFrame:
    """The links of ``joint_use`` with at least ``min_weight``. This runs a job.

    An item that is itself rarer cannot be in such a link. Wide sets lose those items before they
    are paired, so a spam post with thousands of one-off hashtags costs next to nothing.
    """
    sets = stored.select(column)
    is_wide = F.size(column) > tile
    if not sets.filter(is_wide).isEmpty():
        counts = sets.select(F.explode(column).alias("item")).groupBy("item").count()
        members = (
            sets.filter(is_wide)
            .withColumn("row", F.monotonically_increasing_id())
            .select("row", F.explode(column).alias("item"))
        )
        kept = salted_join(members, counts.filter(F.col("count") >= min_weight), "item")
        thinned = (
            kept.groupBy("row").agg(F.collect_list("item").alias(column)).drop("row")
        )
        sets = sets.filter(~is_wide).unionByName(thinned)
    return cooccurrence_edges(sets, column, tile).filter(F.col("weight") >= min_weight)


def spanning_cooccurrence_edges(
    sets: DataFrame, column: str, min_weight: int
) -> DataFrame:
    """Few links ``(a, b)`` that connect exactly what ``frequent_joint_use`` does. This runs jobs.

    A set on ``min_weight`` rows is a clique, for which a star stands. In the other sets, rare items
    drop out, and items that always occur together are chained to one that is paired for them all.
    """
    distinct_sets = materialize(_distinct_sets(sets, column), "sets")
    is_clique = F.col("weight") >= min_weight
    stars = distinct_sets.filter(is_clique).select(
        F.get("items", 0).alias("a"), "items"
    )
    members = _memberships(distinct_sets.filter(~is_clique))
    twins = _group_equivalent_nodes(members).filter(F.col("uses") >= min_weight)
    pairs = _count_pairs(
        _collapse_equivalent_nodes(members, twins, F.col("node")), _TILE
    )
    links = (
        stars.select("a", F.explode("items").alias("b"))
        .union(twins.select("least", "node"))
        .union(pairs.filter(F.col("weight") >= min_weight).select("a", "b"))
    )
    return links.filter(F.col("a") < F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node but the least of its component, which is ``root``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so a chain of any length takes few iterations. This runs jobs.
    """
    edges = links.select(F.col("b").alias("node"), F.col("a").alias("root"))
    edges = materialize(edges, "components")
    while not _is_forest_of_stars(edges):
        edges = materialize(_large_star(edges), "components")
        edges = materialize(_small_star(edges), "components")
    return edges


def page_rank(
    sets: DataFrame,
    column: str,
    iterations: int = RANK_ITERATIONS,
    damping: float = DAMPING,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """``(node, n_neighbors, score)`` by PageRank over the links of ``joint_use``. This runs jobs.

    The links are never made. Each set sums what its members send and hands every member the rest,
    so an iteration is linear in the memberships. Those of a hub are stored in several slices, and
    its score is sent to each of them.
    """
    members = _memberships(_distinct_sets(sets, column))
    nodes = members.groupBy("node").agg(
        F.ceil(F.count("*") / rows_per_task).alias("n_slices"),
        F.sum(F.col("weight") * (F.col("size") - 1)).alias("strength"),
    )
    nodes = materialize(nodes, "nodes")
    n_nodes, most_slices = nodes.agg(F.count("*"), F.max("n_slices")).first()
    has_hubs = (most_slices or 0) > 1
    slots = members.select("set", "node", "weight")
    if has_hubs:
        sliced = salted_join(slots, nodes, "node", rows_per_task=rows_per_task)
        own_slice = F.pmod(F.xxhash64("set"), "n_slices").alias("slice")
        slots = materialize(sliced.select(*slots.columns, own_slice), "slices")

    even_share = 1 / max(n_nodes, 1)
    scores = nodes.withColumn("score", F.lit(even_share))
    from_others = F.sum("sent").over(Window.partitionBy("set")) - F.col("sent")
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_LINEAGE == 0:
            scores = materialize(scores, "scores")
        sent = scores.withColumn("sent", F.col("score") / F.col("strength"))
        if has_hubs:
            sent = sent.withColumn(
                "slice", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1))
            )
        scores = (
            slots.join(sent.hint("merge"), ["node", "slice"] if has_hubs else "node")
            .withColumn("received", F.col("weight") * from_others)
            .groupBy("node")
            .agg(
                *(F.max(name).alias(name) for name in ("n_slices", "strength")),
                ((1 - damping) * even_share + damping * F.sum("received")).alias(
                    "score"
                ),
            )
        )
    return _count_neighbors(members).join(scores.select("node", "score"), "node")


def _distinct_sets(sets: DataFrame, column: str) -> DataFrame:
    linking = sets.filter(F.size(column) > 1)
    return linking.groupBy(F.sort_array(column).alias("items")).agg(
        F.count("*").alias("weight")
    )


def _memberships(distinct_sets: DataFrame) -> DataFrame:
    numbered = distinct_sets.withColumns(
        {"set": F.monotonically_increasing_id(), "size": F.size("items")}
    )
    members = numbered.select("set", "weight", "size", F.explode("items").alias("node"))
    return materialize(members, "memberships")


def _group_equivalent_nodes(members: DataFrame) -> DataFrame:
    """Each ``node`` with its ``uses``, and the ``least`` of the ``n_twins`` in the very same sets.

    Twins are recognized by two independent 64-bit digests of their sets.
    """
    digests = (F.bit_xor(F.xxhash64(F.lit(seed), "set")) for seed in range(2))
    nodes = members.groupBy("node").agg(
        F.array(*digests).alias("sets"), F.sum("weight").alias("uses")
    )
    kinds = nodes.groupBy("sets").agg(
        F.min("node").alias("least"), F.count("*").alias("n_twins")
    )
    return materialize(salted_join(nodes, kinds, "sets").drop("sets"), "twins")


def _collapse_equivalent_nodes(
    members: DataFrame, twins: DataFrame, item: Column
) -> DataFrame:
    leaders = salted_join(
        members, twins.filter(F.col("node") == F.col("least")), "node"
    )
    return leaders.groupBy("set", "weight").agg(
        F.sort_array(F.collect_list(item)).alias("items")
    )


def _count_neighbors(members: DataFrame) -> DataFrame:
    """Twins have the same neighbours, so one of them is paired in place of all."""
    twins = _group_equivalent_nodes(members)
    pairs = _count_pairs(
        _collapse_equivalent_nodes(members, twins, F.struct("node", "n_twins")), _TILE
    )
    ends = pairs.selectExpr(
        "stack(2, a.node, b.n_twins, b.node, a.n_twins) AS (least, n)"
    )
    others = ends.groupBy("least").agg(F.sum("n").alias("n_others"))
    n_neighbors = F.coalesce("n_others", F.lit(0)) + F.col("n_twins") - 1
    counted = salted_join(twins, others, "least", "left")
    return counted.select("node", n_neighbors.alias("n_neighbors"))


def _count_pairs(distinct_sets: DataFrame, tile: int) -> DataFrame:
    items = F.col("items")
    is_wide = F.size(items) > tile
    narrow = distinct_sets.filter(~is_wide).select(
        items.alias("firsts"), items.alias("seconds"), "weight"
    )
    wide = (
        distinct_sets.filter(is_wide)
        .withColumn("row", F.explode(F.sequence(F.lit(1), F.size(items), F.lit(tile))))
        .withColumn("column", F.explode(F.sequence("row", F.size(items), F.lit(tile))))
        .select(
            F.slice(items, "row", tile).alias("firsts"),
            F.slice(items, "column", tile).alias("seconds"),
            "weight",
        )
        .repartition(distinct_sets.sparkSession.sparkContext.defaultParallelism)
    )
    return (
        narrow.unionByName(wide)
        .withColumn("a", F.explode("firsts"))
        .withColumn("b", F.explode("seconds"))
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("weight"))
    )


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    least = _min_neighbors(edges).withColumnRenamed("node", "root")
    relinked = salted_join(edges, least, "root", "left")
    return relinked.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    relinked = salted_join(edges, _min_neighbors(edges), "node")
    moved = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return relinked.select(moved.alias("node"), F.col("least").alias("root")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    ends = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    roles = ends.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("n")
    )
    return roles.filter(F.col("is_leaf") & (F.col("n") > 1)).isEmpty()
