"""Near deduplication by MinHash: banding, signature verification, and connected components.

1. Documents with equal shingle sets become one node.
2. Nodes that share a band's bucket are gathered in a neighbourhood, so a text is shuffled about
   once however many bands agree. No table of candidate pairs is ever made.
3. A task verifies a neighbourhood's signatures, confirms on full sets, and reports what it joined.
4. Alternating large-star and small-star steps turn these reports into components.

No bucket is capped, and none has to fit in a task. A crowded neighbourhood is regrouped by its
members' rarest shingles, which parts texts that merely share a passage. What stays crowded is cut
into blocks. A few hubs sent to every block join a mass of near copies in linear time, and only the
nodes left outside that mass meet the other blocks as well. None of these steps loses a link.

A text without words, null included, is linked with nothing, and so is a row with a null id. Rows
that repeat an id are each judged by their own text. An empty table gives an empty result.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.llm.batches import to_valid_utf8
from postlytics.llm.components import find_connected_components
from postlytics.llm.joins import rows_among, rows_not_among
from postlytics.llm.minhash import (
    MinHashConfig,
    cluster_near_duplicates,
    select_prefix_shingles,
)
from postlytics.llm.neighbourhoods import (
    build_block_tiles,
    build_neighbourhoods,
    build_unmatched_tiles,
)
from postlytics.operators.frames import union_all
from postlytics.sources.scratch import materialize

BLOCK_DOCS = 256
BLOCK_SHINGLES = 2**20


def find_near_duplicate_groups(
    docs: DataFrame,
    resemblance: MinHashConfig = MinHashConfig(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """For every row: ``doc_id, n_shingles, component_id, kept``. This runs jobs.

    ``component_id`` is the smallest id that links lead to, and ``kept`` says that it is the row's
    own. ``block_docs`` bounds what a task holds at once, and changes no result.
    """
    doc_id = F.col("row_key.doc_id")
    component_id = F.col("least_key.doc_id")
    return _assign_duplicate_groups(docs, resemblance, block_docs).select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: MinHashConfig = MinHashConfig(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Exactly one row of each group: the one with the smallest id. This runs jobs.

    If several rows of the group have that id, a hash of the text decides between them.
    """
    is_least = (F.col("row_key") == F.col("least_key")).alias("kept")
    verdicts = (
        _assign_duplicate_groups(docs, resemblance, block_docs)
        .groupBy("row_key", is_least)
        .count()
    )
    surplus = verdicts.filter(~F.col("kept") | (F.col("count") > 1)).drop("count")
    surplus = materialize(surplus, "surplus")
    rows = docs.select(_row_key(), F.struct("*").alias("row"))
    kept = rows_not_among(rows, surplus, "row_key")
    if not (repeated := surplus.filter("kept")).isEmpty():
        kept = kept.union(
            rows_among(rows, repeated, "row_key").dropDuplicates(["row_key"])
        )
    return kept.select("row.*")


def _row_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def _assign_duplicate_groups(
    docs: DataFrame, resemblance: MinHashConfig, block_docs: int
) -> DataFrame:
    """For every row: its ``row_key``, ``n_shingles``, and the ``least_key`` of its group."""
    sketched = docs.select(_row_key(), resemblance.sketch("text").alias("sketch"))
    sketches = materialize(sketched.select("row_key", "sketch.*"), "sketches")
    is_linkable = F.col("row_key.doc_id").isNotNull() & (F.col("n_shingles") > 0)
    nodes = (
        sketches.filter(is_linkable)
        .groupBy("set_key", "n_shingles")
        .agg(F.min("row_key").alias("row_key"), F.first("signature").alias("signature"))
    )
    share = F.least(F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1))
    nodes = nodes.withColumn("load", F.greatest(share, F.lit(1 / block_docs)))
    nodes = materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    placed = _with_component(nodes, _find_component_roots(docs, nodes, resemblance))
    names = placed.groupBy("component").agg(F.min("row_key").alias("least_key"))
    labels = placed.join(materialize(names, "names"), "component").select(
        "set_key", "least_key"
    )
    labelled = union_all(
        sketches.filter(is_linkable).join(labels, "set_key"),
        sketches.filter(~is_linkable).withColumn("least_key", F.col("row_key")),
    )
    return labelled.select("row_key", "n_shingles", "least_key")


def _find_component_roots(
    docs: DataFrame, nodes: DataFrame, resemblance: MinHashConfig
) -> DataFrame:
    """``(node, root)`` for every node that is connected to a smaller one."""
    bands = nodes.select(
        "node", F.explode(resemblance.band_keys("signature")).alias("bucket")
    )
    members = build_neighbourhoods(bands, nodes)
    candidates = materialize(
        _with_texts(nodes.join(members, "node", "left_semi"), docs), "texts"
    )
    members = _split_skewed_neighbourhoods(members, candidates, resemblance)

    forest = find_connected_components(
        _verify_candidates(build_block_tiles(members), candidates, resemblance)
    )
    if (crowd := members.filter(F.col("n_blocks") > 1)).isEmpty():
        return forest
    tiles = build_unmatched_tiles(_with_component(crowd, forest))
    links = materialize(_verify_candidates(tiles, candidates, resemblance), "links")
    return forest if links.isEmpty() else find_connected_components(forest.union(links))


def _with_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    wanted = materialize(nodes, "wanted")
    texts = docs.select(_row_key(), to_valid_utf8("text").alias("text"))
    return wanted.join(
        rows_among(texts, wanted, "row_key").dropDuplicates(["row_key"]), "row_key"
    )


def _split_skewed_neighbourhoods(
    members: DataFrame, candidates: DataFrame, resemblance: MinHashConfig
) -> DataFrame:
    """Regroup each crowded neighbourhood by rare shingles, for as long as that halves it."""

    def list_rare(tile: pa.Table) -> pa.Table:
        rare = pa.array(select_prefix_shingles(tile, resemblance), pa.list_(pa.int64()))
        return tile.select(["hood", "n_members", "node"]).append_column("rare", rare)

    schema = "hood array<long>, n_members long, node long, rare array<long>"
    settled = []
    while not (crowd := members.filter("may_shrink")).isEmpty():
        settled.append(members.filter(~F.col("may_shrink")))
        listed = materialize(
            _apply_per_tile(build_block_tiles(crowd), candidates, list_rare, schema),
            "rare",
        )
        entries = listed.withColumn("shingle", F.explode("rare"))
        members = build_neighbourhoods(
            entries.withColumn("bucket", F.xxhash64("hood", "shingle")), candidates
        )
    return union_all(members, *settled)


def _verify_candidates(
    tiles: DataFrame, candidates: DataFrame, resemblance: MinHashConfig
) -> DataFrame:
    """``(node, root)`` for the components that tasks find to be one within a tile."""
    least_agreement = resemblance.least_agreement()

    def link(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("is_right")
        before = tile["component"].to_numpy()
        after = cluster_near_duplicates(tile, resemblance, least_agreement)
        node, root = np.unique(np.stack([before, after])[:, before != after], axis=1)
        return pa.table({"node": node, "root": root})

    return _apply_per_tile(tiles, candidates, link, "node long, root long")


def _apply_per_tile(
    tiles: DataFrame,
    candidates: DataFrame,
    work: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to the nodes of each tile, with their signatures and texts."""
    left = F.least("block", "other_block")
    right = F.greatest("block", "other_block")
    filled = tiles.join(
        candidates.select("node", "signature", "text"), "node"
    ).withColumns(
        {
            "tile": F.struct("hood", left, right),
            "is_left": F.col("block") == left,
            "is_right": F.col("block") == right,
        }
    )
    return filled.groupBy("tile").applyInArrow(work, schema)


def _with_component(nodes: DataFrame, forest: DataFrame) -> DataFrame:
    joined = nodes.join(forest, "node", "left")
    return joined.withColumn("component", F.coalesce("root", "node")).drop("root")
