"""Tests for co-occurrence, connected components and PageRank against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest

from postlytics.operators.graph import (
    connected_components,
    frequent_cooccurrence_edges,
    cooccurrence_edges,
    page_rank,
    spanning_cooccurrence_edges,
)
from tests.support import collect_sorted_rows


def make_edges_df(spark, pairs):
    return spark.createDataFrame([sorted(pair) for pair in pairs], "a long, b long")


def make_sets_df(spark, sets):
    return spark.createDataFrame([(list(items),) for items in sets], "s array<long>")


def test_tiled_cooccurrence_counts_each_pair_once_per_set(spark):
    rng = random.Random(4)
    sets = [rng.sample(range(30), size) for size in (0, 1, 2, 4, 5, 8, 9, 23)] * 2
    edges_df = cooccurrence_edges(
        spark.createDataFrame([(s,) for s in sets], "s array<long>"), "s", tile=4
    )
    expected = Counter(
        pair for items in sets for pair in combinations(sorted(items), 2)
    )
    assert {(a, b): weight for a, b, weight in edges_df.collect()} == expected


def test_pruning_rare_items_from_large_sets_preserves_frequent_edges(spark):
    rng = random.Random(8)
    sets = [rng.sample(range(40), size) for size in (2, 3, 3, 9, 12, 20)]
    sets.append(sets[3])
    pair_counts = Counter(
        pair for items in sets for pair in combinations(sorted(items), 2)
    )
    sets[0] = [*sets[0], *range(1000, 101_000)]
    sets_df = spark.createDataFrame([(items,) for items in sets], "s array<long>")
    edges_df = frequent_cooccurrence_edges(sets_df, "s", min_weight=2, tile=4)
    assert collect_sorted_rows(edges_df) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= 2
    )


def test_connected_components_of_shuffled_path_star_and_cycle(spark):
    path_nodes = random.Random(5).sample(range(100), 100)
    star_edges = [(299, spoke) for spoke in range(200, 299)]
    cycle_edges = pairwise([300, 302, 301, 303, 300])
    components_df = connected_components(
        make_edges_df(spark, [*pairwise(path_nodes), *star_edges, *cycle_edges])
    )
    nodes = [*range(1, 100), *range(201, 300), 301, 302, 303]
    assert collect_sorted_rows(components_df) == [
        (node, node // 100 * 100) for node in nodes
    ]


@pytest.mark.parametrize("rows_per_task", [4, 1000], ids=["sliced hub", "no hub"])
def test_page_rank_matches_power_iteration(spark, rows_per_task):
    pairs = [
        *((0, spoke) for spoke in range(1, 20)),
        *pairwise(range(15, 25)),
        (25, 26),
    ]
    sets = [pair for pair in pairs for _ in range(1 + sum(pair) % 3)]
    sets += [(0, 3, 27, 28, 29), (3, 4, 27, 28)]
    weights = np.zeros((30, 30))
    for a, b in (pair for items in sets for pair in permutations(items, 2)):
        weights[a, b] += 1
    expected_scores = np.full(30, 1 / 30)
    for _ in range(20):
        expected_scores = (
            0.15 / 30 + 0.85 * (expected_scores / weights.sum(axis=1)) @ weights
        )

    rows = collect_sorted_rows(
        page_rank(make_sets_df(spark, sets), "s", rows_per_task=rows_per_task)
    )
    nodes, degrees, actual_scores = zip(*rows, strict=True)
    assert (nodes, degrees) == (tuple(range(30)), tuple((weights > 0).sum(axis=1)))
    assert actual_scores == pytest.approx(expected_scores, rel=1e-12)


def test_spanning_edges_yield_same_components_as_frequent_edges(spark):
    rng = random.Random(9)
    sets = [rng.sample(range(60), rng.randint(1, 6)) for _ in range(35)]
    sets_df = make_sets_df(
        spark, [*sets, *sets[:3], (70, 71, 72, 73), (70, 71, 72, 74)]
    )
    components_df = connected_components(spanning_cooccurrence_edges(sets_df, "s", 2))
    assert collect_sorted_rows(components_df) == collect_sorted_rows(
        connected_components(frequent_cooccurrence_edges(sets_df, "s", 2))
    )


def test_large_duplicated_set_avoids_pairwise_expansion(spark):
    sets_df = make_sets_df(spark, [range(20_000), range(20_000), range(20_001)])
    assert spanning_cooccurrence_edges(sets_df, "s", 2).count() == 19_999
    ranks_df = page_rank(sets_df, "s", iterations=2)
    totals_df = ranks_df.groupBy("n_neighbors").sum("score")
    assert collect_sorted_rows(totals_df) == [(20_000, pytest.approx(1))]
