"""Tests for MinHash near-duplicate grouping against a brute-force pairwise comparison."""

import math
import random
from collections import defaultdict
from itertools import accumulate, pairwise

import pytest

from postlytics.llm import joins, plans
from postlytics.llm.components import find_connected_components
from postlytics.llm.minhash import MinHashConfig
from postlytics.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    documents,
    edited,
    sort_rows,
    make_document_rows,
    prose,
    read_stored_texts,
    split_words,
)
from tests.support import evaluate, collect_sorted_rows


def extract_shingles(text: str | None) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_components(rows: list[tuple], percent: int) -> list[tuple]:
    ids = [row[0] for row in rows]
    shingle_sets = [extract_shingles(row[1]) for row in rows]
    groups = [{i} for i in range(len(rows))]
    inverted_index = defaultdict(set)
    for i, shingles in enumerate(shingle_sets):
        if ids[i] is None:
            continue
        for j in (
            set().union(*(inverted_index[shingle] for shingle in shingles)) - groups[i]
        ):
            if 100 * len(shingles & shingle_sets[j]) >= percent * len(
                shingles | shingle_sets[j]
            ):
                for member in (merged := groups[i] | groups[j]):
                    groups[member] = merged
        for shingle in shingles:
            inverted_index[shingle].add(i)
    roots = [min(ids[member] for member in group) for group in groups]
    return sort_rows(
        (doc_id, len(shingles), root, doc_id == root)
        for doc_id, shingles, root in zip(ids, shingle_sets, roots)
    )


def borderline_texts() -> list[str]:
    """Return pairs at and just below 80% and 85% similarity, a chain of edits, and short texts."""
    pairs = [
        (prose(n, 104), " ".join(prose(n, 104).split()[: n + 4]))
        for n in (79, 80, 84, 85)
    ]
    chain = accumulate(
        range(25), lambda text, step: edited(text, step, 1), initial=prose(7)
    )
    short_texts = ["One Two", "one\ttwo", "one two three", "É", "é", None, ""]
    short_texts += ["x " * n for n in (9, 5, 4)]
    return [
        *(text for pair in pairs for text in pair),
        *sorted(chain, key=hash_of),
        *short_texts,
    ]


def hash_of(text: str) -> int:
    return sum(text.encode()) * 7919 % 101


def test_components_match_brute_force(spark, data_dir):
    groups = plans.near_duplicates(spark, data_dir).collect()
    assert sort_rows(groups) == reference_components(
        read_stored_texts(data_dir), plans.NEAR_COPY_PERCENT
    )


def test_skewed_lsh_buckets_preserve_components(spark):
    dense_cluster = [edited(prose(8, 150), seed, 1 + seed % 4) for seed in range(150)]
    outliers = [edited(text, 999, 1) for text in dense_cluster[3::20]]
    shared_prefix_texts = [
        f"{prose(9, 80)} {prose(100 + n // 2, 12)} {n}" for n in range(80)
    ]
    rows = make_document_rows(
        borderline_texts()
        + outliers
        + shared_prefix_texts
        + dense_cluster
        + [dense_cluster[0]] * 100
    )
    groups = find_near_duplicate_groups(
        documents(spark, rows), MinHashConfig(85), block_docs=8
    )
    assert sort_rows(groups.collect()) == reference_components(rows, 85)


def test_keeps_one_row_per_group_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    rows = make_document_rows(borderline_texts())
    expected_ids = {
        doc_id for doc_id, *_, is_kept in reference_components(rows, 80) if is_kept
    }
    deduplicated = drop_near_duplicates(documents(spark, rows + rows[:4])).collect()
    assert sort_rows(deduplicated) == sort_rows(
        row for row in rows if row[0] in expected_ids
    )


def test_path_star_and_cycle_components_are_rooted_at_min_node(spark):
    path_nodes = random.Random(5).sample(range(100), 100)
    star_edges = [(299, leaf) for leaf in range(200, 299)]
    edges = [
        sorted(pair)
        for pair in (
            *pairwise(path_nodes),
            *star_edges,
            *pairwise([300, 302, 301, 300]),
        )
    ]
    components = find_connected_components(
        spark.createDataFrame(edges * 2, "root long, node long")
    )
    nodes = [*range(1, 100), *range(201, 300), 301, 302]
    assert collect_sorted_rows(components) == [
        (node, node // 100 * 100) for node in nodes
    ]


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_banding_and_agreement_threshold_meet_target_miss_rate(percent):
    config = MinHashConfig(percent)
    n_bands, rows_per_band = config.banding()
    assert (1 - (percent / 100) ** rows_per_band) ** n_bands <= config.miss_rate
    assert (
        percent - 15
        < 100 * config.least_agreement() / (n_bands * rows_per_band)
        <= percent
    )


def test_signature_agreement_approximates_jaccard_similarity(spark):
    config = MinHashConfig()
    original = prose(10, 50_000)
    texts = [
        original,
        *(edited(original, 0, n_edits) for n_edits in (500, 3000, 20_000)),
    ]
    base_signature, *edited_signatures = (
        sketch["signature"] for sketch in evaluate(spark, config.sketch, texts)
    )
    assert len(base_signature) == math.prod(config.banding())
    for text, signature in zip(texts[1:], edited_signatures, strict=True):
        a = extract_shingles(original)
        b = extract_shingles(text)
        agreement = sum(
            x == y for x, y in zip(base_signature, signature, strict=True)
        ) / len(base_signature)
        assert agreement == pytest.approx(len(a & b) / len(a | b), abs=0.08)


def test_keeps_one_row_per_group_when_min_id_is_duplicated(spark):
    text, other_text = prose(1, 300), prose(2, 300)
    rows = [
        (1, text),
        (1, text.upper()),
        (1, edited(text, 0, 1)),
        (1, other_text),
        (2, text),
    ]
    docs = documents(
        spark,
        [(doc_id, doc_text, "en", "web", len(doc_text)) for doc_id, doc_text in rows],
    )
    deduplicated = drop_near_duplicates(docs).collect()
    assert sorted((row.doc_id, row.text == other_text) for row in deduplicated) == [
        (1, False),
        (1, True),
    ]
