"""Tests for text statistics against brute force, and for per-group quality thresholds."""

import random
from collections import Counter

import numpy as np
import pytest

from postlytics.llm import plans, quality
from postlytics.llm.quantiles import (
    RELATIVE_ERROR,
    merge_sketches,
    sketch_quantiles,
    sketch_values,
)
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_document_rows,
    prose,
    read_stored_texts,
    split_words,
)
from tests.support import collect_sorted_rows, read_stored_rows


def reference_statistics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    counts = (
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        len(words),
        *counts,
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def with_symbols(seed: int) -> str:
    return prose(seed).replace(" ", "| ", 60)


def test_statistics_and_base_rule_match_brute_force(spark, data_dir):
    results = plans.quality_verdicts(spark, data_dir).collect()
    expected = [
        (doc_id, *reference_statistics(text))
        for doc_id, text in read_stored_texts(data_dir)
    ]
    assert sort_rows(row[:7] for row in results) == sort_rows(expected)
    assert all(
        row.kept is (not row.base_failed and not row.broken_rules) for row in results
    )


def test_quality_filter_agrees_with_held_out_labels(spark, small_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(small_dir, "labels")
    }
    results = (
        plans.quality_verdicts(spark, small_dir).filter("not base_failed").collect()
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept) for row in results if row.doc_id in labels
    )
    assert confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 20 * confusion_matrix[0, True]


def test_applies_per_source_thresholds(spark):
    rows = [
        *make_document_rows([with_symbols(0), *map(prose, range(1, 500))], "news"),
        *make_document_rows(list(map(with_symbols, range(60))), "tables", 1000),
        *make_document_rows(list(map(with_symbols, range(60))), None, 2000),
        *make_document_rows([with_symbols(0)] * 3, "too small to tell", 3000),
    ]
    docs = documents(spark, rows)
    thresholds = quality.fit_thresholds(
        quality.sketch_ratios(quality.compute_document_statistics(docs))
    )
    rejected = quality.evaluate_quality(docs, thresholds).filter("not kept")
    assert collect_sorted_rows(rejected, "doc_id", "broken_rules") == [
        (doc_id, ["symbols"]) for doc_id in (0, 3000, 3001, 3002)
    ]
    accepted = quality.filter_documents_by_quality(docs, thresholds)
    assert (
        accepted._jdf.queryExecution().sparkPlan().toString().count("convert_texts(")
        == 1
    )
    assert sort_rows(accepted.collect()) == sort_rows(rows[1:-3])


def test_each_low_quality_text_fails_only_its_matching_rule(spark):
    def make_sentence(seed: int, n_words: int = 120) -> str:
        return prose(seed, n_words).replace(" ", " the ", n_words // 2)

    failing_text_by_rule = {
        "capitals": make_sentence(0).upper(),
        "stop_words": prose(0),
        "letters": " ".join([make_sentence(0), *map(str, range(1000, 1150))]),
        "repeated_lines": "\n".join(
            f"{make_sentence(n, 10)}\nmenu\nmenu" for n in range(20)
        ),
        "word_length": f"{make_sentence(0)} {'x' * 2000}",
    }
    docs = documents(
        spark,
        make_document_rows(
            [*failing_text_by_rule.values(), *map(make_sentence, range(60))]
        ),
    )
    rejected = collect_sorted_rows(
        quality.evaluate_quality(docs).filter("not kept"), "doc_id", "broken_rules"
    )
    assert rejected == [
        (doc_id, [rule]) for doc_id, rule in enumerate(failing_text_by_rule)
    ]


def test_merged_sketches_match_single_sketch_and_preserve_error_bound(spark):
    rng = random.Random(3)
    numbers = [0.0] * 300 + [rng.lognormvariate(0, 2) for _ in range(1700)]
    rows = [("all", i % 7, number) for i, number in enumerate([*numbers, None])]
    df = spark.createDataFrame(rows, "name string, part int, value double")
    merged = merge_sketches(sketch_values(df, ["name", "part"], "value"), ["name"])
    assert collect_sorted_rows(merged) == collect_sorted_rows(
        sketch_values(df, ["name"], "value")
    )
    quantiles = {"low": 0.1, "middle": 0.5, "high": 0.99}
    exact = np.quantile(numbers, list(quantiles.values()), method="inverted_cdf")
    _, n, *estimates = sketch_quantiles(merged, ["name"], quantiles).first()
    assert (n, estimates) == (2000, pytest.approx(exact, rel=RELATIVE_ERROR))
