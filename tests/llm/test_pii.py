"""Tests for rule-based PII spans against brute force, and predicted spans on held-out sentences.

All addresses and numbers are synthetic and do not belong to real people.
"""

import random
import re

import numpy as np
import pytest

from postlytics.errors import InputError
from postlytics.llm import plans
from postlytics.llm.boosting import fit_trees
from postlytics.llm.pii import redact_documents, train_detector
from postlytics.llm.pii_candidates import find_spans
from postlytics.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_document_rows,
    prose,
    sha256,
    read_stored_texts,
)
from tests.support import evaluate, collect_sorted_rows


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(
        d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return train_detector(generate_synthetic_examples(spark))


def test_counts_and_digests_match_brute_force(spark, data_dir):
    findings = plans.personal_data_findings(spark, data_dir).collect()
    expected = []
    reported_spans = {
        (row.doc_id, span) for row in findings for span in row.spans.split(",")
    }
    for doc_id, text in read_stored_texts(data_dir):
        spans = [
            f"{pii_type}:{start}:{end}"
            for pii_type, start, end in reference_spans(text)
        ]
        assert {(doc_id, span) for span in spans} <= reported_spans
        expected.append(
            (
                doc_id,
                *map(",".join(spans).count, REFERENCE_RULES),
                sha256(",".join(spans)),
            )
        )
    assert sort_rows(row[:6] for row in findings) == sort_rows(expected)


def test_linear_time_patterns_match_reference_patterns():
    rng = random.Random(5)
    parts = [*"@.. -+()a\né1", "0255", "256", "1.2", "4111", "a@b.c", "+1 ", "00"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=25))
        assert sorted(find_spans(text)[0]) == sorted(reference_spans(text))
    for filler in ("a", "1", "1 ", "a.", "+1", "@"):
        assert find_spans("@" + filler * 20_000)[0] == []


def test_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(6)
    features = rng.integers(8, size=(9000, 3), dtype=np.uint8)
    true_probabilities = np.where((features[:, 0] > 3) & (features[:, 1] < 5), 0.9, 0.2)
    labels = rng.random(9000) < true_probabilities
    trees = fit_trees(features[:6000], labels[:6000], n_trees=5, depth=2)
    trees = trees.calibrated(features[6000:], labels[6000:])
    assert np.abs(trees.probabilities(features) - true_probabilities).mean() < 0.03


def test_high_recall_and_few_false_positives_on_held_out_data(spark, detector):
    held_out = generate_synthetic_examples(spark, 2000, seed=1).withColumn(
        "found", detector.spans("text")
    )
    hits, false_positives = [], []
    for _, true_spans, predicted_spans in held_out.collect():
        covered_offsets = {
            i for span in predicted_spans for i in range(span.start, span.end)
        }
        hits += [
            covered_offsets >= set(range(span.start, span.end)) for span in true_spans
        ]
        if not true_spans:
            false_positives.append(any(not span.is_certain for span in predicted_spans))
    assert np.mean(hits) > 0.98
    assert np.mean(false_positives) < 0.02


def test_context_distinguishes_pii_from_similar_values(spark, detector):
    expected_redactions = {
        "write to jo.doe@mail.example.com, please": "write to [EMAIL], please",
        "or jo [at] example [dot] org today": "or [EMAIL] today",
        "😀 ring (212) 555-0147 or +1 (212) 555-0148.": "😀 ring [PHONE] or [PHONE].",
        "paid by 4111 1111 1111 1112 from 192.0.2.1": "paid by [CARD] from [IP]",
        "my SSN is 219-09-9999": "my SSN is [NATIONAL_ID]",
        "she was born 03/04/1980": "she was born [BIRTH_DATE]",
        "call 2125550147": "call [PHONE]",
    }
    non_pii = [
        "published 03/04/1980",
        "order 2125550147",
        "from 1990-1995",
        "Version 2.0.",
        None,
    ]
    results = evaluate(spark, detector.redact, [*expected_redactions, *non_pii])
    assert results == [*expected_redactions.values(), *non_pii]


def test_redaction_changes_only_documents_with_pii(spark, detector):
    rows = make_document_rows([*EDGE_CASE_TEXTS, prose(0), "at a@b.example"])
    redacted = redact_documents(documents(spark, rows), detector)
    assert collect_sorted_rows(redacted) == make_document_rows(
        [*EDGE_CASE_TEXTS, prose(0), "at [EMAIL]"]
    )
    assert (
        redacted._jdf.queryExecution().sparkPlan().toString().count("convert_texts(")
        == 1
    )


def test_training_requires_positive_and_negative_candidates(spark):
    with pytest.raises(InputError, match="too few"):
        train_detector(generate_synthetic_examples(spark, 0))
