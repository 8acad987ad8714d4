"""Detect and redact PII by generating candidate spans and classifying them with boosted trees.

Strict matches for e-mail addresses, IP addresses, card and phone numbers are always accepted.
Looser patterns add overlapping candidates, which are scored on format and context and selected by a
per-kind threshold on the calibrated probability. Texts are scanned in full, without a shuffle.

Null text is treated as empty and has no spans. Every row gets its own result, including duplicates
and rows containing nulls. Empty input produces an empty result.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.errors import InputError
from postlytics.functions.columns import ColumnOrName, as_column
from postlytics.llm.batches import map_texts, to_byte_buffers, to_valid_utf8
from postlytics.llm.boosting import BoostedTrees, fit_trees
from postlytics.llm.pii_candidates import (
    FEATURE_VERSION,
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_spans,
    extract_span_features,
)
from postlytics.sources.storage import write_bytes_atomically, read_bytes

MAX_TRAINING_CANDIDATES = 50_000
HELD_OUT_EVERY = 4

# Cost of a missed redaction relative to a false positive.
FALSE_NEGATIVE_COST = 3

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "is_certain": pa.bool_(),
    }
)

Finding = tuple[str, int, int, bool]


@dataclass(frozen=True)
class PiiDetector:
    """A calibrated boosted-tree classifier with a redaction threshold for each PII kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the detector to a new JSON file so that redaction is reproducible across runs."""
        payload = {
            "feature_version": FEATURE_VERSION,
            "thresholds": self.thresholds,
            "trees": self.trees.as_lists(),
        }
        write_bytes_atomically(spark, path, json.dumps(payload).encode())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PiiDetector":
        """Load a saved detector. Raises ``InputError`` if its feature version does not match."""
        payload = json.loads(read_bytes(spark, path))
        if payload.get("feature_version") != FEATURE_VERSION:
            raise InputError(
                f"not a detector for the present features; train it again: {path}"
            )
        return cls(BoostedTrees.from_lists(payload["trees"]), payload["thresholds"])

    def spans(self, text: ColumnOrName) -> Column:
        """Return an array of ``(kind, start, end, is_certain)``, in ``KINDS`` order, then by start.

        Strict matches are always included. Candidates that meet their threshold are added by
        descending probability, longest first on ties, skipping any that are already fully covered.
        """

        def list_spans(texts: pa.Array) -> pa.Array:
            findings_by_row = self._search(texts)
            return pa.array(
                [findings_by_row.get(row, []) for row in range(len(texts))],
                pa.list_(_FINDING_TYPE),
            )

        return_type = (
            "array<struct<kind: string, start: long, end: long, is_certain: boolean>>"
        )
        return map_texts(text, lambda: list_spans, return_type)

    def redact(self, text: ColumnOrName) -> Column:
        """Replace each span, or run of overlapping spans, with a placeholder such as ``[EMAIL]``.

        Null texts and texts without spans are returned unchanged.
        """

        def redact_texts(texts: pa.Array) -> pa.Array:
            findings_by_row = self._search(texts)
            redacted = {
                row: _redact_text(texts[row].as_py(), spans)
                for row, spans in findings_by_row.items()
            }
            return pa.array(map(redacted.get, range(len(texts))), pa.string())

        return F.coalesce(
            map_texts(text, lambda: redact_texts, "string"), as_column(text)
        )

    def _search(self, texts: pa.Array) -> dict[int, list[Finding]]:
        row_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        )
        filtered_texts = texts.take(row_indices).to_pylist()
        spans_per_text = [find_spans(text) for text in filtered_texts]
        features = [
            extract_span_features(text, span)
            for text, (_, candidates) in zip(
                filtered_texts, spans_per_text, strict=True
            )
            for span in candidates
        ]
        probabilities = iter(
            self.trees.probabilities(_as_matrix(pa.array(features))) if features else ()
        )
        findings_by_row = {}
        for row, text, (strict_matches, candidates) in zip(
            row_indices.to_pylist(), filtered_texts, spans_per_text
        ):
            if findings := self._select(
                len(text), strict_matches, zip(candidates, probabilities)
            ):
                findings_by_row[row] = findings
        return findings_by_row

    def _select(
        self,
        n_chars: int,
        strict_matches: list[Span],
        scored_candidates: Iterable[tuple[Span, float]],
    ) -> list[Finding]:
        selected = sorted(
            (-probability, span.start - span.end, span)
            for span, probability in scored_candidates
            if probability >= self.thresholds[span.kind]
        )
        ranked_spans = [(span, True) for span in strict_matches] + [
            (span, False) for *_, span in selected
        ]
        is_covered, findings = np.zeros(n_chars, bool), []
        for span, is_certain in ranked_spans:
            if is_certain or not is_covered[span.start : span.end].all():
                is_covered[span.start : span.end] = True
                findings.append((*span, is_certain))
        return sorted(
            findings, key=lambda finding: (KINDS.index(finding[0]), *finding[1:])
        )


def train_detector(
    labelled_docs: DataFrame, max_candidates: int = MAX_TRAINING_CANDIDATES
) -> PiiDetector:
    """Train a detector on rows of ``text`` and ground-truth ``spans`` of ``(kind, start, end)``.

    A candidate is positive if it exactly matches a ground-truth span. Up to ``max_candidates`` are
    sampled by hash. One text in ``HELD_OUT_EVERY`` is held out for calibration and threshold tuning.
    """

    def extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {
                    "draw": row["draw"],
                    "kind": span.kind,
                    "features": extract_span_features(row["text"], span),
                    "label": span._asdict() in (row["spans"] or ()),
                }
                for row in batch.to_pylist()
                for span in find_spans(row["text"])[1]
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    spans = F.transform(
        "spans", lambda span: F.struct(*(span[f].alias(f) for f in Span._fields))
    )
    texts = labelled_docs.select(F.xxhash64("text"), to_valid_utf8("text"), spans)
    examples = texts.toDF("draw", "text", "spans").mapInArrow(
        extract_examples, "draw long, kind string, features binary, label boolean"
    )
    sample = examples.orderBy(*examples.columns).limit(max_candidates).toArrow()
    labels = sample["label"].to_numpy()
    kinds = sample["kind"].to_numpy()
    held_out = sample["draw"].to_numpy() % HELD_OUT_EVERY == 0
    if any(
        len(set(split_labels)) < 2
        for split_labels in (labels[held_out], labels[~held_out])
    ):
        raise InputError(
            "too few labelled texts: both right and wrong candidates are needed"
        )

    features = _as_matrix(sample["features"].combine_chunks())
    trees = fit_trees(features[~held_out], labels[~held_out])
    trees = trees.calibrated(features[held_out], labels[held_out])
    probabilities = trees.probabilities(features)
    masks_by_kind = {kind: held_out & (kinds == kind) for kind in KINDS}
    return PiiDetector(
        trees,
        {
            kind: _select_threshold(probabilities[mask], labels[mask])
            for kind, mask in masks_by_kind.items()
        },
    )


def redact_documents(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Redact ``text``, preserving all rows and columns. Rows without detected PII are unchanged.

    If ``docs`` has an ``n_chars`` column, it is recomputed for the redacted rows.
    """
    updates = {"text": detector.redact("text")}
    if "n_chars" in docs.columns:
        length = F.length(updates["text"]).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.coalesce(
            F.when(updates["text"] != F.col("text"), length), "n_chars"
        )
    return docs.withColumns(updates)


def _as_matrix(features: pa.Array) -> np.ndarray:
    return to_byte_buffers(features)[0].reshape(len(features), -1)


def _select_threshold(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the theoretical optimum."""

    def cost(threshold: float) -> tuple[int, float]:
        false_negatives = labels & (probabilities < threshold)
        false_positives = ~labels & (probabilities >= threshold)
        return FALSE_NEGATIVE_COST * false_negatives.sum() + false_positives.sum(), abs(
            threshold - 1 / (1 + FALSE_NEGATIVE_COST)
        )

    return min((percent / 100 for percent in range(5, 100, 5)), key=cost)


def _redact_text(text: str, findings: list[Finding]) -> str:
    parts, position = [], 0
    for kind, start, end, _ in sorted(
        findings, key=lambda finding: (finding[1], -finding[2])
    ):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join(parts) + text[position:]
