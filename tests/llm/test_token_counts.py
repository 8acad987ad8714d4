"""Tests for unigram token counts against a reference Viterbi search and SentencePiece."""

import math
import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from postlytics.llm import plans
from postlytics.llm.token_counts import (
    PrefixTrie,
    count_tokens,
    load_unigram_model,
    aggregate_token_counts,
)
from postlytics.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import documents, sort_rows, make_document_rows, read_stored_texts
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def model(spark):
    return load_unigram_model(spark, tokenizer_path(plans.PIECE_VOCABULARY))


def reference_token_count(text: str, scores: dict[str, float]) -> int:
    """Count tokens in the full text's Viterbi segmentation, without pre-tokenization or a trie."""
    text = f" {text}" if text else ""
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        candidates = [
            (best[start][0] + scores[text[start:end]], best[start][1] + 1)
            for start in range(max(0, end - 16), end)
            if text[start:end] in scores
        ]
        if text[end - 1] not in scores:
            candidates.append(
                (best[-1][0] - 100, best[-1][1] + len(text[end - 1].encode()))
            )
        best.append(max(candidates))
    return best[-1][1]


def unigram_file(scores: dict[str, float]) -> bytes:
    """Serialize a synthetic unigram vocabulary in the SentencePiece protobuf format."""

    def encode_field(number: int, payload: bytes) -> bytes:
        return bytes([number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in scores.items()),
    ]
    return b"".join(pieces) + encode_field(3, encode_field(1, b"identity"))


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir", "tiny_dir"])
def test_counts_match_reference_viterbi(spark, request, model, folder):
    data_dir = request.getfixturevalue(folder)
    counts = plans.document_token_counts(spark, data_dir).select("doc_id", "n_tokens")
    expected = [
        (doc_id, reference_token_count(text, model.scores))
        for doc_id, text in read_stored_texts(data_dir)
    ]
    assert sort_rows(counts.collect()) == sort_rows(expected)


@pytest.mark.parametrize("max_nodes", [5, 10**6])
def test_unigram_model_counts_match_sentencepiece(spark, tmp_path, max_nodes):
    rng = random.Random(1)
    stems = ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60)]
    pieces = ["▁", *"abc", *stems, *(f"▁{stem}" for stem in stems[::2])]
    (tmp_path / "m.model").write_bytes(
        unigram_file({p: rng.uniform(-9, -2) for p in pieces})
    )
    texts = ["".join(rng.choices("abc ", [3, 3, 3, 1], k=n)) for n in range(0, 300, 3)]
    tokenizer = SentencePieceProcessor(model_file=f"{tmp_path}/m.model")
    model = load_unigram_model(spark, f"{tmp_path}/m.model")
    counts = count_tokens(
        documents(spark, make_document_rows(texts)), model, max_nodes=max_nodes
    )
    assert collect_sorted_rows(counts, "doc_id", "n_tokens") == list(
        enumerate(map(len, tokenizer.encode(texts)))
    )


def test_shared_prefix_is_scored_once():
    trie = PrefixTrie(
        {"a": -1, "b": -1, "ab": -1.5, "c": -math.inf, "bc": -1}, -9, False, 100
    )
    assert [trie.insert(word) for word in ("abab", "aba", "abc", "abab", "c")] == [
        2,
        2,
        2,
        2,
        1,
    ]
    assert len(trie) == 6


def test_rank_based_totals_approximate_bpe_token_counts(spark, tiny_dir, model):
    totals = aggregate_token_counts(
        spark.read.parquet(f"{tiny_dir}/documents.parquet"), model, ("lang",)
    )
    texts = [text for _, text in read_stored_texts(tiny_dir)]
    exact = sum(map(len, SentencePieceProcessor(model_proto=model.proto).encode(texts)))
    assert totals.groupBy().sum().first() == (
        len(texts),
        pytest.approx(exact, rel=0.03),
    )
