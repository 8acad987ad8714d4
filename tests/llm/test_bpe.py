"""Tests comparing backtracking BPE with a naive implementation and the ``tokenizers`` library."""

import json
import random
from itertools import pairwise
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from postlytics.errors import InputError
from postlytics.llm import plans
from postlytics.llm.backtracking import BacktrackingEncoder, build_tables
from postlytics.llm.batches import map_texts
from postlytics.llm.bpe import BpeTokenizer
from postlytics.llm.tokenizer_files import tokenizer_path
from postlytics.llm.tokenizing import LibraryTokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_rows, sha256, read_stored_texts
from tests.support import evaluate


def replay_merges(word: str, ranks: dict[tuple[str, str], int]) -> list[str]:
    tokens = list(word)
    while merges := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(tokens)) if pair in ranks
    ]:
        _, i = min(merges)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


def scrambled_texts() -> list[str]:
    """Generate random fuzz inputs that place each character class next to every other."""
    rng = random.Random(2)
    parts = [
        *" \n\t\r\x0b\x1c\x85\xa0 　'.!1éΣİ́日😀à",
        "  ",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    parts += ["end.", "and,"]
    unicode_chars = [
        chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000
    ]
    return [
        "".join(rng.choices(pool, k=25))
        for pool in [parts] * 400 + [unicode_chars] * 100
    ]


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    vocab = ["a", "b"]
    ranks = {}
    while len(ranks) < 30:
        pair = rng.choice(vocab), rng.choice(vocab)
        if len(merged := "".join(pair)) < 7 and merged not in vocab:
            ranks[pair] = len(ranks)
            vocab.append(merged)
    merges = [tuple(map(vocab.index, (a, b, a + b))) for a, b in ranks]
    encoder = BacktrackingEncoder(build_tables({"a": 0, "b": 1}, merges, len(vocab)))
    for length in range(1, 80):
        word = "".join(rng.choices("aab", k=length))
        assert [vocab[token] for token in encoder.encode(word)] == replay_merges(
            word, ranks
        )


def test_round_trip_digests_match_tokenizers_library(spark, data_dir):
    reference = Tokenizer.from_file(tokenizer_path(plans.WORD_VOCABULARY))
    expected = []
    for doc_id, text in read_stored_texts(data_dir):
        ids = reference.encode(text, add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert sort_rows(plans.bpe_round_trip(spark, data_dir).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize("name", [plans.WORD_VOCABULARY, plans.BYTE_VOCABULARY])
@pytest.mark.parametrize("kind", [BpeTokenizer, LibraryTokenizer])
def test_chunked_encoding_matches_full_text_encoding(spark, kind, name):
    texts = scrambled_texts()
    reference = Tokenizer.from_file(tokenizer_path(name))
    tokenizer = kind(spark, tokenizer_path(name))
    encoded = evaluate(
        spark, lambda text: map_texts(text, tokenizer.encoder, "array<int>"), texts
    )
    assert encoded == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer = BpeTokenizer(spark, tokenizer_path(plans.BYTE_VOCABULARY))
    texts = EDGE_CASE_TEXTS + scrambled_texts()
    decoded = evaluate(
        spark, lambda text: tokenizer.decode(tokenizer.encode(text)), texts
    )
    assert decoded == [text or "" for text in texts]
    edge_case_ids = [None, [], [64, None, -1, 10**6, 65], [127]]
    assert evaluate(spark, tokenizer.decode, edge_case_ids, "array<int>") == [
        "",
        "",
        "ab",
        "�",
    ]


@pytest.mark.parametrize(
    ("section", "option"),
    [("model", "ignore_merges"), ("pre_tokenizer", "add_prefix_space")],
)
def test_rejects_unsupported_tokenizer_options(spark, tmp_path, section, option):
    config = json.loads(Path(tokenizer_path(plans.BYTE_VOCABULARY)).read_text())
    config[section][option] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(InputError, match="the tokenizer must"):
        BpeTokenizer(spark, f"{tmp_path}/other.json")
