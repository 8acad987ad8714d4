"""Tests that every document can be reconstructed exactly from the packed sequences."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from postlytics.llm import plans
from postlytics.llm.packing import OpenWindows, Piece, pack_documents
from postlytics.llm.tokenizer_files import tokenizer_path
from postlytics.llm.tokenizing import LibraryTokenizer
from tests.llm.corpus import documents, make_document_rows, prose, read_stored_texts


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path(plans.BYTE_VOCABULARY))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = OpenWindows(capacity=10, limit=2)

    def place_pieces(*lengths):
        closed_windows = packer.place(
            Piece(0, 0, length, length, b"") for length in lengths
        )
        return [[piece.length for piece in window] for window in closed_windows]

    assert place_pieces(5, 7, 2) == []
    assert place_pieces(10) == [[10]]
    assert place_pieces(6) == [[7, 2]]
    assert place_pieces(4, 5) == [[6, 4], [5, 5]]
    assert packer.windows == []


def test_packs_each_token_exactly_once_with_little_padding(spark, data_dir, ids_of):
    expected = Counter()
    for doc_id, text in read_stored_texts(data_dir):
        ids = np.array([*ids_of(text), 0], "<u4")
        for start in range(0, len(ids), 1024):
            chunk = ids[start : start + 1024]
            expected[doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)] += 1
    pieces = plans.packed_pieces(spark, data_dir).collect()
    sequences = defaultdict(list)
    assert Counter(piece[:5] for piece in pieces) == expected
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert offsets == (0, *accumulate(lengths[:-1]))
        assert sum(lengths) <= 1024
    assert len(sequences) <= 1.03 * sum(piece.length for piece in pieces) / 1024 + 1


def test_partial_windows_are_merged_hierarchically_and_padded(spark, ids_of):
    texts = [prose(seed, seed % 23) for seed in range(200)]
    tokenizer = LibraryTokenizer(spark, tokenizer_path(plans.BYTE_VOCABULARY))
    docs = documents(spark, make_document_rows(texts), 5)
    sequences = pack_documents(
        docs, tokenizer, 7, length=33, open_windows=3, fan_in=2
    ).collect()
    chunks = defaultdict(dict)
    for _, n_tokens, tokens, pieces in sequences:
        ids = np.frombuffer(tokens, "<u4").tolist()
        assert ids[n_tokens:] == [7] * (
            0 if n_tokens.bit_count() == 1 else 33 - n_tokens
        )
        for piece in pieces:
            chunks[piece.doc_id][piece.start] = ids[
                piece.offset : piece.offset + piece.length
            ]
    rebuilt = [
        sum((ids for _, ids in sorted(chunks[n].items())), [])
        for n in range(len(texts))
    ]
    assert rebuilt == [[*ids_of(text), 7] for text in texts]
    assert sum(row.n_tokens for row in sequences) == sum(map(len, rebuilt))
    assert len({row.sequence_id for row in sequences}) == len(sequences)
