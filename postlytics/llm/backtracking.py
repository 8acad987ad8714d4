"""Byte-pair encoding of a single word in linear time, without replaying the merges.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible,
meaning that their concatenated text encodes to those two tokens (van Antwerpen and Neubeck, "So
many tokens, so little time", 2024). The encoder greedily picks the longest token compatible with
the previous one and backtracks at dead ends, recording them so they are never revisited.
"""

from collections.abc import Iterable
from typing import NamedTuple

import ahocorasick

MAX_CACHED_PAIRS = 300_000

_NO_TOKEN = -1


class MergeTables(NamedTuple):
    """Lookup tables for the encoder. The lists are indexed by token id."""

    matcher: ahocorasick.Automaton
    lengths: list[int]
    longest_prefix: list[int]
    ranks: list[int]
    halves: list[tuple[int, int] | None]
    merge_ranks: dict[tuple[int, int], int]


def build_tables(
    alphabet: dict[str, int], merges: Iterable[tuple[int, int, int]], vocab_size: int
) -> MergeTables:
    """Build tables from single-character tokens and ``(left, right, merged)`` ids in rank order.

    Tokens that the merges cannot produce from their own text are excluded from the matcher.
    """
    tables = MergeTables(
        ahocorasick.Automaton(),
        [1] * vocab_size,
        [_NO_TOKEN] * vocab_size,
        [_NO_TOKEN] * vocab_size,
        [None] * vocab_size,
        {},
    )
    text_by_token = {token: char for char, token in alphabet.items()}
    for rank, (left, right, merged) in enumerate(merges):
        if (
            left in text_by_token
            and right in text_by_token
            and _is_compatible_pair(tables, left, right)
        ):
            text_by_token[merged] = text_by_token[left] + text_by_token[right]
            tables.ranks[merged] = tables.merge_ranks[left, right] = rank
            tables.halves[merged] = left, right
    token_by_text = {text: token for token, text in text_by_token.items()}
    for text, token in token_by_text.items():
        prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
        tables.longest_prefix[token] = next(
            (token_by_text[p] for p in prefixes if p in token_by_text), _NO_TOKEN
        )
        tables.lengths[token] = len(text)
        tables.matcher.add_word(text, (token, len(text) - 1))
    tables.matcher.make_automaton()
    return tables


class BacktrackingEncoder:
    """Encodes words over the tables' alphabet, caching pair-compatibility checks."""

    def __init__(self, tables: MergeTables):
        self._tables = tables
        self._compatible: dict[int, bool] = {}

    def encode(self, word: str) -> list[int]:
        """Encode a non-empty word into the same token ids as applying the merges in order."""
        matcher, lengths, longest_prefix = self._tables[:3]
        longest_match = [_NO_TOKEN] * len(word)
        for last_index, (token, offset) in matcher.iter(word):
            longest_match[last_index - offset] = token

        tokens: list[int] = []
        dead_ends = set()
        position, token = 0, longest_match[0]
        while True:
            end = position + lengths[token]
            if end not in dead_ends and (
                not tokens or self._may_follow(tokens[-1], token)
            ):
                tokens.append(token)
                if end == len(word):
                    return tokens
                position, token = end, longest_match[end]
            elif longest_prefix[token] != _NO_TOKEN:
                token = longest_prefix[token]
            else:
                dead_ends.add(position)
                token = tokens.pop()
                position -= lengths[token]

    def _may_follow(self, left: int, right: int) -> bool:
        cache_key = left << 32 | right
        is_compatible = self._compatible.get(cache_key)
        if is_compatible is None:
            if len(self._compatible) >= MAX_CACHED_PAIRS:
                self._compatible.clear()
            is_compatible = self._compatible[cache_key] = _is_compatible_pair(
                self._tables, left, right
            )
        return is_compatible


def _is_compatible_pair(tables: MergeTables, left: int, right: int) -> bool:
    """Check that no merge crosses the token boundary by undoing both tokens' merges, latest first."""
    ranks, halves, merge_ranks = tables[3:]
    rank_limit = float("inf")
    while merge_ranks.get((left, right), rank_limit) >= rank_limit:
        if ranks[left] > ranks[right]:
            rank_limit, left = ranks[left], halves[left][1]
        elif ranks[right] != _NO_TOKEN:
            # Each merge applies left to right, so a cross-boundary merge of equal rank goes first.
            rank_limit = ranks[right] + 1
            right = halves[right][0]
        else:
            return True
    return False
