"""Unigram token counting, using a trie to memoize the dynamic programme across shared prefixes.

The best segmentation of a prefix does not depend on what follows it (Kudo, "Subword
Regularization", 2018). Each task therefore inserts its distinct pre-tokens into a trie and computes
each node's forward score and token count once for all pre-tokens with that prefix. Final counts
are cached across tasks, so repeated pre-tokens skip the trie traversal entirely.
"""

import math
from array import array
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from postlytics.llm.batches import Converter, as_list, map_texts, to_struct_array
from postlytics.llm.tokenizer_files import read_tokenizer_file
from postlytics.llm.word_memory import get_or_compute
from postlytics.llm.words import split_chunks

MAX_TRIE_NODES = 1_300_000

_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_CODE_POINT_BITS = 21


class UnigramModel(NamedTuple):
    """A serialized SentencePiece model and its per-piece log-probabilities (spaces unescaped)."""

    proto: bytes
    scores: dict[str, float]
    byte_fallback: bool


def load_unigram_model(spark: SparkSession, path: str) -> UnigramModel:
    """Load a SentencePiece model file.

    Unigram models are used as is. BPE models store ranks instead of log-probabilities; these are
    converted using Zipf's law, so the resulting token counts are approximate. Use ``BpeTokenizer``
    for exact BPE counts.
    """
    proto = read_tokenizer_file(spark, path)
    model = SentencePieceProcessor(model_proto=proto)
    ids = range(model.get_piece_size())
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(i).replace(_SPACE_MARK, " "): model.get_score(i)
        for i in ids
        if not any(check(i) for check in reserved_checks)
    }
    if all(score.is_integer() for score in scores.values()):
        ranked = sorted(scores, key=scores.get, reverse=True)
        harmonic = sum(1 / rank for rank in range(1, len(ranked) + 1))
        scores = {
            piece: -math.log(rank * harmonic) for rank, piece in enumerate(ranked, 1)
        }
    return UnigramModel(proto, scores, any(map(model.is_byte, ids)))


def count_tokens(
    docs: DataFrame,
    model: UnigramModel,
    keys: tuple[str, ...] = ("doc_id",),
    max_nodes: int = MAX_TRIE_NODES,
) -> DataFrame:
    """Return ``keys``, ``n_pretokens`` and ``n_tokens`` per row, with no deduplication or shuffle.

    Null and empty texts have zero tokens, and null keys are preserved. Ties between segmentations
    are broken in favour of the longer last piece. An out-of-vocabulary character counts as one
    token, or one per byte if the model uses byte fallback. The trie is reset when it exceeds
    ``max_nodes``, which affects performance but not results.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.proto, _build_suffix_scores(model.scores), [])
    )
    unknown_score = min(model.scores.values()) - _UNKNOWN_PENALTY
    byte_fallback = model.byte_fallback

    def make_counter() -> Converter:
        proto, suffix_scores, cache = broadcast.value
        normalize = SentencePieceProcessor(model_proto=proto).normalize
        trie = PrefixTrie(suffix_scores, unknown_score, byte_fallback, max_nodes)

        def count_uncached(uncached: list[str]) -> pa.Array:
            return pa.array(map(trie.insert, uncached), pa.int64())

        def count_batch(texts: pa.Array) -> pa.Array:
            normalized = [
                normalize(text).replace(_SPACE_MARK, " ") for text in as_list(texts)
            ]
            pretokens = split_chunks(pa.array(normalized, pa.large_string()))
            counts = get_or_compute(
                pretokens.distinct, count_uncached, pa.int64(), cache
            )
            return to_struct_array(
                n_pretokens=pretokens.counts(), n_tokens=pretokens.total(counts)
            )

        return count_batch

    counts_col = map_texts("text", make_counter, "n_pretokens long, n_tokens long")
    with_counts = docs.select(
        F.struct(*keys).alias("keys"), counts_col.alias("counted")
    )
    return with_counts.select("keys.*", "counted.*")


def aggregate_token_counts(
    docs: DataFrame, model: UnigramModel, by: tuple[str, ...]
) -> DataFrame:
    """Return ``n_docs`` and ``n_tokens`` grouped by the ``by`` columns, including null keys."""
    grouped = count_tokens(docs, model, by).groupBy(*by)
    return grouped.agg(
        F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )


class PrefixTrie:
    """A trie of pre-tokens. Each node stores its prefix's best score and matching token count."""

    def __init__(
        self,
        suffix_scores: dict[str, float],
        unknown_score: float,
        byte_fallback: bool,
        max_nodes: int,
    ):
        self._endings = suffix_scores
        self._unknown_score = unknown_score
        self._byte_fallback = byte_fallback
        self._max_nodes = max_nodes
        self._clear()

    def __len__(self) -> int:
        return len(self._children)

    def insert(self, pretoken: str) -> int:
        """Insert a pre-token and return its token count. Only new nodes are scored."""
        if len(self._children) > self._max_nodes:
            self._clear()
        children, node, path = self._children, 0, [0]
        for char in pretoken:
            edge = node << _CODE_POINT_BITS | ord(char)
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._add_node(pretoken, path)
            path.append(node)
        return self._counts[node]

    def _add_node(self, pretoken: str, path: list[int]) -> int:
        scores = self._scores
        counts = self._counts
        suffix_scores = self._endings
        end = len(path)
        char = pretoken[end - 1]
        best_score = suffix_scores.get(char, -math.inf)
        count = 1
        if best_score == -math.inf:
            best_score = self._unknown_score
            count = len(char.encode()) if self._byte_fallback else 1
        best_score += scores[path[-1]]
        count += counts[path[-1]]
        for start in range(end - 2, -1, -1):
            score = suffix_scores.get(pretoken[start:end])
            if score is None:
                break
            score += scores[path[start]]
            if score >= best_score:
                best_score, count = score, counts[path[start]] + 1
        scores.append(best_score)
        counts.append(count)
        return len(counts) - 1

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores = array("d", [0.0])
        self._counts = array("q", [0])


def _build_suffix_scores(scores: dict[str, float]) -> dict[str, float]:
    """Return the piece scores plus ``-inf`` for non-piece suffixes, so searches can stop early."""
    suffixes = {
        piece[start:]: -math.inf for piece in scores for start in range(1, len(piece))
    }
    return suffixes | scores
