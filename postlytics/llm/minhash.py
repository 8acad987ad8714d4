"""Text shingling, MinHash signatures, and near-duplicate verification within a tile.

See Broder, "On the Resemblance and Containment of Documents" (1997). Each minimum is stored as one
byte, following Li and König, "b-Bit Minwise Hashing" (2010).
"""

import math
from dataclasses import dataclass
from itertools import accumulate, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from postlytics.errors import InputError
from postlytics.functions.columns import ColumnOrName
from postlytics.llm.batches import (
    as_list,
    from_byte_buffers,
    map_texts,
    to_byte_buffers,
    to_struct_array,
)
from postlytics.llm.words import split_words

_SHINGLES_PER_PASS = 2**15


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and hash budget for near-duplicate detection.

    A text is represented as its set of ``shingle_words``-word shingles after ASCII lowercasing; a
    shorter text is one shingle. Two texts match if their Jaccard similarity is at least ``percent``
    percent. Banding and signature verification each have a false-negative rate below ``miss_rate``
    for pairs exactly at that threshold, and a much lower rate for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_rate: float = 1e-6
    max_hashes: int = 420
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and 0 < self.miss_rate < 1
            and self.shingle_words > 0
        ):
            raise InputError(f"not a usable definition of near copies: {self}")

    def banding(self) -> tuple[int, int]:
        """Return the LSH band count and width, using the widest bands that fit in ``max_hashes``."""

        def bands_needed(width: int) -> int:
            band_miss_rate = 1 - (self.percent / 100) ** width
            return (
                math.ceil(math.log(self.miss_rate, band_miss_rate))
                if band_miss_rate
                else 1
            )

        width = 1
        while (width + 1) * bands_needed(width + 1) <= self.max_hashes:
            width += 1
        return bands_needed(width), width

    def least_agreement(self) -> int:
        """Return how many signature positions must match before the full sets are compared."""
        n = math.prod(self.banding())
        p = self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability < self.miss_rate for probability in binomial_cdf)

    def sketch(self, text: ColumnOrName) -> Column:
        """Return a struct of the shingle set's size ``n_shingles``, digest ``set_key`` and ``signature``."""
        n_hashes = math.prod(self.banding())
        hash_params = np.random.default_rng(self.seed).integers(
            0, 2**64, (2, n_hashes), np.uint64
        )

        def sketch_texts(texts: pa.Array) -> pa.Array:
            shingle_sets = compute_shingle_sets(texts, self.shingle_words)
            signatures = _compute_signatures(shingle_sets, *hash_params).ravel()
            return to_struct_array(
                n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
                set_key=pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                signature=from_byte_buffers(
                    signatures, n_hashes * np.arange(len(shingle_sets) + 1)
                ).cast("binary"),
            )

        return_type = "n_shingles long, set_key binary, signature binary"
        return map_texts(text, lambda: sketch_texts, return_type)

    def shingles(self, text: ColumnOrName) -> Column:
        """Return the shingle set as an array of 64-bit hashes."""

        def list_shingles(texts: pa.Array) -> pa.Array:
            return pa.array(
                compute_shingle_sets(texts, self.shingle_words), pa.list_(pa.int64())
            )

        return map_texts(text, lambda: list_shingles, "array<long>")

    def band_keys(self, signature: ColumnOrName) -> Column:
        """Return an array with one LSH bucket key per band."""
        n_bands, width = self.banding()
        bands = (
            F.substring(signature, index * width + 1, width) for index in range(n_bands)
        )
        return F.array(
            *(F.xxhash64(F.lit(index), band) for index, band in enumerate(bands))
        )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = as_list(words.distinct.cast(pa.large_binary()))
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]

    # Zero-pad each text so that texts shorter than a shingle still fill one window.
    padding = shingle_words - 1
    offsets = words.bounds + padding * np.arange(len(words.bounds))
    padded = np.zeros(offsets[-1] + padding, np.uint64)
    padded[np.arange(len(word_hashes)) + padding * words.owners()] = word_hashes
    window_hashes = np.zeros(offsets[-1], np.uint64)
    for step in range(shingle_words):
        window_hashes = _splitmix64(
            window_hashes + padded[step : step + len(window_hashes)]
        )

    word_counts = words.counts()
    n_windows = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
    signed_hashes = window_hashes.view(np.int64)
    return [
        _deduplicate_sorted(signed_hashes[start : start + n])
        for start, n in zip(offsets[:-1], n_windows, strict=True)
    ]


def select_prefix_shingles(tile: pa.Table, config: MinHashConfig) -> list[np.ndarray]:
    """Return a shingle prefix for each ``text`` that overlaps the prefix of any near duplicate.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). A matching pair shares at least
    ``percent`` percent of each set, so their prefixes overlap under any common shingle ordering.
    Shingles are ordered by ascending frequency in the ``is_hub`` rows, which are the same in every
    block of a neighbourhood. The choice of hubs affects performance but not recall.
    """
    shingle_sets = compute_shingle_sets(
        tile["text"].combine_chunks(), config.shingle_words
    )
    hub_sets = compress(shingle_sets, tile["is_hub"].to_pylist())
    hub_shingles = np.sort(np.concatenate([np.empty(0, np.int64), *hub_sets]))

    def select_prefix(shingles: np.ndarray) -> np.ndarray:
        frequencies = np.searchsorted(
            hub_shingles, shingles, "right"
        ) - np.searchsorted(hub_shingles, shingles)
        max_unshared = len(shingles) * (100 - config.percent) // 100
        return shingles[np.argsort(frequencies, kind="stable")[: max_unshared + 1]]

    return list(map(select_prefix, shingle_sets))


def cluster_near_duplicates(
    tile: pa.Table, config: MinHashConfig, min_matches: int
) -> np.ndarray:
    """Return the smallest ``component`` each row of a tile is connected to by verified matches.

    Each ``is_left`` row is compared with the later ``is_right`` rows that are not already in its
    ``component``: first by ``signature``, then by Jaccard similarity of the full shingle sets.
    """
    signatures = to_byte_buffers(tile["signature"].combine_chunks())[0].reshape(
        len(tile), -1
    )
    components = tile["component"].to_numpy().copy()
    right_rows = np.flatnonzero(tile["is_right"].to_numpy())
    shingle_sets = None
    for row in np.flatnonzero(tile["is_left"].to_numpy()):
        candidates = right_rows[
            (right_rows > row) & (components[right_rows] != components[row])
        ]
        candidates = candidates[
            (signatures[candidates] == signatures[row]).sum(axis=1) >= min_matches
        ]
        if not len(candidates):
            continue
        shingle_sets = shingle_sets or compute_shingle_sets(
            tile["text"].combine_chunks(), config.shingle_words
        )
        sizes = np.array([len(shingle_sets[candidate]) for candidate in candidates])
        left_shingles = shingle_sets[row]
        right_shingles = np.concatenate(
            [shingle_sets[candidate] for candidate in candidates]
        )
        is_shared = (
            left_shingles.take(
                np.searchsorted(left_shingles, right_shingles), mode="clip"
            )
            == right_shingles
        )
        n_shared = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes)
        for candidate in candidates[
            100 * n_shared >= config.percent * (len(left_shingles) + sizes - n_shared)
        ]:
            if components[candidate] != components[row]:
                min_component, max_component = sorted(components[[row, candidate]])
                components[components == max_component] = min_component
    return components


def _compute_signatures(
    shingle_sets: list[np.ndarray], multipliers: np.ndarray, increments: np.ndarray
) -> np.ndarray:
    """Compute a one-byte MinHash of each set under each universal hash ``(a * x + b) mod 2**64``."""
    shingles = np.concatenate(shingle_sets).view(np.uint64)
    set_ids = np.repeat(
        np.arange(len(shingle_sets)), [len(shingle_set) for shingle_set in shingle_sets]
    )
    minima = np.full((len(multipliers), len(shingle_sets)), np.iinfo(np.uint64).max)
    # Apply every hash function to one chunk of shingles while it is still in the CPU cache.
    for start, stop in pairwise(
        [*range(0, len(shingles), _SHINGLES_PER_PASS), len(shingles)]
    ):
        chunk_set_ids, offsets = np.unique(set_ids[start:stop], return_index=True)
        chunk_minima = np.empty((len(multipliers), len(chunk_set_ids)), np.uint64)
        for multiplier, increment, row in zip(
            multipliers | 1, increments, chunk_minima, strict=True
        ):
            hashes = shingles[start:stop] * multiplier
            hashes += increment
            np.minimum.reduceat(hashes, offsets, out=row)
        minima[:, chunk_set_ids] = np.minimum(minima[:, chunk_set_ids], chunk_minima)
    return _splitmix64(minima).astype(np.uint8).T


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each input bit affects every output bit."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
