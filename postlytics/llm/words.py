"""Splitting text batches into dictionary-encoded words, so each distinct word is processed once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postlytics.llm.batches import from_byte_buffers, to_byte_buffers

# The most frequent function words in English, German, French and Spanish (two lines per language).
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this are from or an not but have has
    had they we you he she his her their which will would there were been
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden
    aus er hat dass sie nach wird bei einer um am sind noch wie
    le la les de des du un une et en à est que qui dans pour pas au aux sur par plus ne se ce il
    elle sont avec son sa ou mais nous vous
    el los las del y por con no una su para al lo como más pero sus ya o este esta porque entre
    cuando muy sin sobre también hay
    """.split())

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]


class TextParts(NamedTuple):
    """Dictionary-encoded parts: text ``i`` has ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    bounds: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def counts(self) -> np.ndarray:
        """Return the number of parts in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each part."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def total(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``values`` (one integer per distinct part) over the parts of each text."""
        prefix_sums = np.cumsum(np.asarray(values)[self.codes], dtype=np.int64)
        return np.diff(np.concatenate([[0], prefix_sums])[self.bounds])


def split_words(texts: pa.Array) -> TextParts:
    """Split texts into non-empty words on ASCII whitespace."""
    words = pc.ascii_split_whitespace(texts)
    return _drop_empty_tokens(words, words.values)


def split_lines(texts: pa.Array) -> TextParts:
    """Split texts on line feeds, dropping blank lines and leaving the rest untrimmed."""
    lines = pc.split_pattern(texts, "\n")
    return _drop_empty_tokens(lines, pc.ascii_trim_whitespace(lines.values))


def split_chunks(texts: pa.Array, punctuation: bytes = b"") -> TextParts:
    """Split texts losslessly into chunks, each a word with its leading whitespace.

    A chunk starts at each space or line feed that follows a non-whitespace character. The supported
    tokenizers never produce a token that spans such a boundary. A ``punctuation`` character between
    a lowercase ASCII letter and a boundary becomes a separate chunk.
    """
    data, offsets = to_byte_buffers(texts)
    space_pos = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev_byte = data.take(space_pos - 1, mode="clip")
    second_prev_byte = data.take(space_pos - 2, mode="clip")
    prev_pair = second_prev_byte.astype(np.uint16) << 8 | prev_byte
    after_letter = (second_prev_byte >= ord("a")) & (second_prev_byte <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_pos] = (prev_byte > ord(" ")) & ~np.isin(
        prev_pair, _MULTIBYTE_SPACE_SUFFIXES
    )
    is_boundary[
        space_pos[
            after_letter & np.isin(prev_byte, np.frombuffer(punctuation, np.uint8))
        ]
        - 1
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = from_byte_buffers(data, boundaries).dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_string())
    return TextParts(
        np.searchsorted(boundaries, offsets), encoded.indices.to_numpy(), distinct
    )


def _drop_empty_tokens(lists: pa.ListArray, contents: pa.Array) -> TextParts:
    non_empty_indices = np.flatnonzero(pc.binary_length(contents).to_numpy())
    encoded = lists.values.dictionary_encode()
    bounds = np.searchsorted(non_empty_indices, lists.offsets.to_numpy())
    return TextParts(
        bounds, encoded.indices.to_numpy()[non_empty_indices], encoded.dictionary
    )
