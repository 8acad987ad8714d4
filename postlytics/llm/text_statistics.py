"""Text statistics used for quality filtering."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from postlytics.functions.columns import ColumnOrName
from postlytics.llm.batches import map_texts, to_byte_buffers, to_struct_array
from postlytics.llm.words import STOP_WORDS, TextParts, split_lines, split_words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

STATISTICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in windows of REPEAT_WINDOW words that occur twice or more",
    "n_lines": "lines with a word",
    "n_upper_words": "words with letters, all of them capitals",
    "n_lettered_words": "words with a letter",
    "n_stop_words": "words that are function words of a common language",
}


def text_statistics(text: ColumnOrName) -> Column:
    """Return a struct of exact ``STATISTICS`` for the full text. All fields are 0 for null."""
    return map_texts(
        text,
        lambda: _compute_statistics,
        ", ".join(f"{name} long" for name in STATISTICS),
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    lines = split_lines(texts)
    data, offsets = to_byte_buffers(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return to_struct_array(
        n_words=words.counts(),
        word_chars=words.total(pc.utf8_length(words.distinct)),
        n_symbols=np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), offsets)),
        n_dup_lines=lines.counts() - _count_distinct(lines),
        n_repeat_words=_count_repeat_words(words),
        n_lines=lines.counts(),
        n_upper_words=words.total(pc.utf8_is_upper(words.distinct)),
        n_lettered_words=words.total(pc.match_substring_regex(words.distinct, r"\pL")),
        n_stop_words=words.total(
            pc.is_in(pc.utf8_lower(words.distinct), pa.array(STOP_WORDS))
        ),
    )


def _count_distinct(parts: TextParts) -> np.ndarray:
    n_codes = len(parts.distinct)
    row_code_pairs = np.unique(parts.owners() * n_codes + parts.codes)
    return np.bincount(row_code_pairs // n_codes, minlength=len(parts.counts()))


def _count_repeat_words(words: TextParts) -> np.ndarray:
    row_indices = words.owners()
    n_codes = len(words.distinct)
    last_offset = REPEAT_WINDOW - 1
    ngram_starts = np.flatnonzero(
        row_indices[:-last_offset] == row_indices[last_offset:]
    )
    # Pack each n-gram's row index and word codes into a base-n_codes key, reindexing the keys
    # before they overflow int64.
    keys = row_indices[ngram_starts]
    for offset in range(REPEAT_WINDOW):
        if (int(keys.max(initial=0)) + 1) * n_codes >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * n_codes + words.codes[ngram_starts + offset]
    _, inverse_indices, counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    in_repeated_ngram = np.zeros(len(row_indices), bool)
    in_repeated_ngram[
        ngram_starts[counts[inverse_indices] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return np.bincount(row_indices[in_repeated_ngram], minlength=len(words.counts()))
