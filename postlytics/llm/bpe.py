"""Encode and decode text columns with a byte-level BPE vocabulary, without a shuffle."""

import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from postlytics.errors import InputError
from postlytics.functions.columns import ColumnOrName, as_column
from postlytics.llm.backtracking import BacktrackingEncoder, MergeTables, build_tables
from postlytics.llm.batches import (
    Converter,
    as_list,
    bounded_slices,
    from_byte_buffers,
    map_texts,
    to_byte_buffers,
    to_struct_array,
)
from postlytics.llm.tokenizer_files import read_tokenizer_file
from postlytics.llm.tokenizing import (
    ID_BYTES,
    make_chunk_encoder,
    load_chunkable_tokenizer,
)

# Code point offset added to a word's last character when the model has an end-of-word suffix.
_WORD_END_SHIFT = 0x1000


class BpeTokenizer:
    """Column functions for a ``tokenizer.json`` file, matching the ``tokenizers`` library's output.

    The configured normalizer and pre-tokenizer split text into words, and the backtracking encoder
    applies merges once per distinct word. Special tokens are recognized in the input but never
    added. Texts are never truncated. Each row produces one result, and null is treated as empty.
    """

    def __init__(self, spark: SparkSession, path: str):
        content = read_tokenizer_file(spark, path)
        config = json.loads(content)
        hf_tokenizer = load_chunkable_tokenizer(content)
        _validate_tokenizer_config(config)
        preprocessing = (
            hf_tokenizer.normalizer,
            hf_tokenizer.pre_tokenizer,
            {token["content"]: token["id"] for token in config["added_tokens"]},
            bool(config["model"].get("end_of_word_suffix")),
        )
        tables = tuple(_build_merge_tables(config["model"]))
        self._encoding = spark.sparkContext.broadcast((tables, preprocessing, []))
        self._decoding = spark.sparkContext.broadcast(_build_offset_table(config))

    def encode(self, text: ColumnOrName) -> Column:
        """Encode a text column as an ``array<int>`` of token ids."""
        return map_texts(text, self.encoder, "array<int>")

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to text, keeping special tokens and skipping null and unknown ids."""

        @F.arrow_udf("string")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for row_slice in bounded_slices(
                    ID_BYTES * pc.list_value_length(batch).to_numpy()
                ):
                    yield self._decode(batch[row_slice])

        return decode_ids(F.coalesce(as_column(ids), F.array()))

    def round_trip(self, text: ColumnOrName) -> Column:
        """Return a struct of ``token_ids`` and their ``decoded`` text, using one Python UDF."""

        def make_converter() -> Converter:
            encode = self.encoder()

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = encode(texts)
                return to_struct_array(token_ids=ids, decoded=self._decode(ids))

            return encode_and_decode

        return map_texts(text, make_converter, "token_ids array<int>, decoded string")

    def encoder(self) -> Converter:
        """Return a function that encodes an array of texts as id lists. Call inside a task."""
        tables, (normalizer, pre_tokenizer, special_tokens, has_suffix), cache = (
            self._encoding.value
        )
        encode_word = BacktrackingEncoder(MergeTables(*tables)).encode
        normalize = str if normalizer is None else normalizer.normalize_str
        longest_first = sorted(special_tokens, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        def encode_chunk(chunk: str) -> bytes:
            ids = []
            for part in special_pattern.split(chunk):
                if part in special_tokens:
                    ids.append(special_tokens[part])
                    continue
                for word, _ in pre_tokenizer.pre_tokenize_str(normalize(part)):
                    ids += encode_word(_mark_word_end(word) if has_suffix else word)
            return array("i", ids).tobytes()

        return make_chunk_encoder(
            lambda chunks: pa.array(map(encode_chunk, chunks), pa.large_binary()), cache
        )

    def _decode(self, id_lists: pa.ListArray) -> pa.Array:
        data, offsets, separator = self._decoding.value
        empty_id = len(offsets) - 2
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        tokens = from_byte_buffers(data, offsets).take(
            np.where((ids < 0) | (ids > empty_id), empty_id, ids)
        )
        token_data, token_offsets = to_byte_buffers(tokens)
        row_offsets = id_lists.offsets.to_numpy()
        texts = as_list(
            from_byte_buffers(token_data, token_offsets[row_offsets - row_offsets[0]])
        )
        decoded = [
            text.removesuffix(separator).decode(errors="replace") for text in texts
        ]
        return pa.array(decoded, pa.string())


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _WORD_END_SHIFT)


def _build_byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Space and non-printable bytes use code points from U+0100 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    remapped = {chr(256 + index): byte for index, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped


def _build_merge_tables(model: dict) -> MergeTables:
    vocabulary = model["vocab"]
    alphabet = {char: vocabulary[char] for char in _build_byte_alphabet()}
    if suffix := model.get("end_of_word_suffix"):
        alphabet |= {
            _mark_word_end(char): vocabulary[char + suffix]
            for char in _build_byte_alphabet()
        }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
    return build_tables(alphabet, merges, max(vocabulary.values()) + 1)


def _build_offset_table(config: dict) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Return the concatenated token bytes in id order, their offsets, and the separator.

    The last entry is an empty sentinel token. If no decoder is configured, tokens are emitted
    verbatim and separated by spaces.
    """
    vocabulary = config["model"]["vocab"]
    alphabet = _build_byte_alphabet()
    separator = b"" if config["decoder"] else b" "
    bytes_by_id = {
        token_id: (
            bytes(map(alphabet.get, text))
            if config["decoder"] and set(text) <= alphabet.keys()
            else text.encode() + separator
        )
        for text, token_id in [
            *vocabulary.items(),
            *((added["content"], added["id"]) for added in config["added_tokens"]),
        ]
    }
    token_bytes = [
        bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)
    ]
    return *to_byte_buffers(pa.array(token_bytes, pa.large_binary())), separator


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    model_options = ["dropout", "continuing_subword_prefix", "ignore_merges"]
    token_options = ["single_word", "lstrip", "rstrip"]
    if config["normalizer"]:
        token_options.append("normalized")
    requirements = {
        "a plain BPE model": model["type"] == "BPE"
        and not any(map(model.get, model_options)),
        "a byte-level pre-tokenizer": '"ByteLevel"'
        in json.dumps(config["pre_tokenizer"]),
        "a byte-level decoder or none": not decoder or decoder["type"] == "ByteLevel",
        "added tokens that match literally and hold no white space": not any(
            any(map(token.get, token_options))
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        ),
    }
    if missing := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise InputError(f"the tokenizer must have {' and '.join(missing)}")
