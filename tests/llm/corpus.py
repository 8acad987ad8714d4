"""Small document tables for tests. All texts, names, numbers and credentials are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import read_stored_rows

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row rank form size shard slot kept node hood bucket sketch group fences statistics spans keys "
    "part position origin tokens is_suspect _sender row_key blob_id n_words a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "  two  words \n\n",
    "ΟΔΟΣ İstanbul ǅ ß ﬁn é ́x 日本語のテキスト 😀👍🏽 \U0001d400",
    "no break    wide　\n  next\u0085 line \x1c \x00 ﻿",
    "It's we'll 12,345.6 I'M don 't <|endoftext|>  <|endoftext|>x <|startoftext|> <|ENDOFTEXT|>",
    "line\r\nline\r\n \n \nline\nline",
    "a" * 5000 + " " + "ab" * 2000 + "\n" + "1" * 5000 + " " * 300 + "=" * 999,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def read_stored_texts(data_dir: str) -> list[tuple[int | None, str]]:
    return [
        (row["doc_id"], row["text"] or "")
        for row in read_stored_rows(data_dir, "documents")
    ]


def prose(seed: int, n_words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghik", k=rng.randint(2, 8))) for _ in range(n_words)
    )


def edited(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_document_rows(
    texts: list[str | None], source: str = "web", first_id: int = 0
) -> list[tuple]:
    return [
        (i, text, "en", source, len(text or ""))
        for i, text in enumerate(texts, first_id)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, empty and long texts, and duplicate rows and ids."""
    rows = make_document_rows([*EDGE_CASE_TEXTS, prose(1, 40_000), prose(2), prose(3)])
    null_id_row = (None, prose(4), None, None, None)
    duplicate_id_row = (rows[-2][0], prose(5), "de", None, 1)
    return [*rows, rows[-1], null_id_row, duplicate_id_row]


def make_documents_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(make_documents_table(rows)).repartition(n_partitions)
