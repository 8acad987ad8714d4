"""Vocabulary construction and token lookup."""

from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.errors import InputError
from postlytics.functions.text import tokenize
from postlytics.operators.counting import MIN_TERM_FREQUENCY, frequent_terms, top_terms
from postlytics.operators.skew import (
    BROADCAST_LIMIT_BYTES,
    ROW_OVERHEAD_BYTES,
    salted_join,
)
from postlytics.sources.tables import read_parquet, require_columns, save_table

# The special tokens have ids 0 and 1 and do not count towards VOCABULARY_SIZE.
PAD = "<PAD>"
UNK = "<UNK>"
VOCABULARY_SIZE = 10_000


def model_tokens(text_col: str = "cleaned_text") -> Column:
    """Split a text column into the lowercase tokens used as model input."""
    return tokenize(text_col, lowercase=True)


def build_vocab(
    cleaned: DataFrame, size: int = VOCABULARY_SIZE, min_freq: int = MIN_TERM_FREQUENCY
) -> DataFrame:
    """Build a ``(token, token_id, n)`` vocabulary: special tokens, then top words by frequency."""
    words = top_terms(frequent_terms(cleaned, min_freq), size)
    special_tokens = cleaned.sparkSession.range(2, numPartitions=1).select(
        F.get(F.lit([PAD, UNK]), "id").alias("token"), F.col("id").alias("token_id")
    )
    ranked = words.select(
        "token", (F.col("rank") + 1).cast("bigint").alias("token_id"), "n"
    )
    return special_tokens.unionByName(ranked, allowMissingColumns=True)


@dataclass(frozen=True)
class Vocabulary:
    """A validated table with ``token``, ``token_id`` and optional ``embedding`` columns.

    Its size is estimated once. A vocabulary within the broadcast limit is broadcast so lookups
    avoid a shuffle; a larger one uses a join that salts the frequent tokens.
    """

    table: DataFrame
    size: int
    pad_id: int
    unknown: dict
    fits_broadcast: bool

    @classmethod
    def of(
        cls, table: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
    ) -> "Vocabulary":
        """Validate and size ``table``, which must have both special tokens. Triggers a Spark job."""
        require_columns(table, ["token", "token_id"])
        row_bytes = F.octet_length("token") + ROW_OVERHEAD_BYTES
        if "embedding" in table.columns:
            row_bytes += 4 * F.size("embedding")
        size, n_bytes, *special_rows = table.agg(
            F.count("*"),
            F.sum(row_bytes),
            *(
                F.max(F.when(F.col("token") == token, F.struct("*")))
                for token in (PAD, UNK)
            ),
        ).first()
        missing = [
            tok
            for tok, row in zip((PAD, UNK), special_rows, strict=True)
            if row is None
        ]
        if missing:
            raise InputError(f"the vocabulary lacks {' and '.join(missing)}")
        pad_row, unk_row = special_rows
        return cls(
            table, size, pad_row.token_id, unk_row.asDict(), n_bytes <= broadcast_limit
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load the vocabulary saved at ``path``."""
        return cls.of(read_parquet(spark, path))

    @classmethod
    def save(cls, table: DataFrame, path: str) -> "Vocabulary":
        """Write ``table`` to ``path``, overwriting any existing vocabulary, and reload it."""
        return cls.of(save_table(table, path, replace=True))

    def without_embeddings(self) -> "Vocabulary":
        """Return only the tokens and ids, so embeddings are neither sized nor collected."""
        if "embedding" not in self.table.columns:
            return self
        return Vocabulary.of(self.table.select("token", "token_id"))

    @cached_property
    def entries(self) -> pa.Table:
        """All rows, collected and sorted by id. Raises if the broadcast limit is exceeded."""
        if not self.fits_broadcast:
            raise InputError(
                f"a vocabulary of {self.size} tokens is too large to hold in a task"
            )
        return self.table.toArrow().sort_by("token_id").combine_chunks()

    def first_tokens(self, n: int) -> list[str]:
        """Return the ``n`` tokens with the lowest ids (the most frequent in ``build_vocab``)."""
        tokens = self.table.dropna(subset="token").orderBy("token_id").select("token")
        return [row.token for row in tokens.take(n)]

    def lookup(self, occurrences: DataFrame, *columns: str) -> DataFrame:
        """Add a ``known`` flag and ``columns`` for each ``token``, defaulting to the UNK entry."""
        entries = self.table.select("token", F.lit(True).alias("known"), *columns)
        if self.fits_broadcast:
            joined = occurrences.join(F.broadcast(entries), "token", "left")
        else:
            joined = salted_join(occurrences, entries, "token", "left")
        defaults = {"known": False} | {name: self.unknown[name] for name in columns}
        return joined.withColumns(
            {
                name: F.coalesce(
                    name, F.lit(default).cast(entries.schema[name].dataType)
                )
                for name, default in defaults.items()
            }
        )

    def join_sequences(self, texts: DataFrame, *columns: str) -> DataFrame:
        """Add ``entries``, an ordered array of ``known`` and ``columns`` per ``cleaned_text`` token.

        Works for a vocabulary of any size. Texts are deduplicated so each is looked up only once.
        """
        hashed_texts = texts.withColumn("_digest", F.sha2("cleaned_text", 256))
        occurrences = hashed_texts.dropDuplicates(["_digest"]).select(
            "_digest", F.posexplode(model_tokens()).alias("pos", "token")
        )
        sequences = (
            self.lookup(occurrences, *columns)
            .groupBy("_digest")
            .agg(
                F.sort_array(F.collect_list(F.struct("pos", "known", *columns))).alias(
                    "entries"
                )
            )
        )
        joined = salted_join(hashed_texts, sequences, "_digest", "left")
        return joined.select(
            *texts.columns, F.coalesce("entries", F.array()).alias("entries")
        )

    def positions(self, token_lists: Column) -> Column:
        """Map each token to its row index in ``entries``, which is dense even if ids have gaps."""
        return self._translate(
            token_lists, pa.array(range(self.size), pa.int32()), "int"
        )

    def ids(self, token_lists: Column) -> Column:
        """Map each token to its id."""
        return self._translate(token_lists, self.entries["token_id"].chunk(0), "bigint")

    def _translate(
        self, token_lists: Column, values: pa.Array, value_type: str
    ) -> Column:
        # Use a UDF: map literal lookups are linear, and a join needs a shuffle to rebuild arrays.
        sc = self.table.sparkSession.sparkContext
        broadcast_vocab = sc.broadcast((self.entries["token"].chunk(0), values))

        @F.arrow_udf(f"array<{value_type}>")
        def map_tokens(batch: pa.Array) -> pa.Array:
            tokens, token_values = broadcast_vocab.value
            indices = pc.index_in(batch.flatten(), tokens).fill_null(
                tokens.index(UNK).as_py()
            )
            offsets = pc.subtract(batch.offsets, batch.offsets[0])
            return pa.ListArray.from_arrays(offsets, token_values.take(indices))

        return map_tokens(token_lists)


def encode_tokens(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode ``cleaned_text`` as an ordered ``token_ids`` array and add its ``length``."""
    if vocabulary.fits_broadcast:
        encoded = texts.withColumn("token_ids", vocabulary.ids(model_tokens()))
    else:
        encoded = vocabulary.join_sequences(texts, "token_id").select(
            *texts.columns, F.col("entries.token_id").alias("token_ids")
        )
    return encoded.withColumn("length", F.size("token_ids"))


def embed_tokens(
    texts: DataFrame, vocabulary: Vocabulary, *keep_cols: str
) -> DataFrame:
    """Return ``(*keep_cols, pos, token_id, embedding)`` for each token in ``cleaned_text``."""
    occurrences = texts.select(
        *keep_cols, F.posexplode(model_tokens()).alias("pos", "token")
    )
    embedded = vocabulary.lookup(occurrences, "token_id", "embedding")
    return embedded.select(*keep_cols, "pos", "token_id", "embedding")
