"""Attention pooling implemented as a window function and an aggregation over one row per token."""

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.errors import InputError
from postlytics.models.sequence import SequenceModel
from postlytics.operators.vocabulary import model_tokens
from postlytics.sources.weights import as_matrix


def attention_pool(
    df: DataFrame, key: str, width: int, *extra_aggs: Column
) -> DataFrame:
    """Sum ``vector`` per ``key``, weighted by the softmax of ``score``.

    Returns ``(key, n_tokens, context, max_weight)`` plus any ``extra_aggs``. Each group contains
    the tokens of a single text, so its size is bounded by that of the source row.
    """
    exp_score = F.exp(F.col("score") - F.max("score").over(Window.partitionBy(key)))
    total = F.sum("strength")
    context = [
        F.sum(F.col("strength") * F.col("vector")[index]) / total
        for index in range(width)
    ]
    return (
        df.withColumn("strength", exp_score)
        .groupBy(key)
        .agg(
            F.count("*").cast("int").alias("n_tokens"),
            F.array(*context).alias("context"),
            (1 / total).alias("max_weight"),
            *extra_aggs,
        )
    )


def pool_embeddings(texts: DataFrame, model: SequenceModel) -> DataFrame:
    """Apply ``attention_pool`` to the raw embeddings of each distinct ``cleaned_text`` with tokens.

    Without the recurrent layers a score depends only on the token, so it is computed once per
    vocabulary entry. Pooling reuses the partitioning from the deduplication shuffle.
    """
    projection, (query,) = (
        model.tensors["attention_W.weight"],
        model.tensors["attention_v.weight"],
    )
    width, vocabulary = model.width, model.vocabulary
    if projection.shape[1] != width:
        raise InputError("the attention layer is not as wide as the embeddings")

    def score_vectors(vectors: np.ndarray) -> np.ndarray:
        return np.tanh(vectors @ projection.T) @ query

    @F.arrow_udf("double")
    def score_entries(embeddings: pa.Array) -> pa.Array:
        return pa.array(score_vectors(as_matrix(embeddings, width)))

    scored_vocab = dataclasses.replace(
        vocabulary,
        table=vocabulary.table.withColumn("score", score_entries("embedding")),
        unknown=vocabulary.unknown
        | {"score": float(score_vectors(vocabulary.unknown["embedding"]))},
    )
    tokens = (
        texts.groupBy(F.sha2("cleaned_text", 256).alias("digest"))
        .agg(F.first("cleaned_text").alias("cleaned_text"))
        .select("*", F.posexplode(model_tokens()).alias("pos", "token"))
        .withColumn("cleaned_text", F.when(F.col("pos") == 0, F.col("cleaned_text")))
    )
    embedded = scored_vocab.lookup(tokens, "embedding", "score").withColumnRenamed(
        "embedding", "vector"
    )
    text_agg = F.first("cleaned_text", ignorenulls=True).alias("cleaned_text")
    pooled = attention_pool(embedded, "digest", width, text_agg)
    return pooled.select("cleaned_text", "n_tokens", "context", "max_weight")
