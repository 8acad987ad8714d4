"""Token embeddings learned from co-occurrence counts.

They factorize the positive pointwise mutual information (PPMI) matrix, as skip-gram does implicitly
(Levy and Goldberg, "Neural Word Embedding as Implicit Matrix Factorization", 2014). The texts are
scanned once for counting and all later steps are sums, so results do not depend on the cluster.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.errors import InputError
from postlytics.models.aggregation import sum_partitions
from postlytics.models.sequence_training import EMBEDDING_WIDTH
from postlytics.operators.frames import repartition_if_small, task_count
from postlytics.operators.posts import SEED
from postlytics.operators.vocabulary import PAD, Vocabulary, model_tokens
from postlytics.sources.scratch import materialize
from postlytics.sources.weights import as_lists, require_broadcastable

CONTEXT_WINDOW = 5

_PAIRS_PER_TASK = (100_000, 20_000_000)


def learn_embeddings(
    texts: DataFrame,
    vocabulary: Vocabulary,
    width: int = EMBEDDING_WIDTH,
    n_iterations: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Learn ``(token, token_id, embedding)`` for the whole vocabulary from ``cleaned_text``.

    Runs ``n_iterations`` of subspace iteration on the PPMI matrix from a seeded random basis.
    Learned vectors are L2-normalized. Out-of-vocabulary words train the unknown token, and the
    padding token gets zeros. Tokens with no informative co-occurrences get small seeded random
    vectors, so that later training can distinguish them.
    """
    vocabulary = vocabulary.without_embeddings()
    require_broadcastable(vocabulary.size * width)
    pairs = materialize(_count_cooccurrences(texts, vocabulary), "neighbours")
    stats = (
        pairs.groupBy("token")
        .agg(F.sum("n").alias("n"), F.count("*").alias("pairs"))
        .toArrow()
    )
    if not stats.num_rows:
        raise InputError("there are no neighbouring tokens to learn embeddings from")
    totals = np.bincount(stats["token"], stats["n"], vocabulary.size)
    n_tasks = task_count(
        texts.sparkSession, stats["pairs"].to_numpy().sum(), *_PAIRS_PER_TASK
    )

    vectors = noise = np.random.default_rng(seed).uniform(
        -0.5, 0.5, (vocabulary.size, width)
    )
    for _ in range(n_iterations):
        vectors = _multiply_pmi_matrix(pairs, n_tasks, totals, np.linalg.qr(vectors).Q)
    vectors = np.pad(vectors, [(0, 0), (0, width - vectors.shape[1])])
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = np.divide(vectors, norms, out=noise / width, where=norms > 0)

    entries = vocabulary.entries.select(["token", "token_id"])
    vectors[entries["token"].index(PAD).as_py()] = 0
    table = entries.append_column("embedding", as_lists(vectors.astype(np.float32)))
    return texts.sparkSession.createDataFrame(table)


def _count_cooccurrences(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count ``(token, neighbour, n)`` by vocabulary index within a symmetric ``CONTEXT_WINDOW``."""
    encoded = repartition_if_small(texts.select("cleaned_text")).select(
        vocabulary.positions(model_tokens())
    )
    occurrences = encoded.toDF("text").select(
        "text", F.posexplode("text").alias("place", "first")
    )
    right_context = F.explode(
        F.slice("text", F.col("place") + 2, CONTEXT_WINDOW)
    ).alias("second")
    symmetrize_expr = "stack(2, first, second, second, first) AS (token, neighbour)"
    pairs = occurrences.select("first", right_context).selectExpr(symmetrize_expr)
    return pairs.groupBy("token", "neighbour").agg(F.count("*").alias("n"))


def _multiply_pmi_matrix(
    pairs: DataFrame, n_tasks: int, totals: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    broadcast = pairs.sparkSession.sparkContext.broadcast((totals, basis))

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        marginals, local_basis = broadcast.value
        product = np.zeros(local_basis.shape)
        total_count = marginals.sum()
        for batch in batches:
            token, neighbour, n = (
                column.to_numpy() for column in batch.sort_by("token").columns
            )
            ppmi = np.log(
                np.maximum(n * total_count / marginals[token] / marginals[neighbour], 1)
            )
            unique_tokens, starts = np.unique(token, return_index=True)
            terms = ppmi[:, None] * local_basis[neighbour]
            product[unique_tokens] += np.add.reduceat(terms, starts)
        return product.ravel()

    product = sum_partitions(
        pairs.coalesce(n_tasks), n_tasks, multiply_partition, basis.size
    )
    broadcast.destroy()
    return product.reshape(basis.shape)
