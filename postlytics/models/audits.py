"""Audits of a saved model against the post store: attention weights and label agreement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.text import language_or_unknown
from postlytics.models.sequence import SequenceModel
from postlytics.operators.evaluation import predict_labels
from postlytics.operators.frames import repartition_if_small
from postlytics.operators.labels import with_known_class
from postlytics.operators.posts import latest_versions, usable_rows
from postlytics.operators.vocabulary import UNK


def attention_by_word(posts: DataFrame, model: SequenceModel) -> DataFrame:
    """Compute count, total attention and lift over uniform weights per predicted class and token.

    Uses the latest version of each usable post. Out-of-vocabulary words are grouped under ``UNK``.
    """
    texts = usable_rows(repartition_if_small(latest_versions(posts, "full_text")))
    explained = predict_labels(model.explain(texts)).withColumn(
        "n_tokens", F.size("attention")
    )
    # Keep this an expression: as a column, Spark would add a non-empty check and run the model twice.
    pairs = F.arrays_zip(F.col("tokens").alias("token"), "attention")
    occurrences = explained.select("predicted_label", "n_tokens", F.inline(pairs))
    token = F.when(F.col("known"), F.col("token")).otherwise(UNK).alias("token")
    return (
        model.vocabulary.lookup(occurrences)
        .groupBy("predicted_label", token)
        .agg(
            F.count("*").alias("n"),
            F.sum("attention").alias("attention"),
            (F.sum("attention") / F.sum(1 / F.col("n_tokens"))).alias("lift"),
        )
    )


def label_agreement(
    posts: DataFrame, labels: DataFrame, model: SequenceModel
) -> DataFrame:
    """Compute per-language agreement between predictions and labels for usable posts.

    Posts without a known class are filtered out before cleaning and scoring.
    """
    labeled = with_known_class(
        latest_versions(posts, "full_text", lang=language_or_unknown()), labels
    )
    texts = usable_rows(
        repartition_if_small(labeled.dropna(subset=["sentiment_label"]))
    )
    n_agree = F.count_if(F.col("predicted_label") == F.col("sentiment_label"))
    return (
        predict_labels(model.score(texts))
        .groupBy("lang")
        .agg(
            F.count("*").alias("n_compared"),
            n_agree.alias("n_agree"),
            (n_agree / F.count("*")).alias("agreement"),
        )
    )
