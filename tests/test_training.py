"""Tests for reproducible learning curves, held-out accuracy, checkpoints and resumed training."""

import logging
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlytics import cli
from postlytics.errors import InputError
from postlytics.functions.labels import CLASSES
from postlytics.jobs import scoring
from postlytics.models.embeddings import learn_embeddings
from postlytics.operators.evaluation import predict_labels
from postlytics.operators.vocabulary import Vocabulary, build_vocab
from postlytics.plans import dataset, models
from postlytics.plans.inputs import stored_vocabulary
from tests.support import reported_cores, collect_sorted_rows

LABELED_SCHEMA = "id_str string, cleaned_text string, sentiment_label string"

# Simulated cluster configurations as (partition count, core count).
CLUSTERS = [(1, 1), (7, 18)]


def quality(pairs) -> tuple[float, float, float]:
    """Return accuracy, majority-class baseline and macro F1 for (true, predicted) label pairs."""
    true_counts, pred_counts = (Counter(labels) for labels in zip(*pairs, strict=True))
    true_positives = Counter(
        label for label, prediction in pairs if label == prediction
    )
    f1 = [
        2 * true_positives[label] / (true_counts[label] + pred_counts[label])
        for label in CLASSES
    ]
    return (
        true_positives.total() / len(pairs),
        max(true_counts.values()) / len(pairs),
        np.mean(f1),
    )


def test_resumed_training_matches_uninterrupted_run(spark, large_dir):
    resumed = collect_sorted_rows(models.train_job_resume(spark, large_dir))
    expected = collect_sorted_rows(models.classifier_history(spark, large_dir))
    np.testing.assert_allclose(
        [row[:5] for row in resumed], [row[:5] for row in expected], 1e-9
    )
    assert [row[5] for row in resumed] == [epoch >= 25 for epoch in range(50)]
    epochs_by_loss = sorted(resumed, key=lambda row: row[2])
    assert [row[6] for row in epochs_by_loss] == [True, True] + [False] * 48
    assert resumed[-1][1] < resumed[0][1]
    label_counts = Counter(
        row.sentiment_label
        for row in dataset.trainable_posts(spark, large_dir).collect()
    )
    class_priors = np.array(list(label_counts.values())) / label_counts.total()
    assert epochs_by_loss[0][2] <= -0.9 * class_priors @ np.log(class_priors)


def test_read_trainable_warns_or_raises_on_invalid_input(spark, tmp_path, caplog):
    rows = [("1", "a", "Neutral"), ("2", "", "Neutral"), ("3", "a", "Error: X")]
    spark.createDataFrame(rows, LABELED_SCHEMA).write.parquet(f"{tmp_path}/few")
    spark.createDataFrame(rows[1:], LABELED_SCHEMA).write.parquet(f"{tmp_path}/none")
    with caplog.at_level(logging.WARNING):
        assert scoring.read_trainable(spark, f"{tmp_path}/few").count() == 1
    assert "only 1 of the 3 rows" in caplog.text
    for name, expected_error in (
        ("none", "no trainable rows"),
        ("missing", "does not exist"),
    ):
        with pytest.raises(InputError, match=expected_error):
            scoring.read_trainable(spark, f"{tmp_path}/{name}")


def test_classifier_labels_all_posts_and_beats_majority_baseline_on_held_out_set(
    spark, large_dir
):
    rows = models.predict_unlabeled_posts(spark, large_dir).collect()
    roles = Counter(row.role for row in rows)
    assert {row.predicted_label for row in rows} == set(CLASSES)
    assert all((row.role == "unlabeled") == (row.known_label is None) for row in rows)
    assert roles["held_out"] / (roles["held_out"] + roles["train"]) == pytest.approx(
        0.1, abs=0.01
    )
    held_out = [
        (row.known_label, row.predicted_label) for row in rows if row.role == "held_out"
    ]
    accuracy, majority_baseline, macro_f1 = quality(held_out)
    assert accuracy >= majority_baseline + 0.10
    assert macro_f1 >= 0.55


@pytest.fixture
def word_order_task(spark, tmp_path):
    """Write a synthetic labeled dataset and its vocabulary, and return their paths.

    Each label is the first of three marker words in the text, so a bag-of-words model fails.
    """
    rng, rows = random.Random(6), []
    for post_id in range(1500):
        words = rng.sample(
            [*(name.lower() for name in CLASSES), *rng.choices("abc", k=2)], 5
        )
        first_marker = next(word for word in words if len(word) > 1)
        rows.append((str(post_id), " ".join(words), first_marker.capitalize()))
    labeled_df = spark.createDataFrame(rows, LABELED_SCHEMA)
    labeled_df.write.parquet(f"{tmp_path}/labeled")
    Vocabulary.save(build_vocab(labeled_df), f"{tmp_path}/vocabulary")
    return f"{tmp_path}/labeled", f"{tmp_path}/vocabulary"


def test_sequence_model_learns_word_order_in_distributed_training(
    spark, word_order_task, tmp_path
):
    options = "--width 8 --units 12 --dropout 0.1 --learning-rate 0.01 --batch-size 16 --shards 3"
    arguments = [
        "train-sequence",
        *word_order_task,
        f"{tmp_path}/out",
        *options.split(),
    ]
    assert cli.main([*arguments, "--steps-per-average", "13", "--epochs", "4"]) == 0
    assert len(list((tmp_path / "out" / "run" / "checkpoints").glob("epoch-*"))) == 2
    model_paths = f"{tmp_path}/out/model/vocabulary", f"{tmp_path}/out/model/weights"
    evaluation = scoring.evaluate_checkpoint(
        spark, word_order_task[0], *model_paths, f"{tmp_path}/again"
    )
    assert spark.read.json(f"{tmp_path}/out/metrics").first().accuracy > 0.95
    assert evaluation.report["accuracy"] > 0.95


def test_embeddings_cluster_words_by_topic(spark):
    rng = random.Random(7)
    topics = ["abcdef", "uvwxyz"]
    sentences = [(" ".join(rng.choices(topics[n % 2], k=8)),) for n in range(1000)]
    texts = spark.createDataFrame([*sentences, (None,), (" ",)], "cleaned_text string")
    unseen_tokens = spark.createDataFrame(
        [("never", 99, 0)], "token string, token_id long, n long"
    )
    vocabulary = Vocabulary.of(build_vocab(texts).union(unseen_tokens))
    embeddings = learn_embeddings(texts, vocabulary)
    assert embeddings.filter(F.size("embedding") == 128).count() == vocabulary.size
    vectors = {row.token: np.array(row.embedding) for row in embeddings.collect()}
    assert not vectors["<PAD>"].any()
    assert vectors["never"].any()
    for topic, other_topic in (topics, topics[::-1]):
        for word in topic:
            distances = {
                t: np.linalg.norm(vectors[word] - vectors[t])
                for t in topic + other_topic
            }
            assert max(distances[t] for t in topic) < min(
                distances[t] for t in other_topic
            )


def test_embeddings_are_independent_of_partition_and_core_counts(spark, tiny_dir):
    texts = dataset.trainable_posts(spark, tiny_dir)
    vocabulary = stored_vocabulary(spark, tiny_dir)
    vectors = []
    for n_partitions, n_cores in CLUSTERS:
        with reported_cores(spark, n_cores):
            embeddings = learn_embeddings(
                texts.repartition(n_partitions), vocabulary, width=4
            )
        vectors.append(
            [
                vector
                for _, vector in collect_sorted_rows(embeddings, "token", "embedding")
            ]
        )
    np.testing.assert_allclose(*vectors, atol=1e-5)
