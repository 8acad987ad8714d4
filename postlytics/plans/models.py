"""Plans that train sentiment models and run inference with the stored model."""

from pyspark.sql import DataFrame, SparkSession

from postlytics.functions.labels import CLASSES
from postlytics.functions.scores import softmax
from postlytics.jobs import scoring, training
from postlytics.labeling.services import keyword_service
from postlytics.models import audits
from postlytics.models.attention import pool_embeddings
from postlytics.models.runs import EPOCHS
from postlytics.operators.evaluation import predict_labels
from postlytics.operators.frames import repartition_if_small
from postlytics.plans.inputs import export_archive, model_paths, stored_model
from postlytics.sources.scratch import scratch_path
from postlytics.sources.tables import read_table, table_path

_EPOCH_METRICS = (
    "train_loss",
    "evaluation_loss",
    "evaluation_accuracy",
    "evaluation_f1",
)


def score_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class probabilities for each distinct labeled text with the stored LSTM."""
    texts = (
        read_table(spark, data_dir, "labeled_posts")
        .select("cleaned_text")
        .dropna()
        .distinct()
    )
    scored = predict_labels(
        stored_model(spark, data_dir).score(repartition_if_small(texts))
    )
    probabilities = [
        probability.alias(f"p_{class_name.lower()}")
        for class_name, probability in zip(CLASSES, softmax("logits"), strict=True)
    ]
    return scored.select("cleaned_text", *probabilities, "predicted_label")


def attention_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool each distinct labeled text's token embeddings using the stored attention weights."""
    return pool_embeddings(
        read_table(spark, data_dir, "labeled_posts"), stored_model(spark, data_dir)
    )


def attention_by_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored model's attention weights by word and predicted class."""
    posts = read_table(spark, data_dir, "posts")
    return audits.attention_by_word(posts, stored_model(spark, data_dir))


def model_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the stored model and the labeling service per language."""
    posts, labels = (
        read_table(spark, data_dir, name) for name in ("posts", "post_labels")
    )
    return audits.label_agreement(posts, labels, stored_model(spark, data_dir))


def score_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all usable posts with the stored model and save the predictions as a table."""
    posts_path = table_path(data_dir, "posts")
    output = scratch_path(spark, "predictions")
    return scoring.score_posts(spark, posts_path, *model_paths(data_dir), output).rows


def evaluate_checkpoint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the labeled posts with the stored model, and write predictions and reports."""
    labeled_path = table_path(data_dir, "labeled_posts")
    output = scratch_path(spark, "evaluation")
    return scoring.evaluate_checkpoint(
        spark, labeled_path, *model_paths(data_dir), output
    ).rows


def classifier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the bag-of-words classifier for 50 uninterrupted epochs and return its history."""
    history = training.train_linear(spark, *_training_paths(spark, data_dir)).rows
    return history.select("epoch", *_EPOCH_METRICS, "kept")


def train_and_evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier for 50 epochs and score the test set with its best checkpoint."""
    return training.train_and_evaluate(spark, *_training_paths(spark, data_dir)).rows


def train_job_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop training halfway, resume from the checkpoint and return the full history."""
    paths = _training_paths(spark, data_dir)
    training.train_linear(spark, *paths, stop_after=EPOCHS // 2 - 1)
    history = training.train_linear(spark, *paths).rows
    return history.select("epoch", *_EPOCH_METRICS, "resumed", "kept")


def dump_to_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from dump to test predictions, using the stub labeling service."""
    dump = export_archive(spark, data_dir, "post_lines")
    output = scratch_path(spark, "dump-to-model")
    return training.dump_to_model(spark, dump, output, keyword_service()).rows


def predict_unlabeled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the posts labeled by the service and return a class for every usable post."""
    input_paths = table_path(data_dir, "posts"), table_path(data_dir, "post_labels")
    return training.predict_unlabeled(
        spark, *input_paths, scratch_path(spark, "unlabeled")
    ).rows


def softmax_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a deterministic bag-of-words baseline for 50 epochs and return its loss curve."""
    return training.train_softmax_baseline(
        spark, *_training_paths(spark, data_dir)
    ).rows


def learn_token_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a 128-dimensional embedding for each vocabulary token from the labeled posts."""
    return training.train_embeddings(spark, *_training_paths(spark, data_dir)).rows


def train_sequence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the full-size attention LSTM across workers for 50 epochs and return its history."""
    history = training.train_sequence(spark, *_training_paths(spark, data_dir)).rows
    return history.select("epoch", *_EPOCH_METRICS, "kept")


def evaluate_trained_sequence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the full-size attention LSTM and score the test set with its best checkpoint."""
    return training.train_and_evaluate_sequence(
        spark, *_training_paths(spark, data_dir)
    ).rows


def _training_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    input_paths = table_path(data_dir, "labeled_posts"), table_path(
        data_dir, "model_vocab"
    )
    return *input_paths, scratch_path(spark, "training")
