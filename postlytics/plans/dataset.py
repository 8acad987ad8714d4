"""Plans that prepare training data from labelled posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators import dataset, labels, sentiment, vocabulary
from postlytics.operators.posts import usable_posts
from postlytics.operators.skew import number_duplicates
from postlytics.plans.inputs import stored_vocabulary
from postlytics.sources.scratch import materialize, scratch_path
from postlytics.sources.tables import read_table, scan_labeled_parquet, table_path

TOP_TERMS = 20


def trainable_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled rows that have text and a label exactly matching a class."""
    labeled = scan_labeled_parquet(spark, table_path(data_dir, "labeled_posts"))
    return dataset.filter_trainable(labeled)


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the trainable rows deterministically and split them 80/10/10."""
    return dataset.split_dataset(trainable_posts(spark, data_dir))


def training_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new vocabulary from the trainable rows, then save and reload it."""
    normalized_text = F.array_join(vocabulary.model_tokens(), " ").alias("cleaned_text")
    vocab_df = vocabulary.build_vocab(
        trainable_posts(spark, data_dir).select(normalized_text)
    )
    return vocabulary.Vocabulary.save(vocab_df, scratch_path(spark, "vocabulary")).table


def encode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each usable post as token ids using the stored vocabulary."""
    usable = usable_posts(read_table(spark, data_dir, "posts"))
    return vocabulary.encode_tokens(usable, stored_vocabulary(spark, data_dir)).drop(
        "cleaned_text"
    )


def scoring_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group encoded posts of similar length into batches of 128 for an externally served model."""
    encoded = materialize(encode_posts(spark, data_dir), "encoded-posts")
    return dataset.batch_rows(encoded, dataset.SCORING_BATCH_SIZE, ["length", "id_str"])


def padded_scoring_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad each sequence to the maximum length in its scoring batch."""
    pad_id = stored_vocabulary(spark, data_dir).pad_id
    return dataset.pad_sequences(scoring_batches(spark, data_dir), pad_id)


def encode_labeled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the trainable rows as token ids and class ids using the stored vocabulary."""
    return dataset.encode_labeled(
        trainable_posts(spark, data_dir), stored_vocabulary(spark, data_dir)
    )


def pad_training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group encoded rows of similar length into batches of 64, each padded to its max length."""
    trainable = trainable_posts(spark, data_dir)
    vocab = stored_vocabulary(spark, data_dir)
    encoded = dataset.encode_labeled(number_duplicates(trainable, "copy"), vocab)
    sort_cols = ["length", "id_str", "copy", "label_id", "token_ids"]
    batched = dataset.batch_rows(
        encoded, dataset.TRAINING_BATCH_SIZE, sort_cols, trainable.count()
    )
    padded = dataset.pad_sequences(batched, vocab.pad_id)
    return padded.select(
        "batch_id", "pos", "id_str", "length", "label_id", "padded_ids"
    )


def embed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored embedding for each token in the labelled posts."""
    labeled = read_table(spark, data_dir, "labeled_posts")
    return vocabulary.embed_tokens(
        labeled, stored_vocabulary(spark, data_dir), "id_str"
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw label, excluding error labels."""
    return labels.label_distribution(read_table(spark, data_dir, "labeled_posts"))


def label_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate texts that received conflicting classes from the labelling service."""
    return labels.conflicting_labels(trainable_posts(spark, data_dir))


def top_terms_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most distinctive terms for each class."""
    return labels.distinctive_terms(trainable_posts(spark, data_dir), TOP_TERMS)


def vocab_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-language out-of-vocabulary rates for current posts using the stored vocabulary."""
    posts = read_table(spark, data_dir, "posts")
    return sentiment.vocab_coverage(posts, stored_vocabulary(spark, data_dir))
