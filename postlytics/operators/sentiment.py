"""Sentiment, labeling backlog and vocabulary coverage reports for the post store."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions.labels import class_counts, is_valid_class
from postlytics.functions.text import tokenize_cleaned_text, language_or_unknown
from postlytics.functions.times import utc_day
from postlytics.operators.labels import with_known_class
from postlytics.operators.posts import latest_hashtags, latest_versions, usable_posts
from postlytics.operators.vocabulary import Vocabulary

# Word frequencies are so skewed that most posts contain one of a few hundred words.
# This value only affects performance, not results.
_COMMON_WORDS = 256


def sentiment_by_hashtag(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return class counts and net sentiment, (positive - negative) / labeled, per hashtag."""
    return (
        with_known_class(latest_hashtags(posts), labels)
        .withColumn("hashtag", F.explode("hashtags"))
        .groupBy("hashtag")
        .agg(F.count("*").alias("n_posts"), *class_counts("sentiment_label"))
        .withColumn("net_sentiment", _net_sentiment(F.col))
    )


def sentiment_by_day(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return class counts and rolling seven-day net sentiment per UTC day and language."""
    window_7d = (
        Window.partitionBy("lang").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    return (
        with_known_class(
            latest_versions(
                posts, day=utc_day("created_at"), lang=language_or_unknown()
            ),
            labels,
        )
        .groupBy("day", "lang")
        .agg(F.count("*").alias("n_posts"), *class_counts("sentiment_label"))
        .withColumn(
            "net_sentiment_7d", _net_sentiment(lambda name: F.sum(name).over(window_7d))
        )
    )


def label_backlog(posts: DataFrame, labels: DataFrame, batch_size: int) -> DataFrame:
    """Count usable posts by labeling status per UTC day.

    Also reports the characters and calls needed to label the remaining posts.
    """
    usable = usable_posts(posts, day=utc_day("created_at"))
    has_class = F.coalesce(is_valid_class("sentiment_label"), F.lit(False))
    label_status = labels.groupBy("id_str").agg(F.max(has_class).alias("labeled"))
    needs_label = ~F.coalesce("labeled", F.lit(False))
    return (
        usable.select("id_str", "day", F.length("cleaned_text").alias("length"))
        .join(label_status, "id_str", "left")
        .groupBy("day")
        .agg(
            F.count_if("labeled").alias("n_labeled"),
            F.count_if(~F.col("labeled")).alias("n_failed"),
            F.count_if(F.isnull("labeled")).alias("n_untried"),
            F.sum(F.when(needs_label, F.col("length")).otherwise(0)).alias(
                "chars_to_send"
            ),
            F.ceil(F.count_if(needs_label) / batch_size).alias("calls_needed"),
        )
    )


def vocab_coverage(posts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute out-of-vocabulary statistics for usable posts, per language.

    Tokens are aggregated in one pass, with one group per unknown term. A post is unreadable if it
    has no known tokens. Posts with a common word are readable by definition; the rest get their
    own group only if they contain a known token. Triggers a Spark job.
    """
    common_words = F.lit(vocabulary.first_tokens(_COMMON_WORDS))
    # Usable texts always have a token; an outer explode avoids re-tokenizing for a non-empty check.
    tokens = (
        usable_posts(posts, lang=language_or_unknown())
        .withColumn("words", tokenize_cleaned_text("cleaned_text"))
        .withColumn("plain", F.arrays_overlap("words", common_words))
        .select(
            "id_str", "lang", "plain", F.posexplode_outer("words").alias("pos", "token")
        )
    )
    is_known = F.col("known")
    has_common_word = F.col("plain")
    is_first_token = F.col("pos") == 0
    group_by_post = is_known & ~has_common_word
    group_key = F.when(~is_known, F.col("token")).when(group_by_post, F.col("id_str"))
    group_counts = (
        vocabulary.lookup(tokens)
        .groupBy(
            "lang", group_by_post.alias("cleared"), group_key.alias("term_or_post")
        )
        .agg(
            F.count("*").alias("n_tokens"),
            F.count_if(is_first_token).alias("n_posts"),
            F.count_if(is_first_token & has_common_word).alias("n_plain"),
        )
    )
    is_unknown_term = F.isnotnull("term_or_post") & ~F.col("cleared")
    n_unknown = F.sum(F.when(is_unknown_term, F.col("n_tokens")).otherwise(0))
    return group_counts.groupBy("lang").agg(
        F.sum("n_posts").alias("n_posts"),
        F.sum("n_tokens").alias("n_tokens"),
        n_unknown.alias("n_unknown"),
        F.count_if(is_unknown_term).alias("n_unknown_terms"),
        (n_unknown / F.sum("n_tokens")).alias("unknown_share"),
        (F.sum("n_posts") - F.sum("n_plain") - F.count_if("cleared")).alias(
            "n_unreadable"
        ),
    )


def _net_sentiment(get_count: Callable[[str], Column]) -> Column:
    negative, neutral, positive = map(
        get_count, ("n_negative", "n_neutral", "n_positive")
    )
    return F.try_divide(positive - negative, negative + neutral + positive)
