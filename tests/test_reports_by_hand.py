"""Tests for reports on small synthetic inputs against hand-computed results."""

from datetime import timedelta

import pyarrow as pa
import pytest

from postlytics.operators import sentiment, threads
from postlytics.operators.profiling import json_path_profile
from postlytics.operators.vocabulary import PAD, UNK, Vocabulary
from tests.awkward_tables import LONG_TEXT, at, fetch
from tests.support import collect_sorted_rows

MINUTES_PER_DAY = 24 * 60
FIRST_DAY = at(0).date()


def make_posts_df(spark, *records):
    schema_hint_row = fetch("", hashtags=[""], urls=[""], repost_of="", reply_to="")
    return spark.createDataFrame(pa.Table.from_pylist([*records, schema_hint_row])[:-1])


def make_labels_df(spark, **labels):
    rows = [(id_str, label, at(0)) for id_str, label in labels.items()]
    return spark.createDataFrame(rows, ["id_str", "sentiment_label", "labeled_at"])


def test_sentiment_by_day_uses_seven_day_rolling_window(spark):
    day_offsets = {"a": 0, "b": 0, "c": 6, "d": 7}
    posts_df = make_posts_df(
        spark,
        *(
            fetch(post_id, written=day * MINUTES_PER_DAY)
            for post_id, day in day_offsets.items()
        ),
    )
    labels_df = make_labels_df(spark, a="Negative", c="Positive", d="Neutral")
    assert collect_sorted_rows(sentiment.sentiment_by_day(posts_df, labels_df)) == [
        (FIRST_DAY, "en", 2, 1, 0, 0, -1.0),
        (FIRST_DAY + timedelta(6), "en", 1, 0, 0, 1, 0.0),
        (FIRST_DAY + timedelta(7), "en", 1, 0, 1, 0, 0.5),
    ]


def test_backlog_counts_failed_and_unattempted_posts_meeting_min_length(spark):
    posts_df = make_posts_df(spark, *map(fetch, "abcd"), fetch("e", "short"))
    labels_df = make_labels_df(spark, a="Positive", b="Error: Blocked")
    backlog_df = sentiment.label_backlog(posts_df, labels_df, batch_size=2)
    assert collect_sorted_rows(backlog_df) == [
        (FIRST_DAY, 1, 1, 2, 3 * len(LONG_TEXT), 2)
    ]


def test_thread_sentiment_follows_long_reply_chains_and_excludes_cycles(spark):
    parents = {f"c{n}": f"c{n - 1}" for n in range(41)}
    parents |= {
        "r": None,
        "x": "r",
        "y": "r",
        "alone": None,
        "self": "self",
        "under": "self",
    }
    parents |= {"p": "q", "q": "s", "s": "p", "tail": "p"}
    records = (
        fetch(post_id, reply_to=parent_id, user_id=len(post_id))
        for post_id, parent_id in parents.items()
    )
    labels_df = make_labels_df(
        spark, r="Positive", x="Negative", c7="Neutral", tail="Negative"
    )
    assert collect_sorted_rows(
        threads.thread_sentiment(make_posts_df(spark, *records), labels_df)
    ) == [
        ("c0", None, 40, 2, 40, 0, 1, 0),
        ("r", "Positive", 2, 1, 1, 1, 0, 0),
    ]


def test_schema_profile_handles_deeply_nested_json(spark):
    nested_json = '{"d":' + "[" * 60 + "]" * 60 + "}"
    lines = [
        '{"a.b": 1, "a": {"b": 2.5}, "": [null, true, "{"]}',
        nested_json,
        "[1]",
        '{"a": 1}{}',
    ]
    profile_df = json_path_profile(
        spark.createDataFrame([(line,) for line in lines], "line string")
    )
    assert collect_sorted_rows(profile_df) == [
        ("", "array", 1, 1),
        *(("[]", json_type, 1, 1) for json_type in ("boolean", "null", "string")),
        ("a", "object", 1, 1),
        ("a.b", "number", 2, 1),
        *(("d" + "[]" * depth, "array", 1, 1) for depth in range(60)),
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_vocab_coverage_of_common_rare_and_unknown_words(spark, broadcast_limit):
    tokens = [
        PAD,
        UNK,
        None,
        "the",
        *(f"filler{number}" for number in range(2000)),
        "rare",
    ]
    vocab_df = spark.createDataFrame(
        list(enumerate(tokens)), "token_id long, token string"
    )
    vocabulary = Vocabulary.of(vocab_df, broadcast_limit)
    oov_token = "x" * 21
    posts_df = make_posts_df(
        spark,
        *[fetch("1", f"{oov_token} the rare")] * 2,
        fetch("2", f"rare 2 {oov_token} rare"),
        fetch(None, f"{oov_token} rare"),
        fetch("3", f"the {oov_token}"),
        fetch("3", f"{oov_token} {oov_token}", delay=2),
        fetch("4", "the " * 6, lang=None),
        fetch("5", "rare " * 5, lang="und"),
        fetch("6", oov_token, lang="fr"),
        fetch("7", oov_token, lang="de"),
        fetch("7", None, lang="de", delay=2),
        fetch("8", " " * 30, lang="de"),
    )
    assert collect_sorted_rows(sentiment.vocab_coverage(posts_df, vocabulary)) == [
        ("en", 4, 11, 6, 2, 6 / 11, 1),
        ("fr", 1, 1, 1, 1, 1.0, 1),
        ("und", 2, 11, 0, 0, 0.0, 0),
    ]
    assert (
        collect_sorted_rows(sentiment.vocab_coverage(posts_df.limit(0), vocabulary))
        == []
    )
