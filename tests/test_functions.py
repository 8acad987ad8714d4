"""Tests for column expressions against hand-computed cases and pure Python equivalents."""

import json
import math
import sys
from datetime import UTC, date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from postlytics.functions import entities, labels, scores, text, times
from postlytics.functions.strict_json import json_object, json_value
from postlytics.sources.dumps import project_post_schema
from tests.awkward_tables import dump_line
from tests.support import evaluate

# The posts and malformed records in this module are synthetic test data.
CLEANING_CASES = {
    "RT @bob: Hello #World! https://t.example/x": "hello world!",
    "Fish &amp; chips": "fish amp chips",
    "24/7 B-52": "247 b52",
    "l’été n'est pas fini": "lété n'est pas fini",
    "awww so cute": "awww so cute",
    "awwww so cute": "a so cute",
    "see http now": "see http now",
    "mail a@b.example now": "mail a.example now",
    "@#name stays": "name stays",
    "rt rt again": "rt again",
    "RT": "rt",
    "नमस्ते": "नमसत",
    "ΟΔΟΣ İz": "οδος iz",
    "a b\nc\x1cd": "a b c d",
    "😀 !!!": "!!!",
    "😀": None,
    None: None,
    "x" * 999 + " yz": "x" * 999 + " ",
    "@x " * 3000 + "the end": "the end",
}


def assert_cases(spark, function, cases: dict, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, function, list(cases), data_type), strict=True))
        == cases
    )


def test_clean_text(spark):
    assert_cases(spark, text.clean_text, CLEANING_CASES)


def test_length_filter_counts_code_points(spark):
    assert_cases(
        spark, text.is_long_enough, {"𝐚" * 20: False, "a" * 21: True, None: False}
    )


def test_whitespace_definition_matches_python(spark):
    all_chars = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    assert "".join(filter(str.isspace, all_chars)) == text.WHITE_SPACE_CHARACTERS
    assert evaluate(spark, text.tokenize, ["x".join(all_chars), None]) == [
        "x".join(all_chars).split(),
        [],
    ]


def test_ascii_tokenization_splits_on_five_characters_only(spark):
    def tokenize_ascii(line):
        return text.tokenize(line, separators=text.ASCII_WHITE_SPACE)

    assert_cases(
        spark, tokenize_ascii, {" a\tb\fc\r\nd\ve\xa0f ": ["a", "b", "c", "d\ve\xa0f"]}
    )


def test_entities_in_text(spark):
    post = "a#b ##c #1 # #e\u0301x xhttps://h.example/#frag, HTTP://no http:// #Last"
    assert_cases(
        spark, entities.hashtags_in_text, {post: ["b", "c", "1", "e", "Last"], None: []}
    )
    assert_cases(
        spark, entities.urls_in_text, {post: ["https://h.example/#frag,"], None: []}
    )


def test_link_host(spark):
    cases = {
        "HTTPS://a@b@WWW.www.Site.example:8080?x=/": "www.site.example",
        "http://site.example:port#x": "site.example:port",
        "http://www.:80/": None,
        "site.example/http://x": None,
        None: None,
    }
    assert_cases(spark, entities.link_host, cases)


def test_label_encoding_decoding_and_normalization(spark):
    assert_cases(
        spark,
        labels.encode_labels,
        {"Negative": 0, "Positive": 2, "positive": -1, None: -1},
    )
    assert_cases(
        spark,
        labels.decode_labels,
        {0: "Negative", -1: None, 3: None, None: None},
        "int",
    )
    normalization_cases = {
        " pOSITIVE ": "Positive",
        "mixed": "Neutral",
        None: "Neutral",
    }
    assert_cases(spark, labels.normalize_labels, normalization_cases)


def test_scores_are_numerically_stable_for_large_logits(spark):
    logits = [[900.0, 0.0, -900.0], [1e30, 1e30, 1e30], [0.0, 2.0, 2.0]]
    losses = evaluate(
        spark, lambda z: scores.log_loss(z, F.lit(2)), logits, "array<float>"
    )
    assert losses == pytest.approx([1800, math.log(3), math.log(2 + math.exp(-2))])
    assert evaluate(spark, scores.argmax, logits, "array<float>") == [0, 0, 1]
    assert evaluate(spark, scores.confidence, logits[:2], "array<float>") == [
        1.0,
        1 / 3,
    ]


def test_days_and_hours_are_utc_even_before_1970(spark):
    timestamps = [
        datetime(2024, 3, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 1, tzinfo=UTC),
    ]
    hours = [timestamp.replace(minute=0) for timestamp in timestamps]
    assert evaluate(spark, times.utc_hour, timestamps, "timestamp") == hours
    days = evaluate(spark, times.utc_day, timestamps, "timestamp")
    assert days == [date(2024, 3, 1), date(1969, 12, 31)]


def test_parse_post_time(spark):
    cases = {"Wed Mar 06 12:00:00 -0130 2024": datetime(2024, 3, 6, 13, 30, tzinfo=UTC)}
    invalid_inputs = [
        "Wed Mar 06 12:00",
        "Fri Feb 30 12:00:00 +0000 2024",
        "yesterday",
        "",
        None,
    ]
    assert_cases(spark, times.parse_post_time, cases | dict.fromkeys(invalid_inputs))


def test_json_object_tolerates_type_mismatches_and_duplicate_keys(spark):
    cases = {
        '{"id_str": "1", "entities": [5]}': {"id_str": "1", "entities": None},
        '{"id_str": "1", "id_str": "2"}': {"id_str": "2", "entities": None},
        '{"ID_STR": "1"}': {"id_str": None, "entities": None},
    }
    assert_cases(
        spark,
        lambda line: json_object(line, project_post_schema("id_str", "entities")),
        cases,
    )


def test_json_parser_rejects_envelope_injection(spark):
    payloads = [
        '{}],"items":[{}',
        '{}],"other":[{}',
        "{},{}]}",
        '{},{"__seal":0}]} x',
        "{},0] x",
    ]
    assert_cases(
        spark,
        lambda line: json_object(line, project_post_schema("id_str")),
        dict.fromkeys(payloads),
    )
    assert_cases(
        spark, lambda line: json_value(line).isNull(), dict.fromkeys(payloads, True)
    )


def test_json_validation_matches_python_on_single_character_edits(spark):
    def is_json_object(line: str) -> bool:
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    valid_line = dump_line("1", "a\\é", ["x"], ["y"], extra=[1.5, {"k": None}, True])
    edits = product(range(len(valid_line) + 1), ["", *"{}[]\",:\\' 0e-\t"], (0, 1))
    lines = {
        valid_line[:start] + inserted + valid_line[start + n_deleted :]
        for start, inserted, n_deleted in edits
    }
    schema = project_post_schema("id_str", "full_text", "entities")
    expected = {line: is_json_object(line) for line in lines}
    assert_cases(spark, lambda line: json_object(line, schema).isNotNull(), expected)
