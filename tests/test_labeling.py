"""Tests for labeling service calls: responses, retries, rate limiting and the labeling jobs.

All responses, API keys and endpoints are fake, and no network requests are made.
"""

import dataclasses
import io
import json
import urllib.error
from collections import Counter

import pytest

from postlytics.errors import InputError
from postlytics.jobs import labeling as jobs
from postlytics.labeling import protocol, services
from postlytics.labeling.call_log import parse_label_responses
from postlytics.labeling.calls import call_with_retries, label_texts
from postlytics.labeling.prompts import render_request_prompts
from postlytics.labeling.protocol import MissingKeyError, ServiceError
from postlytics.labeling.services import LabelService, keyword_service
from postlytics.operators.vocabulary import Vocabulary
from postlytics.plans import labeling_sql
from postlytics.plans import labeling as plans
from tests.awkward_tables import GOOD_REPLY, LONG_TEXT, dump_line
from tests.fake_services import read_recorded_calls, failing_service, recording_service
from tests.support import open_tables, collect_sorted_rows, write_lines

RATE_LIMIT_ERROR = ServiceError("ResourceExhausted")


def test_column_based_prompts_match_python_rendering(spark, tiny_dir):
    for row in (
        plans.build_label_prompts(spark, tiny_dir).filter("n_items > 0").collect()
    ):
        assert row.prompt == protocol.render_prompt(json.loads(row.texts_json))
        assert all(
            word in row.prompt
            for word in ("Negative", "Neutral", "Positive", "sentiments")
        )


def test_prompts_preserve_order_and_duplicates_and_skip_missing_texts(spark):
    texts = [("a", "one"), ("b", "two"), ("c", None), (None, "lost")]
    batches = [
        (1, ["b", None, "a", "x", "b", "c"]),
        (2, []),
        (3, None),
        (4, [None, None]),
    ]
    batches += [(5, ["b"]), (5, ["a"]), (None, ["a"])]
    prompts_df = render_request_prompts(
        spark.createDataFrame(batches, "batch_id long, ids array<string>"),
        spark.createDataFrame(texts, "id_str string, cleaned_text string"),
    )
    assert collect_sorted_rows(
        prompts_df, "batch_id", "ids", "n_items", "n_skipped", "texts_json"
    ) == [
        (None, ["a"], 1, 0, '["one"]'),
        (1, ["b", "a", "b"], 3, 3, '["two", "one", "two"]'),
        (2, [], 0, 0, "[]"),
        (3, [], 0, 0, "[]"),
        (4, [], 0, 2, "[]"),
        (5, ["a", "b"], 2, 0, '["one", "two"]'),
    ]


@pytest.mark.parametrize(
    ("script", "labels", "pauses"),
    [
        ([GOOD_REPLY], ["Positive", "Negative"], [0.1]),
        (["{", RATE_LIMIT_ERROR, GOOD_REPLY], ["Positive", "Negative"], [4, 0.1]),
        (
            [RATE_LIMIT_ERROR, RATE_LIMIT_ERROR, RATE_LIMIT_ERROR],
            ["Error: ResourceExhausted"] * 2,
            [2, 4, 6, 0.1],
        ),
        (
            [None, "{}", '{"sentiments": []}'],
            ["Error: Response Length Mismatch"] * 2,
            [0.1],
        ),
        (["{", "{", "[]"], ["Error: Response Format Invalid"] * 2, [0.1]),
        ([ServiceError("Blocked")], ["Neutral"] * 2, [0.1]),
        ([ServiceError("PermissionDenied")], ["Error: PermissionDenied"] * 2, [0.1]),
        ([KeyError("choices")], ["Error: KeyError"] * 2, [0.1]),
    ],
)
def test_retry_policy(script, labels, pauses):
    remaining_outcomes, sleep_calls = list(script), []

    def fake_client(prompt):
        outcome = remaining_outcomes.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    service = LabelService(lambda: fake_client, sleep=sleep_calls.append)
    assert call_with_retries(fake_client, service, ["a", "b"]) == labels
    assert (remaining_outcomes, sleep_calls) == ([], pauses)


def test_label_texts_returns_each_row_once_and_does_not_send_empty_texts(
    spark, tmp_path
):
    sample_texts = ["bad", "good", "good bad", "bad,", "", None]
    rows = [(n, sample_texts[n % 6]) for n in range(300)]
    service = dataclasses.replace(
        recording_service(tmp_path, flaky=True), concurrency=2
    )
    labeled_df = label_texts(
        spark.createDataFrame(rows, "id int, cleaned_text string"), service
    )
    expected_labels = [
        "Negative",
        "Positive",
        "Negative",
        "Neutral",
        "Neutral",
        "Neutral",
    ]
    assert collect_sorted_rows(labeled_df) == [
        (n, text, expected_labels[n % 6]) for n, text in rows
    ]
    batch_sizes = [len(texts) for texts in read_recorded_calls(tmp_path)]
    assert (sum(batch_sizes), max(batch_sizes)) == (200, 20)
    assert len(batch_sizes) <= 11


@pytest.mark.parametrize(
    ("error", "label"),
    [
        (MissingKeyError, "Error: API Key Missing"),
        (ValueError, "Error: Client Setup Failed"),
    ],
)
def test_client_setup_failure_yields_error_labels_without_failing_job(
    spark, error, label
):
    texts_df = spark.createDataFrame([("a",), ("b",)], "cleaned_text string")
    assert collect_sorted_rows(label_texts(texts_df, failing_service(error))) == [
        ("a", label),
        ("b", label),
    ]


def hosted_client(monkeypatch, urlopen):
    monkeypatch.setenv(services.API_KEY_ENV_VAR, "made-up-key")
    return services.hosted_service(
        "https://model.example/chat", "m", urlopen=urlopen
    ).connect()


def test_hosted_client_sends_prompt_and_returns_response(monkeypatch):
    def fake_urlopen(request, timeout):
        body = json.loads(request.data)
        assert request.get_header("Authorization") == "Bearer made-up-key"
        assert (body["model"], body["temperature"]) == ("m", 0.2)
        message = {"content": services.keyword_client(body["messages"][0]["content"])}
        return io.StringIO(json.dumps({"choices": [{"message": message}]}))

    response = hosted_client(monkeypatch, fake_urlopen)(
        protocol.render_prompt(["so good", "été"])
    )
    assert protocol.parse_reply(response, 2) == ["Positive", "Neutral"]


@pytest.mark.parametrize(
    ("outcome", "failure"),
    [
        (429, "ResourceExhausted"),
        (503, "InternalServerError"),
        (403, "PermissionDenied"),
        (urllib.error.URLError(TimeoutError()), "DeadlineExceeded"),
        (ConnectionResetError(), "InternalServerError"),
        ('{"choices": [{"finish_reason": "content_filter"}]}', "Blocked"),
    ],
)
def test_hosted_client_maps_failures_to_service_errors(monkeypatch, outcome, failure):
    def fake_urlopen(request, timeout):
        if isinstance(outcome, int):
            raise urllib.error.HTTPError(request.full_url, outcome, "", {}, None)
        if isinstance(outcome, Exception):
            raise outcome
        return io.StringIO(outcome)

    with pytest.raises(ServiceError, match=failure):
        hosted_client(monkeypatch, fake_urlopen)("prompt")


def test_api_key_is_never_sent_without_tls(monkeypatch):
    monkeypatch.setenv(services.API_KEY_ENV_VAR, "made-up-key")
    with pytest.raises(ValueError, match="https"):
        services.hosted_service("http://model.example/chat", "m").connect()


def test_clean_and_label_deduplicates_requests_and_excludes_errors(spark, tmp_path):
    texts = [f"{LONG_TEXT} bad", f"{LONG_TEXT} bad", f"{LONG_TEXT} poison", "too short"]
    dump_dir = write_lines(
        tmp_path / "dump" / "a.json", *(dump_line(text=t) for t in texts), "{bad"
    )
    paths = f"{tmp_path}/labeled", f"{tmp_path}/vocabulary"
    service = dataclasses.replace(recording_service(tmp_path / "calls"), batch_size=1)
    result = jobs.clean_and_label(spark, dump_dir, *paths, service)
    assert collect_sorted_rows(result.rows) == [("1", texts[0], "Negative")] * 2
    assert result.report["classes"] == {"Negative": 2}
    assert result.report["errors"] == {"Error: Response Parsing Failed": 1}
    assert len(read_recorded_calls(tmp_path / "calls")) == 2
    assert Vocabulary.load(spark, paths[1]).size == 2 + len(texts[0].split())

    jobs.clean_and_label(spark, dump_dir, *paths, failing_service(MissingKeyError))
    assert spark.read.parquet(paths[0]).count() == 2


def test_clean_and_label_rejects_dump_without_usable_text(spark, tmp_path):
    dump_dir = write_lines(tmp_path / "dump" / "a.json", dump_line(text="too short"))
    with pytest.raises(InputError, match="long enough"):
        jobs.clean_and_label(
            spark, dump_dir, f"{tmp_path}/labeled", None, keyword_service()
        )


def test_resumed_job_sends_only_posts_without_saved_labels(spark, tiny_dir, tmp_path):
    def run_job(service, **limits):
        posts_path = f"{tiny_dir}/posts.parquet"
        existing_labels_path = f"{tiny_dir}/post_labels.parquet"
        return jobs.label_stored_posts(
            spark,
            posts_path,
            f"{tmp_path}/store",
            service,
            existing_labels_path,
            **limits,
        )

    def count_sent_texts() -> Counter:
        return Counter(
            text for texts in read_recorded_calls(tmp_path / "calls") for text in texts
        )

    service = recording_service(tmp_path / "calls")
    run_job(failing_service(MissingKeyError))
    run_job(service, min_waves=3, max_waves=1)
    sent_before_restart = count_sent_texts()
    rows = run_job(service).rows.collect()
    assert 0 < sent_before_restart.total() < count_sent_texts().total()
    assert run_job(service).report == {"waves_saved": 0}
    assert count_sent_texts() == Counter(
        row.cleaned_text for row in rows if row.label_source == "new"
    )
    expected = open_tables(tiny_dir).sql(labeling_sql.LABEL_JOB_RESUME).fetchall()
    assert sorted(
        (r.id_str, r.sentiment_label, r.label_source) for r in rows
    ) == sorted(expected)


def test_response_parsing_handles_duplicate_json_keys(spark):
    dup_key_json = '{"a":1,"a":2}'
    cases = {
        f'{{"sentiments":[{dup_key_json},"Positive"]}}': ["Neutral", "Positive"],
        f'{{"sentiments":[{dup_key_json}]}}': [protocol.LENGTH_MISMATCH] * 2,
        f'{{"sentiments":{dup_key_json}}}': [protocol.LENGTH_MISMATCH] * 2,
        '{"sentiments":1,"sentiments":["Negative","Positive"]}': [
            "Negative",
            "Positive",
        ],
        f"[{dup_key_json}]": [protocol.FORMAT_INVALID] * 2,
        dup_key_json: [protocol.FORMAT_INVALID] * 2,
        dup_key_json * 2: [protocol.PARSING_FAILED] * 2,
    }
    requests_df = spark.createDataFrame(
        [(1, ["x", "y"])], "batch_id long, ids array<string>"
    )
    responses_df = spark.createDataFrame(
        [(1, attempt, None, response) for attempt, response in enumerate(cases)],
        "batch_id long, attempt int, failure string, response string",
    )
    parsed = collect_sorted_rows(
        parse_label_responses(requests_df, responses_df),
        "attempt",
        "pos",
        "sentiment_label",
    )
    assert [label for *_, label in parsed] == sum(cases.values(), [])
