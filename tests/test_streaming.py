"""Tests for streaming restarts, replays and out-of-order data. All posts are synthetic."""

import dataclasses
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from postlytics.jobs import live
from postlytics.plans import streams_sql
from postlytics.session import session_settings
from postlytics.sources.tables import read_table
from postlytics.streaming.entities import EntityCounts, HashtagWindows
from postlytics.streaming.feeds import (
    BATCH_BYTES_SETTING,
    read_text_stream,
    read_parquet_stream,
)
from postlytics.streaming.labels import LabeledVersions
from tests.awkward_tables import LONG_TEXT, at, dump_line, fetch
from tests.fake_services import read_recorded_calls, recording_service
from tests.support import (
    assert_same_table,
    open_tables,
    collect_sorted_rows,
    write_lines,
)

MODEL_INPUTS = ["posts", "model_vocab", "model_weights"]
CALL_LOG_TABLES = ["label_requests", "label_replies"]


def crash_before_checkpoint_commit(table, *streams):
    """Fail the query after the first batch is written but before its checkpoint is committed."""

    class CrashingTable(type(table)):
        def commit(self, batch, version):
            super().commit(batch, version)
            raise ConnectionError("cluster lost")

    with pytest.raises(StreamingQueryException, match="cluster lost"):
        CrashingTable(table.spark, table.path).run(*streams)


def assert_table_matches(table, data_dir, sql):
    assert_same_table(
        table.read().toArrow(), open_tables(data_dir).sql(sql).to_arrow_table()
    )


def test_replayed_batch_is_not_double_counted(spark, tmp_path):
    input_dir = write_lines(
        tmp_path / "in" / "a.json", dump_line(hashtags=["A", "a"]), "{bad"
    )
    counts = EntityCounts(spark, f"{tmp_path}/out")
    crash_before_checkpoint_commit(counts, read_text_stream(spark, input_dir))
    write_lines(tmp_path / "in" / "b.json", dump_line(hashtags=["a"], urls=["a"]))
    counts.run(read_text_stream(spark, input_dir))
    assert collect_sorted_rows(counts.read()) == [("hashtag", "a", 3), ("url", "a", 1)]
    quarantined_df = counts.side_output("bad_lines").read()
    assert collect_sorted_rows(quarantined_df, "line", "reason") == [
        ("{bad", "invalid_json")
    ]


def test_entity_totals_ingest_each_file_once_regardless_of_modification_time(
    spark, tmp_path
):
    baseline_dir = write_lines(tmp_path / "counts" / "c.tsv", "A\t5", "a\t1", "oops")
    input_dir = write_lines(tmp_path / "in" / "new.json", dump_line(hashtags=["a"]))

    def run_job():
        return live.follow_entity_totals(
            spark, input_dir, f"{tmp_path}/out", baseline_dir
        )

    first_result = run_job()
    assert run_job().report == first_result.report
    write_lines(tmp_path / "in" / "old.json", dump_line(hashtags=["a", "b"]))
    os.utime(tmp_path / "in" / "old.json", (10**9, 10**9))
    assert collect_sorted_rows(run_job().rows) == [("a", 6, 2, 8), ("b", 0, 1, 1)]


def test_hourly_counts_handle_future_timestamps_and_recover_from_crash(spark, tmp_path):
    def make_post(id_str, event_minute, delay):
        return fetch(
            id_str, hashtags=["Tag"], urls=["u"], written=event_minute, delay=delay
        )

    batches = [
        [make_post("1", 0, 1), make_post("future", 9000, -8999)],
        [
            make_post("1", 0, 60),
            make_post("2", 59, 60),
            make_post("late", 58, 61),
            make_post("future", 9000, -8900),
        ],
        [make_post("2", 59, 60), make_post("3", 59.5, 60)],
        [make_post("4", 20000, 1)],
    ]
    (tmp_path / "in").mkdir()
    windows = HashtagWindows(spark, f"{tmp_path}/out")
    for batch_index, rows in enumerate(batches):
        pq.write_table(
            pa.Table.from_pylist(rows), tmp_path / "in" / f"{batch_index}.parquet"
        )
        stream = read_parquet_stream(spark, f"{tmp_path}/in")
        if batch_index == 1:
            crash_before_checkpoint_commit(windows, stream)
        windows.run(stream)
    hourly_counts = [
        (hour.timestamp(), n) for hour, _, n in collect_sorted_rows(windows.read())
    ]
    assert hourly_counts == [
        (at(start).timestamp(), n) for start, n in ((0, 3), (9000, 1), (19980, 1))
    ]
    assert collect_sorted_rows(windows.side_output("late").read(), "id_str") == [
        ("late",)
    ]


@pytest.mark.parametrize(
    ("job", "sources", "sql"),
    [
        (live.follow_hashtag_hours, ["posts"], streams_sql.STREAM_HASHTAG_WINDOWS),
        (live.follow_replies, CALL_LOG_TABLES, streams_sql.STREAM_MATCH_LABEL_REPLIES),
    ],
    ids=["hashtags", "replies"],
)
def test_out_of_order_single_file_batches_lose_no_rows(
    spark, tiny_dir, tmp_path, job, sources, sql
):
    for name in sources:
        read_table(spark, tiny_dir, name).repartition(4).write.parquet(
            f"{tmp_path}/{name}"
        )
    with session_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        result = job(
            spark, *(f"{tmp_path}/{name}" for name in sources), f"{tmp_path}/out"
        )
    assert result.report["table_version"] == 4
    assert_same_table(
        result.rows.toArrow(), open_tables(tiny_dir).sql(sql).to_arrow_table()
    )


def test_streaming_table_is_empty_until_first_file_arrives(spark, tmp_path):
    (tmp_path / "in").mkdir()
    before_df = live.follow_entity_counts(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    ).rows
    write_lines(tmp_path / "in" / "a.json", dump_line(hashtags=["a"]))
    after_df = live.follow_entity_counts(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    ).rows
    assert (before_df.count(), after_df.count(), before_df.dtypes) == (
        0,
        1,
        after_df.dtypes,
    )


def test_label_requests_are_deduplicated_by_text_version(spark, tmp_path):
    service = dataclasses.replace(recording_service(tmp_path / "calls"), batch_size=1)
    original = LONG_TEXT
    edited = f"{LONG_TEXT} good"
    failing = f"{LONG_TEXT} poison"
    batches = [[original, original.upper(), failing], [original, edited]]
    for batch_index, texts in enumerate(batches):
        lines = [dump_line("1", text) for text in texts]
        input_dir = write_lines(
            tmp_path / "in" / f"{batch_index}.json", *lines, dump_line(None)
        )
        result = live.follow_labels(spark, input_dir, f"{tmp_path}/out", service)
    assert collect_sorted_rows(result.rows) == [
        ("1", original, "Neutral"),
        ("1", edited, "Positive"),
    ]
    assert sorted(read_recorded_calls(tmp_path / "calls")) == [[original], [edited]]
    errors_df = (
        LabeledVersions(spark, f"{tmp_path}/out", service).side_output("errors").read()
    )
    assert collect_sorted_rows(errors_df) == [
        ("1", failing, "Error: Response Parsing Failed")
    ]


def test_saved_keys_pushes_down_id_range_filter_and_prunes_columns(
    spark, tmp_path, capsys
):
    labeled_table = LabeledVersions(
        spark, f"{tmp_path}/out", recording_service(tmp_path / "calls")
    )
    input_dir = write_lines(tmp_path / "in" / "a.json", *map(dump_line, "123"))
    labeled_table.run(read_text_stream(spark, input_dir))
    keys_df = labeled_table.saved_keys(spark.createDataFrame([("2",)], "id_str string"))
    keys_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(id_str,2)" in plan
    assert "cleaned_text" not in plan
    assert collect_sorted_rows(keys_df, "id_str") == [("2",)]
