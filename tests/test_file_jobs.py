"""Tests for the output files of the counting and store jobs. All dump lines are synthetic."""

import json
import os

import pytest

from postlytics import cli
from postlytics.errors import InputError
from postlytics.jobs import counting, store
from postlytics.plans import trends
from postlytics.session import session_settings
from tests.awkward_tables import dump_line
from tests.support import read_part_lines, collect_sorted_rows, write_lines


@pytest.fixture
def dump(tmp_path):
    return write_lines(
        tmp_path / "dump" / "posts.json",
        dump_line(
            "1", hashtags=["Spark", "SPARK"], urls=["https://x.example/AbC d"], rare=1
        ),
        dump_line("2", hashtags=["alone"]),
        '{"limit": {"track": 5}}',
        "{bad",
        "",
    )


def test_count_entities_writes_sorted_counts_and_reports(spark, dump, tmp_path):
    result = counting.count_entities(spark, dump, f"{tmp_path}/out")
    assert read_part_lines(tmp_path / "out") == [
        "alone\t1",
        "https://x.example/abc d\t1",
        "spark\t2",
    ]
    expected = {
        "lines_read": 5,
        "lines_skipped": 2,
        "entities_found": 4,
        "tokens_written": 3,
    }
    assert result.report == expected
    skipped = [
        json.loads(line) for line in read_part_lines(tmp_path / "out" / "_skipped")
    ]
    assert sorted(entry["line"] for entry in skipped) == ["", "{bad"]
    assert spark.read.text(f"{tmp_path}/out").count() == 3
    with pytest.raises(FileExistsError):
        counting.count_entities(spark, dump, f"{tmp_path}/out")


def test_count_entities_reports_zero_for_dump_without_entities(spark, tmp_path):
    dump_dir = write_lines(tmp_path / "dump" / "a.json", "{}", "oops")
    report = counting.count_entities(spark, dump_dir, f"{tmp_path}/out").report
    assert report == {
        "lines_read": 2,
        "lines_skipped": 1,
        "entities_found": 0,
        "tokens_written": 0,
    }


def test_count_words(spark, tmp_path):
    input_dir = write_lines(
        tmp_path / "in" / "a.txt", "hi, i am sam. i am from Lisbon."
    )
    counting.count_words(spark, input_dir, f"{tmp_path}/out")
    expected = ["Lisbon.\t1", "am\t2", "from\t1", "hi,\t1", "i\t2", "sam.\t1"]
    assert read_part_lines(tmp_path / "out") == expected


def test_entity_list_has_hashtag_and_url_sections(spark, dump, tmp_path):
    result = counting.list_entities(spark, dump, f"{tmp_path}/out")
    expected_lines = [
        "Hashtags:",
        "Spark",
        "SPARK",
        "",
        "URLs:",
        "https://x.example/AbC d",
    ]
    assert read_part_lines(tmp_path / "out" / "entity_list") == expected_lines
    expected_counts = ["SPARK\t1", "Spark\t1", "d\t1", "https://x.example/AbC\t1"]
    assert read_part_lines(tmp_path / "out" / "word_counts") == expected_counts
    assert result.report["dropped_columns"] == ["limit", "rare"]
    assert result.report["missing_pct"]["id_str"] == pytest.approx(100 / 3)


def test_merged_counts_are_sorted_descending(spark, tmp_path):
    write_lines(tmp_path / "in" / "one", "a\t1", "b\t5", "", "broken")
    input_dir = write_lines(tmp_path / "in" / "two", "a\t2", "c\t3")
    result = counting.merge_count_files(spark, input_dir, f"{tmp_path}/out")
    assert read_part_lines(tmp_path / "out") == ["b\t5", "a\t3", "c\t3"]
    assert result.report == {"lines_read": 6, "lines_skipped": 1, "tokens_written": 3}


def test_strict_merge_locates_malformed_line_across_input_splits(spark, tmp_path):
    write_lines(tmp_path / "in" / "good.tsv", "a\t1", "a\t2")
    input_dir = write_lines(
        tmp_path / "in" / "bad.tsv", *["b\t1"] * 700, "", *["b\t1"] * 300, "oops"
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        with pytest.raises(InputError, match="bad.tsv, line 701"):
            counting.merge_valid_count_files(
                spark, input_dir, f"{tmp_path}/out", fail_on_bad_line=True
            )
        validation_df = counting.merge_valid_count_files(
            spark, input_dir, f"{tmp_path}/out"
        ).rows
    assert collect_sorted_rows(validation_df) == [
        ("bad.tsv", 1002, 2, 701, False, None),
        ("good.tsv", 2, 0, None, True, 3),
    ]
    assert read_part_lines(tmp_path / "out") == ["a\t3"]


def test_ingest_accounts_for_every_line_and_is_idempotent(spark, dump, tmp_path):
    paths = f"{tmp_path}/posts", f"{tmp_path}/quarantine"
    first_run_rows = collect_sorted_rows(store.ingest_posts(spark, dump, *paths).rows)
    rerun_result = store.ingest_posts(spark, dump, *paths)
    assert collect_sorted_rows(rerun_result.rows) == first_run_rows
    assert rerun_result.report == {"posts_stored": 2, "lines_set_aside": 3}
    reasons = collect_sorted_rows(spark.read.parquet(paths[1]), "file_name", "reason")
    assert reasons == [
        ("posts.json", reason) for reason in ("blank", "invalid_json", "no_id")
    ]
    with pytest.raises(InputError, match="no posts"):
        store.ingest_posts(
            spark, write_lines(tmp_path / "none" / "a.json", "{}"), *paths
        )
    assert collect_sorted_rows(spark.read.parquet(paths[0])) == first_run_rows


def test_reports_use_post_version_from_newest_ingested_file(spark, tmp_path):
    repost = dump_line(
        "2", hashtags=["a"], reposted_status={"id_str": "1"}, user={"id": 7}
    )
    write_lines(tmp_path / "dump" / "a.json", dump_line("1", "edited"), repost)
    dump_dir = write_lines(tmp_path / "dump" / "b.json", dump_line("1", "first draft"))
    os.utime(tmp_path / "dump" / "b.json", (10**9, 10**9))
    store.ingest_posts(
        spark, dump_dir, f"{tmp_path}/posts.parquet", f"{tmp_path}/quarantine"
    )
    reposted_df = trends.most_reposted_posts(spark, str(tmp_path))
    assert collect_sorted_rows(reposted_df) == [(1, "1", 1, 1, 1, True, "edited")]


def test_triage_routes_each_line_to_one_output(spark, dump, tmp_path):
    assert store.triage_dump(spark, dump, f"{tmp_path}/o").report == {
        "blank": 1,
        "invalid_json": 1,
    }
    assert spark.read.parquet(f"{tmp_path}/o/verdict=good").count() == 3


def test_cli_runs_job_and_reports_errors(spark, dump, tmp_path, capsys):
    argv = ["count-entities", dump, f"{tmp_path}/out", "--no-lowercase"]
    assert cli.main(argv) == 0
    assert json.loads(capsys.readouterr().out)["tokens_written"] == 4
    assert cli.main(argv) == 1
    assert "already exists" in capsys.readouterr().err


def test_cli_runs_plan(spark, tiny_dir, tmp_path, capsys):
    assert (
        cli.main(["run-plan", "entities.top_entities", tiny_dir, f"{tmp_path}/top"])
        == 0
    )
    assert json.loads(capsys.readouterr().out) == {"rows_written": 20}
    assert cli.main(["run-plan", "entities.nothing", tiny_dir, f"{tmp_path}/none"]) == 1
