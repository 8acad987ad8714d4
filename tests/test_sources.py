"""Tests for readers, writers and MergeTable."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from postlytics.errors import InputError
from postlytics.operators.counting import merge_counts
from postlytics.operators.profiling import missing_percentages
from postlytics.sources import (
    counts,
    dumps,
    lines,
    merge_table,
    scratch,
    storage,
    tables,
    weights,
)
from postlytics.sources.merge_table import MergeTable
from tests.support import read_part_lines, collect_sorted_rows, write_lines


def make_counts_df(spark, *pairs):
    return spark.createDataFrame(pairs, "token string, n bigint")


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING, None)
    first_path = scratch.scratch_path(spark, "x")
    second_path = scratch.scratch_path(spark, "x")
    assert first_path != second_path
    assert checkpoint_dir is None or first_path.startswith(checkpoint_dir)


def test_temporary_scratch_deletes_only_files_created_in_its_scope(spark):
    existing_df = scratch.materialize(spark.range(3), "before")
    with scratch.temporary_scratch(spark):
        temp_files = scratch.materialize(existing_df, "inside").inputFiles()
    assert not any(storage.exists(spark, path) for path in temp_files)
    assert existing_df.count() == 3


def test_save_table_overwrites_only_its_own_output(spark, tmp_path):
    for n_rows in (3, 2):
        saved_df = tables.save_table(
            spark.range(n_rows), f"{tmp_path}/ours", replace=True
        )
        assert saved_df.count() == n_rows
    spark.range(5).write.parquet(f"{tmp_path}/theirs")
    with pytest.raises(FileExistsError):
        tables.save_table(spark.range(1), f"{tmp_path}/theirs", replace=True)
    assert spark.read.parquet(f"{tmp_path}/theirs").count() == 5


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    storage.write_bytes_atomically(spark, f"{tmp_path}/a/file", b"\x00first")
    with pytest.raises(FileExistsError):
        storage.write_bytes_atomically(spark, f"{tmp_path}/a/file", b"second")
    assert storage.read_bytes(spark, f"{tmp_path}/a/file") == b"\x00first"
    assert storage.list_names(spark, f"{tmp_path}/a") == ["file"]


def test_scan_text_supports_globs_and_returns_decoded_file_names(spark, tmp_path):
    write_lines(tmp_path / "a b+c%.txt", "one", "")
    write_lines(tmp_path / "other.log", "two")
    assert collect_sorted_rows(lines.scan_text(spark, f"{tmp_path}/*.txt")) == [
        ("a b+c%.txt", ""),
        ("a b+c%.txt", "one"),
    ]
    with pytest.raises(InputError, match="does not exist"):
        lines.scan_text(spark, f"{tmp_path}/*.json")


def test_restore_files_preserves_line_order(spark, tmp_path):
    archive_df = spark.range(3000).select(
        F.col("id").alias("line_id"),
        F.when(F.col("id") % 10 == 0, "small").otherwise("huge").alias("file_name"),
        F.col("id").cast("string").alias("line"),
    )
    lines.restore_files(archive_df.repartition(5), f"{tmp_path}/out")
    assert read_part_lines(tmp_path / "out" / "file_name=huge") == [
        str(n) for n in range(3000) if n % 10
    ]


@pytest.mark.parametrize("write", [lines.export_lines, lines.restore_files])
def test_line_writers_preserve_leading_byte_order_mark(spark, tmp_path, write):
    rows = [(line_id, "a.txt", f"\ufeff{line_id}") for line_id in range(30)]
    archive_df = spark.createDataFrame(
        rows, "line_id long, file_name string, line string"
    )
    written_df = lines.scan_text(spark, write(archive_df, f"{tmp_path}/out"))
    assert collect_sorted_rows(written_df, "line") == collect_sorted_rows(
        archive_df, "line"
    )


def test_schema_inference_skips_bad_lines_and_reads_ambiguous_fields_as_strings(
    spark, tmp_path
):
    valid_lines = [
        '{"VOID": null, "OBJECT<`": 1, "e": {}}',
        '{"OBJECT<`": {"x": 2}, "e": null}',
    ]
    input_dir = write_lines(
        tmp_path / "dump", *valid_lines, '{"glued": 1}{}', '[{"listed": 1}]'
    )
    missing_pct = missing_percentages(dumps.scan_json_inferred(spark, input_dir))
    assert missing_pct == {"VOID": 100, "OBJECT<`": 0, "e": 50}


def test_schema_inference_handles_irregular_keys_and_empty_entity_arrays(
    spark, tmp_path
):
    line = '{"lang": "en", "Lang": "fr", "a.b c": {"x": 1, "X": 2}, "entities": {"urls": []}}'
    records = dumps.scan_json_inferred(
        spark, write_lines(tmp_path / "dump", line, "{bad")
    )
    assert records.columns == ["Lang", "a.b c", "entities", "lang#2"]
    assert collect_sorted_rows(records, "entities.urls", "Lang", "lang#2") == [
        ([], "fr", "en")
    ]


def test_schema_inference_preserves_nested_entity_fields(spark, tmp_path):
    line = '{"entities": {"user_mentions": [{"screen_name": "a"}], "urls": [{"url": "u"}]}}'
    records = dumps.scan_json_inferred(spark, write_lines(tmp_path / "dump", line))
    leaf_fields = "entities.user_mentions.screen_name", "entities.urls.url"
    assert collect_sorted_rows(records, *leaf_fields) == [(["a"], ["u"])]


def test_rejects_dump_without_json_records(spark, tmp_path):
    with pytest.raises(InputError, match="no JSON records"):
        dumps.scan_json_projected(
            spark, write_lines(tmp_path / "dump", "5"), dumps.POST_SCHEMA
        )


def test_counts_tsv_is_sorted_bytewise_and_round_trips(spark, tmp_path):
    pairs = [("😀", 1), ("～", 2), ("b", -3), ("B", 2**40), ('"q", x', 0)]
    counts.write_counts_tsv(make_counts_df(spark, *pairs), f"{tmp_path}/out")
    byte_sorted_pairs = sorted(pairs, key=lambda pair: pair[0].encode())
    assert read_part_lines(tmp_path / "out") == [
        f"{token}\t{n}" for token, n in byte_sorted_pairs
    ]
    assert collect_sorted_rows(
        counts.scan_counts_tsv(spark, f"{tmp_path}/out")
    ) == sorted(pairs)


def test_counts_tsv_escapes_tabs_and_newlines_in_tokens(spark, tmp_path):
    counts.write_counts_tsv(make_counts_df(spark, ("a\tb\r\nc", 1)), f"{tmp_path}/out")
    assert read_part_lines(tmp_path / "out") == ["a\\tb\\r\\nc\t1"]


def test_strict_tsv_scan_rejects_malformed_lines_even_when_only_counting_rows(
    spark, tmp_path
):
    input_dir = write_lines(tmp_path / "counts.tsv", "a\t1", "oops")
    assert counts.scan_counts_tsv(spark, input_dir, strict=False).count() == 1
    with pytest.raises(PySparkException, match="counts.tsv: 'oops'"):
        counts.scan_counts_tsv(spark, input_dir).count()


def test_schema_error_lists_all_missing_columns(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/t")
    with pytest.raises(InputError, match="cleaned_text, sentiment_label"):
        tables.scan_labeled_parquet(spark, f"{tmp_path}/t")


def test_tensors_round_trip(spark, tmp_path):
    tensors = {"a": np.arange(6.0).reshape(2, 3).T / 7, "b": np.array([-1.0])}
    weights.write_tensors(spark, tensors, f"{tmp_path}/w.parquet")
    np.testing.assert_equal(
        weights.read_tensors(spark, f"{tmp_path}/w.parquet"), tensors
    )


def test_merge_table_upserts_idempotently_and_compacts_old_versions(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), merge_counts, fan_in=2)
    updates_df = make_counts_df(spark, ("a", 1))
    with pytest.raises(InputError):
        table.read()
    applied = [
        table.upsert(updates_df, version) for version in (0, 0, 1, 9, 1, 10, None)
    ]
    assert applied == [True, False, True, True, False, True, True]
    assert (table.version, collect_sorted_rows(table.read())) == (11, [("a", 5)])
    assert collect_sorted_rows(table.read_unmerged()) == [("a", 1), ("a", 4)]
    assert len(table.superseded_paths()) == 6
    table.compact()
    assert collect_sorted_rows(table.read_unmerged()) == [("a", 5)]


def test_merge_table_finds_latest_manifest_without_listing_directory(
    spark, tmp_path, monkeypatch
):
    table = MergeTable(spark, str(tmp_path), merge_counts)
    table.upsert(make_counts_df(spark, ("a", 1)))
    manifest = (tmp_path / "manifests" / "0.json").read_text()
    for manifest_id in range(1, 5000):
        (tmp_path / "manifests" / f"{manifest_id}.json").write_text(manifest)
    table.upsert(make_counts_df(spark, ("a", 2)))
    exists_spy = Mock(wraps=merge_table.exists)
    monkeypatch.setattr(merge_table, "exists", exists_spy)
    monkeypatch.delattr(merge_table, "list_names")
    assert collect_sorted_rows(table.read()) == [("a", 3)]
    assert exists_spy.call_count < 30


def test_failed_upsert_leaves_table_readable(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), merge_counts)
    updates_df = make_counts_df(spark, ("a", 1), ("b", 2))
    table.upsert(updates_df)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            updates_df.filter(F.assert_true(F.col("n") == 1, "stopped").isNull())
        )
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]
    table.upsert(updates_df)
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 4)]
