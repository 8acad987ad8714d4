"""Tests for jobs that depend on line order or must preserve all fields. All posts are synthetic."""

import json
from collections import Counter
from decimal import Decimal
from unittest.mock import Mock

from postlytics.jobs import counting, store
from postlytics.operators.posts import latest_versions
from postlytics.plans import store as plans
from postlytics.sources.dumps import project_post_schema
from tests.awkward_tables import dump_line
from tests.support import (
    read_part_lines,
    collect_sorted_rows,
    read_stored_rows,
    write_lines,
)


def count_values(value) -> int:
    if isinstance(value, dict | list):
        return sum(
            map(count_values, value.values() if isinstance(value, dict) else value)
        )
    return int(value is not None)


def test_part_files_are_ordered_numerically(spark, tmp_path):
    write_lines(tmp_path / "dump" / "part-99999-a.txt", dump_line("1", "older"))
    dump_dir = write_lines(
        tmp_path / "dump" / "part-100000-a.txt", dump_line("1", "newer")
    )
    posts_df = store.upsert_posts(spark, dump_dir, f"{tmp_path}/store").rows
    assert collect_sorted_rows(posts_df, "full_text") == [("newer",)]

    write_lines(
        tmp_path / "counts" / "file_name=c" / "part-99999-a.txt", "a\t1", "b\t1"
    )
    write_lines(tmp_path / "counts" / "file_name=c" / "part-100000-a.txt", "oops")
    validation_df = counting.merge_valid_count_files(
        spark, f"{tmp_path}/counts", f"{tmp_path}/out"
    ).rows
    assert collect_sorted_rows(validation_df, "first_bad_line") == [(3,)]


def test_deduplication_keeps_last_version_within_a_file(spark, tmp_path):
    lines = [
        dump_line(str(n % 20), f"version {n // 20}", lang=str(n // 20))
        for n in range(100)
    ]
    dump_dir = write_lines(tmp_path / "dump" / "a.json", *lines)
    posts_df = store.ingest_posts(
        spark, dump_dir, f"{tmp_path}/posts", f"{tmp_path}/rest"
    ).rows
    for shuffled_df in (
        posts_df.repartition(7),
        posts_df.orderBy(posts_df.full_text.desc()).limit(100),
    ):
        latest_df = latest_versions(shuffled_df, "full_text", "lang")
        assert (
            collect_sorted_rows(latest_df, "full_text", "lang")
            == [("version 4", "4")] * 20
        )


def test_schema_inference_preserves_all_fields_and_types(spark, tmp_path):
    lines = [
        '{"n": 1, "mixed": 1, "deep": [{"x": [true], "X": 0.5}], "none": {}}',
        '{"mixed": {"a":1}, "rare": ""}',
        "{}",
        "[1]",
    ]
    result = store.dump_to_table(
        spark, write_lines(tmp_path / "in" / "a", *lines), f"{tmp_path}/t"
    )
    assert result.report == {"rows_stored": 3, "lines_skipped": 1}
    output_df = spark.read.parquet(f"{tmp_path}/t")
    assert output_df.columns == ["deep", "mixed", "n", "none", "rare"]
    assert list(map(tuple, output_df.orderBy("mixed").collect())) == [
        (None, None, None, None, None),
        ([(Decimal("0.5"), [True])], "1", 1, {}, None),
        (None, '{"a":1}', None, None, ""),
    ]


def test_dump_to_table_matches_source_records(spark, small_dir):
    expected = Counter()
    for row in read_stored_rows(small_dir, "post_lines"):
        try:
            record = json.loads(row["line"].strip())
        except ValueError:
            continue
        if isinstance(record, dict):
            user, original, entities = (
                record.get(name) or {}
                for name in ("user", "reposted_status", "entities")
            )
            entity_values = (
                tuple(
                    item[key]
                    for item in entities.get(name) or ()
                    if item and item.get(key)
                )
                for name, key in (("user_mentions", "screen_name"), ("urls", "url"))
            )
            ids = record.get("id_str"), user.get("id"), original.get("id_str")
            expected[
                *ids, original.get("full_text"), *entity_values, count_values(record)
            ] += 1
    rows = plans.dump_to_table_job(spark, small_dir).collect()
    assert (
        Counter((*row[:4], *map(tuple, row[4:6]), row[6]) for row in rows) == expected
    )


def test_entity_files_escape_tabs_and_backslashes_unambiguously(spark, tmp_path):
    hashtags = [("a\tb",), ("a\\tb",)]
    schema = project_post_schema("entities")
    spark.createDataFrame([((hashtags, []),)], schema).write.parquet(
        f"{tmp_path}/posts"
    )
    counting.split_entities_by_kind(spark, f"{tmp_path}/posts", f"{tmp_path}/out")
    assert read_part_lines(tmp_path / "out" / "entities" / "kind=hashtag") == [
        r"a\tb",
        r"a\\tb",
    ]
    assert read_part_lines(tmp_path / "out" / "counts" / "kind=hashtag") == [
        "a\\tb\t1",
        "a\\\\tb\t1",
    ]


def test_entity_list_extraction_parses_only_entity_fields(spark, tmp_path, monkeypatch):
    materialize_spy = Mock(wraps=counting.materialize)
    monkeypatch.setattr(counting, "materialize", materialize_spy)
    dump_dir = write_lines(
        tmp_path / "dump" / "a.json", dump_line(hashtags=["a"], urls=["u"])
    )
    counting.list_entities(spark, dump_dir, f"{tmp_path}/out")
    plan = (
        materialize_spy.call_args.args[0]
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert "expanded_url" in plan
    assert "full_text" not in plan
