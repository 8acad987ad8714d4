"""Tests for contiguous, size-balanced shards against a global running sum."""

import zlib
from collections import Counter, defaultdict

import pytest

from postlytics.llm import plans
from postlytics.llm.sharding import assign_shards, build_shard_manifest, write_shards
from postlytics.session import session_settings
from postlytics.sources import scratch
from tests.llm.corpus import documents, make_document_rows, prose, read_stored_texts


def assert_shards_match_running_sum(rows, n_shards):
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    ids = [(row.doc_id is not None, row.doc_id) for row in rows]
    assert ids == sorted(ids)
    total_size = sum(row.size for row in rows)
    offset = 0
    rows_per_shard = defaultdict(int)
    for row in rows:
        assert row.shard == (2 * offset + row.size) * n_shards // (2 * total_size)
        assert row.slot == rows_per_shard[row.shard]
        offset += row.size
        rows_per_shard[row.shard] += 1


def test_every_document_has_expected_size_checksum_and_shard(spark, data_dir):
    rows = plans.byte_balanced_shards(spark, data_dir).collect()
    assert Counter((*row[:4], row.grown_shard) for row in rows) == Counter(
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in read_stored_texts(data_dir)
    )
    assert_shards_match_running_sum(rows, plans.N_SHARDS)


@pytest.mark.parametrize("n_shards", [1, 3, 50])
def test_writes_complete_shards_across_range_partitions(spark, tmp_path, n_shards):
    rows = make_document_rows([prose(seed, seed % 40) for seed in range(300)])
    rows += [rows[100]] * 150
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sharded = assign_shards(documents(spark, rows, 5), n_shards)
        written = write_shards(sharded, f"{tmp_path}/out").collect()
    assert Counter(row[:5] for row in written) == Counter(rows)
    assert_shards_match_running_sum(written, n_shards)
    assert len(list((tmp_path / "out").glob("shard=*"))) == n_shards


def test_manifest_matches_shard_assignments_without_materializing_text(
    spark, tmp_path, monkeypatch
):
    rows = make_document_rows([prose(seed, 5000 + 100 * seed) for seed in range(40)])
    docs = documents(spark, rows)
    monkeypatch.setattr(
        scratch, "scratch_path", lambda _, purpose: f"{tmp_path}/{purpose}"
    )
    manifest = build_shard_manifest(docs, 7).drop("text_crc32")
    monkeypatch.undo()
    expected = assign_shards(docs, 7).select(manifest.columns)
    assert sorted(manifest.collect()) == sorted(expected.collect())
    stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert 0 < stored_bytes < sum(n_chars for *_, n_chars in rows) / 50
