"""Integration tests for the five pipeline stages on handcrafted cases. All PII is synthetic."""

import json

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from postlytics.errors import InputError
from postlytics.llm import plans
from postlytics.llm.tokenizer_files import tokenizer_path
from postlytics.sources.scratch import materialize
from postlytics.sources.storage import exists
from postlytics.sources.tables import read_table, save_table
from tests.llm.corpus import documents, edited, make_document_rows, prose


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = [prose(seed, 200) for seed in range(60)]
    pii_text = f"{prose(60)} mail jo@mail.example.com now"
    low_quality_texts = ["too short", prose(61).upper(), prose(62).replace(" ", "$$$ ")]
    duplicates = [clean_texts[0].replace(" ", "\t"), edited(clean_texts[1], 0, 2)]
    rows = make_document_rows([*clean_texts, pii_text, *low_quality_texts, *duplicates])
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(tokenizer_path(plans.BYTE_VOCABULARY))
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/out"])
    pieces = spark.read.parquet(f"{tmp_path}/out").orderBy("doc_id").collect()
    texts = [
        tokenizer.decode(np.frombuffer(piece.tokens, "<u4")[:-1]) for piece in pieces
    ]
    assert texts == [*clean_texts, pii_text.replace("jo@mail.example.com", "[EMAIL]")]


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(
    spark, odd_dir, tmp_path
):
    docs = read_table(spark, odd_dir, "documents")
    input_rows = {row[:4] + row[5:] for row in docs.collect()}
    expected_counts = {
        "quality_rules": 6,
        "exact_dedup": 13,
        "near_dedup": 15,
        "pii": 16,
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = save_table(stage(spark, docs, odd_dir), f"{tmp_path}/{name}")
        rows = [row[:4] + row[5:] for row in result.collect()]
        assert (result.dtypes, len(rows)) == (docs.dtypes, expected_counts[name])
        assert set(rows) <= input_rows


def test_empty_input_produces_empty_output(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).count() == 0


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    calls, scratch_files = [], []

    def halve(spark, docs, sf_dir):
        calls.append("halve")
        materialized = materialize(docs, "halve")
        scratch_files.extend(materialized.inputFiles())
        return materialized.filter("doc_id < 4")

    def fail_once(spark, docs, sf_dir):
        calls.append("fail_once")
        is_first_attempt = calls.count("fail_once") == 1
        return docs.filter(
            "assert_true(doc_id < 3) IS NULL" if is_first_attempt else "doc_id < 3"
        )

    stages = [
        ("halve", halve),
        ("fail_once", fail_once),
        ("last", lambda _, docs, __: docs),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    documents(spark, make_document_rows(list("abcdefgh"))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    arguments = [str(tmp_path), f"{tmp_path}/out", "--work-dir", f"{tmp_path}/work"]
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.main(arguments)
    corpus_pipeline.main(arguments)
    report = json.loads(capsys.readouterr().out.splitlines()[-1])
    assert report == {"documents": 8, "halve": 4, "fail_once": 3, "last": 3}
    assert calls == ["halve", "fail_once", "fail_once"]
    assert scratch_files and not any(exists(spark, path) for path in scratch_files)


def test_rejects_checkpoints_when_input_files_change(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, lambda _, docs, __: docs) for n in "ab"]
    )
    batch = documents(spark, make_document_rows(["a", "b"]))
    work_dir = f"{tmp_path}/work"
    batch.write.parquet(f"{tmp_path}/documents.parquet")
    corpus_pipeline.run_with_checkpoints(
        spark, str(tmp_path), f"{tmp_path}/first", work_dir
    )
    batch.write.parquet(f"{tmp_path}/documents.parquet", mode="append")
    with pytest.raises(InputError, match="other input files"):
        corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path), f"{tmp_path}/second", work_dir
        )
