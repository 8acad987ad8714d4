"""End-to-end tests for the corpus CLI commands. Addresses and credentials are synthetic."""

import json
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from postlytics.cli import main
from postlytics.llm import plans
from postlytics.llm.jobs import JOBS
from postlytics.llm.pii import PiiDetector, train_detector
from postlytics.llm.pii_examples import generate_synthetic_examples
from postlytics.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import documents, edited, make_document_rows, prose


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments) -> dict:
        assert main(list(map(str, arguments)), JOBS) == 0
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_command


@pytest.fixture
def store(spark, tmp_path):
    def write_documents(texts: list[str | None], name: str = "docs") -> Path:
        documents(spark, make_document_rows(texts)).write.parquet(str(tmp_path / name))
        return tmp_path / name

    return write_documents


def read_texts(spark, path: Path) -> list[str]:
    return [
        row.text for row in spark.read.parquet(str(path)).orderBy("doc_id").collect()
    ]


def test_extracts_articles_and_counts_pages_without_one(spark, run, tmp_path):
    pages = [(1, "<nav>Home</nav><article>News</article>"), (2, None)]
    spark.createDataFrame(pages, "doc_id long, html string").write.parquet(
        f"{tmp_path}/pages"
    )
    report = run("extract-articles", tmp_path / "pages", tmp_path / "out")
    assert report == {"n_pages": 2, "n_without_article": 1}
    assert read_texts(spark, tmp_path / "out") == ["News", ""]


def test_saved_thresholds_filter_mostly_low_quality_batch(spark, run, store, tmp_path):
    trusted_path = store([prose(seed) for seed in range(60)], "trusted")
    batch_path = store([prose(0), *(prose(seed).upper() for seed in range(60))])
    assert run("fit-quality-thresholds", trusted_path, tmp_path / "fences") == {
        "n_groups": 1
    }
    run(
        "filter-quality",
        batch_path,
        tmp_path / "out",
        "--thresholds-path",
        tmp_path / "fences",
    )
    assert read_texts(spark, tmp_path / "out") == [prose(0)]


def test_removes_exact_and_near_duplicates_at_given_similarity(
    spark, run, store, tmp_path
):
    text = prose(1, 200)
    docs_path = store([text, text, edited(text, 0, 8), prose(2)])
    assert run("remove-exact-copies", docs_path, tmp_path / "exact") == {
        "n_docs": 4,
        "n_kept": 3,
    }
    run("remove-near-copies", tmp_path / "exact", tmp_path / "near", "--percent", 60)
    assert read_texts(spark, tmp_path / "near") == [text, prose(2)]


def test_saved_detector_round_trips_and_redacts_pii(spark, run, store, tmp_path):
    labelled_path = f"{tmp_path}/labelled"
    detector_path = f"{tmp_path}/detector.json"
    generate_synthetic_examples(spark).write.parquet(labelled_path)
    report = run(
        "train-pii-detector", labelled_path, detector_path, "--max-candidates", 3000
    )
    trained = train_detector(spark.read.parquet(labelled_path), 3000)
    loaded = PiiDetector.load(spark, detector_path)
    assert loaded.trees.as_lists() == trained.trees.as_lists()
    assert loaded.thresholds == trained.thresholds == report["thresholds"]
    docs_path = store(["please call (212) 555-0187 today", "nothing here", None])
    run(
        "redact-personal-data",
        docs_path,
        tmp_path / "out",
        "--detector-path",
        detector_path,
    )
    assert read_texts(spark, tmp_path / "out") == [
        "please call [PHONE] today",
        "nothing here",
        None,
    ]


def test_repeated_secret_scan_reuses_ledger_results(run, store, tmp_path):
    docs_path = store(["password = madeup123", "clean"])
    ledger_path = tmp_path / "ledger"
    for name in ("first", "second"):
        report = run(
            "scan-secrets",
            docs_path,
            ledger_path,
            tmp_path / name,
            "--keys",
            "doc_id,source",
        )
        assert report == {"n_versions": 2, "n_with_secrets": 1}
    assert len(list((ledger_path / "scans").iterdir())) == 1


def test_encode_decode_round_trip(spark, run, store, tmp_path):
    texts = [prose(1), "Grüße 😀\n", ""]
    vocab_path = tokenizer_path(plans.BYTE_VOCABULARY)
    run("encode-documents", store(texts), vocab_path, tmp_path / "ids")
    run("decode-documents", tmp_path / "ids", vocab_path, tmp_path / "out")
    assert read_texts(spark, tmp_path / "out") == texts


@pytest.mark.parametrize("n_docs", [0, 12])
def test_counting_packing_and_sharding_report_their_totals(
    run, store, tmp_path, n_docs
):
    text = "the end of"
    vocab_path = tokenizer_path(plans.BYTE_VOCABULARY)
    assert (
        len(Tokenizer.from_file(vocab_path).encode(text, add_special_tokens=False)) == 3
    )
    docs_path = store([text] * n_docs)
    count_report = run(
        "count-tokens",
        docs_path,
        tokenizer_path(plans.PIECE_VOCABULARY),
        tmp_path / "counts",
    )
    pack_report = run(
        "pack-sequences", docs_path, vocab_path, 0, tmp_path / "packed", "--length", 16
    )
    shard_report = run("write-shards", docs_path, 4, tmp_path / "shards")
    assert count_report == {"n_docs": n_docs, "n_tokens": 3 * n_docs}
    assert pack_report == {"n_sequences": n_docs // 4, "n_tokens": 4 * n_docs}
    assert shard_report == {"n_docs": n_docs, "n_shards": min(n_docs, 4)}


def test_invalid_input_reports_error_and_writes_no_output(store, tmp_path, capsys):
    docs_path = str(store(["text"]))
    out_path = f"{tmp_path}/out"
    stale_path = tmp_path / "stale.json"
    stale_path.write_text('{"feature_version": 0}')
    error_cases = {
        "already exists": ["remove-exact-copies", docs_path, docs_path],
        "missing required columns: html": ["extract-articles", docs_path, out_path],
        "train it again": [
            "redact-personal-data",
            docs_path,
            out_path,
            "--detector-path",
            str(stale_path),
        ],
    }
    for expected_error, arguments in error_cases.items():
        assert main(arguments, JOBS) == 1
        assert expected_error in capsys.readouterr().err
    assert not Path(out_path).exists()
