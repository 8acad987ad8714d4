"""Batch jobs for the corpus operators. Each reads Parquet and writes to a new path."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.jobs.result import JobResult
from postlytics.llm import packing, pii, quality, sharding, token_counts
from postlytics.llm.bpe import BpeTokenizer
from postlytics.llm.exact_dedup import drop_exact_duplicates
from postlytics.llm.main_text import extract_pages
from postlytics.llm.minhash import MinHashConfig
from postlytics.llm.near_dedup import drop_near_duplicates
from postlytics.llm.pii_examples import generate_synthetic_examples
from postlytics.llm.secret_scan import BlobLedger, scan_history
from postlytics.llm.tokenizing import LibraryTokenizer
from postlytics.sources.storage import require_absent
from postlytics.sources.tables import read_parquet, save_table

_DOCUMENT_COLUMNS = ("doc_id", "text")
_SOURCED_DOCUMENT_COLUMNS = (*_DOCUMENT_COLUMNS, "lang", "source")


def extract_articles(
    spark: SparkSession, pages_path: str, output_path: str
) -> JobResult:
    """Replace each page's ``html`` with its extracted article ``text``."""
    pages = _open(spark, pages_path, ["html"], output_path)
    articles = save_table(extract_pages(pages), output_path)
    return _build_job_result(
        articles, "count(*) AS n_pages", "count_if(n_chars = 0) AS n_without_article"
    )


def fit_quality_thresholds(
    spark: SparkSession, docs_path: str, output_path: str
) -> JobResult:
    """Fit and save quality thresholds per language and source for filtering later batches."""
    doc_stats = quality.compute_document_statistics(
        _open(spark, docs_path, _SOURCED_DOCUMENT_COLUMNS, output_path)
    )
    thresholds = quality.fit_thresholds(quality.sketch_ratios(doc_stats))
    return _build_job_result(
        save_table(thresholds, output_path), "count(*) AS n_groups"
    )


def filter_quality(
    spark: SparkSession,
    docs_path: str,
    output_path: str,
    thresholds_path: str | None = None,
) -> JobResult:
    """Filter documents by quality, using saved thresholds or fitting them on the input."""
    docs = _open(spark, docs_path, _SOURCED_DOCUMENT_COLUMNS, output_path)
    thresholds = (
        read_parquet(spark, thresholds_path, ["fences"]) if thresholds_path else None
    )
    return _write_filtered_docs(
        docs, quality.filter_documents_by_quality(docs, thresholds), output_path
    )


def remove_exact_copies(
    spark: SparkSession, docs_path: str, output_path: str
) -> JobResult:
    """Deduplicate documents whose text is identical apart from whitespace."""
    docs = _open(spark, docs_path, _DOCUMENT_COLUMNS, output_path)
    return _write_filtered_docs(docs, drop_exact_duplicates(docs), output_path)


def remove_near_copies(
    spark: SparkSession,
    docs_path: str,
    output_path: str,
    resemblance: MinHashConfig = MinHashConfig(),
) -> JobResult:
    """Keep one document per group of near duplicates, based on word shingle similarity."""
    docs = _open(spark, docs_path, _DOCUMENT_COLUMNS, output_path)
    return _write_filtered_docs(
        docs, drop_near_duplicates(docs, resemblance), output_path
    )


def train_pii_detector(
    spark: SparkSession,
    labelled_path: str,
    detector_path: str,
    max_candidates: int = pii.MAX_TRAINING_CANDIDATES,
) -> JobResult:
    """Train a PII detector on ``text`` with ground-truth ``spans`` and save it."""
    labelled = _open(spark, labelled_path, ["text", "spans"], detector_path)
    detector = pii.train_detector(labelled, max_candidates)
    detector.save(spark, detector_path)
    return JobResult(labelled, {"thresholds": detector.thresholds})


def redact_personal_data(
    spark: SparkSession,
    docs_path: str,
    output_path: str,
    detector_path: str | None = None,
) -> JobResult:
    """Replace PII with placeholders.

    If no saved detector is given, one is trained on synthetic examples.
    """
    docs = _open(spark, docs_path, ["text"], output_path)
    if detector_path:
        detector = pii.PiiDetector.load(spark, detector_path)
    else:
        detector = pii.train_detector(generate_synthetic_examples(spark))
    redacted = save_table(pii.redact_documents(docs, detector), output_path)
    return _build_job_result(redacted, "count(*) AS n_docs")


def scan_secrets(
    spark: SparkSession,
    versions_path: str,
    ledger_path: str,
    output_path: str,
    keys: str = "path,version",
) -> JobResult:
    """Report the secrets in each file version, scanning only blobs not already in the ledger.

    ``keys`` is a comma-separated list of the columns that identify a version.
    """
    key_columns = keys.split(",")
    versions = _open(spark, versions_path, [*key_columns, "text"], output_path)
    findings = save_table(
        scan_history(versions, BlobLedger(spark, ledger_path), key_columns), output_path
    )
    return _build_job_result(
        findings,
        "count(*) AS n_versions",
        "count_if(size(spans) > 0) AS n_with_secrets",
    )


def count_tokens(
    spark: SparkSession, docs_path: str, model_path: str, output_path: str
) -> JobResult:
    """Count the tokens in each document using a SentencePiece model."""
    docs = _open(spark, docs_path, _DOCUMENT_COLUMNS, output_path)
    counts = token_counts.count_tokens(
        docs, token_counts.load_unigram_model(spark, model_path)
    )
    return _build_job_result(
        save_table(counts, output_path), "count(*) AS n_docs", _sum_expr("n_tokens")
    )


def encode_documents(
    spark: SparkSession, docs_path: str, tokenizer_path: str, output_path: str
) -> JobResult:
    """Replace ``text`` with its ``token_ids`` using a byte-level BPE tokenizer."""
    docs = _open(spark, docs_path, ["text"], output_path)
    encoded = docs.withColumn(
        "token_ids", BpeTokenizer(spark, tokenizer_path).encode("text")
    )
    return _build_job_result(
        save_table(encoded.drop("text"), output_path), "count(*) AS n_docs"
    )


def decode_documents(
    spark: SparkSession, encoded_path: str, tokenizer_path: str, output_path: str
) -> JobResult:
    """Replace ``token_ids`` with the decoded ``text``."""
    encoded = _open(spark, encoded_path, ["token_ids"], output_path)
    docs = encoded.withColumn(
        "text", BpeTokenizer(spark, tokenizer_path).decode("token_ids")
    )
    return _build_job_result(
        save_table(docs.drop("token_ids"), output_path), "count(*) AS n_docs"
    )


def pack_sequences(
    spark: SparkSession,
    docs_path: str,
    tokenizer_path: str,
    end_id: int,
    output_path: str,
    length: int = packing.SEQUENCE_LENGTH,
) -> JobResult:
    """Tokenize documents, append ``end_id`` to each, and pack them into training sequences."""
    docs = _open(spark, docs_path, _DOCUMENT_COLUMNS, output_path)
    packed = packing.pack_documents(
        docs, LibraryTokenizer(spark, tokenizer_path), end_id, length
    )
    return _build_job_result(
        save_table(packed, output_path),
        "count(*) AS n_sequences",
        _sum_expr("n_tokens"),
    )


def write_shards(
    spark: SparkSession, docs_path: str, n_shards: int, output_path: str
) -> JobResult:
    """Partition documents by id into ``shard=N`` directories of roughly equal byte size."""
    docs = _open(spark, docs_path, _DOCUMENT_COLUMNS, output_path)
    shards = sharding.write_shards(sharding.assign_shards(docs, n_shards), output_path)
    return _build_job_result(
        shards, "count(*) AS n_docs", "count(DISTINCT shard) AS n_shards"
    )


JOBS = (
    extract_articles,
    fit_quality_thresholds,
    filter_quality,
    remove_exact_copies,
    remove_near_copies,
    train_pii_detector,
    redact_personal_data,
    scan_secrets,
    count_tokens,
    encode_documents,
    decode_documents,
    pack_sequences,
    write_shards,
)


def _open(
    spark: SparkSession, path: str, required_columns: Sequence[str], output_path: str
) -> DataFrame:
    """Read the input table, failing fast if the output exists or required columns are missing."""
    require_absent(spark, output_path)
    return read_parquet(spark, path, required_columns)


def _write_filtered_docs(
    docs: DataFrame, filtered_docs: DataFrame, path: str
) -> JobResult:
    output_df = save_table(filtered_docs, path)
    return JobResult(output_df, {"n_docs": docs.count(), "n_kept": output_df.count()})


def _build_job_result(output_df: DataFrame, *metric_exprs: str) -> JobResult:
    return JobResult(
        output_df, output_df.agg(*map(F.expr, metric_exprs)).first().asDict()
    )


def _sum_expr(column: str) -> str:
    return f"coalesce(sum({column}), 0) AS {column}"
