"""Predefined queries that each apply one operator to a full table and return row-level results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm import (
    exact_dedup,
    near_dedup,
    packing,
    quality,
    sharding,
    token_counts,
)
from postlytics.llm.bpe import BpeTokenizer
from postlytics.llm.main_text import extract_pages
from postlytics.llm.minhash import MinHashConfig
from postlytics.llm.pii import train_detector
from postlytics.llm.pii_candidates import STRICT_KINDS
from postlytics.llm.pii_examples import generate_synthetic_examples
from postlytics.llm.secret_rules import BASE_RULES
from postlytics.llm.secret_scan import BlobLedger, scan_history
from postlytics.llm.tokenizer_files import tokenizer_path
from postlytics.llm.tokenizing import LibraryTokenizer
from postlytics.operators.frames import repartition_if_small
from postlytics.sources.scratch import scratch_path
from postlytics.sources.tables import read_table

PIECE_VOCABULARY = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0
NEAR_COPY_PERCENT = 85
N_SHARDS = 24


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document with a unigram model, for budgeting a training mix."""
    model = token_counts.load_unigram_model(spark, tokenizer_path(PIECE_VOCABULARY))
    docs = repartition_if_small(_read_documents(spark, data_dir))
    return token_counts.count_tokens(docs, model, ("doc_id", "lang", "source"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and quality flags, evaluated per language and source."""
    return quality.evaluate_quality(_read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept"),
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = BpeTokenizer(spark, tokenizer_path(WORD_VOCABULARY))
    docs = repartition_if_small(_read_documents(spark, data_dir))
    tokenized_df = docs.select("doc_id", tokenizer.round_trip("text").alias("coded"))
    token_ids = F.col("coded.token_ids")
    return tokenized_df.select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return near_dedup.find_near_duplicate_groups(
        _read_documents(spark, data_dir), MinHashConfig(NEAR_COPY_PERCENT)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    tokenizer = LibraryTokenizer(spark, tokenizer_path(BYTE_VOCABULARY))
    docs = repartition_if_small(_read_documents(spark, data_dir))
    sequences = packing.pack_documents(docs, tokenizer, END_OF_DOCUMENT_ID)
    checksum = F.crc32("tokens").alias("ids_crc32")
    return packing.explode_sequence_pieces(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, in id order, balancing the shards by byte size."""
    return sharding.build_shard_manifest(
        _read_documents(spark, data_dir), N_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace."""
    return exact_dedup.find_exact_duplicate_groups(_read_documents(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets in each document by running a full scan with a new ledger."""
    ledger = BlobLedger(spark, scratch_path(spark, "ledger"))
    findings = scan_history(_read_documents(spark, data_dir), ledger, keys=["doc_id"])
    kinds = [rule.kind for rule in BASE_RULES]
    return _build_span_report(
        findings, F.filter("spans", lambda span: span["kind"].isin(kinds)), kinds
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_pages(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the PII in each document: strict matches plus candidates accepted by the classifier."""
    detector = train_detector(generate_synthetic_examples(spark))
    findings = _read_documents(spark, data_dir).select(
        "doc_id", detector.spans("text").alias("spans")
    )
    return _build_span_report(
        findings, F.filter("spans", lambda span: span["is_certain"]), STRICT_KINDS
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _build_span_report(
    findings: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Report per-kind counts and a digest of ``base_spans``, and all spans as ``kind:start:end``."""

    def serialize_spans(column: str) -> Column:
        formatted_spans = F.transform(
            column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted_spans, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    return findings.withColumn("base", base_spans).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(serialize_spans("base"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )
