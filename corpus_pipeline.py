"""Five-stage pipeline from raw documents to packed training sequences, staged through Parquet.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the columns of ``docs``. See each stage's underlying operator for how it
handles nulls, empty and long texts, ties, duplicate rows, extra columns and empty input.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_PATH [--work-dir FOLDER]``.
"""

import argparse
import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from postlytics.llm.exact_dedup import drop_exact_duplicates
from postlytics.llm.near_dedup import drop_near_duplicates
from postlytics.llm.packing import pack_documents, explode_sequence_pieces
from postlytics.llm.pii import redact_documents, train_detector
from postlytics.llm.pii_examples import generate_synthetic_examples
from postlytics.llm.plans import BYTE_VOCABULARY, END_OF_DOCUMENT_ID
from postlytics.llm.quality import filter_documents_by_quality
from postlytics.llm.stage_tables import StageCheckpoints, write_stage
from postlytics.llm.tokenizer_files import tokenizer_path
from postlytics.llm.tokenizing import LibraryTokenizer
from postlytics.session import get_spark
from postlytics.sources.scratch import scratch_path, temporary_scratch
from postlytics.sources.storage import require_absent
from postlytics.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers by language and source."""
    return filter_documents_by_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders without dropping any documents."""
    return redact_documents(docs, train_detector(generate_synthetic_examples(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with token ids and position in a 1,024-token sequence."""
    tokenizer = LibraryTokenizer(spark, tokenizer_path(BYTE_VOCABULARY))
    return explode_sequence_pieces(pack_documents(docs, tokenizer, END_OF_DOCUMENT_ID))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the data directory ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_stage(
            spark, partial(stage, spark, docs, sf_dir), scratch_path(spark, name)
        )
    return docs


def run_with_checkpoints(
    spark: SparkSession, data_dir: str, output_path: str, work_dir: str
) -> dict[str, int]:
    """Write the same output as ``run`` to a new directory and return per-stage row counts.

    Intermediate tables are checkpointed in ``work_dir``, so an interrupted run resumes from the
    last completed stage.
    """
    require_absent(spark, output_path)
    docs = read_table(spark, data_dir, "documents")
    checkpoints = StageCheckpoints(work_dir, docs)
    row_counts = {"documents": docs.count()}
    *cleaning_stages, (last_name, last_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = checkpoints.read_or_compute(name, partial(stage, spark, docs, data_dir))
        row_counts[name] = docs.count()
    result = write_stage(spark, partial(last_stage, spark, docs, data_dir), output_path)
    return row_counts | {last_name: result.count()}


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline, print its row counts as JSON, and clean up its scratch tables."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_path", help="a new folder for the packed pieces")
    parser.add_argument(
        "--work-dir", help="a folder that keeps finished stages for a restart"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_spark("corpus pipeline")
    with temporary_scratch(spark):
        work_dir = args.work_dir or scratch_path(spark, "stages")
        print(
            json.dumps(
                run_with_checkpoints(spark, args.data_dir, args.output_path, work_dir)
            )
        )


if __name__ == "__main__":
    main()
