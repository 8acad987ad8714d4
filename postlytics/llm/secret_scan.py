"""Incremental secret scanning of all file versions. Each distinct blob is scanned once per rule.

A blob is a text, addressed by its SHA-256. The ledger records which rule versions have scanned
which blobs, along with their findings. A scan processes only the (blob, rule) pairs missing from
the ledger, then joins the findings back to every path. Only built-in DataFrame functions are used,
so no text is sent to Python workers. Only offsets are stored, never the secrets themselves.
"""

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlytics.llm.batches import to_valid_utf8
from postlytics.llm.joins import rows_among
from postlytics.llm.secret_rules import RULES, SecretRule
from postlytics.operators.skew import salted_join
from postlytics.sources.scratch import materialize
from postlytics.sources.storage import list_names, write_bytes_atomically

# Up to this fraction of unscanned blobs, filter to them first to avoid shuffling the rest.
INCREMENT_SHARE = 0.25


class BlobLedger:
    """An append-only table of ``(blob_id, rule, start, end)`` under ``path``.

    A scanned (blob, rule) pair with no findings has one row with a null ``start``. Each scan adds a
    directory that is read only once its commit marker exists, so an interrupted scan never exposes
    partial results.
    """

    SCHEMA = "blob_id binary, rule string, start bigint, end bigint"

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def entries(self) -> DataFrame:
        """Read the entries of all completed scans."""
        scan_ids = list_names(self._spark, f"{self._path}/completed")
        scan_dirs = [f"{self._path}/scans/{scan_id}" for scan_id in scan_ids]
        return self._spark.read.schema(self.SCHEMA).parquet(*scan_dirs)

    def append(self, entries: DataFrame) -> None:
        """Write the entries of one scan, then its commit marker."""
        scan_id = uuid.uuid4().hex
        entries.write.parquet(f"{self._path}/scans/{scan_id}")
        write_bytes_atomically(self._spark, f"{self._path}/completed/{scan_id}", b"")


def scan_history(
    file_versions: DataFrame,
    ledger: BlobLedger,
    keys: Sequence[str] = ("path", "version"),
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Scan for secrets and return each row's ``keys``, ``blob_id`` and ``spans``.

    ``spans`` lists the ``(kind, start, end)`` of each secret in the full ``text`` as end-exclusive
    code point offsets, sorted by start and then by the order of ``rules``. Spans of different
    kinds may overlap. Null text is treated as empty, null keys are preserved, duplicate rows each
    get a result, and empty input returns an empty result. Triggers Spark jobs.
    """
    blob_id = F.unhex(F.sha2(to_valid_utf8("text"), 256)).alias("blob_id")
    blob_refs = materialize(
        file_versions.select(F.struct(*keys).alias("keys"), blob_id), "paths"
    )
    rule_versions = F.lit([rule.version() for rule in rules])

    unscanned_df = materialize(
        _find_unscanned_blobs(blob_refs, ledger.entries(), rule_versions), "unseen"
    )
    if n_unscanned := unscanned_df.count():
        blobs = file_versions.select(blob_id, to_valid_utf8("text").alias("text"))
        if n_unscanned <= INCREMENT_SHARE * blob_refs.count():
            blobs = rows_among(blobs, unscanned_df, "blob_id")
        ledger.append(
            _scan_blobs(
                blobs.dropDuplicates(["blob_id"]).join(unscanned_df, "blob_id"), rules
            )
        )

    rule_position = F.array_position(rule_versions, F.col("rule")).cast("int")
    kind = F.element_at(F.lit([rule.kind for rule in rules]), rule_position).alias(
        "kind"
    )
    sortable_span = F.struct(
        "start", rule_position, F.struct(kind, "start", "end").alias("span")
    )
    findings = (
        ledger.entries()
        .filter(F.col("start").isNotNull() & (rule_position > 0))
        .groupBy("blob_id")
        .agg(F.sort_array(F.collect_set(sortable_span))["span"].alias("spans"))
    )
    return salted_join(blob_refs, findings, "blob_id", "left").select(
        "keys.*",
        F.lower(F.hex("blob_id")).alias("blob_id"),
        F.coalesce("spans", F.array()).alias("spans"),
    )


def _find_unscanned_blobs(
    blob_refs: DataFrame, entries: DataFrame, rule_versions: Column
) -> DataFrame:
    """Return the blobs not yet scanned by all ``rule_versions``, with the pending ones as ``due``."""
    scanned_df = entries.filter(F.array_contains(rule_versions, F.col("rule")))
    scanned_df = scanned_df.groupBy("blob_id").agg(F.collect_set("rule").alias("seen"))
    pending_rules = F.array_except(rule_versions, F.coalesce("seen", F.array())).alias(
        "due"
    )
    blobs = blob_refs.select("blob_id").distinct().join(scanned_df, "blob_id", "left")
    return blobs.select("blob_id", pending_rules).filter(F.size("due") > 0)


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Apply each blob's pending (``due``) rules and return the resulting ledger entries."""
    rule_results = blobs.select(
        "blob_id", "due", F.inline(F.array(*map(_search, rules)))
    )
    matches = rule_results.filter(F.array_contains("due", F.col("rule"))).select(
        "blob_id", "rule", F.posexplode_outer("matches").alias("number", "match")
    )
    cumulative_window = Window.partitionBy("blob_id", "rule").orderBy("number")
    offset_delta = F.col("match.gap") + F.col("match.length")
    matches_with_offsets = matches.withColumn(
        "end", F.sum(offset_delta).over(cumulative_window)
    )
    is_secret = F.col("match.is_secret")
    return matches_with_offsets.filter(
        is_secret | (F.coalesce("number", F.lit(0)) == 0)
    ).select(
        "blob_id",
        "rule",
        F.when(is_secret, F.col("end") - F.col("match.length")).alias("start"),
        F.when(is_secret, F.col("end")).alias("end"),
    )


def _search(rule: SecretRule) -> Column:
    """Return the rule's version and matches (null if none), with their lengths and preceding gaps."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
        F.split(text, rule.pattern).alias("gap"),
    )
    matches = F.transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()),
        lambda part: F.struct(
            F.length(part["gap"]).alias("gap"),
            F.length(part["whole"]).alias("length"),
            (F.length(part["value"]) >= rule.min_length).alias("is_secret"),
        ),
    )
    has_marker = reduce(or_, map(text.contains, rule.markers))
    has_match = (
        F.array_contains("due", rule.version()) & has_marker & text.rlike(rule.pattern)
    )
    matches_or_null = F.when(has_match, matches).alias("matches")
    return F.struct(F.lit(rule.version()).alias("rule"), matches_or_null)
