"""Jobs that ingest dumps and maintain the post store and the label store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.errors import InputError
from postlytics.functions.entities import extract_hashtags, extract_urls
from postlytics.jobs.result import JobResult
from postlytics.labeling.call_log import resolve_final_labels
from postlytics.operators.labels import standing_labels
from postlytics.operators.posts import (
    LINE_POSITION,
    is_post,
    latest_versions,
    typed_post,
)
from postlytics.operators.profiling import MAX_MISSING_PCT, drop_sparse_columns
from postlytics.sources.dumps import (
    infer_schema,
    parse_lines,
    project_post_schema,
    rejection_reason,
    scan_json_tolerant,
    deduplicate_field_names,
)
from postlytics.sources.lines import READING_ORDER, scan_text
from postlytics.sources.merge_table import MergeTable
from postlytics.sources.scratch import materialize
from postlytics.sources.storage import require_absent
from postlytics.sources.tables import (
    read_parquet,
    read_posts,
    require_non_empty,
    save_table,
)

_INITIAL_LOAD_ID = 0


def ingest_posts(
    spark: SparkSession, input_path: str, posts_path: str, quarantine_path: str
) -> JobResult:
    """Load a dump into a typed posts table and quarantine all other lines.

    Downstream jobs and plans read this table as ``posts``. ``collected_at`` is the source file's
    modification time, and within a file a later line counts as a newer version. The dump is parsed
    once. Both outputs are overwritten, so the job is idempotent.
    """
    record = F.col("record")
    reason = F.coalesce(rejection_reason(), F.lit("no_id")).alias("reason")
    post_struct = F.struct(
        *typed_post(record),
        record["entities"].alias("entities"),
        record["reposted_status"]["id_str"].alias("repost_of"),
        F.col("modified").alias("collected_at"),
        F.struct(*READING_ORDER).alias(LINE_POSITION),
    )
    parsed = parse_lines(scan_text(spark, input_path, with_place=True)).select(
        F.when(is_post(record), post_struct).alias("post"),
        F.when(~is_post(record), F.struct("file_name", reason, "line")).alias("other"),
    )
    parsed = materialize(parsed, "judged-lines")
    posts, rejected = (
        parsed.filter(F.isnotnull(name)).select(f"{name}.*") for name in parsed.columns
    )
    stored = save_table(
        require_non_empty(posts, f"no posts in {input_path}"), posts_path, replace=True
    )
    quarantined = save_table(rejected, quarantine_path, replace=True)
    return JobResult(
        stored, {"posts_stored": stored.count(), "lines_set_aside": quarantined.count()}
    )


def dump_to_table(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Infer a dump's schema and convert it into a typed, nested table with all its fields.

    Every JSON object becomes a row. Other lines are counted in the report and written to
    ``_skipped`` under the output directory, which must not already exist.
    """
    require_absent(spark, output_path)
    schema = infer_schema(spark, input_path)
    if not schema:
        raise InputError(f"no JSON object in {input_path} has a field")
    skipped_struct = F.struct("file_name", rejection_reason().alias("reason"), "line")
    parsed = scan_json_tolerant(spark, input_path, schema).select(
        F.col("record").cast(deduplicate_field_names(schema)),
        F.when(F.isnull("record"), skipped_struct).alias("skipped"),
    )
    parsed = materialize(parsed, "judged-lines")
    records, rejected = (
        parsed.filter(F.isnotnull(name)).select(f"{name}.*") for name in parsed.columns
    )
    stored = save_table(records, output_path)
    report = {"rows_stored": stored.count(), "lines_skipped": rejected.count()}
    if report["lines_skipped"]:
        rejected.write.json(f"{output_path}/_skipped")
    return JobResult(stored, report)


def write_lines_by_verdict(lines: DataFrame, output_path: str) -> DataFrame:
    """Write lines partitioned by ``verdict`` (good or bad) in one pass and return the bad ones."""
    classified = (
        parse_lines(lines, project_post_schema("id_str"))
        .withColumn("reason", rejection_reason())
        .withColumn("verdict", F.when(F.isnull("record"), "bad").otherwise("good"))
        .drop("record")
    )
    stored = save_table(classified, output_path, partition_by=["verdict"])
    return stored.filter(F.col("verdict") == "bad").drop("verdict")


def triage_dump(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Split a dump into JSON objects and malformed lines, recording each rejection reason."""
    rejected = write_lines_by_verdict(scan_text(spark, input_path), output_path)
    return JobResult(rejected, dict(rejected.groupBy("reason").count().collect()))


def narrow_table(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    max_pct: float = MAX_MISSING_PCT,
) -> JobResult:
    """Copy a table, dropping columns with more than ``max_pct`` percent missing values."""
    source = read_parquet(spark, input_path)
    stored = save_table(drop_sparse_columns(source, max_pct), output_path)
    return JobResult(
        stored,
        {"dropped_columns": [c for c in source.columns if c not in stored.columns]},
    )


def post_store(spark: SparkSession, path: str) -> MergeTable:
    """Return the table holding each post's latest version and its first and last load ids."""
    return MergeTable(spark, path, _get_latest_posts)


def create_post_store(
    spark: SparkSession, posts_path: str, store_path: str
) -> JobResult:
    """Initialize a post store with each post's latest version. An existing store is unchanged."""
    latest = latest_versions(
        read_posts(spark, posts_path),
        *(
            "created_at",
            "user_id",
            "full_text",
            "lang",
            "repost_count",
            "favorite_count",
        ),
        hashtags=extract_hashtags(),
        urls=extract_urls(),
    )
    store = post_store(spark, store_path)
    store.upsert(_with_load_ids(latest, _INITIAL_LOAD_ID), _INITIAL_LOAD_ID)
    return JobResult(store.read())


def upsert_posts(spark: SparkSession, input_path: str, store_path: str) -> JobResult:
    """Upsert a dump into the post store, using each post's last line with files sorted by name.

    ``outcome`` marks each post as ``kept``, ``updated`` or ``inserted`` since the initial load.
    """
    record = F.col("record")
    updates = (
        parse_lines(scan_text(spark, input_path, with_place=True))
        .filter(is_post(record))
        .groupBy("record.id_str")
        .agg(
            F.max_by(F.struct(*typed_post(record)), F.struct(*READING_ORDER)).alias(
                "post"
            )
        )
        .select("post.*")
    )
    store = post_store(spark, store_path)
    load_id = max(store.version, _INITIAL_LOAD_ID) + 1
    store.upsert(_with_load_ids(updates, load_id), load_id)
    outcome = (
        F.when(F.col("last_load") == _INITIAL_LOAD_ID, "kept")
        .when(F.col("first_load") == _INITIAL_LOAD_ID, "updated")
        .otherwise("inserted")
    )
    return JobResult(store.read().withColumn("outcome", outcome))


def label_store(spark: SparkSession, path: str) -> MergeTable:
    """Return the table holding the current label for each post."""
    return MergeTable(spark, path, standing_labels)


def create_label_store(
    spark: SparkSession, labels_path: str, store_path: str
) -> JobResult:
    """Initialize a label store with labels from earlier runs. An existing store is unchanged."""
    store = label_store(spark, store_path)
    store.upsert(standing_labels(read_parquet(spark, labels_path)), _INITIAL_LOAD_ID)
    return JobResult(store.read())


def upsert_labels(
    spark: SparkSession, requests_path: str, replies_path: str, store_path: str
) -> JobResult:
    """Upsert labels from call logs into the label store. Errors never overwrite a valid label."""
    labels = resolve_final_labels(
        read_parquet(spark, requests_path), read_parquet(spark, replies_path)
    )
    resolved = labels.dropna(subset=["id_str", "decided_at"])
    store = label_store(spark, store_path)
    store.upsert(
        standing_labels(resolved.withColumnRenamed("decided_at", "labeled_at"))
    )
    return JobResult(store.read())


def _with_load_ids(posts: DataFrame, load_id: int) -> DataFrame:
    return posts.withColumns(
        {"first_load": F.lit(load_id), "last_load": F.lit(load_id)}
    )


def _get_latest_posts(versions: DataFrame) -> DataFrame:
    value_columns = [
        name for name in versions.columns if name not in ("id_str", "first_load")
    ]
    return versions.groupBy("id_str").agg(
        *(F.max_by(name, "last_load").alias(name) for name in value_columns),
        F.min("first_load").alias("first_load"),
    )
