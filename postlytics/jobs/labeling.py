"""Jobs that clean posts and send them to a labelling service."""

from itertools import islice

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from postlytics.functions.labels import ERROR_PREFIX, is_valid_class, is_error
from postlytics.jobs.result import JobResult
from postlytics.jobs.store import label_store
from postlytics.labeling.calls import label_in_waves
from postlytics.labeling.services import LabelService
from postlytics.operators.labels import split_label_errors, with_known_class
from postlytics.operators.posts import usable_posts, usable_rows
from postlytics.operators.vocabulary import Vocabulary, build_vocab
from postlytics.sources.dumps import project_post_schema, scan_json_projected
from postlytics.sources.scratch import materialize, scratch_path
from postlytics.sources.tables import (
    read_parquet,
    read_posts,
    require_non_empty,
    save_table,
    write_labeled_parquet,
)


def clean_and_label(
    spark: SparkSession,
    input_path: str,
    labeled_path: str,
    vocabulary_path: str | None,
    service: LabelService,
) -> JobResult:
    """Build a vocabulary and a table of cleaned, labelled posts from a dump.

    Rows that fail labelling are reported and excluded. If all rows fail, the labelled table is left
    unchanged.
    """
    records = scan_json_projected(
        spark, input_path, project_post_schema("id_str", "full_text")
    )
    cleaned = materialize(usable_rows(records), "cleaned")
    require_non_empty(cleaned, f"no text in {input_path} is long enough once cleaned")
    report = {}
    if vocabulary_path:
        report["vocabulary_size"] = Vocabulary.save(
            build_vocab(cleaned), vocabulary_path
        ).size

    responses_path = scratch_path(spark, "answers")
    for batch in label_in_waves(cleaned, service):
        batch.write.mode("append").parquet(responses_path)
    responses = spark.read.parquet(responses_path)
    counts = dict(responses.groupBy("sentiment_label").count().collect())
    report["errors"] = {
        label: n for label, n in counts.items() if label.startswith(ERROR_PREFIX)
    }
    report["classes"] = {
        label: n for label, n in counts.items() if label not in report["errors"]
    }

    succeeded, _ = split_label_errors(responses)
    written = write_labeled_parquet(succeeded, labeled_path)
    return JobResult(spark.read.parquet(labeled_path) if written else succeeded, report)


def label_stored_posts(
    spark: SparkSession,
    posts_path: str,
    store_path: str,
    service: LabelService,
    earlier_labels_path: str | None = None,
    min_waves: int = 1,
    max_waves: int | None = None,
) -> JobResult:
    """Label usable posts that have no valid label yet, upserting each batch into a label store.

    Posts with a valid label in the store or at ``earlier_labels_path`` are skipped, so the job can
    be interrupted, or limited to ``max_waves`` batches, and resumed. Failed posts are retried on
    the next run.
    """
    posts = usable_posts(read_posts(spark, posts_path))
    if earlier_labels_path:
        posts = with_known_class(posts, read_parquet(spark, earlier_labels_path))
    else:
        posts = posts.withColumn("sentiment_label", F.lit(None).cast("string"))
    posts = materialize(
        posts.withColumnRenamed("sentiment_label", "earlier"), "usable-posts"
    )

    store = label_store(spark, store_path)
    pending = posts.filter(F.isnull("earlier")).select("id_str", "cleaned_text")
    if store.exists():
        already_labeled = store.read_unmerged().filter(
            is_valid_class("sentiment_label")
        )
        pending = materialize(
            pending.join(already_labeled, "id_str", "left_anti"), "pending"
        )
    n_batches = 0
    for batch in islice(label_in_waves(pending, service, min_waves), max_waves):
        store.upsert(
            batch.drop("cleaned_text").withColumn("labeled_at", F.current_timestamp())
        )
        n_batches += 1

    if store.exists():
        posts = posts.join(store.read(), "id_str", "left")
    else:
        posts = posts.withColumn("sentiment_label", F.col("earlier"))
    labeled = posts.select(
        "id_str",
        "cleaned_text",
        F.coalesce("earlier", "sentiment_label").alias("sentiment_label"),
        F.when(F.isnull("earlier"), "new").otherwise("stored").alias("label_source"),
    )
    return JobResult(labeled, {"waves_saved": n_batches})


def separate_failed_labels(
    spark: SparkSession, labels_path: str, output_path: str
) -> JobResult:
    """Write labelled rows partitioned by ``outcome`` (succeeded or failed); return failed rows."""
    labels = read_parquet(spark, labels_path, ["sentiment_label"]).dropna(
        subset="sentiment_label"
    )
    outcome = F.when(is_error("sentiment_label"), "failed").otherwise("succeeded")
    stored = save_table(
        labels.withColumn("outcome", outcome), output_path, partition_by=["outcome"]
    )
    return JobResult(stored.filter(F.col("outcome") == "failed").drop("outcome"))
