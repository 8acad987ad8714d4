"""Plans that prepare, run and audit calls to the labeling service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.labels import decode_labels, encode_labels, normalize_labels
from postlytics.jobs import labeling, store
from postlytics.labeling import call_log, prompts
from postlytics.labeling.calls import label_texts
from postlytics.labeling.protocol import BATCH_SIZE
from postlytics.labeling.services import configured_service, keyword_service
from postlytics.operators import labels, sentiment
from postlytics.operators.dataset import batch_rows
from postlytics.operators.posts import latest_versions, usable_posts, with_cleaned_text
from postlytics.plans.inputs import export_archive
from postlytics.sources.scratch import materialize, scratch_path
from postlytics.sources.tables import read_table, table_path


def clean_and_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary and labeled posts from the dump, using the stub labeling service."""
    dump = export_archive(spark, data_dir, "post_lines")
    output = scratch_path(spark, "labeling")
    output_paths = f"{output}/labeled", f"{output}/vocabulary"
    return labeling.clean_and_label(spark, dump, *output_paths, keyword_service()).rows


def label_job_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label posts without a valid class, stopping after one wave of batches and then resuming."""
    job_kwargs = {
        "posts_path": table_path(data_dir, "posts"),
        "store_path": scratch_path(spark, "new-labels"),
        "service": keyword_service(),
        "earlier_labels_path": table_path(data_dir, "post_labels"),
    }
    labeling.label_stored_posts(spark, **job_kwargs, min_waves=2, max_waves=1)
    return labeling.label_stored_posts(spark, **job_kwargs).rows.drop("cleaned_text")


def label_with_hosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label all usable posts with the hosted model set in the Spark session config.

    If the executors have no API key, no requests are sent and every post gets an error label
    reporting the missing key.
    """
    posts_path = table_path(data_dir, "posts")
    store_path = scratch_path(spark, "hosted-labels")
    result = labeling.label_stored_posts(
        spark, posts_path, store_path, configured_service(spark)
    )
    return result.rows.drop("label_source")


def dry_run_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label all usable posts with the stub service without saving the results."""
    return label_texts(
        usable_posts(read_table(spark, data_dir, "posts")), keyword_service()
    )


def planned_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post IDs and prompt for each request needed to label all usable posts."""
    posts = materialize(
        usable_posts(read_table(spark, data_dir, "posts")), "usable-posts"
    )
    return prompts.build_label_requests(posts)


def batch_posts_for_labeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each usable post a position in a batch of at most 20 posts."""
    posts = materialize(
        usable_posts(read_table(spark, data_dir, "posts")), "usable-posts"
    )
    return batch_rows(posts, BATCH_SIZE, ["id_str"]).drop("bucket")


def build_label_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the prompt for each logged batch from the latest text of its posts."""
    posts = with_cleaned_text(
        latest_versions(read_table(spark, data_dir, "posts"), "full_text")
    )
    requests = read_table(spark, data_dir, "label_requests")
    return prompts.render_request_prompts(requests, posts).drop("ids")


def parse_label_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged response into one class or error label per post."""
    return call_log.parse_label_responses(*_call_log(spark, data_dir))


def labels_by_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by attempt and label to measure the benefit of retries."""
    parsed = parse_label_replies(spark, data_dir)
    return parsed.groupBy("attempt", "sentiment_label").agg(F.count("*").alias("n"))


def label_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the final label of each requested post under the three-attempt retry policy."""
    return call_log.resolve_final_labels(*_call_log(spark, data_dir))


def label_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert labels from the call log into the existing labels and return the updated store."""
    store_path = scratch_path(spark, "label-store")
    store.create_label_store(spark, table_path(data_dir, "post_labels"), store_path)
    log_paths = table_path(data_dir, "label_requests"), table_path(
        data_dir, "label_replies"
    )
    return store.upsert_labels(spark, *log_paths, store_path).rows


def label_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the labeling service's daily request volume, retries, failures and latency."""
    return call_log.compute_service_health(*_call_log(spark, data_dir))


def failed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training input rows with an error label so they can be retried."""
    _, failed = labels.split_label_errors(read_table(spark, data_dir, "labeled_posts"))
    return failed


def normalized_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored non-error label with its normalized class name."""
    succeeded, _ = labels.split_label_errors(read_table(spark, data_dir, "post_labels"))
    return succeeded.withColumn("normalized_label", normalize_labels("sentiment_label"))


def label_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored label with its class ID (-1 if invalid) and decoded class name."""
    stored_labels = read_table(spark, data_dir, "post_labels")
    encoded = stored_labels.withColumn("label_id", encode_labels("sentiment_label"))
    return encoded.withColumn("class_name", decode_labels("label_id"))


def error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate failed labels from successful ones and count failures per error message."""
    labels_path = table_path(data_dir, "post_labels")
    output = scratch_path(spark, "outcomes")
    return labels.error_distribution(
        labeling.separate_failed_labels(spark, labels_path, output).rows
    )


def label_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable posts without a valid class, and the calls needed to label them, per day."""
    stored_labels = read_table(spark, data_dir, "post_labels")
    return sentiment.label_backlog(
        read_table(spark, data_dir, "posts"), stored_labels, BATCH_SIZE
    )


def _call_log(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    requests = read_table(spark, data_dir, "label_requests")
    return requests, read_table(spark, data_dir, "label_replies")
