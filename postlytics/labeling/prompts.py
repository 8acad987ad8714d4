"""Build prompts as a DataFrame for inspection or submission to a batch API."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.labeling.protocol import BATCH_SIZE, PROMPT_TEMPLATE
from postlytics.operators.dataset import batch_rows
from postlytics.operators.skew import join_partitioned


def build_label_requests(posts: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Batch deduplicated, cleaned posts into ``(batch_id, ids, prompt)``. Triggers a Spark job."""
    batched = batch_rows(posts.select("id_str", "cleaned_text"), batch_size, ["id_str"])
    return render_prompts(batched).select("batch_id", "ids", "prompt")


def render_request_prompts(requests: DataFrame, posts: DataFrame) -> DataFrame:
    """Apply ``render_prompts`` to logged batches of ``ids``, with text from deduplicated ``posts``.

    Deduplication partitions posts by id, so the join does not reshuffle them. Triggers a Spark job.
    """
    items = requests.select(
        "batch_id", F.posexplode_outer("ids").alias("pos", "id_str")
    )
    texts = posts.select("id_str", "cleaned_text")
    joined = join_partitioned(items, texts, "id_str", "left")
    # Batches span partitions after the join, so partial aggregation would only enlarge the shuffle.
    return render_prompts(joined.repartition("batch_id"))


def render_prompts(items: DataFrame) -> DataFrame:
    """Aggregate each batch into ``(batch_id, ids, n_items, n_skipped, texts_json, prompt)``.

    Rows with null ``cleaned_text`` are skipped. A batch with no remaining rows gets a null prompt.
    """
    item = F.when(
        F.col("cleaned_text").isNotNull(), F.struct("pos", "id_str", "cleaned_text")
    )
    prompt = F.format_string(PROMPT_TEMPLATE, "n_items", "texts_json")
    return (
        items.groupBy("batch_id")
        .agg(
            F.sort_array(F.collect_list(item)).alias("items"),
            F.count("pos").alias("n_rows"),
        )
        .select(
            "batch_id",
            F.col("items.id_str").alias("ids"),
            F.size("items").alias("n_items"),
            (F.col("n_rows") - F.size("items")).cast("int").alias("n_skipped"),
            _to_json_array(F.col("items.cleaned_text")).alias("texts_json"),
        )
        .withColumn("prompt", F.when(F.col("n_items") > 0, prompt))
    )


def _to_json_array(texts: Column) -> Column:
    # to_json only accepts complex types and omits the space between array elements.
    quoted = F.transform(
        texts, lambda text: F.btrim(F.to_json(F.array(text)), F.lit("[]"))
    )
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
