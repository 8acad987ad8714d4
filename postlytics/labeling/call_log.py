"""Derive labels and service metrics from call logs using only column expressions.

``requests`` has one row per ``batch_id`` with its ``ids``. ``replies`` is keyed by ``batch_id``
and ``attempt``, and may contain duplicate rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType, VariantType

from postlytics.functions.labels import ERROR_PREFIX, NEUTRAL, normalize_labels
from postlytics.functions.strict_json import is_json, json_kind, json_object
from postlytics.functions.text import trim_white_space
from postlytics.functions.times import MICROS_PER_SECOND, utc_day
from postlytics.labeling import protocol
from postlytics.operators.frames import with_column_once
from postlytics.operators.ordering import grouped_median
from postlytics.operators.skew import salted_join
from postlytics.sources.scratch import materialize

_CODE_FENCE_PATTERN = rf"\A{protocol.FENCE_OPEN}|{protocol.FENCE_CLOSE}\z"
_REPLY_SCHEMA = StructType().add(protocol.REPLY_KEY, VariantType())
_LIST_SCHEMA = StructType().add(protocol.REPLY_KEY, ArrayType(StringType()))


def parse_label_responses(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Return ``(batch_id, attempt, pos, id_str, sentiment_label)`` for calls that did not fail."""
    successful_replies = replies.filter(F.col("failure").isNull())
    calls = salted_join(
        successful_replies.select(
            "batch_id", "attempt", "failure", "response"
        ).distinct(),
        requests.select("batch_id", "ids"),
        "batch_id",
    )
    return _explode_post_labels(_with_parsed_reply(calls), "batch_id", "attempt")


def resolve_final_labels(
    requests: DataFrame, replies: DataFrame, max_attempts: int = protocol.MAX_ATTEMPTS
) -> DataFrame:
    """Label each requested post from the first attempt that needs no retry, or else the last."""
    eligible_replies = replies.filter(
        F.col("attempt").between(1, max_attempts)
    ).distinct()
    calls = _with_parsed_reply(
        requests.select("batch_id", "ids").join(eligible_replies, "batch_id", "left")
    )
    is_terminal = F.coalesce(
        ~F.col("failure").isin(*protocol.TRANSIENT_FAILURES),
        F.col("batch_label").isNull(),
    )
    precedence = F.when(is_terminal, F.col("attempt")).otherwise(
        2 * max_attempts + 1 - F.col("attempt")
    )
    call_struct = F.struct(
        "ids",
        "items",
        "batch_label",
        "attempt",
        F.col("received_at").alias("decided_at"),
    )
    final_calls = (
        calls.groupBy("batch_id")
        .agg(F.min_by(call_struct, F.coalesce(precedence, F.lit(0))).alias("call"))
        .select("batch_id", "call.*")
    )
    return _explode_post_labels(
        final_calls, "batch_id", "attempt", "decided_at"
    ).select("batch_id", "pos", "id_str", "sentiment_label", "attempt", "decided_at")


def compute_service_health(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Aggregate batch, retry, call and failure counts and first-reply latency by UTC send date."""
    reply_stats = (
        replies.select("batch_id", "attempt", "received_at", "failure")
        .distinct()
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("n_calls"),
            F.count("failure").alias("n_failures"),
            F.max("attempt").alias("last_attempt"),
            F.min("received_at").alias("answered_at"),
        )
    )
    batch_stats = requests.join(reply_stats, "batch_id", "left").select(
        utc_day("sent_at").alias("day"),
        (F.unix_micros("answered_at") - F.unix_micros("sent_at")).alias("wait"),
        *("n_calls", "n_failures", "last_attempt"),
    )
    batch_stats = materialize(batch_stats, "batches")
    daily_stats = batch_stats.groupBy("day").agg(
        F.count("*").alias("n_batches"),
        F.count_if(F.col("wait").isNull()).alias("n_unanswered"),
        F.count_if(F.col("last_attempt") > 1).alias("n_retried"),
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("n_calls", "n_failures")
        ),
        F.max("wait").alias("longest"),
    )
    return (
        daily_stats.join(grouped_median(batch_stats, "day", "wait"), "day", "left")
        .withColumn("median_wait_s", F.col("median") / MICROS_PER_SECOND)
        .withColumn("max_wait_s", F.col("longest") / MICROS_PER_SECOND)
        .drop("median", "longest")
    )


def _with_parsed_reply(calls: DataFrame) -> DataFrame:
    """Add the parsed reply ``items``, and ``batch_label`` if one label applies to the whole batch."""
    body = F.col("body")
    reply = F.col("reply")
    failure = F.col("failure")
    calls = with_column_once(
        calls,
        "body",
        F.regexp_replace(trim_white_space("response"), _CODE_FENCE_PATTERN, ""),
    )
    calls = with_column_once(
        calls, "reply", json_object(body, _REPLY_SCHEMA, padded=False)
    )
    sentiments = reply[protocol.REPLY_KEY]
    batch_label = (
        F.when(F.col("attempt").isNull(), protocol.CALL_FAILED)
        .when(failure == protocol.BLOCKED, NEUTRAL)
        .when(failure.isNotNull(), F.concat(F.lit(f"{ERROR_PREFIX} "), failure))
        .when(F.size("items") == F.size("ids"), None)
        .when(reply.isNull() & ~is_json(body), protocol.PARSING_FAILED)
        .when(reply.isNull() & body.rlike(r"\A\s*\{"), protocol.LENGTH_MISMATCH)
        .when(sentiments.isNull(), protocol.FORMAT_INVALID)
        .when(
            json_kind(sentiments).isin("ARRAY", "STRING", "OBJECT"),
            protocol.LENGTH_MISMATCH,
        )
        .otherwise(protocol.PARSING_FAILED)
    )
    # A variant cannot hold an object with duplicate keys, so such sentiments make the reply null.
    fallback_items = json_object(body, _LIST_SCHEMA, padded=False)[protocol.REPLY_KEY]
    items = F.when(reply.isNull(), fallback_items).otherwise(
        sentiments.try_cast("array<string>")
    )
    return with_column_once(
        calls.withColumn("items", items), "batch_label", batch_label
    )


def _explode_post_labels(calls: DataFrame, *keep_columns: str) -> DataFrame:
    label = F.coalesce("batch_label", normalize_labels(F.get("items", "pos")))
    posts = calls.select(
        *keep_columns,
        "batch_label",
        "items",
        F.posexplode("ids").alias("pos", "id_str"),
    )
    return posts.select(*keep_columns, "pos", "id_str", label.alias("sentiment_label"))
