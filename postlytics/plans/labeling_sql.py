"""DuckDB SQL equivalents of the queries in ``plans.labeling``."""

from postlytics.labeling.protocol import PROMPT_TEMPLATE
from postlytics.plans.shared_sql import (
    CLASS_LIST,
    KNOWN_CLASSES,
    LATEST,
    RECORDS,
    USABLE_POSTS,
    clean,
    keyword_label,
    strict_json,
    trim,
    utc_day,
)

CLEAN_AND_LABEL_JOB = f"""
WITH {RECORDS}
SELECT id_str, cleaned_text, {keyword_label("cleaned_text")} AS sentiment_label
FROM (SELECT id_str, {clean("full_text")} AS cleaned_text FROM records)
WHERE length(cleaned_text) > 20
"""

LABEL_JOB_RESUME = f"""
WITH {USABLE_POSTS}, {KNOWN_CLASSES}
SELECT id_str, coalesce(known.sentiment_label, {keyword_label("cleaned_text")}) AS sentiment_label,
    if(known.sentiment_label IS NULL, 'new', 'stored') AS label_source
FROM usable LEFT JOIN known USING (id_str)
"""

DRY_RUN_LABELS = f"""
WITH {USABLE_POSTS}
SELECT id_str, cleaned_text, {keyword_label("cleaned_text")} AS sentiment_label FROM usable
"""

BUILD_LABEL_PROMPTS = f"""
WITH {LATEST},
items AS (
    SELECT batch_id, generate_subscripts(ids, 1) AS pos, unnest(ids) AS id_str FROM label_requests),
texts AS (
    SELECT batch_id, count(*) AS n, string_agg(to_json(cleaned_text), ', ' ORDER BY pos) AS joined
    FROM items JOIN (SELECT id_str, {clean("full_text")} AS cleaned_text FROM latest) USING (id_str)
    WHERE cleaned_text IS NOT NULL GROUP BY batch_id)
SELECT batch_id, coalesce(n, 0)::INT AS n_items, (len(ids) - n_items)::INT AS n_skipped,
    concat('[', joined, ']') AS texts_json, printf('{PROMPT_TEMPLATE}', n, texts_json) AS prompt
FROM label_requests LEFT JOIN texts USING (batch_id)
"""

_CALLS = f"""bodies AS (
    SELECT *, regexp_replace(regexp_replace({trim("response")}, '^```json', ''), '```$', '') AS body
    FROM (SELECT DISTINCT * FROM label_replies) JOIN label_requests USING (batch_id)),
documents AS MATERIALIZED (SELECT *, {strict_json("body")} AS doc FROM bodies),
calls AS (
    SELECT *, json_type(doc, '$.sentiments') AS shape,
        CASE WHEN failure = 'Blocked' THEN 'Neutral'
            WHEN failure IS NOT NULL THEN 'Error: ' || failure
            WHEN doc IS NULL THEN 'Error: Response Parsing Failed'
            WHEN shape IS NULL THEN 'Error: Response Format Invalid'
            WHEN shape NOT IN ('ARRAY', 'VARCHAR', 'OBJECT') THEN 'Error: Response Parsing Failed'
            WHEN shape <> 'ARRAY' OR json_array_length(doc, '$.sentiments') <> len(ids)
                THEN 'Error: Response Length Mismatch' END AS verdict
    FROM documents),
answers AS (
    SELECT *, coalesce(verdict,
        CASE lower({trim("doc ->> ('$.sentiments[' || pos || ']')")})
            WHEN 'negative' THEN 'Negative' WHEN 'positive' THEN 'Positive' ELSE 'Neutral' END
        ) AS sentiment_label
    FROM (SELECT *, (generate_subscripts(ids, 1) - 1)::INT AS pos, unnest(ids) AS id_str
        FROM calls))"""

PARSE_LABEL_REPLIES = f"""
WITH {_CALLS}
SELECT batch_id, attempt, pos, id_str, sentiment_label FROM answers WHERE failure IS NULL
"""

LABELS_BY_ATTEMPT = f"""
SELECT attempt, sentiment_label, count(*) AS n FROM ({PARSE_LABEL_REPLIES}) GROUP BY ALL
"""

LABEL_RETRY_OUTCOMES = f"""
WITH {_CALLS},
deciding AS (
    SELECT batch_id, coalesce(
        min(attempt) FILTER (verdict IS NULL
            OR failure NOT IN ('ResourceExhausted', 'InternalServerError', 'DeadlineExceeded')),
        max(attempt)) AS attempt
    FROM calls WHERE attempt BETWEEN 1 AND 3 GROUP BY batch_id)
SELECT batch_id, pos, id_str, sentiment_label, attempt, received_at AS decided_at
FROM answers JOIN deciding USING (batch_id, attempt)
UNION ALL
SELECT batch_id, (generate_subscripts(ids, 1) - 1)::INT, unnest(ids), 'Error: API Call Failed',
    NULL, NULL
FROM label_requests ANTI JOIN deciding USING (batch_id)
"""

LABEL_STORE_UPSERT = f"""
SELECT * FROM (
    SELECT id_str, sentiment_label, labeled_at FROM post_labels
    UNION ALL SELECT id_str, sentiment_label, decided_at FROM ({LABEL_RETRY_OUTCOMES}))
WHERE id_str IS NOT NULL AND labeled_at IS NOT NULL
    AND (sentiment_label IN {CLASS_LIST} OR starts_with(sentiment_label, 'Error:'))
QUALIFY row_number() OVER (PARTITION BY id_str
    ORDER BY starts_with(sentiment_label, 'Error:'), labeled_at DESC, sentiment_label) = 1
"""

LABEL_SERVICE_HEALTH = f"""
WITH batches AS (
    SELECT batch_id, sent_at, count(attempt) AS calls, count(failure) AS failures,
        max(attempt) > 1 AS retried, (epoch_us(min(received_at)) - epoch_us(sent_at)) / 1e6 AS wait
    FROM label_requests LEFT JOIN (SELECT DISTINCT * FROM label_replies) USING (batch_id)
    GROUP BY batch_id, sent_at)
SELECT {utc_day("sent_at")} AS day, count(*) AS n_batches,
    count(*) FILTER (calls = 0) AS n_unanswered, count(*) FILTER (retried) AS n_retried,
    sum(calls)::BIGINT AS n_calls, sum(failures)::BIGINT AS n_failures,
    median(wait) AS median_wait_s, max(wait) AS max_wait_s
FROM batches GROUP BY day
"""

FAILED_LABELS = (
    "SELECT * FROM labeled_posts WHERE starts_with(sentiment_label, 'Error:')"
)

NORMALIZED_LABELS = f"""
SELECT *, CASE lower({trim("sentiment_label")}) WHEN 'negative' THEN 'Negative'
    WHEN 'positive' THEN 'Positive' ELSE 'Neutral' END AS normalized_label
FROM post_labels WHERE NOT starts_with(sentiment_label, 'Error:')
"""

LABEL_IDS = f"""
SELECT *, (coalesce(list_position({CLASS_LIST}, sentiment_label), 0) - 1)::INT AS label_id,
    if(label_id >= 0, sentiment_label, NULL) AS class_name
FROM post_labels
"""

ERROR_DISTRIBUTION = """
SELECT sentiment_label, count(*) AS n, count(DISTINCT id_str) AS n_posts
FROM post_labels WHERE starts_with(sentiment_label, 'Error:') GROUP BY sentiment_label
"""

LABEL_BACKLOG = f"""
WITH {USABLE_POSTS}, {KNOWN_CLASSES},
states AS (
    SELECT {utc_day("created_at")} AS day, length(cleaned_text) AS length,
        id_str IN (SELECT id_str FROM known) AS labeled,
        id_str IN (SELECT id_str FROM post_labels) AS tried
    FROM usable)
SELECT day, count(*) FILTER (labeled) AS n_labeled,
    count(*) FILTER (tried AND NOT labeled) AS n_failed, count(*) FILTER (NOT tried) AS n_untried,
    sum(if(labeled, 0, length))::BIGINT AS chars_to_send,
    (n_failed + n_untried + 19) // 20 AS calls_needed
FROM states GROUP BY day
"""
