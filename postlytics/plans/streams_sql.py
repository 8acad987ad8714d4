"""DuckDB SQL equivalents of the final tables produced by ``plans.streams``."""

from postlytics.plans.counting_sql import COUNT_MERGE_JOB, ENTITY_COUNT_JOB
from postlytics.plans.evaluation_sql import SELECT_CHECKPOINTS
from postlytics.plans.labeling_sql import CLEAN_AND_LABEL_JOB
from postlytics.plans.shared_sql import FETCHES, LATEST, RECORDS, lower, occurrences

ENTITY_COUNTS_INCREMENTAL = f"""
SELECT token, sum(earlier)::BIGINT AS n_before, sum(added)::BIGINT AS n_added,
    n_before + n_added AS n
FROM (
    SELECT {lower("token")} AS token, n AS earlier, 0 AS added FROM ({COUNT_MERGE_JOB})
    UNION ALL SELECT token, 0, n FROM ({ENTITY_COUNT_JOB}))
GROUP BY token
"""

STREAM_ENTITY_COUNTS = f"""
WITH {RECORDS}
SELECT kind, token, count(*) AS n FROM {occurrences("records")} GROUP BY kind, token
"""

STREAM_CLEAN_AND_LABEL = (
    f"SELECT DISTINCT * FROM ({CLEAN_AND_LABEL_JOB}) WHERE id_str <> ''"
)

STREAM_HASHTAG_WINDOWS = f"""
WITH {FETCHES}
SELECT to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour_start, token AS hashtag,
    count(DISTINCT id_str) AS n_posts
FROM {occurrences("fetches")}
WHERE kind = 'hashtag' AND collected_at <= created_at + INTERVAL 1 HOUR GROUP BY ALL
"""

STREAM_POST_UPSERT = f"""
WITH {LATEST}
SELECT id_str, first_collected_at, collected_at, full_text, repost_count, favorite_count
FROM latest
JOIN (SELECT id_str, min(collected_at) AS first_collected_at FROM posts GROUP BY ALL) USING (id_str)
"""

STREAM_MATCH_LABEL_REPLIES = """
SELECT request.batch_id, count(DISTINCT attempt) AS n_replies, min(received_at) AS first_reply_at,
    n_replies = 0 AS timed_out
FROM label_requests request LEFT JOIN label_replies reply ON reply.batch_id = request.batch_id
    AND received_at BETWEEN sent_at AND sent_at + INTERVAL 10 MINUTES
GROUP BY request.batch_id
"""

STREAM_BEST_CHECKPOINT = f"""
SELECT trial_id, n_reports, last_step, step AS best_step, evaluation_loss AS best_loss,
    checkpoint_dir_name AS best_checkpoint
FROM (
    SELECT trial_id, count(DISTINCT step) AS n_reports, max(step) AS last_step
    FROM training_log GROUP BY trial_id)
LEFT JOIN (SELECT * FROM ({SELECT_CHECKPOINTS}) WHERE rank = 1) USING (trial_id)
"""
