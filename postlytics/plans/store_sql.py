"""DuckDB SQL equivalents of the queries in ``plans.store``."""

from postlytics.plans.shared_sql import CLASS_LIST, LATEST, RECORDS, clean

POST_STORE_INGEST = f"""
WITH {RECORDS}
SELECT id_str, try_strptime(doc ->> 'created_at', '%a %b %d %H:%M:%S %z %Y') AS created_at,
    (doc ->> '$.user.id')::BIGINT AS user_id, full_text, doc ->> 'lang' AS lang, hashtags, urls
FROM records WHERE id_str <> ''
"""

POST_STORE_UPSERT = f"""
WITH {LATEST}, {RECORDS},
updates AS (
    SELECT * FROM records WHERE id_str <> ''
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id_str))
SELECT id_str, full_text, lang, repost_count, favorite_count, 'kept' AS outcome
FROM latest ANTI JOIN updates USING (id_str)
UNION ALL
SELECT id_str, full_text, doc ->> 'lang', (doc ->> 'repost_count')::BIGINT,
    (doc ->> 'favorite_count')::BIGINT,
    CASE WHEN id_str IN (SELECT id_str FROM posts) THEN 'updated' ELSE 'inserted' END
FROM updates
"""

DUMP_SCHEMA_PROFILE = f"""
WITH RECURSIVE {RECORDS},
nodes AS (
    SELECT line_id, NULL::VARCHAR AS path, doc AS node FROM records
    UNION ALL
    SELECT line_id,
        CASE WHEN json_type(node) = 'ARRAY' THEN nodes.path || '[]'
            ELSE concat_ws('.', nodes.path, child.key) END,
        child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY'))
SELECT path,
    CASE coalesce(json_type(node), 'NULL') WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
        ELSE 'number' END AS json_type,
    count(*) AS n_values, count(DISTINCT line_id) AS n_lines
FROM nodes WHERE path IS NOT NULL GROUP BY ALL
"""

DUMP_BAD_LINES = f"""
WITH {RECORDS}
SELECT line_id, file_name,
    CASE WHEN trimmed = '' THEN 'blank' WHEN doc IS NULL THEN 'invalid_json'
        ELSE 'not_object' END AS reason,
    line
FROM parsed ANTI JOIN records USING (line_id)
"""

_PRESENCE = """presence AS (
    SELECT column_name, n_present, (SELECT count(*) FROM posts) AS n_rows,
        row_number() OVER () AS place
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM posts) ON COLUMNS(*)
        INTO NAME column_name VALUE n_present))"""

NULL_PROFILE = f"""
WITH {_PRESENCE}
SELECT column_name, n_rows - n_present AS n_missing, 100 * n_missing / n_rows AS null_pct
FROM presence
"""

DROP_SPARSE_COLUMNS = f"""
WITH {_PRESENCE}
SELECT column_name, (row_number() OVER (ORDER BY place) - 1)::INT AS column_index, n_rows, n_present
FROM presence WHERE 2 * n_present >= n_rows
"""

ROW_FUNNEL = f"""
WITH {RECORDS},
cleaned AS (SELECT full_text, {clean("full_text")} AS cleaned_text FROM records),
stages(job, stage_no, stage, n) AS (
    SELECT 'clean', 1, 'lines', count(*) FROM post_lines
    UNION ALL SELECT 'clean', 2, 'objects', count(*) FROM cleaned
    UNION ALL SELECT 'clean', 3, 'has_text', count(full_text) FROM cleaned
    UNION ALL SELECT 'clean', 4, 'cleaned', count(cleaned_text) FROM cleaned
    UNION ALL SELECT 'clean', 5, 'long_enough', count(*) FROM cleaned
        WHERE length(cleaned_text) > 20
    UNION ALL SELECT 'train', 1, 'loaded', count(*) FROM labeled_posts
    UNION ALL SELECT 'train', 2, 'has_text', count(*) FROM labeled_posts WHERE cleaned_text <> ''
    UNION ALL SELECT 'train', 3, 'has_class', count(*) FROM labeled_posts
        WHERE cleaned_text <> '' AND sentiment_label IN {CLASS_LIST})
SELECT *, 2 * n < max(n) OVER (PARTITION BY job) AS heavy_loss FROM stages
"""
