"""DuckDB SQL equivalents of the queries in ``plans.files``."""

from postlytics.plans.entities_sql import POSTS_WITH_BOTH_ENTITIES
from postlytics.plans.shared_sql import COUNT_LINES, RECORDS
from postlytics.plans.text_sql import FREQUENT_TERMS

DUMP_NULL_PROFILE = f"""
WITH {RECORDS}
SELECT field.key AS column_name,
    (SELECT count(*) FROM records) - count(*) FILTER (field.type <> 'NULL') AS n_missing,
    100 - 100 * count(*) FILTER (field.type <> 'NULL') / (SELECT count(*) FROM records) AS null_pct
FROM records, json_each(doc) AS field GROUP BY field.key
"""

DUMP_TEXTS = f"WITH {RECORDS} SELECT id_str, full_text FROM records"

DUMP_FILE_HEALTH = f"""
WITH {RECORDS}
SELECT file_name, count(*) FILTER (json_type(doc) = 'OBJECT') AS n_good, count(*) - n_good AS n_bad
FROM parsed GROUP BY file_name
"""

TEXT_FILE_LINES = "SELECT file_name, line FROM text_lines"

COUNT_FILE_PAIRS = (
    f"WITH {COUNT_LINES} SELECT token, n FROM counted WHERE n IS NOT NULL"
)

CHECKED_LABELED_POSTS = "SELECT * FROM labeled_posts"

SAVED_ENTITY_LIST = f"""
SELECT entity.replace(chr(10), ' ').replace(chr(13), ' ') AS line
FROM (SELECT unnest(hashtags || urls) AS entity FROM ({POSTS_WITH_BOTH_ENTITIES}))
UNION ALL VALUES ('Hashtags:'), (''), ('URLs:')
"""

SAVED_TERM_COUNTS = FREQUENT_TERMS

SAVED_LABELED_POSTS = (
    "SELECT * FROM labeled_posts WHERE NOT starts_with(sentiment_label, 'Error:')"
)
