"""DuckDB reference queries for ``plans.counting``."""

from postlytics.plans.entities_sql import ENTITY_COUNTS_BY_KIND
from postlytics.plans.shared_sql import COUNT_LINES, RECORDS, occurrences, tokens

ENTITY_COUNT_JOB = f"""
WITH {RECORDS}
SELECT token, count(*) AS n FROM {occurrences("records")} GROUP BY token
"""

WORD_COUNT_JOB = r"""
SELECT token, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]')) AS token FROM text_lines)
WHERE token <> '' GROUP BY token
"""

ENTITY_LIST_JOB = f"""
WITH {RECORDS}
SELECT word AS token, count(*) AS n
FROM (
    SELECT unnest({tokens("entity")}) AS word FROM {occurrences("records")}
    WHERE len(hashtags) > 0 AND len(urls) > 0)
GROUP BY word
"""

ENTITY_FILES_BY_KIND_JOB = ENTITY_COUNTS_BY_KIND

COUNT_MERGE_JOB = f"""
WITH {COUNT_LINES}
SELECT token, sum(n)::BIGINT AS n FROM counted WHERE n IS NOT NULL GROUP BY token
"""

COUNT_FILES_STRICT_CHECK = f"""
WITH {COUNT_LINES}
SELECT file_name, count(*) AS n_lines, count(*) - count(n) AS n_bad,
    min(line_no) FILTER (n IS NULL) AS first_bad_line, n_bad = 0 AS accepted,
    CASE WHEN n_bad = 0 THEN sum(n)::BIGINT END AS total
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no FROM counted)
GROUP BY file_name
"""
