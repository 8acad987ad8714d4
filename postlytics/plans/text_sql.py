"""DuckDB SQL equivalents of the queries in ``plans.text``."""

from postlytics.plans.shared_sql import RECORDS, USABLE_FETCHES, clean, tokens

CLEAN_TEXT = f"""
SELECT id_str, {clean("full_text")} AS cleaned_text,
    coalesce(length(cleaned_text) > 20, false) AS long_enough
FROM posts
"""

LONG_ENOUGH_TEXTS = f"WITH {USABLE_FETCHES} SELECT id_str, cleaned_text FROM usable"

RAW_TOKENS = f"SELECT id_str, coalesce({tokens('full_text')}, []) AS tokens FROM posts"

RAW_WORD_COUNTS = f"""
SELECT token, count(*) AS n FROM (SELECT unnest(tokens) AS token FROM ({RAW_TOKENS})) GROUP BY token
"""

TERM_COUNTS = f"""
WITH {USABLE_FETCHES}
SELECT token, count(*) AS n FROM (SELECT unnest({tokens("cleaned_text")}) AS token FROM usable)
GROUP BY token
"""

FREQUENT_TERMS = f"SELECT * FROM ({TERM_COUNTS}) WHERE n >= 2"

TOP_TERMS = f"""
SELECT row_number() OVER (ORDER BY n DESC, token)::INT AS rank, token, n
FROM ({FREQUENT_TERMS}) QUALIFY rank <= 10000
"""

BUILD_VOCAB = f"""
SELECT token, rank::BIGINT + 1 AS token_id, n FROM ({TOP_TERMS})
UNION ALL VALUES ('<PAD>', 0, NULL), ('<UNK>', 1, NULL)
"""

LIMIT_POSTS = f"""
WITH {USABLE_FETCHES}
SELECT id_str, cleaned_text FROM usable ORDER BY id_str, cleaned_text LIMIT 1500
"""

LIMIT_DUMP_POSTS = f"""
WITH {RECORDS}
SELECT id_str, {clean("full_text")} AS cleaned_text FROM records WHERE length(cleaned_text) > 20
ORDER BY id_str NULLS FIRST, cleaned_text LIMIT 1500
"""
