"""DuckDB reference queries for ``plans.entities``."""

from postlytics.functions.text import WHITE_SPACE, WORD_CHAR_CLASS
from postlytics.plans.shared_sql import COUNT_LINES, FETCHES, lower, occurrences

ENTITY_COUNTS = f"""
WITH {FETCHES}
SELECT token, count(*) AS n FROM {occurrences("fetches")} GROUP BY token
"""

ENTITY_COUNTS_BY_KIND = f"""
WITH {FETCHES}
SELECT kind, token, count(*) AS n FROM {occurrences("fetches")} GROUP BY kind, token
"""

ALL_TIME_ENTITY_COUNTS = f"""
WITH {COUNT_LINES}
SELECT {lower("token")} AS token, sum(n)::BIGINT AS n
FROM (SELECT token, n FROM counted WHERE n IS NOT NULL UNION ALL ({ENTITY_COUNTS})) GROUP BY 1
"""

TOP_ENTITIES = f"""
SELECT row_number() OVER (ORDER BY n DESC, token)::INT AS rank, token, n
FROM ({ENTITY_COUNTS}) QUALIFY rank <= 20
"""

POST_HASHTAGS = f"WITH {FETCHES} SELECT id_str, hashtags FROM fetches"

POST_URLS = f"WITH {FETCHES} SELECT id_str, urls FROM fetches"

FILLED_ENTITY_LISTS = f"""
WITH {FETCHES}
SELECT id_str, if(hashtags = [], ['0'], hashtags) AS hashtags, if(urls = [], ['0'], urls) AS urls
FROM fetches
"""

POSTS_WITH_ENTITIES = f"""
WITH {FETCHES}
SELECT id_str, hashtags, urls FROM fetches WHERE len(hashtags) > 0 OR len(urls) > 0
"""

EXPLODE_ENTITIES = f"""
SELECT id_str, kind, (place - 1)::INT AS pos, entity, {lower("entity")} AS token
FROM (
    SELECT id_str, 'hashtag' AS kind, generate_subscripts(entities.hashtags, 1) AS place,
        unnest(entities.hashtags).text AS entity
    FROM posts
    UNION ALL
    SELECT id_str, 'url', generate_subscripts(entities.urls, 1), unnest(entities.urls).expanded_url
    FROM posts)
WHERE entity <> ''
"""

_LINK = f"'https?://[^{WHITE_SPACE}]+'"

EXTRACT_ENTITIES_FROM_TEXT = f"""
SELECT id_str, kind, (generate_subscripts(found, 1) - 1)::INT AS pos, unnest(found) AS token
FROM (
    SELECT id_str, 'url' AS kind, regexp_extract_all(full_text, {_LINK}) AS found FROM posts
    UNION ALL
    SELECT id_str, 'hashtag',
        regexp_extract_all(regexp_replace(full_text, {_LINK}, '', 'g'), '#([{WORD_CHAR_CLASS}]+)', 1)
    FROM posts)
"""

POSTS_WITH_ANY_ENTITY = f"""
WITH {FETCHES}
SELECT id_str, if(len(hashtags) > 0, hashtags, ['0']) AS hashtags,
    if(len(urls) > 0, urls, ['0']) AS urls,
    len(fetches.hashtags)::INT AS n_hashtags, len(fetches.urls)::INT AS n_urls,
    n_hashtags > 0 AND n_urls > 0 AS has_both
FROM fetches WHERE n_hashtags + n_urls > 0
"""

POSTS_WITH_BOTH_ENTITIES = f"""
WITH {FETCHES}
SELECT id_str, hashtags, urls FROM fetches WHERE len(hashtags) > 0 AND len(urls) > 0
"""

ENTITIES_PER_POST_HISTOGRAM = f"""
WITH sizes AS (
    SELECT unnest(['hashtag', 'url']) AS kind, unnest([len(hashtags), len(urls)]) AS size
    FROM ({POSTS_WITH_BOTH_ENTITIES})),
ranges AS (
    SELECT kind, if(min(size) = max(size), 0.5, 0)::DOUBLE AS slack,
        min(size) - slack AS low, max(size) + slack AS high
    FROM sizes GROUP BY kind),
filled AS (
    SELECT kind, least(49, floor(50 * (size - low) / (high - low)))::INT AS bin, count(*) AS n
    FROM sizes JOIN ranges USING (kind) GROUP BY ALL)
SELECT kind, bin, low + bin * (high - low) / 50 AS bin_low,
    low + (bin + 1) * (high - low) / 50 AS bin_high, coalesce(n, 0) AS n_posts
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN filled USING (kind, bin)
"""

COUNT_ROUTE_COMPARISON = f"""
WITH {FETCHES},
spellings AS (
    SELECT token, entity, count(*) AS everywhere,
        count(*) FILTER (len(hashtags) > 0 AND len(urls) > 0) AS in_both
    FROM {occurrences("fetches")} GROUP BY ALL)
SELECT token, sum(everywhere)::BIGINT AS n_all, sum(in_both)::BIGINT AS n_both,
    count(*) FILTER (in_both > 0) AS n_spellings,
    first(entity ORDER BY in_both DESC, entity) FILTER (in_both > 0) AS top_spelling
FROM spellings GROUP BY token
"""
