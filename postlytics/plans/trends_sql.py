"""DuckDB SQL equivalents of the queries in ``plans.trends``."""

from postlytics.functions.text import WHITE_SPACE, WORD_CHAR_CLASS
from postlytics.plans.shared_sql import (
    CLASS_COUNTS,
    KNOWN_CLASSES,
    LATEST,
    lower,
    utc_day,
)

_HASHTAG_USES_CTE = f"""{LATEST},
uses AS (SELECT id_str, user_id, created_at, unnest(tags) AS hashtag FROM latest)"""

_HASHTAG_EDGES_CTE = f"""{_HASHTAG_USES_CTE},
links AS MATERIALIZED (
    SELECT one.hashtag AS source, other.hashtag AS target, count(*) AS weight
    FROM uses one JOIN uses other ON one.id_str = other.id_str AND one.hashtag <> other.hashtag
    GROUP BY ALL)"""

SENTIMENT_BY_HASHTAG = f"""
WITH {_HASHTAG_USES_CTE}, {KNOWN_CLASSES}
SELECT hashtag, count(*) AS n_posts, {CLASS_COUNTS},
    (n_positive - n_negative) / nullif(count(sentiment_label), 0) AS net_sentiment
FROM uses LEFT JOIN known USING (id_str) GROUP BY hashtag
"""

SENTIMENT_BY_DAY = f"""
WITH {LATEST}, {KNOWN_CLASSES},
days AS (
    SELECT {utc_day("created_at")} AS day, coalesce(lang, 'und') AS lang, count(*) AS n_posts,
        {CLASS_COUNTS}
    FROM latest LEFT JOIN known USING (id_str) GROUP BY 1, 2)
SELECT *, sum(n_positive - n_negative) OVER last_week
    / nullif(sum(n_negative + n_neutral + n_positive) OVER last_week, 0) AS net_sentiment_7d
FROM days
WINDOW last_week AS (PARTITION BY lang ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
"""

REPLY_THREAD_SENTIMENT = f"""
WITH RECURSIVE {LATEST}, {KNOWN_CLASSES},
thread AS (
    SELECT id_str AS root_id, id_str, user_id, 0 AS depth
    FROM latest WHERE reply_to IS NULL OR reply_to NOT IN (SELECT id_str FROM latest)
    UNION ALL
    SELECT root_id, reply.id_str, reply.user_id, depth + 1
    FROM thread JOIN latest reply ON reply.reply_to = thread.id_str),
labeled AS (
    SELECT root_id, user_id, depth, if(depth = 0, known.sentiment_label, NULL) AS root_label,
        if(depth > 0, known.sentiment_label, NULL) AS sentiment_label
    FROM thread LEFT JOIN known USING (id_str))
SELECT root_id, max(root_label) AS root_label, count(*) - 1 AS n_replies,
    count(DISTINCT user_id) AS n_accounts, max(depth) AS depth, {CLASS_COUNTS}
FROM labeled GROUP BY root_id HAVING count(*) > 1
"""

LINK_HOST_COUNTS = rf"""
WITH {LATEST},
links AS (
    SELECT *, {lower("regexp_extract(url, '^[hH][tT][tT][pP][sS]?://([^/?#]*)', 1)")} AS authority
    FROM (SELECT id_str, user_id, unnest(urls) AS url FROM latest))
SELECT authority.regexp_replace('(?s)^.*@', '').regexp_replace(':[0-9]+$', '')
        .regexp_replace('^www\.', '') AS host,
    count(*) AS n_links, count(DISTINCT url) AS n_urls, count(DISTINCT id_str) AS n_posts,
    count(DISTINCT user_id) AS n_accounts
FROM links WHERE host <> '' GROUP BY host
"""

ACCOUNT_ACTIVITY = f"""
WITH {_HASHTAG_USES_CTE},
accounts AS (
    SELECT user_id, count(*) AS n_posts, count(repost_of) AS n_reposts,
        median(gap) / 1e6 AS median_gap_s
    FROM (
        SELECT *, epoch_us(created_at)
            - lag(epoch_us(created_at)) OVER (PARTITION BY user_id ORDER BY created_at) AS gap
        FROM latest)
    GROUP BY user_id),
favourites AS (
    SELECT user_id, count(*) AS n_hashtags, first(hashtag ORDER BY n DESC, hashtag) AS top_hashtag
    FROM (SELECT user_id, hashtag, count(*) AS n FROM uses GROUP BY ALL) GROUP BY user_id)
SELECT user_id, n_posts, n_reposts, coalesce(n_hashtags, 0) AS n_hashtags, top_hashtag, median_gap_s
FROM accounts LEFT JOIN favourites USING (user_id)
"""

MOST_REPOSTED_POSTS = f"""
WITH {LATEST},
originals AS (
    SELECT repost_of AS original_id, count(*) AS n_reposts, count(DISTINCT user_id) AS n_accounts,
        sum(len(hashtags) + len(urls))::BIGINT AS n_entities
    FROM latest WHERE repost_of IS NOT NULL GROUP BY repost_of)
SELECT row_number() OVER (ORDER BY n_reposts DESC, original_id)::INT AS rank, originals.*,
    id_str IS NOT NULL AS is_stored, full_text
FROM originals LEFT JOIN latest ON id_str = original_id QUALIFY rank <= 100
"""

DAILY_TOP_HASHTAGS = f"""
WITH {_HASHTAG_USES_CTE},
days AS (
    SELECT {utc_day("created_at")} AS day, hashtag, count(*) AS n_posts,
        count(DISTINCT user_id) AS n_accounts
    FROM uses GROUP BY ALL)
SELECT own.day,
    row_number() OVER (PARTITION BY own.day ORDER BY own.n_posts DESC, own.hashtag)::INT AS rank,
    own.hashtag, own.n_posts, own.n_accounts, coalesce(earlier.n_posts, 0) AS n_posts_day_before
FROM days own LEFT JOIN days earlier ON earlier.hashtag = own.hashtag AND earlier.day = own.day - 1
QUALIFY rank <= 20
"""

HASHTAG_PAIRS = f"""
WITH {_HASHTAG_EDGES_CTE},
totals AS (SELECT hashtag, count(*) AS n FROM uses GROUP BY hashtag)
SELECT source AS hashtag_a, target AS hashtag_b, weight AS n_posts, a.n AS n_a, b.n AS n_b,
    weight * (SELECT count(DISTINCT id_str) FROM uses) / (a.n * b.n) AS lift
FROM links JOIN totals a ON a.hashtag = source JOIN totals b ON b.hashtag = target
WHERE source < target AND weight >= 2
"""

HASHTAG_CLUSTERS = f"""
WITH RECURSIVE {_HASHTAG_EDGES_CTE},
reached(hashtag, origin) AS (
    SELECT DISTINCT hashtag, hashtag FROM uses
    UNION
    SELECT target, origin FROM reached JOIN links ON source = hashtag
    WHERE weight >= 2 AND origin < target)
SELECT hashtag, min(origin) AS cluster_tag, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY hashtag
"""

HASHTAG_RANK = f"""
WITH RECURSIVE {_HASHTAG_EDGES_CTE},
shares AS MATERIALIZED (
    SELECT source, target, weight / sum(weight) OVER (PARTITION BY source) AS share,
        (SELECT count(DISTINCT source) FROM links) AS n_nodes
    FROM links),
scores(iteration, hashtag, n_neighbors, score) AS (
    SELECT 0, source, count(*), 1 / n_nodes FROM shares GROUP BY source, n_nodes
    UNION ALL
    SELECT iteration + 1, target, count(*), 0.15 / n_nodes + 0.85 * sum(score * share)
    FROM scores JOIN shares ON source = hashtag WHERE iteration < 20
    GROUP BY iteration, target, n_nodes)
SELECT hashtag, n_neighbors, score FROM scores WHERE iteration = 20
"""

HASHTAG_EXTRACTION_AGREEMENT = f"""
WITH {LATEST},
written AS (
    SELECT lang, tags, coalesce(full_text, '').regexp_replace('https?://[^{WHITE_SPACE}]+', '', 'g')
        .regexp_extract_all('#([{WORD_CHAR_CLASS}]+)', 1) AS spellings
    FROM latest),
sets AS (
    SELECT lang, tags, list_distinct(list_transform(spellings, lambda tag: {lower("tag")})) AS found
    FROM written)
SELECT coalesce(lang, 'und') AS lang, count(*) AS n_posts,
    count(*) FILTER (list_sort(tags) = list_sort(found)) AS n_equal,
    sum(len(list_intersect(tags, found)))::BIGINT AS n_both,
    sum(len(found))::BIGINT - n_both AS n_text_only,
    sum(len(tags))::BIGINT - n_both AS n_listed_only
FROM sets GROUP BY 1
"""
