"""DuckDB reference queries for ``plans.dataset``."""

from postlytics.plans.shared_sql import (
    CLASS_COUNTS,
    CLASS_LIST,
    TRAINABLE,
    USABLE_POSTS,
    lower,
    tokens,
)


def token_lookup_subquery(table: str) -> str:
    """Build a subquery that explodes ``cleaned_text`` into tokens and joins the vocabulary."""
    return f"""(
    SELECT words.*, entry.token_id, entry.embedding
    FROM (
        SELECT * EXCLUDE pieces, (generate_subscripts(pieces, 1) - 1)::INT AS pos,
            unnest(pieces) AS word
        FROM (SELECT *, {tokens(lower("cleaned_text"))} AS pieces FROM {table})) words
    LEFT JOIN model_vocab known ON known.token = word
    JOIN model_vocab entry ON entry.token = coalesce(known.token, '<UNK>'))"""


TRAINABLE_POSTS = f"WITH {TRAINABLE} SELECT * FROM trainable"

TRAINING_VOCABULARY = f"""
WITH {TRAINABLE}
SELECT token, 1 + row_number() OVER (ORDER BY count(*) DESC, token) AS token_id, count(*) AS n
FROM (SELECT unnest({tokens(lower("cleaned_text"))}) AS token FROM trainable)
GROUP BY token HAVING n >= 2 QUALIFY token_id <= 10001
UNION ALL VALUES ('<PAD>', 0, NULL), ('<UNK>', 1, NULL)
"""

ENCODE_POSTS = f"""
WITH {USABLE_POSTS}
SELECT id_str, list(token_id ORDER BY pos) AS token_ids, count(*)::INT AS length
FROM {token_lookup_subquery("(SELECT id_str, cleaned_text FROM usable)")} GROUP BY id_str
"""

ENCODE_LABELED_POSTS = f"""
WITH {TRAINABLE},
texts AS (SELECT DISTINCT cleaned_text FROM trainable),
encoded AS (
    SELECT cleaned_text, list(token_id ORDER BY pos) AS ids FROM {token_lookup_subquery("texts")} GROUP BY ALL)
SELECT id_str, coalesce(ids, []) AS token_ids, len(token_ids)::INT AS length,
    (list_position({CLASS_LIST}, sentiment_label) - 1)::INT AS label_id
FROM trainable LEFT JOIN encoded USING (cleaned_text)
"""

EMBED_TOKENS = f"SELECT id_str, pos, token_id, embedding FROM {token_lookup_subquery('labeled_posts')}"

LABEL_DISTRIBUTION = """
SELECT sentiment_label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM labeled_posts WHERE NOT starts_with(sentiment_label, 'Error:') GROUP BY sentiment_label
"""

LABEL_CONSISTENCY = f"""
WITH {TRAINABLE}
SELECT cleaned_text, {CLASS_COUNTS},
    CASE greatest(n_negative, n_neutral, n_positive) WHEN n_negative THEN 'Negative'
        WHEN n_neutral THEN 'Neutral' ELSE 'Positive' END AS majority_label,
    greatest(n_negative, n_neutral, n_positive) / count(*) AS agreement
FROM trainable GROUP BY cleaned_text HAVING count(DISTINCT sentiment_label) > 1
"""

TOP_TERMS_BY_SENTIMENT = f"""
WITH {TRAINABLE},
counts AS (
    SELECT sentiment_label, token, count(*) AS n_class,
        (sum(count(*)) OVER (PARTITION BY token) - count(*))::BIGINT AS n_other
    FROM (SELECT sentiment_label, unnest({tokens(lower("cleaned_text"))}) AS token FROM trainable)
    GROUP BY sentiment_label, token),
ratios AS (SELECT *, (n_class + 1) / (n_other + 1) AS ratio FROM counts WHERE n_class >= 2)
SELECT sentiment_label,
    row_number() OVER (PARTITION BY sentiment_label ORDER BY ratio DESC, token)::INT AS rank,
    token, n_class, n_other, ratio
FROM ratios QUALIFY rank <= 20
"""

VOCAB_COVERAGE = f"""
WITH {USABLE_POSTS},
words AS (SELECT id_str, lang, unnest({tokens("cleaned_text")}) AS token FROM usable)
SELECT coalesce(lang, 'und') AS lang, count(DISTINCT id_str) AS n_posts, count(*) AS n_tokens,
    count(*) - count(token_id) AS n_unknown,
    count(DISTINCT token) FILTER (token_id IS NULL) AS n_unknown_terms,
    n_unknown / n_tokens AS unknown_share,
    n_posts - count(DISTINCT id_str) FILTER (token_id IS NOT NULL) AS n_unreadable
FROM words LEFT JOIN model_vocab USING (token) GROUP BY 1
"""
