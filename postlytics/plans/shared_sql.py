"""DuckDB expressions and common table expressions shared by the ``*_sql`` modules."""

from postlytics.functions.text import WHITE_SPACE, WORD_CHAR_CLASS

CLASS_LIST = "['Negative', 'Neutral', 'Positive']"


def lower(text: str) -> str:
    """Return SQL for full Unicode lowercasing; DuckDB misses dotted capital I and final sigma."""
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    ignorable = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:’·"
    word_end = f"([{cased}][{ignorable}]*)Σ([{ignorable}]*(?:[^{cased}{ignorable}]|$))"
    dotted = f"replace({text}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted}, '{word_end}', '\1ς\2', 'g'))"


def trim(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def clean(text: str) -> str:
    """Return SQL that applies the post text cleaning rules in sequence."""
    cleaned = lower(text)
    for pattern in (
        f"(http|www)[^{WHITE_SPACE}]+",
        f"@[{WORD_CHAR_CLASS}]*",
        f"[^{WORD_CHAR_CLASS}{WHITE_SPACE}''!?.,]",
    ):
        cleaned = f"regexp_replace({cleaned}, '{pattern}', '', 'g')"
    cleaned = trim(f"regexp_replace({cleaned}, '[{WHITE_SPACE}]+', ' ', 'g')")
    return f"nullif(left(regexp_replace({cleaned}, '^rt ', ''), 1000), '')"


def tokens(text: str) -> str:
    """Return SQL that tokenizes text on whitespace."""
    return f"regexp_extract_all({text}, '[^{WHITE_SPACE}]+')"


def strict_json(text: str) -> str:
    """Return SQL that parses text as strict JSON, yielding null if it is invalid.

    DuckDB's own parser would accept trailing commas and NaN.
    """
    outside_strings = rf"""regexp_replace({text}, '"(\\.|[^"\\])*"', '""', 'g')"""
    nonstandard = rf"regexp_matches({outside_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return f"CASE WHEN json_valid({text}) AND NOT {nonstandard} THEN try_cast({text} AS JSON) END"


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def keyword_label(text: str) -> str:
    """Return SQL that reproduces the stub service's keyword-based sentiment label."""
    words = f"string_split({text}, ' ')"
    return (
        f"CASE WHEN list_contains({words}, 'bad') THEN 'Negative' "
        f"WHEN list_contains({words}, 'good') THEN 'Positive' ELSE 'Neutral' END"
    )


def occurrences(table: str) -> str:
    """Return a subquery that explodes ``hashtags`` and ``urls`` into one row per occurrence."""
    return f"""(SELECT *, {lower("entity")} AS token FROM (
        SELECT *, 'hashtag' AS kind, unnest(hashtags) AS entity FROM {table}
        UNION ALL SELECT *, 'url', unnest(urls) FROM {table}))"""


def _drop_empty_items(values: str) -> str:
    return f"coalesce(list_filter({values}, lambda item: item <> ''), [])"


FETCHES = f"""fetches AS (
    SELECT *,
        {_drop_empty_items("list_transform(entities.hashtags, lambda tag: tag.text)")} AS hashtags,
        {_drop_empty_items("list_transform(entities.urls, lambda link: link.expanded_url)")} AS urls
    FROM posts)"""

LATEST = f"""{FETCHES},
latest AS (
    SELECT *, list_distinct(list_transform(hashtags, lambda tag: {lower("tag")})) AS tags
    FROM fetches
    QUALIFY row_number() OVER (PARTITION BY id_str ORDER BY collected_at DESC) = 1)"""

USABLE_POSTS = f"""{LATEST},
usable AS (
    SELECT * FROM (SELECT *, {clean("full_text")} AS cleaned_text FROM latest)
    WHERE length(cleaned_text) > 20)"""

USABLE_FETCHES = f"""usable AS (
    SELECT * FROM (SELECT *, {clean("full_text")} AS cleaned_text FROM posts)
    WHERE length(cleaned_text) > 20)"""

KNOWN_CLASSES = f"""known AS (
    SELECT id_str, sentiment_label FROM post_labels
    WHERE sentiment_label IN {CLASS_LIST}
    QUALIFY row_number() OVER (
        PARTITION BY id_str ORDER BY labeled_at DESC, sentiment_label) = 1)"""

CLASS_COUNTS = """count(*) FILTER (sentiment_label = 'Negative') AS n_negative,
    count(*) FILTER (sentiment_label = 'Neutral') AS n_neutral,
    count(*) FILTER (sentiment_label = 'Positive') AS n_positive"""

TRAINABLE = f"""trainable AS (
    SELECT * FROM labeled_posts WHERE cleaned_text <> '' AND sentiment_label IN {CLASS_LIST})"""

RECORDS = f"""parsed AS MATERIALIZED (
    SELECT *, {strict_json("trimmed")} AS doc
    FROM (SELECT *, {trim("line")} AS trimmed FROM post_lines)),
records AS (
    SELECT line_id, doc, doc ->> 'id_str' AS id_str, doc ->> 'full_text' AS full_text,
        {_drop_empty_items("doc ->> '$.entities.hashtags[*].text'")} AS hashtags,
        {_drop_empty_items("doc ->> '$.entities.urls[*].expanded_url'")} AS urls
    FROM parsed WHERE json_type(doc) = 'OBJECT')"""

COUNT_LINES = rf"""counted AS (
    SELECT line_id, file_name, fields[1] AS token,
        CASE WHEN len(fields) = 2 AND regexp_full_match(fields[2], '[+-]?[0-9]{{1,15}}')
            THEN try_cast(fields[2] AS BIGINT) END AS n
    FROM (SELECT *, string_split({trim("line")}, chr(9)) AS fields FROM count_lines))"""
