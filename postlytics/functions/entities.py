"""Hashtag and URL extraction from a post's ``entities`` struct or text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlytics.functions.columns import ColumnOrName, as_column
from postlytics.functions.text import WHITE_SPACE, WORD_CHAR_CLASS

HASHTAG = "hashtag"
URL = "url"

_URL_PATTERN = f"https?://[^{WHITE_SPACE}]+"


def extract_raw_hashtags(entities: ColumnOrName = "entities") -> Column:
    """Extract all hashtags, keeping null and empty values in their original positions."""
    return F.coalesce(as_column(entities)["hashtags"]["text"], F.array())


def extract_raw_urls(entities: ColumnOrName = "entities") -> Column:
    """Extract all expanded URLs, keeping null and empty values in their original positions."""
    return F.coalesce(as_column(entities)["urls"]["expanded_url"], F.array())


def extract_hashtags(entities: ColumnOrName = "entities") -> Column:
    """Extract non-empty hashtags, preserving order, case and duplicates; never null."""
    return F.filter(extract_raw_hashtags(entities), lambda value: value != "")


def extract_urls(entities: ColumnOrName = "entities") -> Column:
    """Extract non-empty expanded URLs, preserving order, case and duplicates; never null."""
    return F.filter(extract_raw_urls(entities), lambda value: value != "")


def lowercase_set(values: ColumnOrName) -> Column:
    """Lowercase and deduplicate the elements of an array."""
    return F.array_distinct(F.transform(values, lambda value: F.lower(value)))


def hashtag_set(entities: ColumnOrName = "entities") -> Column:
    """Return the post's distinct lowercased hashtags."""
    return lowercase_set(extract_hashtags(entities))


def fill_empty_entities(values: ColumnOrName, fill_value: str = "0") -> Column:
    """Replace an empty array with ``[fill_value]``."""
    return F.when(F.size(values) > 0, as_column(values)).otherwise(
        F.array(F.lit(fill_value))
    )


def urls_in_text(text: ColumnOrName) -> Column:
    """Extract ``http(s)://`` URLs from the text, each ending at the next whitespace."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(_URL_PATTERN), 0), F.array())


def hashtags_in_text(text: ColumnOrName) -> Column:
    """Extract hashtags from the text without the leading ``#``, ignoring URL fragments."""
    without_urls = F.regexp_replace(text, _URL_PATTERN, "")
    return F.coalesce(
        F.regexp_extract_all(without_urls, F.lit(f"#([{WORD_CHAR_CLASS}]+)"), 1),
        F.array(),
    )


def link_host(url: ColumnOrName) -> Column:
    """Extract the lowercased host without userinfo, port or ``www.``; null for non-HTTP(S) URLs."""
    authority = F.lower(F.regexp_extract(url, r"(?i)\Ahttps?://([^/?#]*)", 1))
    host = F.regexp_replace(
        F.substring_index(authority, "@", -1), r":[0-9]+\z|\Awww\.", ""
    )
    return F.nullif(host, F.lit(""))
