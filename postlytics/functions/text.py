"""Unicode-aware text cleaning and tokenisation.

Spark's ``\\w`` and ``\\s`` match ASCII only, so the character classes are defined explicitly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlytics.functions.columns import ColumnOrName

# Contents of regex character classes: letters, numbers and underscore; Unicode whitespace plus
# the separators U+001C to U+001F; and the five delimiters used by the classic word count.
WORD_CHAR_CLASS = r"\p{L}\p{N}_"
WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
ASCII_WHITE_SPACE = r" \t\n\r\f"

# Every character that WHITE_SPACE matches; the last one is the ideographic space, U+3000.
WHITE_SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Cleaned text is truncated to MAX_CLEANED_LENGTH code points, and is used only if it is longer
# than MIN_USEFUL_LENGTH.
MAX_CLEANED_LENGTH = 1000
MIN_USEFUL_LENGTH = 20

UNKNOWN_LANGUAGE = "und"


def trim_white_space(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE_CHARACTERS))


def clean_text(text: ColumnOrName, max_length: int = MAX_CLEANED_LENGTH) -> Column:
    """Normalise post text for labelling and training; return null if the result is empty.

    Lowercases the text, removes URLs, mentions, all symbols except ``'!?.,`` and a leading repost
    marker, and collapses whitespace to single spaces.
    """
    cleaned = F.regexp_replace(F.lower(text), f"(?:http|www)[^{WHITE_SPACE}]+", "")
    cleaned = F.regexp_replace(
        cleaned, f"@[{WORD_CHAR_CLASS}]+|[^{WORD_CHAR_CLASS}{WHITE_SPACE}'!?.,]", ""
    )
    cleaned = F.trim(F.regexp_replace(cleaned, f"[{WHITE_SPACE}]+", " "))
    cleaned = F.regexp_replace(cleaned, "^rt ", "")
    return F.nullif(F.substring(cleaned, 1, max_length), F.lit(""))


def is_long_enough(
    cleaned: ColumnOrName, longer_than: int = MIN_USEFUL_LENGTH
) -> Column:
    """Return whether the cleaned text is long enough to label; false for null."""
    return F.coalesce(F.length(cleaned) > longer_than, F.lit(False))


def tokenize(
    text: ColumnOrName, lowercase: bool = False, separators: str = WHITE_SPACE
) -> Column:
    """Split on ``separators`` into non-empty tokens, in order; null text gives an empty array."""
    tokens = F.regexp_extract_all(
        F.lower(text) if lowercase else text, F.lit(f"[^{separators}]+"), 0
    )
    return F.coalesce(tokens, F.array())


def tokenize_cleaned_text(cleaned: ColumnOrName) -> Column:
    """Split ``clean_text`` output into the same tokens as ``tokenize``, at a lower cost."""
    return F.coalesce(F.array_remove(F.split(cleaned, " "), ""), F.array())


def language_or_unknown(lang: ColumnOrName = "lang") -> Column:
    """Return the language code, or ``und`` (undetermined) if it is null."""
    return F.coalesce(lang, F.lit(UNKNOWN_LANGUAGE))
