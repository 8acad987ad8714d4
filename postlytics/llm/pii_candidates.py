"""PII span detection: strict matches, candidate matches and feature extraction for candidates."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

from postlytics.llm.boosting import N_BINS

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "birth_date")
CONTEXT_CHARS = 32

# Saved models reference features by index, so bump this on any change to extract_span_features.
FEATURE_VERSION = 1

# Context keywords that indicate each PII kind, and keywords that indicate a non-PII number.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write courriel correo",
    "ip": "ip address host server client login",
    "card": "card visa mastercard amex credit karte carte tarjeta",
    "phone": "phone call tel mobile fax telefon téléphone teléfono",
    "national_id": "ssn social security taxpayer",
    "iban": "iban account bank konto compte cuenta",
    "birth_date": "born birth birthday dob geboren naissance nacimiento",
}
NON_PII_KEYWORDS = (
    "order invoice isbn version release build tracking serial ticket section sku part timestamp "
    "total price published updated"
)


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of code point offsets."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used by card numbers."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(compact_iban: str) -> int:
    """Return the IBAN's mod-97 remainder, which is 1 if its check digits are valid."""
    return (
        int("".join(str(int(char, 36)) for char in compact_iban[4:] + compact_iban[:4]))
        % 97
    )


def _extract_digits(value: str) -> str:
    return _NOT_DIGITS.sub("", value)


def _is_ipv4_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return len(octets) == 4 and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )


def _is_card_number(value: str) -> bool:
    return 13 <= len(digits := _extract_digits(value)) <= 19 and passes_luhn(digits)


_NOT_DIGITS = re.compile(r"[^0-9]+")
_DIGIT_RUNS = re.compile(r"[0-9]+")
_WORDS = re.compile(r"[^\W\d_]+")

_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "email": lambda value: "@" in value,
    "ip": _is_ipv4_address,
    "card": _is_card_number,
    "phone": lambda value: 9 <= len(_extract_digits(value)) <= 15,
    "national_id": lambda value: "001" <= value[:3] < "900",
    "iban": lambda value: iban_remainder(value.replace(" ", "")) == 1,
    "birth_date": lambda value: "1900"
    <= max(_DIGIT_RUNS.findall(value), key=len)
    < "2100",
}

# (*SKIP) avoids retrying inside a run that failed to match. Same matches, but in linear time.
_STRICT_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
STRICT_KINDS = tuple(_STRICT_PATTERNS)

_AT = r"(?: ?(?:@|[\[(]at[\])]) ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_CANDIDATE_PATTERNS = {
    kind: regex.compile(pattern)
    for kind, pattern in {
        "email": rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}"
        rf"[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,8}}",
        "ip": r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])"
        r"|(?<![\w:])[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){1,7}",
        "card": r"(?<![0-9])[0-9]{4}(?:[0-9]{9,15}|(?:[ .-][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})"
        r"(?![0-9])",
        "phone": r"(?<![0-9])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])",
        "national_id": r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])",
        "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        "birth_date": r"(?<![0-9])(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}"
        r"|[0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9])",
    }.items()
}

# Every span contains this pattern and none crosses a newline, so lines without it are skipped.
PREFILTER_PATTERN = r"[0-9@]|[\[(](?:at|dot)[\])]| dot "
_PREFILTER_REGEX = re.compile(PREFILTER_PATTERN)

_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}
_NON_PII_KEYWORD_SET = frozenset(NON_PII_KEYWORDS.split())
_NUMBER_BEFORE = re.compile(r"(?:[0-9][ ()./-]{0,2}|[+(])\Z")
_NUMBER_AFTER = re.compile(r"[ ()./-]{0,2}[0-9]")


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Return the strict spans and the candidate spans. Candidates favour recall and may overlap.

    Strict spans are the leftmost, non-overlapping matches of each strict pattern that pass
    validation: IP octets up to 255, 13 to 19 card digits passing Luhn, 9 to 15 phone digits.
    """
    strict_spans, candidate_spans = [], []
    for start, end in _iter_candidate_lines(text):
        for kind, pattern in _STRICT_PATTERNS.items():
            matches = pattern.finditer(text, start, end)
            strict_spans += [
                Span(kind, *match.span())
                for match in matches
                if _VALIDATORS[kind](match[0])
            ]
        for kind, pattern in _CANDIDATE_PATTERNS.items():
            matches = pattern.finditer(text, start, end, overlapped=True)
            candidate_spans += [Span(kind, *match.span()) for match in matches]
    return strict_spans, candidate_spans


def extract_span_features(text: str, span: Span) -> bytes:
    """Return a candidate's format and context features, one byte each, capped at ``N_BINS - 1``."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARS]
    words_before = _WORDS.findall(before.lower())[-3:]
    digit_groups = _DIGIT_RUNS.findall(value) or [""]
    format_features = (
        *(span.kind == kind for kind in KINDS),
        _VALIDATORS[span.kind](value),
        len(value),
        sum(map(len, digit_groups)),
        len(digit_groups),
        len(digit_groups[0]),
        len(digit_groups[-1]),
        int(digit_groups[0][:1] or 0),
        *map(value.count, " .-/:(+[@"),
        value.count("(") != value.count(")"),
        " dot " in value,
        len(_WORDS.split(value)[-1]) == 0,
    )
    context_features = (
        before[-1:].isalnum(),
        before[-1:] in ("#", "$", "-", "/"),
        after[:1].isalnum(),
        bool(_NUMBER_BEFORE.search(before[-3:])),
        bool(_NUMBER_AFTER.match(after)),
        not _CONTEXT_KEYWORD_SETS[span.kind].isdisjoint(words_before),
        not _NON_PII_KEYWORD_SET.isdisjoint(words_before),
    )
    return bytes(
        min(feature, N_BINS - 1) for feature in format_features + context_features
    )


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while match := _PREFILTER_REGEX.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        yield start, end
