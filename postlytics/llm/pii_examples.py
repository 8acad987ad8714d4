"""Synthetic labelled sentences for training the PII detector when no annotated data is available.

All values are randomly generated. PII values and hard negatives are embedded in filler text, with
or without a preceding context keyword.
"""

import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from postlytics.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    Span,
    iban_remainder,
    passes_luhn,
)
from postlytics.llm.words import STOP_WORDS
from postlytics.sources.scratch import materialize

N_EXAMPLES = 8_000

# Format placeholders: # is any digit, N a digit from 2 to 9, O an octet (0 to 255), H four hex
# digits, W a word, D a day or month and Y a year.
UNAMBIGUOUS_FORMATS = {
    "email": "W@W.com|W.##@W#.W.org|Wé.W@W.fr|W [at] W [dot] com"
    "|W(at)W.net|W at W dot org|W @ W.de",
    "ip": "O.O.O.O|2001:H:H:H:H:H:H:H|2a02:H::H|fe80::H:H",
    "card": "N###############|N###############|4### #### #### ####|N###-####-####-####"
    "|3### ###### #####|################",
    "phone": "+1 (###) N##-####|(N##) N##-####|N##-N##-####|N##.N##.####|+N# ## #### ####"
    "|0N# #### ####|0N ## ## ## ##|0N#/#######|+N##########|1-N##-N##-####|N## N## ####",
    "national_id": "1##-##-####|N##-##-####|0N#-##-####",
    "iban": "AT## #### #### #### ####|GB## TEST #### #### #### ##|ES######################"
    "|FR## #### #### #### #### #### ###",
}
# These formats are labelled as PII only when preceded by a matching context keyword.
CONTEXT_DEPENDENT_FORMATS = {
    "card": "3##############|4############",
    "phone": "N##-####|N#########|N## ### ###|0N#########",
    "national_id": "N########|N## ## ####",
    "birth_date": "D/D/Y|D.D.Y|Y-D-D",
}
HARD_NEGATIVE_FORMATS = (
    "978-#-####-####-#|978##########|1############|vO.O.O.O|O.O.O.O.O|9##.O.4##.O|Y-Y|$N########.##"
    "|N.###.###.###,##|W@#.#.##|W at W.com|## ## ### # ## ###|Y Y Y|Y-D-D D:D|#.########|Y:D"
    "|AB## #### #### ####|X###-##-####|N#################"
)

_EXAMPLE_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
    }
)


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = N_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` and ground-truth ``spans``, deterministic under any partitioning.

    The result is materialized so that downstream tasks need one Python worker instead of two.
    """

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _generate_example(Random(f"{seed}:{row_id}"))
                for row_id in batch["id"].to_pylist()
            ]
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), schema=_EXAMPLE_SCHEMA
            )

    return materialize(
        spark.range(n_examples).mapInArrow(
            generate_batches, from_arrow_schema(_EXAMPLE_SCHEMA)
        ),
        "examples",
    )


def _generate_example(rng: Random) -> tuple[str, list[Span]]:
    format_groups = (
        UNAMBIGUOUS_FORMATS,
        CONTEXT_DEPENDENT_FORMATS,
        {"": HARD_NEGATIVE_FORMATS},
    )
    formats = rng.choices(format_groups, [5, 2, 3])[0]
    kind = rng.choice(list(formats))
    value = "".join(
        _fill_placeholder(char, rng) for char in rng.choice(formats[kind].split("|"))
    )
    keywords = rng.choices(
        ["", CONTEXT_KEYWORDS.get(kind, ""), NON_PII_KEYWORDS], [2, 2, 1]
    )[0]
    if formats is UNAMBIGUOUS_FORMATS:
        is_pii = (
            keywords != NON_PII_KEYWORDS
            or kind in ("email", "iban")
            or value[0] in "+("
        )
    else:
        is_pii = bool(kind) and keywords == CONTEXT_KEYWORDS[kind]
    if is_pii:
        value = _with_check_digits(kind, value, rng)

    context = (
        rng.choice(keywords.split()) + rng.choice([" ", ": ", " is ", " number "])
        if keywords
        else ""
    )
    prefix = _generate_filler_text(rng) + rng.choice(
        [context, context.title(), context.upper()]
    )
    text = (
        prefix
        + value
        + rng.choice([" ", " ", ". ", ", ", "\n"])
        + _generate_filler_text(rng)
    )
    return text, [Span(kind, len(prefix), len(prefix) + len(value))] * is_pii


def _fill_placeholder(placeholder: str, rng: Random) -> str:
    match placeholder:
        case "#":
            return rng.choice(string.digits)
        case "N":
            return rng.choice(string.digits[2:])
        case "O":
            return str(rng.randrange(rng.choice([10, 256, 256])))
        case "H":
            return f"{rng.getrandbits(16):04x}"
        case "W":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        case "D":
            return f"{rng.randint(1, 12):02}"
        case "Y":
            return str(rng.randint(1930, 2025))
    return placeholder


def _with_check_digits(kind: str, value: str, rng: Random) -> str:
    """Set valid check digits on all IBANs and half of card numbers (mistyped cards are still PII)."""
    if kind == "iban":
        zeroed_iban = f"{value[:2]}00{value[4:]}".replace(" ", "")
        return f"{value[:2]}{98 - iban_remainder(zeroed_iban):02}{value[4:]}"
    if kind == "card" and rng.random() < 0.5:
        digits = "".join(filter(str.isdigit, value[:-1]))
        return value[:-1] + next(
            check_digit
            for check_digit in string.digits
            if passes_luhn(digits + check_digit)
        )
    return value


def _generate_filler_text(rng: Random) -> str:
    words = [
        *rng.sample(sorted(STOP_WORDS), 3),
        *(_fill_placeholder("W", rng) for _ in range(3)),
    ]
    return "".join(f"{word} " for word in rng.sample(words, rng.randint(0, len(words))))
