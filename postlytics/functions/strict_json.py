"""Strict parsing of text that must be exactly one RFC 8259 JSON value.

Spark's parsers stop after the first value and ignore the rest, so they accept concatenated records
or a response with trailing text. To detect this, the text is wrapped in a JSON array alongside a
sentinel: its own hash, which it cannot contain. The sentinel is parsed at the expected index only
if the text was one complete value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from postlytics.functions.columns import ColumnOrName, as_column, evaluate_once
from postlytics.functions.text import trim_white_space

_SENTINEL_FIELD = "__seal"
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def json_value(text: ColumnOrName) -> Column:
    """Parse the text as a variant, or return null if it is not exactly one JSON value."""
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    return evaluate_once(
        F.try_parse_json(wrapped),
        lambda items: F.when(
            F.try_variant_get(items, "$[1]", "bigint") == sentinel,
            F.try_variant_get(items, "$[0]", "variant"),
        ),
    )


def is_json(text: ColumnOrName) -> Column:
    """Return whether the text is one JSON value. Unlike a variant, this allows duplicate keys."""
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    return F.get(F.from_json(wrapped, "array<string>", _STRICT_OPTIONS), 1).eqNullSafe(
        sentinel
    )


def json_kind(value: Column) -> Column:
    """Return a variant's type: ``OBJECT``, ``ARRAY``, ``STRING``, ``BOOLEAN``, ``VOID`` or numeric."""
    return F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)


def json_object(text: ColumnOrName, schema: StructType, padded: bool = True) -> Column:
    """Parse the text with ``schema``, or return null if it is not exactly one JSON object.

    With ``padded``, any Unicode whitespace may surround the object, not just JSON whitespace.

    Well-formed records need one streaming parse that skips undeclared fields. The rest fall back to
    a full parse, which distinguishes malformed JSON from non-JSON whitespace or a type mismatch.
    """
    text = as_column(text)
    value = (
        evaluate_once(trim_white_space(text), json_value)
        if padded
        else json_value(text)
    )
    fallback = F.try_variant_get(value, "$", f"struct<{schema.toDDL()}>")
    return F.coalesce(_parse_typed_object(text, schema), fallback)


def _parse_typed_object(text: Column, schema: StructType) -> Column:
    sentinel = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":'), F.xxhash64(text).cast("string"), F.lit("}")
    )
    prefix, comma, suffix = map(F.lit, ('{"items":[', ",", "]}"))
    wrapped = evaluate_once(
        sentinel, lambda x: F.concat(prefix, x, comma, text, comma, x, suffix)
    )
    item_schema = StructType([*schema.fields, StructField(_SENTINEL_FIELD, LongType())])
    envelope_schema = (
        StructType().add("items", ArrayType(item_schema)).add("corrupt", StringType())
    )

    def unwrap(parsed: Column) -> Column:
        leading, record, trailing = (
            F.get(parsed["items"], index) for index in range(3)
        )
        is_valid = parsed["corrupt"].isNull() & (
            trailing[_SENTINEL_FIELD] == leading[_SENTINEL_FIELD]
        )
        return F.when(is_valid, record.dropFields(_SENTINEL_FIELD))

    return evaluate_once(F.from_json(wrapped, envelope_schema, _STRICT_OPTIONS), unwrap)
