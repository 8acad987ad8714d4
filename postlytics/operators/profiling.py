"""What a table or dump holds: missing values, nested fields, and rows lost along the way."""

from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from postlytics.functions.columns import (
    evaluate_once,
    is_number,
    ratio_or_zero,
    top_level_column,
)
from postlytics.functions.strict_json import json_value
from postlytics.functions.text import trim_white_space
from postlytics.operators.frames import with_column_once

MAX_MISSING_PCT = 50

# How the names of the variant types begin. All others are numbers.
_JSON_TYPE_BY_PREFIX = {
    "OB": "object",
    "AR": "array",
    "ST": "string",
    "BO": "boolean",
    "VO": "null",
}

_TRAVERSAL_STATE_SCHEMA = (
    "struct<pending: array<struct<path: string, type: string, value: variant>>, "
    "found: array<string>>"
)


def null_profile(df: DataFrame) -> DataFrame:
    """``(column_index, column_name, n_rows, n_missing, null_pct)`` per column, in one pass.

    Null and NaN are missing; empty strings and lists are not.
    """
    per_column = [
        F.struct(
            F.lit(index).alias("column_index"),
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(~_is_present(field)).alias("n_missing"),
        )
        for index, field in enumerate(df.schema)
    ]
    return (
        df.agg(F.array(*per_column).alias("columns"))
        .select(F.inline("columns"))
        .withColumn(
            "null_pct", ratio_or_zero(100 * F.col("n_missing"), F.col("n_rows"))
        )
    )


def missing_percentages(df: DataFrame) -> dict[str, float]:
    """Each column's ``null_pct``. This runs a job."""
    rows = null_profile(df).collect() if df.columns else []
    return {row.column_name: row.null_pct for row in rows}


def drop_sparse_columns(
    df: DataFrame,
    max_pct: float = MAX_MISSING_PCT,
    keep: Iterable[str] = (),
    percentages: Mapping[str, float] | None = None,
) -> DataFrame:
    """Drop the columns, other than ``keep``, that are more than ``max_pct`` percent missing.

    This runs a job unless the ``percentages`` are already known.
    """
    percentages = percentages or missing_percentages(df)
    return df.drop(
        *{name for name, pct in percentages.items() if pct > max_pct} - set(keep)
    )


def row_funnel(df: DataFrame, stages: Mapping[str, Column]) -> DataFrame:
    """``(stage_no, stage, n, heavy_loss)``: the rows that pass each filter and all before it.

    ``heavy_loss`` marks a stage that is left with under half the rows of the first.
    """
    passed, counts = F.lit(True), []
    for name, condition in stages.items():
        passed = passed & condition
        counts.append(
            F.struct(F.lit(name).alias("stage"), F.count_if(passed).alias("n"))
        )
    return (
        df.agg(F.array(*counts).alias("stages"))
        .select(F.col("stages")[0]["n"].alias("n_first"), F.posexplode("stages"))
        .select(
            (F.col("pos") + 1).alias("stage_no"),
            "col.*",
            (2 * F.col("col.n") < F.col("n_first")).alias("heavy_loss"),
        )
    )


def json_path_profile(lines: DataFrame) -> DataFrame:
    """``(path, json_type, n_values, n_lines)`` over the values of ``line`` that are JSON objects.

    Each line is parsed once and walked in the JVM. It cannot be nested deeper than it has opening
    brackets, so that number of steps reaches every value.
    """
    trimmed = with_column_once(lines, "line", trim_white_space("line"))
    objects = trimmed.filter(F.col("line").startswith("{"))
    objects = with_column_once(objects, "record", json_value("line")).filter(
        F.isnotnull("record")
    )
    n_brackets = F.regexp_count("line", F.lit(r"[\[{]"))
    walked = with_column_once(
        objects, "found", _nested_paths(F.col("record"), n_brackets)
    )
    mentions = walked.select(
        F.size("found").alias("n_found"),
        F.posexplode(F.concat("found", F.array_distinct("found"))),
    )
    is_value = F.col("pos") < F.col("n_found")
    parts = F.split("col", ":", 2)
    return (
        mentions.groupBy("col")
        .agg(
            F.count_if(is_value).alias("n_values"),
            F.count_if(~is_value).alias("n_lines"),
        )
        .select(
            parts[1].alias("path"), parts[0].alias("json_type"), "n_values", "n_lines"
        )
    )


def _is_present(field: StructField) -> Column:
    column = top_level_column(field.name)
    is_float = isinstance(field.dataType, FloatType | DoubleType)
    return is_number(column) if is_float else column.isNotNull()


def _nested_paths(record: Column, n_levels: Column) -> Column:
    """``type:path`` for every value below a variant, gathered one level at a time."""

    def descend(state: Column, _: Column) -> Column:
        deeper = evaluate_once(
            F.flatten(F.transform(state["pending"], _children)),
            lambda children: F.struct(
                F.filter(children, lambda child: child["type"].isin("object", "array")),
                F.concat(state["found"], F.transform(children, _typed_path)),
            ).cast(_TRAVERSAL_STATE_SCHEMA),
        )
        return F.when(F.size(state["pending"]) > 0, deeper).otherwise(state)

    root = F.struct(F.lit(None), F.lit("object"), record)
    start = F.struct(F.array(root), F.array()).cast(_TRAVERSAL_STATE_SCHEMA)
    return F.aggregate(F.array_repeat(F.lit(0), n_levels), start, descend)["found"]


def _children(node: Column) -> Column:
    def child(path: Column, value: Column) -> Column:
        return F.struct(
            path.alias("path"), _json_type(value).alias("type"), value.alias("value")
        )

    path, value = node["path"], node["value"]
    fields = F.transform(
        F.map_entries(value.cast("map<string, variant>")),
        lambda entry: child(F.concat_ws(".", path, entry["key"]), entry["value"]),
    )
    items = F.transform(
        value.cast("array<variant>"),
        lambda item: child(F.concat(path, F.lit("[]")), item),
    )
    return F.when(node["type"] == "object", fields).otherwise(items)


def _json_type(value: Column) -> Column:
    types = F.create_map(*map(F.lit, chain(*_JSON_TYPE_BY_PREFIX.items())))
    opening = F.coalesce(F.left(F.schema_of_variant(value), F.lit(2)), F.lit("VO"))
    return F.coalesce(F.try_element_at(types, opening), F.lit("number"))


def _typed_path(node: Column) -> Column:
    return F.concat_ws(":", node["type"], node["path"])
