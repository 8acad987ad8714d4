"""Readers for JSON Lines dumps of posts.

Dumps are read as text and parsed strictly so that jobs can account for every line. Spark's JSON
reader would drop blank lines, explode arrays and accept the first of two concatenated records.
"""

import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructType

from postlytics.functions.strict_json import json_object, json_value
from postlytics.functions.text import trim_white_space
from postlytics.operators.frames import with_column_once
from postlytics.sources.lines import scan_text
from postlytics.sources.tables import require_non_empty

ENTITIES_SCHEMA = (
    StructType()
    .add("hashtags", ArrayType(StructType().add("text", StringType())))
    .add("urls", ArrayType(StructType().add("expanded_url", StringType())))
)
POST_SCHEMA = (
    StructType()
    .add("id_str", StringType())
    .add("created_at", StringType())
    .add("user", StructType().add("id", LongType()))
    .add("full_text", StringType())
    .add("lang", StringType())
    .add("entities", ENTITIES_SCHEMA)
    .add("reposted_status", StructType().add("id_str", StringType()))
    .add("repost_count", LongType())
    .add("favorite_count", LongType())
)


def project_post_schema(*field_names: str) -> StructType:
    """Project ``POST_SCHEMA`` to the given fields so that the parser skips the rest."""
    return StructType([POST_SCHEMA[name] for name in field_names])


def parse_lines(lines: DataFrame, schema: StructType = POST_SCHEMA) -> DataFrame:
    """Parse ``line`` into a ``record`` struct, null unless the line is exactly one JSON object."""
    return with_column_once(lines, "record", json_object("line", schema))


def select_valid_records(parsed: DataFrame) -> DataFrame:
    """Select successfully parsed records, expanding their fields into top-level columns."""
    return parsed.filter(F.col("record").isNotNull()).select("record.*")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that did not parse as JSON objects, each with a rejection ``reason``."""
    return (
        parsed.filter(F.isnull("record"))
        .withColumn("reason", rejection_reason())
        .drop("record")
    )


def rejection_reason() -> Column:
    """Classify a parsed line as ``blank``, ``not_object`` or ``invalid_json``; null if valid."""
    trimmed = trim_white_space("line")
    return (
        F.when(F.col("record").isNotNull(), None)
        .when(trimmed == "", "blank")
        .when(json_value(trimmed).isNotNull(), "not_object")
        .otherwise("invalid_json")
    )


def scan_json_tolerant(
    spark: SparkSession, path: str, schema: StructType = POST_SCHEMA
) -> DataFrame:
    """Read every line as ``(file_name, line, record)``, including malformed lines.

    Filter the result with ``select_valid_records`` or ``bad_lines``.
    """
    return parse_lines(scan_text(spark, path), schema)


def scan_json_projected(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a dump's valid records projected to ``schema``, raising if there are none."""
    records = select_valid_records(scan_json_tolerant(spark, path, schema))
    return require_non_empty(records, f"no JSON records in {path}")


def scan_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump's valid records, inferring their full nested schema in an extra pass."""
    schema = infer_schema(spark, path)
    if not schema:
        return select_valid_records(
            scan_json_tolerant(spark, path, project_post_schema("id_str"))
        ).select()
    record = F.col("record").cast(deduplicate_field_names(schema))
    return select_valid_records(scan_json_tolerant(spark, path, schema).select(record))


def deduplicate_field_names(data_type: DataType) -> DataType:
    """Recursively add a numeric suffix to field names that repeat an earlier one, ignoring case."""
    if isinstance(data_type, ArrayType):
        return ArrayType(deduplicate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    name_counts = Counter()
    renamed_schema = StructType()
    for field in data_type:
        name_counts[field.name.lower()] += 1
        occurrence = name_counts[field.name.lower()]
        name = field.name if occurrence == 1 else f"{field.name}#{occurrence}"
        renamed_schema.add(name, deduplicate_field_names(field.dataType))
    return renamed_schema


def infer_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the merged schema of all JSON objects in a dump. Triggers a Spark job.

    All-null and mixed-type fields become strings, and objects that are always empty become maps.
    """
    lines = with_column_once(
        scan_text(spark, path), "trimmed", trim_white_space("line")
    )
    object_lines = lines.filter(F.col("trimmed").startswith("{"))
    (variant_ddl,) = object_lines.agg(
        F.schema_of_variant_agg(json_value("trimmed"))
    ).first()
    if not variant_ddl.startswith("OBJECT") or variant_ddl == "OBJECT<>":
        return StructType()
    type_mapping = {
        "OBJECT<>": "MAP<STRING, STRING>",
        "OBJECT": "STRUCT",
        "VOID": "STRING",
        "VARIANT": "STRING",
    }
    # Field names are backtick-quoted or followed by a colon, and must not be rewritten.
    token_pattern = r"`[^`]*`|OBJECT<>|\w+:?"
    return StructType.fromDDL(
        re.sub(
            token_pattern,
            lambda match: type_mapping.get(match[0], match[0]),
            variant_ddl,
        )
    )
