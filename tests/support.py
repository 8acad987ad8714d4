"""Shared test helpers."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats to nine digits."""
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(
        actual.schema, expected.schema, strict=True
    ):
        assert _type_name(actual_field.type) == _type_name(
            expected_field.type
        ), actual_field.name
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert _values_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def evaluate(
    spark: SparkSession, column_fn: Callable, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to ``values`` and return the results in input order."""
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    """Read a Parquet table's rows without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_part_lines(directory: Path) -> list[str]:
    """Read the lines of a directory's part files in filename order."""
    text = "".join(
        part.read_bytes().decode() for part in sorted(directory.glob("part-*"))
    )
    return text.split("\n")[:-1]


def write_lines(path: Path, *lines: str) -> str:
    """Write a text file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path.parent)


@contextmanager
def reported_cores(spark: SparkSession, n_cores: int) -> Iterator[None]:
    """Temporarily set Spark's default parallelism to simulate a cluster with ``n_cores`` cores."""
    jvm_conf = spark.sparkContext._jsc.sc().conf()
    jvm_conf.set("spark.default.parallelism", str(n_cores))
    try:
        assert spark.sparkContext.defaultParallelism == n_cores
        yield
    finally:
        jvm_conf.remove("spark.default.parallelism")


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*table.to_pydict().values(), strict=True), key=_sort_key)


def _sort_key(value):
    if isinstance(value, tuple | list):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.6g}"))
    if isinstance(value, datetime):
        return 1, value.timestamp()
    return (0, 0) if value is None else (1, value)


def _values_close(mine, theirs) -> bool:
    if mine == theirs:
        return True
    if isinstance(mine, tuple | list) and isinstance(theirs, tuple | list):
        return len(mine) == len(theirs) and all(map(_values_close, mine, theirs))
    if isinstance(mine, float) and isinstance(theirs, float):
        both_nan = math.isnan(mine) and math.isnan(theirs)
        return both_nan or math.isclose(mine, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return False
