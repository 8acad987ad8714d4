"""General helpers for writing column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def top_level_column(name: str) -> Column:
    """Return the top-level column ``name``, quoted so that it may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to floating point."""
    dividend = as_column(dividend)
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def is_number(value: ColumnOrName) -> Column:
    """Return whether the value is neither null nor NaN."""
    return as_column(value).isNotNull() & ~F.isnan(value)


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is finite; false for null and NaN."""
    return is_number(value) & (F.abs(value) != float("inf"))


def count_leaves(value: Column, data_type: DataType) -> Column:
    """Recursively count the non-null leaf values in a nested column of type ``data_type``."""
    zero = F.lit(0).cast("bigint")
    match data_type:
        case StructType():
            return sum(
                (count_leaves(value[f.name], f.dataType) for f in data_type), zero
            )
        case MapType(valueType=item_type):
            return count_leaves(F.map_values(value), ArrayType(item_type))
        case ArrayType(elementType=item_type):
            total = F.aggregate(
                value, zero, lambda acc, item: acc + count_leaves(item, item_type)
            )
            return F.coalesce(total, zero)
    return value.isNotNull().cast("bigint")
