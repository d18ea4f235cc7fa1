"""Helpers for safe column references and missing-value handling."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    isnan,
    lit,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    VariantType,
)


def quoted(name: str) -> str:
    """Return `name` as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column `name`, even if the name contains dots or spaces."""
    return col(quoted(name))


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the `names` that are columns of `df`, in the order given."""
    available_columns = set(df.columns)
    return [name for name in names if name in available_columns]


def is_missing(df: DataFrame, name: str) -> Column:
    """Return true where the column is null or, for floating-point columns, NaN."""
    value = column(name)
    if isinstance(df.schema[name].dataType, (FloatType, DoubleType)):
        return value.isNull() | isnan(value)
    return value.isNull()


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN with null so that aggregates skip both."""
    return when(~is_missing(df, name), column(name))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND; return true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR; return false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def is_true(condition: Column) -> Column:
    """Treat a null `condition` as false, so that its negation is its exact complement."""
    return condition.eqNullSafe(True)


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in the order given."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def with_column_no_inline(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column while preventing its expensive expression from being inlined downstream.

    Catalyst inlines a plain projection into the filters and join keys above it, but does not
    inline a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def to_sortable(df: DataFrame, name: str) -> Column:
    """Return the column, serialized to JSON if its type is not orderable."""
    return (
        column(name)
        if _is_orderable(df.schema[name].dataType)
        else to_json(column(name))
    )


def _is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_orderable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_orderable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))
