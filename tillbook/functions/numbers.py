"""Arithmetic helpers that preserve decimal precision and handle division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, call_function, coalesce, lit, nullif, try_divide
from pyspark.sql.types import DataType, DecimalType, IntegralType

_MAX_PRECISION = 38


def widen_decimal(value: Column, data_type: DataType) -> Column:
    """Cast `value` to maximum precision with the scale of `data_type`; no-op for non-decimals."""
    if isinstance(data_type, DecimalType):
        return value.cast(DecimalType(_MAX_PRECISION, data_type.scale))
    return value


def sum_or_zero(amount: Column, data_type: DataType) -> Column:
    """Aggregate `amount` to its sum, or 0 if it has no non-null values."""
    return widen_decimal(coalesce(F.sum(amount), lit(0)), data_type)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if `denominator` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def typed_mean(value: Column, data_type: DataType) -> Column:
    """Aggregate `value` to its mean, preserving the column's data type.

    Integers are truncated toward zero and decimals are rounded half away from zero. Both use the
    exact sum to avoid the double rounding of `avg` followed by a cast.
    """
    count = nullif(F.count(value), lit(0))
    if isinstance(data_type, IntegralType):
        mean = call_function("div", F.sum(value.cast("decimal(20,0)")), count)
    elif isinstance(data_type, DecimalType):
        mean = F.sum(value) / count
    else:
        mean = avg(value)
    return mean.cast(data_type)
