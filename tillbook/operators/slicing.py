"""Range-partition a table into slices of similar size.

A window function processes each window partition in one task, which does not scale for ungrouped
or heavily skewed data. Order-dependent operators therefore run their windows within slices and
propagate one summary row per slice across the boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, get, lit, sort_array, struct, when

from tillbook.functions.columns import column, with_column_no_inline
from tillbook.session import checkpoint_rows, shuffle_partitions

SLICE = "_slice"

_SLICES_PER_TASK = 4
_SAMPLES_PER_BOUNDARY = 25


@dataclass(frozen=True)
class Sliced:
    """A DataFrame with a `SLICE` column that ranges from 0 to `last` in sort key order.

    Even-numbered slices hold the keys between two boundaries. Odd-numbered slices hold a single
    boundary key, so a hot key too large for one task always gets its own slice.
    """

    rows: DataFrame
    last: int

    def reversed(self) -> "Sliced":
        """Return the same slices, numbered in descending key order."""
        return Sliced(self.rows.withColumn(SLICE, self.last - col(SLICE)), self.last)


def assign_range_slices(df: DataFrame, order_by: Sequence[str]) -> Sliced:
    """Assign each row a slice ID, ascending by `order_by` with nulls first.

    Sampling is only used to choose the boundaries, a few per shuffle partition; no rows are dropped.
    """
    sort_key = struct(
        *(column(name).alias(f"k{index}") for index, name in enumerate(order_by))
    )
    num_boundaries = shuffle_partitions(df.sparkSession) * _SLICES_PER_TASK - 1
    boundaries = _sample_range_boundaries(
        df.select(sort_key.alias("key")), num_boundaries
    )

    # Binary search for the number of boundaries below each row's key.
    position = col(SLICE)
    df = df.withColumns({"_key": sort_key, SLICE: lit(0)})
    for bit in reversed(range(num_boundaries.bit_length())):
        candidate = position + (1 << bit)
        is_below_key = get(boundaries, candidate - 1) < col("_key")
        df = df.withColumn(SLICE, when(is_below_key, candidate).otherwise(position))

    is_boundary = get(boundaries, position).eqNullSafe(col("_key")).cast("int")
    return Sliced(
        with_column_no_inline(df, SLICE, position * 2 + is_boundary).drop("_key"),
        last=num_boundaries * 2,
    )


def _sample_range_boundaries(keys_df: DataFrame, max_boundaries: int) -> Column:
    """Return an array of up to `max_boundaries` evenly spaced keys, checkpointed to be stable across scans."""
    sample_size = (max_boundaries + 1) * _SAMPLES_PER_BOUNDARY
    sample_df = keys_df.sample(min(1.0, sample_size / max(keys_df.count(), 1)), seed=0)
    boundaries = F.filter(
        sort_array(collect_list("key")),
        lambda _, index: (index + 1) % _SAMPLES_PER_BOUNDARY == 0,
    )
    return checkpoint_rows(
        sample_df.agg(F.slice(boundaries, 1, max_boundaries).alias("cuts"))
    ).scalar()
