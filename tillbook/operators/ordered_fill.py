"""Forward and backward fills that stay parallel on heavily skewed or ungrouped data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    first,
    last,
    lead,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tillbook.functions.columns import column, existing_columns, nan_to_null
from tillbook.operators.dedup import first_per_key
from tillbook.operators.slicing import SLICE, Sliced, assign_range_slices


def fill_forward(
    rows: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Fill each missing value with the nearest preceding non-missing value in its group.

    Rows are sorted by `order_by`, nulls first. Rows with the same sort key do not fill each other,
    and the greatest of their values is carried forward, so the result does not depend on input
    order. A missing value with no preceding value becomes null.
    """
    return _fill_in_order(rows, columns, order_by, partition_by, backward=False)


def fill_backward(
    rows: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Like `fill_forward`, but use the nearest following non-missing value."""
    return _fill_in_order(rows, columns, order_by, partition_by, backward=True)


def _fill_in_order(
    rows: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    partition_by: Sequence[str],
    backward: bool,
) -> DataFrame:
    if not order_by:
        raise ValueError("A forward or backward fill needs order_by columns")
    columns = existing_columns(rows, columns)
    if not columns:
        return rows

    sort_key = [*partition_by, *order_by]
    sliced = assign_range_slices(rows, sort_key)
    fill_order = [column(name).asc() for name in sort_key]
    reverse_order = [column(name).desc() for name in sort_key]
    if backward:
        sliced, fill_order, reverse_order = sliced.reversed(), reverse_order, fill_order
    group_key = struct(*map(column, partition_by)) if partition_by else lit(0)

    # An odd-numbered slice holds a single sort key. Its rows never fill each other, so they can be
    # salted by input partition to avoid skew.
    salt = when(col(SLICE) % 2 == 1, spark_partition_id()).otherwise(0)
    slice_window = Window.partitionBy(SLICE, "_spread", *map(column, partition_by))

    values = [nan_to_null(rows, name) for name in columns]
    # Safe to broadcast: one row per slice, and the number of slices does not depend on the data.
    boundary_df = broadcast(
        _get_slice_boundary_values(sliced, group_key, values, reverse_order)
    )
    joined_df = sliced.rows.withColumn("_spread", salt).join(boundary_df, SLICE, "left")
    fill_exprs = {}
    for index, (name, value) in enumerate(zip(columns, values)):
        carried = col(f"_carried_{index}")
        # Missing values sort first among ties, so their frame only has values from earlier sort keys.
        fill_window = slice_window.orderBy(*fill_order, value.asc()).rowsBetween(
            Window.unboundedPreceding, 0
        )
        fill_exprs[name] = coalesce(
            last(value, ignorenulls=True).over(fill_window),
            when(carried["group"] == group_key, carried["value"]),
        )
    return joined_df.withColumns(fill_exprs).select(*map(column, rows.columns))


def _get_slice_boundary_values(
    sliced: Sliced,
    group_key: Column,
    values: Sequence[Column],
    reverse_order: Sequence[Column],
) -> DataFrame:
    """Return, per slice and column, the last non-missing value in preceding slices and its group key.

    Each row is exploded once per non-missing column, so a single scan covers all columns.
    """
    column_indices = array(
        *(when(value.isNotNull(), index) for index, value in enumerate(values))
    )
    masked_values = [
        when(col("_column") == index, value) for index, value in enumerate(values)
    ]
    exploded_df = sliced.rows.withColumn("_column", explode(column_indices)).filter(
        col("_column").isNotNull()
    )
    sort_order = [*reverse_order, *(value.desc() for value in masked_values)]
    last_rows_df = first_per_key(
        exploded_df, [SLICE, "_column"], sort_order, few_keys=True
    )

    next_slice = lead(SLICE, default=sliced.last + 1).over(
        Window.partitionBy("_column").orderBy(SLICE)
    )
    fill_ranges_df = last_rows_df.withColumn(
        "_reached", sequence(col(SLICE) + 1, next_slice)
    )
    carried = (
        when(v.isNotNull(), struct(group_key.alias("group"), v.alias("value")))
        for v in masked_values
    )
    return (
        fill_ranges_df.withColumn(SLICE, explode("_reached"))
        .groupBy(SLICE)
        .agg(
            *(
                first(c, ignorenulls=True).alias(f"_carried_{index}")
                for index, c in enumerate(carried)
            )
        )
    )
