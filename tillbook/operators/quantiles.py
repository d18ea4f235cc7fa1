"""Exact and approximate quantiles that never collect a group's values in a single task."""

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    greatest,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)

from tillbook.functions.columns import any_of, column, is_missing
from tillbook.operators.joins import join_on_keys
from tillbook.operators.slicing import SLICE
from tillbook.session import checkpoint_rows


def exact_quantiles(
    df: DataFrame,
    value_column: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Return one row per `by` group, with a column per named quantile and an optional `count_as` count.

    Uses the nearest-rank method without interpolation: quantile q of n non-missing values is the
    value at ascending rank ceil(q * n). Spark's `percentile` holds all of a group's distinct values
    in one task's memory. This function instead range-partitions the value counts into slices and
    sorts only the slices that contain a target rank.
    """
    group_cols = [column(name) for name in by]
    value_counts = checkpoint_rows(
        df.filter(~is_missing(df, value_column))
        .groupBy(*group_cols, column(value_column))
        .agg(count("*").alias("_rows"))
        .repartitionByRange(*group_cols, column(value_column))
        .withColumn(SLICE, spark_partition_id())
    )

    # These windows process only one row per group and slice.
    group_window = Window.partitionBy(*group_cols)
    target_ranks = {
        name: greatest(ceil(col("_total") * lit(Decimal(str(quantile)))), lit(1))
        for name, quantile in quantiles.items()
    }
    target_slices = (
        value_counts.groupBy(*group_cols, SLICE)
        .agg(F.sum("_rows").alias("_size"))
        .withColumn("_through", F.sum("_size").over(group_window.orderBy(SLICE)))
        .withColumn("_total", F.sum("_size").over(group_window))
        .withColumn("_before", col("_through") - col("_size"))
        .filter(
            any_of(
                r.between(col("_before") + 1, col("_through"))
                for r in target_ranks.values()
            )
        )
    )

    slice_window = Window.partitionBy(*group_cols, SLICE).orderBy(column(value_column))
    aggregates = [
        F.min(when(col("_reached") >= rank, column(value_column))).alias(name)
        for name, rank in target_ranks.items()
    ]
    if count_as:
        aggregates.append(F.max("_total").alias(count_as))
    return (
        join_on_keys(
            value_counts, target_slices, [*by, SLICE], "inner", null_matches=True
        )
        .withColumn("_reached", col("_before") + F.sum("_rows").over(slice_window))
        .groupBy(*group_cols)
        .agg(*aggregates)
    )


def lower_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact lower median of each column per `by` group in a single scan."""
    column_types = {name: df.schema[name].dataType for name in columns}

    def build_unpivot_struct(target_column: str) -> Column:
        # Column types differ, so the struct has a field per column and populates only the target.
        fields = (
            (
                column(name) if name == target_column else lit(None).cast(data_type)
            ).alias(name)
            for name, data_type in column_types.items()
        )
        return struct(
            lit(columns.index(target_column)).alias("_column"),
            when(~is_missing(df, target_column), struct(*fields)).alias("_cell"),
        )

    unpivoted_df = df.select(
        *map(column, by), inline(array(*map(build_unpivot_struct, columns)))
    )
    medians = exact_quantiles(
        unpivoted_df, "_cell", {"_median": 0.5}, by=[*by, "_column"]
    )
    return medians.groupBy(*map(column, by)).agg(
        *(F.max(col("_median")[name]).alias(name) for name in columns)
    )


def approximate_quantile(
    value: Column, quantile: float | Sequence[float], rank_error: float
) -> Column:
    """Return an aggregate that selects an input value within `rank_error` * n of the target rank."""
    if not 0 < rank_error <= 1:
        raise ValueError(f"rank_error must be above 0 and at most 1, not {rank_error}")
    # Half of the error budget goes to the sketch; the other half covers rank rounding.
    return percentile_approx(value, quantile, math.ceil(2 / rank_error))
