"""Impute missing (null or NaN) values while preserving column types."""

from collections.abc import Mapping, Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, desc, explode, lit, struct, when

from tillbook.functions.columns import column, existing_columns, is_missing, nan_to_null
from tillbook.functions.numbers import typed_mean
from tillbook.operators.joins import join_lookup
from tillbook.operators.ordered_fill import fill_backward, fill_forward
from tillbook.operators.quantiles import approximate_quantile, lower_medians


class FillStrategy(StrEnum):
    """Supported imputation strategies."""

    ZERO = "zero"
    MEAN = "mean"
    MEDIAN = "median"
    APPROXIMATE_MEDIAN = "approximate_median"
    MODE = "mode"
    FORWARD = "forward_fill"
    BACKWARD = "backward_fill"


def fill_missing(
    df: DataFrame,
    strategies: Mapping[str, FillStrategy | str] | None = None,
    constants: Mapping[str, object] | None = None,
    *,
    order_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    rank_error: float = 0.25,
) -> DataFrame:
    """Impute each column using its strategy, then fill remaining missing values from `constants`.

    Statistics are computed over the whole input and leave all-missing columns unchanged. The median
    is the lower median, and ties for the mode resolve to the smallest value. Forward and backward
    fills follow `order_by` within `partition_by`. `rank_error` is the maximum relative rank error
    of the approximate median. Columns not in `df` are ignored.
    """
    strategy_map = {
        name: FillStrategy(strategy) for name, strategy in (strategies or {}).items()
    }

    def columns_for(strategy: FillStrategy) -> list[str]:
        return existing_columns(
            df, (name for name in strategy_map if strategy_map[name] is strategy)
        )

    aggregates = {
        name: typed_mean(nan_to_null(df, name), df.schema[name].dataType)
        for name in columns_for(FillStrategy.MEAN)
    } | {
        name: approximate_quantile(nan_to_null(df, name), 0.5, rank_error)
        for name in columns_for(FillStrategy.APPROXIMATE_MEDIAN)
    }
    fill_exprs = {name: lit(0) for name in columns_for(FillStrategy.ZERO)}
    fill_exprs |= {name: _mode(df, name) for name in columns_for(FillStrategy.MODE)}
    if aggregates:
        fill_exprs |= _as_scalar_subqueries(
            df.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        )
    if columns_for(FillStrategy.MEDIAN):
        fill_exprs |= _as_scalar_subqueries(
            lower_medians(df, columns_for(FillStrategy.MEDIAN))
        )

    filled_df = df
    if columns_for(FillStrategy.FORWARD):
        filled_df = fill_forward(
            filled_df, columns_for(FillStrategy.FORWARD), order_by, partition_by
        )
    if columns_for(FillStrategy.BACKWARD):
        filled_df = fill_backward(
            filled_df, columns_for(FillStrategy.BACKWARD), order_by, partition_by
        )
    literals = {
        name: lit(constants[name]) for name in existing_columns(df, constants or {})
    }
    return _apply_fill_values(_apply_fill_values(filled_df, fill_exprs), literals)


def compute_fill_values(
    history: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the lower median of each column's positive values per `key`, for `fill_from_values`.

    The row with a null key holds the global medians over all of `history`.
    """
    key_col = column(key)
    global_key = lit(None).cast(history.schema[key].dataType)
    group_keys = when(key_col.isNull(), array(global_key)).otherwise(
        array(key_col, global_key)
    )
    positive_cols = [
        when(column(name) > 0, column(name)).alias(name) for name in columns
    ]
    return lower_medians(
        history.select(explode(group_keys).alias(key), *positive_cols), columns, [key]
    )


def fill_from_values(df: DataFrame, fill_values: DataFrame, key: str) -> DataFrame:
    """Impute from the per-key values in `fill_values`, falling back to the global values."""
    columns = existing_columns(
        df, (name for name in fill_values.columns if name != key)
    )
    global_values = _as_scalar_subqueries(
        fill_values.filter(column(key).isNull()).drop(key)
    )
    aliases = {name: f"_own_{index}" for index, name in enumerate(columns)}
    lookup_df = fill_values.select(
        column(key), *(column(n).alias(aliases[n]) for n in columns)
    )
    fill_exprs = {
        name: coalesce(aliases[name], global_values[name]) for name in columns
    }
    return _apply_fill_values(join_lookup(df, lookup_df, [key]), fill_exprs).drop(
        *aliases.values()
    )


def _mode(df: DataFrame, name: str) -> Column:
    """Compute the mode with a group-by, since Spark's `mode` holds all distinct values in one task."""
    values_df = df.filter(~is_missing(df, name)).select(column(name).alias("value"))
    mode_df = (
        values_df.groupBy("value").count().orderBy(desc("count"), "value").limit(1)
    )
    return mode_df.select("value").scalar()


def _as_scalar_subqueries(single_row_df: DataFrame) -> dict[str, Column]:
    """Return each column of a single-row DataFrame as a field of one shared scalar subquery."""
    record = single_row_df.select(struct("*")).scalar()
    return {name: record[name] for name in single_row_df.columns}


def _apply_fill_values(df: DataFrame, fill_exprs: Mapping[str, Column]) -> DataFrame:
    def fill_column(name: str, expr: Column) -> Column:
        fill_value = expr.cast(df.schema[name].dataType)
        return coalesce(nan_to_null(df, name), fill_value, column(name))

    return df.withColumns(
        {name: fill_column(name, expr) for name, expr in fill_exprs.items()}
    )
