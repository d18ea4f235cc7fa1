"""Approximate aggregations using mergeable sketches of bounded size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
)

from tillbook.functions.columns import column
from tillbook.operators.quantiles import approximate_quantile


def amount_percentiles(
    sales: DataFrame,
    quantiles: Mapping[str, float],
    by: Sequence[str] = ("store_id",),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute the count and the named approximate quantiles of each group's positive amounts."""
    amount = col("sale_amount")
    estimates = approximate_quantile(amount, list(quantiles.values()), rank_error)
    return (
        sales.filter(amount > 0)
        .groupBy(*map(column, by))
        .agg(
            count("*").alias("amount_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def daily_customer_sketches(sales: DataFrame, precision: int = 14) -> DataFrame:
    """Build one theta sketch of customer IDs per `sale_date`.

    A sketch keeps the 2 ** `precision` smallest customer hashes (at 14, 128 KB for a standard error
    of 0.8%). It depends only on the set of customers, not on row order or duplicates.
    """
    return (
        sales.filter(col("sale_date").isNotNull() & col("customer_id").isNotNull())
        .groupBy("sale_date")
        .agg(theta_sketch_agg("customer_id", precision).alias("sketch"))
    )


def distinct_customers(daily_sketches: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct customers per day, per month and overall by merging the daily sketches."""
    period_starts = {
        "day": col("sale_date"),
        "month": trunc("sale_date", "month"),
        "all": lit(None).cast("date"),
    }
    periods = array(
        *(
            struct(lit(g).alias("grain"), s.alias("period_start"))
            for g, s in period_starts.items()
        )
    )
    return (
        daily_sketches.select(inline(periods), "sketch")
        .groupBy("grain", "period_start")
        .agg(
            theta_sketch_estimate(theta_union_agg("sketch", precision)).alias(
                "customers"
            )
        )
    )
