"""Audit reports that reconcile the silver layer with bronze."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    desc,
    lit,
    struct,
    trunc,
    when,
)

from tillbook.functions.columns import is_true
from tillbook.functions.dates import ISO_DATE, utc_midnight
from tillbook.functions.numbers import sum_or_zero, widen_decimal
from tillbook.operators.cleansing import parse_dates
from tillbook.plans.silver import KEY, cleanse_sales, is_valid, select_silver_columns


def reconcile_layers(bronze: DataFrame) -> DataFrame:
    """Break down bronze row counts and amounts per sale date into rejected, superseded and kept."""
    amount_type = bronze.schema["sale_amount"].dataType
    status = when(is_valid(bronze), "valid").otherwise("rejected")
    labeled_df = parse_dates(bronze.withColumn("fate", status), {"sale_date": ISO_DATE})
    # Superseded totals are derived as valid minus kept. Ranking every row to label it directly
    # would shuffle all rows of a heavily duplicated transaction to one task.
    silver_df = select_silver_columns(bronze, ["sale_date", "sale_amount"]).withColumn(
        "fate", lit("kept")
    )

    def sum_by_status(measure: Column, suffix: str) -> dict[str, Column]:
        valid, rejected, retained = (
            coalesce(F.sum(when(col("fate") == name, measure)), lit(0))
            for name in ("valid", "rejected", "kept")
        )
        return {
            f"bronze_{suffix}": valid + rejected,
            f"rejected_{suffix}": rejected,
            f"superseded_{suffix}": valid - retained,
            f"kept_{suffix}": retained,
        }

    row_counts = sum_by_status(lit(1), "rows")
    amounts = sum_by_status(col("sale_amount"), "amount")
    return (
        labeled_df.select(silver_df.columns)
        .unionByName(silver_df)
        .groupBy("sale_date")
        .agg(
            *(count.alias(name) for name, count in row_counts.items()),
            *(
                widen_decimal(amount, amount_type).alias(name)
                for name, amount in amounts.items()
            ),
        )
    )


def revenue_restatement(bronze: DataFrame) -> DataFrame:
    """Compare each month's silver revenue as of month-end close with its current value.

    Historical silver snapshots are not rebuilt. Deduplication keeps the latest sale date, so a
    transaction counted at close if it had a row dated in that month by then, and none dated later.
    """
    amount_type = bronze.schema["sale_amount"].dataType
    ingested_at = col("ingestion_timestamp")
    month_close = utc_midnight(add_months("month_start", 1))
    version = struct("sale_date", ingested_at, "sale_amount")
    monthly_versions = (
        cleanse_sales(bronze)
        .filter(col("sale_date").isNotNull())
        .withColumn("month_start", trunc("sale_date", "month"))
        .groupBy(KEY, "month_start")
        .agg(
            F.max(when(ingested_at < month_close, version))["sale_amount"].alias(
                "at_close"
            ),
            F.max(version)["sale_amount"].alias("today"),
            F.min(ingested_at).alias("first_loaded"),
        )
    )

    # The window processes only one row per transaction and sale month.
    key_window = Window.partitionBy(KEY).orderBy(desc("month_start"))
    superseded_at = F.min("first_loaded").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    amounts_df = monthly_versions.select(
        "month_start",
        when(~is_true(superseded_at < month_close), col("at_close")).alias("closing"),
        when(superseded_at.isNull(), col("today")).alias("current"),
    )
    closing_amount = col("closing")
    current_amount = col("current")
    revenue_change = coalesce(current_amount, lit(0)) - coalesce(closing_amount, lit(0))
    return (
        amounts_df.filter(closing_amount.isNotNull() | current_amount.isNotNull())
        .groupBy("month_start")
        .agg(
            F.count(closing_amount).alias("closing_count"),
            sum_or_zero(closing_amount, amount_type).alias("closing_revenue"),
            F.count(current_amount).alias("current_count"),
            sum_or_zero(current_amount, amount_type).alias("current_revenue"),
            sum_or_zero(revenue_change, amount_type).alias("revenue_change"),
        )
    )
