"""Revenue summaries by day, week, month, product and customer.

`total_revenue` is always the sum of the amount column, `transaction_count` counts rows, and
averages ignore null amounts. Rows with a null key form their own group, so every summary adds up
to the same totals.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    desc,
    extract,
    grouping,
    lit,
    month,
    weekofyear,
    when,
)

from tillbook.functions.columns import column
from tillbook.functions.dates import coerce_to_date
from tillbook.functions.numbers import safe_divide, widen_decimal

SUMMARY_NAMES = ("daily", "weekly", "monthly", "product", "customer")
DEFAULT_SUMMARIES = ("daily", "monthly", "product", "customer")


@dataclass(frozen=True)
class ColumnRoles:
    """Mapping from logical roles to column names in a sales table.

    `keys` identify a sale. `tie_breakers` rank its rows after date, ingestion time, amount and quantity.
    """

    date: str = "sale_date"
    amount: str = "sale_amount"
    quantity: str = "quantity"
    product: str = "product_id"
    customer: str = "customer_id"
    keys: tuple[str, ...] = ("transaction_id",)
    tie_breakers: tuple[str, ...] = ()


def daily_summary(sales: DataFrame, roles: ColumnRoles = ColumnRoles()) -> DataFrame:
    """Return totals and min/max amounts per day, sorted by date."""
    return (
        sales.groupBy(_sale_day(sales, roles).alias(roles.date))
        .agg(
            *_total_aggregations(sales, roles),
            F.max(column(roles.amount)).alias("max_transaction_value"),
            F.min(column(roles.amount)).alias("min_transaction_value"),
        )
        .orderBy(column(roles.date))
    )


def weekly_summary(
    sales: DataFrame, roles: ColumnRoles = ColumnRoles(), iso_year: bool = False
) -> DataFrame:
    """Return totals grouped and sorted by year and ISO week.

    The calendar year is used by default, so the first and last days of a year can share a key. With
    `iso_year`, the ISO week-numbering year is used, and every key is one contiguous week.
    """
    day = _sale_day(sales, roles)
    year = extract(lit("YEAROFWEEK"), day) if iso_year else F.year(day)
    by_week = sales.groupBy(year.alias("year"), weekofyear(day).alias("week"))
    return by_week.agg(*_total_aggregations(sales, roles)).orderBy("year", "week")


def monthly_summary(sales: DataFrame, roles: ColumnRoles = ColumnRoles()) -> DataFrame:
    """Return totals per calendar month, sorted by year and month."""
    day = _sale_day(sales, roles)
    by_month = sales.groupBy(F.year(day).alias("year"), month(day).alias("month"))
    return by_month.agg(*_total_aggregations(sales, roles)).orderBy("year", "month")


def product_summary(
    sales: DataFrame, roles: ColumnRoles = ColumnRoles(), split_by: Sequence[str] = ()
) -> DataFrame:
    """Return totals and min/max amounts per product and `split_by` columns, highest revenue first."""
    group_cols = [column(name) for name in (roles.product, *split_by)]
    return (
        sales.groupBy(*group_cols)
        .agg(
            *_total_aggregations(
                sales, roles, quantity="total_quantity_sold", average="avg_sale_price"
            ),
            F.max(column(roles.amount)).alias("max_sale_price"),
            F.min(column(roles.amount)).alias("min_sale_price"),
        )
        .orderBy(desc("total_revenue"), *group_cols)
    )


def customer_summary(sales: DataFrame, roles: ColumnRoles = ColumnRoles()) -> DataFrame:
    """Return lifetime totals and first and last purchase dates per customer, highest revenue first."""
    return (
        sales.groupBy(column(roles.customer))
        .agg(
            *_total_aggregations(sales, roles, quantity="total_quantity_purchased"),
            F.max(column(roles.date)).alias("last_purchase_date"),
            F.min(column(roles.date)).alias("first_purchase_date"),
        )
        .orderBy(desc("total_revenue"), column(roles.customer))
    )


def build_summaries(
    sales: DataFrame,
    names: Sequence[str] = DEFAULT_SUMMARIES,
    roles: ColumnRoles = ColumnRoles(),
    split_products_by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Build the requested summaries, keyed by name. The weekly summary is excluded by default."""
    unknown_names = sorted(set(names) - set(SUMMARY_NAMES))
    if unknown_names:
        raise ValueError(
            f"Unknown summaries {unknown_names}; choose from {SUMMARY_NAMES}"
        )
    builders = {
        "daily": daily_summary,
        "weekly": weekly_summary,
        "monthly": monthly_summary,
        "product": lambda *args: product_summary(*args, split_products_by),
        "customer": customer_summary,
    }
    return {name: builders[name](sales, roles) for name in names}


def build_combined_totals(
    sales: DataFrame, roles: ColumnRoles = ColumnRoles()
) -> DataFrame:
    """Compute the totals of all five summaries in a single scan, labeled by the `summary` column.

    Grouping columns that a summary does not use are null.
    """
    grouping_sets = {
        "daily": [roles.date],
        "weekly": ["year", "week"],
        "monthly": ["year", "month"],
        "product": [roles.product],
        "customer": [roles.customer],
    }
    group_cols = map(
        column, (roles.date, "year", "month", "week", roles.product, roles.customer)
    )
    label = coalesce(
        *(
            when(grouping(column(by[-1])) == 0, name)
            for name, by in grouping_sets.items()
        )
    )
    totals_df = (
        with_calendar_columns(sales, roles)
        .groupingSets(
            [[column(name) for name in by] for by in grouping_sets.values()],
            *group_cols,
        )
        .agg(label.alias("summary"), *_total_aggregations(sales, roles))
    )
    return totals_df.select(
        "summary", *(column(n) for n in totals_df.columns if n != "summary")
    )


def with_calendar_columns(
    sales: DataFrame, roles: ColumnRoles = ColumnRoles()
) -> DataFrame:
    """Coerce the date column to a date and add the `year`, `month` and `week` grouping columns."""
    day = _sale_day(sales, roles)
    return sales.withColumns(
        {
            roles.date: day,
            "year": F.year(day),
            "month": month(day),
            "week": weekofyear(day),
        }
    )


def _sale_day(sales: DataFrame, roles: ColumnRoles) -> Column:
    return coerce_to_date(column(roles.date), sales.schema[roles.date].dataType)


def _total_aggregations(
    sales: DataFrame,
    roles: ColumnRoles,
    quantity: str = "total_quantity",
    average: str = "avg_transaction_value",
) -> list[Column]:
    amount = column(roles.amount)
    return [
        widen_decimal(F.sum(amount), sales.schema[roles.amount].dataType).alias(
            "total_revenue"
        ),
        F.sum(column(roles.quantity)).alias(quantity),
        count("*").alias("transaction_count"),
        safe_divide(F.sum(amount), count(amount)).alias(average),
    ]
