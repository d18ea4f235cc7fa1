from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparison import assert_same_rows
from tests.samples import (
    create_bronze_df,
    day,
    create_df,
    generate_dirty_sales,
    moment,
    sale,
)
from tillbook.operators import reports, summaries
from tillbook.plans.silver import build_silver_sales


def test_all_summaries_reconcile_with_silver_totals(spark):
    rows = generate_dirty_sales(seed=3, count=300, transactions=200)
    silver_rows = brute_force.build_silver(rows)
    sales_df = build_silver_sales(create_bronze_df(spark, *rows))
    expected = (sum(row["sale_amount"] for row in silver_rows), len(silver_rows))
    total_exprs = F.sum("total_revenue"), F.sum("transaction_count")

    for summary_df in summaries.build_summaries(
        sales_df, summaries.SUMMARY_NAMES
    ).values():
        assert summary_df.agg(*total_exprs).first() == expected
    combined_df = (
        summaries.build_combined_totals(sales_df).groupBy("summary").agg(*total_exprs)
    )
    assert_same_rows(
        combined_df, [(name, *expected) for name in summaries.SUMMARY_NAMES]
    )


def test_build_summaries_omits_weekly_by_default_and_rejects_unknown_names(spark):
    sales_df = create_bronze_df(spark, sale())
    assert list(summaries.build_summaries(sales_df)) == [
        "daily",
        "monthly",
        "product",
        "customer",
    ]
    with pytest.raises(ValueError, match="hourly"):
        summaries.build_summaries(sales_df, ["hourly"])


def test_daily_summary_groups_by_date_and_excludes_nulls_from_averages(spark):
    rows = [(moment("2024-01-15 09:00"), 4.0, 1), (moment("2024-01-15 23:59"), 2.0, 2)]
    rows += [(moment("2024-01-15 10:00"), None, 3), (None, 1.0, None)]
    sales_df = create_df(spark, "sold timestamp, paid double, units int", *rows)
    daily_df = summaries.daily_summary(
        sales_df, summaries.ColumnRoles("sold", "paid", "units")
    )
    assert daily_df.collect() == [
        (None, 1.0, None, 1, 1.0, 1.0, 1.0),
        (day("2024-01-15"), 6.0, 6, 3, 3.0, 4.0, 2.0),
    ]


def test_weekly_summary_uses_calendar_year_unless_iso_year_is_set(spark):
    sales_df = create_bronze_df(spark, sale(1, "2024-01-01"), sale(2, "2024-12-30"))
    columns = "year", "week", "transaction_count"
    assert summaries.weekly_summary(sales_df).select(*columns).collect() == [
        (2024, 1, 2)
    ]
    iso_weekly_df = summaries.weekly_summary(sales_df, iso_year=True).select(*columns)
    assert iso_weekly_df.collect() == [(2024, 1, 1), (2025, 1, 1)]


def test_product_and_customer_summaries_sort_by_revenue_descending(spark):
    amounts = {1: "5.00", 2: "9.00", None: "7.00", 3: "5.00"}
    rows = [
        sale(product_id=n, customer_id=n, sale_amount=amount)
        for n, amount in amounts.items()
    ]
    for build_summary in (summaries.product_summary, summaries.customer_summary):
        assert [
            row[0] for row in build_summary(create_bronze_df(spark, *rows)).collect()
        ] == [2, None, 1, 3]


def test_top_product_revenue_share_is_relative_to_all_products(spark):
    amounts = {3: "4.00", 2: "4.00", 1: "2.00", None: "90.00"}
    rows = [sale(n, product_id=n, sale_amount=amount) for n, amount in amounts.items()]
    sales_df = build_silver_sales(
        create_bronze_df(spark, *rows, sale(8, region="north"), sale(9, None))
    )
    group_key = day("2024-01-01"), "North"
    assert_same_rows(
        reports.top_products_by_region(sales_df, top=2),
        [(*group_key, 1, 2, Decimal(4), 0.4), (*group_key, 2, 3, Decimal(4), 0.4)],
    )


def test_subtotals_count_distinct_customers(spark, either_join):
    sales_df = create_bronze_df(
        spark, sale(1), sale(2, product_id=None), sale(3, customer_id=None)
    )
    product_rows = [(100, "Toys", None), (100, "Toys", None), (None, "Lost", None)]
    products_df = create_df(
        spark, "product_id bigint, category string, updated_at timestamp", *product_rows
    )
    stores_df = create_df(
        spark, "store_id bigint, region string, updated_at timestamp", (7, "East", None)
    )
    assert_same_rows(
        reports.category_region_report(sales_df, products_df, stores_df),
        [
            ("category_region", "Toys", "East", 20, 2, 1),
            ("category_region", "unknown", "East", 10, 1, 1),
            ("category", "Toys", None, 20, 2, 1),
            ("category", "unknown", None, 10, 1, 1),
            ("region", None, "East", 30, 3, 1),
            ("total", None, None, 30, 3, 1),
        ],
    )
