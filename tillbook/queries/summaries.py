"""Revenue summaries and reports, computed directly from the bronze sales."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import reports, sketches, summaries
from tillbook.plans.silver import cleanse_sales, select_silver_columns
from tillbook.queries import shared_sql as sql
from tillbook.sources.datasets import read_dataset
from tillbook.sources.tables import Warehouse


def _load_silver_sales(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    bronze_df = read_dataset(spark, data_dir, "bronze_sales")
    return select_silver_columns(
        bronze_df, ["sale_date", "sale_amount", "quantity", *extra]
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per day, excluding invalid and duplicate transactions."""
    return summaries.daily_summary(_load_silver_sales(spark, data_dir))


DAILY_SUMMARY_SQL = f"{sql.daily_totals(sql.silver())} ORDER BY sale_date NULLS FIRST"


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar year and ISO week number."""
    return summaries.weekly_summary(_load_silver_sales(spark, data_dir))


WEEKLY_SUMMARY_SQL = f"""
    SELECT year(sale_date)::INT AS year, week(sale_date)::INT AS week, {sql.totals()}
    FROM {sql.silver()} GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2"""


def iso_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per ISO year and week, so weeks spanning a year boundary are not split."""
    return summaries.weekly_summary(_load_silver_sales(spark, data_dir), iso_year=True)


ISO_WEEKLY_SUMMARY_SQL = f"""
    SELECT isoyear(sale_date)::INT AS year, week(sale_date)::INT AS week, {sql.totals()}
    FROM {sql.silver()} GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2"""


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar month."""
    return summaries.monthly_summary(_load_silver_sales(spark, data_dir))


MONTHLY_SUMMARY_SQL = f"""
    SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month, {sql.totals()}
    FROM {sql.silver()} GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2"""


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units sold and the minimum and maximum sale amount per product."""
    return summaries.product_summary(_load_silver_sales(spark, data_dir, "product_id"))


def _product_totals_sql(keys: str) -> str:
    return f"""
        SELECT {keys}, {sql.totals("total_quantity_sold", "avg_sale_price")},
               max(sale_amount) AS max_sale_price, min(sale_amount) AS min_sale_price
        FROM {sql.silver()} GROUP BY {keys} ORDER BY total_revenue DESC"""


PRODUCT_SUMMARY_SQL = _product_totals_sql("product_id")


def product_store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product summary broken down by region and store."""
    sales_df = _load_silver_sales(spark, data_dir, "product_id", "region", "store_id")
    return summaries.product_summary(sales_df, split_by=["region", "store_id"])


PRODUCT_STORE_SUMMARY_SQL = _product_totals_sql("product_id, region, store_id")


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime revenue, units and first and last purchase dates per customer."""
    return summaries.customer_summary(
        _load_silver_sales(spark, data_dir, "customer_id")
    )


CUSTOMER_SUMMARY_SQL = (
    f"{sql.customer_totals(sql.silver())} ORDER BY total_revenue DESC"
)


def all_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by day, week, month, product and customer, computed in a single pass."""
    return summaries.build_combined_totals(
        _load_silver_sales(spark, data_dir, "product_id", "customer_id")
    )


ALL_SUMMARIES_SQL = f"""
    WITH sales AS (
        SELECT *, year(sale_date)::INT AS year, month(sale_date)::INT AS month,
               week(sale_date)::INT AS week
        FROM {sql.silver()})
    SELECT summary, sale_date, year, month, week, product_id, customer_id, total_revenue,
           total_quantity, transaction_count, avg_transaction_value
    FROM (SELECT 'daily' AS summary, sale_date, {sql.totals()} FROM sales GROUP BY ALL
          UNION ALL BY NAME
          SELECT 'weekly' AS summary, year, week, {sql.totals()} FROM sales GROUP BY ALL
          UNION ALL BY NAME
          SELECT 'monthly' AS summary, year, month, {sql.totals()} FROM sales GROUP BY ALL
          UNION ALL BY NAME
          SELECT 'product' AS summary, product_id, {sql.totals()} FROM sales GROUP BY ALL
          UNION ALL BY NAME
          SELECT 'customer' AS summary, customer_id, {sql.totals()} FROM sales GROUP BY ALL)"""


def category_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and distinct customers by product category and store region, with subtotals."""
    return reports.category_region_report(
        _load_silver_sales(spark, data_dir, "customer_id", "product_id", "store_id"),
        read_dataset(spark, data_dir, "product_dim"),
        read_dataset(spark, data_dir, "store_dim"),
    )


CATEGORY_REGION_REPORT_SQL = f"""
    WITH products AS (
        SELECT DISTINCT ON (product_id) product_id, category FROM product_dim
        ORDER BY updated_at DESC NULLS LAST, category DESC NULLS LAST),
    stores AS (
        SELECT DISTINCT ON (store_id) store_id, region FROM store_dim
        ORDER BY updated_at DESC NULLS LAST, region DESC NULLS LAST),
    sales AS (
        SELECT coalesce(category, 'unknown') AS category, customer_id, sale_amount,
               coalesce(stores.region, 'unknown') AS region
        FROM {sql.silver()} LEFT JOIN products USING (product_id) LEFT JOIN stores USING (store_id))
    SELECT CASE WHEN category IS NULL AND region IS NULL THEN 'total'
                WHEN category IS NULL THEN 'region' WHEN region IS NULL THEN 'category'
                ELSE 'category_region' END AS level,
           category, region, sum(sale_amount) AS total_revenue, count(*) AS transaction_count,
           count(DISTINCT customer_id) AS customers
    FROM sales GROUP BY CUBE (category, region) HAVING count(*) > 0"""


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each region and month."""
    return reports.top_products_by_region(
        _load_silver_sales(spark, data_dir, "product_id", "region")
    )


TOP_PRODUCTS_BY_REGION_SQL = f"""
    WITH products AS (
        SELECT date_trunc('month', sale_date)::DATE AS month_start, region, product_id,
               sum(sale_amount) AS total_revenue
        FROM {sql.silver()}
        WHERE sale_date IS NOT NULL AND product_id IS NOT NULL AND region IN {sql.REGIONS}
        GROUP BY ALL)
    SELECT month_start, region,
           (row_number() OVER (market ORDER BY total_revenue DESC, product_id))::INT AS revenue_rank,
           product_id, total_revenue, total_revenue / sum(total_revenue) OVER market AS revenue_share
    FROM products WINDOW market AS (PARTITION BY month_start, region) QUALIFY revenue_rank <= 10"""


def amount_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th amount percentiles per store, for tuning validation rules."""
    bronze_df = read_dataset(spark, data_dir, "bronze_sales")
    return sketches.amount_percentiles(
        bronze_df, {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    )


def distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per day, per month and overall from stored daily sketches."""
    sales_df = cleanse_sales(read_dataset(spark, data_dir, "bronze_sales"))
    sketch_table = Warehouse.scratch(spark).table("daily_customer_sketches")
    sketch_table.replace(sketches.daily_customer_sketches(sales_df))
    return sketches.distinct_customers(sketch_table.read())
