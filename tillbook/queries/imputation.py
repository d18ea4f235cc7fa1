"""Queries that impute missing values in bronze sales and in an incoming batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.operators import ordered_fill
from tillbook.operators.cleansing import parse_dates
from tillbook.operators.imputation import (
    FillStrategy,
    fill_from_values,
    fill_missing,
    compute_fill_values,
)
from tillbook.queries import shared_sql as sql
from tillbook.schema import DATE_PATTERNS
from tillbook.sources.datasets import read_dataset
from tillbook.sources.tables import Warehouse

LOAD_ORDER = ("ingestion_timestamp", "transaction_id")
MEASURES = ("quantity", "sale_amount", "tax_rate")


def _read_bronze(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_dataset(spark, data_dir, "bronze_sales").select(
        "transaction_id", *columns
    )


def fill_zero_and_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing amounts, discounts and tax rates with 0, quantities with 1 and regions with "unknown"."""
    sales_df = _read_bronze(
        spark, data_dir, "region", "quantity", "sale_amount", "discount", "tax_rate"
    )
    strategies = dict.fromkeys(
        ["sale_amount", "discount", "tax_rate"], FillStrategy.ZERO
    )
    return fill_missing(
        sales_df, strategies, {"quantity": 1, "region": "unknown", "loyalty_points": 0}
    )


FILL_ZERO_AND_CONSTANT_SQL = f"""
    SELECT transaction_id, coalesce(region, 'unknown') AS region, coalesce(quantity, 1) AS quantity,
           coalesce(sale_amount, 0) AS sale_amount, coalesce(discount, 0) AS discount,
           coalesce({sql.TAX_RATE}, 0) AS tax_rate
    FROM bronze_sales"""


def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing quantities, amounts and tax rates with the column mean."""
    return fill_missing(
        _read_bronze(spark, data_dir, *MEASURES),
        dict.fromkeys(MEASURES, FillStrategy.MEAN),
    )


FILL_MEAN_SQL = f"""
    SELECT transaction_id,
           coalesce(quantity, trunc(avg(quantity) OVER ())::BIGINT) AS quantity,
           coalesce(sale_amount, (avg(sale_amount) OVER ())::DECIMAL(12,2)) AS sale_amount,
           coalesce({sql.TAX_RATE}, avg({sql.TAX_RATE}) OVER (), tax_rate) AS tax_rate
    FROM bronze_sales"""


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing quantities, amounts and tax rates with the column's exact lower median."""
    return fill_missing(
        _read_bronze(spark, data_dir, *MEASURES),
        dict.fromkeys(MEASURES, FillStrategy.MEDIAN),
    )


FILL_MEDIAN_SQL = f"""
    SELECT transaction_id,
           coalesce(quantity, quantile_disc(quantity, 0.5) OVER ()) AS quantity,
           coalesce(sale_amount, quantile_disc(sale_amount, 0.5) OVER ()) AS sale_amount,
           coalesce({sql.TAX_RATE}, quantile_disc({sql.TAX_RATE}, 0.5) OVER (), tax_rate) AS tax_rate
    FROM bronze_sales"""


def fill_median_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.25
) -> DataFrame:
    """Return `sale_amount` alongside a copy imputed with the approximate median."""
    sales_df = _read_bronze(spark, data_dir, "sale_amount").withColumn(
        "filled_amount", col("sale_amount")
    )
    return fill_missing(
        sales_df,
        {"filled_amount": FillStrategy.APPROXIMATE_MEDIAN},
        rank_error=rank_error,
    )


def fill_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing customer IDs, regions, quantities and tax rates with the column mode."""
    columns = ("customer_id", "region", "quantity", "tax_rate")
    return fill_missing(
        _read_bronze(spark, data_dir, *columns),
        dict.fromkeys(columns, FillStrategy.MODE),
    )


def _fill_mode_sql(value: str) -> str:
    return f"""coalesce({value}, (
        SELECT {value} AS v FROM bronze_sales WHERE v IS NOT NULL
        GROUP BY v ORDER BY count(*) DESC, v LIMIT 1))"""


FILL_MODE_SQL = f"""
    SELECT transaction_id, {_fill_mode_sql("customer_id")} AS customer_id,
           {_fill_mode_sql("region")} AS region, {_fill_mode_sql("quantity")} AS quantity,
           coalesce({_fill_mode_sql(sql.TAX_RATE)}, tax_rate) AS tax_rate
    FROM bronze_sales"""


def fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing tax rates per store, in load order."""
    sales_df = _read_bronze(
        spark, data_dir, "store_id", "ingestion_timestamp", "tax_rate"
    )
    return ordered_fill.fill_forward(
        sales_df, ["tax_rate"], LOAD_ORDER, partition_by=["store_id"]
    )


def _nearest_value_sql(
    source: str, value: str, partition_by: str, sort_order: str
) -> str:
    """Build SQL that adds `nearest` to `source`: the closest preceding non-null value in `sort_order`.

    Ties are resolved by taking the greatest value.
    """
    return f"""(
        SELECT *, (max(CASE WHEN {value} IS NOT NULL THEN {{p: place, v: {value}}} END) OVER (
            PARTITION BY {partition_by} ORDER BY place
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)).v AS nearest
        FROM (SELECT *, dense_rank() OVER (PARTITION BY {partition_by}
                  ORDER BY ingestion_timestamp {sort_order}, transaction_id {sort_order}) AS place
              FROM {source}))"""


FILL_FORWARD_SQL = f"""
    SELECT transaction_id, store_id, ingestion_timestamp, coalesce({sql.TAX_RATE}, nearest) AS tax_rate
    FROM {_nearest_value_sql("bronze_sales", sql.TAX_RATE, "store_id", "ASC NULLS FIRST")}"""


def fill_forward_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing or unparseable sale dates across the whole table, in load order."""
    sales_df = parse_dates(
        _read_bronze(spark, data_dir, "ingestion_timestamp", "sale_date"), DATE_PATTERNS
    )
    sale_date = col("sale_date")
    filled_df = ordered_fill.fill_forward(
        sales_df.withColumn("was_filled", sale_date.isNull()), ["sale_date"], LOAD_ORDER
    )
    return filled_df.withColumn("was_filled", col("was_filled") & sale_date.isNotNull())


FILL_FORWARD_GLOBAL_SQL = f"""
    SELECT transaction_id, ingestion_timestamp, coalesce(s.sale_date, nearest) AS sale_date,
           s.sale_date IS NULL AND nearest IS NOT NULL AS was_filled
    FROM {_nearest_value_sql(sql.with_parsed_date(), "sale_date", "true", "ASC NULLS FIRST")} s"""


def fill_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill missing regions per customer, using the next non-null value in load order."""
    sales_df = _read_bronze(
        spark, data_dir, "customer_id", "ingestion_timestamp", "region"
    )
    return ordered_fill.fill_backward(
        sales_df, ["region"], LOAD_ORDER, partition_by=["customer_id"]
    )


FILL_BACKWARD_SQL = f"""
    SELECT transaction_id, customer_id, ingestion_timestamp, coalesce(region, nearest) AS region
    FROM {_nearest_value_sql("bronze_sales", "region", "customer_id", "DESC NULLS LAST")}"""


def fill_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the incoming batch with stored per-product medians from bronze sales."""
    columns = ["quantity", "sale_amount"]
    fill_values_table = Warehouse.scratch(spark).table("fill_values")
    history_df = read_dataset(spark, data_dir, "bronze_sales")
    fill_values_table.replace(compute_fill_values(history_df, "product_id", columns))

    incoming_df = read_dataset(spark, data_dir, "incoming_sales")
    unfilled_df = incoming_df.select("transaction_id", "product_id", *columns)
    return fill_from_values(unfilled_df, fill_values_table.read(), "product_id")


FILL_FROM_HISTORY_SQL = """
    WITH medians AS (
        SELECT product_id, grouping(product_id) = 1 AS overall,
               quantile_disc(quantity, 0.5) FILTER (quantity > 0) AS quantity,
               quantile_disc(sale_amount, 0.5) FILTER (sale_amount > 0) AS sale_amount
        FROM bronze_sales GROUP BY ROLLUP (product_id))
    SELECT transaction_id, i.product_id,
           coalesce(i.quantity, m.quantity, (SELECT quantity FROM medians WHERE overall)) AS quantity,
           coalesce(i.sale_amount, m.sale_amount, (SELECT sale_amount FROM medians WHERE overall))
               AS sale_amount
    FROM incoming_sales i LEFT JOIN medians m ON i.product_id = m.product_id"""
