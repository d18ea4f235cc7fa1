"""Row-level cleansing queries for bronze sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.operators import cleansing
from tillbook.operators.imputation import FillStrategy
from tillbook.operators.revenue import with_revenue
from tillbook.quality.policy import SALES_RULES
from tillbook.queries import shared_sql as sql
from tillbook.schema import DATE_PATTERNS, IDENTIFYING_COLUMNS
from tillbook.sources.datasets import read_dataset


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop bronze rows where the transaction ID, sale date and amount are all null."""
    bronze_df = read_dataset(spark, data_dir, "bronze_sales")
    return cleansing.drop_empty_rows(bronze_df, IDENTIFYING_COLUMNS)


DROP_NULL_ROWS_SQL = """
    SELECT * FROM bronze_sales
    WHERE transaction_id IS NOT NULL OR sale_date IS NOT NULL OR sale_amount IS NOT NULL"""


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sale and order dates with their respective patterns, keeping the raw strings."""
    raw_dates_df = read_dataset(spark, data_dir, "bronze_sales").select(
        "transaction_id",
        col("sale_date").alias("sale_date_text"),
        "sale_date",
        col("order_date").alias("order_date_text"),
        "order_date",
    )
    return cleansing.parse_dates(raw_dates_df, DATE_PATTERNS)


PARSE_DATES_SQL = f"""
    SELECT transaction_id, sale_date AS sale_date_text, {sql.iso_date()} AS sale_date,
           order_date AS order_date_text, {sql.us_date()} AS order_date
    FROM bronze_sales"""


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase every string column in bronze sales."""
    return cleansing.clean_text(
        read_dataset(spark, data_dir, "bronze_sales"), uppercase=True
    )


CLEAN_TEXT_SQL = """
    SELECT * REPLACE (
        upper(trim(sale_date, ' ')) AS sale_date, upper(trim(region, ' ')) AS region,
        upper(trim(order_date, ' ')) AS order_date,
        upper(replace(trim(note, ' '), 'ß', 'ss')) AS note)
    FROM bronze_sales"""


def filter_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep rows that pass the business rules. The loyalty points rule applies only if the column exists."""
    rules = {
        **SALES_RULES.rules,
        "quantity": lambda quantity: quantity > 0,
        "loyalty_points": lambda points: points >= 0,
    }
    return cleansing.filter_valid_rows(
        read_dataset(spark, data_dir, "bronze_sales"), rules
    )


FILTER_VALID_SQL = f"""
    SELECT * FROM bronze_sales
    WHERE sale_amount BETWEEN 0.01 AND 100000 AND quantity > 0 AND region IN {sql.REGIONS}"""


def cleanse_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all five cleansing steps to bronze sales."""
    config = cleansing.CleansingConfig(
        drop_empty=True,
        empty_columns=IDENTIFYING_COLUMNS,
        date_patterns=DATE_PATTERNS,
        trim=True,
        text_columns=["region", "note"],
        fill_strategies={
            "sale_amount": FillStrategy.ZERO,
            "quantity": FillStrategy.MEAN,
        },
        fill_constants={"region": "unknown"},
        rules={"sale_amount": col("sale_amount") > 0, "quantity": col("quantity") > 0},
    )
    return cleansing.cleanse(read_dataset(spark, data_dir, "bronze_sales"), config)


CLEANSE_ALL_SQL = f"""
    WITH identified AS ({DROP_NULL_ROWS_SQL}),
    filled AS (
        SELECT * REPLACE (
            {sql.iso_date()} AS sale_date, {sql.us_date()} AS order_date,
            coalesce(trim(region, ' '), 'unknown') AS region, trim(note, ' ') AS note,
            coalesce(quantity, (SELECT trunc(avg(quantity))::BIGINT FROM identified)) AS quantity)
        FROM identified)
    SELECT * FROM filled WHERE sale_amount > 0 AND quantity > 0"""


def revenue_with_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's revenue after discount and its unit price rounded to the cent."""
    bronze_df = read_dataset(spark, data_dir, "bronze_sales")
    amounts_df = bronze_df.select(
        "transaction_id", "quantity", "sale_amount", "discount"
    )
    return with_revenue(amounts_df, discount="discount")


REVENUE_WITH_DISCOUNT_SQL = f"""
    SELECT transaction_id, quantity, sale_amount, discount,
           (sale_amount * quantity - discount)::DECIMAL(38,2) AS net_revenue,
           {sql.UNIT_PRICE} AS unit_price
    FROM bronze_sales"""


def revenue_unrounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's revenue before discount and its unrounded unit price."""
    bronze_df = read_dataset(spark, data_dir, "bronze_sales")
    return with_revenue(
        bronze_df.select("transaction_id", "quantity", "sale_amount"), price_scale=None
    )


REVENUE_UNROUNDED_SQL = """
    SELECT transaction_id, quantity, sale_amount,
           (sale_amount * quantity)::DECIMAL(38,2) AS net_revenue,
           sale_amount::DOUBLE / nullif(quantity, 0) AS unit_price
    FROM bronze_sales"""


def filter_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows processed by the daily run for 2024-01-15."""
    return cleansing.filter_by_date(
        read_dataset(spark, data_dir, "bronze_sales"), date(2024, 1, 15)
    )


FILTER_DATE_SQL = "SELECT * FROM bronze_sales WHERE sale_date = '2024-01-15'"


def filter_date_or_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the rows to validate for a date that has not been loaded yet, falling back to all rows."""
    bronze_df = read_dataset(spark, data_dir, "bronze_sales")
    return cleansing.filter_by_date_with_fallback(bronze_df, date(2030, 1, 1))


FILTER_DATE_OR_ALL_SQL = """
    SELECT * FROM bronze_sales
    WHERE sale_date = '2030-01-01'
       OR NOT EXISTS (FROM bronze_sales WHERE sale_date = '2030-01-01')"""
