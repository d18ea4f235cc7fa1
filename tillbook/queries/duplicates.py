"""Deduplication and duplicate analysis queries for bronze sales."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import dedup, duplicates
from tillbook.operators.cleansing import parse_dates
from tillbook.queries import shared_sql as sql
from tillbook.schema import BUSINESS_COLUMNS, DATE_PATTERNS, SALES_COLUMNS
from tillbook.sources.datasets import read_dataset

# A re-entered sale gets a new transaction ID but matches on all of these columns.
SAME_SALE = (
    "customer_id",
    "sale_date",
    "store_id",
    "product_id",
    "quantity",
    "sale_amount",
)

_LOADED_COLUMNS = [*SALES_COLUMNS, "ingestion_timestamp"]


def _read_bronze_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "bronze_sales").select(_LOADED_COLUMNS)


def _business_keys(bronze: DataFrame) -> dict[str, list[str]]:
    return {
        "transaction": ["transaction_id"],
        "customer_date": ["customer_id", "sale_date"],
        "whole_row": bronze.columns,
    }


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the most recently ingested row per customer and product."""
    keys = ["customer_id", "product_id"]
    return dedup.deduplicate(
        _read_bronze_sales(spark, data_dir), keys, "ingestion_timestamp"
    )


DEDUP_LATEST_SQL = f"""
    SELECT {sql.SALE_COLUMNS}, ingestion_timestamp FROM bronze_sales
    QUALIFY row_number() OVER (PARTITION BY customer_id, product_id
        ORDER BY ingestion_timestamp DESC, {sql.order_by_desc(_LOADED_COLUMNS)}) = 1"""


def dedup_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the row with the earliest sale date per transaction; null dates sort first."""
    sales_df = parse_dates(_read_bronze_sales(spark, data_dir), DATE_PATTERNS)
    return dedup.deduplicate(sales_df, ["transaction_id"], "sale_date", keep="earliest")


DEDUP_EARLIEST_SQL = f"""
    SELECT {sql.SALE_COLUMNS}, ingestion_timestamp FROM {sql.with_parsed_date()}
    QUALIFY row_number() OVER (PARTITION BY transaction_id
        ORDER BY {", ".join(f"{name} NULLS FIRST" for name in _LOADED_COLUMNS)}) = 1"""


def dedup_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one arbitrary row per transaction, with all of its columns."""
    return dedup.deduplicate_transactions(read_dataset(spark, data_dir, "bronze_sales"))


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the most recently ingested row per transaction, even if it is invalid."""
    return dedup.deduplicate_transactions(
        _read_bronze_sales(spark, data_dir), "ingestion_timestamp"
    )


DEDUP_TRANSACTIONS_SQL = f"""
    SELECT {sql.SALE_COLUMNS}, ingestion_timestamp FROM bronze_sales
    QUALIFY row_number() OVER (PARTITION BY transaction_id
        ORDER BY ingestion_timestamp DESC, {sql.order_by_desc(_LOADED_COLUMNS)}) = 1"""


def dedup_customer_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one row per customer and sale date."""
    return dedup.one_per_customer_and_time(
        parse_dates(_read_bronze_sales(spark, data_dir), DATE_PATTERNS)
    )


DEDUP_CUSTOMER_DATE_SQL = f"""
    SELECT {sql.SALE_COLUMNS}, ingestion_timestamp FROM {sql.with_parsed_date()}
    QUALIFY row_number() OVER (PARTITION BY customer_id, sale_date
        ORDER BY {sql.order_by_desc(_LOADED_COLUMNS)}) = 1"""


def tag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each bronze row with the number of rows that share its transaction ID."""
    bronze_df = read_dataset(spark, data_dir, "bronze_sales")
    return duplicates.tag_duplicates(bronze_df, ["transaction_id"])


TAG_DUPLICATES_SQL = """
    SELECT *, count(*) OVER (PARTITION BY transaction_id) AS duplicate_count FROM bronze_sales"""


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bronze duplicates by transaction, by customer and date, and by full row."""
    bronze_df = read_dataset(spark, data_dir, "bronze_sales")
    return duplicates.summarize_duplicates_by_keys(bronze_df, _business_keys(bronze_df))


DUPLICATE_SUMMARY_SQL = """
    WITH copies AS (
        SELECT 'transaction' AS key_name, count(*) AS n FROM bronze_sales GROUP BY transaction_id
        UNION ALL SELECT 'customer_date', count(*) FROM bronze_sales GROUP BY customer_id, sale_date
        UNION ALL SELECT 'whole_row', n FROM (SELECT *, count(*) AS n FROM bronze_sales GROUP BY ALL))
    SELECT key_name, coalesce(sum(n), 0)::BIGINT AS total_records, count(n) AS unique_keys,
           count(*) FILTER (n > 1) AS duplicate_keys,
           total_records - unique_keys AS duplicate_records,
           coalesce(100 * duplicate_records / nullif(total_records, 0), 0) AS duplicate_percentage
    FROM (VALUES ('transaction'), ('customer_date'), ('whole_row')) names(key_name)
    LEFT JOIN copies USING (key_name) GROUP BY key_name"""


def duplicate_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate `duplicate_summary` in a single scan, without shuffling any rows."""
    bronze_df = read_dataset(spark, data_dir, "bronze_sales")
    return duplicates.estimate_duplicates(bronze_df, _business_keys(bronze_df))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicated transaction with the columns that have conflicting values."""
    bronze_df = read_dataset(spark, data_dir, "bronze_sales")
    return duplicates.find_duplicate_conflicts(
        bronze_df, "transaction_id", BUSINESS_COLUMNS
    )


_VARYING = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in BUSINESS_COLUMNS
)
DUPLICATE_CONFLICTS_SQL = f"""
    SELECT transaction_id, count(*) AS copies,
           count(DISTINCT row({", ".join(BUSINESS_COLUMNS)})) AS versions,
           concat_ws(',', {_VARYING}) AS conflicting_columns,
           min(ingestion_timestamp) AS first_loaded, max(ingestion_timestamp) AS last_loaded
    FROM bronze_sales WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING copies > 1"""


def duplicate_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transaction IDs that refer to the same sale into connected components."""
    bronze_df = read_dataset(spark, data_dir, "bronze_sales")
    return duplicates.find_duplicate_chains(bronze_df, "transaction_id", SAME_SALE)


DUPLICATE_CHAINS_SQL = f"""
    WITH RECURSIVE links AS (
        SELECT DISTINCT a.transaction_id AS source, b.transaction_id AS target
        FROM bronze_sales a JOIN bronze_sales b USING ({", ".join(SAME_SALE)})
        WHERE a.transaction_id <> b.transaction_id),
    reachable(source, target) AS (
        SELECT source, source FROM links
        UNION SELECT r.source, l.target FROM reachable r JOIN links l ON r.target = l.source)
    SELECT source AS transaction_id, min(target) AS chain_id, count(*) AS chain_size
    FROM reachable GROUP BY source"""
