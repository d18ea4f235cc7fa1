"""Version history (SCD Type 2) of silver transactions for point-in-time queries."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, row_number, struct

from tillbook.functions.dates import to_utc_date, resolve_utc_datetime
from tillbook.operators.dedup import first_per_key
from tillbook.plans.silver import KEY, cleanse_sales, get_precedence_columns
from tillbook.schema import BUSINESS_COLUMNS, SALES_COLUMNS
from tillbook.sources.tables import Table

# Partition column: the UTC month of each version's `valid_from`.
_VALID_MONTH = "valid_month"


def build_sale_versions(bronze_df: DataFrame) -> DataFrame:
    """Return one row per transaction and ingestion time at which its silver row was inserted or changed.

    `version_no` starts at 1, and `valid_to` is null for the current version. Redelivered, invalid and
    lower-precedence rows do not create versions. Each load is deduplicated before the shuffle, so the
    window receives one row per transaction and load regardless of the number of duplicates.
    """
    sales_df = cleanse_sales(bronze_df).select(*SALES_COLUMNS, "ingestion_timestamp")
    deduped_df = first_per_key(
        sales_df,
        [KEY, "ingestion_timestamp"],
        list(map(desc, get_precedence_columns(sales_df))),
    )
    version_window = Window.partitionBy(KEY).orderBy("valid_from")
    business_values = struct(*BUSINESS_COLUMNS)
    return (
        deduped_df.withColumnRenamed("ingestion_timestamp", "valid_from")
        # Only sale date takes precedence over ingestion time: keep a row unless a prior one has a later sale date.
        .withColumn(
            "wins", col("sale_date").eqNullSafe(F.max("sale_date").over(version_window))
        )
        .filter("wins")
        .withColumn(
            "changes",
            ~business_values.eqNullSafe(lag(business_values).over(version_window)),
        )
        .filter("changes")
        .select(
            *SALES_COLUMNS,
            row_number().over(version_window).alias("version_no"),
            "valid_from",
            lead("valid_from").over(version_window).alias("valid_to"),
        )
    )


def write_versions(bronze_df: DataFrame, versions_table: Table) -> int:
    """Overwrite `versions_table` with the output of `build_sale_versions` and return the row count."""
    valid_month = (
        to_utc_date(col("valid_from")).cast("string").substr(1, len("yyyy-MM"))
    )
    versions_df = build_sale_versions(bronze_df).withColumn(_VALID_MONTH, valid_month)
    return versions_table.replace(
        versions_df.hint("rebalance", _VALID_MONTH), _VALID_MONTH
    )


def read_versions(versions_table: Table) -> DataFrame:
    """Read the rows written by `write_versions`, without the partition column."""
    return versions_table.read().drop(_VALID_MONTH)


def sales_as_of(versions_table: Table, as_of: datetime) -> DataFrame:
    """Return a snapshot of silver sales reflecting all loads up to and including `as_of`."""
    as_of = resolve_utc_datetime(as_of)
    has_started = (col(_VALID_MONTH) <= f"{as_of:%Y-%m}") & (col("valid_from") <= as_of)
    is_active = has_started & (col("valid_to").isNull() | (col("valid_to") > as_of))
    return versions_table.read().filter(is_active).select(*SALES_COLUMNS)
