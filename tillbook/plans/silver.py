"""Silver layer: valid bronze rows, deduplicated by transaction, with a parsed date and revenue columns."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit
from pyspark.sql.types import DoubleType, FloatType

from tillbook.functions.columns import all_of, column
from tillbook.functions.dates import coerce_to_date, optional_date
from tillbook.operators.cleansing import has_any_value, filter_by_date
from tillbook.operators.dedup import deduplicate, deduplicate_transactions
from tillbook.operators.revenue import REVENUE_COLUMNS, with_revenue
from tillbook.operators.summaries import ColumnRoles
from tillbook.sources.partitioning import (
    Grain,
    prune_partitions,
    replace_date,
    drop_partition_column,
)
from tillbook.sources.tables import Table

logger = logging.getLogger(__name__)

KEY = "transaction_id"


@dataclass(frozen=True)
class TransformReport:
    """Row counts after each step of the transformation."""

    bronze_records: int
    cleansed_records: int
    deduped_records: int
    duplicates_removed: int


def validity_conditions(
    bronze_df: DataFrame, roles: ColumnRoles = ColumnRoles()
) -> dict[str, Column]:
    """Return silver's validation rules, keyed by the name used to label dead-letter rows."""

    def is_finite(name: str) -> Column:
        # Spark orders NaN above infinity, so this excludes both.
        is_float_type = isinstance(
            bronze_df.schema[name].dataType, (FloatType, DoubleType)
        )
        return column(name) < math.inf if is_float_type else lit(True)

    return {
        "all_missing": has_any_value(
            bronze_df, (*roles.keys, roles.date, roles.amount)
        ),
        roles.quantity: (column(roles.quantity) >= 0) & is_finite(roles.quantity),
        roles.amount: (column(roles.amount) > 0) & is_finite(roles.amount),
    }


def is_valid(bronze_df: DataFrame, roles: ColumnRoles = ColumnRoles()) -> Column:
    """Return a predicate that is true for rows passing all validation rules, and false or null otherwise."""
    return all_of(validity_conditions(bronze_df, roles).values())


def get_precedence_columns(
    sales_df: DataFrame, roles: ColumnRoles = ColumnRoles()
) -> list[str]:
    """Return the columns that rank a transaction's rows, most significant first; nulls rank lowest."""
    columns = (
        drop_partition_column(sales_df).drop(*roles.keys, *REVENUE_COLUMNS).columns
    )
    leading_columns = (
        roles.date,
        "ingestion_timestamp",
        roles.amount,
        roles.quantity,
        *roles.tie_breakers,
    )
    return [
        name for name in dict.fromkeys((*leading_columns, *columns)) if name in columns
    ]


def cleanse_sales(
    bronze_df: DataFrame, roles: ColumnRoles = ColumnRoles()
) -> DataFrame:
    """Return valid rows, including duplicates, with parsed dates. Date strings that are not strict ISO become null."""
    valid_df = drop_partition_column(bronze_df).filter(is_valid(bronze_df, roles))
    return valid_df.withColumn(
        roles.date,
        coerce_to_date(column(roles.date), bronze_df.schema[roles.date].dataType),
    )


def build_silver_sales(
    bronze_df: DataFrame, roles: ColumnRoles = ColumnRoles()
) -> DataFrame:
    """Build the silver rows from bronze. Row order and exact duplicates do not affect the result."""
    return with_revenue(
        _get_latest_sales(bronze_df, roles),
        amount=roles.amount,
        quantity=roles.quantity,
    )


def write_silver(
    bronze_df: DataFrame,
    silver: Table,
    grain: Grain = Grain.DAY,
    roles: ColumnRoles = ColumnRoles(),
) -> int:
    """Overwrite `silver` with the `build_silver_sales` rows, partitioned by sale date. Return the row count."""
    # Add the revenue columns last to keep them out of the shuffle.
    clustered_df = grain.arrange(_get_latest_sales(bronze_df, roles), roles.date)
    sales_df = with_revenue(clustered_df, amount=roles.amount, quantity=roles.quantity)
    return silver.replace(sales_df, grain.column)


def select_silver_columns(bronze_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given bronze columns of the silver rows, more cheaply than building all of silver.

    Tie-breakers that rank after every requested column cannot change the result. Catalyst cannot
    infer that, so they are pruned here to avoid reading and shuffling them.
    """
    precedence_columns = get_precedence_columns(bronze_df)
    while precedence_columns and precedence_columns[-1] not in columns:
        precedence_columns.pop()
    pruned_df = cleanse_sales(bronze_df).select(KEY, *precedence_columns)
    return deduplicate_transactions(pruned_df, precedence_columns).select(*columns)


def compute_stage_counts(bronze_df: DataFrame) -> DataFrame:
    """Return the `TransformReport` counts as a single row, without building silver."""
    per_transaction_df = bronze_df.groupBy(KEY).agg(
        count("*").alias("rows"), count_if(is_valid(bronze_df)).alias("valid")
    )
    cleansed_count = coalesce(F.sum("valid"), lit(0))
    deduped_count = count_if(col("valid") > 0)
    return per_transaction_df.agg(
        coalesce(F.sum("rows"), lit(0)).alias("bronze_records"),
        cleansed_count.alias("cleansed_records"),
        deduped_count.alias("deduped_records"),
        (cleansed_count - deduped_count).alias("duplicates_removed"),
    )


def transform(
    bronze: Table | DataFrame,
    silver: Table,
    target_date: date | str | None = None,
    grain: Grain = Grain.DAY,
    roles: ColumnRoles = ColumnRoles(),
) -> TransformReport:
    """Write silver from bronze, either in full or for `target_date` only, leaving other dates untouched.

    A single-date run reads only that date's bronze rows, so a transaction that was corrected to another
    date stays in silver under both dates. The jobs in `merge` move it instead.
    """
    bronze_df = bronze.read() if isinstance(bronze, Table) else bronze
    sale_date = optional_date(target_date)
    if sale_date is None:
        deduped_count = write_silver(bronze_df, silver, grain, roles)
    else:
        bronze_df = filter_by_date(
            prune_partitions(bronze_df, sale_date, sale_date), sale_date, roles.date
        )
        replace_date(
            silver, build_silver_sales(bronze_df, roles), sale_date, grain, roles.date
        )
        deduped_count = filter_by_date(
            prune_partitions(silver.read(), sale_date, sale_date), sale_date, roles.date
        ).count()

    # Use a separate narrow scan: counters upstream of a shuffle double-count when an executor is lost.
    total_count, cleansed_count = bronze_df.agg(
        count("*"), count_if(is_valid(bronze_df, roles))
    ).first()
    report = TransformReport(
        total_count, cleansed_count, deduped_count, cleansed_count - deduped_count
    )
    logger.info("Wrote %s: %s", silver.name, report)
    return report


def _get_latest_sales(bronze_df: DataFrame, roles: ColumnRoles) -> DataFrame:
    return deduplicate(
        cleanse_sales(bronze_df, roles),
        roles.keys,
        get_precedence_columns(bronze_df, roles),
    )
