"""Data-quality monitoring over time and per store, to surface issues that table-level checks hide."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    inline,
    lit,
    row_number,
    unix_date,
)

from tillbook.functions.dates import (
    coerce_to_date,
    to_utc_date,
    resolve_utc_datetime,
    utc_midnight,
)
from tillbook.functions.numbers import safe_divide, sum_or_zero
from tillbook.operators.cleansing import parse_dates
from tillbook.quality.checks import (
    Freshness,
    NullRate,
    RecordCount,
    build_report_struct,
)
from tillbook.quality.policy import (
    RECORD_COUNT_CHECK,
    KEY_NULL_RATE_CHECK,
    QualityPolicy,
)
from tillbook.quality.suite import run_checks
from tillbook.schema import DATE_PATTERNS


def expected_counts_from_slips(slips_df: DataFrame) -> DataFrame:
    """Sum `expected_count` per sale date from delivery slips (manifests), deduplicating resent slips."""
    deduped_df = slips_df.select("slip_id", "sale_date", "expected_count").distinct()
    return deduped_df.groupBy("sale_date").agg(
        F.sum("expected_count").alias("expected_count")
    )


def check_daily_counts(
    sales_df: DataFrame,
    expected_df: DataFrame,
    check: RecordCount = RECORD_COUNT_CHECK,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compare each sale date's row count with the `expected_count` from slips or a forecast."""
    return check.report_by(
        parse_dates(sales_df, DATE_PATTERNS), expected_df, [*group_by, "sale_date"]
    )


def freshness_by_store(
    sales_df: DataFrame,
    stores_df: DataFrame,
    as_of: datetime | None = None,
    max_age_hours: float = 24,
) -> DataFrame:
    """Report the time since each store's latest ingestion. A known store with no data gets WARNING."""
    check = Freshness("ingestion_timestamp", max_age_hours=max_age_hours)
    latest_ingestion_df = sales_df.groupBy("store_id").agg(
        F.max(check.column).alias("newest")
    )
    known_stores_df = stores_df.select("store_id", lit(True).alias("known")).distinct()
    return (
        latest_ingestion_df.join(known_stores_df, "store_id", "full")
        .filter(col("store_id").isNotNull())
        .withColumn("known_store", col("known").isNotNull())
        .withColumns(check.assess(col("newest"), lit(resolve_utc_datetime(as_of))))
        .drop("newest", "known")
    )


def check_daily_loads(
    sales_df: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Run the policy on the rows loaded on each UTC `run_date`, as of the end of that day."""
    loads_df = sales_df.withColumn("run_date", to_utc_date(col("ingestion_timestamp")))
    return run_checks(
        loads_df, policy, utc_midnight(date_add("run_date", 1)), by=["run_date"]
    )


def null_failure_streaks(
    sales_df: DataFrame, check: NullRate = KEY_NULL_RATE_CHECK
) -> DataFrame:
    """Find streaks of consecutive ingestion dates on which a column failed the null rate check."""
    column_stats = [
        build_report_struct(
            column_name=name,
            nulls=null_count,
            fraction=safe_divide(null_count, count("*")),
        )
        for name, null_count in check.null_counts(sales_df).items()
    ]
    failures_df = (
        sales_df.groupBy(to_utc_date(col("ingestion_timestamp")).alias("day"))
        .agg(array(*column_stats).alias("columns"))
        .select("day", inline("columns"))
        .filter(col("fraction") > check.limit)
    )
    # Gaps and islands: day minus rank is constant within a streak. Each window has at most one row per day.
    rank = row_number().over(Window.partitionBy("column_name").orderBy("day"))
    return (
        failures_df.withColumn("streak", unix_date("day") - rank)
        .groupBy("column_name", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("days"),
            F.sum("nulls").alias("null_count"),
            F.max("fraction").alias("worst_fraction"),
        )
        .drop("streak")
    )


def late_arrival_profile(sales_df: DataFrame) -> DataFrame:
    """Return the row count, total amount and cumulative share of rows by ingestion delay in days."""
    sale_date = coerce_to_date(col("sale_date"), sales_df.schema["sale_date"].dataType)
    days_late = datediff(to_utc_date(col("ingestion_timestamp")), sale_date).alias(
        "days_late"
    )
    total_amount = sum_or_zero(
        col("sale_amount"), sales_df.schema["sale_amount"].dataType
    )
    delays_df = (
        sales_df.select(days_late, "sale_amount")
        .filter(col("days_late").isNotNull())
        .groupBy("days_late")
        .agg(count("*").alias("record_count"), total_amount.alias("total_amount"))
    )
    # With one row per delay, these unpartitioned windows are bounded by the date range, not the table size.
    cumulative_count = F.sum("record_count").over(Window.orderBy("days_late"))
    total_count = F.sum("record_count").over(Window.partitionBy())
    return delays_df.withColumn(
        "cumulative_share", safe_divide(cumulative_count, total_count)
    )
