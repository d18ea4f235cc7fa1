"""Validation job that checks the null rates of silver's key columns for a given date."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, count, lit, try_divide, when

from tillbook.functions.columns import any_of
from tillbook.functions.dates import optional_date, resolve_utc_datetime
from tillbook.functions.numbers import safe_divide
from tillbook.operators.cleansing import filter_by_date
from tillbook.quality.checks import (
    FAIL,
    PASS,
    SKIPPED,
    WARNING,
    NullRate,
    aggregate_to_rows,
    build_report_struct,
)
from tillbook.quality.policy import KEY_NULL_RATE_CHECK
from tillbook.sources.partitioning import prune_partitions, drop_partition_column
from tillbook.sources.tables import Table

SUCCESS, FAILED = "SUCCESS", "FAILED"


def validate(
    silver: Table,
    target_date: date | str | None = None,
    fail_on_critical: bool = False,
    check: NullRate = KEY_NULL_RATE_CHECK,
) -> DataFrame:
    """Return the `null_profile` for `target_date` (default today), or for all rows if that date has none.

    Raises `MissingTableError` if silver has not been written.
    """
    df = silver.read()
    if "sale_date" in df.columns:
        sale_date = optional_date(target_date) or resolve_utc_datetime().date()
        daily_df = filter_by_date(prune_partitions(df, sale_date, sale_date), sale_date)
        df = df if daily_df.isEmpty() else daily_df
    return null_profile(drop_partition_column(df), check, fail_on_critical)


def null_profile(
    df: DataFrame, check: NullRate = KEY_NULL_RATE_CHECK, fail_on_critical: bool = False
) -> DataFrame:
    """Return one row per checked column, with its null statistics, its status and the run status.

    `null_percentage` is the fraction of missing values to four decimal places; the status uses the
    unrounded value. A column is SKIPPED, with a `reason`, if it is absent or there are no rows.
    `run_status` is FAILED if a column fails and `fail_on_critical` is set, otherwise WARNING if one
    was skipped, otherwise SUCCESS.
    """
    row_count = count("*")
    null_counts = check.null_counts(df)

    def profile_column(name: str) -> dict[str, Column]:
        is_absent = lit(name not in null_counts)
        skip_reason = when(row_count == 0, "no rows to check").when(
            is_absent, "no such column"
        )
        null_count = when(skip_reason.isNull(), null_counts.get(name, row_count))
        null_rate = try_divide(null_count.cast("decimal(20,0)"), row_count)
        exceeds_limit = safe_divide(null_count, row_count) > check.limit
        return {
            "null_count": null_count,
            "null_percentage": bround(null_rate, 4).cast("decimal(5,4)"),
            "status": when(skip_reason.isNotNull(), SKIPPED)
            .when(exceeds_limit, FAIL)
            .otherwise(PASS),
            "reason": skip_reason,
        }

    profiles = {name: profile_column(name) for name in check.columns or df.columns}
    statuses = [profile["status"] for profile in profiles.values()]
    run_status = (
        when(
            any_of(status == FAIL for status in statuses) & lit(fail_on_critical),
            FAILED,
        )
        .when(any_of(status == SKIPPED for status in statuses), WARNING)
        .otherwise(SUCCESS)
    )
    return aggregate_to_rows(
        df,
        [
            build_report_struct(
                column_name=name,
                records_checked=row_count,
                **profile,
                run_status=run_status
            )
            for name, profile in profiles.items()
        ],
    )
