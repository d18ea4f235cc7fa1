"""Run all checks in a quality policy in a single pass over a table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bool_or, col, count, count_if, inline, lit

from tillbook.functions.columns import any_of, column
from tillbook.functions.dates import resolve_utc_datetime
from tillbook.quality.checks import (
    ERROR,
    FAIL,
    PASS,
    WARNING,
    fail_if,
    build_report_struct,
)
from tillbook.quality.policy import QualityPolicy


def run_checks(
    df: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    as_of: datetime | Column | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run the policy's checks and return one row per check, and per `by` group if given.

    The columns are `check_name`, `metric`, `status`, `message`, `critical` and `overall_status`,
    which is FAIL only if a critical check fails. `as_of` is the reference time for freshness
    checks: a datetime or an expression over the `by` columns. It defaults to the current time.
    """
    if not policy.checks:
        raise ValueError("The quality policy has no checks")
    as_of_col = as_of if isinstance(as_of, Column) else lit(resolve_utc_datetime(as_of))
    outcomes = [(check.name, check.outcome(df, as_of_col)) for check in policy.checks]
    result_structs = [
        build_report_struct(
            check_name=name,
            metric=outcome.metric.cast("double"),
            status=outcome.status,
            message=outcome.message,
            critical=lit(name in policy.critical),
        )
        for name, outcome in outcomes
    ]
    has_critical_failure = any_of(
        o.status == FAIL for name, o in outcomes if name in policy.critical
    )

    for check in policy.checks:
        df = check.prepare(df)
    group_columns = [column(name) for name in by]
    return (
        df.groupBy(*group_columns)
        .agg(
            array(*result_structs).alias("results"),
            fail_if(has_critical_failure).alias("overall_status"),
        )
        .select(*group_columns, inline("results"), "overall_status")
    )


def count_by_status(results_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize `run_checks` results as a count per status and an overall status."""
    status_by_alias = {
        "passed": PASS,
        "failed": FAIL,
        "warnings": WARNING,
        "errors": ERROR,
    }
    return results_df.groupBy(*map(column, by)).agg(
        count("*").alias("total_checks"),
        *(
            count_if(col("status") == status).alias(name)
            for name, status in status_by_alias.items()
        ),
        fail_if(bool_or(col("overall_status") == FAIL)).alias("overall_status"),
    )
