"""Gold layer: one table per silver summary, with full rebuilds, a quality gate and incremental refresh."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit

from tillbook.operators.joins import broadcast_if_small, join_lookup, join_on_keys
from tillbook.operators.summaries import (
    DEFAULT_SUMMARIES,
    ColumnRoles,
    build_summaries,
    with_calendar_columns,
)
from tillbook.plans.merge import CHANGE, REBUILT
from tillbook.plans.upsert import upsert
from tillbook.quality.checks import ERROR, FAIL
from tillbook.quality.policy import QualityPolicy
from tillbook.quality.suite import run_checks
from tillbook.sources.partitioning import Grain, drop_partition_column
from tillbook.sources.staging import stage
from tillbook.sources.storage import StoragePath, work_folder
from tillbook.sources.tables import Table, Warehouse

logger = logging.getLogger(__name__)

# Length of the ISO date prefix shared by all rows in a group, for each time-based summary.
_DATE_PREFIX_LENGTHS = {
    "daily": len("yyyy-MM-dd"),
    "monthly": len("yyyy-MM"),
    "weekly": len("yyyy"),
}


@dataclass(frozen=True)
class QualityGateReport:
    """The status of each quality check, and the critical checks that blocked publication."""

    statuses: Mapping[str, str]
    blocked_by: tuple[str, ...]

    @property
    def published(self) -> bool:
        """Whether gold was written."""
        return not self.blocked_by


def get_gold_tables(
    warehouse: Warehouse,
    summary_names: Sequence[str] = DEFAULT_SUMMARIES,
    prefix: str = "sales_gold",
) -> dict[str, Table]:
    """Return the gold table for each summary name, such as `sales_gold_daily`."""
    return {name: warehouse.table(f"{prefix}_{name}") for name in summary_names}


def write_gold(
    silver: Table,
    gold: Mapping[str, Table],
    split_products_by: Sequence[str] = (),
    roles: ColumnRoles = ColumnRoles(),
) -> dict[str, int]:
    """Overwrite each gold table with its summary of silver and return the row count per table.

    Key and grouping columns keep their silver column names.
    """
    summaries = build_summaries(silver.read(), list(gold), roles, split_products_by)
    # Rebalancing controls file sizes and lets Spark skip the sort; tables do not preserve row order.
    return {
        name: gold[name].replace(df.hint("rebalance")) for name, df in summaries.items()
    }


def publish_gold(
    silver: Table,
    gold: Mapping[str, Table],
    quality_log: Table,
    run_id: str,
    policy: QualityPolicy = QualityPolicy(),
    as_of: datetime | None = None,
    *,
    split_products_by: Sequence[str] = (),
    roles: ColumnRoles = ColumnRoles(),
    change_log: Table | None = None,
) -> QualityGateReport:
    """Run quality checks on silver, log the results under `run_id`, and write gold unless blocked.

    A critical check that fails or cannot run blocks publication and leaves gold unchanged. Other
    failures and all warnings are only logged. With a `change_log`, gold is refreshed incrementally,
    and changes from a blocked run remain in the log for the next run.
    """
    results_df = run_checks(drop_partition_column(silver.read()), policy, as_of)
    upsert(quality_log, results_df.select(lit(run_id).alias("run_id"), "*"), ["run_id"])
    logged_results = quality_log.read().filter(col("run_id") == run_id).collect()

    failed_results = [
        result for result in logged_results if result.status in (FAIL, ERROR)
    ]
    for result in failed_results:
        logger.warning(
            "%s failed on %s: %s", result.check_name, silver.name, result.message
        )
    report = QualityGateReport(
        statuses={
            result.check_name: result.status
            for result in (*logged_results, *failed_results)
        },
        blocked_by=tuple(
            sorted(result.check_name for result in failed_results if result.critical)
        ),
    )
    if report.published and change_log is not None:
        refresh_gold(silver, gold, change_log, split_products_by, roles)
    elif report.published:
        write_gold(silver, gold, split_products_by, roles)
    return report


def refresh_gold(
    silver: Table,
    gold: Mapping[str, Table],
    change_log: Table,
    split_products_by: Sequence[str] | None = None,
    roles: ColumnRoles = ColumnRoles(),
) -> dict[str, int]:
    """Recompute the groups affected by logged silver changes, then clear the change log.

    Returns the number of groups recomputed per table. Groups are re-aggregated rather than adjusted
    by deltas, so min/max values stay correct and an interrupted refresh can be retried. Pass every gold
    table that depends on the log. A table is fully rebuilt if it does not exist, if silver was rebuilt,
    or if `split_products_by` differs from its grouping. The existing grouping is kept by default.
    """
    needs_rebuild = {name for name, table in gold.items() if not table.exists()}
    if "product" in gold.keys() - needs_rebuild:
        current_grouping = _get_grouping_keys(gold["product"].read())[1:]
        split_products_by = (
            current_grouping if split_products_by is None else list(split_products_by)
        )
        needs_rebuild |= {"product"} if split_products_by != current_grouping else set()
    change_types = (
        change_log.read().agg(collect_set(CHANGE)).first()[0]
        if change_log.exists()
        else []
    )
    rebuild_tables = {
        name: table
        for name, table in gold.items()
        if name in needs_rebuild or REBUILT in change_types
    }

    group_counts = write_gold(silver, rebuild_tables, split_products_by or (), roles)
    if change_types:
        changes_df = change_log.read()
        with work_folder(silver.spark, "refresh") as work_dir:
            for name in gold.keys() - rebuild_tables.keys():
                group_counts[name] = _refresh_summary(
                    name, gold[name], silver.read(), changes_df, roles, work_dir / name
                )
        change_log.replace(changes_df.limit(0))
    return {name: group_counts.get(name, 0) for name in gold}


def _get_grouping_keys(summary_df: DataFrame) -> list[str]:
    return summary_df.columns[: summary_df.columns.index("total_revenue")]


def _refresh_summary(
    summary_name: str,
    table: Table,
    sales_df: DataFrame,
    changes_df: DataFrame,
    roles: ColumnRoles,
    work_dir: StoragePath,
) -> int:
    existing_df = table.read()
    keys = _get_grouping_keys(existing_df)
    affected_keys_df, group_count, _ = stage(
        with_calendar_columns(changes_df, roles).select(*keys).distinct(), work_dir
    )

    grain = Grain.of(sales_df)
    if grain and summary_name in _DATE_PREFIX_LENGTHS:
        prefix_length = _DATE_PREFIX_LENGTHS[summary_name]
        period = grain.partition(changes_df, roles.date).substr(1, prefix_length)
        affected_periods = changes_df.agg(collect_set(period)).first()[0]
        sales_df = sales_df.filter(
            col(grain.column).substr(1, prefix_length).isin(affected_periods)
        )
    affected_sales_df = join_lookup(
        with_calendar_columns(sales_df, roles),
        affected_keys_df,
        keys,
        "left_semi",
        null_matches=True,
        lookup_rows=group_count,
    )

    recomputed_df = build_summaries(affected_sales_df, [summary_name], roles, keys[1:])[
        summary_name
    ]
    stale_keys_df = broadcast_if_small(affected_keys_df, group_count)
    unchanged_df = join_on_keys(
        existing_df, stale_keys_df, keys, "left_anti", null_matches=True
    )
    table.replace(
        unchanged_df.unionByName(recomputed_df.hint("rebalance")).hint("rebalance")
    )
    return group_count
