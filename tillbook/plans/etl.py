"""End-to-end ETL pipeline from landing files to gold. Stages share state only through tables."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame

from tillbook.functions.dates import optional_date
from tillbook.operators.summaries import DEFAULT_SUMMARIES, SUMMARY_NAMES
from tillbook.plans import merge
from tillbook.plans.gold import get_gold_tables, publish_gold, refresh_gold
from tillbook.plans.ingest import FileFormat, LoadType, ingest, load_date
from tillbook.plans.runs import (
    DataRejectedError,
    RunReport,
    Stage,
    new_run_id,
    run_stages,
)
from tillbook.plans.silver import build_silver_sales, transform
from tillbook.plans.validation import SUCCESS, validate
from tillbook.quality.checks import FAIL, PASS
from tillbook.quality.policy import QualityPolicy
from tillbook.sources.landing import LandingFiles
from tillbook.sources.partitioning import Grain
from tillbook.sources.tables import Table, Warehouse

BRONZE_TABLE = "sales_bronze"
SILVER_TABLE = "sales_silver"
ACCEPTED_SALES_TABLE = "accepted_sales"
INVALID_SALES_TABLE = "invalid_sales"
VERSIONS_TABLE = "sales_versions"
QUALITY_LOG_TABLE = "data_quality_metrics"
RUN_LOG_TABLE = "run_log"

ALL_STAGES = ("ingestion", "transformation", "validation", "publication")


def get_ingestion_tables(
    warehouse: Warehouse, bronze_name: str = BRONZE_TABLE
) -> tuple[Table, Table]:
    """Return a bronze table and its dead-letter table for unreadable input."""
    return warehouse.table(bronze_name), warehouse.table(f"{bronze_name}_unreadable")


def get_change_log_table(silver: Table) -> Table:
    """Return the table of `silver` changes not yet applied to gold."""
    return silver.side_table("changes")


def replace_sale_date(
    batch_df: DataFrame,
    target_date: date,
    bronze: Table,
    silver: Table,
    gold: Mapping[str, Table],
    change_log: Table,
) -> merge.MergeReport:
    """Overwrite one sale date in bronze with the batch's rows for that date, then update silver and gold.

    The result matches a full rebuild from the updated bronze, but only affected partitions
    and groups are rewritten. Safe to retry after an interruption.
    """
    load_date(bronze, batch_df, target_date)
    report = merge.sync_replaced_date(bronze, silver, target_date, change_log)
    refresh_gold(silver, gold, change_log)
    return report


@dataclass(frozen=True)
class SalesEtl:
    """A pipeline run. To resume it, call `run` again from any process with the same `run_id`.

    A "full" run rebuilds every table. A "new_files" run is the nightly load: it reads only newly
    landed files, merges their rows regardless of sale date, and recomputes the affected gold groups.
    An "incremental" run overwrites `target_date`, which is also the date every run validates. All three
    produce the same silver and gold as a rebuild from bronze. Set `policy` to None to write gold
    without a quality gate.
    """

    warehouse: Warehouse
    source: LandingFiles | str
    file_format: FileFormat | str = FileFormat.CSV
    load_type: LoadType | str = LoadType.FULL
    target_date: date | str | None = None
    as_of: datetime | None = None
    fail_on_critical: bool = False
    policy: QualityPolicy | None = QualityPolicy()
    summaries: Sequence[str] = DEFAULT_SUMMARIES
    split_products_by: Sequence[str] = ()
    grain: Grain = Grain.DAY
    run_id: str = field(default_factory=new_run_id)

    def run(self, stages: Sequence[str] = ALL_STAGES, attempts: int = 3) -> RunReport:
        """Run the named stages in order, stopping at the first failed stage."""
        available_stages = self.stages()
        selected_stages = {name: available_stages[name] for name in stages}
        return run_stages(
            selected_stages, self.warehouse.table(RUN_LOG_TABLE), self.run_id, attempts
        )

    def stages(self) -> dict[str, Stage]:
        """Return the stages keyed by name, in execution order."""
        return {
            "ingestion": self._ingest,
            "transformation": self._transform,
            "validation": self._validate,
            "publication": self._publish,
        }

    def _ingest(self) -> dict:
        report = ingest(
            self.source,
            *get_ingestion_tables(self.warehouse),
            file_format=self.file_format,
            load_type=self.load_type,
            target_date=self.target_date,
            as_of=self.as_of,
            grain=self.grain,
        )
        return asdict(report)

    def _transform(self) -> dict:
        bronze = self.warehouse.table(BRONZE_TABLE)
        silver = self.warehouse.table(SILVER_TABLE)
        change_log = get_change_log_table(silver)
        if self.load_type == LoadType.FULL or not silver.exists():
            last_write = bronze.last_write()
            merge.log_rebuild(change_log, build_silver_sales(bronze.read()))
            report = transform(bronze, silver, grain=self.grain)
            merge.save_merge_checkpoint(silver, bronze, last_write)
            return asdict(report)

        sync_report = merge.MergeReport(0, 0, ())
        if self.load_type == LoadType.INCREMENTAL:
            sale_date = optional_date(self.target_date)
            sync_report = merge.sync_replaced_date(
                bronze, silver, sale_date, change_log
            )
        return asdict(sync_report + merge.merge_new_loads(bronze, silver, change_log))

    def _validate(self) -> dict:
        silver = self.warehouse.table(SILVER_TABLE)
        column_results = validate(
            silver, self.target_date, self.fail_on_critical
        ).collect()
        metrics = {
            "records_checked": column_results[0].records_checked,
            "failed_columns": sum(result.status == FAIL for result in column_results),
        }
        if column_results[0].run_status != SUCCESS:
            error_messages = (
                f"{result.column_name} ({result.reason or 'too many missing values'})"
                for result in column_results
                if result.status != PASS
            )
            raise DataRejectedError(
                f"Silver is not valid: {', '.join(error_messages)}", metrics
            )
        return metrics

    def _publish(self) -> dict:
        silver = self.warehouse.table(SILVER_TABLE)
        change_log = get_change_log_table(silver)
        # The change log is cleared afterwards, so also refresh summaries published by earlier runs.
        all_tables = get_gold_tables(self.warehouse, [*self.summaries, *SUMMARY_NAMES])
        gold = {
            name: table
            for name, table in all_tables.items()
            if name in self.summaries or table.exists()
        }
        if self.policy is None:
            return refresh_gold(silver, gold, change_log, self.split_products_by)
        gate_report = publish_gold(
            silver,
            gold,
            self.warehouse.table(QUALITY_LOG_TABLE),
            self.run_id,
            self.policy,
            self.as_of,
            split_products_by=self.split_products_by,
            change_log=change_log,
        )
        if not gate_report.published:
            raise DataRejectedError(
                f"Gold is blocked by {', '.join(gate_report.blocked_by)}",
                gate_report.statuses,
            )
        return dict(gate_report.statuses)
