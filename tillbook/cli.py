"""Run one job against a warehouse and print its report as JSON.

The exit status is 0 on success and 1 if the job or its data quality checks failed, so that a
scheduler can chain the commands.
"""

import json
import logging
import time
import tomllib
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.dates import optional_date
from tillbook.operators.imputation import fill_missing
from tillbook.operators.summaries import DEFAULT_SUMMARIES, SUMMARY_NAMES, ColumnRoles
from tillbook.plans import (
    clustering,
    compaction,
    dead_letters,
    etl,
    gold,
    history,
    ingest,
    merge,
    silver,
    validation,
)
from tillbook.plans.runs import new_run_id
from tillbook.plans.validation import FAILED, SUCCESS
from tillbook.quality import suite
from tillbook.quality.checks import FAIL
from tillbook.quality.policy import QualityPolicy
from tillbook.queries.catalogue import all_queries
from tillbook.session import build_session, checkpoint_rows
from tillbook.sources.landing import LandingFiles
from tillbook.sources.partitioning import (
    LOAD_ID,
    Grain,
    read_by_date,
    drop_partition_column,
)
from tillbook.sources.tables import DEFAULT_DATABASE, Table, Warehouse
from tillbook.streaming.bronze import ingest_files, read_sales_stream
from tillbook.streaming.control import StreamControl
from tillbook.streaming.monitors import monitor_hourly_quality
from tillbook.streaming.silver import maintain_gold

logger = logging.getLogger(__name__)

Command = Callable[[Warehouse, Namespace], dict]


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _load_roles(path: str) -> ColumnRoles:
    with open(path, "rb") as file:
        config = tomllib.load(file)
    return ColumnRoles(
        **{
            role: tuple(name) if isinstance(name, list) else name
            for role, name in config.items()
        }
    )


# `add_argument` keyword arguments for each command-line option.
_OPTIONS = {
    "source": {"required": True, "help": "the landing folder, or a single file"},
    "prefix": {
        "default": "",
        "help": "take only files whose path under the source starts so",
    },
    "format": {"choices": [*map(str, ingest.FileFormat)], "default": "csv"},
    "load-type": {"choices": [*map(str, ingest.LoadType)], "default": "full"},
    "target-date": {
        "type": optional_date,
        "help": "the sale date to work on, as YYYY-MM-DD",
    },
    "skip-redelivered": {
        "action": "store_true",
        "help": "leave out files that repeat another",
    },
    "skip-hidden": {
        "action": "store_true",
        "help": "leave out names that start with _ or .",
    },
    "modified-after": {
        "type": datetime.fromisoformat,
        "help": "where the first run starts",
    },
    "modified-from": {
        "type": datetime.fromisoformat,
        "help": "leave out files older than this",
    },
    "modified-until": {
        "type": datetime.fromisoformat,
        "help": "leave out files newer than this",
    },
    "checkpoint": {
        "required": True,
        "help": "the shared folder for the stream's progress",
    },
    "interval": {
        "help": "keep running and look for new files this often, such as '1 minute'"
    },
    "as-of": {
        "type": datetime.fromisoformat,
        "help": "the run's clock; the default is now",
    },
    "table": {"required": True},
    "bronze-table": {"default": etl.BRONZE_TABLE},
    "silver-table": {"default": etl.SILVER_TABLE},
    "delivery-table": {"required": True, "help": "the raw rows to merge"},
    "grain": {
        "choices": ["day", "month"],
        "default": "day",
        "help": "the partitions' span",
    },
    "first-date": {"type": date.fromisoformat, "required": True},
    "last-date": {"type": date.fromisoformat, "required": True},
    "fail-on-critical": {
        "action": "store_true",
        "help": "fail if key columns are too often null",
    },
    "policy": {"help": "a TOML file that adjusts the standard quality policy"},
    "summaries": {"nargs": "+", "choices": SUMMARY_NAMES, "default": DEFAULT_SUMMARIES},
    "split-products-by": {
        "nargs": "+",
        "default": (),
        "help": "further keys of the product summary",
    },
    "roles": {
        "type": _load_roles,
        "default": ColumnRoles(),
        "help": "a TOML file that names the source's columns",
    },
    "lookup-columns": {"nargs": "+", "default": clustering.LOOKUP_COLUMNS},
    "files": {"type": int, "default": 64, "help": "about how many files to write"},
    "stages": {"nargs": "+", "choices": etl.ALL_STAGES, "default": etl.ALL_STAGES},
    "run-id": {
        "help": "the id of an earlier run to resume or repeat; the default is a new one"
    },
    "attempts": {
        "type": int,
        "default": 3,
        "help": "how often to try a stage that breaks",
    },
    "fill": {
        "type": _parse_key_value,
        "nargs": "+",
        "required": True,
        "metavar": "COLUMN=VALUE",
    },
    "name": {"choices": all_queries(), "required": True, "metavar": "QUERY"},
    "data-dir": {
        "required": True,
        "help": "the folder that holds the Parquet extracts",
    },
    "file-mb": {"type": int, "default": compaction.TARGET_FILE_BYTES // 2**20},
}


def _run(warehouse: Warehouse, args: Namespace) -> dict:
    """Load, transform, validate and publish in one resumable run."""
    job = etl.SalesEtl(
        warehouse,
        _source(args),
        file_format=args.format,
        load_type=args.load_type,
        target_date=args.target_date,
        as_of=args.as_of,
        fail_on_critical=args.fail_on_critical,
        policy=_load_policy(warehouse, args),
        summaries=args.summaries,
        split_products_by=args.split_products_by,
        grain=Grain[args.grain.upper()],
        run_id=args.run_id or new_run_id(),
    )
    return asdict(job.run(args.stages, args.attempts))


def _ingest(warehouse: Warehouse, args: Namespace) -> dict:
    """Load landing files into bronze, overwriting the whole table or one sale date."""
    report = ingest.ingest(
        _source(args),
        *etl.get_ingestion_tables(warehouse, args.bronze_table),
        file_format=args.format,
        load_type=args.load_type,
        target_date=args.target_date,
        as_of=args.as_of,
        skip_redelivered=args.skip_redelivered,
    )
    return asdict(report)


def _ingest_inferred(warehouse: Warehouse, args: Namespace) -> dict:
    """Overwrite bronze from CSV files using schema inference."""
    tables = etl.get_ingestion_tables(warehouse, args.bronze_table)
    profile_df = ingest.ingest_inferring_schema(_source(args), *tables, args.as_of)
    return {"columns": _collect_report(profile_df)}


def _ingest_new(warehouse: Warehouse, args: Namespace) -> dict:
    """Incrementally append files modified since this feed's last load to bronze."""
    report = ingest.ingest_new_files(
        _source(args),
        *etl.get_ingestion_tables(warehouse, args.bronze_table),
        file_format=args.format,
    )
    return asdict(report)


def _watch(warehouse: Warehouse, args: Namespace) -> dict:
    """Stream each new file into bronze exactly once, regardless of modification time."""
    query = ingest_files(
        _source(args),
        *etl.get_ingestion_tables(warehouse, args.bronze_table),
        StreamControl(args.checkpoint, args.interval),
        args.format,
    )
    return _await_stream(query)


def _stream(warehouse: Warehouse, args: Namespace) -> dict:
    """Incrementally update silver and gold as files arrive."""
    sales_df, control = _read_landing_stream(warehouse, args)
    query = maintain_gold(
        sales_df,
        warehouse.table(args.silver_table),
        gold.get_gold_tables(warehouse, args.summaries),
        etl.get_change_log_table(warehouse.table(args.silver_table)),
        control,
    )
    return _await_stream(query)


def _monitor(warehouse: Warehouse, args: Namespace) -> dict:
    """Maintain a table of hourly null rates and rule violations as files arrive."""
    sales_df, control = _read_landing_stream(warehouse, args)
    return _await_stream(
        monitor_hourly_quality(sales_df, warehouse.table(args.table), control)
    )


def _transform(warehouse: Warehouse, args: Namespace) -> dict:
    """Build silver from bronze, in full or for one sale date."""
    bronze = warehouse.table(args.bronze_table)
    table = warehouse.table(args.silver_table)
    merge.log_rebuild(
        etl.get_change_log_table(table),
        silver.build_silver_sales(bronze.read(), args.roles),
    )
    return asdict(
        silver.transform(
            bronze, table, args.target_date, Grain[args.grain.upper()], args.roles
        )
    )


def _replace_sale_date(warehouse: Warehouse, args: Namespace) -> dict:
    """Overwrite one sale date in bronze, silver and all published gold tables from a raw table."""
    if args.target_date is None:
        raise ValueError("Name the day to replace with --target-date")
    delivery_df = warehouse.table(args.delivery_table).read()
    bronze = warehouse.table(args.bronze_table)
    table = warehouse.table(args.silver_table)
    layers = (
        bronze,
        table,
        _get_published_gold_tables(warehouse),
        etl.get_change_log_table(table),
    )
    return asdict(etl.replace_sale_date(delivery_df, args.target_date, *layers))


def _build_version_history(warehouse: Warehouse, args: Namespace) -> dict:
    """Write every version of each sale with its validity period (SCD Type 2)."""
    bronze_df = warehouse.table(args.bronze_table).read()
    return {
        "rows": history.write_versions(bronze_df, warehouse.table(etl.VERSIONS_TABLE))
    }


def _build_snapshot(warehouse: Warehouse, args: Namespace) -> dict:
    """Write a point-in-time snapshot of sales from the version history."""
    sales_df = history.sales_as_of(warehouse.table(etl.VERSIONS_TABLE), args.as_of)
    return {"rows": warehouse.table(args.table).replace(sales_df)}


def _cluster(warehouse: Warehouse, args: Namespace) -> dict:
    """Write a copy of silver clustered by the lookup columns to enable data skipping."""
    tables = warehouse.table(args.silver_table), warehouse.table(args.table)
    return {"rows": clustering.cluster_table(*tables, args.lookup_columns, args.files)}


def _merge(warehouse: Warehouse, args: Namespace) -> dict:
    """Upsert a table of raw rows into silver, logging the changes for `refresh`."""
    table = warehouse.table(args.silver_table)
    delivery_df = warehouse.table(args.delivery_table).read()
    return asdict(
        merge.merge_delivery(table, delivery_df, etl.get_change_log_table(table))
    )


def _backfill(warehouse: Warehouse, args: Namespace) -> dict:
    """Rebuild a range of sale dates in silver from bronze, logging the changes for `refresh`."""
    bronze = warehouse.table(args.bronze_table)
    table = warehouse.table(args.silver_table)
    return asdict(
        merge.backfill(
            bronze,
            table,
            args.first_date,
            args.last_date,
            etl.get_change_log_table(table),
        )
    )


def _quarantine(warehouse: Warehouse, args: Namespace) -> dict:
    """Split bronze into an accepted table and a dead-letter table."""
    accepted_count, rejected_count = dead_letters.quarantine_invalid_rows(
        warehouse.table(args.bronze_table).read(),
        warehouse.table(etl.ACCEPTED_SALES_TABLE),
        warehouse.table(etl.INVALID_SALES_TABLE),
    )
    return {"records_accepted": accepted_count, "records_rejected": rejected_count}


def _replay(warehouse: Warehouse, args: Namespace) -> dict:
    """Fill missing values in dead-letter records and merge those that become valid into silver."""
    report = dead_letters.replay_dead_letters(
        warehouse.table(etl.INVALID_SALES_TABLE),
        warehouse.table(args.silver_table),
        lambda df: fill_missing(df, constants=dict(args.fill)),
        etl.get_change_log_table(warehouse.table(args.silver_table)),
    )
    return asdict(report)


def _validate(warehouse: Warehouse, args: Namespace) -> dict:
    """Check the null rates of silver's key columns on the target date."""
    table = warehouse.table(args.silver_table)
    columns = _collect_report(
        validation.validate(table, args.target_date, args.fail_on_critical)
    )
    return {"status": columns[0]["run_status"], "columns": columns}


def _check_quality(warehouse: Warehouse, args: Namespace) -> dict:
    """Run the quality policy's checks on any table."""
    df = drop_partition_column(warehouse.table(args.table).read())
    results_df = checkpoint_rows(
        suite.run_checks(df, _load_policy(warehouse, args), args.as_of)
    )
    (status_counts,) = _collect_report(suite.count_by_status(results_df))
    status = FAILED if status_counts["overall_status"] == FAIL else SUCCESS
    return {"status": status, **status_counts, "checks": _collect_report(results_df)}


def _publish(warehouse: Warehouse, args: Namespace) -> dict:
    """Write the gold summaries, unless silver fails a critical check."""
    table = warehouse.table(args.silver_table)
    result = gold.publish_gold(
        table,
        gold.get_gold_tables(warehouse, args.summaries),
        warehouse.table(etl.QUALITY_LOG_TABLE),
        args.run_id or new_run_id(),
        _load_policy(warehouse, args),
        args.as_of,
        split_products_by=args.split_products_by,
        roles=args.roles,
    )
    change_log = etl.get_change_log_table(table)
    if (
        result.published
        and change_log.exists()
        and _get_published_gold_tables(warehouse).keys() <= set(args.summaries)
    ):
        change_log.replace(change_log.read().limit(0))
    return {"status": SUCCESS if result.published else FAILED, **asdict(result)}


def _refresh(warehouse: Warehouse, args: Namespace) -> dict:
    """Incrementally refresh all published gold tables from silver's change log."""
    table = warehouse.table(args.silver_table)
    gold_tables = _get_published_gold_tables(warehouse)
    groups = gold.refresh_gold(
        table, gold_tables, etl.get_change_log_table(table), roles=args.roles
    )
    return {"groups_recomputed": groups}


def _compact(warehouse: Warehouse, args: Namespace) -> dict:
    """Compact a sales table into fewer, larger files, preserving its date or load partitioning."""
    table = warehouse.table(args.table)
    file_bytes = args.file_mb * 2**20
    if LOAD_ID in table.partition_columns():
        return {"rows": compaction.compact_loads(table, file_bytes)}
    return {"rows": compaction.compact_table(table, file_bytes, read_by_date(table)[1])}


def _list_superseded(warehouse: Warehouse, args: Namespace) -> dict:
    """List the folders that a table no longer uses, for a retention job to expire."""
    return {"folders": warehouse.table(args.table).superseded_folders()}


def _run_query(warehouse: Warehouse, args: Namespace) -> dict:
    """Run a predefined query over a folder of extracts and save the result as a table."""
    result_df = all_queries()[args.name](warehouse.spark, args.data_dir)
    return {"rows": warehouse.table(args.table).replace(result_df)}


# Maps each command name to its handler and supported options.
_COMMANDS: dict[str, tuple[Command, str]] = {
    "run": (
        _run,
        "source prefix format modified-from modified-until load-type target-date as-of "
        "fail-on-critical policy summaries split-products-by grain stages run-id attempts skip-hidden",
    ),
    "ingest": (
        _ingest,
        "source prefix format modified-from modified-until load-type target-date as-of "
        "skip-redelivered skip-hidden bronze-table",
    ),
    "ingest-inferred": (_ingest_inferred, "source prefix as-of bronze-table"),
    "ingest-new": (
        _ingest_new,
        "source prefix format modified-after modified-until skip-hidden bronze-table",
    ),
    "watch": (
        _watch,
        "source prefix format modified-after skip-hidden checkpoint interval bronze-table",
    ),
    "stream": (
        _stream,
        "source prefix format skip-hidden checkpoint interval silver-table summaries",
    ),
    "monitor": (_monitor, "source prefix format skip-hidden checkpoint interval table"),
    "transform": (_transform, "bronze-table silver-table target-date grain roles"),
    "replace-date": (
        _replace_sale_date,
        "delivery-table bronze-table silver-table target-date",
    ),
    "versions": (_build_version_history, "bronze-table"),
    "snapshot": (_build_snapshot, "as-of table"),
    "cluster": (_cluster, "silver-table table lookup-columns files"),
    "merge": (_merge, "delivery-table silver-table"),
    "backfill": (_backfill, "bronze-table silver-table first-date last-date"),
    "quarantine": (_quarantine, "bronze-table"),
    "replay": (_replay, "silver-table fill"),
    "validate": (_validate, "silver-table target-date fail-on-critical"),
    "check": (_check_quality, "table policy as-of"),
    "publish": (
        _publish,
        "silver-table summaries split-products-by roles policy as-of run-id",
    ),
    "refresh": (_refresh, "silver-table roles"),
    "compact": (_compact, "table file-mb"),
    "superseded": (_list_superseded, "table"),
    "query": (_run_query, "name data-dir table"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the command in `argv` using `spark` or a new session, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    warehouse = Warehouse(spark or build_session(), args.warehouse, args.database)

    start_time = time.monotonic()
    try:
        result = args.command(warehouse, args)
    except (ValueError, FileNotFoundError) as exc:
        logger.exception("The command could not run")
        result = {"status": FAILED, "error": str(exc)}
    report = {
        "status": SUCCESS,
        "duration_seconds": time.monotonic() - start_time,
    } | result
    print(json.dumps(report, default=str))
    return 1 if report["status"] == FAILED else 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--warehouse", required=True, help="the folder that tables are kept under"
        )
        subparser.add_argument(
            "--database", default=DEFAULT_DATABASE, help="for names that give none"
        )
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])

    summaries = (
        f"{name}\n    {q.__doc__.splitlines()[0]}" for name, q in all_queries().items()
    )
    subparsers.choices["query"].epilog = "\n".join(summaries)
    subparsers.choices["query"].formatter_class = RawDescriptionHelpFormatter
    return parser


def _source(args: Namespace) -> LandingFiles:
    files = ingest.FileFormat(vars(args).get("format", "csv")).select(args.source)
    filter_options = (
        "prefix",
        "modified_after",
        "modified_from",
        "modified_until",
        "skip_hidden",
    )
    return replace(
        files,
        **{name: vars(args)[name] for name in filter_options if vars(args).get(name)},
    )


def _read_landing_stream(
    warehouse: Warehouse, args: Namespace
) -> tuple[DataFrame, StreamControl]:
    control = StreamControl(args.checkpoint, args.interval)
    return read_sales_stream(warehouse.spark, _source(args), control, args.format)


def _get_published_gold_tables(warehouse: Warehouse) -> dict[str, Table]:
    tables = gold.get_gold_tables(warehouse, SUMMARY_NAMES)
    return {name: table for name, table in tables.items() if table.exists()}


def _load_policy(warehouse: Warehouse, args: Namespace) -> QualityPolicy:
    return (
        QualityPolicy.from_file(args.policy, warehouse)
        if args.policy
        else QualityPolicy()
    )


def _await_stream(query: StreamingQuery) -> dict:
    query.awaitTermination()
    return {"stream_id": query.id}


def _collect_report(report_df: DataFrame) -> list[dict]:
    """Collect a small report (one row per check or column) to the driver as dicts."""
    return [row.asDict() for row in report_df.collect()]
