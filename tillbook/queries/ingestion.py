"""Ingestion queries over the archived landing files, which are restored to a directory before loading."""

from dataclasses import asdict, replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_diff

from tillbook.operators import duplicates
from tillbook.plans import ingest
from tillbook.plans.etl import BRONZE_TABLE, get_ingestion_tables
from tillbook.plans.ingest import FileFormat, LoadReport, LoadType
from tillbook.queries import shared_sql as sql
from tillbook.schema import SALES_COLUMNS
from tillbook.session import create_report_df, scratch_path
from tillbook.sources.archive import restore_files
from tillbook.sources.csv_files import read_csv
from tillbook.sources.datasets import read_dataset
from tillbook.sources.landing import LandingFiles
from tillbook.sources.partitioning import Grain, write_by_date, drop_partition_column
from tillbook.sources.tables import Warehouse

LOAD_CLOCK = datetime(2024, 1, 16, tzinfo=UTC)


def restore_landing_files(
    spark: SparkSession, data_dir: str, prefix: str, keep_times: bool = False
) -> LandingFiles:
    """Restore all archived files to a new directory and select those under `prefix`."""
    root = scratch_path(spark, "landing")
    restore_files(read_dataset(spark, data_dir, "landing_files"), root, keep_times)
    return LandingFiles(root, prefix)


def _run_full_load(
    spark: SparkSession,
    data_dir: str,
    prefix: str,
    file_format: FileFormat,
    skip_redelivered: bool = False,
) -> tuple[DataFrame, DataFrame, LoadReport]:
    """Run a full load and return the bronze rows, dead-letter rows and load report."""
    bronze_table, dead_letter_table = get_ingestion_tables(Warehouse.scratch(spark))
    files = restore_landing_files(spark, data_dir, prefix, keep_times=skip_redelivered)
    options = {
        "file_format": file_format,
        "as_of": LOAD_CLOCK,
        "skip_redelivered": skip_redelivered,
    }
    report = ingest.ingest(files, bronze_table, dead_letter_table, **options)
    return bronze_table.read(), dead_letter_table.read(), report


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV and JSON files under raw/ with their sizes and modification times."""
    files = restore_landing_files(spark, data_dir, "raw/", keep_times=True)
    return replace(files, endings=(".csv", ".json")).manifest(spark)


FILE_MANIFEST_SQL = """
    SELECT file_key, strlen(file_text) AS size_bytes, last_modified FROM landing_files
    WHERE file_key LIKE 'raw/%.csv' OR file_key LIKE 'raw/%.json'"""


def ingest_csv_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the point-of-sale CSV files and return the bronze rows."""
    bronze_df, _, _ = _run_full_load(spark, data_dir, "raw/", FileFormat.CSV)
    return bronze_df.select(*SALES_COLUMNS, "file_key", "ingestion_timestamp")


INGEST_CSV_FULL_SQL = (
    f"SELECT {sql.SALE_COLUMNS}, file_key, ingestion_timestamp FROM {sql.TILL_SALES}"
)


def quarantine_corrupt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines from the full CSV load, with their source file and rejection reason."""
    _, dead_letter_df, _ = _run_full_load(spark, data_dir, "raw/", FileFormat.CSV)
    return drop_partition_column(dead_letter_df)


QUARANTINE_CORRUPT_LINES_SQL = f"""
    SELECT file_key, raw_line,
           CASE WHEN len(fields) <> 9 THEN 'field_count' ELSE 'bad_number' END AS reason
    FROM {sql.TILL_LINES} WHERE len(fields) <> 9 OR NOT numbers_fit"""


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for the full CSV load: files, records, malformed lines, size and throughput."""
    _, _, report = _run_full_load(spark, data_dir, "raw/", FileFormat.CSV)
    return create_report_df(spark, [asdict(report)], LoadReport.MEASURES)


def ingest_json_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the point-of-sale JSON Lines files and return the bronze rows."""
    bronze_df, _, _ = _run_full_load(spark, data_dir, "raw/", FileFormat.JSON)
    return bronze_df.select(*SALES_COLUMNS, "file_key", "ingestion_timestamp")


def _json_sales_sql(source: str) -> str:
    """Build SQL that parses each JSON `record` into typed sales columns; `fits` flags a schema match."""
    field_exprs = ", ".join(f"record ->> '{name}' AS {name}" for name in SALES_COLUMNS)
    type_checks = " AND ".join(
        f"coalesce(json_type(record, '{name}'), 'NULL') IN ('NULL', "
        + (
            "'VARCHAR')"
            if name in ("sale_date", "region")
            else "'BIGINT', 'UBIGINT', 'DOUBLE')"
        )
        for name in SALES_COLUMNS
    )
    return f"""(
        SELECT *, json_type(record) = 'OBJECT' AND {type_checks} AND numbers_fit AS fits
        FROM {sql.typed_lines(f"(SELECT *, {field_exprs} FROM {source})")})"""


_JSON_LINES = f"(SELECT *, try_cast(raw_line AS JSON) AS record FROM {sql.file_lines('raw/', '.json')})"
INGEST_JSON_FULL_SQL = f"""
    SELECT {sql.SALE_COLUMNS}, file_key, TIMESTAMPTZ '2024-01-16 00:00:00+00' AS ingestion_timestamp
    FROM {_json_sales_sql(_JSON_LINES)} WHERE fits"""


def ingest_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON array exports and return the bronze rows. Any error quarantines the entire file."""
    bronze_df, _, _ = _run_full_load(
        spark, data_dir, "exports/", FileFormat.JSON_DOCUMENT
    )
    return bronze_df.select(*SALES_COLUMNS, "file_key")


_EXPORTED_RECORDS = """(
    SELECT file_key, unnest(try_cast(file_text AS JSON) -> '$[*]') AS record
    FROM landing_files WHERE file_key LIKE 'exports/%.json')"""
INGEST_JSON_DOCUMENTS_SQL = f"""
    SELECT {sql.SALE_COLUMNS}, file_key FROM {_json_sales_sql(_EXPORTED_RECORDS)}
    QUALIFY bool_and(fits IS TRUE) OVER (PARTITION BY file_key)"""


def ingest_mixed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the franchise CSV files, whose columns vary by file, and return the bronze rows."""
    bronze_df, _, _ = _run_full_load(
        spark, data_dir, "franchise/", FileFormat.HEADED_CSV
    )
    return bronze_df.select(*SALES_COLUMNS, "file_key")


_FRANCHISE_FILES = f"""
    WITH headers AS (
        SELECT file_key, fields AS names FROM {sql.csv_lines("franchise/")} WHERE line_no = 1),
    body AS (
        SELECT * FROM {sql.csv_lines("franchise/")} JOIN headers USING (file_key)
        WHERE line_no > 1 AND len(fields) = len(names))"""
_BY_NAME = ", ".join(
    f"fields[list_position(names, '{name}')] AS {name}" for name in SALES_COLUMNS
)
INGEST_MIXED_HEADERS_SQL = f"""
    {_FRANCHISE_FILES}
    SELECT {sql.SALE_COLUMNS}, file_key
    FROM {sql.typed_lines(f"(SELECT file_key, {_BY_NAME} FROM body)")} WHERE numbers_fit"""


def ingest_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the franchise CSV files with schema inference and return the inferred columns and types."""
    bronze_table, dead_letter_table = get_ingestion_tables(Warehouse.scratch(spark))
    files = restore_landing_files(spark, data_dir, "franchise/")
    return ingest.ingest_inferring_schema(
        files, bronze_table, dead_letter_table, LOAD_CLOCK
    )


INGEST_INFERRED_SCHEMA_SQL = f"""
    {_FRANCHISE_FILES},
    cells AS (
        SELECT unnest(names) AS column_name, unnest(fields) AS text FROM body
        UNION ALL SELECT unnest(names), NULL FROM headers)
    SELECT column_name,
           CASE WHEN bool_and(regexp_full_match(text, '-?[0-9]+'))
                     AND count(try_cast(text AS BIGINT)) = count(text) THEN 'bigint'
                WHEN bool_and(regexp_full_match(text, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(text) AS filled_count, (SELECT count(*) FROM body) - count(text) AS null_count
    FROM cells GROUP BY column_name"""


def ingest_modified_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two incremental loads of files modified after 2024-01-08 00:00 UTC and return the bronze rows."""
    bronze_table, dead_letter_table = get_ingestion_tables(Warehouse.scratch(spark))
    files = restore_landing_files(spark, data_dir, "raw/", keep_times=True)
    files = replace(files, modified_after=datetime(2024, 1, 8, tzinfo=UTC))
    for _ in range(2):
        ingest.ingest_new_files(files, bronze_table, dead_letter_table)
    return bronze_table.read().select(*SALES_COLUMNS, "file_key", "last_modified")


INGEST_MODIFIED_SINCE_SQL = f"""
    SELECT {sql.SALE_COLUMNS}, file_key, last_modified FROM {sql.TILL_SALES}
    WHERE last_modified > TIMESTAMPTZ '2024-01-08 00:00:00+00'"""


def ingest_shared_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shared bronze table after a full CSV load and three incremental JSON and CSV loads.

    Files modified up to 2024-01-08 land before the first two loads, and the rest before the last two.
    """
    bronze_table, dead_letter_table = get_ingestion_tables(Warehouse.scratch(spark))
    files = LandingFiles(scratch_path(spark, "landing"), "raw/")
    archive_df = read_dataset(spark, data_dir, "landing_files")
    in_first_batch = col("last_modified") <= datetime(2024, 1, 8, tzinfo=UTC)

    def run_load(
        hour_offset: int,
        file_format: FileFormat,
        load_type: LoadType = LoadType.NEW_FILES,
    ) -> None:
        as_of = LOAD_CLOCK + timedelta(hours=hour_offset)
        ingest.ingest(
            files,
            bronze_table,
            dead_letter_table,
            file_format=file_format,
            load_type=load_type,
            as_of=as_of,
        )

    restore_files(archive_df.filter(in_first_batch), files.root)
    run_load(1, FileFormat.CSV, LoadType.FULL)
    run_load(2, FileFormat.JSON)
    restore_files(archive_df.filter(~in_first_batch), files.root)
    run_load(3, FileFormat.CSV)
    run_load(4, FileFormat.JSON)
    load_no = timestamp_diff("HOUR", lit(LOAD_CLOCK), "ingestion_timestamp").cast("int")
    return bronze_table.read().select(
        *SALES_COLUMNS, "file_key", load_no.alias("load_no")
    )


_SECOND_WAVE = "2 * (last_modified > TIMESTAMPTZ '2024-01-08 00:00:00+00')::INT"
INGEST_SHARED_BRONZE_SQL = f"""
    SELECT {sql.SALE_COLUMNS}, file_key, 1 + {_SECOND_WAVE} AS load_no FROM {sql.TILL_SALES}
    UNION ALL SELECT {sql.SALE_COLUMNS}, file_key, 2 + {_SECOND_WAVE} FROM {_json_sales_sql(_JSON_LINES)} WHERE fits"""


def ingest_modified_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from CSV files modified in the first week of 2024 (bounds inclusive)."""
    files = replace(
        restore_landing_files(spark, data_dir, "raw/", keep_times=True),
        endings=(".csv",),
        modified_from=datetime(2024, 1, 1, tzinfo=UTC),
        modified_until=datetime(2024, 1, 8, tzinfo=UTC),
    )
    return read_csv(spark, files).good


INGEST_MODIFIED_BETWEEN_SQL = f"""
    SELECT {sql.SALE_COLUMNS}, file_key, last_modified FROM {sql.TILL_SALES}
    WHERE last_modified BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00'
                            AND TIMESTAMPTZ '2024-01-08 00:00:00+00'"""


def ingest_incremental_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming sales for 2024-01-15 and 2024-01-16, reload 2024-01-15 and return the bronze rows."""
    bronze_table = Warehouse.scratch(spark).table(BRONZE_TABLE)
    write_by_date(
        bronze_table, read_dataset(spark, data_dir, "bronze_sales"), Grain.MONTH
    )
    incoming_df = read_dataset(spark, data_dir, "incoming_sales")
    for sale_date in (date(2024, 1, 15), date(2024, 1, 16), date(2024, 1, 15)):
        ingest.load_date(bronze_table, incoming_df, sale_date)
    return drop_partition_column(bronze_table.read())


INGEST_INCREMENTAL_DATE_SQL = """
    WITH loaded AS (SELECT * FROM incoming_sales WHERE sale_date IN ('2024-01-15', '2024-01-16'))
    SELECT * FROM bronze_sales ANTI JOIN loaded USING (sale_date) UNION ALL SELECT * FROM loaded"""


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files that duplicate an earlier file's content under a new name."""
    return duplicates.find_redelivered_files(
        read_dataset(spark, data_dir, "landing_files")
    )


REDELIVERED_FILES_SQL = """
    SELECT file_key, last_modified,
           first(file_key) OVER (PARTITION BY file_text ORDER BY last_modified, file_key)
               AS original_key,
           strlen(file_text) AS size_bytes
    FROM landing_files WHERE file_text <> '' QUALIFY file_key <> original_key"""


def ingest_skip_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full CSV load, skipping files redelivered under a new name, and return the bronze rows."""
    bronze_df, _, _ = _run_full_load(
        spark, data_dir, "raw/", FileFormat.CSV, skip_redelivered=True
    )
    return bronze_df.select(*SALES_COLUMNS, "file_key")


INGEST_SKIP_REDELIVERED_SQL = f"""
    SELECT {sql.SALE_COLUMNS}, file_key FROM {sql.TILL_SALES} WHERE file_key IN (
        SELECT first(file_key ORDER BY last_modified, file_key) FROM landing_files
        WHERE file_key LIKE 'raw/%.csv' GROUP BY file_text)"""
