"""Ingest landing files into the bronze table and route unreadable input to a dead-letter table."""

import hashlib
import logging
import time
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_EVEN, Decimal
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, unix_seconds

from tillbook.functions.dates import optional_date, resolve_utc_datetime
from tillbook.operators.cleansing import filter_by_date
from tillbook.operators.duplicates import find_duplicate_digests
from tillbook.operators.joins import join_lookup, join_on_keys
from tillbook.plans.upsert import upsert
from tillbook.session import checkpoint_rows
from tillbook.sources.csv_files import CsvWithHeaders, read_csv, schema_from_profile
from tillbook.sources.folders import with_digests
from tillbook.sources.json_files import read_json_documents, read_json_lines
from tillbook.sources.landing import LandingFiles
from tillbook.sources.partitioning import (
    LOAD_ID,
    Grain,
    replace_date,
    replace_loads,
    write_load,
)
from tillbook.sources.records import ORIGIN_COLUMNS, Records
from tillbook.sources.staging import stage
from tillbook.sources.storage import StoragePath, work_folder
from tillbook.sources.tables import Table

logger = logging.getLogger(__name__)


class FileFormat(StrEnum):
    """Supported landing file formats."""

    CSV = "csv"
    HEADED_CSV = "headed_csv"
    JSON = "json"
    JSON_DOCUMENT = "json_document"

    def select(self, source: LandingFiles | str) -> LandingFiles:
        """Select files from `source`, using this format's extension unless `endings` is set.

        A string path is treated as a single file if it has that extension, and as a directory otherwise.
        """
        default_extension = (
            ".csv" if self in (FileFormat.CSV, FileFormat.HEADED_CSV) else ".json"
        )
        if isinstance(source, LandingFiles):
            return replace(source, endings=source.endings or (default_extension,))
        if source.endswith(default_extension):
            directory, _, file_name = source.rpartition("/")
            return LandingFiles(
                directory or ".", prefix=file_name, endings=(file_name,)
            )
        return LandingFiles(source, endings=(default_extension,))

    def read(self, spark: SparkSession, files: LandingFiles) -> Records:
        """Parse `files` and return the sale records along with any unreadable input."""
        match self:
            case FileFormat.CSV:
                return read_csv(spark, files)
            case FileFormat.HEADED_CSV:
                return CsvWithHeaders(spark, files).read()
            case FileFormat.JSON:
                return read_json_lines(spark, files)
            case FileFormat.JSON_DOCUMENT:
                return read_json_documents(spark, files)


class LoadType(StrEnum):
    """Whether a load overwrites all of bronze, overwrites one sale date, or appends new files."""

    FULL = "full"
    INCREMENTAL = "incremental"
    NEW_FILES = "new_files"


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a single load. Record counts refer to rows written."""

    MEASURES = (
        "files_processed bigint, records_ingested bigint, records_rejected bigint, "
        "total_size_mb decimal(18,2), duration_seconds double, records_per_second double"
    )

    table: str
    source_path: str
    load_type: str
    file_format: str
    files_processed: int
    records_ingested: int
    records_rejected: int
    total_size_mb: Decimal
    duration_seconds: float
    records_per_second: float


def with_ingestion_timestamp(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Add an `ingestion_timestamp` column set to `as_of`, defaulting to the processing time."""
    timestamp = (
        current_timestamp() if as_of is None else lit(resolve_utc_datetime(as_of))
    )
    return df.withColumn("ingestion_timestamp", timestamp)


def ingest(
    source: LandingFiles | str,
    bronze: Table,
    dead_letter_table: Table,
    *,
    file_format: FileFormat | str = FileFormat.CSV,
    load_type: LoadType | str = LoadType.FULL,
    target_date: date | str | None = None,
    as_of: datetime | None = None,
    grain: Grain = Grain.MONTH,
    skip_redelivered: bool = False,
) -> LoadReport:
    """Load the files in `source` into the bronze and dead-letter tables. Loads are idempotent.

    A full load overwrites the data and schema of both tables. An incremental load overwrites only the
    bronze rows for `target_date`, across all feeds. See `ingest_new_files` for loading only new files.
    Load types can be mixed on the same table. With `skip_redelivered`, files that are byte-identical
    to an earlier file in the same load are skipped.
    """
    file_format = FileFormat(file_format)
    load_type = LoadType(load_type)
    sale_date = optional_date(target_date)
    if load_type is LoadType.INCREMENTAL and sale_date is None:
        raise ValueError("An incremental load needs a target date")
    spark, start_time = bronze.spark, time.monotonic()
    feed = _Feed(bronze, file_format.select(source).listed(spark), file_format)
    files = feed.resume() if load_type is LoadType.NEW_FILES else feed.files

    aggregations = count("*"), F.sum("size_bytes"), unix_seconds(F.max("last_modified"))
    file_count, total_bytes, watermark = (
        files.manifest(spark).agg(*aggregations).first()
    )
    watermark = datetime.fromtimestamp(watermark or 0, UTC)
    # Files that land after the listing are left for the next run.
    files = replace(files, modified_until=watermark)

    ingested_count = rejected_count = 0
    if file_count or load_type is not LoadType.NEW_FILES or not bronze.exists():
        records = feed.without_loaded(file_format.read(spark, files))
        records = (
            _exclude_redelivered_files(records, files) if skip_redelivered else records
        )
        with records.read_once() as (parsed_df, rejected_df):
            if load_type is LoadType.FULL:
                ingested_count = replace_loads(
                    bronze, with_ingestion_timestamp(parsed_df, as_of), grain
                )
                rejected_count = replace_loads(dead_letter_table, rejected_df)
                feed.start_over(watermark)
            elif load_type is LoadType.INCREMENTAL:
                ingested_count = load_date(
                    bronze, with_ingestion_timestamp(parsed_df, as_of), sale_date, grain
                )
                rejected_count = _add_dead_letters(
                    dead_letter_table, rejected_df, f"date-{sale_date:%Y%m%d}"
                )
            else:
                ingested_count = write_load(
                    bronze,
                    with_ingestion_timestamp(parsed_df, as_of),
                    feed.next_load(),
                    grain,
                )
                rejected_count = write_load(
                    dead_letter_table, rejected_df, feed.next_load()
                )
                feed.advance(watermark)

    elapsed_seconds = time.monotonic() - start_time
    report = LoadReport(
        table=bronze.name,
        source_path=feed.source_path,
        load_type=load_type.value,
        file_format=file_format.value,
        files_processed=file_count,
        records_ingested=ingested_count,
        records_rejected=rejected_count,
        total_size_mb=(Decimal(total_bytes or 0) / 2**20).quantize(
            Decimal("0.01"), ROUND_HALF_EVEN
        ),
        duration_seconds=elapsed_seconds,
        records_per_second=ingested_count / elapsed_seconds if elapsed_seconds else 0.0,
    )
    logger.info("%s", report)
    return report


def load_date(
    bronze: Table, batch_df: DataFrame, target_date: date, grain: Grain = Grain.MONTH
) -> int:
    """Overwrite one sale date in bronze with the batch's rows for that date, and return their count.

    This is a no-op if the batch has no rows for the date, so a wrong or empty batch cannot delete a day.
    """
    with work_folder(bronze.spark, "load") as work_dir:
        staged_df, row_count, _ = stage(
            filter_by_date(batch_df, target_date), work_dir / "rows"
        )
        if row_count and bronze.exists():
            replace_date(bronze, staged_df, target_date)
        elif row_count:
            replace_loads(bronze, staged_df, grain)
    return row_count


def ingest_new_files(
    source: LandingFiles | str, bronze: Table, dead_letter_table: Table, **options
) -> LoadReport:
    """Append files modified after the feed's watermark, then advance the watermark.

    A feed is identified by its directory, prefix, file suffixes and format. Each has its own loads and
    progress (see `get_load_progress_table`), so multiple feeds can share a table. A feed resumes from its
    last full load, or otherwise starts from the source's `modified_after`. `options` are passed to `ingest`.

    Load IDs derive from the saved progress, so a load interrupted before saving it is overwritten, not
    duplicated. Files that land later within the watermark's second are still picked up. If files can
    arrive with older modification times, set the source's `modified_until` far enough in the past.
    """
    return ingest(
        source, bronze, dead_letter_table, load_type=LoadType.NEW_FILES, **options
    )


def get_load_progress_table(bronze: Table) -> Table:
    """Return the side table that stores each feed's watermark and the files modified at that time."""
    return bronze.side_table("feeds")


def ingest_inferring_schema(
    source: LandingFiles | str,
    bronze: Table,
    dead_letter_table: Table,
    as_of: datetime | None = None,
) -> DataFrame:
    """Overwrite bronze from CSV files, inferring the schema from all of their values.

    Returns the profile of the inferred columns.
    """
    reader = CsvWithHeaders(bronze.spark, FileFormat.HEADED_CSV.select(source))
    profile_df = reader.profile()
    schema = schema_from_profile(
        profile_df, reserved=(*ORIGIN_COLUMNS, "ingestion_timestamp")
    )
    with reader.read(schema).read_once() as (parsed_df, rejected_df):
        bronze.replace(with_ingestion_timestamp(parsed_df, as_of))
        replace_loads(dead_letter_table, rejected_df)
    return profile_df


def _exclude_redelivered_files(records: Records, files: LandingFiles) -> Records:
    """Drop records from duplicate files. Only files of equal size can match, so only those are hashed."""
    spark = records.judged.sparkSession
    manifest_df = files.manifest(spark).filter(col("size_bytes") > 0)
    duplicate_sizes_df = (
        manifest_df.groupBy("size_bytes").count().filter(col("count") > 1)
    )
    candidates_df = join_lookup(
        manifest_df, duplicate_sizes_df, ["size_bytes"], "left_semi"
    )
    duplicates_df = find_duplicate_digests(
        with_digests(candidates_df, StoragePath(spark, files.root))
    )
    return _exclude_files(
        records, checkpoint_rows(duplicates_df.select(*ORIGIN_COLUMNS))
    )


def _exclude_files(records: Records, excluded_files_df: DataFrame) -> Records:
    return Records(
        join_lookup(records.judged, excluded_files_df, ORIGIN_COLUMNS, "left_anti")
    )


def _add_dead_letters(
    dead_letter_table: Table, rejected_df: DataFrame, load_id: str
) -> int:
    """Write rejected lines not stored by another load, since loads for different dates may read the same file."""
    if dead_letter_table.exists():
        existing_df = dead_letter_table.read().filter(col(LOAD_ID) != load_id)
        join_keys = ["file_key", "raw_line"]
        rejected_df = join_on_keys(
            rejected_df, existing_df, join_keys, "left_anti", null_matches=True
        )
    return write_load(dead_letter_table, rejected_df, load_id)


class _Feed:
    """Track the load progress of one source's listed `files` into one bronze table."""

    def __init__(self, bronze: Table, files: LandingFiles, file_format: FileFormat):
        self.files = files
        self.source_path = (
            f"{StoragePath(bronze.spark, files.root).qualified()}/{files.prefix}"
        )
        feed_key = repr((self.source_path, sorted(files.endings), file_format.value))
        self._name = f"files-{hashlib.sha256(feed_key.encode()).hexdigest()[:16]}"
        self._progress = get_load_progress_table(bronze)
        self._loads = 0
        self._last_files = None

    def resume(self) -> LandingFiles:
        """Restore the saved progress and return the files not yet loaded."""
        if not self._progress.exists():
            return self.files
        progress_df = self._progress.read().filter(col("feed") == self._name)
        checkpoint = progress_df.select(
            "loads", unix_seconds("processed_until")
        ).first()
        if checkpoint is None:
            return self.files
        self._loads, watermark_seconds = checkpoint
        self._last_files = progress_df.select(
            "file_key", col("processed_until").alias("last_modified")
        )
        loaded_files_df = progress_df.select(
            "file_key", lit(watermark_seconds).alias("modified")
        )
        listing_df = self.files.listing.join(
            loaded_files_df, ["file_key", "modified"], "left_anti"
        )
        watermark = datetime.fromtimestamp(watermark_seconds, UTC)
        return replace(
            self.files, modified_after=None, modified_from=watermark, listing=listing_df
        )

    def without_loaded(self, records: Records) -> Records:
        """Exclude files already loaded at the watermark, which a time-based scan picks up again."""
        return (
            records
            if self._last_files is None
            else _exclude_files(records, self._last_files)
        )

    def next_load(self) -> str:
        return f"{self._name}-{self._loads:010d}"

    def advance(self, watermark: datetime) -> None:
        upsert(self._progress, self._marks(watermark), ["feed"])

    def start_over(self, watermark: datetime) -> None:
        """Overwrite all progress with this feed's, since a full load removes the other feeds' rows."""
        self._progress.replace(self._marks(watermark).hint("rebalance"))

    def _marks(self, watermark: datetime) -> DataFrame:
        latest_files_df = self.files.manifest(self._progress.spark).filter(
            col("last_modified") == watermark
        )
        return latest_files_df.select(
            lit(self._name).alias("feed"),
            lit(self.source_path).alias("source_path"),
            lit(self._loads + 1).alias("loads"),
            col("last_modified").alias("processed_until"),
            "file_key",
        )
