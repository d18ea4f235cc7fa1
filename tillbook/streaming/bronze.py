"""Streaming jobs that append raw sales to tables.

Each micro-batch is written as one load, so replaying a batch after a restart is idempotent.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.orphans import flag_orphans
from tillbook.plans.dead_letters import split_invalid
from tillbook.plans.ingest import FileFormat, with_ingestion_timestamp
from tillbook.schema import SALES_COLUMNS
from tillbook.sources import csv_files, json_files
from tillbook.sources.landing import LandingFiles
from tillbook.sources.partitioning import Grain, write_load
from tillbook.sources.records import Records
from tillbook.sources.storage import StoragePath
from tillbook.sources.tables import Table
from tillbook.streaming.control import StreamControl

# By default Spark ignores new files more than a week older than the latest file it has seen.
_UNLIMITED_FILE_AGE = "365000d"

# Larger backlogs are processed over multiple micro-batches.
MAX_FILES_PER_BATCH = 100_000

_LINE_FORMATS = {FileFormat.CSV: csv_files, FileFormat.JSON: json_files}


def read_sales_stream(
    spark: SparkSession,
    source: LandingFiles | str,
    control: StreamControl,
    file_format: FileFormat | str = FileFormat.CSV,
) -> tuple[DataFrame, StreamControl]:
    """Return a stream of parsed records with ingestion timestamps, and the `StreamControl` to start it."""
    lines_df, parse, control = _read_line_stream(
        spark, source, FileFormat(file_format), control
    )
    return with_ingestion_timestamp(parse(lines_df).good), control


def ingest_files(
    source: LandingFiles | str,
    bronze_table: Table,
    dead_letter_table: Table,
    control: StreamControl,
    file_format: FileFormat | str = FileFormat.CSV,
) -> StreamingQuery:
    """Watch a landing directory and append each new CSV or JSON Lines file to bronze exactly once."""
    lines_df, parse, control = _read_line_stream(
        bronze_table.spark, source, FileFormat(file_format), control
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with parse(batch_df).read_once() as (valid_df, rejected_df):
            write_load(
                bronze_table, with_ingestion_timestamp(valid_df), load_id, Grain.MONTH
            )
            write_load(dead_letter_table, rejected_df, load_id)

    return control.start(lines_df, write_batch)


def deduplicate_sales(
    sales_df: DataFrame,
    output_table: Table,
    control: StreamControl,
    columns: Sequence[str] = SALES_COLUMNS,
) -> StreamingQuery:
    """Append the first occurrence of each distinct record. Corrections have new values, so they are kept.

    Duplicates can arrive arbitrarily late, so there is no watermark: the state store has one entry
    per distinct record, kept on disk and distributed across the shuffle partitions.
    """
    # Streaming `dropDuplicates` shuffles every row, so a heavily duplicated record would skew one task.
    # An aggregation combines duplicates map-side instead. `current_timestamp` is fixed per micro-batch,
    # so `_first_seen` equals `_last_seen` only for records that did not appear in an earlier batch.
    seen_times_df = (
        sales_df.withColumn("_seen", current_timestamp())
        .groupBy(*columns)
        .agg(F.min("_seen").alias("_first_seen"), F.max("_seen").alias("_last_seen"))
    )
    return control.start(
        seen_times_df.filter(col("_first_seen") == col("_last_seen")).select(*columns),
        lambda batch_df, load_id: write_load(output_table, batch_df, load_id),
        output_mode="update",
        settings=control.large_state(),
    )


def route_dead_letters(
    sales_df: DataFrame,
    products_df: DataFrame,
    valid_table: Table,
    dead_letter_table: Table,
    control: StreamControl,
) -> StreamingQuery:
    """Append valid rows to `valid_table` and invalid rows to `dead_letter_table`.

    Both outputs include a `no_product` warning flag for unknown products, which does not affect routing.
    """

    def route_batch(batch_df: DataFrame, load_id: str) -> None:
        valid_df, invalid_df = split_invalid(
            flag_orphans(batch_df, products_df, ["product_id"], "no_product")
        )
        write_load(valid_table, valid_df, load_id)
        write_load(dead_letter_table, invalid_df, load_id)

    return control.start(sales_df, route_batch)


def _read_line_stream(
    spark: SparkSession,
    source: LandingFiles | str,
    file_format: FileFormat,
    control: StreamControl,
) -> tuple[DataFrame, Callable[[DataFrame], Records], StreamControl]:
    """Return a stream of lines from new files, its parser, and a `StreamControl` that copies hidden files."""
    if file_format not in _LINE_FORMATS:
        raise ValueError(f"{file_format} files cannot be read as a stream")
    format_module = _LINE_FORMATS[file_format]
    files = file_format.select(source)
    copies_dir = StoragePath(spark, control.checkpoint) / "hidden_files"
    copies_dir.make_folder()
    reader = spark.readStream.options(
        maxFileAge=_UNLIMITED_FILE_AGE, maxFilesPerTrigger=MAX_FILES_PER_BATCH
    )
    updated_control = replace(
        control, supply=lambda: files.copy_hidden(spark, str(copies_dir))
    )
    return (
        format_module.read_lines(spark, files, reader, str(copies_dir)),
        format_module.parse_lines,
        updated_control,
    )
