"""Compact small files into a few large files per sale month or day."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from tillbook.functions.numbers import sum_or_zero
from tillbook.session import temporary_settings
from tillbook.sources.partitioning import (
    LOAD_ID,
    BASE_LOAD_ID,
    Grain,
    read_partitions,
    write_by_date,
)
from tillbook.sources.tables import Table

TARGET_FILE_BYTES = 256 * 2**20


def compact_table(
    table: Table, target_file_bytes: int = TARGET_FILE_BYTES, grain: Grain = Grain.MONTH
) -> int:
    """Rewrite `table` partitioned by sale date, preserving all rows, and return the row count.

    The old files remain active until all new files are written. Load partitioning is removed, so use
    `compact_loads` for tables that still receive new loads.
    """
    with _target_file_size(table, target_file_bytes):
        return write_by_date(table, table.read(), grain)


def compact_loads(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact older loads into a single base load and return the number of rows rewritten.

    The latest load of each feed is excluded because a restarted job may overwrite it.
    Any partitioning by sale date is preserved.
    """
    partition_columns = table.partition_columns()
    partitions = table.partitions()
    if LOAD_ID not in partition_columns:
        raise ValueError(f"Table {table.name} is not partitioned by {LOAD_ID}")
    load_ids = sorted({partition[-1] for partition in partitions} - {BASE_LOAD_ID})
    latest_load_ids = {
        load_id.rpartition("-")[0]: load_id for load_id in load_ids
    }.values()
    older_partitions = {
        partition for partition in partitions if partition[-1] not in latest_load_ids
    }
    if not older_partitions:
        return 0
    df = read_partitions(table, older_partitions).withColumn(LOAD_ID, lit(BASE_LOAD_ID))
    grain = Grain.of(df)
    compacted_df = grain.arrange(df) if grain else df.hint("rebalance")
    with _target_file_size(table, target_file_bytes):
        return table.replace_partitions(
            compacted_df, partition_columns, older_partitions
        )


def get_partition_stats(table: Table) -> DataFrame:
    """Return the row count, distinct transaction count, total amount and file count per date partition."""
    df = table.read()
    partition_column = Grain.of(df).column
    total_amount = sum_or_zero(col("sale_amount"), df.schema["sale_amount"].dataType)
    row_stats_df = df.groupBy(partition_column).agg(
        count("*").alias("row_count"),
        count_distinct("transaction_id").alias("transaction_ids"),
        total_amount.alias("total_amount"),
    )
    file_counts_df = df.groupBy(partition_column).agg(
        count_distinct("_metadata.file_path").alias("file_count")
    )
    return row_stats_df.join(file_counts_df, partition_column)


def _target_file_size(table: Table, target_bytes: int) -> AbstractContextManager:
    """Temporarily configure AQE to split and coalesce shuffle partitions towards `target_bytes`.

    The target applies to shuffle bytes, so the resulting Parquet files are somewhat smaller.
    """
    aqe_settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
    }
    return temporary_settings(table.spark, aqe_settings)
