"""Upserts for result tables, such as quality metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from tillbook.sources.partitioning import Grain
from tillbook.sources.staging import stage
from tillbook.sources.storage import work_folder
from tillbook.sources.tables import Table

# Partition column of the tables written by `upsert_by_month`.
MONTH = "month"


def upsert(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Upsert `df`, replacing all existing rows for each of its keys and keeping the rest.

    The table is fully rewritten and swapped in at once, which suits tables with a few rows per run or
    feed. Use `upsert_by_month` for tables that grow hourly, and `merge` for sales data.
    """
    if table.exists():
        df = _merge_by_key(table.read(), df, keys)
    table.replace(df.hint("rebalance"))


def upsert_by_month(
    table: Table, df: DataFrame, keys: Sequence[str], time_key: str
) -> None:
    """Upsert into a table partitioned by the UTC `MONTH` of `time_key`, which must be one of `keys`.

    Only the months present in `df` are read and rewritten, so the cost does not grow with the
    table's history. A table that is not partitioned yet is fully rewritten once.
    """

    def with_month(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn(MONTH, Grain.MONTH.partition(input_df, time_key))

    if not table.partition_columns():
        if table.exists():
            df = _merge_by_key(table.read(), df, keys)
        table.replace(with_month(df).hint("rebalance", MONTH), MONTH)
        return

    with work_folder(table.spark, "upsert") as staging_dir:
        staged = stage(with_month(df), staging_dir / "rows", months=collect_set(MONTH))
        if staged.row_count:
            affected_df = table.read().filter(
                col(MONTH).isin(list(staged.measures["months"]))
            )
            table.replace_partitions(
                _merge_by_key(affected_df, staged.rows, keys).hint("rebalance", MONTH),
                MONTH,
            )


def _merge_by_key(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    combined_df = existing_df.withColumn("_new", lit(False)).unionByName(
        incoming_df.withColumn("_new", lit(True))
    )
    key_has_new_rows = F.max("_new").over(Window.partitionBy(*keys))
    return (
        combined_df.withColumn("_keep", col("_new") == key_has_new_rows)
        .filter("_keep")
        .drop("_new", "_keep")
    )
