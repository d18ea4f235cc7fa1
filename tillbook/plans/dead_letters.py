"""Quarantine invalid bronze rows in a dead-letter table and replay them after repair."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tillbook.operators.cleansing import split_by_conditions
from tillbook.plans.merge import MergeReport, merge_delivery
from tillbook.plans.silver import validity_conditions
from tillbook.sources.partitioning import drop_partition_column
from tillbook.sources.tables import Table


def split_invalid(bronze_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split bronze into valid rows and invalid rows with their `failed_rules`, leaving values unchanged."""
    return split_by_conditions(
        drop_partition_column(bronze_df), validity_conditions(bronze_df)
    )


def quarantine_invalid_rows(
    bronze_df: DataFrame, valid_table: Table, dead_letter_table: Table
) -> tuple[int, int]:
    """Overwrite the two tables with the valid and invalid rows, and return their row counts."""
    valid_df, invalid_df = split_invalid(bronze_df)
    return valid_table.replace(valid_df), dead_letter_table.replace(
        invalid_df.hint("rebalance")
    )


def replay_dead_letters(
    dead_letter_table: Table,
    silver: Table,
    repair: Callable[[DataFrame], DataFrame],
    change_log: Table | None = None,
) -> MergeReport:
    """Apply `repair` to the dead-letter rows and merge those that pass validation into silver.

    `repair` may change values but must preserve every row and column. Rows that still fail keep their
    original values. Valid rows are removed only after the merge, so an interrupted replay can be retried.
    """
    dead_letters_df = dead_letter_table.read()
    repaired_df = repair(
        dead_letters_df.withColumn("_as_arrived", struct("*")).drop("failed_rules")
    )
    valid_df, invalid_df = split_invalid(repaired_df)
    if valid_df.isEmpty():
        return MergeReport(0, 0, ())
    report = merge_delivery(silver, valid_df.drop("_as_arrived"), change_log)
    dead_letter_table.replace(invalid_df.select("_as_arrived.*"))
    return report
