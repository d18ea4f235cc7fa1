"""Streaming queries that incrementally update the silver and gold tables.

Corrections may arrive months late, so transactions are tracked in the silver table rather than in
watermarked streaming state. The merge is idempotent, so micro-batches are safe to replay.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.plans.gold import refresh_gold
from tillbook.plans.merge import merge_delivery
from tillbook.sources.partitioning import Grain
from tillbook.sources.tables import Table
from tillbook.streaming.control import StreamControl


def upsert_silver(
    sales_df: DataFrame,
    silver_table: Table,
    control: StreamControl,
    grain: Grain = Grain.DAY,
) -> StreamingQuery:
    """Merge each micro-batch of raw sales into `silver_table`, so it reflects all rows processed so far."""
    return control.start(
        sales_df,
        lambda batch_df, _: merge_delivery(silver_table, batch_df, grain=grain),
    )


def maintain_gold(
    sales_df: DataFrame,
    silver_table: Table,
    gold_tables: Mapping[str, Table],
    change_log: Table,
    control: StreamControl,
    grain: Grain = Grain.DAY,
) -> StreamingQuery:
    """Merge each micro-batch as in `upsert_silver`, then recompute the affected gold aggregates."""

    def process_batch(batch_df: DataFrame, _load_id: str) -> None:
        merge_delivery(silver_table, batch_df, change_log, grain)
        refresh_gold(silver_table, gold_tables, change_log)

    return control.start(sales_df, process_batch)
