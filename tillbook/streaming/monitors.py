"""Streaming queries that monitor the health of the sales feed.

They use no watermark, so late rows are never dropped. State still stays small: a few counters per
hour, or per store and day, regardless of sales volume. Output tables are partitioned by an
additional `month` column, and each micro-batch rewrites only the affected partitions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.columns import is_true
from tillbook.functions.dates import truncate_to_utc_hour
from tillbook.plans.upsert import upsert_by_month
from tillbook.quality.checks import FAIL, PASS, WARNING, BusinessRules, NullRate
from tillbook.quality.policy import KEY_NULL_RATE_CHECK, SALES_RULES
from tillbook.sources.tables import Table
from tillbook.streaming.control import SMALL_STATE_CONF, StreamControl


def monitor_hourly_quality(
    sales_df: DataFrame,
    metrics_table: Table,
    control: StreamControl,
    null_check: NullRate = KEY_NULL_RATE_CHECK,
    rule_check: BusinessRules = SALES_RULES,
) -> StreamingQuery:
    """Keep one row per UTC load hour: FAIL for too many nulls, else WARNING for broken rules."""
    null_outcome = null_check.outcome(sales_df)
    rule_outcome = rule_check.outcome(sales_df)
    status = (
        when(null_outcome.status == FAIL, FAIL)
        .when(rule_outcome.status == FAIL, WARNING)
        .otherwise(PASS)
    )
    hourly_df = sales_df.groupBy(
        truncate_to_utc_hour(col("ingestion_timestamp")).alias("window_start")
    ).agg(
        count("*").alias("record_count"),
        null_outcome.metric.alias("worst_null_fraction"),
        rule_outcome.metric.alias("rule_violations"),
        status.alias("status"),
    )
    return _upsert_aggregates(hourly_df, [], "window_start", metrics_table, control)


def track_feed_activity(
    sales_df: DataFrame,
    activity_table: Table,
    control: StreamControl,
    max_gap: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Upsert the first and last ingestion time and the row count per store and tumbling window.

    The output feeds `sessionize_feed_activity`. Each window is `max_gap` long, so its rows always
    belong to one session. Unlike a session window, this allows partial aggregation before the
    shuffle and reduces skew by spreading a high-volume store over many keys.
    """
    ingestion_time = col("ingestion_timestamp")
    micros = unix_micros(ingestion_time)
    slot_start = timestamp_micros(micros - pmod(micros, lit(_to_microseconds(max_gap))))
    activity_df = (
        sales_df.filter(col("store_id").isNotNull())
        .groupBy("store_id", slot_start.alias("slot_start"))
        .agg(
            F.min(ingestion_time).alias("first_loaded"),
            F.max(ingestion_time).alias("last_loaded"),
            count("*").alias("record_count"),
        )
    )
    return _upsert_aggregates(
        activity_df, ["store_id"], "slot_start", activity_table, control
    )


def sessionize_feed_activity(
    activity_df: DataFrame, max_gap: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Group each store's feed activity into sessions, splitting on gaps longer than `max_gap`.

    `max_gap` must be at least the value passed to `track_feed_activity`.
    """
    store_window = Window.partitionBy("store_id").orderBy("slot_start")
    gap_micros = unix_micros("first_loaded") - unix_micros(
        lag("last_loaded").over(store_window)
    )
    return (
        activity_df.withColumn(
            "breaks", is_true(gap_micros > _to_microseconds(max_gap)).cast("int")
        )
        .withColumn("run", F.sum("breaks").over(store_window))
        .groupBy("store_id", "run")
        .agg(
            F.min("first_loaded").alias("first_loaded"),
            F.max("last_loaded").alias("last_loaded"),
            F.sum("record_count").alias("record_count"),
        )
        .drop("run")
    )


def _upsert_aggregates(
    aggregates_df: DataFrame,
    group_columns: list[str],
    time_column: str,
    table: Table,
    control: StreamControl,
) -> StreamingQuery:
    """Upsert the aggregates updated by each micro-batch, keyed by `group_columns` and `time_column`."""

    def upsert_batch(batch_df: DataFrame, _load_id: str) -> None:
        upsert_by_month(table, batch_df, [*group_columns, time_column], time_column)

    return control.start(aggregates_df, upsert_batch, "update", SMALL_STATE_CONF)


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
