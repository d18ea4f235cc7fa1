"""Streaming queries that replay the stored datasets in batches, restarting for each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.plans import etl
from tillbook.plans.gold import get_gold_tables
from tillbook.plans.upsert import MONTH
from tillbook.queries import shared_sql as sql
from tillbook.queries.layers import SILVER_CORE
from tillbook.schema import SALES_COLUMNS, SALES_SCHEMA
from tillbook.session import (
    listing_settings,
    create_report_df,
    scratch_path,
    temporary_settings,
)
from tillbook.sources.archive import restore_files
from tillbook.sources.datasets import read_dataset
from tillbook.sources.landing import LandingFiles
from tillbook.sources.partitioning import Grain
from tillbook.sources.tables import Warehouse
from tillbook.streaming import bronze, monitors, silver
from tillbook.streaming.control import StreamControl
from tillbook.streaming.replay import replay_loads, split_by_time


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze table after three ingestion runs: newer files, older files, no new files."""
    bronze_table, dead_letter_table = etl.get_ingestion_tables(Warehouse.scratch(spark))
    files = LandingFiles(scratch_path(spark, "landing"), "raw/")
    control = StreamControl(scratch_path(spark, "progress"))

    archive_df = read_dataset(spark, data_dir, "landing_files")
    with temporary_settings(spark, listing_settings(spark)):
        for batch_df in reversed(split_by_time(archive_df, "last_modified", waves=2)):
            restore_files(batch_df, files.root)
            bronze.ingest_files(
                files, bronze_table, dead_letter_table, control
            ).awaitTermination()
        bronze.ingest_files(
            files, bronze_table, dead_letter_table, control
        ).awaitTermination()
    if not bronze_table.exists():
        return create_report_df(spark, [], f"{SALES_SCHEMA.toDDL()}, file_key string")
    return bronze_table.read().select(*SALES_COLUMNS, "file_key")


STREAM_INGEST_FILES_SQL = f"SELECT {sql.SALE_COLUMNS}, file_key FROM {sql.TILL_SALES}"


def stream_dedup_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sales stream and return the distinct records."""
    output_table = Warehouse.scratch(spark).table("first_sightings")
    replay_loads(
        read_dataset(spark, data_dir, "bronze_sales"),
        lambda sales_df, control: bronze.deduplicate_sales(
            sales_df, output_table, control
        ),
    )
    return output_table.read().select(*SALES_COLUMNS)


STREAM_DEDUP_RESENDS_SQL = f"SELECT DISTINCT {sql.SALE_COLUMNS} FROM bronze_sales"


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table by upserting each micro-batch of the sales stream."""
    silver_table = Warehouse.scratch(spark).table(etl.SILVER_TABLE)
    replay_loads(
        read_dataset(spark, data_dir, "bronze_sales"),
        lambda sales_df, control: silver.upsert_silver(
            sales_df, silver_table, control, Grain.MONTH
        ),
    )
    return silver_table.read().select(*SILVER_CORE)


STREAM_SILVER_UPSERT_SQL = f"SELECT {sql.SILVER_CORE_COLUMNS} FROM {sql.silver()}"


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily revenue from the stream, retracting corrected sales from their previous date."""
    warehouse = Warehouse.scratch(spark)
    silver_table = warehouse.table(etl.SILVER_TABLE)
    gold_tables = get_gold_tables(warehouse, ["daily"])
    columns = (
        "transaction_id",
        "sale_date",
        "ingestion_timestamp",
        "sale_amount",
        "quantity",
    )
    replay_loads(
        read_dataset(spark, data_dir, "bronze_sales").select(*columns),
        lambda sales_df, control: silver.maintain_gold(
            sales_df,
            silver_table,
            gold_tables,
            etl.get_change_log_table(silver_table),
            control,
            Grain.MONTH,
        ),
    )
    return (
        gold_tables["daily"]
        .read()
        .drop("max_transaction_value", "min_transaction_value")
    )


STREAM_DAILY_SUMMARY_SQL = (
    f"SELECT sale_date, {sql.totals()} FROM {sql.silver()} GROUP BY 1"
)


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate and rule violations of the sales stream in hourly windows."""
    metrics_table = Warehouse.scratch(spark).table("hourly_quality")
    replay_loads(
        read_dataset(spark, data_dir, "bronze_sales"),
        lambda sales_df, control: monitors.monitor_hourly_quality(
            sales_df, metrics_table, control
        ),
    )
    return metrics_table.read().drop(MONTH)


STREAM_QUALITY_WINDOWS_SQL = f"""
    SELECT to_timestamp(epoch(date_trunc('hour', {sql.LOADED_AT}))) AS window_start,
           count(*) AS record_count, {sql.WORST_NULL_FRACTION} AS worst_null_fraction,
           {sql.RULE_VIOLATIONS} AS rule_violations,
           CASE WHEN worst_null_fraction > 0.05 THEN 'FAIL' WHEN rule_violations > 0 THEN 'WARNING'
                ELSE 'PASS' END AS status
    FROM bronze_sales GROUP BY 1"""


def stream_route_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incoming sales and label each row with its destination: accepted or dead letter."""
    warehouse = Warehouse.scratch(spark)
    accepted_table = warehouse.table(etl.ACCEPTED_SALES_TABLE)
    dead_letter_table = warehouse.table(etl.INVALID_SALES_TABLE)
    products_df = read_dataset(spark, data_dir, "product_dim")
    replay_loads(
        read_dataset(spark, data_dir, "incoming_sales"),
        lambda sales_df, control: bronze.route_dead_letters(
            sales_df, products_df, accepted_table, dead_letter_table, control
        ),
    )
    accepted_df = accepted_table.read().withColumn("destination", lit("accepted"))
    dead_letter_df = dead_letter_table.read().withColumn(
        "destination", lit("dead_letter")
    )
    routed_df = accepted_df.unionByName(dead_letter_df, allowMissingColumns=True)
    return routed_df.select(*SALES_COLUMNS, "destination", "no_product")


STREAM_ROUTE_DEAD_LETTERS_SQL = f"""
    SELECT {sql.SALE_COLUMNS}, CASE WHEN {sql.VALID_SALE_CONDITION} THEN 'accepted' ELSE 'dead_letter' END AS destination,
           (product_id IN (SELECT product_id FROM product_dim)) IS NOT TRUE AS no_product
    FROM incoming_sales"""


def stream_store_feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each store's loads in the stream, starting a new session after a gap of over a day."""
    activity_table = Warehouse.scratch(spark).table("feed_activity")
    replay_loads(
        read_dataset(spark, data_dir, "bronze_sales").select(
            "store_id", "ingestion_timestamp"
        ),
        lambda sales_df, control: monitors.track_feed_activity(
            sales_df, activity_table, control
        ),
    )
    return monitors.sessionize_feed_activity(activity_table.read())


STREAM_STORE_FEED_RUNS_SQL = """
    WITH loads AS (
        SELECT store_id, ingestion_timestamp AS loaded, count(*) AS n FROM bronze_sales
        WHERE store_id IS NOT NULL GROUP BY ALL),
    pauses AS (
        SELECT *, epoch_us(loaded) - lag(epoch_us(loaded)) OVER (PARTITION BY store_id ORDER BY loaded)
                  AS micros
        FROM loads),
    runs AS (
        SELECT *, count(*) FILTER (micros > 86400e6) OVER (PARTITION BY store_id ORDER BY loaded) AS run
        FROM pauses)
    SELECT store_id, min(loaded) AS first_loaded, max(loaded) AS last_loaded,
           sum(n)::BIGINT AS record_count
    FROM runs GROUP BY store_id, run"""
