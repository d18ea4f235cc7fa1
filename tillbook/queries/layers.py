"""Queries that build the silver and gold tables and maintain them incrementally."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    make_date,
    when,
)

from tillbook.operators.imputation import fill_missing
from tillbook.operators.revenue import REVENUE_COLUMNS
from tillbook.operators.summaries import SUMMARY_NAMES, ColumnRoles
from tillbook.plans import (
    clustering,
    compaction,
    dead_letters,
    etl,
    gold,
    history,
    merge,
    silver,
)
from tillbook.queries import shared_sql as sql
from tillbook.queries.ingestion import LOAD_CLOCK, restore_landing_files
from tillbook.schema import BUSINESS_COLUMNS, KEY_COLUMNS, SALES_COLUMNS
from tillbook.session import create_report_df
from tillbook.sources.datasets import read_dataset
from tillbook.sources.partitioning import (
    Grain,
    replace_loads,
    write_by_load_day,
    drop_partition_column,
)
from tillbook.sources.tables import Table, Warehouse

SILVER_CORE = (*SALES_COLUMNS, "ingestion_timestamp", *REVENUE_COLUMNS)


def _create_silver_table(warehouse: Warehouse, bronze: DataFrame) -> Table:
    silver_table = warehouse.table(etl.SILVER_TABLE)
    silver.write_silver(bronze, silver_table, Grain.MONTH)
    return silver_table


def transform_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table from bronze, partitioned by sale date, and return its rows."""
    silver_table = Warehouse.scratch(spark).table(etl.SILVER_TABLE)
    silver.transform(read_dataset(spark, data_dir, "bronze_sales"), silver_table)
    return drop_partition_column(silver_table.read())


TRANSFORM_TO_SILVER_SQL = f"SELECT * FROM {sql.silver()}"


def transform_one_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows written by the daily run for 2024-01-15."""
    silver_table = Warehouse.scratch(spark).table(etl.SILVER_TABLE)
    silver.transform(
        read_dataset(spark, data_dir, "bronze_sales"), silver_table, date(2024, 1, 15)
    )
    return silver_table.read().select(*SILVER_CORE)


TRANSFORM_ONE_DATE_SQL = f"""
    SELECT {sql.SILVER_CORE_COLUMNS}
    FROM {sql.silver("(FROM bronze_sales WHERE sale_date = '2024-01-15')")}"""


def merge_silver_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after merging the incoming batch twice to exercise idempotency."""
    silver_table = _create_silver_table(
        Warehouse.scratch(spark), read_dataset(spark, data_dir, "bronze_sales")
    )
    for _ in range(2):
        merge.merge_delivery(
            silver_table, read_dataset(spark, data_dir, "incoming_sales")
        )
    return silver_table.read().select(*SILVER_CORE)


MERGE_SILVER_INCREMENT_SQL = (
    f"SELECT {sql.SILVER_CORE_COLUMNS} FROM {sql.silver(sql.BRONZE_AND_INCOMING)}"
)


def silver_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that the incoming batch would insert or update in silver."""
    return merge.preview_changes(
        read_dataset(spark, data_dir, "bronze_sales"),
        read_dataset(spark, data_dir, "incoming_sales"),
    )


_ANY_CHANGE = " OR ".join(
    f"n.{name} IS DISTINCT FROM o.{name}" for name in BUSINESS_COLUMNS
)
SILVER_CHANGES_SQL = f"""
    SELECT n.transaction_id,
           CASE WHEN o.sale_amount IS NULL THEN 'insert' ELSE 'update' END AS change_type,
           o.sale_date AS old_sale_date, n.sale_date AS new_sale_date,
           o.quantity AS old_quantity, n.quantity AS new_quantity,
           o.sale_amount AS old_sale_amount, n.sale_amount AS new_sale_amount
    FROM {sql.silver(sql.BRONZE_AND_INCOMING)} n
    LEFT JOIN {sql.silver()} o ON n.transaction_id IS NOT DISTINCT FROM o.transaction_id
    WHERE {_ANY_CHANGE}"""


def backfill_silver_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver as of 2023-12-20, then backfill December 2023 from current bronze."""
    bronze = read_dataset(spark, data_dir, "bronze_sales")
    bronze_snapshot = bronze.filter(
        col("ingestion_timestamp") < datetime(2023, 12, 20, tzinfo=UTC)
    )
    silver_table = _create_silver_table(Warehouse.scratch(spark), bronze_snapshot)
    merge.backfill(bronze, silver_table, date(2023, 12, 1), date(2023, 12, 31))
    return silver_table.read().select(*SILVER_CORE)


_KNOWN_THEN = f"(FROM bronze_sales WHERE {sql.LOAD_DAY} < DATE '2023-12-20')"
BACKFILL_SILVER_RANGE_SQL = f"""
    WITH december AS (FROM {sql.silver()} WHERE sale_date BETWEEN '2023-12-01' AND '2023-12-31')
    SELECT {sql.SILVER_CORE_COLUMNS} FROM december
    UNION ALL SELECT {sql.SILVER_CORE_COLUMNS} FROM {sql.silver(_KNOWN_THEN)} stale
    WHERE (sale_date BETWEEN '2023-12-01' AND '2023-12-31') IS NOT TRUE AND NOT EXISTS (
        FROM december WHERE december.transaction_id IS NOT DISTINCT FROM stale.transaction_id)"""


def quarantine_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid bronze rows to the dead-letter table and return them with their failed rules."""
    warehouse = Warehouse.scratch(spark)
    dead_letter_table = warehouse.table(etl.INVALID_SALES_TABLE)
    bronze = read_dataset(spark, data_dir, "bronze_sales")
    dead_letters.quarantine_invalid_rows(
        bronze, warehouse.table(etl.ACCEPTED_SALES_TABLE), dead_letter_table
    )
    return dead_letter_table.read()


QUARANTINE_INVALID_SQL = """
    SELECT *, concat_ws(',',
        CASE WHEN transaction_id IS NULL AND sale_date IS NULL AND sale_amount IS NULL
             THEN 'all_missing' END,
        CASE WHEN (quantity >= 0) IS NOT TRUE THEN 'quantity' END,
        CASE WHEN (sale_amount > 0) IS NOT TRUE THEN 'sale_amount' END) AS failed_rules
    FROM bronze_sales WHERE failed_rules <> ''"""


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after replaying dead-letter rows with missing quantities imputed as 1."""
    warehouse = Warehouse.scratch(spark)
    valid_df, invalid_df = dead_letters.split_invalid(
        read_dataset(spark, data_dir, "bronze_sales")
    )
    silver_table = _create_silver_table(warehouse, valid_df)
    dead_letter_table = warehouse.table(etl.INVALID_SALES_TABLE)
    dead_letter_table.replace(invalid_df)

    dead_letters.replay_dead_letters(
        dead_letter_table,
        silver_table,
        repair=lambda df: fill_missing(df, constants={"quantity": 1}),
    )
    return silver_table.read().select(*SILVER_CORE)


_REPAIRED = "(SELECT * REPLACE (coalesce(quantity, 1) AS quantity) FROM bronze_sales)"
REPLAY_DEAD_LETTERS_SQL = (
    f"SELECT {sql.SILVER_CORE_COLUMNS} FROM {sql.silver(_REPAIRED)}"
)


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a bronze table of daily load files and return partition stats per sale month."""
    bronze_table = Warehouse.scratch(spark).table(etl.BRONZE_TABLE)
    write_by_load_day(bronze_table, read_dataset(spark, data_dir, "bronze_sales"))
    compaction.compact_table(bronze_table)
    return compaction.get_partition_stats(bronze_table)


def write_gold_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily, monthly, product and customer gold tables and union their totals."""
    warehouse = Warehouse.scratch(spark)
    gold_tables = gold.get_gold_tables(warehouse)
    gold.write_gold(
        _create_silver_table(warehouse, read_dataset(spark, data_dir, "bronze_sales")),
        gold_tables,
    )
    return _union_gold_totals(gold_tables, ColumnRoles())


def _union_gold_totals(
    gold_tables: Mapping[str, Table],
    roles: ColumnRoles,
    split_products_by: Sequence[str] = (),
) -> DataFrame:
    month_key = make_date("year", "month", lit(1)).cast("string").substr(1, 7)
    week_key = when(
        col("year").isNotNull(), format_string("%04d-W%02d", "year", "week")
    )
    columns_by_summary = {
        "daily": (col(roles.date), "total_quantity", "avg_transaction_value"),
        "weekly": (week_key, "total_quantity", "avg_transaction_value"),
        "monthly": (month_key, "total_quantity", "avg_transaction_value"),
        "product": (col(roles.product), "total_quantity_sold", "avg_sale_price"),
        "customer": (
            col(roles.customer),
            "total_quantity_purchased",
            "avg_transaction_value",
        ),
    }

    def select_totals(summary: str) -> DataFrame:
        group_key, quantity_column, average_column = columns_by_summary[summary]
        return (
            gold_tables[summary]
            .read()
            .select(
                lit(summary).alias("summary"),
                group_key.cast("string").alias("group_key"),
                *(
                    name if summary == "product" else lit(None).alias(name)
                    for name in split_products_by
                ),
                "total_revenue",
                col(quantity_column).alias("total_quantity"),
                "transaction_count",
                col(average_column).alias("avg_amount"),
            )
        )

    return reduce(DataFrame.unionByName, map(select_totals, gold_tables))


WRITE_GOLD_SUMMARIES_SQL = f"""
    SELECT summary, group_key, {sql.totals(average="avg_amount")}
    FROM (SELECT sale_amount, quantity, unnest(['daily', 'monthly', 'product', 'customer']) AS summary,
                 unnest([sale_date::VARCHAR, strftime(sale_date, '%Y-%m'), product_id::VARCHAR,
                         customer_id::VARCHAR]) AS group_key
          FROM {sql.silver()})
    GROUP BY summary, group_key"""


ORDER_LINE_ROLES = ColumnRoles(
    date="l_shipdate",
    amount="l_extendedprice",
    quantity="l_quantity",
    product="l_partkey",
    customer="o_custkey",
    keys=("l_orderkey", "l_linenumber"),
    tie_breakers=("l_partkey", "l_returnflag"),
)


def etl_configured_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and union all five gold tables from order lines, using a custom column mapping and key."""
    roles = ORDER_LINE_ROLES
    group_columns = ["l_returnflag"]
    line_items, orders = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("lineitem", "orders")
    )
    sales = line_items.join(
        orders, col("l_orderkey") == col("o_orderkey"), "left"
    ).select(
        *roles.keys,
        roles.date,
        roles.amount,
        roles.quantity,
        roles.product,
        roles.customer,
        *group_columns,
    )
    warehouse = Warehouse.scratch(spark)
    silver_table = warehouse.table(etl.SILVER_TABLE)
    gold_tables = gold.get_gold_tables(warehouse, SUMMARY_NAMES)
    silver.write_silver(sales, silver_table, Grain.MONTH, roles)
    gold.write_gold(silver_table, gold_tables, group_columns, roles)
    return _union_gold_totals(gold_tables, roles, group_columns)


ETL_CONFIGURED_COLUMNS_SQL = f"""
    WITH sales AS (
        SELECT *, make_timestamp(epoch_us(l_shipdate))::DATE AS day
        FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey
        WHERE isfinite(l_extendedprice) AND l_extendedprice > 0
          AND isfinite(l_quantity) AND l_quantity >= 0
        QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY
            {sql.order_by_desc(["day", "l_extendedprice", "l_quantity", "l_partkey", "l_returnflag"])}) = 1),
    keyed AS (
        SELECT *, unnest(['daily', 'weekly', 'monthly', 'product', 'customer']) AS summary,
               unnest([day::VARCHAR, printf('%04d-W%02d', year(day), week(day)), strftime(day, '%Y-%m'),
                       l_partkey::VARCHAR, o_custkey::VARCHAR]) AS group_key
        FROM sales)
    SELECT summary, group_key, CASE WHEN summary = 'product' THEN l_returnflag END AS l_returnflag,
           sum(l_extendedprice) AS total_revenue, sum(l_quantity) AS total_quantity,
           count(*) AS transaction_count, avg(l_extendedprice) AS avg_amount
    FROM keyed GROUP BY 1, 2, 3"""


def _build_refreshed_gold(
    spark: SparkSession, data_dir: str, summary: str
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    silver_table = _create_silver_table(
        warehouse, read_dataset(spark, data_dir, "bronze_sales")
    )
    gold_tables = gold.get_gold_tables(warehouse, [summary])
    gold.write_gold(silver_table, gold_tables)

    change_log = etl.get_change_log_table(silver_table)
    merge.merge_delivery(
        silver_table, read_dataset(spark, data_dir, "incoming_sales"), change_log
    )
    gold.refresh_gold(silver_table, gold_tables, change_log)
    return gold_tables[summary].read()


def refresh_gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary after recomputing the dates affected by the incoming batch."""
    return _build_refreshed_gold(spark, data_dir, "daily")


REFRESH_GOLD_DAILY_SQL = sql.daily_totals(sql.silver(sql.BRONZE_AND_INCOMING))


def refresh_gold_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer summary after recomputing the customers affected by the incoming batch."""
    return _build_refreshed_gold(spark, data_dir, "customer")


REFRESH_GOLD_CUSTOMERS_SQL = sql.customer_totals(sql.silver(sql.BRONZE_AND_INCOMING))


def publish_gold_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quality gate result and gold totals after each of two weekly runs."""
    warehouse = Warehouse.scratch(spark)
    gold_tables = gold.get_gold_tables(warehouse, ["daily"])
    quality_log = warehouse.table(etl.QUALITY_LOG_TABLE)
    run_times = {
        "bronze_sales": datetime(2024, 1, 16, tzinfo=UTC),
        "incoming_sales": datetime(2024, 1, 23, tzinfo=UTC),
    }

    report_rows = []
    for run_no, (dataset, run_time) in enumerate(run_times.items(), start=1):
        silver_table = _create_silver_table(
            warehouse, read_dataset(spark, data_dir, dataset)
        )
        gate_result = gold.publish_gold(
            silver_table, gold_tables, quality_log, f"run-{run_no}", as_of=run_time
        )
        row_count, revenue = _count_and_sum(gold_tables["daily"], "total_revenue")
        report_rows.append(
            {
                "run_no": run_no,
                "count_ok": "record_count" not in gate_result.blocked_by,
                "nulls_ok": "null_percentage" not in gate_result.blocked_by,
                "fresh_ok": "data_freshness" not in gate_result.blocked_by,
                "published": gate_result.published,
                "gold_rows": row_count,
                "gold_revenue": revenue,
            }
        )
    schema = (
        "run_no int, count_ok boolean, nulls_ok boolean, fresh_ok boolean, published boolean, "
        "gold_rows bigint, gold_revenue decimal(38,2)"
    )
    return create_report_df(spark, report_rows, schema)


def _count_and_sum(table: Table, amount: str) -> tuple:
    if not table.exists():
        return 0, 0
    return tuple(table.read().agg(count("*"), coalesce(F.sum(amount), lit(0))).first())


def _quality_gate_sql(run_no: int, source: str, day: str) -> str:
    return f"""
        SELECT {run_no} AS run_no, count(*) >= 100 AS count_ok,
               ({sql.WORST_NULL_FRACTION} > 0.05) IS NOT TRUE AS nulls_ok,
               (DATE '{day}' - max(sale_date) > 1) IS NOT TRUE AS fresh_ok,
               count_ok AND nulls_ok AND fresh_ok AS published,
               CASE WHEN published THEN count(DISTINCT [sale_date]) END AS days,
               CASE WHEN published THEN sum(sale_amount) END AS revenue
        FROM {sql.silver(source)}"""


PUBLISH_GOLD_GATED_SQL = f"""
    SELECT * EXCLUDE (days, revenue),
           coalesce(last_value(days IGNORE NULLS) OVER (ORDER BY run_no), 0) AS gold_rows,
           coalesce(last_value(revenue IGNORE NULLS) OVER (ORDER BY run_no), 0) AS gold_revenue
    FROM ({_quality_gate_sql(1, "bronze_sales", "2024-01-16")}
          UNION ALL {_quality_gate_sql(2, "incoming_sales", "2024-01-23")})"""


def etl_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, transform and validate the point-of-sale CSV files and return run metrics and status."""
    warehouse = Warehouse.scratch(spark)
    files = restore_landing_files(spark, data_dir, "raw/")
    job = etl.SalesEtl(
        warehouse, files, target_date="2024-01-15", as_of=LOAD_CLOCK, grain=Grain.MONTH
    )
    run_result = job.run(["ingestion", "transformation", "validation"])

    _, revenue = _count_and_sum(warehouse.table(etl.SILVER_TABLE), "sale_amount")
    report_row = {"status": run_result.status, "silver_revenue": revenue}
    for stage in run_result.stages.values():
        report_row |= stage.metrics
    schema = (
        "records_ingested bigint, cleansed_records bigint, deduped_records bigint, "
        "duplicates_removed bigint, silver_revenue decimal(38,2), records_checked bigint, "
        "failed_columns int, status string"
    )
    return create_report_df(spark, [report_row], schema)


_FAILED_COLUMNS = " + ".join(
    f"(20 * (count(*) - count({name})) > count(*))::INT" for name in KEY_COLUMNS
)
ETL_END_TO_END_SQL = f"""
    WITH loaded AS (SELECT {sql.SALE_COLUMNS}, ingestion_timestamp FROM {sql.TILL_SALES}),
    sales AS (FROM {sql.silver("loaded", from_files=True)}),
    checked AS (
        FROM sales
        WHERE sale_date = '2024-01-15' OR NOT EXISTS (FROM sales WHERE sale_date = '2024-01-15')),
    counts AS (
        SELECT count(*) AS records_ingested, count(*) FILTER ({sql.VALID_SALE_CONDITION}) AS cleansed_records,
               (SELECT count(*) FROM sales) AS deduped_records
        FROM loaded)
    SELECT *, cleansed_records - deduped_records AS duplicates_removed,
           (SELECT coalesce(sum(sale_amount), 0) FROM sales) AS silver_revenue,
           (SELECT count(*) FROM checked) AS records_checked,
           (SELECT {_FAILED_COLUMNS} FROM checked) AS failed_columns,
           CASE WHEN deduped_records = 0 THEN 'FAILED' ELSE 'SUCCESS' END AS status
    FROM counts"""


def etl_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily gold after a full load early on 2024-01-15 and the next night's incremental load.

    The incremental run reads only new files, including their late-arriving rows and corrections,
    and recomputes the affected dates. The result matches a single full load of all files.
    """
    warehouse = Warehouse.scratch(spark)
    files = restore_landing_files(spark, data_dir, "raw/", keep_times=True)
    initial_files = replace(files, modified_until=datetime(2024, 1, 15, tzinfo=UTC))
    job_options = {
        "as_of": LOAD_CLOCK,
        "policy": None,
        "summaries": ["daily"],
        "grain": Grain.MONTH,
    }
    for job in (
        etl.SalesEtl(warehouse, initial_files, **job_options),
        etl.SalesEtl(warehouse, files, load_type="new_files", **job_options),
    ):
        job.run(["ingestion", "transformation", "publication"]).raise_if_failed()
    return gold.get_gold_tables(warehouse, ["daily"])["daily"].read()


ETL_DAILY_RUN_SQL = sql.daily_totals(sql.silver(sql.TILL_SALES, from_files=True))


def etl_replace_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite 2024-01-15 in bronze, silver and gold from the incoming batch and return silver."""
    warehouse = Warehouse.scratch(spark)
    bronze_table = warehouse.table(etl.BRONZE_TABLE)
    gold_tables = gold.get_gold_tables(warehouse, ["daily"])
    replace_loads(
        bronze_table, read_dataset(spark, data_dir, "bronze_sales"), Grain.MONTH
    )
    silver_table = _create_silver_table(warehouse, bronze_table.read())
    gold.write_gold(silver_table, gold_tables)

    incoming_sales = read_dataset(spark, data_dir, "incoming_sales")
    etl.replace_sale_date(
        incoming_sales,
        date(2024, 1, 15),
        bronze_table,
        silver_table,
        gold_tables,
        etl.get_change_log_table(silver_table),
    )
    return silver_table.read().select(*SILVER_CORE)


_REPLACED_BRONZE = """(
    WITH loaded AS (FROM incoming_sales WHERE sale_date = '2024-01-15')
    SELECT * FROM bronze_sales ANTI JOIN loaded USING (sale_date) UNION ALL FROM loaded)"""
ETL_REPLACE_DATE_SQL = (
    f"SELECT {sql.SILVER_CORE_COLUMNS} FROM {sql.silver(_REPLACED_BRONZE)}"
)


def silver_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each silver transaction with its validity interval (SCD Type 2)."""
    versions_table = Warehouse.scratch(spark).table(etl.VERSIONS_TABLE)
    history.write_versions(
        read_dataset(spark, data_dir, "bronze_sales"), versions_table
    )
    return history.read_versions(versions_table)


SILVER_VERSION_HISTORY_SQL = f"""
    WITH valid AS (FROM {sql.with_parsed_date()} WHERE {sql.VALID_SALE_CONDITION}),
    as_of AS (
        SELECT valid.*, valid_from, row({", ".join(BUSINESS_COLUMNS)}) AS content
        FROM (SELECT DISTINCT transaction_id AS id, ingestion_timestamp AS valid_from FROM valid)
        JOIN valid ON transaction_id IS NOT DISTINCT FROM id AND ingestion_timestamp <= valid_from
        QUALIFY row_number() OVER (
            PARTITION BY id, valid_from ORDER BY {sql.order_by_desc(sql.SALE_PRECEDENCE)}) = 1),
    changed AS (
        FROM as_of QUALIFY content IS DISTINCT FROM
            lag(content) OVER (PARTITION BY transaction_id ORDER BY valid_from))
    SELECT {sql.SALE_COLUMNS}, (row_number() OVER in_time)::INT AS version_no, valid_from,
           lead(valid_from) OVER in_time AS valid_to
    FROM changed WINDOW in_time AS (PARTITION BY transaction_id ORDER BY valid_from)"""


def cluster_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster silver for date, customer and product lookups and return each row with its file name."""
    silver_table = _create_silver_table(
        Warehouse.scratch(spark), read_dataset(spark, data_dir, "bronze_sales")
    )
    clustering.cluster_table(silver_table, silver_table, files=64)
    return silver_table.read().select(
        *SALES_COLUMNS, "ingestion_timestamp", "_metadata.file_name"
    )
