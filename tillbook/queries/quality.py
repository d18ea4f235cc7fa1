"""Data quality checks and audits for bronze and silver sales."""

from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillbook.functions.dates import to_utc_date, utc_midnight
from tillbook.operators.orphans import flag_orphans
from tillbook.plans import audit, silver, validation
from tillbook.plans.upsert import upsert
from tillbook.quality import monitoring, suite
from tillbook.quality.checks import (
    BusinessRules,
    Freshness,
    ReferentialIntegrity,
    NullRate,
    ValueRule,
    freshness_report,
)
from tillbook.quality.policy import SALES_RULES, QualityPolicy
from tillbook.queries import shared_sql as sql
from tillbook.schema import DATE_PATTERNS, KEY_COLUMNS, SALES_COLUMNS
from tillbook.sources.datasets import read_dataset
from tillbook.sources.partitioning import Grain, write_by_date
from tillbook.sources.tables import Warehouse

NIGHTLY_RUN = datetime(2024, 1, 16, tzinfo=UTC)
FRESHNESS_CLOCK = datetime(2024, 1, 16, 2, tzinfo=UTC)

_AGE = "(epoch_us(TIMESTAMP '2024-01-16 02:00:00') - epoch_us(max_timestamp)) / 3600e6"


def _threshold_status_sql(metric: str, limit: str) -> str:
    return (
        f"CASE WHEN {metric} IS NULL THEN 'WARNING' WHEN {metric} > {limit} THEN 'FAIL' "
        "ELSE 'PASS' END"
    )


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check daily row counts against the expected counts from the delivery slips."""
    expected_counts = monitoring.expected_counts_from_slips(
        read_dataset(spark, data_dir, "delivery_slips")
    )
    return monitoring.check_daily_counts(
        read_dataset(spark, data_dir, "bronze_sales"), expected_counts
    )


CHECK_ROW_COUNT_SQL = f"""
    WITH actual AS (SELECT sale_date, count(*) AS n FROM {sql.with_parsed_date()} GROUP BY 1),
    expected AS (
        SELECT sale_date, sum(expected_count)::BIGINT AS expected_count
        FROM (SELECT DISTINCT * FROM delivery_slips) GROUP BY 1)
    SELECT sale_date, coalesce(n, 0) AS actual_count, expected_count,
           CASE WHEN expected_count <= 0 THEN 0
                ELSE abs(actual_count - expected_count) / expected_count END AS variance,
           CASE WHEN variance > 0.10 OR actual_count < 100 THEN 'FAIL' ELSE 'PASS' END AS status
    FROM actual FULL JOIN expected USING (sale_date) WHERE sale_date IS NOT NULL"""


def check_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the null rate of every bronze column against the 5% threshold."""
    return NullRate().report(read_dataset(spark, data_dir, "bronze_sales"))


CHECK_NULL_RATE_SQL = f"""
    WITH counts AS (
        SELECT count(*) - count(COLUMNS(*))
        FROM (SELECT * REPLACE ({sql.TAX_RATE} AS tax_rate) FROM bronze_sales)),
    fractions AS (
        SELECT *, null_count / (SELECT nullif(count(*), 0) FROM bronze_sales) AS null_fraction
        FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE null_count))
    SELECT *, {_threshold_status_sql("null_fraction", "0.05")} AS column_status,
           {_threshold_status_sql("max(null_fraction) OVER ()", "0.05")} AS check_status
    FROM fractions"""


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the age of the latest value in each date or timestamp column a sales feed may have."""
    columns = ("ingestion_timestamp", "sale_date", "order_date", "shipped_at")
    checks = [Freshness(name, DATE_PATTERNS.get(name)) for name in columns]
    return freshness_report(
        read_dataset(spark, data_dir, "bronze_sales"), checks, FRESHNESS_CLOCK
    )


CHECK_FRESHNESS_SQL = f"""
    WITH newest(column_name, max_timestamp) AS (
        SELECT 'ingestion_timestamp', max(ingestion_timestamp) FROM bronze_sales
        UNION ALL SELECT 'sale_date', to_timestamp(epoch(max({sql.iso_date()}))) FROM bronze_sales
        UNION ALL SELECT 'order_date', to_timestamp(epoch(max({sql.us_date()}))) FROM bronze_sales)
    SELECT *, {_AGE} AS age_hours, {_threshold_status_sql("age_hours", "24")} AS status FROM newest
    UNION ALL SELECT 'shipped_at', NULL, NULL, 'ERROR'"""


def check_freshness_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each store's feed is fresh, is stale or has never sent data."""
    return monitoring.freshness_by_store(
        read_dataset(spark, data_dir, "bronze_sales"),
        read_dataset(spark, data_dir, "store_dim"),
        FRESHNESS_CLOCK,
    )


CHECK_FRESHNESS_BY_STORE_SQL = f"""
    WITH stores AS (
        SELECT store_id, bool_or(known) AS known_store, max(ingestion_timestamp) AS max_timestamp
        FROM (SELECT store_id, false AS known, ingestion_timestamp FROM bronze_sales
              UNION ALL SELECT store_id, true, NULL FROM store_dim)
        WHERE store_id IS NOT NULL GROUP BY store_id)
    SELECT *, {_AGE} AS age_hours, {_threshold_status_sql("age_hours", "24")} AS status FROM stores"""


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count business rule violations for sale amount, quantity and region."""
    rules = BusinessRules({**SALES_RULES.rules, "quantity": ValueRule(minimum=1)})
    return rules.report(read_dataset(spark, data_dir, "bronze_sales"))


CHECK_RULES_SQL = f"""
    WITH counts(column_name, min_violations, max_violations, allowed_values_violations) AS (
        SELECT 'sale_amount', count(*) FILTER (sale_amount < 0.01),
               count(*) FILTER (sale_amount > 100000), 0 FROM bronze_sales
        UNION ALL SELECT 'quantity', count(*) FILTER (quantity < 1), 0, 0 FROM bronze_sales
        UNION ALL SELECT 'region', 0, 0, count(*) FILTER (region NOT IN {sql.REGIONS})
        FROM bronze_sales)
    SELECT *, min_violations + max_violations + allowed_values_violations AS violations,
           CASE WHEN max(violations) OVER () > 0 THEN 'FAIL' ELSE 'PASS' END AS check_status
    FROM counts"""


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales with no matching customer, product, store or (store, region) dimension row."""
    bronze = read_dataset(spark, data_dir, "bronze_sales")
    stores = read_dataset(spark, data_dir, "store_dim")
    checks = {
        "customer": ReferentialIntegrity(
            read_dataset(spark, data_dir, "customer_dim"), ["customer_id"]
        ),
        "product": ReferentialIntegrity(
            read_dataset(spark, data_dir, "product_dim"), ["product_id"]
        ),
        "store": ReferentialIntegrity(stores, ["store_id"]),
        "store_region": ReferentialIntegrity(stores, ["store_id", "region"]),
    }
    reports = (
        check.report(bronze).select(lit(name).alias("reference_name"), "*")
        for name, check in checks.items()
    )
    return reduce(DataFrame.unionByName, reports)


CHECK_REFERENCES_SQL = """
    WITH counts(reference_name, orphaned_count) AS (
        SELECT 'customer', count(*) FROM bronze_sales ANTI JOIN customer_dim USING (customer_id)
        UNION ALL SELECT 'product', count(*) FROM bronze_sales ANTI JOIN product_dim USING (product_id)
        UNION ALL SELECT 'store', count(*) FROM bronze_sales ANTI JOIN store_dim USING (store_id)
        UNION ALL SELECT 'store_region', count(*)
        FROM bronze_sales ANTI JOIN store_dim USING (store_id, region))
    SELECT *, CASE WHEN orphaned_count > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM counts"""


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with no matching customer or product so that they can be corrected."""
    sales = read_dataset(spark, data_dir, "bronze_sales").select(*SALES_COLUMNS)
    customers = read_dataset(spark, data_dir, "customer_dim")
    products = read_dataset(spark, data_dir, "product_dim")
    sales = flag_orphans(sales, customers, ["customer_id"], "no_customer")
    sales = flag_orphans(sales, products, ["product_id"], "no_product")
    return sales.filter(col("no_customer") | col("no_product"))


ORPHAN_ROWS_SQL = f"""
    SELECT {sql.SALE_COLUMNS},
           (customer_id IN (SELECT customer_id FROM customer_dim)) IS NOT TRUE AS no_customer,
           (product_id IN (SELECT product_id FROM product_dim)) IS NOT TRUE AS no_product
    FROM bronze_sales WHERE no_customer OR no_product"""


def _run_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = read_dataset(spark, data_dir, "bronze_sales")
    product_check = ReferentialIntegrity(
        read_dataset(spark, data_dir, "product_dim"), ["product_id"]
    )
    sales = silver.select_silver_columns(bronze, [*KEY_COLUMNS, "region"])
    return suite.run_checks(
        sales, QualityPolicy().with_check(product_check), NIGHTLY_RUN
    )


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five checks on silver under the default policy and include the overall status."""
    return _run_quality_suite(spark, data_dir).drop("message")


_CHECK_STATUS = f"""
    CASE check_name WHEN 'record_count' THEN CASE WHEN metric < 100 THEN 'FAIL' ELSE 'PASS' END
                    WHEN 'null_percentage' THEN {_threshold_status_sql("metric", "0.05")}
                    WHEN 'data_freshness' THEN {_threshold_status_sql("metric", "24")}
                    ELSE {_threshold_status_sql("metric", "0")} END"""
QUALITY_SUITE_SQL = f"""
    WITH metrics AS (
        SELECT count(*)::DOUBLE AS record_count, {sql.WORST_NULL_FRACTION} AS null_percentage,
               24e0 * (DATE '2024-01-16' - max(sale_date)) AS data_freshness,
               {sql.RULE_VIOLATIONS}::DOUBLE AS business_rules,
               (count(*) - count(*) FILTER (product_id IN (SELECT product_id FROM product_dim)))
                   ::DOUBLE AS referential_integrity
        FROM {sql.silver()}),
    results AS (
        SELECT *, {_CHECK_STATUS} AS status,
               check_name IN ('record_count', 'null_percentage', 'data_freshness') AS critical
        FROM metrics UNPIVOT INCLUDE NULLS (metric FOR check_name IN (COLUMNS(*))))
    SELECT *, CASE WHEN bool_or(critical AND status = 'FAIL') OVER () THEN 'FAIL' ELSE 'PASS' END
              AS overall_status
    FROM results"""


def quality_suite_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the `quality_suite` checks by status: pass, fail, warning or error."""
    return suite.count_by_status(_run_quality_suite(spark, data_dir))


QUALITY_SUITE_TALLY_SQL = f"""
    SELECT count(*) AS total_checks, count(*) FILTER (status = 'PASS') AS passed,
           count(*) FILTER (status = 'FAIL') AS failed,
           count(*) FILTER (status = 'WARNING') AS warnings,
           count(*) FILTER (status = 'ERROR') AS errors, min(overall_status) AS overall_status
    FROM ({QUALITY_SUITE_SQL})"""


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the quality metrics table from earlier daily loads, then upsert the latest load."""
    bronze = read_dataset(spark, data_dir, "bronze_sales")
    ingested_at = col("ingestion_timestamp")
    latest_day_start = utc_midnight(
        lit(bronze.agg(to_utc_date(F.max(ingested_at))).first()[0])
    )

    metrics_table = Warehouse.scratch(spark).table("data_quality_metrics")
    for batch in (
        bronze.filter(ingested_at < latest_day_start),
        bronze.filter(ingested_at >= latest_day_start),
    ):
        upsert(metrics_table, monitoring.check_daily_loads(batch), ["run_date"])
    return metrics_table.read().select("run_date", "check_name", "metric", "status")


QUALITY_HISTORY_SQL = f"""
    WITH metrics AS (
        SELECT run_date, count(*)::DOUBLE AS record_count,
               {sql.WORST_NULL_FRACTION} AS null_percentage,
               24e0 * (run_date + 1 - max({sql.iso_date()})) AS data_freshness,
               {sql.RULE_VIOLATIONS}::DOUBLE AS business_rules
        FROM (SELECT *, {sql.LOAD_DAY} AS run_date FROM bronze_sales) GROUP BY run_date)
    SELECT *, {_CHECK_STATUS} AS status
    FROM metrics UNPIVOT INCLUDE NULLS (metric FOR check_name IN (COLUMNS(* EXCLUDE run_date)))"""


def validate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the silver table in lenient mode, strict mode, and strict mode for an empty date."""
    silver_table = Warehouse.scratch(spark).table("sales_silver")
    bronze = read_dataset(spark, data_dir, "bronze_sales")
    write_by_date(
        silver_table, silver.select_silver_columns(bronze, KEY_COLUMNS), Grain.MONTH
    )

    run_configs = [
        (date(2024, 1, 15), False),
        (date(2024, 1, 15), True),
        (date(2030, 1, 1), True),
    ]
    results = (
        validation.validate(silver_table, target_date, strict).select(
            lit(target_date).alias("target_date"),
            lit(strict).alias("fail_on_critical"),
            "*",
        )
        for target_date, strict in run_configs
    )
    return reduce(DataFrame.unionByName, results).drop("reason")


_NULLS_PER_KEY_COLUMN = ", ".join(
    f"count(one) - count({name}) AS {name}" for name in KEY_COLUMNS
)
_NULL_FINDINGS = """
    CASE WHEN records_checked > 0 THEN n END AS null_count,
    (round_even(10000 * null_count / records_checked, 0) / 10000)::DECIMAL(5,4) AS null_percentage,
    CASE WHEN records_checked = 0 THEN 'SKIPPED' WHEN 20 * n > records_checked THEN 'FAIL'
         ELSE 'PASS' END AS status"""
VALIDATE_SILVER_SQL = f"""
    WITH sales AS (SELECT *, 1 AS one FROM {sql.silver()}),
    runs AS (
        SELECT *, EXISTS (FROM sales WHERE sale_date = target_date) AS has_rows
        FROM (VALUES (DATE '2024-01-15', false), (DATE '2024-01-15', true), (DATE '2030-01-01', true))
             given(target_date, fail_on_critical)),
    counts AS (
        SELECT target_date, fail_on_critical, count(one) AS records_checked, {_NULLS_PER_KEY_COLUMN}
        FROM runs LEFT JOIN sales ON sale_date = target_date OR NOT has_rows
        GROUP BY target_date, fail_on_critical),
    profile AS (
        SELECT target_date, fail_on_critical, column_name, records_checked, {_NULL_FINDINGS}
        FROM counts UNPIVOT (n FOR column_name IN ({sql.KEY_COLUMNS})))
    SELECT *, CASE WHEN fail_on_critical AND bool_or(status = 'FAIL')
                        OVER (PARTITION BY target_date, fail_on_critical) THEN 'FAILED'
                   WHEN status = 'SKIPPED' THEN 'WARNING' ELSE 'SUCCESS' END AS run_status
    FROM profile"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run strict null validation on the incoming batch's key columns before it is merged."""
    incoming_sales = read_dataset(spark, data_dir, "incoming_sales")
    return validation.null_profile(incoming_sales, fail_on_critical=True)


NULL_PROFILE_SQL = f"""
    WITH counts AS (
        SELECT count(*) AS records_checked, {_NULLS_PER_KEY_COLUMN}
        FROM (SELECT *, 1 AS one FROM incoming_sales)),
    profile AS (
        SELECT column_name, records_checked, {_NULL_FINDINGS},
               CASE WHEN records_checked = 0 THEN 'no rows to check' END AS reason
        FROM counts UNPIVOT (n FOR column_name IN ({sql.KEY_COLUMNS})))
    SELECT *, CASE WHEN bool_or(status = 'FAIL') OVER () THEN 'FAILED'
                   WHEN status = 'SKIPPED' THEN 'WARNING' ELSE 'SUCCESS' END AS run_status
    FROM profile"""


def quality_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaks of consecutive load dates on which a key column failed the null check."""
    return monitoring.null_failure_streaks(
        read_dataset(spark, data_dir, "bronze_sales")
    )


QUALITY_FAILURE_STREAKS_SQL = f"""
    WITH counts AS (
        SELECT {sql.LOAD_DAY} AS day, count(*) AS records, {_NULLS_PER_KEY_COLUMN}
        FROM (SELECT *, 1 AS one FROM bronze_sales) GROUP BY 1),
    failing AS (
        SELECT *, day - (row_number() OVER (PARTITION BY column_name ORDER BY day))::INT AS streak
        FROM counts UNPIVOT (n FOR column_name IN ({sql.KEY_COLUMNS})) WHERE 20 * n > records)
    SELECT column_name, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days,
           sum(n)::BIGINT AS null_count, max(n / records) AS worst_fraction
    FROM failing GROUP BY column_name, streak"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival delays, for sizing the incremental load's lookback window."""
    return monitoring.late_arrival_profile(
        read_dataset(spark, data_dir, "bronze_sales")
    )


LATE_ARRIVAL_PROFILE_SQL = f"""
    WITH delays AS (
        SELECT ({sql.LOAD_DAY} - sale_date)::INT AS days_late, count(*) AS record_count,
               coalesce(sum(sale_amount), 0) AS total_amount
        FROM {sql.with_parsed_date()} WHERE sale_date IS NOT NULL GROUP BY 1)
    SELECT *, sum(record_count) OVER (ORDER BY days_late) / sum(record_count) OVER ()
              AS cumulative_share
    FROM delays"""


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each stage of the bronze-to-silver transformation."""
    return silver.compute_stage_counts(read_dataset(spark, data_dir, "bronze_sales"))


STAGE_COUNTS_SQL = f"""
    SELECT count(*) AS bronze_records, count(*) FILTER ({sql.VALID_SALE_CONDITION}) AS cleansed_records,
           count(DISTINCT [transaction_id]) FILTER ({sql.VALID_SALE_CONDITION}) AS deduped_records,
           cleansed_records - deduped_records AS duplicates_removed
    FROM bronze_sales"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze row counts and amounts per sale date as rejected, superseded or kept."""
    return audit.reconcile_layers(read_dataset(spark, data_dir, "bronze_sales"))


LAYER_RECONCILIATION_SQL = f"""
    WITH fates AS (
        SELECT sale_date, sale_amount, ({sql.VALID_SALE_CONDITION}) IS NOT TRUE AS rejected,
               NOT rejected AND row_number() OVER (PARTITION BY transaction_id, rejected
                   ORDER BY sale_date DESC NULLS LAST, ingestion_timestamp DESC, sale_amount DESC) = 1
                   AS kept
        FROM {sql.with_parsed_date()})
    SELECT sale_date, count(*) AS bronze_rows, count(*) FILTER (rejected) AS rejected_rows,
           count(*) FILTER (NOT rejected AND NOT kept) AS superseded_rows,
           count(*) FILTER (kept) AS kept_rows, coalesce(sum(sale_amount), 0) AS bronze_amount,
           coalesce(sum(sale_amount) FILTER (rejected), 0) AS rejected_amount,
           coalesce(sum(sale_amount) FILTER (NOT rejected AND NOT kept), 0) AS superseded_amount,
           coalesce(sum(sale_amount) FILTER (kept), 0) AS kept_amount
    FROM fates GROUP BY sale_date"""


def monthly_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue at each month-end close with revenue after late arrivals and corrections."""
    return audit.revenue_restatement(read_dataset(spark, data_dir, "bronze_sales"))


MONTHLY_REVENUE_RESTATEMENT_SQL = f"""
    WITH valid AS (SELECT * FROM {sql.with_parsed_date()} WHERE {sql.VALID_SALE_CONDITION}),
    months AS (SELECT DISTINCT date_trunc('month', sale_date)::DATE AS month_start FROM valid),
    at_close AS (
        SELECT month_start, sale_date, sale_amount
        FROM months JOIN valid ON {sql.LOADED_AT} < month_start + INTERVAL 1 MONTH
        QUALIFY row_number() OVER (PARTITION BY month_start, transaction_id
            ORDER BY sale_date DESC NULLS LAST, ingestion_timestamp DESC, sale_amount DESC) = 1),
    amounts(month_start, closing, today) AS (
        SELECT month_start, sale_amount, NULL FROM at_close
        WHERE date_trunc('month', sale_date) = month_start
        UNION ALL SELECT date_trunc('month', sale_date)::DATE, NULL, sale_amount FROM {sql.silver()}
        WHERE sale_date IS NOT NULL)
    SELECT month_start, count(closing) AS closing_count, coalesce(sum(closing), 0) AS closing_revenue,
           count(today) AS current_count, coalesce(sum(today), 0) AS current_revenue,
           current_revenue - closing_revenue AS revenue_change
    FROM amounts GROUP BY month_start"""
