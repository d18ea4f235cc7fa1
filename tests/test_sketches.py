"""Compare approximate aggregations with exact results from DuckDB."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, to_date

from tests.comparison import assert_same_rows, rows_of, run_sql
from tillbook.operators import sketches
from tillbook.queries import duplicates, imputation, summaries
from tillbook.queries import shared_sql as sql


@pytest.fixture(params=["sf0.001", "sf0.1"])
def data_dir(request, data_root):
    return str(data_root / request.param)


def test_distinct_keys_are_within_three_percent(spark, data_dir):
    exact = {
        row[0]: row
        for row in rows_of(run_sql(data_dir, duplicates.DUPLICATE_SUMMARY_SQL))
    }
    estimates = duplicates.duplicate_summary_approx(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for key_name, record_count, key_count, duplicate_pct in estimates:
        _, exact_record_count, exact_key_count, *_ = exact[key_name]
        assert key_count <= record_count == exact_record_count
        assert key_count == pytest.approx(exact_key_count, rel=0.03, abs=2)
        assert duplicate_pct == pytest.approx(
            100 * (record_count - key_count) / record_count
        )


def test_distinct_customers_are_within_five_percent(spark, data_dir):
    periods_sql = f"""
        SELECT unnest(['day', 'month', 'all']) AS grain, customer_id,
               unnest([sale_date, date_trunc('month', sale_date)::DATE, NULL]) AS period_start
        FROM {sql.with_parsed_date()} WHERE {sql.VALID_SALE_CONDITION} AND customer_id IS NOT NULL AND sale_date IS NOT NULL"""
    count_sql = f"SELECT grain, period_start, count(DISTINCT customer_id) FROM ({periods_sql}) GROUP BY ALL"
    exact = {
        (grain, start): n for grain, start, n in rows_of(run_sql(data_dir, count_sql))
    }
    estimates = summaries.distinct_customers_approx(spark, data_dir).collect()
    assert {(grain, start): n for grain, start, n in estimates} == pytest.approx(
        exact, rel=0.05, abs=2
    )


def test_customer_estimates_ignore_duplicates_and_row_order(spark):
    sales_df = spark.range(100_000).select(
        to_date(lit("2024-01-15")).alias("sale_date"), col("id").alias("customer_id")
    )
    baseline_df, duplicated_df = map(
        sketches.daily_customer_sketches,
        (sales_df, sales_df.union(sales_df).repartition(3)),
    )
    assert_same_rows(
        sketches.distinct_customers(baseline_df),
        sketches.distinct_customers(duplicated_df),
    )


def test_percentiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    amounts_sql = "SELECT store_id, list(sale_amount) FROM bronze_sales WHERE sale_amount > 0 GROUP BY 1"
    amounts = {
        store: sorted(values)
        for store, values in rows_of(run_sql(data_dir, amounts_sql))
    }
    estimates = summaries.amount_percentiles_approx(spark, data_dir).collect()
    assert len(estimates) == len(amounts)
    for store, count, *percentiles in estimates:
        assert count == len(amounts[store])
        tolerance = 0.001 * count + 1
        for quantile, value in zip((0.01, 0.5, 0.99), percentiles):
            min_rank = bisect_left(amounts[store], value) + 1
            max_rank = bisect_right(amounts[store], value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_nulls_are_imputed_with_one_amount_in_interquartile_range(spark, data_dir):
    imputed_df = imputation.fill_median_approx(spark, data_dir)
    amount = col("sale_amount")
    assert imputed_df.filter(amount != col("filled_amount")).isEmpty()
    ((median,),) = (
        imputed_df.filter(amount.isNull()).select("filled_amount").distinct().collect()
    )
    count_exprs = (
        F.count(amount),
        count_if(amount <= median),
        count_if(amount >= median),
    )
    non_null_count, at_or_below_count, at_or_above_count = imputed_df.agg(
        *count_exprs
    ).first()
    assert min(at_or_below_count, at_or_above_count) >= non_null_count // 4
    assert at_or_below_count + at_or_above_count > non_null_count
