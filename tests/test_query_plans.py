"""Test query plan properties that affect performance on large tables."""

import pytest

from tests.inspection import count_spark_jobs, operator_count, physical_plan
from tests.samples import create_bronze_df, day, sale
from tillbook.operators.duplicates import tag_duplicates
from tillbook.operators.ordered_fill import fill_forward
from tillbook.plans.silver import build_silver_sales, write_silver
from tillbook.quality.suite import run_checks
from tillbook.queries import cleansing, duplicates, imputation, quality, summaries
from tillbook.sources.datasets import read_dataset
from tillbook.sources.partitioning import prune_partitions


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def bronze(spark, data_dir):
    return read_dataset(spark, data_dir, "bronze_sales")


def test_silver_uses_one_shuffle_with_partial_and_final_window_group_limits(bronze):
    sales = build_silver_sales(bronze)
    assert operator_count(sales, "Exchange") == 1
    assert operator_count(sales, "WindowGroupLimit") == 2
    assert "GreaterThan(sale_amount,0.00)" in physical_plan(sales)


def test_daily_summary_prunes_unused_columns(spark, data_dir):
    plan = physical_plan(summaries.daily_summary(spark, data_dir))
    assert not any(name in plan for name in ("note", "region", "customer_id"))


def test_category_report_does_not_shuffle_on_customer_id_after_grouping_set_expansion(
    spark, data_dir
):
    plan = physical_plan(summaries.category_region_report(spark, data_dir))
    (shuffle,) = (
        line
        for line in plan.splitlines()
        if "partitioning(" in line and "grouping_id" in line
    )
    assert "customer_id" not in shuffle


def test_policy_checks_share_one_scan(bronze):
    assert operator_count(run_checks(bronze), "Scan") == 1


def test_orphans_are_counted_without_a_join(spark, data_dir):
    assert "Join" not in physical_plan(quality.check_references(spark, data_dir))


def test_tag_duplicates_scans_sales_once_after_counting_keys(bronze, either_join):
    tagged = tag_duplicates(bronze, ["transaction_id"])
    assert operator_count(tagged, "Scan parquet") == 1
    slow_operators = "Python", "Arrow", "CartesianProduct", "NestedLoop"
    assert not any(operator in physical_plan(tagged) for operator in slow_operators)


def test_tag_duplicates_avoids_shuffle_with_few_duplicate_keys(bronze):
    assert operator_count(tag_duplicates(bronze, ["transaction_id"]), "Exchange") == 0


def test_multi_column_fill_adds_no_extra_scans(bronze):
    filled = fill_forward(
        bronze,
        ["tax_rate", "region", "discount"],
        ["ingestion_timestamp"],
        ["store_id"],
    )
    assert operator_count(filled, "Scan parquet") == 2


def test_date_range_prunes_partitions(spark, warehouse):
    table = warehouse.table("silver")
    write_silver(
        create_bronze_df(spark, sale(1), sale(2, "2024-01-14"), sale(3, None)), table
    )
    (path,) = prune_partitions(table.read(), day("2024-01-15")).inputFiles()
    assert "sale_day=2024-01-15" in path


@pytest.mark.parametrize(
    "query",
    [
        cleansing.cleanse_all,
        duplicates.dedup_latest,
        duplicates.duplicate_summary,
        imputation.fill_mean,
        imputation.fill_mode,
        quality.check_references,
        quality.monthly_revenue_restatement,
        summaries.top_products_by_region,
    ],
)
def test_operators_are_lazy_and_avoid_python_udfs_and_non_equi_joins(
    spark, data_dir, query
):
    assert count_spark_jobs(spark, lambda: query(spark, data_dir)) == 0
    plan = physical_plan(query(spark, data_dir))
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "CartesianProduct", "NestedLoop")
    )
