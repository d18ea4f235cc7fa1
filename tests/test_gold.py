import pytest

from tests.comparison import assert_same_rows, values_of
from tests.inspection import stopped_at
from tests.samples import create_bronze_df, day, generate_dirty_sales, moment, sale
from tillbook.operators.summaries import SUMMARY_NAMES, build_summaries
from tillbook.plans.gold import get_gold_tables, publish_gold, refresh_gold, write_gold
from tillbook.plans.merge import merge_delivery
from tillbook.plans.silver import build_silver_sales, write_silver
from tillbook.quality.checks import Freshness
from tillbook.quality.policy import QualityPolicy


@pytest.fixture
def silver(warehouse):
    return warehouse.table("silver")


@pytest.fixture
def log(warehouse):
    return warehouse.table("log")


def test_writes_only_selected_summaries(spark, warehouse, silver):
    write_silver(create_bronze_df(spark, sale(1), sale(2, "2024-01-14")), silver)
    row_counts = write_gold(silver, get_gold_tables(warehouse))
    assert row_counts == {"daily": 2, "monthly": 1, "product": 1, "customer": 1}
    assert not warehouse.table("sales_gold_weekly").exists()


def test_incremental_refresh_matches_full_rebuild_after_interruption(
    spark, warehouse, silver, log
):
    existing_rows = generate_dirty_sales(seed=12, count=150)
    incoming_rows = generate_dirty_sales(seed=13, count=25)
    gold = get_gold_tables(warehouse, SUMMARY_NAMES)
    write_silver(create_bronze_df(spark, *existing_rows), silver)
    write_gold(silver, gold, split_products_by=["region"])

    merge_delivery(silver, create_bronze_df(spark, *incoming_rows), log)
    with stopped_at(gold["monthly"], "replace"):
        refresh_gold(silver, gold, log)
    refresh_gold(silver, gold, log)

    sales_df = build_silver_sales(
        create_bronze_df(spark, *existing_rows, *incoming_rows)
    )
    for name, expected_df in build_summaries(
        sales_df, SUMMARY_NAMES, split_products_by=["region"]
    ).items():
        assert_same_rows(gold[name].read(), expected_df)
    assert refresh_gold(silver, gold, log) == dict.fromkeys(SUMMARY_NAMES, 0)


def test_refresh_recomputes_only_affected_groups_and_drops_empty_groups(
    spark, warehouse, silver, log, either_join
):
    gold = get_gold_tables(warehouse, ["daily", "customer"])
    existing_rows = [sale(n, f"2024-01-0{n}", customer_id=n) for n in (1, 2, 3)]
    write_silver(create_bronze_df(spark, *existing_rows), silver)
    write_gold(silver, gold)

    merge_delivery(
        silver, create_bronze_df(spark, sale(1, "2024-01-02", customer_id=None)), log
    )
    assert refresh_gold(silver, gold, log) == {"daily": 2, "customer": 2}
    daily_df = gold["daily"].read().select("sale_date", "transaction_count")
    assert_same_rows(daily_df, [(day("2024-01-02"), 2), (day("2024-01-03"), 1)])
    assert values_of(gold["customer"].read(), "customer_id") == [None, 2, 3]


def test_quality_gate_preserves_last_published_gold_and_logs_every_run(
    spark, warehouse, silver, log
):
    gold = get_gold_tables(warehouse, ["daily"])

    def publish(run_id, row_count, **overrides):
        write_silver(
            create_bronze_df(spark, *(sale(n, **overrides) for n in range(row_count))),
            silver,
        )
        return publish_gold(silver, gold, log, run_id, as_of=moment("2024-01-16"))

    first_result = publish("first", 100, region="Central")
    assert first_result.published and first_result.statuses["business_rules"] == "FAIL"
    assert publish("second", 99).blocked_by == ("record_count",)
    assert publish("second", 200, product_id=None).blocked_by == ("null_percentage",)

    assert values_of(gold["daily"].read(), "transaction_count") == [100]
    failures_df = log.read().filter("status = 'FAIL'").select("run_id", "check_name")
    assert_same_rows(
        failures_df, [("first", "business_rules"), ("second", "null_percentage")]
    )


def test_critical_check_that_cannot_run_blocks_publishing(
    spark, warehouse, silver, log
):
    gold = get_gold_tables(warehouse, ["daily"])
    write_silver(create_bronze_df(spark, sale()), silver)
    result = publish_gold(
        silver, gold, log, "run", QualityPolicy((Freshness("shipped_at"),))
    )
    assert result.blocked_by == ("data_freshness",)
    assert not gold["daily"].exists()
