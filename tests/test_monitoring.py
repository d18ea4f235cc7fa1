from tests.comparison import assert_same_rows
from tests.samples import create_bronze_df, day, create_df, moment, sale
from tillbook.plans.upsert import upsert
from tillbook.quality import monitoring
from tillbook.quality.checks import RecordCount


def test_daily_counts_deduplicate_slips_and_include_dates_from_both_sources(spark):
    sales = create_bronze_df(
        spark, sale(1), sale(1), sale(2), sale(3, "2024-01-13"), sale(4, "n/a")
    )
    slips = [
        (1, day("2024-01-15"), 2),
        (1, day("2024-01-15"), 2),
        (2, day("2024-01-15"), 1),
    ]
    slips += [(3, day("2024-01-14"), 5), (4, None, 9), (5, day("2024-01-13"), None)]
    expected = monitoring.expected_counts_from_slips(
        create_df(
            spark, "slip_id bigint, sale_date date, expected_count bigint", *slips
        )
    )
    assert_same_rows(
        monitoring.check_daily_counts(sales, expected, RecordCount(minimum=1)),
        [
            (day("2024-01-13"), 1, None, None, "PASS"),
            (day("2024-01-14"), 0, 5, 1.0, "FAIL"),
            (day("2024-01-15"), 3, 3, 0.0, "PASS"),
        ],
    )


def test_freshness_includes_unknown_stores_and_stores_without_sales(spark):
    sales = create_bronze_df(
        spark,
        sale(store_id=1, ingestion_timestamp="2024-01-15"),
        sale(store_id=2, ingestion_timestamp="2024-01-14"),
        sale(store_id=None),
    )
    stores = create_df(spark, "store_id bigint", (1,), (1,), (3,), (None,))
    result = monitoring.freshness_by_store(sales, stores, moment("2024-01-16")).drop(
        "max_timestamp"
    )
    assert_same_rows(
        result,
        [(1, True, 24.0, "PASS"), (2, False, 48.0, "FAIL"), (3, True, None, "WARNING")],
    )


def test_daily_load_freshness_is_measured_at_end_of_day(spark):
    sales = create_bronze_df(
        spark,
        sale(1, "2024-01-01", ingestion_timestamp="2024-01-01 23:59"),
        sale(2, "2024-01-01", ingestion_timestamp="2024-01-02 00:00"),
        sale(3, "n/a", ingestion_timestamp="2024-01-03 12:00"),
    )
    freshness = monitoring.check_daily_loads(sales).filter(
        "check_name = 'data_freshness'"
    )
    assert freshness.orderBy("run_date").select("metric", "status").collect() == [
        (24.0, "PASS"),
        (48.0, "FAIL"),
        (None, "WARNING"),
    ]


def test_metrics_upsert_replaces_only_matching_run_date(spark, warehouse):
    metrics = warehouse.table("metrics")
    earlier_sale = sale(ingestion_timestamp="2024-01-14")
    for batch in ([earlier_sale, sale(1)], [sale(1), sale(2)]):
        upsert(
            metrics,
            monitoring.check_daily_loads(create_bronze_df(spark, *batch)),
            ["run_date"],
        )
    counts = (
        metrics.read()
        .filter("check_name = 'record_count'")
        .select("run_date", "metric")
    )
    assert_same_rows(counts, [(day("2024-01-14"), 1.0), (day("2024-01-15"), 2.0)])


def test_passing_or_missing_day_ends_null_failure_streak(spark):
    loads = [(1, None), (2, None), (2, 10), (3, 10), (4, None), (6, None)]
    rows = [
        sale(customer_id=customer_id, ingestion_timestamp=f"2024-01-0{n}")
        for n, customer_id in loads
    ]
    assert_same_rows(
        monitoring.null_failure_streaks(create_bronze_df(spark, *rows)),
        [
            ("customer_id", day("2024-01-01"), day("2024-01-02"), 2, 2, 1.0),
            ("customer_id", day("2024-01-04"), day("2024-01-04"), 1, 1, 1.0),
            ("customer_id", day("2024-01-06"), day("2024-01-06"), 1, 1, 1.0),
        ],
    )


def test_late_arrival_profile_allows_negative_lag_and_cumulative_share_reaches_one(
    spark,
):
    rows = [
        sale(1),
        sale(2),
        sale(3, "2024-01-16"),
        sale(4, "2024-01-05", sale_amount=None),
    ]
    profile = monitoring.late_arrival_profile(
        create_bronze_df(spark, *rows, sale(5, "n/a"))
    )
    assert_same_rows(profile, [(-1, 1, 10, 0.25), (0, 2, 20, 0.75), (10, 1, 0, 1.0)])
