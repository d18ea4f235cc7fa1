from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import assert_same_rows
from tests.samples import (
    NAN,
    create_bronze_df,
    day,
    create_df,
    generate_dirty_sales,
    moment,
    sale,
)
from tillbook.quality import suite
from tillbook.quality.checks import (
    BusinessRules,
    Freshness,
    ReferentialIntegrity,
    NullRate,
    RecordCount,
    ValueRule,
)
from tillbook.quality.policy import QualityPolicy

REFERENCE_TIME = moment("2024-01-16")


def statuses(results):
    return {row.check_name: row.status for row in results.collect()}


@pytest.fixture
def healthy(spark):
    return create_bronze_df(spark, *map(sale, range(100)))


@pytest.mark.parametrize(
    "limits, variance, status",
    [
        ({}, None, "PASS"),
        ({"minimum": 110, "maximum": 110}, None, "PASS"),
        ({"minimum": 111}, None, "FAIL"),
        ({"maximum": 109}, None, "FAIL"),
        ({"expected": 100}, 0.1, "PASS"),
        ({"expected": 100, "max_variance": 0.09}, 0.1, "FAIL"),
        ({"expected": 220}, 0.5, "FAIL"),
        ({"expected": 0}, 0.0, "PASS"),
    ],
)
def test_record_count_thresholds_are_inclusive(spark, limits, variance, status):
    report = RecordCount(**limits).report(spark.range(110))
    assert_same_rows(report, [(110, limits.get("expected"), variance, status)])


def test_null_rate_passes_at_threshold_and_counts_nan_only_in_float_columns(spark):
    df = spark.range(100).selectExpr(
        "if(id < 5, NULL, 'NaN') AS text",
        "if(id < 5, NULL, current_date()) AS day",
        "CASE WHEN id < 5 THEN NULL WHEN id = 5 THEN double('NaN') ELSE 1 END AS rate",
    )
    assert_same_rows(
        NullRate().report(df),
        [
            ("text", 5, 0.05, "PASS", "FAIL"),
            ("day", 5, 0.05, "PASS", "FAIL"),
            ("rate", 6, 0.06, "FAIL", "FAIL"),
        ],
    )
    text_report = NullRate(columns=["text", "absent"]).report(df)
    assert_same_rows(text_report, [("text", 5, 0.05, "PASS", "PASS")])
    assert NullRate(columns=["absent"]).report(df).isEmpty()


def test_null_rate_warns_on_empty_input(spark):
    assert_same_rows(
        NullRate().report(spark.range(0)), [("id", 0, None, "WARNING", "WARNING")]
    )


@pytest.mark.parametrize(
    "data_type, values, pattern, age, status",
    [
        ("date", [day("2024-01-15"), None], None, 24.0, "PASS"),
        ("timestamp", [moment("2024-01-14 23:30")], None, 24.5, "FAIL"),
        ("timestamp_ntz", [moment("2024-01-17")], None, -24.0, "PASS"),
        ("string", ["2024-01-15T23:00:00+02:00", "n/a"], None, 3.0, "PASS"),
        ("string", ["12/31/2023", "01/15/2024"], "MM/dd/yyyy", 24.0, "PASS"),
        ("string", ["n/a", None], None, None, "WARNING"),
        ("boolean", [True], None, None, "ERROR"),
    ],
)
def test_freshness_compares_parsed_timestamps(
    spark, data_type, values, pattern, age, status
):
    df = create_df(spark, f"at {data_type}", *zip(values))
    result = Freshness("at", pattern).report(df, REFERENCE_TIME).first()
    assert (result.age_hours, result.status) == (age, status)


def test_freshness_reports_single_error_for_missing_column(spark):
    assert_same_rows(
        Freshness("at").report(spark.range(3)), [("at", None, None, "ERROR")]
    )


def test_business_rules_use_inclusive_bounds_ignore_nulls_and_count_each_violation(
    spark,
):
    df = create_df(spark, "x double", *zip([1.0, 5.0, None, 0.5, 6.0, NAN, 3.0]))
    rule = ValueRule(minimum=1, maximum=5, allowed_values=[1.0, 5.0, None])
    report = BusinessRules({"x": rule, "absent": rule}).report(df)
    assert_same_rows(report, [("x", 1, 2, 4, 7, "FAIL")])
    assert_same_rows(df.filter(rule(col("x"))), [(1.0,), (5.0,)])


def test_referential_integrity_counts_orphan_rows(spark):
    assert_same_rows(
        ReferentialIntegrity(spark.range(3), ["id"]).report(spark.range(5)),
        [(2, "FAIL")],
    )
    assert_same_rows(
        ReferentialIntegrity(spark.range(5), ["id"]).report(spark.range(3)),
        [(0, "PASS")],
    )


def test_only_critical_checks_fail_the_suite(spark, healthy):
    invalid_df = healthy.withColumn("region", lit("Central"))
    products = create_df(spark, "product_id bigint", (1,))
    policy = QualityPolicy().with_check(ReferentialIntegrity(products, ["product_id"]))
    assert_same_rows(
        suite.count_by_status(suite.run_checks(invalid_df, policy, REFERENCE_TIME)),
        [(5, 3, 2, 0, 0, "PASS")],
    )
    stale_results = suite.run_checks(healthy, as_of=moment("2024-01-16 00:00:01"))
    assert_same_rows(suite.count_by_status(stale_results), [(4, 3, 1, 0, 0, "FAIL")])


def test_warnings_and_errors_are_counted_without_failing_the_suite(healthy):
    policy = QualityPolicy((NullRate(), Freshness("absent")))
    results = suite.run_checks(healthy.limit(0), policy)
    assert_same_rows(suite.count_by_status(results), [(2, 0, 0, 1, 1, "PASS")])


def test_messages_include_failing_column_names(healthy):
    invalid_df = healthy.withColumns({"customer_id": lit(None), "region": lit("")})
    messages = dict(
        suite.run_checks(invalid_df, as_of=REFERENCE_TIME)
        .select("check_name", "message")
        .collect()
    )
    assert messages["null_percentage"].endswith("in customer_id")
    assert messages["business_rules"] == "100 violations in region"


def test_checks_run_per_group(spark):
    df = create_bronze_df(spark, sale(1), sale(2), sale(3, store_id=None))
    results = suite.run_checks(
        df, QualityPolicy((RecordCount(minimum=2),)), by=["store_id"]
    )
    assert_same_rows(
        results.select("store_id", "overall_status"), [(7, "PASS"), (None, "FAIL")]
    )


def test_bundled_policy_file_matches_default_policy(spark):
    bundled_policy = QualityPolicy.from_file(
        Path(__file__).parents[1] / "config" / "quality_policy.toml"
    )
    df = create_bronze_df(spark, *generate_dirty_sales(seed=4, count=200))
    assert_same_rows(
        suite.run_checks(df, bundled_policy, REFERENCE_TIME),
        suite.run_checks(df, as_of=REFERENCE_TIME),
    )


def test_settings_override_thresholds_disable_checks_and_add_referential_checks(
    spark, warehouse, healthy
):
    warehouse.table("stores").replace(create_df(spark, "store_id bigint", (7,)))
    settings = {
        "critical": ["business_rules"],
        "record_count": {"maximum": 99},
        "data_freshness": False,
        "business_rules": {"quantity": {"minimum": 1}},
        "referential_integrity": [{"table": "stores", "keys": ["store_id"]}],
    }
    results = suite.run_checks(healthy, QualityPolicy.from_mapping(settings, warehouse))
    assert statuses(results) == {
        "record_count": "FAIL",
        "null_percentage": "PASS",
        "business_rules": "PASS",
        "referential_integrity": "PASS",
    }
    assert results.first().overall_status == "PASS"


@pytest.mark.parametrize(
    "settings",
    [
        {"row_count": {}},
        {"critical": ["row_count"]},
        {"record_count": {"row_count": 1}},
    ],
)
def test_unknown_setting_is_rejected(settings):
    with pytest.raises(ValueError, match="row_count"):
        QualityPolicy.from_mapping(settings)
