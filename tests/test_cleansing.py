from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, values_of
from tests.samples import (
    NAN,
    create_bronze_df,
    day,
    create_df,
    generate_dirty_sales,
    moment,
    sale,
)
from tillbook.operators import cleansing
from tillbook.operators.cleansing import CleansingConfig, cleanse
from tillbook.operators.revenue import with_revenue


@pytest.fixture
def gappy(spark):
    rows = [
        (1, "a", 1.0),
        (2, "", None),
        (3, None, 1.0),
        (4, None, NAN),
        (None, None, None),
    ]
    return create_df(spark, "id int, `odd.name` string, rate double", *rows)


def test_drops_row_only_if_all_listed_columns_are_null_or_nan(gappy):
    assert values_of(cleansing.drop_empty_rows(gappy, ["odd.name", "rate"]), "id") == [
        1,
        2,
        3,
    ]


def test_drop_empty_rows_checks_all_columns_by_default(gappy):
    assert values_of(cleansing.drop_empty_rows(gappy), "id") == [1, 2, 3, 4]


def test_how_any_drops_rows_with_any_missing_value(gappy):
    assert values_of(cleansing.drop_empty_rows(gappy, how="any"), "id") == [1]
    with pytest.raises(ValueError, match="how"):
        cleansing.drop_empty_rows(gappy, how="some")


def test_drop_empty_rows_ignores_unknown_columns(gappy):
    assert cleansing.drop_empty_rows(gappy, ["elsewhere"]).count() == 5


def test_parses_dates_with_per_column_patterns(spark):
    df = create_df(
        spark,
        "iso string, us string, packed int, at timestamp",
        ("2024-01-02", "01/03/2024", 20240104, moment("2024-01-05 23:00")),
    )
    patterns = {
        "iso": "yyyy-MM-dd",
        "us": "MM/dd/yyyy",
        "packed": "yyyyMMdd",
        "at": "",
        "absent": "",
    }
    expected = [tuple(day(f"2024-01-0{day_of_month}") for day_of_month in range(2, 6))]
    parsed_df = cleansing.parse_dates(df, patterns)
    assert_same_rows(parsed_df, expected)
    assert_same_rows(cleansing.parse_dates(parsed_df, patterns), expected)


def test_trims_only_ascii_spaces(spark):
    texts = ["  a  b ", "\ta\n", "\xa0a", "   ", "straße", None]
    df = create_df(spark, "id int, text string", *enumerate(texts))
    expected = ["A  B", "\tA\n", "\xa0A", "", "STRASSE", None]
    assert_same_rows(cleansing.clean_text(df, uppercase=True), enumerate(expected))


def test_cleans_only_specified_text_columns(spark):
    df = create_df(spark, "a string, b string", (" x ", " y "))
    assert_same_rows(cleansing.clean_text(df, ["a", "absent"]), [("x", " y ")])
    assert_same_rows(
        cleansing.clean_text(df, ["b"], trim=False, uppercase=True), [(" x ", " Y ")]
    )


def test_column_and_callable_rules_reject_invalid_and_null_values(spark):
    df = create_df(spark, "a int, b int", (1, 1), (0, 1), (1, -1), (None, 1))
    rules = {"a": col("a") > 0, "b": lambda b: b >= 0, "absent": col("absent") > 0}
    assert_same_rows(cleansing.filter_valid_rows(df, rules), [(1, 1)])


def test_split_preserves_all_rows_and_lists_failed_rules(spark):
    df = create_df(spark, "a int, b int", (1, 1), (1, 1), (0, 1), (None, -1))
    conditions = {"positive": col("a") > 0, "counted": col("b") >= 0}
    valid_df, invalid_df = cleansing.split_by_conditions(df, conditions)
    assert_same_rows(valid_df, [(1, 1), (1, 1)])
    assert_same_rows(invalid_df, [(0, 1, "positive"), (None, -1, "positive,counted")])


@pytest.mark.parametrize(
    "patterns", [{}, {"sale_date": "yyyy-MM-dd"}], ids=["text", "date"]
)
def test_filtering_by_date(spark, patterns):
    df = create_bronze_df(
        spark, sale(1), sale(2, " 2024-01-15"), sale(3, "2024-01-14"), sale(4, None)
    )
    df = cleansing.parse_dates(df, patterns)
    assert values_of(cleansing.filter_by_date(df, "2024-01-15"), "transaction_id") == [
        1
    ]
    assert cleansing.filter_by_date(df, "").count() == 4
    assert cleansing.filter_by_date(df, "2030-01-01").count() == 0
    assert cleansing.filter_by_date_with_fallback(df, "2024-01-15").count() == 1
    assert cleansing.filter_by_date_with_fallback(df, "2030-01-01").count() == 4


def test_all_cleansing_steps_are_disabled_by_default(spark):
    rows = generate_dirty_sales(seed=1, count=100)
    assert_same_rows(cleanse(create_bronze_df(spark, *rows)), rows)


def test_mean_imputation_includes_rejected_rows_and_excludes_empty_rows(spark):
    df = create_df(
        spark, "id int, quantity bigint", (1, 10), (2, -3), (3, None), (None, 1000)
    )
    config = CleansingConfig(
        drop_empty=True,
        empty_columns=["id"],
        fill_strategies={"quantity": "mean"},
        rules={"quantity": lambda quantity: quantity > 0},
    )
    assert_same_rows(cleanse(df, config), [(1, 10), (3, 3)])


def test_dates_are_parsed_before_text_is_trimmed(spark):
    df = create_df(spark, "sold string, region string", (" 2024-01-15", " North "))
    config = CleansingConfig(date_patterns={"sold": "yyyy-MM-dd"}, trim=True)
    assert_same_rows(cleanse(df, config), [(None, "North")])


@pytest.mark.parametrize(
    "amount, quantity, discount, net_revenue, unit_price",
    [
        ("10.00", 3, "1.50", "28.50", "3.33"),
        ("0.05", 2, "0.00", "0.10", "0.03"),
        ("-0.05", 2, "0.00", "-0.10", "-0.03"),
        ("8.00", 0, "1.00", "-1.00", None),
        ("8.00", 2, None, None, "4.00"),
        ("9999999999.99", 10**18, "0.00", "9999999999990000000000000000.00", "0.00"),
    ],
)
def test_revenue_is_exact(spark, amount, quantity, discount, net_revenue, unit_price):
    df = create_bronze_df(
        spark, sale(sale_amount=amount, quantity=quantity, discount=discount)
    )
    result = with_revenue(df, discount="discount").first()
    assert result.net_revenue == (net_revenue and Decimal(net_revenue))
    assert result.unit_price == (unit_price and Decimal(unit_price))


def test_revenue_supports_custom_columns_and_types(spark):
    df = create_df(spark, "paid double, units int", (10.0, 3), (10.0, 0))
    column_mapping = {"amount": "paid", "quantity": "units", "discount": "absent"}
    assert_same_rows(
        with_revenue(df, **column_mapping),
        [(10.0, 3, 30.0, 3.33), (10.0, 0, 0.0, None)],
    )
    assert values_of(
        with_revenue(df, **column_mapping, price_scale=None), "unit_price"
    ) == [None, 10 / 3]
