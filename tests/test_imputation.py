from decimal import Decimal

import pytest
from pyspark.sql.functions import col, when

from tests.comparison import assert_same_rows, values_of
from tests.samples import NAN, create_df
from tillbook.operators.imputation import (
    FillStrategy,
    fill_from_values,
    fill_missing,
    compute_fill_values,
)


def get_imputed_value(spark, data_type, values, strategy):
    """Return the value imputed for a null in a column that otherwise contains `values`."""
    df = create_df(spark, f"id int, x {data_type}", *enumerate([None, *values]))
    filled_df = fill_missing(df, {"x": strategy})
    assert filled_df.dtypes == df.dtypes
    return filled_df.filter("id = 0").first().x


def test_zero_and_constants_replace_null_and_nan_only(spark):
    df = create_df(
        spark, "rate double, region string", (NAN, None), (None, ""), (0.5, " ")
    )
    filled_df = fill_missing(
        df, {"rate": "zero", "absent": "mean"}, {"region": "mode", "gone": 1}
    )
    assert_same_rows(filled_df, [(0.0, "mode"), (0.0, ""), (0.5, " ")])


def test_unknown_strategy_raises_instead_of_being_used_as_fill_value(spark):
    with pytest.raises(ValueError, match="avarage"):
        fill_missing(create_df(spark, "x string", (None,)), {"x": "avarage"})


@pytest.mark.parametrize(
    "data_type, values, expected",
    [
        ("bigint", [2, 3, 3], 2),
        ("bigint", [-2, -3, -3], -2),
        ("bigint", [2**63 - 1, 2**63 - 3], 2**63 - 2),
        ("decimal(12,2)", [Decimal("0.01"), Decimal("0.02")], Decimal("0.02")),
        ("decimal(12,2)", [Decimal("-0.01"), Decimal("-0.02")], Decimal("-0.02")),
        ("double", [1.0, NAN, 2.0], 1.5),
    ],
)
def test_mean_is_cast_to_column_type(spark, data_type, values, expected):
    assert get_imputed_value(spark, data_type, values, FillStrategy.MEAN) == expected


@pytest.mark.parametrize(
    "values, expected",
    [([4.0, 1.0, 3.0, 2.0], 2.0), ([9.0, NAN, NAN, NAN, -1.0, -1.0], -1.0)],
)
def test_median_uses_lower_middle_value(spark, values, expected):
    assert get_imputed_value(spark, "double", values, FillStrategy.MEDIAN) == expected


@pytest.mark.parametrize(
    "data_type, values, expected",
    [
        ("string", ["b", "b", "a", "Z", "Z", None, None], "Z"),
        ("string", ["", "", "a"], ""),
        ("double", [NAN, NAN, 3.0], 3.0),
    ],
)
def test_mode_breaks_ties_by_smallest_value(spark, data_type, values, expected):
    assert get_imputed_value(spark, data_type, values, FillStrategy.MODE) == expected


@pytest.mark.parametrize(
    "strategy",
    [
        FillStrategy.MEAN,
        FillStrategy.MEDIAN,
        FillStrategy.APPROXIMATE_MEDIAN,
        FillStrategy.MODE,
    ],
)
def test_column_with_only_missing_values_is_unchanged(spark, strategy):
    df = create_df(spark, "empty double, other bigint", (NAN, 5), (None, None))
    filled_df = fill_missing(df, dict.fromkeys(df.columns, strategy))
    assert_same_rows(filled_df, [(NAN, 5), (None, 5)])


@pytest.mark.parametrize("rank_error", [0.25, 0.001])
def test_approximate_median_is_within_rank_error(spark, rank_error):
    count = 20_000
    df = spark.range(-1, count).select("id", when(col("id") >= 0, col("id")).alias("x"))
    filled_df = fill_missing(
        df, {"x": FillStrategy.APPROXIMATE_MEDIAN}, rank_error=rank_error
    )
    assert abs(filled_df.filter("id < 0").first().x - count / 2) <= rank_error * count


def test_constants_fill_nulls_remaining_after_strategy(spark):
    df = create_df(
        spark, "id int, x int, y int", (1, None, None), (2, 5, 6), (3, None, None)
    )
    strategies = {"x": FillStrategy.FORWARD, "y": FillStrategy.BACKWARD}
    filled_df = fill_missing(df, strategies, {"x": -1, "y": -1}, order_by=["id"])
    assert_same_rows(filled_df, [(1, -1, 6), (2, 5, 6), (3, 5, -1)])


def test_imputes_from_product_history_with_global_fallback(spark, either_join):
    schema = "product int, quantity bigint"
    history_df = create_df(
        spark, schema, (1, 2), (1, 4), (1, 0), (2, -5), (None, 7), (None, 8), (3, 9)
    )
    incoming_df = create_df(
        spark, schema, (1, None), (1, 0), (2, None), (4, None), (None, None)
    )
    filled_df = fill_from_values(
        incoming_df, compute_fill_values(history_df, "product", ["quantity"]), "product"
    )
    assert_same_rows(filled_df, [(1, 2), (1, 0), (2, 7), (4, 7), (None, 7)])


def test_nulls_remain_when_history_is_empty(spark):
    incoming_df = create_df(spark, "product int, quantity bigint", (1, None), (1, 3))
    empty_fill_values = compute_fill_values(
        incoming_df.limit(0), "product", ["quantity"]
    )
    assert values_of(
        fill_from_values(incoming_df, empty_fill_values, "product"), "quantity"
    ) == [None, 3]
