"""Test each model on synthetic data with known results and on held-out data."""

import random
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.comparison import assert_same_rows, rows_of, run_sql, values_of
from tests.samples import create_bronze_df, day, create_df, sale
from tillbook.models import anomalies, forecast, pricing, segments
from tillbook.queries import models
from tillbook.queries import shared_sql as sql

PRODUCTS_SCHEMA = "product_id bigint, list_price decimal(12,2), updated_at timestamp"
COUNTS_SCHEMA = "store_id bigint, sale_date date, actual_count bigint"
ACTIVITY_SCHEMA = "customer_id bigint, recency_days int, transaction_count bigint, total_revenue double"


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return str(data_root / request.param)


def test_forecast_learns_weekly_seasonality_and_closures_without_leakage(spark):
    dates = [day("2023-10-02") + timedelta(days=n) for n in range(70)]
    train_dates, test_dates = dates[:63], dates[63:]

    def seasonal_count(store, date):
        return store * (30 if date.weekday() == 5 else 10)

    rows = [
        (store, date, seasonal_count(store, date))
        for store in (1, 2)
        for date in train_dates
    ]
    rows += [(3, date, 10) for date in train_dates[:7]] + [
        (s, d, 999) for s in (1, 4) for d in test_dates
    ]
    result = forecast.forecast_counts(
        create_df(spark, COUNTS_SCHEMA, *rows), train_dates[0], train_dates[-1], 7
    )
    expected = {
        (s, date): seasonal_count(s, date) * (s != 3)
        for s in (1, 2, 3)
        for date in test_dates
    }
    assert {(s, date): n for s, date, n in result.collect()} == pytest.approx(
        expected, rel=0.03
    )


def test_forecast_beats_store_mean_baseline_on_held_out_days(spark, data_dir):
    result = models.forecast_expected_counts(spark, data_dir).toPandas()
    statement = f"""
        SELECT store_id, count(*) / 366 FROM {sql.with_parsed_date()}
        WHERE store_id IS NOT NULL AND sale_date BETWEEN '2023-01-01' AND '2024-01-01' GROUP BY 1"""
    store_means = dict(rows_of(run_sql(data_dir, statement)))
    assert len(result) == 14 * len(store_means)
    assert (
        np.isfinite(result.expected_count).all() and (result.expected_count >= 0).all()
    )

    def mse_ratio(pdf):
        mse = (
            pdf[["expected_count", "baseline"]]
            .sub(pdf.actual_count, axis=0)
            .pow(2)
            .mean()
        )
        return mse.expected_count / mse.baseline

    result["baseline"] = result.store_id.map(store_means)
    assert mse_ratio(result) <= 1.1
    assert mse_ratio(result.groupby("sale_date").sum()) <= 0.8


def test_count_check_uses_forecast_as_expected_count(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    checks = (
        models.check_forecast_counts(spark, data_dir).toPandas().set_index("sale_date")
    )
    daily_forecast = (
        models.forecast_expected_counts(spark, data_dir)
        .toPandas()
        .groupby("sale_date")
        .sum()
    )
    assert (
        checks.expected_count.to_dict()
        == daily_forecast.expected_count.round().to_dict()
    )
    relative_error = (checks.actual_count / checks.expected_count - 1).abs()
    assert (
        (checks.status == "FAIL")
        == ((relative_error > 0.1) | (checks.actual_count < 100))
    ).all()


def test_pricing_falls_back_from_median_to_list_price_to_typical_price(
    spark, either_join
):
    purchases = [
        (1, "4.00"),
        (2, "8.00"),
        (3, "12.00"),
        (1, "400.00"),
        (0, "9.00"),
        (1, "-4.00"),
    ]
    history = [
        sale(n, quantity=units, sale_amount=amount)
        for n, (units, amount) in enumerate(purchases)
    ]
    history += [sale(50, sale_amount="90.00")] * 9
    products = create_df(
        spark, PRODUCTS_SCHEMA, (100, Decimal(5), None), (101, Decimal(20), None)
    )
    incoming_df = create_bronze_df(
        spark, *(sale(50, product_id=p, quantity=2) for p in (100, 101, 7, None))
    )

    training_df = pricing.select_training_rows(
        create_bronze_df(spark, *history), held_out=incoming_df
    )
    predictions = pricing.predict_amounts(
        incoming_df, pricing.fit_prices(training_df, products)
    )
    assert_same_rows(
        predictions.select("product_id", "predicted_amount", "price_known"),
        [(100, 8.0, True), (101, 32.0, True), (7, 8.0, False), (None, 8.0, False)],
    )


def test_prediction_is_null_without_training_rows(spark):
    sales = create_bronze_df(spark, sale())
    prices = pricing.fit_prices(
        sales.limit(0), create_df(spark, PRODUCTS_SCHEMA, (100, Decimal(5), None))
    )
    assert values_of(pricing.predict_amounts(sales, prices), "predicted_amount") == [
        None
    ]


def test_predicted_amounts_beat_global_median_on_incoming_sales(spark, data_dir):
    result = models.impute_amount_learned(spark, data_dir).toPandas()
    assert (
        np.isfinite(result.predicted_amount).all()
        and (result.predicted_amount > 0).all()
    )
    statement = """
        SELECT median(sale_amount)::DOUBLE
        FROM bronze_sales ANTI JOIN incoming_sales USING (transaction_id)
        WHERE quantity > 0 AND sale_amount BETWEEN 0.01 AND 100000"""
    ((global_median,),) = rows_of(run_sql(data_dir, statement))
    amount = result.sale_amount.astype(float)
    amount = amount[amount.between(0.01, 100000)]
    assert (amount - result.predicted_amount).abs().median() <= (
        amount - global_median
    ).abs().median() / 2


def test_well_separated_clusters_become_segments_ordered_by_value(spark):
    clusters = [
        (300, 1, 5.0),
        (20, 1, 50.0),
        (150, 9, 500.0),
        (300, 90, 5e3),
        (5, 900, 5e4),
    ]
    rows = [(n, clusters[n % 5][0] + n % 3, *clusters[n % 5][1:]) for n in range(100)]
    result = segments.segment_customers(create_df(spark, ACTIVITY_SCHEMA, *rows))
    assert_same_rows(
        result.select("customer_id", "segment"), [(n, n % 5) for n in range(100)]
    )


@pytest.mark.parametrize("customers", [0, 1, 3])
def test_too_few_or_identical_customers_share_a_segment(spark, customers):
    activity = create_df(
        spark, ACTIVITY_SCHEMA, *((n, 1, 1, 1.0) for n in range(customers))
    )
    assert values_of(segments.segment_customers(activity), "segment") == [0] * customers


def test_segments_are_compact_and_converged(spark, data_dir):
    result = models.customer_segments(spark, data_dir).toPandas()
    log_features = np.log(result[["transaction_count", "total_revenue"]].astype(float))
    features = np.column_stack([result.recency_days, log_features])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[result.index, result.segment].sum() <= (features**2).sum() / 2
    )
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.95


def test_injected_anomalies_are_flagged_with_expected_reason(spark):
    rng = random.Random(20)

    def make_normal_sale(transaction_id):
        units = rng.randint(1, 4)
        amount = f"{units * rng.uniform(9, 11):.2f}"
        discount = rng.choice(["0.00", "1.00"])
        sale_date = rng.choice(["2024-01-14", "2024-01-15"])
        return sale(
            transaction_id,
            sale_date,
            quantity=units,
            sale_amount=amount,
            discount=discount,
        )

    history = create_bronze_df(
        spark, *map(make_normal_sale, range(400)), sale(0, sale_amount="9999.00")
    )
    prices = pricing.fit_prices(history, create_df(spark, PRODUCTS_SCHEMA))
    ranges = anomalies.fit_normal_ranges(history, prices)

    injected = [
        (sale(1, sale_amount="1000.00"), "price"),
        (sale(2, sale_amount="0.10"), "price"),
        (sale(3, quantity=500, sale_amount="5000.00"), "quantity"),
        (sale(4, discount="9.00"), "discount"),
        (sale(5, "1970-01-01"), "delay"),
    ]
    unknown_product = sale(
        6, None, product_id=None, sale_amount="900.00", discount=None
    )
    batch = [row for row, _ in injected] + [
        unknown_product,
        *map(make_normal_sale, range(100, 200)),
    ]
    scored = anomalies.score_sales(create_bronze_df(spark, *batch), prices, ranges)
    flagged = scored.where("suspicious").select("transaction_id", "reasons")
    assert_same_rows(
        flagged, [(row["transaction_id"], reason) for row, reason in injected]
    )


def test_anomaly_rate_is_low_and_all_extreme_overcharges_are_flagged(spark, data_root):
    scored = models.anomalous_transactions(spark, str(data_root / "sf0.1")).toPandas()
    assert 0 < scored.suspicious.mean() < 0.05
    assert ((scored.reasons != "") == scored.suspicious).all()
    overcharged = scored.sale_amount.astype(float) > 500 * scored.predicted_amount
    assert scored.suspicious[
        overcharged & scored.product_id.notna() & (scored.quantity > 0)
    ].all()
