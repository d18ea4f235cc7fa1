"""Anomaly detection for sales that pass the fixed business rules but deviate from history.

For each signal the model learns the range covering the central 98% of past sales. A sale's score is
the largest distance of any signal outside its range, normalised by the range width. Quantiles are
robust to errors in the historical data, and every flag lists the signals that triggered it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    asinh,
    col,
    datediff,
    greatest,
    inline,
    lit,
    ln,
    rint,
    when,
)

from tillbook.functions.columns import concat_matching_names
from tillbook.functions.dates import coerce_to_date, to_utc_date
from tillbook.functions.numbers import safe_divide
from tillbook.models.pricing import predict_amounts
from tillbook.operators.quantiles import exact_quantiles
from tillbook.quality.checks import build_report_struct

NORMAL_RANGE_QUANTILES = {"low": 0.01, "high": 0.99}

# Prevents a historically constant signal from flagging tiny deviations.
MIN_RANGE_WIDTH = 0.1


def fit_normal_ranges(history_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Compute `low` and `high` bounds per `signal` from past sales and the prices fitted to them."""
    priced_df = predict_amounts(history_df, prices_df)
    signals = [
        build_report_struct(signal=name, value=value)
        for name, value in _anomaly_signals(priced_df).items()
    ]
    values_df = priced_df.select(inline(array(*signals)))
    return exact_quantiles(values_df, "value", NORMAL_RANGE_QUANTILES, by=["signal"])


def score_sales(
    sales_df: DataFrame,
    prices_df: DataFrame,
    ranges_df: DataFrame,
    threshold: float = 1.0,
) -> DataFrame:
    """Add the `predicted_amount`, `anomaly_score`, `suspicious` and `reasons` columns."""
    priced_df = predict_amounts(sales_df, prices_df)
    signals = _anomaly_signals(priced_df)
    deviations = {
        name: greatest(low - signals[name], signals[name] - high)
        / max(high - low, MIN_RANGE_WIDTH)
        for name, low, high in sorted(
            ranges_df.select("signal", "low", "high").take(len(signals))
        )
    }
    score = array_max(array(lit(0.0), *deviations.values()))
    anomaly_columns = {
        "anomaly_score": score,
        "suspicious": score > threshold,
        "reasons": concat_matching_names(
            {name: distance > threshold for name, distance in deviations.items()}
        ),
    }
    return priced_df.withColumns(anomaly_columns).drop("price_known")


def _anomaly_signals(priced_df: DataFrame) -> dict[str, Column]:
    """Build the signal expressions, which are null where unknown.

    Log scaling makes double and half the typical value equally anomalous.
    """
    amount = col("sale_amount")
    sale_date = coerce_to_date(col("sale_date"), priced_df.schema["sale_date"].dataType)
    signals = {
        "price": when(
            col("price_known"), ln(safe_divide(amount, col("predicted_amount")))
        ),
        "quantity": ln("quantity"),
        "discount": safe_divide(col("discount"), amount),
        "delay": asinh(datediff(to_utc_date(col("ingestion_timestamp")), sale_date)),
    }
    # Three decimal places are sufficient and keep the quantile histogram small.
    return {name: rint(value * 1000) / 1000 for name, value in signals.items()}
