"""Daily record count forecasts per store, for count checks when no delivery manifest is available.

A single store's counts are too noisy to estimate weekly seasonality, so the forecast is top-down: the
chain's typical recent weekly total, times the weekday's share of a week, times the store's share of
the chain. All sums are integers, so the result does not depend on row order.
"""

import statistics
from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    get,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
)

from tillbook.functions.dates import ISO_DATE
from tillbook.operators.cleansing import parse_dates

# The baseline is the median of this many weeks, making it robust to holiday peaks and missing loads.
RECENT_WEEKS = 13

# Treat a store as closed once more expected rows than this are missing (a 0.1% chance if still open).
MISSED_ROWS_UNTIL_CLOSED = 7


def daily_store_counts(sales_df: DataFrame) -> DataFrame:
    """Return `actual_count` per store and sale date, ignoring rows missing either."""
    parsed_df = parse_dates(
        sales_df.select("store_id", "sale_date"), {"sale_date": ISO_DATE}
    ).dropna()
    return parsed_df.groupBy("store_id", "sale_date").agg(
        F.count("*").alias("actual_count")
    )


def forecast_counts(
    counts_df: DataFrame, start_date: date, end_date: date, days_ahead: int
) -> DataFrame:
    """Forecast `expected_count` per store for the days after `end_date`, from `daily_store_counts`.

    Trains only on dates from `start_date` to `end_date`; a day without rows counts as 0.
    """
    if days_ahead < 1:
        raise ValueError("The forecast must cover at least one day")
    history_df = counts_df.filter(col("sale_date").between(start_date, end_date))
    chain_by_day = dict(
        history_df.groupBy("sale_date").agg(F.sum("actual_count")).collect()
    )
    chain_by_weekday = _expected_by_weekday(chain_by_day, start_date, end_date)

    count = col("actual_count")
    sale_date = col("sale_date")
    day_number = datediff(sale_date, lit(start_date)).cast("long") + 1
    first_seen = F.min(day_number)
    last_seen = F.max(day_number)
    num_days = (end_date - start_date).days + 1
    missed_rows = F.sum(count) / (num_days - first_seen + 1) * (num_days - last_seen)
    # Mean since the store opened, weighted by day number to favour recent days.
    recent_rate = F.sum(count * day_number) / (
        (first_seen + num_days) * (num_days - first_seen + 1) / 2
    )
    rate = when(missed_rows > MISSED_ROWS_UNTIL_CLOSED, 0).otherwise(recent_rate)
    store_rates_df = history_df.groupBy("store_id").agg(
        rate.cast("decimal(28,9)").alias("rate")
    )

    chain_rate = store_rates_df.agg(F.sum("rate")).scalar().cast("double")
    store_share = coalesce(try_divide(col("rate").cast("double"), chain_rate), lit(0.0))
    forecast_dates = sequence(
        date_add(lit(end_date), 1), date_add(lit(end_date), days_ahead)
    )
    return store_rates_df.withColumn("sale_date", explode(forecast_dates)).select(
        "store_id",
        "sale_date",
        (store_share * get(lit(chain_by_weekday), weekday(sale_date))).alias(
            "expected_count"
        ),
    )


def aggregate_daily_forecast(store_forecasts_df: DataFrame) -> DataFrame:
    """Return the chain-wide `expected_count` per sale date, in the schema the count check expects."""
    # Sum as decimals so that row order cannot affect rounding.
    chain_total = F.round(F.sum(col("expected_count").cast("decimal(28,9)"))).cast(
        "long"
    )
    return store_forecasts_df.groupBy("sale_date").agg(
        chain_total.alias("expected_count")
    )


def _expected_by_weekday(
    daily_counts: dict[date, int], start_date: date, end_date: date
) -> list[float]:
    """Return the chain's expected count for each weekday, Monday first."""
    if not daily_counts:
        return [0.0] * 7
    trading_days = (end_date - max(start_date, min(daily_counts))).days + 1
    dates_desc = [end_date - timedelta(days=offset) for offset in range(trading_days)]
    totals = Counter()
    occurrences = Counter(day.weekday() for day in dates_desc)
    for day, count in daily_counts.items():
        totals[day.weekday()] += count
    overall_mean = sum(daily_counts.values()) / trading_days
    means = [
        totals[d] / occurrences[d] if occurrences[d] else overall_mean for d in range(7)
    ]

    weekly_totals = [
        sum(daily_counts.get(day, 0) for day in dates_desc[week * 7 : week * 7 + 7])
        for week in range(min(RECENT_WEEKS, trading_days // 7))
    ]
    weekly_baseline = statistics.median(weekly_totals) if weekly_totals else sum(means)
    return [weekly_baseline * mean / sum(means) for mean in means]
