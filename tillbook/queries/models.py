"""Queries that train models on bronze sales, persist them and apply them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.models import anomalies, forecast, pricing, segments
from tillbook.plans.silver import is_valid, select_silver_columns
from tillbook.quality import monitoring
from tillbook.quality.policy import SALES_RULES
from tillbook.schema import SALES_COLUMNS
from tillbook.session import checkpoint_rows
from tillbook.sources.datasets import read_dataset
from tillbook.sources.tables import Warehouse


def _persist_forecast(daily_counts: DataFrame) -> DataFrame:
    forecast_table = Warehouse.scratch(daily_counts.sparkSession).table(
        "expected_counts"
    )
    forecast_table.replace(
        forecast.forecast_counts(daily_counts, date(2023, 1, 1), date(2024, 1, 1), 14)
    )
    return forecast_table.read()


def forecast_expected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual record counts per store for the two weeks after 2024-01-01."""
    bronze = read_dataset(spark, data_dir, "bronze_sales")
    daily_counts = checkpoint_rows(forecast.daily_store_counts(bronze))
    forecast_with_actuals = _persist_forecast(daily_counts).join(
        daily_counts, ["store_id", "sale_date"], "left"
    )
    return forecast_with_actuals.fillna({"actual_count": 0}).select(
        *daily_counts.columns, "expected_count"
    )


def check_forecast_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check daily row counts against the two-week forecast instead of the delivery slips."""
    bronze = read_dataset(spark, data_dir, "bronze_sales")
    expected_counts = forecast.aggregate_daily_forecast(
        _persist_forecast(forecast.daily_store_counts(bronze))
    )
    return monitoring.check_daily_counts(bronze, expected_counts).dropna(
        subset="expected_count"
    )


def impute_amount_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the price model and predict the amount of each incoming sale with a positive quantity."""
    incoming_sales = read_dataset(spark, data_dir, "incoming_sales")
    training_df = pricing.select_training_rows(
        read_dataset(spark, data_dir, "bronze_sales"), incoming_sales
    )
    prices_table = Warehouse.scratch(spark).table("usual_prices")
    prices_table.replace(
        pricing.fit_prices(training_df, read_dataset(spark, data_dir, "product_dim"))
    )

    predictions = pricing.predict_amounts(
        incoming_sales.filter(col("quantity") > 0), prices_table.read()
    )
    return predictions.select(
        "transaction_id", "product_id", "quantity", "sale_amount", "predicted_amount"
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to five recency, frequency and monetary (RFM) segments as of 2024-01-16."""
    bronze = read_dataset(spark, data_dir, "bronze_sales")
    sales = select_silver_columns(bronze, ["customer_id", "sale_date", "sale_amount"])
    return segments.segment_customers(
        segments.customer_activity(sales, date(2024, 1, 16))
    )


def anomalous_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for incoming sales that pass validation and the business rules."""
    warehouse = Warehouse.scratch(spark)
    prices_table = warehouse.table("usual_prices")
    ranges_table = warehouse.table("normal_ranges")
    training_df = pricing.select_training_rows(
        read_dataset(spark, data_dir, "bronze_sales")
    )
    prices_table.replace(
        pricing.fit_prices(training_df, read_dataset(spark, data_dir, "product_dim"))
    )
    ranges_table.replace(anomalies.fit_normal_ranges(training_df, prices_table.read()))

    incoming_sales = read_dataset(spark, data_dir, "incoming_sales")
    valid_df = incoming_sales.filter(
        is_valid(incoming_sales) & ~SALES_RULES.broken(incoming_sales)
    )
    sales = valid_df.select(*SALES_COLUMNS, "ingestion_timestamp")
    return anomalies.score_sales(sales, prices_table.read(), ranges_table.read())
