"""Sale amount prediction: quantity times the product's typical unit price.

The model is a lookup table of unit prices. These are exact medians, which are robust to data entry
errors, minimise absolute error, and are deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillbook.functions.numbers import safe_divide
from tillbook.operators.dedup import get_current_dimension
from tillbook.operators.joins import join_lookup
from tillbook.operators.quantiles import exact_quantiles, lower_medians
from tillbook.quality.policy import SALES_RULES
from tillbook.session import checkpoint_rows

# With fewer sales than this, a single data entry error could be the median, so the list price is safer.
MIN_SALES_PER_PRODUCT = 3


def select_training_rows(
    history_df: DataFrame, held_out: DataFrame | None = None
) -> DataFrame:
    """Return sales with a valid quantity and amount, excluding transactions in `held_out`."""
    valid_df = history_df.filter(
        (col("quantity") > 0) & SALES_RULES.rules["sale_amount"](col("sale_amount"))
    )
    if held_out is None:
        return valid_df
    held_out_ids_df = held_out.select("transaction_id").distinct()
    return join_lookup(
        valid_df,
        held_out_ids_df,
        ["transaction_id"],
        "left_anti",
        lookup_rows=held_out.count(),
    )


def fit_prices(training_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Compute `usual_price` per `product_id`, plus a null-id fallback row for unknown products.

    Products with few sales use their list price, scaled by the median ratio of paid to list price.
    """
    unit_prices_df = training_df.select(
        "product_id", safe_divide(col("sale_amount"), col("quantity")).alias("paid")
    )
    medians_df = exact_quantiles(
        unit_prices_df, "paid", {"median_paid": 0.5}, ["product_id"], count_as="sales"
    )
    list_prices_df = get_current_dimension(
        products_df, "product_id", "list_price"
    ).filter(col("list_price") > 0)
    catalogue_df = checkpoint_rows(
        medians_df.join(list_prices_df, "product_id", "full")
    )

    median_paid = col("median_paid")
    list_price = col("list_price").cast("double")
    price_stats_df = catalogue_df.select(
        median_paid, (median_paid / list_price).alias("markup")
    )
    global_medians = lower_medians(price_stats_df, price_stats_df.columns).first()

    price = coalesce(
        when(col("sales") >= MIN_SALES_PER_PRODUCT, median_paid),
        list_price * lit(global_medians.markup).cast("double"),
        median_paid,
    )
    known_prices_df = catalogue_df.select(
        "product_id", price.alias("usual_price")
    ).dropna()
    fallback_df = training_df.sparkSession.range(1, numPartitions=1).select(
        lit(global_medians.median_paid).cast("double").alias("usual_price")
    )
    return known_prices_df.unionByName(fallback_df, allowMissingColumns=True)


def predict_amounts(sales_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Add `predicted_amount` and `price_known`, using only each sale's product and quantity."""
    fallback_price = (
        prices_df.filter(col("product_id").isNull()).select("usual_price").scalar()
    )
    usual_price = col("usual_price")
    prediction_columns = {
        "predicted_amount": col("quantity") * coalesce(usual_price, fallback_price),
        "price_known": usual_price.isNotNull(),
    }
    return (
        join_lookup(sales_df, prices_df, ["product_id"])
        .withColumns(prediction_columns)
        .drop("usual_price")
    )
