"""Customer segmentation by recency, frequency and monetary value (RFM) using k-means."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, datediff, lit, ln

from tillbook.functions.numbers import sum_or_zero
from tillbook.session import checkpoint_rows


def customer_activity(sales_df: DataFrame, as_of: date) -> DataFrame:
    """Compute days since the last purchase, transaction count and revenue per customer."""
    revenue = sum_or_zero(col("sale_amount"), sales_df.schema["sale_amount"].dataType)
    return (
        sales_df.dropna(subset=["customer_id", "sale_date"])
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("sale_date")).alias("recency_days"),
            count("*").alias("transaction_count"),
            revenue.alias("total_revenue"),
        )
    )


def segment_customers(
    activity_df: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add `segment` to the output of `customer_activity`, numbered by ascending monetary value.

    Counts and revenues must be positive. They are log-transformed so that a few very large accounts
    do not dominate the clustering.
    """
    activity_df = checkpoint_rows(activity_df)
    if activity_df.isEmpty():
        return activity_df.withColumn("segment", lit(0))

    log_features_df = activity_df.withColumns(
        {"frequency": ln("transaction_count"), "value": ln("total_revenue")}
    )
    assembler = VectorAssembler(
        inputCols=["recency_days", "frequency", "value"], outputCol="raw"
    )
    vectors_df = assembler.transform(log_features_df)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    scaled_df = scaler.fit(vectors_df).transform(vectors_df)
    # Unlike the block solver, the row solver handles fewer distinct customers than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005, solver="row").fit(
        scaled_df
    )

    monetary_values = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_value = sorted(
        range(len(monetary_values)), key=monetary_values.__getitem__
    )
    segment = array_position(lit(clusters_by_value), col("prediction")).cast("int") - 1
    return model.transform(scaled_df).select(
        *activity_df.columns, segment.alias("segment")
    )
