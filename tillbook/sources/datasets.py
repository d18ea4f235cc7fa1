"""Schemas and a reader for the Parquet datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import tune_task_sizes
from tillbook.sources.storage import StoragePath

_BRONZE_SALES_SCHEMA = (
    "transaction_id bigint, sale_date string, customer_id bigint, product_id bigint, "
    "store_id bigint, region string, quantity bigint, sale_amount decimal(12,2), "
    "discount decimal(12,2), order_date string, tax_rate double, note string, "
    "ingestion_timestamp timestamp"
)

DATASET_SCHEMAS = {
    "bronze_sales": _BRONZE_SALES_SCHEMA,
    "incoming_sales": _BRONZE_SALES_SCHEMA,
    "landing_files": "file_key string, last_modified timestamp, file_text string",
    "delivery_slips": "slip_id bigint, sale_date date, expected_count bigint",
    "customer_dim": (
        "customer_id bigint, customer_name string, home_region string, updated_at timestamp"
    ),
    "product_dim": (
        "product_id bigint, product_name string, category string, list_price decimal(12,2), "
        "updated_at timestamp"
    ),
    "store_dim": "store_id bigint, region string, store_name string, updated_at timestamp",
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `data_dir/name.parquet` with its declared schema and tune the session for its size."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(DATASET_SCHEMAS[name]).parquet(path)
    tune_task_sizes(spark, StoragePath(spark, path).total_bytes())
    return df
