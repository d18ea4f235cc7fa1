"""The sales record schema and the column groups shared across jobs."""

from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

MONEY = DecimalType(12, 2)

# Raw point-of-sale record. The date remains a string until the silver layer parses it.
SALES_SCHEMA = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("sale_date", StringType()),
        StructField("customer_id", LongType()),
        StructField("product_id", LongType()),
        StructField("store_id", LongType()),
        StructField("region", StringType()),
        StructField("quantity", LongType()),
        StructField("sale_amount", MONEY),
        StructField("discount", MONEY),
    ]
)
SALES_COLUMNS = tuple(SALES_SCHEMA.fieldNames())

# Business attributes. Two records of a transaction that match on all of these are duplicates.
BUSINESS_COLUMNS = SALES_COLUMNS[1:]

# A row where all of these are null is not a valid sale.
IDENTIFYING_COLUMNS = ("transaction_id", "sale_date", "sale_amount")

# Reports depend on these columns, so their null rates are monitored.
KEY_COLUMNS = (
    "transaction_id",
    "sale_date",
    "sale_amount",
    "customer_id",
    "product_id",
)

# Regions in which the retail chain operates.
REGIONS = ("North", "South", "East", "West")

# Format of each date column in raw records.
DATE_PATTERNS = {"sale_date": "yyyy-MM-dd", "order_date": "MM/dd/yyyy"}
