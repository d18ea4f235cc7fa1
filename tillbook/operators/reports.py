"""Business reports over deduplicated sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    grouping_id,
    lag,
    lit,
    row_number,
    trunc,
)

from tillbook.functions.numbers import safe_divide, sum_or_zero
from tillbook.operators.dedup import get_current_dimension
from tillbook.operators.joins import join_lookup
from tillbook.schema import REGIONS

UNKNOWN = "unknown"


def category_region_report(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Revenue and distinct customers by product category and store region, with all subtotals.

    The newest version of each product and store counts, and sales without one go under "unknown".
    """
    money = sales.schema["sale_amount"].dataType
    facts = sales.select("product_id", "store_id", "customer_id", "sale_amount")
    facts = join_lookup(
        facts, get_current_dimension(products, "product_id", "category"), ["product_id"]
    )
    facts = join_lookup(
        facts, get_current_dimension(stores, "store_id", "region"), ["store_id"]
    )

    # The cube copies each of its input rows four times, so it is fed customers rather than sales.
    per_customer = facts.groupBy(
        coalesce("category", lit(UNKNOWN)).alias("category"),
        coalesce("region", lit(UNKNOWN)).alias("region"),
        "customer_id",
    ).agg(F.sum("sale_amount").alias("revenue"), count("*").alias("transactions"))

    # A distinct count would hold and shuffle all four copies. Instead, each level counts a customer's
    # first row in each of its groups. No customer has more rows than the report itself.
    customer = Window.partitionBy("customer_id")
    in_order = per_customer.withColumns(
        {
            f"previous_{name}": lag(name).over(customer.orderBy(name))
            for name in ("category", "region")
        }
    )
    is_first = {
        "category_region": lit(True),
        "category": ~col("previous_category").eqNullSafe(col("category")),
        "region": ~col("previous_region").eqNullSafe(col("region")),
        "total": col("previous_category").isNull(),
    }
    known = col("customer_id").isNotNull()
    marks = {f"first_in_{name}": known & first for name, first in is_first.items()}

    level = grouping_id().cast("int")
    return (
        in_order.withColumns(marks)
        .cube("category", "region")
        .agg(
            get(lit(list(is_first)), level).alias("level"),
            sum_or_zero(col("revenue"), money).alias("total_revenue"),
            F.sum("transactions").alias("transaction_count"),
            get(array(*map(count_if, marks)), level).alias("customers"),
        )
        .select(
            "level",
            "category",
            "region",
            "total_revenue",
            "transaction_count",
            "customers",
        )
    )


def top_products_by_region(
    sales: DataFrame, top: int = 10, regions: Sequence[str] = REGIONS
) -> DataFrame:
    """The `top` products by revenue in each month and region, with their share of its revenue."""
    market = ["month_start", "region"]
    revenue = sum_or_zero(col("sale_amount"), sales.schema["sale_amount"].dataType)
    per_product = (
        sales.filter(col("sale_date").isNotNull() & col("product_id").isNotNull())
        .filter(col("region").isin(*regions))
        .groupBy(
            trunc("sale_date", "month").alias("month_start"), "region", "product_id"
        )
        .agg(revenue.alias("total_revenue"))
    )
    # Summing in the ranking window would pull every product of a market into one task. On its own,
    # the rank filter is applied before the shuffle.
    markets = per_product.groupBy(*market).agg(
        F.sum("total_revenue").alias("market_revenue")
    )
    best_first = Window.partitionBy(*market).orderBy(
        desc("total_revenue"), "product_id"
    )
    ranked = per_product.withColumn("revenue_rank", row_number().over(best_first))
    share = safe_divide(col("total_revenue"), col("market_revenue")).alias(
        "revenue_share"
    )
    return (
        ranked.filter(col("revenue_rank") <= top)
        .join(markets, market)
        .select(*market, "revenue_rank", "product_id", "total_revenue", share)
    )
