"""Deduplication by business key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from tillbook.functions.columns import column, to_sortable
from tillbook.operators.per_key import reduce_per_key


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    few_keys: bool = False,
) -> DataFrame:
    """Return the first row per key in the given order. Null keys form a group like any other.

    Large tables are sorted only after the shuffle, in tasks of bounded size. Hot keys are also
    ranked before the shuffle, so each input task emits one row per hot key, avoiding reducer skew.
    With `few_keys`, all keys are treated as hot without counting them.
    """
    rank = row_number().over(Window.partitionBy(*map(column, keys)).orderBy(*order_by))

    def keep_first(df: DataFrame) -> DataFrame:
        return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")

    return keep_first(rows) if few_keys else reduce_per_key(rows, keys, keep_first)


def deduplicate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str | Sequence[str] | None = None,
    keep: str = "latest",
) -> DataFrame:
    """Keep the latest or earliest whole row per key by `order_by`, treating null as earliest.

    Ordering columns missing from `rows` are skipped. Ties are broken by the remaining columns in
    schema order, so unlike `dropDuplicates` the result is deterministic across task retries.
    """
    if keep not in ("latest", "earliest"):
        raise ValueError(f"keep must be 'latest' or 'earliest', not {keep!r}")
    requested_columns = [order_by] if isinstance(order_by, str) else order_by or []
    order_columns = [name for name in requested_columns if name in rows.columns]
    tiebreakers = [
        name for name in rows.columns if name not in order_columns and name not in keys
    ]
    if not order_columns and not tiebreakers:
        return reduce_per_key(rows, rows.columns, lambda df: df.distinct())
    sort_keys = [to_sortable(rows, name) for name in (*order_columns, *tiebreakers)]
    return first_per_key(
        rows, keys, [c.desc() if keep == "latest" else c.asc() for c in sort_keys]
    )


def deduplicate_transactions(
    rows: DataFrame,
    order_by: str | Sequence[str] | None = None,
    key: str = "transaction_id",
) -> DataFrame:
    """Keep the latest row per transaction, or an arbitrary one if `order_by` is omitted."""
    return deduplicate(rows, [key], order_by)


def one_per_customer_and_time(
    rows: DataFrame, customer: str = "customer_id", time: str = "sale_date"
) -> DataFrame:
    """One row per customer and time, the same one on every run."""
    return deduplicate(rows, [customer, time], order_by=time)


def get_current_dimension(
    dimension_df: DataFrame, key: str, attribute: str
) -> DataFrame:
    """Return the latest `attribute` per `key` from a dimension extract with one row per version."""
    versions_df = dimension_df.filter(column(key).isNotNull()).select(
        key, "updated_at", attribute
    )
    return deduplicate(versions_df, [key], "updated_at").drop("updated_at")
