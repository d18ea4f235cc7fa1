"""Partitioning of sales tables by sale day or month.

Bronze is also partitioned by load ID. This lets loaders append without rewriting existing data and
makes loads idempotent, while a job for one date still reads only that date's partitions.
"""

from collections.abc import Collection
from datetime import date
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from tillbook.functions.columns import column, is_true
from tillbook.functions.dates import coerce_to_date, to_utc_date
from tillbook.operators.cleansing import matches_date
from tillbook.session import shuffle_partitions
from tillbook.sources.tables import Partition, Table

# Partition value for rows whose sale date is missing or unparseable.
UNDATED_PARTITION = "unknown"

# Partition column for tables built from incremental, idempotent loads.
# A feed's load IDs have the form "<feed>-<sequence>", where the sequence sorts chronologically.
LOAD_ID = "load_id"

# Load ID for rows that belong to no feed, or that their feed will never rewrite.
BASE_LOAD_ID = "settled"

# With fewer shuffle partitions, hash collisions put several dates in one task while others sit idle.
# With more, Spark buffers and sorts each task's rows in memory instead of bypassing the shuffle sort.
_MIN_SHUFFLE_BUCKETS = 200


class Grain(Enum):
    """Date partition granularity: the partition column and the length of its ISO date prefix."""

    DAY = "sale_day", len("yyyy-MM-dd")
    MONTH = "sale_month", len("yyyy-MM")

    def __init__(self, column: str, width: int):
        self.column = column
        self.width = width

    @classmethod
    def of(cls, df: DataFrame) -> "Grain | None":
        """The grain that a stored table is partitioned by, if any."""
        return next((grain for grain in cls if grain.column in df.columns), None)

    def label(self, day: date) -> str:
        """Return the partition value for `day`."""
        return day.isoformat()[: self.width]

    def partition(self, sales_df: DataFrame, date_column: str = "sale_date") -> Column:
        """Derive each row's partition value from a parsed or string date column."""
        day = coerce_to_date(column(date_column), sales_df.schema[date_column].dataType)
        return coalesce(
            day.cast("string").substr(1, self.width), lit(UNDATED_PARTITION)
        )

    def arrange(self, sales_df: DataFrame, date_column: str = "sale_date") -> DataFrame:
        """Add the partition column and rebalance by it before writing.

        Rebalancing coalesces small partitions and splits large ones across tasks, so output
        files are evenly sized even if the data is skewed towards one day.
        """
        num_partitions = max(
            shuffle_partitions(sales_df.sparkSession), _MIN_SHUFFLE_BUCKETS
        )
        with_partition_df = sales_df.withColumn(
            self.column, self.partition(sales_df, date_column)
        )
        return with_partition_df.hint("rebalance", num_partitions, self.column)


def drop_partition_column(df: DataFrame) -> DataFrame:
    """Drop the load ID and date partition columns, which only describe the storage layout."""
    return df.drop(LOAD_ID, *(grain.column for grain in Grain))


def prune_partitions(
    df: DataFrame, start_date: date, end_date: date = date.max
) -> DataFrame:
    """Prune partitions outside the inclusive date range. Rows in the remaining ones are not filtered."""
    grain = Grain.of(df)
    if grain is None:
        return df
    return df.filter(
        col(grain.column).between(grain.label(start_date), grain.label(end_date))
    )


def write_by_date(table: Table, sales_df: DataFrame, grain: Grain = Grain.DAY) -> int:
    """Overwrite `table` with `sales_df`, partitioned by sale date, and return the row count."""
    return table.replace(grain.arrange(drop_partition_column(sales_df)), grain.column)


def read_by_date(table: Table) -> tuple[DataFrame, Grain]:
    """Return the table's rows and grain. Raises `ValueError` if it is not partitioned by sale date."""
    df = table.read()
    grain = Grain.of(df)
    if grain is None:
        raise ValueError(f"Table {table.name} is not partitioned by sale day or month")
    return df, grain


def read_partitions(table: Table, partitions: Collection[Partition]) -> DataFrame:
    """Read only the given partitions."""
    partition_key = concat_ws("/", *table.partition_columns())
    return table.read().filter(
        partition_key.isin(["/".join(partition) for partition in partitions])
    )


def replace_date(
    table: Table,
    sales_df: DataFrame,
    day: date,
    grain: Grain = Grain.DAY,
    date_column: str = "sale_date",
) -> None:
    """Overwrite the table's rows for `day` with `sales_df`, whose rows must all fall on that day.

    Only partitions that can contain the day are rewritten, and their other rows keep their load
    IDs. `grain` applies only if the table is new.
    """
    sales_df = drop_partition_column(sales_df)
    if not table.exists():
        table.replace(grain.arrange(sales_df, date_column), grain.column)
        return
    (existing_df, grain), partition_by = read_by_date(table), table.partition_columns()
    if LOAD_ID in partition_by:
        sales_df = sales_df.withColumn(LOAD_ID, lit(BASE_LOAD_ID))
    matches_day = is_true(matches_date(existing_df, day, date_column))
    merged_df = (
        prune_partitions(existing_df, day, day)
        .filter(~matches_day)
        .drop(grain.column)
        .unionByName(sales_df)
    )
    affected_partitions = [
        values for values in table.partitions() if values[0] == grain.label(day)
    ]
    table.replace_partitions(
        grain.arrange(merged_df, date_column), partition_by, affected_partitions
    )


def write_load(
    table: Table, df: DataFrame, load_id: str, grain: Grain | None = None
) -> int:
    """Append `df` as one idempotent load: writing the same `load_id` again overwrites that load.

    A new table is also partitioned by sale date if `grain` is given.
    """
    grain = Grain.of(table.read()) if table.exists() else grain
    stale_partitions = [
        values for values in table.partitions() if values[-1] == load_id
    ]
    return table.replace_partitions(
        *_with_load_partitions(df, load_id, grain), stale_partitions
    )


def replace_loads(table: Table, df: DataFrame, grain: Grain | None = None) -> int:
    """Overwrite `table` with `df`, partitioned so that further loads can be appended."""
    return table.replace(
        *_with_load_partitions(drop_partition_column(df), BASE_LOAD_ID, grain)
    )


def write_by_load_day(table: Table, sales_df: DataFrame) -> int:
    """Overwrite `table` with historical sales, partitioned into one load per UTC ingestion date."""
    with_load_id_df = sales_df.withColumn(
        LOAD_ID, to_utc_date(col("ingestion_timestamp")).cast("string")
    )
    return table.replace(with_load_id_df.hint("rebalance", LOAD_ID), LOAD_ID)


def _with_load_partitions(
    df: DataFrame, load_id: str, grain: Grain | None
) -> tuple[DataFrame, list[str]]:
    """Add the partition columns and return the DataFrame along with their names."""
    if grain is None:
        return df.withColumn(LOAD_ID, lit(load_id)), [LOAD_ID]
    return grain.arrange(df).withColumn(LOAD_ID, lit(load_id)), [grain.column, LOAD_ID]
