"""Hilbert curve sharding, which enables file skipping for filters on any of several columns.

Each dimension is quantised by rank to spread skewed values evenly. Rows are sorted by the Hilbert
index of their cell and split into contiguous ranges. Consecutive cells on the curve are always
adjacent, so each range has a compact bounding box.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillbook.functions.columns import column
from tillbook.llm.corpus import unique_column_name, materialize
from tillbook.session import shuffle_partitions
from tillbook.shipping import ship_package
from tillbook.sources.staging import StagedResult
from tillbook.sources.storage import StoragePath, work_folder


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    *,
    weight: str | None = None,
    then_by: Sequence[str] = (),
    bits: int = 8,
) -> DataFrame:
    """Add `curve_index`, a zero-based `shard` and `slot`, the zero-based row number within the shard.

    Shard sizes differ by at most one row. With a `weight` column, each shard is instead within one
    row's weight of an equal share; null and negative weights count as 0. Some shards are empty if
    there are fewer rows than shards. Dimensions may have any orderable atomic type, and each is
    quantised to 2 ** `bits` levels, nulls first. Rows in the same cell are ordered by `then_by`, and
    remaining ties, including duplicate rows, get consecutive slots. Existing columns with the output
    names are overwritten, and all others are preserved. Empty input produces empty output.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "There must be a shard and a dimension, and under 64 bits in all dimensions"
        )
    ship_package(df.sparkSession)
    with work_folder(df.sparkSession, "sharding") as work_dir:
        tables = [
            _build_quantisation_table(df, name, bits, work_dir / str(i))
            for i, name in enumerate(dimensions)
        ]

    @arrow_udf("long")
    def curve_index_udf(*values: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index([_quantise(*pair) for pair in zip(values, tables)], bits)
        )

    rank_col, prefix_sum_col, min_rank_col = (
        unique_column_name(df, name) for name in ("rank", "before", "first_rank")
    )
    row_weight = greatest(column(weight).cast("long"), lit(0)) if weight else lit(1)
    indexed_df = df.withColumn("curve_index", curve_index_udf(*map(column, dimensions)))
    ranked = _add_prefix_sums(
        indexed_df,
        ["curve_index", *then_by],
        {rank_col: lit(1), prefix_sum_col: row_weight},
    )

    total_weight = ranked.measures[prefix_sum_col] or 1
    shard_id = expr(
        f"(CAST({prefix_sum_col} AS DECIMAL(20)) * {num_shards}) DIV {total_weight}"
    )
    sharded_df = ranked.rows.withColumn(
        "shard", least(shard_id, lit(num_shards - 1)).cast("int")
    )
    min_ranks_df = sharded_df.groupBy("shard").agg(F.min(rank_col).alias(min_rank_col))
    joined_df = sharded_df.join(broadcast(min_ranks_df), "shard").select(
        *map(column, sharded_df.columns), min_rank_col
    )
    return joined_df.withColumn("slot", col(rank_col) - col(min_rank_col)).drop(
        rank_col, prefix_sum_col, min_rank_col
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned by shard and in curve order.

    Large shards are written by multiple tasks. Parquet statistics then allow file and row group pruning.
    """
    sort_cols = ["shard", "slot"]
    sharded_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.parquet(path, partitionBy="shard")


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count (`rows`) and per-dimension `min` and `max`, for shard pruning."""
    bounds = (
        struct(
            F.min(column(name)).alias("min"), F.max(column(name)).alias("max")
        ).alias(name)
        for name in dimensions
    )
    return sharded_df.groupBy("shard").agg(count("*").alias("rows"), *bounds)


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert index of each point, given one array of `bits`-bit values per axis.

    Uses the algorithm from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = [values.astype(np.int64) for values in coordinates]
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            invert_mask = ((axis >> bit) & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask

    # The interleaved bits are the index in Gray code.
    index = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> bit)) & 1)
    return index


def _build_quantisation_table(
    df: DataFrame, col_name: str, bits: int, staging_dir: StoragePath
) -> pa.Table:
    """Return the minimum `value` of each non-empty `level`, from exact counts (at most 2 ** `bits` rows)."""
    counts_df = (
        df.groupBy(column(col_name).alias("value"))
        .count()
        .filter(col("value").isNotNull())
    )
    ranked = _add_prefix_sums(
        counts_df, ["value"], {"before": col("count")}, staging_dir
    )
    mid_quantile = (col("before") + col("count") / 2) / (ranked.measures["before"] or 1)
    by_level = ranked.rows.groupBy(floor(mid_quantile * 2**bits).alias("level"))
    return by_level.agg(F.min("value").alias("value")).toArrow().sort_by("level")


def _quantise(values: pa.Array, table: pa.Table) -> np.ndarray:
    levels = np.zeros(len(values), np.int64)
    if len(table):
        non_null = values.drop_null().to_numpy(zero_copy_only=False)
        bin_indices = np.searchsorted(table["value"].to_numpy(), non_null, "right") - 1
        levels[values.is_valid().to_numpy(zero_copy_only=False)] = table[
            "level"
        ].to_numpy()[bin_indices]
    return levels


def _add_prefix_sums(
    df: DataFrame,
    sort_cols: Sequence[str],
    weights: dict[str, Column],
    staging_dir: StoragePath | None = None,
) -> StagedResult:
    """Add each weight's exclusive prefix sum as a column and record its total, both under its name.

    Rows are range-partitioned and materialized, and only per-partition sums are exchanged. A row id
    breaks ties so that even identical rows are spread across partitions. It is materialized first,
    because a retried task could otherwise assign different ids and send rows to different partitions.
    """
    row_id_col, partition_col, offsets_col = (
        unique_column_name(df, name) for name in ("serial", "part", "carried")
    )
    sort_keys = [*map(column, sort_cols), col(row_id_col)]
    num_partitions = shuffle_partitions(df.sparkSession)
    sums = {name: F.sum(weight) for name, weight in weights.items()}
    with work_folder(df.sparkSession, "sharding") as work_dir:
        numbered_df = materialize(
            df.withColumn(row_id_col, monotonically_increasing_id()),
            "numbered",
            work_dir,
        ).rows
        partitioned_df = numbered_df.repartitionByRange(*sort_keys).withColumn(
            partition_col, spark_partition_id()
        )
        staged = materialize(partitioned_df, "ranges", staging_dir, **sums)

    def prefix_sum(weight: Column, window: WindowSpec) -> Column:
        return coalesce(
            F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    totals_df = staged.rows.groupBy(partition_col).agg(
        *(total.alias(name) for name, total in sums.items())
    )
    offsets = struct(
        *(
            prefix_sum(col(name), Window.orderBy(partition_col)).alias(name)
            for name in weights
        )
    )
    joined_df = staged.rows.join(
        broadcast(totals_df.select(partition_col, offsets.alias(offsets_col))),
        partition_col,
    )
    local_window = Window.partitionBy(partition_col).orderBy(*sort_keys)
    prefix_sums = {
        name: col(offsets_col)[name] + prefix_sum(weight, local_window)
        for name, weight in weights.items()
    }
    result_df = joined_df.repartitionById(
        num_partitions, col(partition_col)
    ).withColumns(prefix_sums)
    return staged._replace(rows=result_df.drop(row_id_col, partition_col, offsets_col))
