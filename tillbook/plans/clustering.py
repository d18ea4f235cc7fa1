"""Cluster a table on multiple columns so that a lookup on any of them can skip most files.

Rows are split into equal-sized ranges by the first column, each range by the second, and so on. Each
resulting tile becomes a file. With n files and d columns, a value appears in about 1 in n ** (1 / d) files.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    ntile,
    size,
    struct,
    xxhash64,
)

from tillbook.functions.columns import column
from tillbook.session import checkpoint_rows
from tillbook.sources.partitioning import drop_partition_column
from tillbook.sources.tables import Table

LOOKUP_COLUMNS = ("sale_date", "customer_id", "product_id")

# The sample only determines tile boundaries. At this size, file sizes are within about 20% of each other.
_SAMPLES_PER_FILE = 400


def cluster_table(
    source: Table,
    target: Table,
    lookup_columns: Sequence[str] = LOOKUP_COLUMNS,
    files: int = 64,
) -> int:
    """Overwrite `target` with `source` clustered into about `files` files, and return the row count.

    They may be the same table; the old files stay in use until all new ones are written. The output
    is not partitioned by date, so cluster a silver table into a copy if it still receives merges.
    """
    if files < 1 or not lookup_columns:
        raise ValueError("Clustering needs at least one file and one lookup column")
    df = drop_partition_column(source.read())
    # Break ties with a row hash so that a frequent value can span multiple tiles.
    tiled_df = df.withColumns(
        {"_tie": xxhash64(*map(column, df.columns)), "_tile": lit(0)}
    )
    fraction = min(1.0, files * _SAMPLES_PER_FILE / max(df.count(), 1))
    sample_df = checkpoint_rows(
        tiled_df.sample(fraction, seed=0).select(
            *map(column, lookup_columns), "_tie", "_tile"
        )
    )

    num_tiles = 1
    for index, name in enumerate(lookup_columns):
        num_splits = max(
            1, round(math.pow(files / num_tiles, 1 / (len(lookup_columns) - index)))
        )
        boundaries = checkpoint_rows(
            _compute_tile_boundaries(sample_df, name, num_splits)
        )
        sample_df, tiled_df = (
            _split_tiles(frame, boundaries, name, num_splits)
            for frame in (sample_df, tiled_df)
        )
        num_tiles *= num_splits
    sorted_df = tiled_df.repartitionById(num_tiles, col("_tile")).sortWithinPartitions(
        *map(column, lookup_columns)
    )
    return target.replace(sorted_df.select(*map(column, df.columns)))


def _compute_tile_boundaries(
    sample_df: DataFrame, name: str, num_splits: int
) -> DataFrame:
    """Return the boundaries between each tile's splits. In total there are fewer boundaries than files."""
    keyed_df = sample_df.select("_tile", struct(column(name), "_tie").alias("key"))
    bucketed_df = keyed_df.withColumn(
        "part", ntile(num_splits).over(Window.partitionBy("_tile").orderBy("key"))
    )
    lower_bounds = (
        bucketed_df.filter(col("part") > 1)
        .groupBy("_tile", "part")
        .agg(F.min("key").alias("key"))
    )
    return lower_bounds.groupBy("_tile").agg(collect_list("key").alias("_cuts"))


def _split_tiles(
    df: DataFrame, boundaries: DataFrame, name: str, num_splits: int
) -> DataFrame:
    preceding_bounds = F.filter(
        coalesce("_cuts", array()), lambda bound: bound <= struct(column(name), "_tie")
    )
    joined_df = df.join(broadcast(boundaries), "_tile", "left")
    return joined_df.withColumn(
        "_tile", col("_tile") * num_splits + size(preceding_bounds)
    ).drop("_cuts")
