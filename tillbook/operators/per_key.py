"""Reduce a large table to one row per key while limiting map-side memory use."""

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from tillbook.functions.columns import column, to_sortable
from tillbook.session import shuffle_partitions, estimate_shuffle_partitions
from tillbook.sources.storage import StoragePath

# Number of hash buckets for counting keys, which bounds the aggregation and broadcast sizes.
KEY_BUCKETS = 2**16
# Buckets above this row count are treated as hot, since they would overload a single task.
CROWDED_ROWS = 250_000

_FILE_SAMPLE_SIZE = 32


def reduce_per_key(
    df: DataFrame, keys: Sequence[str], combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `combine`, which must return one row per key and accept its own output mixed with raw rows.

    Spark's map-side aggregation buffers everything a task reads, with no benefit when most keys are
    rare. For large tables, only hot keys are pre-aggregated. The remaining rows are shuffled
    directly, with the partition count scaled to the input size. This costs one extra scan of the
    keys, plus another scan of the rows if any key is hot.
    """
    num_partitions = estimate_shuffle_partitions(_estimate_input_bytes(df))
    if num_partitions == 1 or not keys:
        return combine(df)
    key_cols = [column(name) for name in keys]
    keys_df = df.select(*key_cols)
    bucket = pmod(
        xxhash64(*(to_sortable(keys_df, name) for name in keys_df.columns)),
        lit(KEY_BUCKETS),
    )
    bucket_counts = df.groupBy(bucket.alias("_crowded")).count()
    hot_buckets = broadcast(
        bucket_counts.filter(col("count") > CROWDED_ROWS).select("_crowded")
    )
    hot_df = df.join(hot_buckets, bucket == col("_crowded"), "left_semi")
    remaining_df = df.join(hot_buckets, bucket == col("_crowded"), "left_anti")
    # Without an explicit count, AQE coalesces partitions by compressed size, giving each millions of short keys.
    num_partitions = max(num_partitions, shuffle_partitions(df.sparkSession))
    return combine(
        remaining_df.union(combine(hot_df)).repartition(num_partitions, *key_cols)
    )


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the input files of `df` from a sample; return 0 if there are none."""
    files = sorted(df.inputFiles())
    sampled_files = files[:: len(files) // _FILE_SAMPLE_SIZE + 1]
    sampled_bytes = sum(
        StoragePath(df.sparkSession, unquote(file)).total_bytes()
        for file in sampled_files
    )
    return sampled_bytes * len(files) // max(len(sampled_files), 1)
