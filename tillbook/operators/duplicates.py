"""Metrics and diagnostics for duplicates, without removing them.

Key comparisons are null-safe, and hot keys are pre-aggregated before the shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tillbook.functions.columns import all_of, column, concat_matching_names
from tillbook.functions.numbers import safe_divide
from tillbook.operators.components import connected_components
from tillbook.operators.joins import (
    fits_broadcast,
    join_lookup,
    join_on_keys,
    join_salted,
)
from tillbook.operators.per_key import reduce_per_key
from tillbook.session import checkpoint_rows


def tag_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `duplicate_count`: the number of rows with the same key, including the row itself."""
    tagged_df = _join_duplicate_counts(rows, keys, "left")
    return tagged_df.withColumn("duplicate_count", coalesce("duplicate_count", lit(1)))


def duplicate_summary(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single-row summary of duplicate key and duplicate record counts."""
    key_counts_df = _count_per_key(rows, keys, "_copies")
    total_records = coalesce(F.sum("_copies"), lit(0))
    unique_keys = count("*")
    return key_counts_df.agg(
        total_records.alias("total_records"),
        unique_keys.alias("unique_keys"),
        count_if(col("_copies") > 1).alias("duplicate_keys"),
        (total_records - unique_keys).alias("duplicate_records"),
        _duplicate_percentage(total_records, unique_keys),
    )


def summarize_duplicates_by_keys(
    rows: DataFrame, named_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute `duplicate_summary` for each named key, returning one row per `key_name`."""
    return reduce(
        DataFrame.unionByName,
        (
            duplicate_summary(rows, keys).select(lit(name).alias("key_name"), "*")
            for name, keys in named_keys.items()
        ),
    )


def estimate_duplicates(
    rows: DataFrame, named_keys: Mapping[str, Sequence[str]], precision: int = 16
) -> DataFrame:
    """Estimate the duplicate rate for each named key in a single scan that shuffles only sketches.

    Each HyperLogLog sketch has 2 ** `precision` registers; at 16 the standard error is 0.4%.
    """
    total_records = count("*")

    def build_estimate(name: str, keys: Sequence[str]) -> Column:
        # Spark's hash skips nulls, so add null flags to distinguish (1, null) from (null, 1).
        key_hash = xxhash64(
            *(c for key in keys for c in (column(key).isNull(), column(key)))
        )
        approx_distinct = hll_sketch_estimate(hll_sketch_agg(key_hash, precision))
        unique_keys = least(approx_distinct, total_records)
        return struct(
            lit(name).alias("key_name"),
            total_records.alias("total_records"),
            unique_keys.alias("unique_keys"),
            _duplicate_percentage(total_records, unique_keys),
        )

    estimates = array(
        *(build_estimate(name, keys) for name, keys in named_keys.items())
    )
    return rows.agg(estimates.alias("estimates")).select(inline("estimates"))


def find_duplicate_conflicts(
    rows: DataFrame,
    key: str,
    compare_columns: Sequence[str],
    loaded_at: str = "ingestion_timestamp",
) -> DataFrame:
    """Return one row per duplicated non-null key, listing the `compare_columns` whose values conflict.

    `versions` counts the distinct combinations of those columns; it is 1 for a harmless redelivery.
    """
    versions_df = (
        _join_duplicate_counts(rows.filter(column(key).isNotNull()), [key], "left_semi")
        .groupBy(column(key), *map(column, compare_columns))
        .agg(
            count("*").alias("copies"),
            F.min(column(loaded_at)).alias("first_loaded"),
            F.max(column(loaded_at)).alias("last_loaded"),
        )
    )

    def has_conflict(value: Column) -> Column:
        return (F.min(value) != F.max(value)) | count(value).between(1, count("*") - 1)

    conflicting_columns = concat_matching_names(
        {name: has_conflict(column(name)) for name in compare_columns}
    )
    return versions_df.groupBy(column(key)).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        conflicting_columns.alias("conflicting_columns"),
        F.min("first_loaded").alias("first_loaded"),
        F.max("last_loaded").alias("last_loaded"),
    )


def find_duplicate_chains(
    rows: DataFrame, key: str, match_columns: Sequence[str]
) -> DataFrame:
    """Group ids that refer to the same record across any number of re-entries and corrections.

    Two ids are linked if they have rows with equal, non-null values in all `match_columns`. Each
    linked id gets `chain_id`, the smallest id in its connected component, and `chain_size`.
    """
    required_columns = [column(name) for name in (key, *match_columns)]
    non_null_df = rows.select(*required_columns).filter(
        all_of(c.isNotNull() for c in required_columns)
    )
    # Link each id to the smallest id in its match group. This needs one edge per id instead of
    # one per pair.
    match_groups_df = checkpoint_rows(
        non_null_df.groupBy(*map(column, match_columns))
        .agg(F.min(column(key)).alias("_first"), F.max(column(key)).alias("_last"))
        .filter(col("_first") != col("_last"))
        .drop("_last")
    )
    edges_df = join_lookup(non_null_df, match_groups_df, match_columns, "inner").select(
        column(key), "_first"
    )
    chains_df = checkpoint_rows(
        _find_connected_components(
            checkpoint_rows(edges_df.toDF("id", "first").distinct())
        )
    )
    sizes_df = chains_df.groupBy("chain_id").agg(count("*").alias("chain_size"))
    return join_salted(
        chains_df, sizes_df, ["chain_id"], sizes_df, "chain_size"
    ).withColumnRenamed("id", key)


def _find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign each `id` a `chain_id`, given the smallest id (`first`) in each of its match groups.

    Most ids belong to one group and inherit the component of its smallest id. Only ids that bridge
    multiple groups go through the iterative algorithm.
    """
    representatives_df = edges_df.groupBy("id").agg(
        F.min("first").alias("node"), count("*").alias("contents")
    )
    bridge_ids_df = representatives_df.filter(col("contents") > 1)
    bridge_edges_df = join_salted(
        edges_df, bridge_ids_df, ["id"], bridge_ids_df, "contents", "inner"
    )
    components_df = connected_components(bridge_edges_df.select("first", "node"))
    labelled_df = join_lookup(representatives_df, components_df, ["node"])
    return labelled_df.select("id", coalesce("component", "node").alias("chain_id"))


def find_redelivered_files(files_df: DataFrame) -> DataFrame:
    """Return non-empty files whose `file_text` duplicates an earlier file, with the original's key.

    Files are compared by size and SHA-256 digest, so their content is never shuffled.
    """
    with_size_df = files_df.withColumn(
        "size_bytes", octet_length("file_text").cast("long")
    )
    return find_duplicate_digests(
        with_size_df.withColumn("digest", unhex(sha2("file_text", 256)))
    )


def find_duplicate_digests(files_df: DataFrame) -> DataFrame:
    """Find duplicates like `find_redelivered_files`, using precomputed `size_bytes` and `digest`."""
    non_empty_df = files_df.filter(col("size_bytes") > 0)
    digests_df = checkpoint_rows(
        non_empty_df.select("file_key", "last_modified", "size_bytes", "digest")
    )
    content_keys = ["digest", "size_bytes"]
    earliest_key = F.min(struct("last_modified", "file_key"))["file_key"]
    originals_df = (
        digests_df.groupBy(*content_keys)
        .agg(earliest_key.alias("original_key"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        join_salted(
            digests_df, originals_df, content_keys, originals_df, "copies", "inner"
        )
        .filter(col("file_key") != col("original_key"))
        .select("file_key", "last_modified", "original_key", "size_bytes")
    )


def _count_per_key(
    rows: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Return each key with its row count in `count_column`."""
    key_columns = [column(key) for key in dict.fromkeys(keys)]
    ones_df = rows.select(*key_columns, lit(1).cast("long").alias(count_column))
    return reduce_per_key(
        ones_df,
        keys,
        lambda df: df.groupBy(*key_columns).agg(
            F.sum(count_column).alias(count_column)
        ),
    )


def _join_duplicate_counts(rows: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join the rows to the `duplicate_count` of the keys that occur more than once."""
    key_counts_df = _count_per_key(rows, keys, "duplicate_count")
    duplicates_df = checkpoint_rows(key_counts_df.filter(col("duplicate_count") > 1))
    if fits_broadcast(duplicates_df.count()):
        return join_on_keys(
            rows, broadcast(duplicates_df), keys, how, null_matches=True
        )
    return join_salted(
        rows,
        duplicates_df,
        keys,
        duplicates_df,
        "duplicate_count",
        how,
        null_matches=True,
    )


def _duplicate_percentage(total_records: Column, unique_keys: Column) -> Column:
    percentage = safe_divide((total_records - unique_keys) * 100, total_records)
    return coalesce(percentage, lit(0.0)).alias("duplicate_percentage")
