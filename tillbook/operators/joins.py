"""Joins from a large, possibly skewed table to a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from tillbook.functions.columns import all_of, column
from tillbook.session import shuffle_partitions

# Maximum row count for broadcasting a narrow lookup table (tens of megabytes).
BROADCAST_ROWS = 1_000_000

# Target number of rows per salt bucket of a hot key.
ROWS_PER_SALT = 20_000

# Only the most frequent keys are salted. Any other key accounts for under 1/10,000 of all rows.
MAX_HOT_KEYS = 10_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_matches: bool = False,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join `rows` to a narrow `lookup` with one row per key, handling any skew in `rows`.

    The lookup is counted unless `lookup_rows` gives its row count or an upper bound. Small lookups
    are broadcast. Large ones use a shuffle join that salts the hot keys of `rows`.
    `how` is "left", "inner", "left_semi" or "left_anti".
    """
    if fits_broadcast(lookup.count() if lookup_rows is None else lookup_rows):
        return join_on_keys(
            rows, broadcast(lookup), keys, how, null_matches=null_matches
        )
    key_counts = rows.groupBy(*map(column, keys)).agg(F.count("*").alias("_rows"))
    return join_salted(
        rows, lookup, keys, key_counts, "_rows", how, null_matches=null_matches
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame,
    count_column: str,
    how: str = "left",
    *,
    null_matches: bool = False,
) -> DataFrame:
    """Run the salted shuffle join of `join_lookup` using precomputed row counts per key.

    Rows of a hot key are distributed across salt buckets, and its lookup row is replicated to each.
    `key_counts` must cover every hot key of `rows`, including keys absent from the lookup.
    """
    max_salts = shuffle_partitions(rows.sparkSession)
    count = column(count_column)
    hot_keys = broadcast(
        key_counts.filter(count > ROWS_PER_SALT)
        .orderBy(count.desc(), *map(column, keys))
        .limit(MAX_HOT_KEYS)
        .select(
            *map(column, keys),
            least(ceil(count / ROWS_PER_SALT), lit(max_salts))
            .cast("int")
            .alias("_salts"),
        )
    )
    num_salts = coalesce("_salts", lit(1))
    # Salt by input partition ID: a retried task assigns the same salts, and exact duplicates can
    # land in different buckets, which a row hash could not achieve.
    salted_df = join_on_keys(
        rows, hot_keys, keys, "left", null_matches=True
    ).withColumn("_salt", spark_partition_id() % num_salts)
    replicated_df = join_on_keys(
        lookup, hot_keys, keys, "left", null_matches=True
    ).withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    joined_df = join_on_keys(
        salted_df.drop("_salts"),
        replicated_df.drop("_salts"),
        [*keys, "_salt"],
        how,
        null_matches=null_matches,
    )
    return joined_df.drop("_salt")


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    null_matches: bool = False,
) -> DataFrame:
    """Equi-join on identically named keys, preserving the left side's column order."""
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    key_pairs = [(column(key), column(alias)) for key, alias in aliases.items()]
    join_condition = all_of(
        a.eqNullSafe(b) if null_matches else a == b for a, b in key_pairs
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow table with `row_count` rows is small enough to broadcast."""
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow `df` if `row_count` allows; otherwise leave it for a shuffle join."""
    return broadcast(df) if fits_broadcast(row_count) else df
