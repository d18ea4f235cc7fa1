"""Find fact rows whose join key is missing from a dimension. Keys containing nulls never match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, coalesce, col, count, lit

from tillbook.functions.columns import all_of, column
from tillbook.operators.joins import fits_broadcast, join_lookup, join_on_keys
from tillbook.session import checkpoint_rows


def flag_orphans(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Return all rows of `facts`, with `flag_column` set to true for unmatched rows.

    A small dimension is broadcast. A large one is compared with only the distinct fact keys. The
    unmatched keys are usually few enough to broadcast, which avoids shuffling the fact rows.
    """
    if fits_broadcast(dimension.count()):
        dimension_keys = dimension.select(
            *map(column, keys), lit(True).alias("_known")
        ).distinct()
        joined_df = join_on_keys(facts, broadcast(dimension_keys), keys, "left")
        return joined_df.withColumn(flag_column, col("_known").isNull()).drop("_known")

    unmatched_keys = checkpoint_rows(_find_unmatched_keys(facts, dimension, keys))
    joined_df = join_lookup(facts, unmatched_keys, keys, null_matches=True)
    return joined_df.withColumn(flag_column, col("_rows").isNotNull()).drop("_rows")


def find_orphan_rows(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `facts` that have no match in `dimension`."""
    return (
        flag_orphans(facts, dimension, keys, "_orphan")
        .filter("_orphan")
        .drop("_orphan")
    )


def count_orphans(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row with `orphaned_count`. Rows are pre-aggregated, so only keys are shuffled."""
    unmatched_keys = _find_unmatched_keys(facts, dimension, keys)
    return unmatched_keys.agg(coalesce(F.sum("_rows"), lit(0)).alias("orphaned_count"))


def _find_unmatched_keys(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the fact keys missing from the dimension, with their row counts in `_rows`.

    Both sides are unioned and aggregated together. Spark could push an anti-join below the
    aggregation, which would shuffle every row of a hot key to the same task.
    """
    key_cols = [column(name) for name in keys]
    fact_keys = facts.select(*key_cols, lit(False).alias("_known"))
    dimension_keys = dimension.filter(all_of(c.isNotNull() for c in key_cols)).select(
        *key_cols, lit(True)
    )
    return (
        fact_keys.union(dimension_keys)
        .groupBy(*key_cols)
        .agg(count("*").alias("_rows"), bool_or("_known").alias("_known"))
        .filter(~col("_known"))
        .drop("_known")
    )
