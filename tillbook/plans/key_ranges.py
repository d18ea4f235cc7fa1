"""Min/max key index for pruning partitions in transaction lookups.

A correction can apply to a sale from any date, but IDs are assigned sequentially, so each partition
contains only a few ID ranges. A side table stores the min and max ID per partition and block of
1,000 IDs, making it roughly 1,000 times smaller than the key column. Lookups also work for
non-sequential IDs, but the side table then has as many rows as the table itself.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    length,
    lit,
)

from tillbook.operators.joins import broadcast_if_small, join_on_keys
from tillbook.plans.silver import KEY
from tillbook.sources.partitioning import (
    read_by_date,
    read_partitions,
    drop_partition_column,
)
from tillbook.sources.staging import StagedResult, stage
from tillbook.sources.storage import StoragePath
from tillbook.sources.tables import Table

# Each merge appends a small file of ranges. Compact the index once it exceeds this many appends.
MAX_ADDITIONS = 100


class KeyRanges:
    """The id ranges of a table that is partitioned by sale date.

    Ranges only ever grow, as one that is out of date merely costs a search. Each notes the
    table's last write, so partitions that any other job has written since are found and added.
    """

    def __init__(self, table: Table):
        self._table = table
        self._ranges = table.side_table("key_ranges")
        existing_df, self._grain = read_by_date(table)
        indexed_writes = []
        if self._ranges.exists():
            indexed_writes = (
                self._ranges.read().agg(collect_set("as_of_write")).first()[0]
            )
        unindexed_partitions = table.partitions(
            written_after=max(indexed_writes, default="")
        )
        if unindexed_partitions == table.partitions():
            self._ranges.replace(self._ranges_of(existing_df))
            return
        if unindexed_partitions:
            self._ranges.append(
                self._ranges_of(read_partitions(table, unindexed_partitions))
            )
        if len(indexed_writes) > MAX_ADDITIONS:
            bounds_df = self._ranges.read().withColumn(
                KEY, explode(array("least", "greatest"))
            )
            self._ranges.replace(self._ranges_of(bounds_df))

    def rows_of(self, lookup_keys: StagedResult, work_dir: StoragePath) -> DataFrame:
        """Return the stored rows matching the transaction IDs in `lookup_keys`, which must be unique.

        IDs outside every range, such as those of new sales, are excluded from the scan.
        """
        key = col(KEY)
        partition_column = self._grain.column
        keys_df = broadcast_if_small(
            lookup_keys.rows.select(key, _key_prefix()), lookup_keys.row_count
        )
        in_range = key.isNull() | key.between(col("least"), col("greatest"))
        candidates_df = (
            self._ranges.read()
            .join(keys_df, "block")
            .filter(in_range)
            .select(key, partition_column)
        )
        staged = stage(
            candidates_df,
            work_dir,
            partitions=collect_set(partition_column),
            least=F.min(key),
            greatest=F.max(key),
        )
        pruned_df = self._table.read().filter(
            col(partition_column).isin(list(staged.measures["partitions"]))
        )
        pruned_df = pruned_df.filter(
            key.isNull() | key.between(*map(staged.measures.get, ("least", "greatest")))
        )
        keys_df = broadcast_if_small(staged.rows.select(key), staged.row_count)
        return drop_partition_column(
            join_on_keys(pruned_df, keys_df, [KEY], "left_semi", null_matches=True)
        )

    def note_added(self, sales_df: DataFrame) -> None:
        """Index `sales_df`, assuming the table's only write since initialization added exactly these rows."""
        partitioned_df = sales_df.withColumn(
            self._grain.column, self._grain.partition(sales_df)
        )
        self._ranges.append(self._ranges_of(partitioned_df))

    def _ranges_of(self, sales_df: DataFrame) -> DataFrame:
        grouped = sales_df.groupBy(self._grain.column, _key_prefix())
        ranges_df = grouped.agg(F.min(KEY).alias("least"), F.max(KEY).alias("greatest"))
        return ranges_df.withColumn("as_of_write", lit(self._table.last_write()))


def _key_prefix() -> Column:
    """Return the block key: the ID as a string with `*` for its last three characters. Nulls get their own block."""
    key_string = col(KEY).cast("string")
    return coalesce(
        concat(left(key_string, length(key_string) - 3), lit("*")), lit("")
    ).alias("block")
