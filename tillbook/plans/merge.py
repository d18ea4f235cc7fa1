"""Incremental updates to the silver table: merge new rows, sync a replaced date, or backfill a range.

Each job computes the rows to insert and delete, and rewrites only the affected partitions. The jobs
are idempotent: a rerun finds no changes and writes nothing.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count_if,
    desc,
    lit,
    row_number,
    struct,
    when,
)

from tillbook.functions.columns import is_true
from tillbook.operators.cleansing import filter_by_date
from tillbook.operators.dedup import deduplicate_transactions
from tillbook.operators.joins import fits_broadcast, join_on_keys
from tillbook.plans.key_ranges import KeyRanges
from tillbook.plans.silver import (
    KEY,
    cleanse_sales,
    get_precedence_columns,
    build_silver_sales,
    write_silver,
)
from tillbook.schema import BUSINESS_COLUMNS
from tillbook.session import create_report_df
from tillbook.sources.partitioning import (
    Grain,
    prune_partitions,
    read_by_date,
    read_partitions,
    drop_partition_column,
)
from tillbook.sources.staging import stage
from tillbook.sources.storage import StoragePath, work_folder
from tillbook.sources.tables import Table

logger = logging.getLogger(__name__)

# Change log column: 1 for a row inserted into silver, -1 for a deleted row, and `REBUILT` in an
# otherwise empty marker row when any row may have changed.
CHANGE = "change"
REBUILT = 0


@dataclass(frozen=True)
class MergeReport:
    """Summary of the changes to silver. An updated row counts as one removed and one added."""

    rows_added: int
    rows_removed: int
    partitions_rewritten: tuple[str, ...]

    def __add__(self, other: "MergeReport") -> "MergeReport":
        partitions = tuple(
            sorted({*self.partitions_rewritten, *other.partitions_rewritten})
        )
        added = self.rows_added + other.rows_added
        removed = self.rows_removed + other.rows_removed
        return MergeReport(added, removed, partitions)


def merge_delivery(
    silver: Table,
    batch_df: DataFrame,
    change_log: Table | None = None,
    grain: Grain = Grain.DAY,
) -> MergeReport:
    """Upsert a batch of raw rows so that silver matches a rebuild from this and all earlier batches.

    An existing row is replaced only by a valid row of higher precedence, which may be in another
    partition. Changes are appended to `change_log` for `gold.refresh_gold`. If silver does not
    exist yet it is created with the given `grain`.
    """
    if not silver.exists():
        return MergeReport(write_silver(batch_df, silver, grain), 0, ())

    key_ranges = KeyRanges(silver)
    with work_folder(silver.spark, "merge") as staging_dir:
        staged_batch = stage(build_silver_sales(batch_df), staging_dir / "arrivals")
        matched_df, matched_count, _ = stage(
            key_ranges.rows_of(staged_batch, staging_dir / "suspects"),
            staging_dir / "rivals",
        )
        updates_df, inserts_df = staged_batch.rows, None
        if fits_broadcast(matched_count):
            # Most incoming rows are inserts, which can skip ranking and a second staging write.
            matched_keys_df = broadcast(matched_df.select(KEY))
            updates_df = join_on_keys(
                staged_batch.rows,
                matched_keys_df,
                [KEY],
                "left_semi",
                null_matches=True,
            )
            inserts_df = join_on_keys(
                staged_batch.rows,
                matched_keys_df,
                [KEY],
                "left_anti",
                null_matches=True,
            )
        candidates_df = _with_change_sign(matched_df, -1).unionByName(
            _with_change_sign(updates_df, 1)
        )
        # On a full tie the existing row ranks first, so an exact duplicate is a no-op.
        window = Window.partitionBy(KEY).orderBy(
            *map(desc, get_precedence_columns(matched_df)), CHANGE
        )
        ranked_df = candidates_df.withColumn("_wins", row_number().over(window) == 1)
        changes_df = ranked_df.filter(col("_wins") == (col(CHANGE) == 1)).drop("_wins")
        return _apply_changes(
            silver, key_ranges, changes_df, change_log, staging_dir, inserts_df
        )


def merge_new_loads(
    bronze: Table, silver: Table, change_log: Table | None = None
) -> MergeReport:
    """Merge all rows added to bronze since the last checkpoint, regardless of feed or sale date."""
    checkpoint_table = _get_checkpoint_table(silver)
    checkpoint = (
        checkpoint_table.exists()
        and checkpoint_table.read().filter(col("bronze") == bronze.name).first()
    )
    last_write = bronze.last_write()
    new_partitions = bronze.partitions(checkpoint["last_write"] if checkpoint else "")
    if silver.exists() and not new_partitions:
        return MergeReport(0, 0, ())
    report = merge_delivery(silver, read_partitions(bronze, new_partitions), change_log)
    save_merge_checkpoint(silver, bronze, last_write)
    return report


def save_merge_checkpoint(silver: Table, bronze: Table, last_write: str) -> None:
    """Record the last bronze write included in silver, as the checkpoint for `merge_new_loads`."""
    checkpoint = {"bronze": bronze.name, "last_write": last_write}
    _get_checkpoint_table(silver).replace(
        create_report_df(silver.spark, [checkpoint], "bronze string, last_write string")
    )


def log_rebuild(change_log: Table, sales_df: DataFrame) -> None:
    """Record that silver is being rebuilt with the schema of `sales_df`, so gold must be rebuilt too."""
    schema = _with_change_sign(sales_df, REBUILT).schema.toNullable().toDDL()
    change_log.replace(create_report_df(change_log.spark, [{CHANGE: REBUILT}], schema))


def sync_replaced_date(
    bronze: Table, silver: Table, sale_date: date, change_log: Table | None = None
) -> MergeReport:
    """Update silver to match a full rebuild after the bronze rows for `sale_date` were replaced.

    A transaction added to that date moves there if it outranks the existing row. One removed from
    that date falls back to its highest-precedence remaining row on any date, or is deleted if none remains.
    """
    key_ranges = KeyRanges(silver)
    existing_df = drop_partition_column(
        filter_by_date(prune_partitions(silver.read(), sale_date, sale_date), sale_date)
    )
    with work_folder(silver.spark, "replaced_date") as staging_dir:
        batch_df = filter_by_date(
            prune_partitions(bronze.read(), sale_date, sale_date), sale_date
        )
        staged_batch = stage(build_silver_sales(batch_df), staging_dir / "arrivals")
        # Deduplication may read its input several times, so materialize the lookup results first.
        other_dates_df = key_ranges.rows_of(
            staged_batch, staging_dir / "suspects"
        ).filter(~is_true(col("sale_date") == sale_date))
        matched_df = stage(other_dates_df, staging_dir / "rivals").rows
        candidates_df = staged_batch.rows.unionByName(matched_df)

        removed_keys_df = join_on_keys(
            existing_df.select(KEY),
            staged_batch.rows,
            [KEY],
            "left_anti",
            null_matches=True,
        )
        staged_removed_keys = stage(removed_keys_df, staging_dir / "withdrawn")
        if staged_removed_keys.row_count:
            staged_fallback = stage(
                KeyRanges(bronze).rows_of(staged_removed_keys, staging_dir / "sought"),
                staging_dir / "remaining",
            )
            candidates_df = candidates_df.unionByName(
                build_silver_sales(staged_fallback.rows)
            )
        rebuilt_df = deduplicate_transactions(
            candidates_df, get_precedence_columns(candidates_df)
        )
        return _apply_changes(
            silver,
            key_ranges,
            _compute_changes(existing_df.unionByName(matched_df), rebuilt_df),
            change_log,
            staging_dir,
        )


def backfill(
    bronze: Table | DataFrame,
    silver: Table,
    start_date: date,
    end_date: date,
    change_log: Table | None = None,
) -> MergeReport:
    """Rebuild the sale dates from `start_date` to `end_date` (inclusive) from bronze.

    Rows in the range match a full rebuild exactly. Rows outside it are kept, unless their
    transaction has moved into the range.
    """
    if start_date > end_date:
        raise ValueError(f"The range from {start_date} to {end_date} is empty")
    bronze_df = bronze.read() if isinstance(bronze, Table) else bronze
    in_range = col("sale_date").between(start_date, end_date)
    # The latest date takes precedence, so rows before the range cannot affect its contents.
    source_df = prune_partitions(bronze_df, start_date).filter(
        col("sale_date") >= start_date.isoformat()
    )

    key_ranges = KeyRanges(silver)
    with work_folder(silver.spark, "backfill") as staging_dir:
        staged_backfill = stage(
            build_silver_sales(source_df).filter(in_range), staging_dir / "fresh"
        )
        existing_df = drop_partition_column(
            prune_partitions(silver.read(), start_date, end_date).filter(in_range)
        )
        stale_df = existing_df.unionByName(
            key_ranges.rows_of(staged_backfill, staging_dir / "rivals").filter(
                ~is_true(in_range)
            )
        )
        return _apply_changes(
            silver,
            key_ranges,
            _compute_changes(stale_df, staged_backfill.rows),
            change_log,
            staging_dir,
        )


def preview_changes(history_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the inserts and updates a batch would apply to silver built from `history_df`, one per transaction.

    `history_df` may be bronze or silver itself. Rows resent with unchanged business columns are omitted.
    """
    precedence_columns = get_precedence_columns(batch_df)
    last_business_index = max(
        precedence_columns.index(name) for name in BUSINESS_COLUMNS
    )
    version = struct(*precedence_columns[: last_business_index + 1])

    existing_df = cleanse_sales(history_df)
    incoming_df = cleanse_sales(batch_df)
    if fits_broadcast(batch_df.count()):
        incoming_keys_df = broadcast(incoming_df.select(KEY))
        existing_df = join_on_keys(
            existing_df, incoming_keys_df, [KEY], "left_semi", null_matches=True
        )
    versions_df = existing_df.select(KEY, version.alias("old")).unionByName(
        incoming_df.select(KEY, version.alias("new")), allowMissingColumns=True
    )

    old, new = col("old"), col("new")
    has_changed = struct(*(old[name] for name in BUSINESS_COLUMNS)) != struct(
        *(new[name] for name in BUSINESS_COLUMNS)
    )
    return (
        versions_df.groupBy(KEY)
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .filter(old.isNull() | ((new > old) & has_changed))
        .select(
            KEY,
            when(old.isNull(), "insert").otherwise("update").alias("change_type"),
            *(
                col(side)[name].alias(f"{side}_{name}")
                for name in ("sale_date", "quantity", "sale_amount")
                for side in ("old", "new")
            ),
        )
    )


def _get_checkpoint_table(silver: Table) -> Table:
    return silver.side_table("progress")


def _with_change_sign(df: DataFrame, sign: int) -> DataFrame:
    return df.withColumn(CHANGE, lit(sign))


def _compute_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the signed changes that turn `old_df` into `new_df`. Rows present in both cancel out."""
    combined_df = _with_change_sign(old_df, -1).unionByName(
        _with_change_sign(new_df, 1)
    )
    net_changes_df = combined_df.groupBy(*old_df.columns).agg(
        F.sum(CHANGE).cast("int").alias(CHANGE)
    )
    return net_changes_df.filter(col(CHANGE) != 0)


def _apply_changes(
    silver: Table,
    key_ranges: KeyRanges,
    changes_df: DataFrame,
    change_log: Table | None,
    staging_dir: StoragePath,
    inserts_df: DataFrame | None = None,
) -> MergeReport:
    """Apply the signed `changes_df` and add `inserts_df`, the already staged rows of new transactions."""
    existing_df, grain = read_by_date(silver)
    changes_df, change_count, metrics = stage(
        changes_df,
        staging_dir / "changes",
        added=count_if(col(CHANGE) > 0),
        partitions=collect_set(grain.partition(changes_df)),
    )
    added_count = metrics["added"]
    partitions = sorted(metrics["partitions"])
    if inserts_df is not None:
        daily_counts_df = inserts_df.groupBy("sale_date").count()
        insert_count, insert_partitions = daily_counts_df.agg(
            F.sum("count"), collect_set(grain.partition(daily_counts_df))
        ).first()
        if insert_count:
            changes_df = changes_df.unionByName(_with_change_sign(inserts_df, 1))
            change_count = change_count + insert_count
            added_count = added_count + insert_count
            partitions = sorted({*partitions, *insert_partitions})
    report = MergeReport(added_count, change_count - added_count, tuple(partitions))
    if not change_count:
        return report
    if change_log is not None:
        # Log before the rewrite: a change logged twice only causes an extra recomputation in gold,
        # while one applied but never logged would leave gold incorrect.
        change_log.append(changes_df)

    affected_df = existing_df.filter(col(grain.column).isin(partitions))
    merged_df = _with_changes(affected_df, changes_df, grain, report.rows_removed)
    silver.replace_partitions(merged_df, grain.column, partitions)
    key_ranges.note_added(changes_df.filter(col(CHANGE) > 0))
    logger.info("Changed %s: %s", silver.name, report)
    return report


def _with_changes(
    existing_df: DataFrame, changes_df: DataFrame, grain: Grain, delete_count: int
) -> DataFrame:
    """Return `existing_df` with the deletes and inserts applied, clustered by partition."""
    is_insert = col(CHANGE) > 0
    row_keys = [KEY, "sale_date"]
    if fits_broadcast(delete_count):
        # The retained rows are already clustered, so they are rewritten without a shuffle.
        deleted_keys_df = broadcast(changes_df.filter(~is_insert).select(*row_keys))
        retained_df = join_on_keys(
            existing_df, deleted_keys_df, row_keys, "left_anti", null_matches=True
        )
        return retained_df.unionByName(
            grain.arrange(changes_df.filter(is_insert).drop(CHANGE))
        )

    # A single shuffle co-locates each row with its changes and splits partitions into evenly sized files.
    labelled_df = changes_df.withColumn(grain.column, grain.partition(changes_df))
    repartitioned_df = (
        _with_change_sign(existing_df, 0)
        .unionByName(labelled_df)
        .repartitionByRange(grain.column, KEY)
    )
    is_deleted = F.min(CHANGE).over(Window.partitionBy(grain.column, *row_keys)) < 0
    return (
        repartitioned_df.withColumn("_stays", is_insert | ~is_deleted)
        .filter("_stays")
        .drop("_stays", CHANGE)
    )
