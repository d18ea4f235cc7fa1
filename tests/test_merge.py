from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests import brute_force
from tests.comparison import assert_same_rows, values_of
from tests.inspection import files_by_partition, stopped_at
from tests.samples import create_bronze_df, day, generate_dirty_sales, sale
from tillbook.operators.imputation import fill_missing
from tillbook.operators.summaries import daily_summary
from tillbook.plans import dead_letters
from tillbook.plans.etl import replace_sale_date
from tillbook.plans.gold import get_gold_tables, write_gold
from tillbook.plans.key_ranges import KeyRanges
from tillbook.plans.merge import MergeReport, backfill, merge_delivery, preview_changes
from tillbook.plans.silver import build_silver_sales, write_silver
from tillbook.sources.partitioning import (
    Grain,
    replace_date,
    replace_loads,
    write_by_date,
    drop_partition_column,
)
from tillbook.sources.staging import stage
from tillbook.sources.storage import work_folder

NO_CHANGE = MergeReport(0, 0, ())


@pytest.fixture
def silver(warehouse):
    return warehouse.table("silver")


def assert_table_matches(table, expected):
    assert_same_rows(drop_partition_column(table.read()), expected)


def test_incremental_merges_match_full_rebuild(spark, silver, either_join):
    batches = [generate_dirty_sales(seed, count=80) for seed in range(3)]
    for rows in batches:
        merge_delivery(silver, create_bronze_df(spark, *rows), grain=Grain.MONTH)
    assert_table_matches(silver, brute_force.build_silver(sum(batches, [])))
    assert merge_delivery(silver, create_bronze_df(spark, *batches[1])) == NO_CHANGE


def test_sale_date_change_drops_empty_partition_and_leaves_others_unchanged(
    spark, silver
):
    existing_rows = [
        sale(1, "2024-01-10"),
        sale(2, "2024-01-11"),
        sale(3, "2024-01-12"),
    ]
    write_silver(create_bronze_df(spark, *existing_rows), silver)
    files_before = files_by_partition(silver)

    incoming_rows = [
        sale(1),
        sale(2, "2024-01-09"),
        sale(3, sale_amount="-1.00"),
        existing_rows[2],
    ]
    report = merge_delivery(silver, create_bronze_df(spark, *incoming_rows))

    assert report == MergeReport(1, 1, ("2024-01-10", "2024-01-15"))
    files_after = files_by_partition(silver)
    assert sorted(files_after) == ["2024-01-11", "2024-01-12", "2024-01-15"]
    assert all(
        files_after[partition] == files_before[partition]
        for partition in ("2024-01-11", "2024-01-12")
    )


def test_new_sales_are_staged_once_and_still_counted_and_logged(
    spark, warehouse, silver, monkeypatch
):
    existing_rows = [sale(1), sale(2), sale(None)]
    change_log = warehouse.table("log")
    stage_results = []
    new_rows = [sale(n, "2024-01-16") for n in range(5000, 5100)]
    incoming_rows = [sale(1, quantity=2), sale(2), sale(None, "2024-01-01"), *new_rows]
    write_silver(create_bronze_df(spark, *existing_rows), silver)

    def stage_spy(*args, **kwargs):
        stage_results.append(stage(*args, **kwargs))
        return stage_results[-1]

    monkeypatch.setattr("tillbook.plans.merge.stage", stage_spy)
    report = merge_delivery(silver, create_bronze_df(spark, *incoming_rows), change_log)
    assert sum(result.row_count >= len(new_rows) for result in stage_results) == 1
    assert report == MergeReport(101, 1, ("2024-01-15", "2024-01-16"))
    assert values_of(change_log.read(), "change") == [-1] + [1] * 101
    assert_table_matches(
        silver, brute_force.build_silver(existing_rows + incoming_rows)
    )


def test_interrupted_merge_leaves_table_unchanged_and_can_be_retried(spark, silver):
    existing_rows = generate_dirty_sales(seed=7, count=60)
    incoming_rows = generate_dirty_sales(seed=8, count=60)
    write_silver(create_bronze_df(spark, *existing_rows), silver)
    with stopped_at(silver, "_save"):
        merge_delivery(silver, create_bronze_df(spark, *incoming_rows))
    assert_table_matches(silver, brute_force.build_silver(existing_rows))
    merge_delivery(silver, create_bronze_df(spark, *incoming_rows))
    assert_table_matches(
        silver, brute_force.build_silver(existing_rows + incoming_rows)
    )


def test_merge_prunes_partitions_by_transaction_id_range(
    spark, silver, shuffled_joins, monkeypatch
):
    monkeypatch.setattr("tillbook.plans.key_ranges.MAX_ADDITIONS", 2)
    existing_rows = [sale(n, f"2024-01-0{1 + n // 700}") for n in range(2800)]
    write_silver(create_bronze_df(spark, *existing_rows), silver)
    merge_delivery(silver, create_bronze_df(spark, sale(5000), sale(701)))
    replace_date(
        silver,
        build_silver_sales(create_bronze_df(spark, sale(6000, "2024-01-09"))),
        day("2024-01-09"),
    )

    def get_scanned_days(*transaction_ids):
        with work_folder(spark, "trial") as work_dir:
            staged_sales = stage(
                create_bronze_df(spark, *map(sale, transaction_ids)),
                work_dir / "wanted",
            )
            paths = (
                KeyRanges(silver).rows_of(staged_sales, work_dir / "found").inputFiles()
            )
        return {path.split("/")[-2][-2:] for path in paths if "sale_day=" in path}

    assert get_scanned_days(2800, 9000, None) == set()
    assert get_scanned_days(699, 5000, 6000) == {"01", "15", "09"}

    # Deliberately corrupt this partition's files so that any scan of it would fail.
    for path in files_by_partition(silver)["2024-01-03"]:
        Path(urlparse(path).path).write_text("not Parquet")
    assert (
        merge_delivery(
            silver, create_bronze_df(spark, sale(1), sale(2799), sale(7000))
        ).rows_added
        == 3
    )


@pytest.mark.parametrize("grain", Grain)
def test_replace_sale_date_propagates_to_silver_and_gold_after_interruption(
    spark, warehouse, silver, grain
):
    existing_rows = generate_dirty_sales(23, count=400, transactions=150)
    incoming_rows = generate_dirty_sales(24, 150, transactions=200)
    bronze = warehouse.table("bronze")
    gold = get_gold_tables(warehouse, ["daily"])
    replace_loads(bronze, create_bronze_df(spark, *existing_rows), grain)
    write_silver(bronze.read(), silver, grain)
    write_gold(silver, gold)

    def replace_day():
        tables = bronze, silver, gold, warehouse.table("log")
        return replace_sale_date(
            create_bronze_df(spark, *incoming_rows), day("2024-01-15"), *tables
        )

    with stopped_at(silver, "_save"):
        replace_day()
    assert replace_day() != NO_CHANGE and replace_day() == NO_CHANGE
    retained_rows = [row for row in existing_rows if row["sale_date"] != "2024-01-15"]
    assert_table_matches(
        silver,
        brute_force.build_silver(
            retained_rows + [r for r in incoming_rows if r["sale_date"] == "2024-01-15"]
        ),
    )
    assert_same_rows(gold["daily"].read(), daily_summary(silver.read()))


@pytest.mark.parametrize("grain", Grain)
def test_backfill_rebuilds_date_range_without_duplicate_transactions(
    spark, warehouse, silver, grain
):
    rows = generate_dirty_sales(seed=9, count=500, transactions=250)
    start_date = day("2023-12-31")
    end_date = day("2024-01-01")
    bronze = warehouse.table("bronze")
    write_by_date(bronze, create_bronze_df(spark, *rows), Grain.MONTH)
    write_silver(create_bronze_df(spark, *rows[:250]), silver, grain)
    backfill(bronze, silver, start_date, end_date)

    def is_in_range(row):
        return (
            row["sale_date"] is not None and start_date <= row["sale_date"] <= end_date
        )

    out_of_range_by_id = {
        r["transaction_id"]: r
        for r in brute_force.build_silver(rows[:250])
        if not is_in_range(r)
    }
    backfilled_by_id = {
        r["transaction_id"]: r for r in brute_force.build_silver(rows) if is_in_range(r)
    }
    assert out_of_range_by_id.keys() & backfilled_by_id.keys()
    assert_table_matches(silver, (out_of_range_by_id | backfilled_by_id).values())
    assert backfill(bronze, silver, start_date, end_date) == NO_CHANGE
    with pytest.raises(ValueError, match="is empty"):
        backfill(bronze, silver, end_date, start_date)


def test_preview_lists_inserts_and_updates_but_not_unchanged_rows(spark, either_join):
    later_ingestion = {"ingestion_timestamp": "2024-01-20"}
    history_df = create_bronze_df(
        spark, sale(1), sale(2), sale(3), sale(None), sale(5, quantity=None)
    )
    incoming_df = create_bronze_df(
        spark,
        sale(1, note="resent", **later_ingestion),
        sale(2, customer_id=None, **later_ingestion),
        sale(3, "2024-01-01", **later_ingestion),
        sale(None, quantity=2),
        sale(5, **later_ingestion),
    )
    changes_df = preview_changes(history_df, incoming_df)
    assert_same_rows(
        changes_df.select(
            "transaction_id", "change_type", "old_quantity", "new_quantity"
        ),
        [(2, "update", 1, 1), (None, "update", 1, 2), (5, "insert", None, 1)],
    )


def test_quarantine_accounts_for_every_row(spark, warehouse):
    rows = generate_dirty_sales(seed=10, count=200) + [
        sale(None, None, sale_amount=None, quantity=-1)
    ]
    accepted = warehouse.table("accepted")
    rejected = warehouse.table("rejected")
    for _ in range(2):
        counts = dead_letters.quarantine_invalid_rows(
            create_bronze_df(spark, *rows), accepted, rejected
        )

    assert sum(counts) == len(rows)
    assert_same_rows(accepted.read(), filter(brute_force.is_valid, rows))
    assert_same_rows(accepted.read().union(rejected.read().drop("failed_rules")), rows)
    assert "all_missing,quantity,sale_amount" in values_of(
        rejected.read(), "failed_rules"
    )


def test_replay_merges_repaired_rows_and_leaves_invalid_rows_unchanged(
    spark, warehouse, silver
):
    rows = generate_dirty_sales(seed=11, count=200)
    dead_letter_table = warehouse.table("rejected")
    write_silver(create_bronze_df(spark, *rows), silver)
    dead_letters.quarantine_invalid_rows(
        create_bronze_df(spark, *rows), warehouse.table("accepted"), dead_letter_table
    )

    def replay():
        return dead_letters.replay_dead_letters(
            dead_letter_table,
            silver,
            lambda invalid_df: fill_missing(invalid_df, constants={"quantity": 1}),
        )

    def repair_row(row):
        return row | {"quantity": 1} if row["quantity"] is None else row

    with stopped_at(dead_letter_table, "replace"):
        replay()
    assert [replay(), replay()] == [NO_CHANGE, NO_CHANGE]
    assert_table_matches(silver, brute_force.build_silver(list(map(repair_row, rows))))
    still_invalid_rows = [
        row for row in rows if not brute_force.is_valid(repair_row(row))
    ]
    assert_same_rows(dead_letter_table.read().drop("failed_rules"), still_invalid_rows)
