from tests.comparison import assert_same_rows
from tests.inspection import files_by_partition
from tests.samples import moment
from tillbook.plans.upsert import upsert, upsert_by_month

JANUARY, FEBRUARY, LATER = map(
    moment, ("2024-01-31 23:00", "2024-02-01 00:00", "2024-02-01 01:00")
)


def create_counts_df(spark, *rows):
    return spark.createDataFrame(list(rows), "hour timestamp, sales long")


def test_upsert_rewrites_only_affected_month_partitions(spark, warehouse):
    table = warehouse.table("hours")
    upsert_by_month(
        table,
        create_counts_df(spark, (JANUARY, 1), (FEBRUARY, 2), (LATER, 3), (None, 4)),
        ["hour"],
        "hour",
    )
    files_before = files_by_partition(table)
    upsert_by_month(
        table, create_counts_df(spark, (FEBRUARY, 5), (None, 6)), ["hour"], "hour"
    )
    files_after = files_by_partition(table)
    assert {
        month for month in files_after if files_after[month] != files_before[month]
    } == {"2024-02", "unknown"}
    assert_same_rows(
        table.read(),
        [
            (JANUARY, 1, "2024-01"),
            (FEBRUARY, 5, "2024-02"),
            (LATER, 3, "2024-02"),
            (None, 6, "unknown"),
        ],
    )


def test_empty_upsert_creates_missing_table_and_is_otherwise_noop(spark, warehouse):
    table = warehouse.table("hours")
    upsert_by_month(table, create_counts_df(spark), ["hour"], "hour")
    assert table.read().count() == 0
    upsert_by_month(table, create_counts_df(spark, (JANUARY, 1)), ["hour"], "hour")
    last_write = table.last_write()
    upsert_by_month(table, create_counts_df(spark), ["hour"], "hour")
    assert table.last_write() == last_write
    assert_same_rows(table.read(), [(JANUARY, 1, "2024-01")])


def test_upsert_by_month_preserves_rows_of_unpartitioned_table(spark, warehouse):
    table = warehouse.table("hours")
    upsert(table, create_counts_df(spark, (JANUARY, 1), (FEBRUARY, 2)), ["hour"])
    upsert_by_month(table, create_counts_df(spark, (FEBRUARY, 5)), ["hour"], "hour")
    assert_same_rows(table.read(), [(JANUARY, 1, "2024-01"), (FEBRUARY, 5, "2024-02")])
