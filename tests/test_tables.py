from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, raise_error, when

from tests.comparison import assert_same_rows, values_of
from tests.inspection import SIMULATED_OUTAGE_MESSAGE, files_by_partition, stopped_at
from tests.samples import create_df
from tillbook.sources.storage import ManagedFolder, StoragePath, work_folder
from tillbook.sources.tables import MissingTableError, Table

SCHEMA = "n bigint, part string"


@pytest.fixture
def table(spark, warehouse):
    numbers_table = warehouse.table("numbers")
    numbers_table.replace(
        create_df(spark, SCHEMA, (1, "a"), (2, "b"), (3, "c")), "part"
    )
    return numbers_table


def test_unqualified_table_name_uses_default_database(spark, warehouse, table):
    assert table.name == f"{warehouse.database}.numbers"
    assert warehouse.table(table.name.upper()).read().count() == 3
    assert (
        spark.sql(f"SELECT sum(n) FROM {table.name} WHERE part > 'a'").first()[0] == 5
    )


def test_missing_tables_and_invalid_names_raise_clear_errors(warehouse):
    with pytest.raises(MissingTableError, match="nothing does not exist"):
        warehouse.table("nothing").read()
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.table("../elsewhere")


def test_replace_supports_self_overwrite_with_new_schema_and_partitioning(table):
    assert table.replace(table.read().selectExpr("n * 2 AS `twice n`")) == 3
    assert_same_rows(table.read(), [(2,), (4,), (6,)])


def test_replace_partitions_overwrites_only_target_partitions(spark, table):
    files_before = files_by_partition(table)
    updates_df = create_df(
        spark, "part string, n int", ("a", 10), ("it's 50% a/b=c", 4)
    )
    assert table.replace_partitions(updates_df, "part", ["a", "b"]) == 2
    assert_same_rows(table.read(), [(10, "a"), (3, "c"), (4, "it's 50% a/b=c")])
    assert files_by_partition(table)["c"] == files_before["c"]
    assert spark.sql(f"SHOW PARTITIONS {table.name}").count() == 3


def test_writes_reject_mismatched_schema_or_partitioning(spark, table):
    with pytest.raises(ValueError, match="has the columns"):
        table.replace_partitions(
            create_df(spark, "m bigint, part string", (1, "a")), "part"
        )
    with pytest.raises(ValueError, match="not partitioned by n"):
        table.replace_partitions(table.read(), "n")
    with pytest.raises(ValueError, match="is partitioned"):
        table.append(table.read())


@pytest.mark.parametrize("write", [Table.replace, Table.replace_partitions])
def test_task_failure_during_write_leaves_table_unchanged(spark, table, write):
    failing_expr = when(
        col("id") == 7, raise_error(SIMULATED_OUTAGE_MESSAGE)
    ).otherwise(col("id"))
    with pytest.raises(Exception, match=SIMULATED_OUTAGE_MESSAGE):
        write(
            table,
            spark.range(8).select(failing_expr.alias("n"), lit("a").alias("part")),
            "part",
        )
    assert values_of(table.read(), "n") == [1, 2, 3]


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError(SIMULATED_OUTAGE_MESSAGE)

    df = spark.range(1000, numPartitions=4).selectExpr(
        "id AS n", "string(id % 3) AS part"
    )
    assert table.replace(df.mapInArrow(fail_first_attempt, SCHEMA), "part") == 1000
    assert values_of(table.read(), "n") == list(range(1000))


def test_write_is_visible_only_after_commit(spark, warehouse, table):
    updates_df = create_df(spark, SCHEMA, (10, "a"), (20, "b"))
    with stopped_at(StoragePath, "write_note"):
        table.replace_partitions(updates_df, "part")
    assert values_of(warehouse.table("numbers").read(), "n") == [1, 2, 3]

    with stopped_at(Table, "_repoint_partitions"):
        table.replace_partitions(updates_df, "part")
    assert values_of(warehouse.table("numbers").read(), "n") == [3, 10, 20]


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_readers_never_see_empty_table_during_overwrite(
    spark, table, monkeypatch, partition_by
):
    original_sql, snapshots = spark.sql, []

    def run_sql_and_snapshot(statement):
        result = original_sql(statement)
        table_exists = spark.catalog.tableExists(table.name)
        snapshots.append(
            values_of(spark.table(table.name), "n") if table_exists else None
        )
        return result

    monkeypatch.setattr(spark, "sql", run_sql_and_snapshot)
    evolved_schema = "n bigint, part string, more int"
    table.replace(create_df(spark, evolved_schema, (4, "a", 0)), partition_by)
    assert (
        all(snapshot in ([1, 2, 3], [4], None) for snapshot in snapshots)
        and snapshots.count(None) == 1
    )

    snapshots.clear()
    table.replace(create_df(spark, evolved_schema, (5, "a", 0)), partition_by)
    table.replace(create_df(spark, evolved_schema, (6, "b", 0)), partition_by)
    if partition_by:
        table.replace_partitions(
            create_df(spark, evolved_schema, (6, "b", 1)), partition_by
        )
    assert all(snapshots) and snapshots[-1] == [6]


def test_table_missing_from_catalog_is_recovered_from_storage(spark, warehouse, table):
    table.replace_partitions(create_df(spark, SCHEMA, (10, "a")), "part", ["b"])
    spark.sql(f"DROP TABLE {table.name}")
    assert_same_rows(warehouse.table("numbers").read(), [(10, "a"), (3, "c")])


def test_catalog_tables_not_owned_by_warehouse_are_read_only(spark, warehouse, table):
    spark.range(2).write.saveAsTable(f"{warehouse.database}.theirs")
    managed_table = warehouse.table("theirs")
    with pytest.raises(ValueError, match="not an external table"):
        managed_table.replace(spark.range(1))
    with pytest.raises(ValueError, match="not stored under"):
        managed_table.append(spark.range(1))
    assert managed_table.read().count() == 2


def test_append_creates_table_then_adds_rows(spark, warehouse):
    log_table = warehouse.table("log")
    assert [log_table.append(spark.range(count)) for count in (0, 2, 1)] == [0, 2, 1]
    assert values_of(log_table.read(), "id") == [0, 0, 1]


def test_writer_cleans_up_own_superseded_folders_and_only_lists_others(
    spark, warehouse, table
):
    writer = warehouse.table("numbers")
    for number in range(5):
        writer.replace_partitions(create_df(spark, SCHEMA, (number, "a")), "part")
    superseded_folders = [Path(folder) for folder in writer.superseded_folders()]
    assert [(folder.parent.name[:8], folder.name) for folder in superseded_folders] == [
        ("00000001", "part=a"),
        ("00000005", "part=a"),
    ]
    assert values_of(writer.read(), "n") == [2, 3, 4]


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(StoragePath(spark, str(tmp_path)))
    with work_folder(spark, "trial") as work_dir:
        (work_dir / "note").write_note("é")
        assert (work_dir / "note").read_note() == "é"
    assert not work_dir.exists()
