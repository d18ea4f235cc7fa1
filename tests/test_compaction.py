from pyspark.sql.functions import lit

from tests.comparison import assert_same_rows, values_of
from tests.inspection import files_by_partition, stopped_at
from tests.samples import create_bronze_df, generate_dirty_sales
from tillbook.plans.compaction import compact_table, compact_loads, get_partition_stats
from tillbook.sources.partitioning import (
    write_by_load_day,
    write_load,
    drop_partition_column,
)


def test_compaction_preserves_rows_and_keeps_old_files_on_failure(spark, warehouse):
    rows = generate_dirty_sales(seed=14, count=300)
    bronze = warehouse.table("bronze")
    write_by_load_day(bronze, create_bronze_df(spark, *rows))
    small_files = files_by_partition(bronze)
    assert len(small_files) > 40

    with stopped_at(bronze, "_save"):
        compact_table(bronze)
    assert files_by_partition(bronze) == small_files

    assert compact_table(bronze) == len(rows)
    assert_same_rows(drop_partition_column(bronze.read()), rows)
    assert set(values_of(get_partition_stats(bronze), "file_count")) == {1}


def test_splits_month_partition_exceeding_target_file_size(spark, warehouse):
    bronze = warehouse.table("bronze")
    month_df = spark.range(100_000, numPartitions=16).withColumn(
        "sale_date", lit("2024-01-15")
    )
    bronze.replace(month_df)
    assert compact_table(bronze, target_file_bytes=200_000) == 100_000
    assert 1 < len(files_by_partition(bronze)["2024-01"]) < 16


def test_rewriting_latest_load_is_idempotent_after_compacting_older_loads(
    spark, warehouse
):
    loads = [generate_dirty_sales(seed, count=20) for seed in range(4)]
    bronze = warehouse.table("bronze")
    for batch_id, rows in enumerate(loads):
        write_load(bronze, create_bronze_df(spark, *rows), f"batch-{batch_id}")

    assert compact_loads(bronze) == sum(map(len, loads[:3]))
    write_load(bronze, create_bronze_df(spark, *loads[3]), "batch-3")
    assert sorted(files_by_partition(bronze)) == ["batch-3", "settled"]
    assert_same_rows(drop_partition_column(bronze.read()), sum(loads, []))
