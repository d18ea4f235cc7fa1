"""Check that larger extracts use more tasks, not larger ones, regardless of initial session config."""

import pyarrow.parquet as pq
import pytest

from tests.inspection import largest_task_share
from tests.samples import create_bronze_df, sale
from tillbook.queries import duplicates
from tillbook.session import temporary_settings

SALES_ROW_COUNT = 20_000


@pytest.fixture
def large_extract(spark, tmp_path, monkeypatch):
    """Yield a sales directory spanning many input splits, with the session configured for one task."""
    arrow_table = create_bronze_df(spark, *map(sale, range(SALES_ROW_COUNT))).toArrow()
    pq.write_table(arrow_table, tmp_path / "bronze_sales.parquet", row_group_size=500)
    monkeypatch.setattr("tillbook.session.SPLIT_BYTES", 16_000, raising=False)
    single_task_config = {
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.files.openCostInBytes": "4m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.shuffle.partitions": "1",
    }
    with temporary_settings(spark, single_task_config):
        yield str(tmp_path)


def test_duplicate_summary_distributes_large_extract_across_tasks(spark, large_extract):
    summary_df = duplicates.duplicate_summary(spark, large_extract)
    assert largest_task_share(spark.read.parquet(*summary_df.inputFiles())) < 0.25
    unique_keys = dict(summary_df.select("key_name", "unique_keys").collect())
    assert unique_keys == {
        "transaction": SALES_ROW_COUNT,
        "customer_date": 1,
        "whole_row": SALES_ROW_COUNT,
    }


def test_deduplication_distributes_large_extract_across_tasks(spark, large_extract):
    deduplicated_df = duplicates.dedup_any(spark, large_extract)
    assert largest_task_share(deduplicated_df) < 0.25
    assert deduplicated_df.count() == SALES_ROW_COUNT
