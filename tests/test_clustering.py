import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.inspection import stopped_at
from tests.samples import create_bronze_df, generate_dirty_sales
from tillbook.plans.clustering import LOOKUP_COLUMNS, cluster_table
from tillbook.queries import layers
from tillbook.queries import shared_sql as sql


def test_clustering_balances_files_and_enables_data_skipping(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    clustered_df = layers.cluster_silver(spark, data_dir)
    expected_sql = f"SELECT {sql.SALE_COLUMNS}, ingestion_timestamp FROM {sql.silver()}"
    assert_matches_sql(clustered_df.drop("file_name"), data_dir, expected_sql)

    pdf = clustered_df.toArrow().to_pandas(date_as_object=False)
    by_file = pdf.groupby("file_name")
    assert len(by_file) == 64 and by_file.size().max() < 1.5 * by_file.size().mean()
    for column in LOOKUP_COLUMNS:
        mins, maxes = by_file[column].min(), by_file[column].max()
        scan_ratios = [
            ((mins <= value) & (value <= maxes)).mean()
            for value in pdf[column].dropna().unique()
        ]
        assert sum(scan_ratios) / len(scan_ratios) < 0.4


@pytest.mark.parametrize("count", [0, 3, 200])
def test_clustering_preserves_rows_and_keeps_old_files_on_failure(
    spark, warehouse, count
):
    rows = generate_dirty_sales(seed=26, count=count)
    table = warehouse.table("sales")
    table.replace(create_bronze_df(spark, *rows))
    original_files = table.read().inputFiles()
    with stopped_at(table, "_save"):
        cluster_table(table, table, ["region"], files=4)
    assert table.read().inputFiles() == original_files

    assert cluster_table(table, table, ["region", "tax_rate"], files=6) == len(rows)
    assert_same_rows(table.read(), rows)
