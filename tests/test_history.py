from tests import brute_force
from tests.comparison import assert_same_rows
from tests.samples import create_bronze_df, generate_dirty_sales, moment, sale
from tillbook.plans.history import build_sale_versions, sales_as_of, write_versions
from tillbook.schema import SALES_COLUMNS


def test_as_of_snapshot_matches_silver_built_from_rows_ingested_by_cutoff(
    spark, warehouse
):
    rows = generate_dirty_sales(seed=25, count=400)
    versions_table = warehouse.table("versions")
    write_versions(create_bronze_df(spark, *rows), versions_table)
    for as_of in map(
        moment, ["2023-01-01", "2023-12-01", "2023-12-31 12:00", "2030-01-01"]
    ):
        expected = brute_force.build_silver(
            [row for row in rows if row["ingestion_timestamp"] <= as_of]
        )
        assert_same_rows(
            sales_as_of(versions_table, as_of),
            [[row[c] for c in SALES_COLUMNS] for row in expected],
        )


def test_new_version_is_created_only_when_current_record_changes(spark):
    changes = [
        {},
        {"note": "resent"},
        {"quantity": 2},
        {"quantity": -1},
        {"sale_date": "2023-01-01"},
        {},
    ]
    rows = [
        sale(ingestion_timestamp=f"2024-02-0{n}", **change)
        for n, change in enumerate(changes, 1)
    ]
    actual_df = build_sale_versions(create_bronze_df(spark, *rows)).selectExpr(
        "version_no", "quantity", "day(valid_from)", "day(valid_to)"
    )
    assert_same_rows(actual_df, [(1, 1, 1, 3), (2, 2, 3, 6), (3, 1, 6, None)])
