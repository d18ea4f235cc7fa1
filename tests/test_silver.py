from dataclasses import astuple
from decimal import Decimal

import pytest

from tests import brute_force
from tests.comparison import assert_same_rows, values_of
from tests.inspection import files_by_partition
from tests.samples import create_bronze_df, generate_dirty_sales, sale
from tillbook.plans import silver, validation
from tillbook.sources.partitioning import Grain, write_by_date, drop_partition_column
from tillbook.sources.tables import MissingTableError


def test_silver_matches_reference_implementation(spark, warehouse):
    rows = generate_dirty_sales(seed=5, count=600)
    bronze_table = warehouse.table("bronze")
    silver_table = warehouse.table("silver")
    write_by_date(bronze_table, create_bronze_df(spark, *rows), Grain.MONTH)
    report = silver.transform(bronze_table, silver_table, target_date="")

    expected = brute_force.build_silver(rows)
    valid_count = sum(map(brute_force.is_valid, rows))
    assert_same_rows(drop_partition_column(silver_table.read()), expected)
    assert set(files_by_partition(silver_table)) == {
        str(row["sale_date"] or "unknown") for row in expected
    }
    assert astuple(report) == (
        len(rows),
        valid_count,
        len(expected),
        valid_count - len(expected),
    )
    assert silver.compute_stage_counts(bronze_table.read()).first() == astuple(report)


@pytest.mark.parametrize(
    "columns", [["transaction_id"], ["sale_amount"], ["region", "sale_date"]]
)
def test_column_projection_matches_full_silver_rows(spark, columns):
    rows = generate_dirty_sales(seed=6, count=400, transactions=20)
    expected = [
        [row[name] for name in columns] for row in brute_force.build_silver(rows)
    ]
    assert_same_rows(
        silver.select_silver_columns(create_bronze_df(spark, *rows), columns), expected
    )


@pytest.mark.parametrize("grain", Grain)
def test_single_date_run_overwrites_only_target_date(spark, warehouse, grain):
    table = warehouse.table("silver")
    initial_rows = [sale(1, "2024-01-14"), sale(2), sale(3, None)]
    silver.transform(create_bronze_df(spark, *initial_rows), table, grain=grain)

    reloaded_df = create_bronze_df(
        spark, sale(4), sale(4), sale(4, "2024-01-16"), sale(5, quantity=-1)
    )
    assert astuple(silver.transform(reloaded_df, table, "2024-01-15")) == (3, 2, 1, 1)
    assert values_of(table.read(), "transaction_id") == [1, 3, 4]
    silver.transform(reloaded_df, table, "2024-01-14")
    assert values_of(table.read(), "transaction_id") == [3, 4]


@pytest.mark.parametrize(
    "target_date, strict, expected",
    [
        ("2024-01-14", True, (20, Decimal("0.05"), "PASS", "SUCCESS")),
        ("2024-01-15", False, (12, Decimal("0.3333"), "FAIL", "SUCCESS")),
        ("2024-01-15", True, (12, Decimal("0.3333"), "FAIL", "FAILED")),
        ("2030-01-01", True, (32, Decimal("0.1562"), "FAIL", "FAILED")),
    ],
)
def test_validation_checks_target_date_or_falls_back_to_all_rows(
    spark, warehouse, target_date, strict, expected
):
    rows = [sale(n, "2024-01-14", customer_id=n or None) for n in range(20)]
    rows += [sale(n, customer_id=n % 3 or None) for n in range(20, 32)]
    table = warehouse.table("silver")
    silver.write_silver(create_bronze_df(spark, *rows), table)
    result_df = validation.validate(table, target_date, strict).filter(
        "column_name = 'customer_id'"
    )
    assert (
        result_df.select(
            "records_checked", "null_percentage", "status", "run_status"
        ).first()
        == expected
    )


def test_validation_reports_reason_for_skipped_columns(spark):
    sales_df = create_bronze_df(spark, sale())
    result_columns = "null_count", "status", "reason", "run_status"
    missing_column_profile = validation.null_profile(
        sales_df.drop("product_id")
    ).select(*result_columns)
    skipped_row = (None, "SKIPPED", "no such column", "WARNING")
    assert_same_rows(
        missing_column_profile, [skipped_row] + [(0, "PASS", None, "WARNING")] * 4
    )
    empty_input_profile = validation.null_profile(sales_df.limit(0)).select(
        *result_columns
    )
    assert_same_rows(
        empty_input_profile, [(None, "SKIPPED", "no rows to check", "WARNING")] * 5
    )


def test_validation_raises_on_missing_table(warehouse):
    with pytest.raises(MissingTableError, match="silver does not exist"):
        validation.validate(warehouse.table("silver"))
