"""Test that large tables are counted and deduplicated in small tasks, even when scanned by one task."""

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.inspection import count_spark_jobs, largest_task_share, scan_stage_operators
from tests.samples import NAN, create_bronze_df, create_df, generate_dirty_sales, sale
from tillbook.operators import dedup, duplicates
from tillbook.operators.per_key import reduce_per_key
from tillbook.session import temporary_settings

PASSTHROUGH_OPERATORS = {"Scan", "ColumnarToRow", "Project", "Union"}


@pytest.fixture
def as_large_file(spark, tmp_path, monkeypatch):
    """Simulate a large Parquet file with one row group spanning many splits.

    The session uses one shuffle partition, so default shuffles add no parallelism either.
    """
    monkeypatch.setattr("tillbook.session.SPLIT_BYTES", 2000)

    def round_trip_parquet(df):
        path = tmp_path / "one row group.parquet"
        pq.write_table(df.toArrow(), path)
        return spark.read.parquet(str(path))

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield round_trip_parquet


@pytest.fixture
def skewed_sales(spark, monkeypatch):
    """Return dirty sales skewed by null IDs, one hot transaction ID and one heavily duplicated row."""
    monkeypatch.setattr("tillbook.operators.per_key.CROWDED_ROWS", 50)
    hot_key_rows = [sale(key, quantity=n % 90) for key in (None, 7) for n in range(400)]
    duplicate_rows = [sale(-1, tax_rate=NAN)] * 400 + [
        sale(-2, tax_rate=rate) for rate in (0.0, -0.0, NAN, -NAN)
    ]
    return create_bronze_df(
        spark, *generate_dirty_sales(seed=3, count=400), *hot_key_rows, *duplicate_rows
    )


def test_rare_keys_are_not_aggregated_in_scan_stage(spark, as_large_file):
    sales = as_large_file(create_bronze_df(spark, *map(sale, range(2000)), sale(0)))
    assert (
        count_spark_jobs(
            spark, lambda: duplicates.duplicate_summary(sales, sales.columns)
        )
        == 0
    )
    summary = duplicates.duplicate_summary(sales, sales.columns)
    assert {"Scan"} <= scan_stage_operators(summary) <= PASSTHROUGH_OPERATORS
    assert_same_rows(summary, [(2001, 2000, 1, 1, 100 / 2001)])


def test_hot_keys_are_pre_aggregated_before_final_reduce(skewed_sales, as_large_file):
    inputs = []

    def combine(df):
        inputs.append(df)
        return df.distinct()

    reduce_per_key(
        as_large_file(skewed_sales).select("transaction_id"),
        ["transaction_id"],
        combine,
    )
    assert (
        inputs[-1].filter("transaction_id IS NULL OR transaction_id IN (7, -1)").count()
        == 3
    )
    assert largest_task_share(inputs[-1]) < 0.25


@pytest.mark.parametrize(
    "keys", [["transaction_id"], ["customer_id", "sale_date"], None]
)
@pytest.mark.parametrize(
    "count", [duplicates.duplicate_summary, duplicates.tag_duplicates]
)
def test_duplicate_counts_match_for_large_and_small_tables(
    skewed_sales, as_large_file, count, keys
):
    keys = keys or skewed_sales.columns
    assert_same_rows(
        count(as_large_file(skewed_sales), keys), count(skewed_sales, keys)
    )


@pytest.mark.parametrize("key", ["collate(name, 'UTF8_LCASE')", "map(lower(name), 1)"])
def test_large_table_supports_collated_and_map_keys_with_dotted_names(
    spark, as_large_file, monkeypatch, key
):
    monkeypatch.setattr("tillbook.operators.per_key.CROWDED_ROWS", 50)
    names = ["north"] * 99 + ["NORTH", *map(str, range(900))]
    df = as_large_file(create_df(spark, "name string", *zip(names))).selectExpr(
        f"{key} AS `the.key`"
    )
    assert_same_rows(
        duplicates.duplicate_summary(df, ["the.key"]), [(1000, 901, 1, 99, 9.9)]
    )


@pytest.mark.parametrize("columns", ["*", "transaction_id"])
def test_rare_keys_are_not_ranked_in_scan_stage(spark, as_large_file, columns):
    sales = as_large_file(create_bronze_df(spark, *map(sale, range(2000)), sale(0)))
    deduped_df = dedup.deduplicate_transactions(sales.select(columns))
    assert {"Scan"} <= scan_stage_operators(deduped_df) <= PASSTHROUGH_OPERATORS
    assert largest_task_share(deduped_df) < 0.25
    assert deduped_df.count() == 2000


@pytest.mark.parametrize("keys", [["transaction_id"], ["customer_id", "tax_rate"]])
@pytest.mark.parametrize("keep", ["latest", "earliest"])
def test_deduplication_matches_for_large_and_small_tables(
    skewed_sales, as_large_file, keys, keep
):
    deduped_df = dedup.deduplicate(
        as_large_file(skewed_sales), keys, "ingestion_timestamp", keep
    )
    assert_same_rows(
        deduped_df, dedup.deduplicate(skewed_sales, keys, "ingestion_timestamp", keep)
    )
