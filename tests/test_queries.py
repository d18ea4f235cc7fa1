"""Test each built-in query against its reference SQL."""

import inspect
import json
import math
import random
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pyarrow.parquet as parquet
import pytest

from tests.comparison import assert_matches_sql, rows_of
from tests.samples import (
    CSV_HEADER,
    NAN,
    create_bronze_df,
    day,
    create_df,
    generate_dirty_sales,
    moment,
)
from tillbook.queries import duplicates, ingestion, layers
from tillbook.queries import shared_sql as sql
from tillbook.queries.catalogue import all_queries
from tillbook.schema import SALES_COLUMNS
from tillbook.sources.datasets import DATASET_SCHEMAS, read_dataset

SQL = {
    name: statement
    for name, query in all_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def generate_dirty_files():
    """Yield synthetic landing files in each format, including hidden, duplicate and truncated files."""
    for index, modified_at in enumerate(
        ["2024-01-01", "2024-01-08", "2024-01-15", "2024-01-16"]
    ):
        records = [
            {name: row[name] for name in SALES_COLUMNS}
            for row in generate_dirty_sales(index, 40)
        ]
        lines = [
            ["" if value is None else str(value) for value in r.values()]
            for r in records
        ]
        reordered = [fields[:index:-1] for fields in (SALES_COLUMNS, *lines)]
        csv_content = "\r\n".join(
            [CSV_HEADER, *map(",".join, lines), "", CSV_HEADER, "cut,off"]
        )
        file_contents = {
            f"raw/{index}/a.csv": csv_content,
            f"raw/{index}/again.csv": csv_content,
            f"raw/_{index}/.blank_first.csv": "\n"
            + "\n".join(map(",".join, lines[:9])),
            f"raw/{index}/_b.json": json.dumps(records[0], default=float),
            f"exports/.{index}.json": json.dumps(records[:2], default=float),
            f"franchise/_{index}.csv": "\n" * (index % 2)
            + "\n".join(map(",".join, reordered[:3])),
            f"raw/{index}/a.json": "\n".join(
                json.dumps(r, default=float) for r in records
            )[:-5],
            f"exports/{index}.json": json.dumps(records, default=float, indent=1),
            f"franchise/{index}.csv": "\n".join(map(",".join, reordered)),
        }
        yield from (
            (key, moment(modified_at), text) for key, text in file_contents.items()
        )


def generate_dirty_order_lines(spark):
    column_values = {
        "l_orderkey bigint": range(40),
        "l_linenumber int": [None, 1, 2],
        "l_shipdate timestamp_ntz": [
            None,
            *map(moment, ["1996-01-01", "1996-01-01 23:00", "1996-12-31"]),
        ],
        "l_extendedprice double": [None, NAN, math.inf, 0.0, 2.5, 2.5, 7.0, 7.0],
        "l_quantity double": [None, NAN, math.inf, -1.0, 0.0, 1.0, 1.0, 3.0],
        "l_partkey bigint": [None, 5, 6],
        "l_returnflag string": [None, "", "A", "r"],
    }
    choice = random.Random(0).choice
    return create_df(
        spark,
        ", ".join(column_values),
        *(tuple(map(choice, column_values.values())) for _ in range(900)),
    )


@pytest.fixture(scope="module")
def messy_dir(spark, tmp_path_factory):
    """Write Parquet extracts in which nearly every row is tied, duplicated or has a null key."""
    output_dir = tmp_path_factory.mktemp("extracts")
    updated_at = moment("2023-01-01")
    rows_by_table = {
        "landing_files": generate_dirty_files(),
        "delivery_slips": [(1, day("2024-01-15"), 100)] * 2
        + [(2, day("2020-01-01"), 0), (3, None, 5)],
        "customer_dim": [
            (1, "a", None, None),
            (1, "A", "North", updated_at),
            (None, None, None, None),
        ],
        "product_dim": [
            (100, "a", "Toys", Decimal(5), updated_at),
            (100, "a", None, None, updated_at),
        ]
        * 2,
        "store_dim": [
            (7, "North", "a", None),
            (7, "East", "a", updated_at),
            (9, None, None, None),
        ],
    }
    tables = {
        name: create_df(spark, DATASET_SCHEMAS[name], *rows)
        for name, rows in rows_by_table.items()
    }
    tables["bronze_sales"] = create_bronze_df(
        spark, *generate_dirty_sales(21, count=900, transactions=300)
    )
    tables["incoming_sales"] = create_bronze_df(
        spark, *generate_dirty_sales(22, count=200, transactions=400)
    )
    tables["orders"] = create_df(
        spark, "o_orderkey bigint, o_custkey bigint", (1, 10), (2, None), (3, 10)
    )
    tables["lineitem"] = generate_dirty_order_lines(spark)
    for name, df in tables.items():
        parquet.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return output_dir


@pytest.fixture(scope="module", params=["extracts", "messy"])
def data_dir(request, data_root):
    if request.param == "messy":
        return str(request.getfixturevalue("messy_dir"))
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since each small query uses only one core."""

    def compare(name):
        assert_matches_sql(
            all_queries()[name](spark.newSession(), data_dir), data_dir, SQL[name]
        )

    selected_tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(compare, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_dedup_any_keeps_one_intact_source_row_per_transaction(spark, data_dir):
    deduped_df = duplicates.dedup_any(spark, data_dir)
    assert deduped_df.exceptAll(read_dataset(spark, data_dir, "bronze_sales")).isEmpty()
    statement = "SELECT DISTINCT transaction_id FROM bronze_sales"
    assert_matches_sql(deduped_df.select("transaction_id"), data_dir, statement)


def test_ingest_metrics_match_reference_sql_excluding_timings(spark, data_dir):
    metrics = ingestion.ingest_metrics(spark, data_dir)
    statement = f"""
        SELECT count(*) AS files_processed,
               (SELECT count(*) FROM {sql.TILL_SALES}) AS records_ingested,
               (SELECT count(*) FROM ({ingestion.QUARANTINE_CORRUPT_LINES_SQL})) AS records_rejected,
               round_even(sum(strlen(file_text)) / 1048576, 2)::DECIMAL(18,2) AS total_size_mb
        FROM landing_files WHERE file_key LIKE 'raw/%.csv'"""
    assert_matches_sql(
        metrics.drop("duration_seconds", "records_per_second"), data_dir, statement
    )


def test_compaction_preserves_rows_and_writes_one_file_per_month(spark, data_dir):
    monthly_stats = layers.compact_bronze(spark, data_dir)
    statement = f"""
        SELECT coalesce(strftime(sale_date, '%Y-%m'), 'unknown') AS sale_month, count(*) AS row_count,
               count(DISTINCT transaction_id) AS transaction_ids,
               coalesce(sum(sale_amount), 0) AS total_amount
        FROM {sql.with_parsed_date()} GROUP BY 1"""
    assert_matches_sql(monthly_stats.drop("file_count"), data_dir, statement)
    assert set(rows_of(monthly_stats.select("file_count"))) == {(1,)}
