import pytest
from pyspark.sql.functions import create_map, lit

from tests.comparison import assert_same_rows, rows_of, values_of
from tests.samples import create_bronze_df, create_df, generate_dirty_sales, moment
from tillbook.operators import dedup


@pytest.fixture
def versions(spark):
    rows = [
        (1, 1, "old"),
        (1, 2, "new"),
        (1, None, "undated"),
        (None, 1, "a"),
        (None, 2, "b"),
    ]
    return create_df(spark, "key int, at int, label string", *rows)


def test_null_timestamp_sorts_as_earliest(versions):
    assert values_of(dedup.deduplicate(versions, ["key"], "at"), "label") == [
        "b",
        "new",
    ]
    earliest_df = dedup.deduplicate(versions, ["key"], "at", keep="earliest")
    assert values_of(earliest_df, "label") == ["a", "undated"]


@pytest.mark.parametrize("order_by", [None, "absent"])
def test_keeps_one_intact_row_per_key_without_order_column(versions, order_by):
    deduplicated_rows = rows_of(dedup.deduplicate(versions, ["key"], order_by))
    assert [key for key, _, _ in deduplicated_rows] == [None, 1]
    assert set(deduplicated_rows) <= set(rows_of(versions))


def test_invalid_keep_option_raises(versions):
    with pytest.raises(ValueError, match="lastest"):
        dedup.deduplicate(versions, ["key"], "at", keep="lastest")


@pytest.mark.parametrize(
    "deduplicate",
    [
        lambda df: dedup.deduplicate_transactions(df, "sale_date"),
        lambda df: dedup.deduplicate(
            df, ["store_id", "region"], "sale_date", "earliest"
        ),
        dedup.one_per_customer_and_time,
    ],
    ids=["transaction", "earliest", "customer and time"],
)
def test_deduplication_is_order_independent_and_idempotent(spark, deduplicate):
    rows = generate_dirty_sales(seed=2, count=400)
    deduplicated_df = deduplicate(create_bronze_df(spark, *rows))
    assert_same_rows(
        deduplicate(create_bronze_df(spark, *reversed(rows)).repartition(3)),
        deduplicated_df,
    )
    assert_same_rows(deduplicate(deduplicated_df), deduplicated_df)
    assert deduplicated_df.exceptAll(create_bronze_df(spark, *rows)).isEmpty()


def test_non_orderable_columns_can_break_ties(spark):
    df = spark.range(3).select(
        lit(1).alias("key"),
        lit(1).alias("at"),
        create_map(lit("n"), "id").alias("extra"),
    )
    assert dedup.deduplicate(df, ["key"], "at").first().extra == {"n": 2}


def test_current_dimension_keeps_latest_row_and_breaks_ties_by_max_value(spark):
    old = moment("2023-01-01")
    new = moment("2024-01-01")
    versions = [(1, "z", old), (1, "a", new), (1, "b", new), (1, "y", None)]
    versions += [(2, "x", old), (2, None, new), (None, "lost", new)]
    dimension_df = create_df(
        spark, "id int, category string, updated_at timestamp", *versions
    )
    assert_same_rows(
        dedup.get_current_dimension(dimension_df, "id", "category"),
        [(1, "b"), (2, None)],
    )
