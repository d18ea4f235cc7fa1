import random

import pytest
from pyspark.sql.functions import expr, lit

from tests.comparison import assert_same_rows, sort_key
from tests.inspection import largest_task_share
from tests.samples import NAN, create_df
from tillbook.operators.ordered_fill import fill_backward, fill_forward
from tillbook.session import temporary_settings

SCHEMA = "shop string, hour int, ticket int, rate double"


def brute_force_fill(rows, grouped, backward):
    def order_key(row):
        return sort_key(row[1]), sort_key(row[2])

    def has_value(row):
        return row[3] is not None and row[3] == row[3]

    def find_fill_value(row):
        candidates = [
            other
            for other in filter(has_value, rows)
            if other[0] == row[0] or not grouped
            if (
                order_key(other) > order_key(row)
                if backward
                else order_key(other) < order_key(row)
            )
        ]
        nearest_key = (min if backward else max)(
            map(order_key, candidates), default=None
        )
        return max(
            (other[3] for other in candidates if order_key(other) == nearest_key),
            default=None,
        )

    return [row if has_value(row) else (*row[:3], find_fill_value(row)) for row in rows]


@pytest.mark.parametrize("present_share", [0.02, 0.6])
@pytest.mark.parametrize("grouped", [True, False])
@pytest.mark.parametrize("fill", [fill_forward, fill_backward])
def test_fill_matches_brute_force_reference(spark, fill, grouped, present_share):
    rng = random.Random(7)
    rows = [
        (
            rng.choice([None, "", "a", "a", "a", "b"]),
            rng.choice([None, *[5] * 10, *range(20)]),
            rng.choice([None, 1, 1, 2]),
            rng.random() if rng.random() < present_share else rng.choice([None, NAN]),
        )
        for _ in range(700)
    ]
    filled = fill(
        create_df(spark, SCHEMA, *rows),
        ["rate"],
        ["hour", "ticket"],
        ["shop"] * grouped,
    )
    assert_same_rows(
        filled, brute_force_fill(rows, grouped, backward=fill is fill_backward)
    )


def test_rows_with_tied_order_keys_do_not_fill_each_other(spark):
    df = create_df(spark, "at int, x int", (1, None), (1, 4), (1, 9), (2, None), (2, 1))
    assert_same_rows(
        fill_forward(df, ["x"], ["at"]), [(1, None), (1, 4), (1, 9), (2, 9), (2, 1)]
    )


def test_multiple_columns_are_filled_independently(spark):
    df = create_df(
        spark, "at int, x int, y string", (1, 1, None), (2, None, "b"), (3, None, None)
    )
    filled = fill_forward(df, ["x", "y", "absent"], ["at"])
    assert_same_rows(filled, [(1, 1, None), (2, 1, "b"), (3, 1, "b")])


def test_fill_requires_order_by(spark):
    with pytest.raises(ValueError, match="order_by"):
        fill_forward(create_df(spark, "x int", (1,)), ["x"], [])


@pytest.mark.parametrize(
    "position", ["id", "id % 2"], ids=["one group", "two positions"]
)
def test_skewed_group_is_distributed_across_tasks(spark, fixed_partitions, position):
    df = spark.range(40_000, numPartitions=32).select(
        lit("only").alias("shop"),
        expr(position).alias("at"),
        expr("nullif(id % 3, 0) AS x"),
    )
    assert largest_task_share(fill_forward(df, ["x"], ["at"], ["shop"])) < 1 / 3


def test_fill_supports_high_shuffle_partition_count(spark):
    df = spark.range(1000).selectExpr("id", "if(id % 100 = 0, id, NULL) AS x")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        filled = fill_forward(df, ["x"], ["id"]).collect()
    assert_same_rows(filled, [(n, n - n % 100) for n in range(1000)])
