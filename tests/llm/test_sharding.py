import datetime
import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, exp, floor, lit, nullif, when

from tests.llm import samples
from tillbook.llm import queries
from tillbook.llm.sharding import (
    assign_shards,
    hilbert_index,
    shard_bounds,
    write_shards,
)


def assert_shards_follow_curve_order(sharded_rows) -> None:
    sorted_rows = sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in sharded_rows
    )
    for _, rows in itertools.groupby(sorted_rows, lambda row: row.shard):
        slots = [row.slot for row in rows]
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    index = hilbert_index(list(cells.T), bits)
    assert sorted(index) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)) == {1}


def test_filter_on_either_dimension_skips_most_shards(
    spark, tmp_path, fixed_partitions
):
    day = date_add(lit(datetime.date(2024, 1, 1)), (col("id") % 64).cast("int"))
    grid_df = spark.range(4096).select(
        day.alias("day"), exp(floor(col("id") / 64)).alias("skewed")
    )
    sharded_df = assign_shards(grid_df, ["day", "skewed"], 16)
    bounds = shard_bounds(sharded_df, ["day", "skewed"]).collect()
    assert {shard.rows for shard in bounds} == {256}
    assert (
        sum(
            shard.day.min <= datetime.date(2024, 1, 20) <= shard.day.max
            for shard in bounds
        )
        == 4
    )
    assert sum(shard.skewed.min <= 100 <= shard.skewed.max for shard in bounds) == 4

    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_shards_follow_curve_order(
        spark.read.parquet(str(tmp_path / "shards")).collect()
    )


def test_shard_weights_are_balanced_with_skewed_keys(spark, fixed_partitions):
    value = when(col("id") % 3 == 0, col("id") % 50).otherwise(7)
    df = spark.range(3000).select(nullif(value, lit(0)).alias("size"))
    sharded_rows = assign_shards(df, ["size"], 7, weight="size").collect()
    assert_shards_follow_curve_order(sharded_rows)
    weights = defaultdict(int)
    for row in sharded_rows:
        weights[row.shard] += row.size or 0
    assert all(
        abs(weights[shard] - sum(weights.values()) / 7) < 50 for shard in range(7)
    )


def test_handles_edge_case_rows(odd_documents):
    df = odd_documents.withColumns(
        {"shard": lit("old"), "nothing": lit(None).cast("string")}
    )
    sharded_rows = assign_shards(df, ["doc_id", "text", "nothing", "a.b"], 24).collect()
    assert_shards_follow_curve_order(sharded_rows)
    assert Counter(row[:2] for row in sharded_rows) == Counter(samples.edge_case_rows())
    assert len({row.shard for row in sharded_rows}) == len(sharded_rows)
    samples.assert_conflicting_columns_preserved(sharded_rows)


def test_handles_empty_input(no_documents):
    assert assign_shards(no_documents, ["text"], 24).count() == 0


def test_query_distributes_rows_evenly(spark, data_dir, given_rows):
    sharded_rows = queries.curve_shards(spark, data_dir).collect()
    assert_shards_follow_curve_order(sharded_rows)
    counts = Counter(row.shard for row in sharded_rows)
    assert (
        counts.keys() == set(range(24))
        and max(counts.values()) - min(counts.values()) <= 1
    )
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows")
        for doc_id, text in given_rows
    ]
    assert sorted(row[:4] for row in sharded_rows) == sorted(expected)
