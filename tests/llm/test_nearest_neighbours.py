import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows
from tests.llm import samples
from tillbook.llm import queries
from tillbook.llm.nearest_neighbours import (
    Coder,
    MultiIndex,
    SearchSettings,
    nearest_neighbours,
    calibrate_radius,
)

SCHEMA = "vec_id long, embedding array<float>"


def recall(neighbours, vectors: dict[int, list[float]], query_ids) -> float:
    """Return recall@10, asserting that the returned neighbours have correct ranks and scores."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    hits = 0
    for query_id in query_ids:
        distances = dict(zip(ids, np.linalg.norm(matrix - vectors[query_id], axis=1)))
        rows = sorted(
            (row for row in neighbours if row.query_id == query_id),
            key=lambda r: (r.score, r.vec_id),
        )
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == pytest.approx(
            [distances[row.vec_id] for row in rows], 1e-12
        )
        nearest_ids = sorted(
            distances.keys() - {query_id},
            key=lambda vec_id: (distances[vec_id], vec_id),
        )
        hits += len(set(nearest_ids[:10]) & {row.vec_id for row in rows})
    return hits / (10 * len(query_ids))


@pytest.mark.parametrize("length", [20, 64, 128])
def test_multi_index_returns_exactly_the_codes_within_hamming_radius(length):
    rng = np.random.default_rng(length)
    codes = rng.random((3000, length)) < rng.random((3000, 1))
    index = MultiIndex(codes)
    for query, radius in zip(codes, range(length + 2)):
        assert np.array_equal(
            index.within(query, radius),
            np.flatnonzero((codes != query).sum(1) <= radius),
        )


def test_query_recall_is_at_least_90_percent(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    neighbours = queries.nearest_embeddings(spark, str(data_root / "sf0.1")).collect()
    assert (
        recall(neighbours, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0])
        >= 0.9
    )


def test_recall_with_shards_blocks_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(0)
    matrix = (
        5
        + rng.normal(size=(20, 24))[rng.integers(20, size=1500)]
        + rng.normal(size=(1500, 24))
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    settings = SearchSettings(sample_size=600, shard_size=400, block_size=30)
    neighbours = nearest_neighbours(
        df, df.filter(col("vec_id") % 20 == 0), 10, settings
    ).collect()
    assert recall(neighbours, vectors, range(0, 1500, 20)) >= 0.9
    assert sorted(row.vec_id for row in neighbours if row.query_id == 0) == list(
        range(3, 33, 3)
    )


def test_calibrated_radius_matches_brute_force_and_shrinks_as_table_grows(spark):
    matrix = np.random.default_rng(0).normal(size=(20_000, 16))
    coder, radii = Coder.fit(matrix[:500], 128), []
    for vectors in (matrix[:500], matrix):
        codes = coder.encode(vectors)
        hamming_distances = []
        for query_id in range(50):
            nearest_ids = np.argsort(
                np.linalg.norm(vectors - vectors[query_id], axis=1)
            )[1:11]
            hamming_distances += (
                (codes[nearest_ids] != codes[query_id]).sum(axis=1).tolist()
            )
        df = spark.createDataFrame(pa.table({"vector": vectors.tolist()})).repartition(
            3
        )
        radii.append(calibrate_radius(df, vectors[:50], coder, 10, 0.9))
        assert radii[-1] == np.quantile(hamming_distances, 0.9, method="higher")
    assert radii[1] < radii[0]


def test_finds_neighbours_for_outlier_query(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 32))
    matrix = np.repeat(centroids, 30, axis=0) + 0.05 * rng.normal(size=(1200, 32))
    matrix[0] = centroids[7] + 0.6 * rng.normal(size=32)
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    queries_df = df.filter(col("vec_id") % 100 == 0)
    neighbours = nearest_neighbours(
        df, queries_df, 10, SearchSettings(shard_size=300)
    ).collect()
    assert recall(neighbours, vectors, [0]) >= 0.9
    assert recall(neighbours, vectors, range(0, 1200, 100)) >= 0.9


def test_heavily_duplicated_id_counts_once(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        *((7, [1.0, 1.0 + offset]) for offset in range(3000)),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    neighbours_df = nearest_neighbours(df, df.filter(col("vec_id") == 7))
    assert_same_rows(neighbours_df, [(7, 1, 1, 1.0), (7, 2, 2, 2.0)])


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (2, [0.0, 1.0]),
        (3, [0.0, -1.0]),
        (3, [9.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    rows = [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 4)]
    df = samples.with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    sqrt2 = math.sqrt(2)
    expected = [(1, 1, 2, sqrt2), (2, 1, 1, sqrt2), (3, 1, 1, sqrt2)]
    expected += [(1, 2, 3, sqrt2), (2, 2, 3, 2.0), (3, 2, 2, 2.0)]
    assert_same_rows(nearest_neighbours(df, df), expected)


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_vector_input_has_no_neighbours(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert nearest_neighbours(df, df).count() == 0
