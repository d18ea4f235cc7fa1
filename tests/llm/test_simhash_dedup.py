import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm import brute_force, samples
from tillbook.llm import queries, simhash_dedup, vantage_trees
from tillbook.llm.simhash_dedup import (
    build_similarity_edges,
    drop_near_duplicates,
    find_near_duplicates,
)


def clustered_fingerprints(count: int) -> np.ndarray:
    """Generate random fingerprints, then add variants that differ from an earlier one by up to six bits."""
    rng = np.random.default_rng(count)
    points = rng.integers(0, 2**64, count // 4, np.uint64).tolist()
    while len(points) < count:
        bits_to_flip = rng.choice(64, rng.integers(1, 7), replace=False)
        points.append(
            points[rng.integers(len(points))]
            ^ sum(1 << int(bit) for bit in bits_to_flip)
        )
    return np.unique(np.array(points, np.uint64))


def expected_components(points: np.ndarray, max_distance: int) -> dict[int, int]:
    src, dst = np.nonzero(np.bitwise_count(points[:, None] ^ points) <= max_distance)
    return brute_force.connected_components(
        points.tolist(), zip(points[src].tolist(), points[dst].tolist())
    )


def expected_groups(rows) -> list[tuple]:
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    roots = expected_components(np.array(sorted(set(fingerprints)), np.uint64), 4)
    ids_by_root = {root: [] for root in roots.values()}
    for (doc_id, _), fp in zip(rows, fingerprints):
        ids_by_root[roots[fp]] += [doc_id] * (doc_id is not None)
    return [
        (doc_id, fp, min(ids_by_root[roots[fp]], default=None))
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


@settings(max_examples=300)
@given(st.text("aZé \t\x0b\x1c\xa0", max_size=40), st.integers(1, 5))
def test_chunked_fingerprint_matches_brute_force(monkeypatch, text, size):
    monkeypatch.setattr(simhash_dedup, "_BYTES_PER_PASS", 5)
    assert simhash_dedup._fingerprint(
        text.encode(), size
    ) % 2**64 == brute_force.simhash(text, size)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 6])
def test_vantage_trees_preserve_connected_components(monkeypatch, max_distance):
    monkeypatch.setattr(vantage_trees, "_LEAF_PAIRS", 500)
    points, edges = clustered_fingerprints(3000), []
    for metric in vantage_trees.covering_metrics(max_distance):
        tree = vantage_trees.VantageTree(points[::10], 32, metric, max_distance)
        for _, primary_points, replicated_points in tree.route(points):
            endpoints = tree.spanning_links(primary_points, replicated_points)
            assert len(endpoints[0]) < len(primary_points) + len(replicated_points)
            edges += zip(*(vertices.tolist() for vertices in endpoints))
    assert brute_force.connected_components(
        points.tolist(), edges
    ) == expected_components(points, max_distance)


def test_fingerprints_with_equal_masked_bits_are_spread_across_shards():
    metric = vantage_trees.covering_metrics(4)[0]
    points = np.unique(clustered_fingerprints(2000) & ~metric.mask)
    tree = vantage_trees.VantageTree(points[::10], 32, metric, 4)
    shards = [shard[1:] for shard in tree.route(points)]
    assert max(len(primary_points) for primary_points, _ in shards) < len(points) / 4
    edges = np.hstack([tree.spanning_links(*shard) for shard in shards]).T.tolist()
    assert brute_force.connected_components(
        points.tolist(), edges
    ) == expected_components(points, 4)


def test_dense_cluster_produces_few_edges_across_shards(spark):
    dense_cluster = [1 << a | 1 << b for a in range(64) for b in range(a + 1)]
    points = np.union1d(
        clustered_fingerprints(2000), np.array(dense_cluster, np.uint64)
    )
    df = spark.createDataFrame(
        pa.table({"fingerprint": points.view(np.int64)})
    ).repartition(3)
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in build_similarity_edges(df, len(points), 4, shard_size=500).collect()
    ]
    assert brute_force.connected_components(
        points.tolist(), edges
    ) == expected_components(points, 4)
    assert len(edges) < 12 * len(points)


def test_query_matches_brute_force(spark, data_dir, given_rows):
    expected = [
        (doc_id, f"{fp:016x}", min_id)
        for doc_id, fp, min_id in expected_groups(given_rows)
    ]
    assert_same_rows(queries.near_copies(spark, data_dir), expected)


def test_handles_edge_case_rows(odd_documents, shuffled_joins):
    actual = [
        (doc_id, fp % 2**64, min_id)
        for doc_id, fp, min_id in find_near_duplicates(odd_documents).collect()
    ]
    assert_same_rows(actual, expected_groups(samples.edge_case_rows()))


def test_keeps_one_row_per_duplicate_group(spark):
    text = samples.generate_text(0, 3000)
    rows = [
        (3, text),
        (3, text),
        (4, text + " more"),
        (None, text),
        (7, None),
        (8, ""),
        (None, "alone"),
    ]
    deduped_rows = drop_near_duplicates(
        samples.with_clashing_columns(samples.create_documents_df(spark, rows))
    ).collect()
    assert_same_rows(
        [row[:2] for row in deduped_rows], [(3, text), (7, None), (None, "alone")]
    )
    samples.assert_conflicting_columns_preserved(deduped_rows)


def test_handles_empty_input(no_documents):
    assert find_near_duplicates(no_documents).count() == 0
