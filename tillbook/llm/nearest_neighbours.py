"""Approximate Euclidean nearest neighbour search using multi-index hashing.

Vectors are encoded as binary codes using learned rotations (Gong and Lazebnik, "Iterative
Quantization", 2011). Each code is split into substrings, with one hash table per substring. Two codes
within a Hamming radius must be close in some substring, so probing the tables finds every such code
(Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Candidates are
re-ranked by exact distance. Spark pairs each shard of the index with each block of queries.

The radius is calibrated against a brute-force search of the whole table, so it shrinks as the table
grows denser. Only queries with too few results are retried, with an increasing radius.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tillbook.functions.columns import column
from tillbook.llm.arrays import (
    group_start_mask,
    group_starts_and_sizes,
    sizes_to_offsets,
    concat_ranges,
)
from tillbook.llm.corpus import materialize
from tillbook.session import create_report_df, shuffle_partitions
from tillbook.shipping import ship_package
from tillbook.sources.staging import StagedResult
from tillbook.sources.storage import work_folder

_ROTATION_ITERATIONS = 20
_CALIBRATION_QUERIES = 300
_VECTORS_PER_BATCH = 4096
_MIN_SHARD_SIZE = 2048
_NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Search configuration. Only `bits`, `recall` and `sample_size` affect the results.

    The encoder is trained on at most `sample_size` vectors. A few hundred of those are compared with
    every vector to choose the Hamming radius that achieves the target `recall` of their true
    neighbours. Each task holds `shard_size` vectors and `block_size` queries.
    """

    bits: int = 128
    recall: float = 0.98
    sample_size: int = 10_000
    shard_size: int = 1 << 16
    block_size: int = 1 << 16


@dataclass(frozen=True)
class Coder:
    """A learned encoder that maps vectors to binary codes."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_bits: int) -> "Coder":
        """Fit on the rows of `sample`, using multiple rotations if `num_bits` exceeds the vector dimension."""
        sample = np.unique(sample, axis=0)
        rng = np.random.default_rng(0)
        centre = np.median(sample, axis=0)
        directions = sample - centre
        directions /= np.maximum(
            np.abs(directions).max(axis=1, keepdims=True), np.finfo(float).tiny
        )
        principal_axes = np.linalg.eigh(directions.T @ directions).eigenvectors[
            :, -num_bits:
        ]
        num_rotations = math.ceil(num_bits / principal_axes.shape[1])
        rotations = [
            _fit_itq_rotation(directions @ principal_axes, rng)
            for _ in range(num_rotations)
        ]
        return cls(centre, (principal_axes @ np.hstack(rotations))[:, :num_bits])

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of booleans."""
        return (vectors - self.centre) @ self.projection > 0


class MultiIndex:
    """Hash tables over the substrings of binary codes, sized for about one code per bucket."""

    def __init__(self, bits: np.ndarray):
        num_codes, num_bits = bits.shape
        self._parts = np.array_split(
            np.arange(num_bits), math.ceil(num_bits / max(num_codes.bit_length(), 8))
        )
        self._codes = _pack_bits(bits)
        self._tables = [
            (
                np.argsort(keys),
                sizes_to_offsets(np.bincount(keys, minlength=1 << len(part))),
            )
            for part, keys in zip(self._parts, self._keys(bits))
        ]

    def within(self, bits: np.ndarray, radius: int) -> np.ndarray:
        """Return the indices of all codes within Hamming distance `radius` of `bits`.

        Each table is probed with its own radius r, chosen so that the values r + 1 sum to
        `radius + 1`. By the pigeonhole principle, a code missed by every table is outside `radius`.
        """
        is_candidate = np.zeros(self._codes.shape[1], bool)
        for table_idx, (key, (order, offsets)) in enumerate(
            zip(self._keys(bits), self._tables)
        ):
            probe_keys = key ^ _bit_flip_masks(
                len(self._parts[table_idx]), (radius - table_idx) // len(self._parts)
            )
            starts = offsets[probe_keys]
            is_candidate[
                order[concat_ranges(starts, offsets[probe_keys + 1] - starts)]
            ] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[
            np.bitwise_count(self._codes[:, candidates] ^ _pack_bits(bits[None])).sum(
                axis=0
            )
            <= radius
        ]

    def _keys(self, bits: np.ndarray) -> list[np.ndarray]:
        return [bits[..., part] @ (1 << np.arange(len(part))) for part in self._parts]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find each query's approximate `k` nearest neighbours in `vectors`, excluding its own id.

    Returns `query_id`, a one-based `rank`, `vec_id` and `score`, the exact Euclidean distance. Ties go
    to the smaller id. The radius increases until a query has `k` results or no vectors remain.

    A row is skipped if its id or vector is null, if the vector is all zeros or contains a null or
    non-finite value, or if its dimension is not the most common one in `vectors`. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored. The
    result is empty if there are no valid vectors or queries.
    """
    spark = vectors.sparkSession
    vectors, queries = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    length_counts = vectors.groupBy(size("vector").alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return create_report_df(spark, [], _NEIGHBOURS_SCHEMA)
    ship_package(spark)

    with work_folder(spark, "neighbours") as folder:
        staged_vectors = materialize(
            _deduplicate_by_id(vectors, most_common["length"]), "vectors", folder
        )
        staged_queries = materialize(
            _deduplicate_by_id(queries, most_common["length"]), "queries", folder
        )
        sample = _sample_vectors(staged_vectors, settings.sample_size)
        coder = Coder.fit(sample, settings.bits)
        radius = calibrate_radius(
            staged_vectors.rows,
            sample[:_CALIBRATION_QUERIES],
            coder,
            k,
            settings.recall,
        )

        results = materialize(
            _search(staged_vectors, staged_queries, _Probe(coder, radius, k), settings),
            "found",
            folder,
        ).rows
        completed_ids = results.filter(col("rank") == k).select("query_id")
        retry_queries = staged_queries.rows.join(
            completed_ids.toDF("id"), "id", "left_anti"
        )
        retry_queries = materialize(retry_queries, "unanswered", folder)
        if retry_queries.row_count:
            retry_results = _search(
                staged_vectors,
                retry_queries,
                _Probe(coder, radius, k, widen=True),
                settings,
            )
            results = results.join(completed_ids, "query_id", "left_semi").unionByName(
                retry_results
            )
        return materialize(results, "neighbours").rows


def calibrate_radius(
    vectors: DataFrame, queries: np.ndarray, coder: Coder, k: int, recall: float
) -> int:
    """Return the Hamming radius that achieves `recall` on the true `k` nearest neighbours of `queries`.

    Each query is compared with the `vector` of every row. Vectors with the same code as the query,
    such as its duplicates, match at any radius and are excluded. Collects `k` values per query to
    the driver.
    """
    centred_queries = queries - coder.centre
    query_codes = _pack_bits(coder.encode(queries))

    def find_top_k_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_BATCH):
                chunk = _to_matrix(batch.slice(start, _VECTORS_PER_BATCH))
                word_pairs = zip(query_codes, _pack_bits(coder.encode(chunk)))
                hamming = sum(
                    np.bitwise_count(left[:, None] ^ right).astype(np.int32)
                    for left, right in word_pairs
                )
                chunk = chunk - coder.centre
                # Squared distance without the query's squared norm, which does not affect the ranking.
                scores = np.where(
                    hamming > 0,
                    np.square(chunk).sum(axis=1) - 2 * centred_queries @ chunk.T,
                    np.inf,
                )
                top_k = np.argpartition(scores, min(k, len(chunk)) - 1, axis=1)[:, :k]
                indices = (
                    np.repeat(np.arange(len(top_k)), top_k.shape[1]),
                    top_k.ravel(),
                )
                yield pa.record_batch(
                    {
                        "probe": indices[0],
                        "order": scores[indices],
                        "flips": hamming[indices],
                    }
                )

    pairs = vectors.select("vector").mapInArrow(
        find_top_k_per_batch, "probe long, order double, flips int"
    )
    rank = row_number().over(Window.partitionBy("probe").orderBy("order", "flips"))
    ranked_df = pairs.filter(col("flips") > 0).withColumn("rank", rank)
    hamming_distances = (
        ranked_df.filter(col("rank") <= k).toArrow()["flips"].to_pylist()
    )
    return int(np.quantile(hamming_distances or [0], recall, method="higher"))


@dataclass(frozen=True)
class _Probe:
    """Parameters for a top-`k` search within `radius`. With `widen`, the radius grows until `k` are found."""

    coder: Coder
    radius: int
    k: int
    widen: bool = False


def _search(
    vectors: StagedResult,
    queries: StagedResult,
    probe: _Probe,
    settings: SearchSettings,
) -> DataFrame:
    """Search every shard with every block of queries and return the top k results per query."""
    num_partitions = shuffle_partitions(vectors.rows.sparkSession)
    num_vectors = vectors.row_count
    num_shards = max(
        math.ceil(num_vectors / settings.shard_size),
        min(num_partitions, num_vectors // _MIN_SHARD_SIZE),
    )
    num_blocks = max(1, math.ceil(queries.row_count / settings.block_size))

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard, query_block, probe)

    candidates = (
        _partition_and_replicate(vectors.rows, "shard", num_shards, "block", num_blocks)
        .cogroup(
            _partition_and_replicate(
                queries.rows, "block", num_blocks, "shard", num_shards
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= probe.k
    )


def _deduplicate_by_id(df: DataFrame, dimension: int) -> DataFrame:
    """Keep the smallest vector of the given dimension per id, so duplicate ids cannot skew a shard."""
    return (
        df.filter(size("vector") == dimension)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _sample_vectors(vectors: StagedResult, sample_size: int) -> np.ndarray:
    """Sample between one and `sample_size` vectors, in random order."""
    sample_key = pmod(xxhash64("id"), lit(vectors.row_count))
    # Filter before the limit so that each task does not send its own first `sample_size` rows.
    sampled_df = (
        vectors.rows.filter(sample_key < 2 * sample_size)
        .orderBy(sample_key, "id")
        .limit(sample_size)
    )
    return _to_matrix(sampled_df.toArrow() or vectors.rows.limit(sample_size).toArrow())


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    # Spark orders NaN above all other values, and array_min and array_max skip nulls.
    min_value = array_min("vector")
    max_value = array_max("vector")
    is_finite = (min_value > -math.inf) & (max_value < math.inf)
    has_no_nulls = forall("vector", lambda value: value.isNotNull())
    return df.filter(
        col("id").isNotNull()
        & is_finite
        & ((min_value != 0) | (max_value != 0))
        & has_no_nulls
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> GroupedData:
    """Hash-partition rows into `partition_col`, replicate them across `replica_col`, and group by shard and block."""
    df = df.select(
        pmod(F.hash("id"), lit(num_partitions)).alias(partition_col),
        explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col),
        "id",
        "vector",
    )
    return df.groupBy("shard", "block")


def _search_shard(shard: pa.Table, query_block: pa.Table, probe: _Probe) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(query_block):
        ids, vectors = _limit_duplicate_vectors(shard, most_copies=probe.k + 1)
        index = MultiIndex(probe.coder.encode(vectors))
        queries = _to_matrix(query_block)
        min_candidates = min(probe.k + 1, len(ids)) if probe.widen else 0
        for query_id, query, bits in zip(
            query_block["id"].to_numpy(), queries, probe.coder.encode(queries)
        ):
            radius, step = probe.radius, 1
            while len(candidates := index.within(bits, radius)) < min_candidates:
                radius, step = radius + step, 2 * step
            candidates = candidates[ids[candidates] != query_id]
            if len(candidates):
                scores = _euclidean_distances(vectors[candidates], query)
                top_k = np.lexsort((ids[candidates], scores))[: probe.k]
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        ids[candidates[top_k]],
                        scores[top_k],
                    )
                )
    return pa.table(
        [np.concatenate(chunks) for chunks in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _limit_duplicate_vectors(
    shard: pa.Table, most_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors, keeping only the `most_copies` smallest ids per distinct vector.

    Ties go to the smaller id, so the dropped duplicates could never appear in the results.
    """
    ids = shard["id"].to_numpy()
    vectors = _to_matrix(shard)
    group_ids = np.unique(vectors, axis=0, return_inverse=True)[1]
    order = np.lexsort((ids, group_ids))
    starts, sizes = group_starts_and_sizes(group_start_mask(group_ids[order]))
    kept_indices = order[concat_ranges(starts, np.minimum(sizes, most_copies))]
    return ids[kept_indices], vectors[kept_indices]


def _fit_itq_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit a rotation that minimises quantization error by aligning `points` with hypercube vertices."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2)).Q
    for _ in range(_ROTATION_ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


@cache
def _bit_flip_masks(width: int, most: int) -> np.ndarray:
    """Return all `width`-bit masks with up to `most` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << width)).astype(int) <= most)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of booleans into a column of 64-bit words."""
    words = np.zeros((len(bits), 8 * math.ceil(bits.shape[1] / 64)), np.uint8)
    words[:, : math.ceil(bits.shape[1] / 8)] = np.packbits(bits, axis=1)
    return np.ascontiguousarray(words.view(np.uint64).T)


def _to_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(batch["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )


def _euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - query).sum(axis=1))
