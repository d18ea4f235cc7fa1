"""Near-duplicate detection with SimHash, using vantage-point trees for exact fingerprint range search.

The upper tree levels partition the distinct fingerprints into shards, and a fingerprint near a
boundary also queries the neighbouring shards. Each shard emits a spanning forest instead of all
matching pairs, and connected components merges the forests.
"""

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number, struct

from tillbook.functions.columns import column
from tillbook.llm.corpus import (
    DOCUMENT_KEY,
    DocumentFields,
    unique_column_name,
    map_texts,
    materialize,
)
from tillbook.llm.vantage_trees import VantageTree, covering_metrics
from tillbook.operators.components import connected_components
from tillbook.operators.joins import join_salted
from tillbook.session import shuffle_partitions
from tillbook.shipping import ship_package
from tillbook.sources.storage import work_folder

HASH_SEED = 42

# Fingerprints sampled per shard to build the trees. The search still covers every fingerprint.
SAMPLES_PER_SHARD = 32

_LEAST_SHARD_SIZE = 2048
_FINGERPRINTS_PER_ROUTING = 1 << 20
_BYTES_PER_PASS = 1 << 18
_SHARD_ROWS = "tree long, shard long, residents array<long>, visitors array<long>"


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the XXH64
    of more than half the shingles, counting duplicates. A text shorter than `shingle_words` words
    is treated as a single shingle. Null texts and texts without words hash to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return map_texts(compute_fingerprints, text, "long")


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    fields: DocumentFields = DocumentFields(),
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming distance `max_distance`.

    Returns one row per input row with its id, `fingerprint` and `component_id`, the minimum id in its
    cluster. The minimum ignores nulls, so `component_id` is null only if every id in the cluster is.
    Texts without words (fingerprint 0) and duplicate rows are clustered like any other row. Long
    texts are not truncated. Other columns are ignored, and empty input produces empty output.
    """
    clustered_df = _assign_components(documents, shingle_words, max_distance, fields)
    return clustered_df.select(
        F.col("given_id").alias(fields.id), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    fields: DocumentFields = DocumentFields(),
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` cluster, the first by `DocumentFields.key`."""
    clustered_df = _assign_components(documents, shingle_words, max_distance, fields)
    *key_cols, row_num_col = (
        unique_column_name(documents, name) for name in (*DOCUMENT_KEY, "copy")
    )
    first_keys_df = (
        clustered_df.filter(struct(*DOCUMENT_KEY) == F.col("first"))
        .select(*DOCUMENT_KEY)
        .toDF(*key_cols)
        .distinct()
    )
    keyed_df = documents.withColumns(dict(zip(key_cols, fields.key())))
    ranked_df = keyed_df.withColumn(
        row_num_col, row_number().over(Window.partitionBy(*key_cols).orderBy(*key_cols))
    )
    deduplicated_df = ranked_df.filter(F.col(row_num_col) == 1).join(
        first_keys_df, key_cols, "left_semi"
    )
    return deduplicated_df.drop(*key_cols, row_num_col)


def build_similarity_edges(
    fingerprints: DataFrame, count: int, max_distance: int, shard_size: int = 1 << 20
) -> DataFrame:
    """Build edges that connect, directly or transitively, all fingerprints within `max_distance` bits.

    `fingerprints` must be distinct and `count` is its row count. Each shard is assigned at most
    roughly `shard_size` fingerprints.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    spark = fingerprints.sparkSession
    ship_package(spark)
    parallelism = min(shuffle_partitions(spark), count // _LEAST_SHARD_SIZE)
    num_shards = max(math.ceil(count / shard_size), parallelism)
    sample_df = fingerprints.sample(
        min(1.0, SAMPLES_PER_SHARD * num_shards / max(count, 1)), seed=0
    )
    sample = (
        _to_uint64(sample_df.toArrow()[0]) if num_shards > 1 else np.empty(0, np.uint64)
    )
    metrics = covering_metrics(max_distance)
    trees = [
        VantageTree(sample, SAMPLES_PER_SHARD, metric, max_distance)
        for metric in metrics
    ]

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points in _coalesce_fingerprints(batches):
            for tree_id, tree in enumerate(trees):
                yield _build_shard_batch(tree_id, tree, points)

    def search_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard_points, query_points = (
            _to_uint64(pc.list_flatten(shard[name]))
            for name in ("residents", "visitors")
        )
        endpoints = trees[key[0].as_py()].spanning_links(shard_points, query_points)
        return pa.table(
            [nodes.view(np.int64) for nodes in endpoints], ["first", "second"]
        )

    sharded_df = fingerprints.mapInArrow(route_to_shards, _SHARD_ROWS)
    return sharded_df.groupBy("tree", "shard").applyInArrow(
        search_shard, "first long, second long"
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, fields: DocumentFields
) -> DataFrame:
    """Return each row's `DOCUMENT_KEY`, id and fingerprint, plus its component's minimum id and key."""
    fingerprint = simhash(column(fields.text), shingle_words).alias("fingerprint")
    hashed_df = documents.select(
        *fields.key(), column(fields.id).alias("given_id"), fingerprint
    )
    hashed_df = materialize(hashed_df, "fingerprints").rows
    distinct_df = hashed_df.groupBy("fingerprint").agg(
        F.min("given_id").alias("component_id"),
        F.min(struct(*DOCUMENT_KEY)).alias("first"),
        F.count("*").alias("copies"),
    )
    with work_folder(documents.sparkSession, "simhash") as folder:
        distinct_df, count, _ = materialize(distinct_df, "distinct", folder)
        edges = materialize(
            build_similarity_edges(
                distinct_df.select("fingerprint"), count, max_distance
            ),
            "links",
            folder,
        )
        components_df = connected_components(edges.rows).withColumnRenamed(
            "node", "fingerprint"
        )
        members_df = materialize(
            distinct_df.join(components_df, "fingerprint", "left"), "members", folder
        ).rows

        linked_df, label_cols = members_df.filter(F.col("component").isNotNull()), [
            "component_id",
            "first",
        ]
        clusters_df = linked_df.groupBy("component").agg(
            *(F.min(name).alias(name) for name in label_cols),
            F.count("*").alias("size")
        )
        linked_df = join_salted(
            linked_df.drop(*label_cols),
            clusters_df.drop("size"),
            ["component"],
            clusters_df,
            "size",
        )
        labels_df = materialize(
            members_df.filter(F.col("component").isNull()).unionByName(linked_df),
            "groups",
        ).rows
    return join_salted(
        hashed_df,
        labels_df.select("fingerprint", *label_cols),
        ["fingerprint"],
        labels_df,
        "copies",
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _shingles(text.lower(), shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def _shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of a text in bounded batches."""
    words, partial_word, has_shingles = [], b"", False
    for start in range(0, len(text), _BYTES_PER_PASS):
        stop = start + _BYTES_PER_PASS
        words += (partial_word + text[start:stop]).split()
        partial_word = (
            words.pop()
            if stop < len(text) and not text[stop - 1 : stop].isspace()
            else b""
        )
        if len(words) >= size:
            yield map(
                b" ".join, zip(*(islice(words, offset, None) for offset in range(size)))
            )
            words, has_shingles = words[len(words) - size + 1 :], True
    if words and not has_shingles:
        yield iter([b" ".join(words)])


def _coalesce_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Coalesce a task's fingerprints into large arrays so each shard receives fewer, larger rows."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(_to_uint64(batch[0]))
        if sum(map(len, buffer)) >= _FINGERPRINTS_PER_ROUTING:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _build_shard_batch(
    tree_id: int, tree: VantageTree, points: np.ndarray
) -> pa.RecordBatch:
    shard_ids, *point_columns = zip(*tree.route(points))
    list_arrays = [
        pa.array([part.view(np.int64) for part in col], pa.list_(pa.int64()))
        for col in point_columns
    ]
    names = ["tree", "shard", "residents", "visitors"]
    return pa.record_batch(
        [np.full(len(shard_ids), tree_id), np.array(shard_ids), *list_arrays], names
    )


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)
