"""Exact substring deduplication: remove passages seen earlier in the corpus via a depth-limited suffix sort.

Suffixes are sorted by their first `window` bytes only, so each group of equal suffixes corresponds
to one duplicated window. The sort is a most-significant-digit (MSD) radix sort whose first pass is
the Spark shuffle.

The first digit is a window's *anchor*, or minimiser: the minimum hash of its short substrings. Equal
windows share an anchor, as do most adjacent ones. Windows are therefore shuffled as *runs* of text,
about 3.5 times the corpus size before compression, instead of as one record per byte.
The remaining digits are the bytes of the window itself.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    rand,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tillbook.functions.columns import column, with_column_no_inline
from tillbook.llm.arrays import (
    block_slices,
    sliding_uint_view,
    group_start_mask,
    flatten_bytes,
    group_starts_and_sizes,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    rebatch_by_bytes,
)
from tillbook.llm.corpus import DOCUMENT_KEY, DocumentFields, materialize, join_findings
from tillbook.llm.suffixes import DIGIT_BYTES, sort_suffixes
from tillbook.session import shuffle_partitions
from tillbook.shipping import ship_package

# Skew handling covers only the most frequent anchors. Any other has under a millionth of all windows.
MAX_HOT_ANCHORS = 1_000_000

_BLOCK_BYTES = 16 << 20
_SLICE_BYTES = 1 << 16
_WINDOWS_PER_SORT = 1 << 16
_LEAST_TASK_WINDOWS = 1 << 16
_PADDING = bytes(DIGIT_BYTES)

# A run of `windows` consecutive windows in document (`id`, `tag`), beginning at byte offset `start`.
_RUN = np.dtype(
    [("id", "i8"), ("tag", "i8"), ("start", "i4"), ("windows", "i4"), ("anchor", "u8")]
)

# Shuffle record holding one block's runs for one bucket. Runs with null text are known duplicates.
_PARCEL = pa.schema({"bucket": pa.int32(), "runs": pa.binary(), "text": pa.binary()})


def remove_repeats(
    documents: DataFrame, window: int = 100, fields: DocumentFields = DocumentFields()
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that also starts earlier in the corpus.

    Adds `removed_spans` (see `repeated_spans`) and `kept_bytes` (the remaining UTF-8 bytes) to each
    row, and sets its text to those bytes, with U+FFFD replacing any split character. Existing columns
    with those names are overwritten, and all others are preserved. A null text has no bytes and stays
    null. Long texts are not truncated. Rows with the same id and text count as one document and get
    the same result, null ids sort last, and empty input produces empty output.
    """
    spans_df = materialize(
        repeated_spans(documents, window, fields), "repeated_spans"
    ).rows
    df = join_findings(documents, spans_df, "removed_spans", fields)
    df = with_column_no_inline(df, "kept_bytes", fields.content().cast("binary"))
    text_bytes = col("kept_bytes")
    spans = col("removed_spans")
    kept_segments = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], length(text_bytes)),
        lambda start, end: substring(text_bytes, start + 1, end - start).cast("string"),
    )
    df = df.withColumn("kept_bytes", array_join(kept_segments, "").cast("binary"))
    kept_text = make_valid_utf8(col("kept_bytes").cast("string"))
    return df.withColumn(fields.text, when(column(fields.text).isNotNull(), kept_text))


def repeated_spans(
    documents: DataFrame,
    window: int = 100,
    fields: DocumentFields = DocumentFields(),
    bucket_windows: int = 4 << 20,
) -> DataFrame:
    """Return the `DOCUMENT_KEY` and `removed_spans` of each document containing a duplicate window.

    Spans are sorted, maximal byte ranges [`start`, `end`). A window is a duplicate if an equal one
    starts earlier in the same document, or in a document that sorts earlier by `DocumentFields.key`.
    Windows never cross documents, so a text shorter than `window` has none. `bucket_windows` sets how
    many windows a task holds in memory at a time; it does not affect the result.
    """
    if window < DIGIT_BYTES:
        raise ValueError(f"window must be at least {DIGIT_BYTES} bytes")
    spark = documents.sparkSession
    ship_package(spark)
    texts_df = documents.select(
        *fields.key(), fields.content().cast("binary").alias("text")
    )
    texts_df = texts_df.filter(length("text") >= window)
    total_bytes = texts_df.agg(F.sum(length("text"))).first()[0] or 1
    num_tasks = min(
        shuffle_partitions(spark), math.ceil(total_bytes / _LEAST_TASK_WINDOWS)
    )
    num_buckets = num_tasks * math.ceil(total_bytes / num_tasks / bucket_windows)
    hot_anchors = spark.sparkContext.broadcast(
        _find_hot_anchors(texts_df, window, total_bytes / num_buckets / 2)
    )
    if len(hot_anchors.value):
        # Row order determines which hot windows are shuffled, so sort to keep task retries deterministic.
        # Sorting also makes duplicate rows adjacent.
        texts_df = texts_df.sortWithinPartitions(*DOCUMENT_KEY)

    def route_to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _runs_by_block(_drop_consecutive_duplicates(batches), window):
            yield from _partition_runs(runs, hot_anchors.value, num_buckets)

    def find_bucket_duplicates(packed_runs: pa.Table) -> pa.Table:
        return _find_duplicate_ranges(packed_runs, window)

    packed_runs_df = texts_df.mapInArrow(
        route_to_buckets, "bucket int, runs binary, text binary"
    )
    # Assign buckets round-robin instead of by hash so every task gets the same number.
    by_bucket = packed_runs_df.repartitionById(num_tasks, col("bucket")).groupBy(
        "bucket"
    )
    return _merge_spans(
        by_bucket.applyInArrow(
            find_bucket_duplicates, "id long, tag long, start int, end int"
        )
    )


def _find_hot_anchors(
    texts_df: DataFrame, window: int, max_windows: float
) -> np.ndarray:
    """Estimate which anchors have more than `max_windows` windows, using a length-weighted sample.

    The estimate only determines where windows are sorted, so sampling error cannot affect results.
    """
    probability = least(
        greatest(length("text"), lit(8 * window)) / max_windows, lit(1.0)
    )
    sample_df = texts_df.withColumn("chance", probability).filter(
        rand(0) < col("chance")
    )
    # The tag is not needed here, so reuse its column for the sample weight (inverse probability).
    sample_df = sample_df.select(
        "id", F.round(1 / col("chance")).cast("long").alias("tag"), "text"
    )

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _runs_by_block(batches, window):
            runs = block.table
            weighted_counts = runs["windows"] * runs["tag"]
            yield pa.record_batch(
                {"anchor": runs["anchor"].view(np.int64), "windows": weighted_counts}
            )

    counts_df = sample_df.mapInArrow(count_windows, "anchor long, windows long")
    counts_df = counts_df.groupBy("anchor").agg(F.sum("windows").alias("windows"))
    hot_anchors_df = (
        counts_df.filter(col("windows") > max_windows)
        .orderBy(desc("windows"))
        .limit(MAX_HOT_ANCHORS)
    )
    return hot_anchors_df.toArrow()["anchor"].to_numpy().view(np.uint64)


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    start_after_gap = when(
        col("reached").isNull() | (col("start") > col("reached")),
        struct("start", "reached"),
    )
    merged_df = (
        spans.withColumn("reached", prev_max_end)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(collect_list(start_after_gap)).alias("openers"),
            F.max("end").alias("last_end"),
        )
    )
    merged_spans = transform(
        "openers",
        lambda boundary, index: struct(
            boundary["start"].alias("start"),
            coalesce(get("openers", index + 1)["reached"], "last_end").alias("end"),
        ),
    )
    return merged_df.select(*DOCUMENT_KEY, merged_spans.alias("removed_spans"))


@dataclass(frozen=True)
class _Runs:
    """Runs of windows (`_RUN` records) and the byte offsets of their text in `data`."""

    table: np.ndarray
    positions: np.ndarray
    data: bytes
    window: int

    def __getitem__(self, index) -> "_Runs":
        return _Runs(self.table[index], self.positions[index], self.data, self.window)

    def text(self) -> bytes:
        """Return the concatenated text of all runs."""
        ends = self.positions + self.table["windows"] + (self.window - 1)
        data = self.data
        return b"".join(
            [
                data[start:end]
                for start, end in zip(self.positions.tolist(), ends.tolist())
            ]
        )

    def repeat_mask(self) -> np.ndarray:
        """Flag each window that duplicates an earlier one in these runs. Runs must be sorted by anchor."""
        runs, counts = self.table, self.table["windows"]
        document_order = np.lexsort((runs["tag"], runs["id"]))
        document_rank = np.empty(len(runs), np.int64)
        document_rank[document_order] = np.cumsum(
            group_start_mask(runs["id"][document_order], runs["tag"][document_order])
        )

        starts = concat_ranges(self.positions, counts)
        is_group_start = np.zeros(len(starts), bool)
        is_group_start[sizes_to_offsets(counts)[:-1]] = group_start_mask(runs["anchor"])
        order, is_group_start = sort_suffixes(
            self.data, starts, self.window, is_group_start
        )

        corpus_positions = concat_ranges((document_rank << 32) + runs["start"], counts)[
            order
        ]
        group_starts, sizes = group_starts_and_sizes(is_group_start)
        is_duplicate = np.empty(len(starts), bool)
        is_duplicate[order] = corpus_positions > np.repeat(
            np.minimum.reduceat(corpus_positions, group_starts), sizes
        )
        return is_duplicate

    def narrowed(self, mask: np.ndarray) -> "_Runs":
        """Return the sub-runs formed by the selected windows. `mask` has one entry per window."""
        offsets = sizes_to_offsets(self.table["windows"])
        is_run_start = group_start_mask(mask)
        is_run_start[offsets[:-1]] = True
        starts, sizes = group_starts_and_sizes(is_run_start)
        starts, sizes = starts[mask[starts]], sizes[mask[starts]]
        run_indices = np.searchsorted(offsets, starts, "right") - 1
        return self._parts(run_indices, starts - offsets[run_indices], sizes)

    def single_windows(self) -> "_Runs":
        """Explode into one run per window, each anchored on a hash of the full window."""
        counts = self.table["windows"]
        exploded = self._parts(
            np.repeat(np.arange(len(counts)), counts), concat_ranges(0, counts), 1
        )
        anchors = exploded.table["anchor"]
        for offset in (
            *range(0, self.window - DIGIT_BYTES, DIGIT_BYTES),
            self.window - DIGIT_BYTES,
        ):
            anchors[:] = mix64(
                anchors + sliding_uint_view(self.data)[exploded.positions + offset]
            )
        return exploded

    def _parts(
        self, run_indices: np.ndarray, offsets: np.ndarray, windows: np.ndarray | int
    ) -> "_Runs":
        table = self.table[run_indices]
        table["start"] += offsets
        table["windows"] = windows
        return _Runs(
            table, self.positions[run_indices] + offsets, self.data, self.window
        )


def _drop_consecutive_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop rows with the same key as the previous row. They tie for earliest, so all would be shuffled."""
    for batch in filter(len, batches):
        is_new_key = group_start_mask(
            *(batch[name].to_numpy() for name in DOCUMENT_KEY)
        )
        yield batch if is_new_key.all() else batch.filter(is_new_key)


def _runs_by_block(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[_Runs]:
    return (
        _split_into_runs(block, window)
        for block in rebatch_by_bytes(batches, "text", _BLOCK_BYTES)
    )


def _split_into_runs(documents: pa.RecordBatch, window: int) -> _Runs:
    """Split the documents' windows into runs wherever the anchor changes."""
    data, offsets = flatten_bytes(documents["text"])
    stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.union1d(offsets, stops)
    slice_runs = []
    # Slices that fit in the CPU cache hash several times faster than a whole block.
    for offset in range(0, len(data) - window + 1, _SLICE_BYTES):
        anchors = _compute_minimisers(
            data[offset : offset + _SLICE_BYTES + window - 1], window
        )
        is_run_start = group_start_mask(anchors)
        is_run_start[
            boundaries[
                slice(*np.searchsorted(boundaries, [offset, offset + len(anchors)]))
            ]
            - offset
        ] = True
        starts, counts = group_starts_and_sizes(is_run_start)
        slice_runs.append((offset + starts, counts, anchors[starts]))
    positions, counts, anchors = map(np.concatenate, zip(*slice_runs))

    doc_indices = np.searchsorted(offsets, positions, "right") - 1
    runs = np.empty(len(positions), _RUN)
    for name in DOCUMENT_KEY:
        runs[name] = documents[name].to_numpy()[doc_indices]
    runs["start"], runs["windows"], runs["anchor"] = (
        positions - offsets[doc_indices],
        counts,
        mix64(anchors),
    )
    return _Runs(runs, positions, b"".join([data, _PADDING]), window)[
        positions < stops[doc_indices]
    ]


def _compute_minimisers(data: np.ndarray, window: int) -> np.ndarray:
    """Return each window's minimum hash over its substrings of about a quarter of the window length."""
    word_hashes = mix64(sliding_uint_view(data))
    hashes, covered_bytes = word_hashes, DIGIT_BYTES
    while covered_bytes + DIGIT_BYTES <= window // 4:
        hashes = (
            hashes[:-DIGIT_BYTES] * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[covered_bytes:]
        )
        covered_bytes += DIGIT_BYTES
    num_compared = 1
    while covered_bytes < window:
        step = min(num_compared, window - covered_bytes)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        num_compared = num_compared + step
        covered_bytes = covered_bytes + step
    return hashes


def _partition_runs(
    runs: _Runs, hot_anchors: np.ndarray, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Partition a block's runs into buckets.

    A hot anchor would overload its bucket, so its windows are deduplicated map-side first. Only the
    earliest occurrence of each is shuffled with its text, keyed by a hash of the full window.
    """
    is_hot = np.isin(runs.table["anchor"], hot_anchors)
    yield from _pack_runs_by_bucket(runs[~is_hot], num_buckets)
    hot_runs = runs[is_hot]
    hot_runs = hot_runs[np.argsort(hot_runs.table["anchor"])]
    for block in block_slices(hot_runs.table["windows"], 8 * _WINDOWS_PER_SORT):
        is_duplicate = hot_runs[block].repeat_mask()
        yield from _pack_runs_by_bucket(
            hot_runs[block].narrowed(~is_duplicate).single_windows(), num_buckets
        )
        duplicates = hot_runs[block].narrowed(is_duplicate)
        duplicates.table["anchor"] = mix64(
            (duplicates.table["id"] + duplicates.positions).view(np.uint64)
        )
        yield from _pack_runs_by_bucket(duplicates, num_buckets, with_text=False)


def _pack_runs_by_bucket(
    runs: _Runs, num_buckets: int, with_text: bool = True
) -> Iterator[pa.RecordBatch]:
    """Pack runs into one row per bucket. An anchor's high 32 bits pick the bucket, so only the low 32 are sent."""
    compress = zstandard.ZstdCompressor(level=4).compress
    bucket_ids = (runs.table["anchor"] >> np.uint64(32)).astype(np.int64) % num_buckets
    order = np.argsort(bucket_ids, kind="stable")
    runs, bucket_ids = runs[order], bucket_ids[order]
    runs.table["anchor"] &= np.uint64(0xFFFFFFFF)
    starts, sizes = group_starts_and_sizes(group_start_mask(bucket_ids))
    for block in block_slices(sizes, _BLOCK_BYTES // (4 * runs.window)):
        buckets = [
            runs[start : start + size]
            for start, size in zip(starts[block], sizes[block])
        ]
        tables = [compress(_transpose_bytes(bucket.table)) for bucket in buckets]
        texts = [compress(bucket.text()) if with_text else None for bucket in buckets]
        yield pa.record_batch([bucket_ids[starts[block]], tables, texts], _PARCEL)


def _transpose_bytes(table: np.ndarray) -> bytes:
    """Byte-transpose records (all first bytes, then all second bytes, etc.) to improve compression."""
    return table.view(np.uint8).reshape(len(table), -1).T.tobytes()


def _unpack_runs(packed_runs: pa.Table) -> np.ndarray:
    tables = (zstandard.decompress(packed.as_py()) for packed in packed_runs["runs"])
    records = (
        np.frombuffer(table, np.uint8).reshape(_RUN.itemsize, -1).T.tobytes()
        for table in tables
    )
    return np.frombuffer(b"".join(records), _RUN)


def _find_duplicate_ranges(packed_runs: pa.Table, window: int) -> pa.Table:
    """Return the byte ranges covered by the duplicate windows in one bucket."""
    duplicate_tables = [_unpack_runs(packed_runs.filter(packed_runs["text"].is_null()))]
    packed_runs = packed_runs.drop_null()
    table = _unpack_runs(packed_runs)
    data = b"".join(
        [
            *(zstandard.decompress(packed.as_py()) for packed in packed_runs["text"]),
            _PADDING,
        ]
    )
    runs = _Runs(
        table, sizes_to_offsets(table["windows"] + (window - 1))[:-1], data, window
    )
    runs = runs[np.argsort(table["anchor"])]

    _, sizes = group_starts_and_sizes(group_start_mask(runs.table["anchor"]))
    runs = runs[np.repeat(sizes > 1, sizes) | _may_have_duplicate_windows(runs)]
    group_starts, sizes = group_starts_and_sizes(group_start_mask(runs.table["anchor"]))
    bounds = np.append(group_starts, len(runs.table))
    for block in block_slices(
        np.diff(sizes_to_offsets(runs.table["windows"])[bounds]), _WINDOWS_PER_SORT
    ):
        block_runs = runs[bounds[block.start] : bounds[block.stop]]
        duplicate_tables.append(block_runs.narrowed(block_runs.repeat_mask()).table)

    duplicates = np.concatenate(duplicate_tables)
    ends = duplicates["start"] + duplicates["windows"] + np.int32(window - 1)
    return pa.table(
        {
            "id": duplicates["id"],
            "tag": duplicates["tag"],
            "start": duplicates["start"],
            "end": ends,
        }
    )


def _may_have_duplicate_windows(runs: _Runs) -> np.ndarray:
    """Flag runs that may contain equal windows. An unflagged run with a unique anchor needs no sorting.

    In a short run, the first digit of the last window lies within every other window. If two windows
    are equal, that digit must therefore recur later, offset by the distance between them.
    """
    counts = runs.table["windows"]
    data = runs.data
    window = runs.window
    digit_recurs = [
        data.find(
            data[last_start : last_start + DIGIT_BYTES],
            last_start + 1,
            last_start + window,
        )
        >= 0
        for last_start in (runs.positions + counts - 1).tolist()
    ]
    return np.array(digit_recurs, bool) | (counts - 1 + DIGIT_BYTES > window)
