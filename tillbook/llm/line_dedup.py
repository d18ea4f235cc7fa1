"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

Two lines are within k edits of each other only if deleting at most k characters from each makes
them equal. Each line therefore emits the hashes of its deletion variants, a shuffle on the hash
produces candidate pairs, and each pair's edit distance is verified on the original text.

A line has about length ** k variants, so two lossless pruning steps run first. Identical lines are
deduplicated by a 128-bit digest. Then, since lines within k edits must share one of k + 1 segments,
variants that cannot match are skipped: all variants of a line with no shared segment, and those
that delete from the shared segment.
"""

from collections.abc import Iterator
from itertools import combinations
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    floor,
    get,
    inline,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillbook.functions.columns import column, with_column_no_inline
from tillbook.llm.arrays import (
    block_slices,
    group_start_mask,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    rebatch_by_bytes,
)
from tillbook.llm.corpus import (
    DOCUMENT_KEY,
    DocumentFields,
    unique_column_name,
    materialize,
    join_findings,
)
from tillbook.operators.joins import join_lookup, join_salted
from tillbook.shipping import ship_package
from tillbook.sources.storage import StoragePath, work_folder

_PLACE = [*DOCUMENT_KEY, "line_number"]
_DIGEST = ["digest_high", "digest_low"]
_PLACE_SCHEMA = "id long, tag long, line_number int"

_VARIANTS_PER_BATCH = 1 << 18

# Variants use a polynomial hash modulo 2 ** 64. The base is odd, so it has a modular inverse.
_BASE = 0x9E3779B97F4A7C15


def remove_repeated_lines(
    documents: DataFrame,
    max_edits: int = 1,
    min_near_length: int = 16,
    fields: DocumentFields = DocumentFields(),
) -> DataFrame:
    """Drop each line within `max_edits` character edits of an earlier line in the corpus.

    Text is split on line feeds, and lines are ordered by `DocumentFields.key`, then by line number.
    Matching runs against the input, so a dropped line can still match later ones. An edit inserts,
    deletes or replaces a character. Since one edit can turn a very short line into an unrelated one,
    lines under `min_near_length` characters must match exactly. Blank lines are always kept.

    Returns every row with its deduplicated text and `removed_lines`, the zero-based numbers of the
    dropped lines. An existing column of that name is replaced, and all others are preserved. Null and
    empty texts are unchanged. Lines are compared in full regardless of length. Rows with the same id
    and text count as one document and get the same result, null ids sort last, and empty input
    returns no rows.
    """
    duplicates = repeated_lines(documents, max_edits, min_near_length, fields)
    df = join_findings(documents, duplicates, "removed_lines", fields)
    lines_col = unique_column_name(df, "lines")
    has_removals = F.size("removed_lines") > 0
    df = with_column_no_inline(
        df, lines_col, when(has_removals, split(column(fields.text), "\n"))
    )
    kept_indices = array_except(
        sequence(lit(0), F.size(lines_col) - 1), "removed_lines"
    )
    text = array_join(
        transform(kept_indices, lambda index: get(lines_col, index)), "\n"
    )
    return df.withColumn(
        fields.text, when(has_removals, text).otherwise(column(fields.text))
    ).drop(lines_col)


def repeated_lines(
    documents: DataFrame,
    max_edits: int = 1,
    min_near_length: int = 16,
    fields: DocumentFields = DocumentFields(),
) -> DataFrame:
    """Return `DOCUMENT_KEY` and `removed_lines` for each document that `remove_repeated_lines` modifies."""
    if not 0 <= max_edits < min_near_length:
        raise ValueError("max_edits must be at least 0 and less than min_near_length")
    line = col("line")
    exploded_lines = posexplode(split(column(fields.text), "\n")).alias(
        "line_number", "line"
    )
    lines = documents.select(*fields.key(), column(fields.text)).select(
        *DOCUMENT_KEY, exploded_lines
    )
    lines = lines.filter(line.rlike(r"\S")).withColumns(
        {name: xxhash64(lit(seed), line) for seed, name in enumerate(_DIGEST)}
    )

    with work_folder(documents.sparkSession, "line_dedup") as folder:
        distinct = materialize(
            _distinct_lines(lines, max_edits, min_near_length), "distinct", folder
        ).rows
        near_dups = (
            _find_near_duplicate_lines(lines, distinct, max_edits, folder)
            if max_edits
            else distinct.limit(0)
        )
        duplicate_digests = (
            distinct.filter(col("copies") > 1)
            .select(*_DIGEST, struct(*_PLACE).alias("keeper"))
            .join(near_dups.select(*_DIGEST, lit(True).alias("near")), _DIGEST, "full")
        )
        matched_df = join_salted(
            lines.drop("line"), duplicate_digests, _DIGEST, distinct, "copies", "inner"
        )
        removed_df = matched_df.filter(col("near") | (struct(*_PLACE) != col("keeper")))
        line_numbers = sort_array(collect_set("line_number")).alias("removed_lines")
        return materialize(
            removed_df.groupBy(*DOCUMENT_KEY).agg(line_numbers), "repeated_lines"
        ).rows


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check whether the Levenshtein distance is at most `max_edits`, in time linear in the string length."""
    if max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    if prefix_len == min(len(left), len(right)):
        return True
    steps = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in steps
    )


def _distinct_lines(
    lines: DataFrame, max_edits: int, min_near_length: int
) -> DataFrame:
    """Return one row per distinct line with its digest, first location, occurrence count and segments."""
    lines = lines.withColumn("length", F.length("line"))
    segments = when(col("length") >= min_near_length, _split_segments(max_edits))
    return (
        lines.withColumn("segments", segments)
        .groupBy(*_DIGEST)
        .agg(
            F.min(struct(*_PLACE, "segments")).alias("first"),
            count("*").alias("copies"),
        )
        .select(*_DIGEST, "first.*", "copies")
    )


def _split_segments(max_edits: int) -> Column:
    """Split a line into segments (`key`, `start`, `end`) for each possible length of a pair's shorter line.

    The first and last segments are anchored to the ends of the line. Edits can shift the inner ones.
    """
    line = col("line")
    length = col("length")
    segments = []
    for shorter_length in (
        length - length_diff for length_diff in range(max_edits + 1)
    ):
        size = floor(shorter_length / (max_edits + 1)).cast("int")
        shifts = range(-max_edits, max_edits + 1)
        inner_starts = [
            (index, size * index + shift)
            for index in range(1, max_edits)
            for shift in shifts
        ]
        for index, start in [(0, lit(0)), *inner_starts, (max_edits, length - size)]:
            key = xxhash64(shorter_length, lit(index), substring(line, start + 1, size))
            segments.append(
                struct(
                    key.alias("key"), start.alias("start"), (start + size).alias("end")
                )
            )
    return array(*segments)


def _shared_segments(distinct: DataFrame, folder: StoragePath) -> DataFrame:
    """Return the segments that occur in multiple distinct lines, each with its line's location.

    Templated lines all share a segment, so the join is salted to handle the skew.
    """
    keys = distinct.select(explode(array_distinct("segments.key")).alias("key"))
    shared_keys = materialize(
        keys.groupBy("key").count().filter(col("count") > 1), "shared", folder
    ).rows
    segments = distinct.select(*_PLACE, inline("segments"))
    return join_salted(
        segments, shared_keys.select("key"), ["key"], shared_keys, "count", "left_semi"
    )


def _find_near_duplicate_lines(
    lines: DataFrame, distinct: DataFrame, max_edits: int, folder: StoragePath
) -> DataFrame:
    """Return the digests of lines whose first occurrence is within `max_edits` of an earlier line."""
    ship_package(lines.sparkSession)
    candidates = (
        _shared_segments(distinct, folder)
        .groupBy(*_PLACE)
        .agg(F.max("start").alias("intact_start"), F.min("end").alias("intact_end"))
    )
    candidates, num_candidates, _ = materialize(candidates, "suspects", folder)
    candidates = join_lookup(
        lines, candidates, _PLACE, "inner", lookup_rows=num_candidates
    ).dropDuplicates(_PLACE)
    candidates = materialize(candidates, "suspect_lines", folder).rows

    def generate_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, "line", _VARIANTS_PER_BATCH):
            yield from _variant_batches(block, max_edits)

    @arrow_udf("boolean")
    def is_near_duplicate(left_lines: pa.Array, right_lines: pa.Array) -> pa.Array:
        pairs = zip(left_lines.to_pylist(), right_lines.to_pylist())
        return pa.array(
            [is_within_edit_distance(left, right, max_edits) for left, right in pairs],
            pa.bool_(),
        )

    candidates = candidates.withColumn("line", make_valid_utf8("line"))
    gap_schema = ", ".join(f"gap_{index} int" for index in range(max_edits))
    pairs = (
        candidates.mapInArrow(
            generate_variants, f"variant long, {_PLACE_SCHEMA}, {gap_schema}"
        )
        .repartition("variant")
        .sortWithinPartitions("variant", *_PLACE)
        .mapInArrow(
            _pair_with_earlier,
            f"later struct<{_PLACE_SCHEMA}>, earlier struct<{_PLACE_SCHEMA}>",
        )
        .distinct()
    )
    location = struct(*_PLACE)
    return (
        pairs.join(
            candidates.select(location.alias("earlier"), col("line").alias("original")),
            "earlier",
        )
        .join(candidates.select(location.alias("later"), "line", *_DIGEST), "later")
        .filter(is_near_duplicate("line", "original"))
        .select(*_DIGEST)
        .distinct()
    )


class _DeletionVariants(NamedTuple):
    """A batch of line variants, each with some characters deleted.

    `settled` is the hash of the characters retained before position `resume`. Each array in `gaps`
    holds the position of one deletion, relative to the variant.
    """

    line: np.ndarray
    resume: np.ndarray
    settled: np.ndarray
    gaps: tuple[np.ndarray, ...]


def _variant_batches(
    candidates: pa.RecordBatch, max_edits: int
) -> Iterator[pa.RecordBatch]:
    """Hash each deletion variant in constant time using prefix sums, without building its text."""
    texts = candidates["line"].to_pylist()
    lengths = np.array([len(text) for text in texts])
    offsets = sizes_to_offsets(lengths)
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    char_positions = concat_ranges(0, lengths)
    terms = (
        mix64(code_points + 1)
        * np.cumprod(np.full(lengths.max(), _BASE, np.uint64))[char_positions]
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
    intact_bounds = [
        np.repeat(candidates[name].to_numpy(), lengths)
        for name in ("intact_start", "intact_end")
    ]
    deletable = np.flatnonzero(
        (char_positions < intact_bounds[0]) | (char_positions >= intact_bounds[1])
    )

    def expand_variants(variants: _DeletionVariants) -> Iterator[pa.RecordBatch]:
        num_deleted = len(variants.gaps)
        ends = offsets[variants.line + 1]
        shift = np.uint64(pow(_BASE, -num_deleted, 2**64))
        hashes = (
            variants.settled
            + (prefix_sums[ends] - prefix_sums[variants.resume]) * shift
        )
        gaps = [*variants.gaps, *[np.full(len(hashes), -1)] * (max_edits - num_deleted)]
        yield pa.record_batch(
            {"variant": hashes.view(np.int64)}
            | {name: candidates[name].take(variants.line) for name in _PLACE}
            | {f"gap_{index}": gap.astype(np.int32) for index, gap in enumerate(gaps)}
        )
        if num_deleted == max_edits:
            return
        starts = np.searchsorted(deletable, variants.resume)
        counts = np.searchsorted(deletable, ends) - starts
        for block in block_slices(counts, _VARIANTS_PER_BATCH):
            parent = np.repeat(np.arange(block.start, block.stop), counts[block])
            delete_pos = deletable[concat_ranges(starts[block], counts[block])]
            prefix_hash = (
                variants.settled[parent]
                + (prefix_sums[delete_pos] - prefix_sums[variants.resume[parent]])
                * shift
            )
            gaps = (
                *(gap[parent] for gap in variants.gaps),
                char_positions[delete_pos] - num_deleted,
            )
            yield from expand_variants(
                _DeletionVariants(
                    variants.line[parent], delete_pos + 1, prefix_hash, gaps
                )
            )

    return expand_variants(
        _DeletionVariants(
            np.arange(len(texts)), offsets[:-1], np.zeros(len(texts), np.uint64), ()
        )
    )


def _pair_with_earlier(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each line with at most one earlier line per shared variant.

    Input must be sorted by variant, then by location. Only the first line with each set of gaps is
    stored, so memory is bounded by line length no matter how many lines share the variant.
    """
    current_variant, earliest_by_gaps = None, {}
    for batch in filter(len, batches):
        max_edits = batch.num_columns - 1 - len(_PLACE)
        is_group_start = np.append(group_start_mask(batch["variant"].to_numpy()), False)
        is_group_start[0] = False
        candidates = batch.filter(~(is_group_start[:-1] & is_group_start[1:]))
        pairs = set()
        for variant, *rest in zip(
            *(values.to_numpy().tolist() for values in candidates.columns)
        ):
            location = tuple(rest[: len(_PLACE)])
            gaps = [gap for gap in rest[len(_PLACE) :] if gap >= 0]
            if variant != current_variant:
                current_variant, earliest_by_gaps = variant, {}
            if (
                match := _register_and_find_earliest_match(
                    earliest_by_gaps, location, gaps, max_edits
                )
            ) < location:
                pairs.add((location, match))
        if pairs:
            location_type = pa.struct(batch.select(_PLACE).schema)
            yield pa.record_batch(
                [pa.array(side, location_type) for side in zip(*pairs)],
                ["later", "earlier"],
            )


def _register_and_find_earliest_match(
    earliest_by_gaps: dict, location: tuple, gaps: list[int], max_edits: int
) -> tuple:
    """Register a line for its variant and return the earliest matching location, which may be its own.

    A gap shared by two lines is one substitution, and any other gap is an insertion or a deletion.
    `earliest_by_gaps` therefore indexes a line by each subset of its gaps and the number of remaining gaps.
    """
    match = location
    for shared_gaps in (
        subset for size in range(len(gaps) + 1) for subset in combinations(gaps, size)
    ):
        earliest_by_gaps.setdefault(
            (shared_gaps, len(gaps) - len(shared_gaps)), location
        )
        for num_unshared in range(max_edits - len(gaps) + 1):
            match = min(
                match, earliest_by_gaps.get((shared_gaps, num_unshared), location)
            )
    return match
