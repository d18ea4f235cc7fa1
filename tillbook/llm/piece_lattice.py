"""Build a lattice of all piece occurrences with a suffix array and find its best path (Viterbi)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    binary_array,
    block_slices,
    group_start_mask,
    flatten_bytes,
    concat_lists,
    list_array,
    sizes_to_offsets,
    concat_ranges,
)
from tillbook.llm.piece_model import PieceModel
from tillbook.llm.suffixes import DIGIT_BYTES, sort_suffixes

# Never occurs in valid UTF-8. It sorts after all other bytes, and no piece can span it.
_SEPARATOR = 0xFF

_LATTICE_BYTES = 1 << 18
_MAX_VECTORISED_LENGTH = 64
_POSITIONS_PER_BATCH = 1 << 12


def segment(words: pa.Array, model: PieceModel) -> pa.ListArray:
    """Return the piece ids of each normalised word, batching words into lattices of bounded size."""
    data, offsets = flatten_bytes(words)
    oversized = np.flatnonzero(np.diff(offsets) > _LATTICE_BYTES)
    splits = [
        split
        for i in oversized
        for split in _find_safe_split_points(data, offsets[i], offsets[i + 1], model)
    ]
    boundaries = np.sort(np.append(offsets, np.array(splits, np.int64)))
    chunks = binary_array(data, boundaries)
    ids = [
        _segment_batch(chunks[block], model)
        for block in block_slices(np.diff(boundaries), _LATTICE_BYTES)
    ]
    return concat_lists(pa.concat_arrays(ids), np.searchsorted(boundaries, offsets))


def _find_safe_split_points(
    data: np.ndarray, start: int, end: int, model: PieceModel
) -> Iterator[int]:
    """Yield byte offsets where an oversized word can be split without changing its segmentation."""
    window_size = _LATTICE_BYTES
    while end - start > window_size:
        char_offsets = _character_starts(data[start : start + window_size])
        complete_chars = data[start : start + char_offsets[-1]]
        split = _Lattice(complete_chars, char_offsets[:-1], model).certain_position()
        start = start + char_offsets[split]
        window_size = _LATTICE_BYTES if split else 2 * window_size
        if split:
            yield start


def _character_starts(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero((data & 0xC0) != 0x80)


def _segment_batch(words: pa.Array, model: PieceModel) -> pa.ListArray:
    data, offsets = flatten_bytes(words)
    data = np.insert(data, offsets[1:], _SEPARATOR)
    char_offsets = _character_starts(data)
    starts, ids = _Lattice(data, char_offsets, model).best_path()

    byte_offsets = char_offsets[starts]
    is_separator = data[byte_offsets] == _SEPARATOR
    is_unknown = (ids == model.unknown) & ~is_separator
    counts = np.where(is_separator, 0, 1)
    if len(model.byte_ids):
        counts[is_unknown] = np.diff(byte_offsets, append=len(data))[is_unknown]
        ids = np.repeat(ids, counts)
        ids[ids == model.unknown] = model.byte_ids[
            data[concat_ranges(byte_offsets[is_unknown], counts[is_unknown])]
        ]
    else:
        # Without byte fallback, consecutive unknown characters collapse into one unknown piece.
        counts[is_unknown & ~group_start_mask(is_unknown)] = 0
        ids = np.repeat(ids, counts)
    return list_array(ids, np.append(0, np.cumsum(counts)[is_separator]))


def _find_piece_occurrences(
    data: np.ndarray, char_offsets: np.ndarray, model: PieceModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting character position and id of every piece occurrence.

    Suffixes that start with a given piece form a contiguous range of the suffix array, which is
    located with two binary searches.
    """
    depth = model.spellings.itemsize
    padded = data.tobytes() + bytes(depth + DIGIT_BYTES)
    suffix_array, _ = sort_suffixes(padded, char_offsets, depth)
    prefixes = np.ndarray((len(data),), f"S{depth}", padded, strides=(1,))
    upper_bounds = np.strings.ljust(model.spellings, depth, bytes([_SEPARATOR]))
    sorted_prefixes = prefixes[char_offsets[suffix_array]]
    range_starts = np.searchsorted(sorted_prefixes, model.spellings)
    counts = np.searchsorted(sorted_prefixes, upper_bounds, "right") - range_starts
    return suffix_array[concat_ranges(range_starts, counts)], np.repeat(
        model.spelling_ids, counts
    )


class _Lattice:
    """Edges between character positions, sorted by end position and then by start position.

    The incoming edges of position p have indices `first[p]:first[p + 1]`. A *joint* is a cut point:
    no edge spans it, so the segments between cut points are independent. After relaxation,
    `last[p]` is the backpointer to the final edge of the best path to p.
    """

    def __init__(self, data: np.ndarray, char_offsets: np.ndarray, model: PieceModel):
        (starts, ids), length = _find_piece_occurrences(data, char_offsets, model), len(
            char_offsets
        )
        in_vocab = np.zeros(length, bool)
        in_vocab[starts[model.lengths[ids] == 1]] = True
        # Add an unknown edge for each out-of-vocabulary character, plus a sentinel edge into position 0.
        unknown_starts = np.append(-1, np.flatnonzero(~in_vocab))
        starts = np.append(starts, unknown_starts)
        ids = np.append(ids, np.full(len(unknown_starts), model.unknown))

        longest_first = np.argsort(-model.lengths, kind="stable").astype(np.int32)
        id_bits = model.size.bit_length()
        edges = ((starts + model.lengths[ids]) << id_bits) | np.argsort(longest_first)[
            ids
        ]
        edges.sort()
        ends = edges >> id_bits
        self.ids = longest_first[edges & ((1 << id_bits) - 1)]
        self.starts = ends - model.lengths[self.ids]
        self.first = sizes_to_offsets(np.bincount(ends))

        min_starts = np.minimum.accumulate(self.starts[self.first[-2:0:-1]])[::-1]
        self.is_joint = np.append(min_starts == np.arange(length), True)
        self.model = model
        self.best = np.zeros(length + 1)
        self.last = self.first[:-1].copy()
        self._relax()

    def best_path(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and piece id of each edge on the maximum-weight path."""
        on_path = np.zeros(len(self.last), bool)
        ends = np.flatnonzero(self.is_joint)[1:]
        while len(ends):
            on_path[ends] = True
            ends = self.starts[self.last[ends]]
            ends = ends[~self.is_joint[ends]]
        return self.starts[self.last[on_path]], self.ids[self.last[on_path]]

    def certain_position(self) -> int:
        """Return a late position that stays on the best path for any continuation, or 0 if none.

        The best path must visit one of the trailing positions, so it also passes through the point
        where their backtraces converge.
        """
        ends = set(range(len(self.last))[-self.model.lengths.max() :])
        while max(ends) > 0:
            position = max(ends)
            may_merge_with_next = self.ids[
                self.last[position]
            ] == self.model.unknown and not len(self.model.byte_ids)
            if len(ends) == 1 and not may_merge_with_next:
                return position
            ends = (ends - {position}) | {self.starts[self.last[position]]}
        return 0

    def _relax(self) -> None:
        cut_points = np.flatnonzero(self.is_joint)
        is_long = np.diff(cut_points) > _MAX_VECTORISED_LENGTH
        self._relax_in_lockstep(cut_points[:-1][~is_long] + 1)
        positions = concat_ranges(
            cut_points[:-1][is_long] + 1, np.diff(cut_points)[is_long]
        )
        for batch_start in range(0, len(positions), _POSITIONS_PER_BATCH):
            self._relax_in_turn(
                positions[batch_start : batch_start + _POSITIONS_PER_BATCH]
            )

    def _arriving(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = self.first[positions + 1] - self.first[positions]
        return concat_ranges(self.first[positions], counts), counts

    def _relax_in_lockstep(self, ends: np.ndarray) -> None:
        """Relax all short segments together, advancing one position per vectorised step."""
        while len(ends):
            edges, counts = self._arriving(ends)
            starts = self.starts[edges]
            offsets = sizes_to_offsets(counts)[:-1]
            scores = self.best[starts] + self.model.weights(
                self.ids[self.last[starts]], self.ids[edges]
            )
            best_scores = np.maximum.reduceat(scores, offsets)
            best_indices = np.flatnonzero(scores == np.repeat(best_scores, counts))
            if len(best_indices) > len(ends):
                best_indices = best_indices[np.searchsorted(best_indices, offsets)]
            self.last[ends] = edges[best_indices]
            active = ~self.is_joint[ends]
            self.best[ends[active]] = best_scores[active]
            ends = ends[active] + 1

    def _relax_in_turn(self, ends: np.ndarray) -> None:
        """Relax long segments sequentially, precomputing each edge's weight for every predecessor."""
        edges, counts = self._arriving(ends)
        starts = self.starts[edges]
        prev_edges, prev_counts = self._arriving(starts)
        weights = self.model.weights(
            self.ids[prev_edges], np.repeat(self.ids[edges], prev_counts)
        ).tolist()
        shifts = (sizes_to_offsets(prev_counts)[:-1] - self.first[starts]).tolist()
        candidates = list(zip(starts.tolist(), shifts))
        offsets = sizes_to_offsets(counts).tolist()
        best_scores = memoryview(self.best)
        backpointers = memoryview(self.last)
        for end, first_edge, lo, hi in zip(
            ends.tolist(), self.first[ends].tolist(), offsets, offsets[1:]
        ):
            scores = [
                best_scores[start] + weights[shift + backpointers[start]]
                for start, shift in candidates[lo:hi]
            ]
            max_score = max(scores)
            best_scores[end] = 0.0 if self.is_joint[end] else max_score
            backpointers[end] = first_edge + scores.index(max_score)
