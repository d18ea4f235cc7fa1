"""Depth-limited suffix sorting using a most-significant-digit (MSD) radix sort."""

import numpy as np

from tillbook.llm.arrays import sliding_uint_view, group_start_mask, concat_ranges

DIGIT_BYTES = 8


def sort_suffixes(
    data: bytes,
    starts: np.ndarray,
    depth: int,
    is_group_start: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` at offsets `starts` by their first `depth` bytes.

    Returns the sort order, as indices into `starts`, and a mask over that order marking the start of
    each group of equal prefixes. Pass `is_group_start` if the suffixes are already grouped by a more
    significant digit; they are then sorted within those groups. `data` must extend at least
    `depth + DIGIT_BYTES` bytes past the last start offset.

    Each pass reads the next digit and reorders only the groups in which that digit differs.
    """
    digits = sliding_uint_view(data)
    starts = starts.astype(np.int64)
    order = np.arange(len(starts))
    is_group_start = order == 0 if is_group_start is None else is_group_start.copy()

    for offset in range(0, depth, DIGIT_BYTES):
        digit = digits[offset:][starts]
        if depth - offset < DIGIT_BYTES:
            digit &= np.uint64(256 ** (depth - offset) - 1)
        mismatches = np.flatnonzero(group_start_mask(digit) & ~is_group_start)
        if not len(mismatches):
            continue

        bounds = np.append(np.flatnonzero(is_group_start), len(is_group_start))
        groups = np.searchsorted(bounds, mismatches, "right") - 1
        groups = groups[group_start_mask(groups)]
        sizes = bounds[groups + 1] - bounds[groups]
        indices = concat_ranges(bounds[groups], sizes)
        sorted_indices = indices[
            _argsort_within_groups(digit[indices].byteswap(), sizes)
        ]
        order[indices], starts[indices] = order[sorted_indices], starts[sorted_indices]
        is_group_start[indices] |= group_start_mask(digit[sorted_indices])
    return order, is_group_start


def _argsort_within_groups(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the indices that sort each contiguous group. Two plain sorts are faster than one lexsort."""
    value_order = np.argsort(values)
    group_keys = np.repeat(np.arange(len(sizes)) << 32, sizes)
    return value_order[
        np.sort(group_keys[value_order] | np.arange(len(values))) & 0xFFFFFFFF
    ]
