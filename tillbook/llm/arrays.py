"""NumPy and Arrow helpers for the work that a task does on one block of rows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes start when laid end to end, followed by their total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The integers of each range `[start, start + size)`, one range after another."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def block_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs whose sizes add up to `limit` at most. A larger item stands alone."""
    offsets, first = sizes_to_offsets(sizes), 0
    while first < len(sizes):
        stop = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1,
        )
        yield slice(first, stop)
        first = stop


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Put small batches together, until one more like the last would take them over `limit` bytes."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size + batch.nbytes > limit:
            held = pa.Table.from_batches(held).combine_chunks().to_batches()
            yield from held
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], name: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Turn batches of any size into `blocks` by the bytes in their column `name`, which has no nulls.

    A worker outlives its tasks, so what the allocators hold on to is given back after each block.
    """
    for batch in coalesce_batches(batches, limit):
        for block in block_slices(pc.binary_length(batch[name]).to_numpy(), limit):
            yield batch[block]
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True for the first row, and for each row that differs from the one before it."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return changed


def group_starts_and_sizes(opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first index and the size of each group, given where groups open."""
    firsts = np.flatnonzero(opens)
    return firsts, np.diff(firsts, append=len(opens))


def mix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with their bits mixed; different values stay different."""
    for multiplier in _HASH_MULTIPLIERS:
        values = values * multiplier
        values ^= values >> np.uint64(31)
    return values


def sliding_uint_view(data: bytes | np.ndarray, width: int = 8) -> np.ndarray:
    """A view of `data` whose item i is the little-endian number in the `width` bytes from i on."""
    return np.ndarray(
        (max(len(data) - width + 1, 0),), f"<u{width}", data, strides=(1,)
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts, none of them null, laid end to end, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`, without copying."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """`values` cut into lists at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each two of `offsets`."""
    return list_array(lists.values, lists.offsets.to_numpy()[offsets])
