"""Pack tokenised documents into training sequences using first-fit decreasing bin packing.

Documents are split only if they exceed the sequence length. The pieces are randomly assigned to
groups, and each group is packed independently: longest piece first, each into the first sequence it
fits, which a tournament tree finds in logarithmic time. A random group has the same length
distribution as the corpus, so a few thousand pieces pack almost as efficiently as the full dataset.
"""

import math
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from tillbook.functions.columns import column
from tillbook.llm.arrays import (
    binary_array,
    block_slices,
    concat_lists,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    rebatch_by_bytes,
)
from tillbook.llm.corpus import DocumentFields, materialize
from tillbook.session import tune_arrow_batch_size
from tillbook.shipping import ship_package

ID_TYPE = np.dtype("<u4")

_BLOCK_BYTES = 4 << 20
_WORD_CACHE_BYTES = 16 << 20
_BYTES_PER_CALL = 1 << 12

# Covers words, digits, punctuation and all ASCII whitespace, to detect context-sensitive tokenizers.
_TOKENIZER_PROBE_TEXT = "It's  2 words,\n\n\tthen 34 (more) .\r\n\x0b\x0c Ünï New York "


class TournamentTree:
    """Tracks the free space in `num_bins` bins. Each internal node stores the maximum of its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)
        self._capacity = capacity

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin it fits, and return the bin index and the item's offset in it."""
        free_space, node = self._room, 1
        if size > free_space[node]:
            raise ValueError(f"No sequence has room for a piece of {size} tokens")
        while node < self._leaves:
            node = 2 * node + (free_space[2 * node] < size)
        placement = node - self._leaves, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    fields: DocumentFields = DocumentFields(),
) -> DataFrame:
    """Tokenise each text, append `eos_id`, and split it into full sequences and a remainder.

    Returns one row per piece: the document's id, `start` (the token offset in the document), `length`,
    `doc_tokens` and `ids`, encoded as little-endian uint32. Null or empty text yields only `eos_id`.
    Each row is a separate document, even if its id is null or duplicated. Other columns are ignored.
    Text is never truncated, and empty input returns no rows. `tokenizer_path` is a `tokenizers`
    library file, which only needs to be readable on the driver.
    """
    ship_package(documents.sparkSession)
    tune_arrow_batch_size(documents.sparkSession, _BLOCK_BYTES)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, "text", _BLOCK_BYTES):
            yield _build_piece_batch(
                block["id"],
                _worker_tokenizer(definition).encode(block["text"]),
                capacity,
                eos_id,
            )

    texts = documents.select(
        column(fields.id).cast("long").alias("id"),
        make_valid_utf8(fields.content()).alias("text"),
    )
    pieces = texts.mapInArrow(
        tokenize_batches,
        "id long, start long, length long, doc_tokens long, ids binary",
    )
    return pieces.withColumnRenamed("id", fields.id)


def pack_pieces(
    pieces: DataFrame, capacity: int, group_size: int = 4096, seed: int = 0
) -> DataFrame:
    """Pack pieces by `length`, adding each one's `sequence_id` and `offset` (contiguous from 0).

    Pieces are assigned to groups of about `group_size` by a random key hashed from their input
    position, so duplicate rows are spread out too. The key is materialized to keep task retries
    deterministic, and it also breaks ties between pieces of equal length. Sequence ids are unique but
    not consecutive. Existing `sequence_id` and `offset` columns are replaced, and all others are
    preserved. A group holds only lengths and keys; placements are joined back to the pieces
    afterwards, so payload size does not affect a group's memory use.
    """
    pieces = pieces.drop("sequence_id", "offset")
    random_key = xxhash64(lit(seed), monotonically_increasing_id()).alias("draw")
    staged_pieces = materialize(
        pieces.select(struct("*").alias("piece"), "length", random_key), "pieces"
    )
    num_groups = max(1, math.ceil(staged_pieces.row_count / group_size))

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("draw", "ascending")])
        tree = TournamentTree(len(group), capacity)
        bins, offsets = np.array(
            [tree.place(length) for length in group["length"].to_pylist()]
        ).T
        sequence_ids = bins * num_groups + key[0].as_py()
        return pa.table(
            {"draw": group["draw"], "sequence_id": sequence_ids, "offset": offsets}
        )

    lengths = staged_pieces.rows.select(
        "length", "draw", pmod("draw", lit(num_groups)).alias("group")
    )
    placements = lengths.groupBy("group").applyInArrow(
        pack_group, "draw long, sequence_id long, offset long"
    )
    # XXH64 maps distinct longs to distinct hashes, so `draw` is a unique join key.
    return staged_pieces.rows.join(placements.hint("shuffle_hash"), "draw").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed_df: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `ids` padded to `capacity`, and `piece_lengths`."""
    pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    ids = rpad(
        aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)),
        capacity * 4,
        padding,
    )
    sequences = packed_df.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.length").alias("piece_lengths")
    )


class _BlockTokenizer:
    """Encodes blocks of texts. If the tokenizer discards whitespace, each distinct word is encoded once.

    The first `_WORD_CACHE_BYTES` of distinct words, which include all the common ones, are also cached
    across blocks.
    """

    def __init__(self, definition: str):
        # Each task has one core, so the library's own threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array(_TOKENIZER_PROBE_TEXT.split())
        self._ids = self._encode_each(self._words)
        self._by_word = (
            self._encode_each(pa.array([_TOKENIZER_PROBE_TEXT])).values
            == self._ids.values
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return self._encode_each(texts)
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        return concat_lists(
            self._recall(words.dictionary).take(words.indices),
            word_lists.offsets.to_numpy(),
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        # Look up cached words in the block, so the hash table is built from the block's words only.
        block_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[block_indices.drop_null().to_numpy()] = np.flatnonzero(
            block_indices.is_valid()
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self._ids, self._encode_each(uncached_words)])
        if self._words.nbytes + uncached_words.nbytes <= _WORD_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = array("I"), array("i", [0])
        for block in block_slices(pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL):
            strings = texts[block].to_numpy(zero_copy_only=False).tolist()
            for encoded in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            ):
                ids.fromlist(encoded.ids)
                offsets.append(len(ids))
        return list_array(np.asarray(ids), np.asarray(offsets))


@lru_cache(maxsize=1)
def _worker_tokenizer(definition: str) -> _BlockTokenizer:
    return _BlockTokenizer(definition)


def _build_piece_batch(
    doc_ids: pa.Array, tokens: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    ids = np.insert(tokens.values.to_numpy(), offsets[1:], eos_id).astype(
        ID_TYPE, copy=False
    )
    doc_tokens = np.diff(offsets) + 1
    piece_counts = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    starts = concat_ranges(0, piece_counts) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": binary_array(ids, sizes_to_offsets(lengths * ID_TYPE.itemsize)).cast(
                pa.binary()
            ),
        }
    )
