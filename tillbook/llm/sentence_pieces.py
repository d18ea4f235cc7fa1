"""Column functions for SentencePiece encoding and decoding, with ids matching the reference library.

Each task concatenates the distinct words in a block of texts and indexes them with a suffix array.
Piece occurrences are found by binary search, sorted by position into a lattice and relaxed from left
to right (see `piece_lattice`). No shuffle is required, and other columns are unaffected.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tillbook.llm.arrays import (
    binary_array,
    block_slices,
    flatten_bytes,
    concat_lists,
    list_array,
    sizes_to_offsets,
)
from tillbook.llm.corpus import map_texts
from tillbook.llm.piece_lattice import segment
from tillbook.llm.piece_model import PieceModel
from tillbook.shipping import ship_package

_BLOCK_BYTES = 8 << 20
_IDS_PER_BATCH = 1 << 19

# Python escapes each invalid UTF-8 byte as one of these surrogates, while SentencePiece emits U+FFFD.
# The last entry drops the sentinel used for control ids.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDCFF), "\N{REPLACEMENT CHARACTER}"
) | {0xDCFF: ""}


def encode(text: Column, model: PieceModel) -> Column:
    """Encode each text as piece ids, without truncation or BOS/EOS tokens.

    Null and empty texts produce an empty array. The ids depend only on the text, so duplicate rows
    get the same ids and other columns have no effect. Empty input produces empty output.
    """
    return map_texts(
        lambda texts: encode_block(texts, model), text, "array<int>", _BLOCK_BYTES
    )


def encode_verified(text: Column, model: PieceModel) -> Column:
    """Return a struct of the `ids` from `encode` and `round_trip`, true if they decode to the input.

    The round trip fails when the model's normalisation is lossy, e.g. for a literal U+2581.
    """

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = encode_block(texts, model)
        round_trip = pc.equal(decode_block(ids, model).cast(texts.type), texts)
        return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

    return map_texts(
        encode_and_verify,
        text,
        "struct<ids array<int>, round_trip boolean>",
        _BLOCK_BYTES,
    )


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode each array of ids to text. Null and empty arrays produce an empty string.

    Control ids produce no output, null or out-of-range ids are treated as unknown, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    ship_package(SparkSession.active())

    @arrow_udf("string")
    def decoded(id_lists: pa.Array) -> pa.Array:
        return decode_block(id_lists, model)

    return decoded(ids)


def encode_block(texts: pa.Array, model: PieceModel) -> pa.ListArray:
    """Encode an Arrow array of UTF-8 byte strings as lists of piece ids."""
    data, offsets = flatten_bytes(
        pa.array((model.normalise(text.as_py()) for text in texts), pa.binary())
    )
    if not len(data):
        return list_array(np.empty(0, np.int32), offsets)
    is_word_start = np.zeros(len(data) + 1, bool)
    if model.splits_at_spaces:
        is_space = data == ord(" ")
        np.greater(is_space[1:], is_space[:-1], out=is_word_start[1:-1])
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)

    words = binary_array(data, word_offsets).dictionary_encode()
    ids = segment(words.dictionary, model)
    return concat_lists(ids.take(words.indices), np.searchsorted(word_offsets, offsets))


def decode_block(id_lists: pa.Array, model: PieceModel) -> pa.Array:
    """Decode an Arrow array of piece id lists to strings."""
    counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    texts = []
    for batch in block_slices(counts, _IDS_PER_BATCH):
        ids = id_lists[batch].flatten().fill_null(model.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < model.size), ids, model.unknown).astype(
            np.int32
        )
        offsets = sizes_to_offsets(counts[batch])

        non_control = np.append(np.flatnonzero(~model.is_control[ids]), len(ids))
        text_starts = non_control[np.searchsorted(non_control, offsets[:-1])]
        ids[text_starts[text_starts < offsets[1:]]] += model.size
        data, byte_offsets = flatten_bytes(model.surfaces.take(ids))
        texts.append(_decode_utf8(binary_array(data, byte_offsets[offsets])))
    return pa.concat_arrays(texts)


def _decode_utf8(encoded: pa.Array) -> pa.Array:
    try:
        return encoded.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            text.decode(errors="surrogateescape") for text in encoded.to_pylist()
        )
        return pa.array(
            [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in escaped],
            pa.string(),
        )
