import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when
from tokenizers import Tokenizer

from tests.llm import samples
from tillbook.llm import queries
from tillbook.llm.packing import (
    TournamentTree,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)


def expected_pieces(rows, tokenizer_name: str, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_name))
    pieces = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), capacity):
            piece = np.array(ids[start : start + capacity], "<u4")
            pieces[doc_id, start, len(piece), len(ids), piece.tobytes()] += 1
    return pieces


def sequence_lengths(packed_pieces) -> dict[int, int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return lengths


@settings(max_examples=200)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_tournament_tree_matches_first_fit(sizes):
    tree = TournamentTree(len(sizes), 20)
    bin_loads = [0] * len(sizes)
    for size in sizes:
        expected_bin = next(i for i, load in enumerate(bin_loads) if load + size <= 20)
        assert tree.place(size) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += size


def test_rejects_piece_longer_than_sequence():
    with pytest.raises(ValueError, match="room"):
        TournamentTree(4, 20).place(21)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_pieces_match_reference_tokenizer(spark, name):
    edge_case_text = "ΟΔΟΣ é ́x it's 'll a\x1cb\xa0c d<|endoftext|> <|END 12.5\x85%"
    rows = [*samples.edge_case_rows(), (20, edge_case_text)]
    docs = samples.with_clashing_columns(samples.create_documents_df(spark, rows))
    pieces = tokenize_and_split(docs, queries.tokenizer_file(name), 64, 1).collect()
    assert Counter((*row[:4], bytes(row.ids)) for row in pieces) == expected_pieces(
        rows, name, 64
    )


def test_random_grouping_packs_efficiently_without_skew_from_duplicate_rows(spark):
    length_col = when(col("id") % 3 == 0, 10).otherwise(
        pmod(F.hash("id"), lit(100)) + 1
    )
    pieces_df = samples.with_clashing_columns(
        spark.range(6000).select(length_col.alias("size"))
    )
    packed_pieces = pack_pieces(
        pieces_df.withColumns({"length": col("size"), "offset": lit("old")}), 128, 500
    ).collect()
    lengths = sequence_lengths(packed_pieces)
    assert len(packed_pieces) == 6000 and max(lengths.values()) <= 128
    assert sum(lengths.values()) > 0.99 * 128 * len(lengths)
    assert (
        max(Counter(piece.sequence_id % 12 for piece in packed_pieces).values()) < 600
    )
    assert {(piece.group, piece["a.b"]) for piece in packed_pieces} == {
        ("untouched", "untouched")
    }


def test_sequences_contain_pieces_followed_by_padding(odd_documents):
    packed_df = pack_pieces(
        tokenize_and_split(
            odd_documents, queries.tokenizer_file(queries.PACKING_TOKENIZER), 512, 1
        ),
        512,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 512, pad_id=7).collect()
    }
    for piece in packed_df.collect():
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    for sequence in sequences.values():
        num_tokens = sum(sequence.piece_lengths)
        assert np.frombuffer(sequence.ids, "<u4")[num_tokens:].tolist() == [7] * (
            512 - num_tokens
        )


def test_empty_input(no_documents):
    pieces_df = tokenize_and_split(
        no_documents, queries.tokenizer_file(queries.PACKING_TOKENIZER), 64, 1
    )
    assert pack_pieces(pieces_df, 64).count() == 0


def test_query_packs_every_token_exactly_once(spark, data_dir, given_rows):
    packed_pieces = queries.packed_pieces(spark, data_dir).collect()
    expected = expected_pieces(given_rows, queries.PACKING_TOKENIZER, 2048)
    actual = sorted(
        (row.doc_id, row.start, row.length, row.doc_tokens, row.ids_crc32)
        for row in packed_pieces
    )
    assert actual == sorted((*piece[:4], zlib.crc32(piece[4])) for piece in expected)
    lengths = sequence_lengths(packed_pieces)
    assert (
        max(lengths.values()) <= 2048
        and len(lengths) <= sum(lengths.values()) / 2048 + 2
    )
