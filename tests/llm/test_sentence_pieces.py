import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tests.llm import samples
from tillbook.llm import queries
from tillbook.llm.piece_model import PieceModel
from tillbook.llm.sentence_pieces import decode, decode_block, encode, encode_block


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(queries.tokenizer_file(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=queries.tokenizer_file(queries.PIECE_MODEL)
    )


@pytest.fixture(params=[1 << 18, 64])
def either_lattice(request, monkeypatch):
    """Run a test once with a lattice that fits whole words and once with one that splits long words."""
    monkeypatch.setattr("tillbook.llm.piece_lattice._LATTICE_BYTES", request.param)


def encode_texts(texts: list[str], model: PieceModel) -> list[list[int]]:
    return encode_block(
        pa.array(texts, pa.string()).cast(pa.binary()), model
    ).to_pylist()


def unigram_model(scores: dict[str, float]) -> bytes:
    """Return the serialized protobuf of a synthetic unigram model with the given piece scores."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    unknown_piece = encode_field(1, encode_field(1, b"<unk>") + b"\x18\x02")
    pieces = (
        encode_field(1, encode_field(1, text.encode()) + struct.pack("<Bf", 0x15, s))
        for text, s in scores.items()
    )
    return b"".join([unknown_piece, *pieces, encode_field(2, b"\x18\x01")])


@settings(max_examples=40)
@given(st.lists(st.text() | st.text(" \n\t▁aet.-=é語🙂\0"), max_size=20))
def test_encoding_arbitrary_text_matches_sentencepiece(model, library, texts):
    assert encode_texts(texts, model) == [library.encode(text) for text in texts]


def test_encoding_concatenated_pieces_matches_sentencepiece(model, library):
    rng = random.Random(0)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(259, model.size)]
    texts = [
        "".join(rng.choices(pieces[: rng.choice([300, 32_000])], k=6))
        for _ in range(20_000)
    ]
    texts += [
        pattern * count
        for pattern in (" ", "a", "ab", "-", "the", " \n")
        for count in (*range(70), 5000)
    ]
    texts.append(samples.generate_text(0, 5000).replace(" ", "").replace("ß", ""))
    assert encode_texts(texts, model) == library.encode(texts)


def test_encoding_long_words_matches_sentencepiece(model, library, either_lattice):
    texts = [pattern * 700 for pattern in (" ", "a", "ab", "-", "語🙂", "the")] + [
        "short"
    ]
    texts.append(samples.generate_text(0, 500).replace(" ", ""))
    assert encode_texts(texts, model) == library.encode(texts)


def test_unigram_model_selects_most_likely_segmentation(either_lattice):
    rng = random.Random(0)
    pieces = {"▁", "a", "b", "▁a", "▁ba"} | {
        "".join(rng.choices("ab", k=2 + n % 4)) for n in range(30)
    }
    scores = {piece: -rng.randrange(17, 200) / 16 for piece in sorted(pieces)}
    model_proto = unigram_model(scores)
    model = PieceModel(model_proto)
    library = SentencePieceProcessor(model_proto=model_proto)
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for n in range(150)
        for alphabet in ("aabb  ?", "ab")
    ]
    for actual_ids, expected_ids in zip(
        encode_texts(texts, model), library.encode(texts)
    ):
        assert sum(map(library.get_score, actual_ids)) == sum(
            map(library.get_score, expected_ids)
        )
        assert library.decode(actual_ids) == library.decode(expected_ids)


def test_decoding_arbitrary_ids_matches_sentencepiece(model, library):
    rng = random.Random(0)
    id_lists = [
        [rng.randrange(rng.choice([3, 300, 32_000])) for _ in range(n % 9)]
        for n in range(3000)
    ]
    texts = decode_block(pa.array(id_lists, pa.list_(pa.int32())), model)
    assert texts.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_decodes_null_and_out_of_range_ids(model, library):
    texts = decode_block(
        pa.array([None, [None], [-1], [10**6]], pa.list_(pa.int64())), model
    )
    assert texts.to_pylist() == ["", *[library.decode([0])] * 3]


def test_edge_case_rows_round_trip(odd_documents, model, library):
    encoded_df = odd_documents.withColumn("ids", encode(col("text"), model))
    result = encoded_df.withColumn("decoded", decode(col("ids"), model)).collect()
    assert len(result) == len(samples.edge_case_rows())
    for row in result:
        assert row.ids == library.encode(row.text or "") and row.decoded == (
            row.text or ""
        )
    samples.assert_conflicting_columns_preserved(result)


def test_empty_input(no_documents, model):
    assert (
        no_documents.select(decode(encode(col("text"), model), model)).collect() == []
    )


def test_query_matches_sentencepiece(spark, data_dir, given_rows, library):
    actual = {
        row.doc_id: (row.ids, row.round_trip)
        for row in queries.piece_ids(spark, data_dir).collect()
    }
    assert actual == {
        doc_id: (library.encode(text), True) for doc_id, text in given_rows
    }
