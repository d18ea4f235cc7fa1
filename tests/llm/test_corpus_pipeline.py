import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import samples
from tillbook.llm import queries
from tillbook.llm.corpus import materialize

FOOTER = "Subscribe to the newsletter today."
ESSAY = samples.generate_text(100, 4000)

# The toxic text and the password are synthetic test data.
INJECTED_DOCS = [
    (101, "the idiot and the moron, a stupid worthless clown"),
    (102, f"{ESSAY}\n{FOOTER}"),
    (103, f"the of and to in\n{FOOTER[:-1]}!"),
    (104, f"{ESSAY} and so on"),
    (105, "the password = made-up-for-a-test and so on"),
]


@pytest.fixture(scope="module")
def after_stage(spark, data_root) -> dict[str, list]:
    docs = samples.with_clashing_columns(
        samples.create_documents_df(spark, samples.edge_case_rows() + INJECTED_DOCS)
    )
    docs = docs.withColumns(
        {"n_chars": length("text"), "removed_lines": lit("untouched")}
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = materialize(stage(spark, docs, str(data_root / "sf0.01")), name).rows
        assert name == "packing" or docs.dtypes == input_docs.dtypes
        results[name] = docs.collect()
    return results


def get_injected_texts(rows) -> dict[int, str]:
    return {row.doc_id: row.text for row in rows if row.doc_id in dict(INJECTED_DOCS)}


def test_each_stage_filters_or_edits_injected_documents(after_stage):
    expected = dict(INJECTED_DOCS[1:])
    assert get_injected_texts(after_stage["toxicity"]) == expected
    expected[103] = "the of and to in"
    assert get_injected_texts(after_stage["line_dedup"]) == expected
    del expected[104]
    assert get_injected_texts(after_stage["simhash_near_dedup"]) == expected
    expected[105] = "the password = [SECRET] and so on"
    assert get_injected_texts(after_stage["secret_scan"]) == expected


def test_preserves_extra_columns_and_updates_n_chars(after_stage):
    rows = after_stage["secret_scan"]
    samples.assert_conflicting_columns_preserved(rows)
    assert {row.removed_lines for row in rows} == {"untouched"}
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )


def test_packed_tokens_match_secret_scan_output(after_stage):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.PACKING_TOKENIZER))
    texts = [row.text or "" for row in after_stage["secret_scan"]]
    expected = [
        id_
        for text in texts
        for id_ in (*tokenizer.encode(text, add_special_tokens=False).ids, 1)
    ]
    packed_ids = np.frombuffer(
        b"".join(piece.ids for piece in after_stage["packing"]), "<u4"
    )
    assert sorted(packed_ids) == sorted(expected)


def test_empty_tables_produce_no_sequences(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        queries.read_table(spark, data_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
