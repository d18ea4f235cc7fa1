import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm import samples
from tillbook.llm import queries, recurrent
from tillbook.llm.toxicity import ToxicitySettings, drop_toxic, train_toxicity
from tillbook.llm.words import MAX_WORD_BYTES, Words

# Synthetic toxic words used only for testing.
INSULTS = ["grobnitz", "snarfwit", "Ölkopf"]


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(600):
        words = samples.generate_text(doc_id, rng.randint(3, 150)).split()
        if doc_id % 5 == 0:
            words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
        rows.append((doc_id, " ".join(words)))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    labels += [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (3, 7),
        (600, 0),
        (601, 0),
        (999, 1),
    ]
    documents_df = samples.create_documents_df(
        spark, [*rows, rows[0], (600, None), (601, ""), (None, "no id")]
    )
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    training_dfs = map(samples.with_clashing_columns, (documents_df, labels))
    return train_toxicity(*training_dfs, settings=ToxicitySettings(steps=120))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = recurrent.init_weights(3, 2, rng)
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    grad_logits = rng.normal(size=4)
    gradients, grad_inputs = recurrent.forward(weights, inputs)[1](grad_logits)
    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, grad_inputs),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(recurrent.forward(weights, inputs)[0] @ grad_logits)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_detects_single_toxic_word_at_any_position(model):
    words = samples.generate_text(1000, 100).split()
    texts = [" ".join([*words[:pos], "“ÖLKOPF!”", *words[pos:]]) for pos in range(101)]
    texts.append(samples.generate_text(1001, 60_000) + " snarfwit")
    assert min(model.score_block(pa.array(texts)).to_pylist()) > 0.5


def test_batch_scores_match_individual_scores(model):
    texts = [
        "snarfwit",
        samples.generate_text(1, 33),
        "",
        "grobnitz " + samples.generate_text(2, 5),
        "...",
        "ka",
    ]
    individual_scores = [
        model.score_block(pa.array([text]))[0].as_py() for text in texts
    ]
    assert model.score_block(pa.array(texts)).to_pylist() == pytest.approx(
        individual_scores, abs=1e-5
    )


def test_handles_edge_case_rows(spark, odd_documents, model):
    scored_rows = odd_documents.select(
        "text", model.score(col("text")).alias("chance")
    ).collect()
    assert all(
        0 < row.chance < 0.5 if (row.text or "").strip() else row.chance == 0
        for row in scored_rows
    )
    toxic_df = samples.with_clashing_columns(
        samples.create_documents_df(spark, [(None, "ka ro grobnitz ten")] * 2)
    )
    non_toxic_rows = drop_toxic(odd_documents.union(toxic_df), model).collect()
    assert len(non_toxic_rows) == len(samples.edge_case_rows())
    samples.assert_conflicting_columns_preserved(non_toxic_rows)


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_scores_are_zero_when_a_label_class_is_missing(spark, odd_documents, labels):
    untrained_model = train_toxicity(
        odd_documents, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert untrained_model.score_block(pa.array(["grobnitz", ""])).to_pylist() == [0, 0]


@pytest.mark.parametrize(
    "texts", [["x" * 2_000_000, "a" + "語" * 500_000], ["", "..."]]
)
def test_training_handles_one_huge_word_or_no_words(spark, texts):
    labels_df = spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, toxic int")
    documents_df = samples.create_documents_df(spark, enumerate(texts))
    trained_model = train_toxicity(
        documents_df, labels_df, settings=ToxicitySettings(steps=50)
    )
    assert all(
        0 <= score <= 1
        for score in trained_model.score_block(pa.array(texts)).to_pylist()
    )


def test_duplicate_ids_do_not_inflate_training_sample(spark):
    rows = [(min(i, 9), samples.generate_text(i, 8)) for i in range(300)]
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(10)], "doc_id long, toxic int"
    )
    settings = ToxicitySettings(texts_per_label=5, steps=1)
    assert train_toxicity(
        samples.create_documents_df(spark, rows), labels_df, settings=settings
    ).lexicon.totals == (5, 5)


def test_long_word_is_split_losslessly():
    words = Words.of(pa.array(["a" + "語é" * 100]))
    parts = words.distinct.take(words.indices).to_pylist()
    assert (
        "".join(parts) == "a" + "語é" * 100
        and max(len(part.encode()) for part in parts) < MAX_WORD_BYTES + 4
    )


def test_handles_empty_input(no_documents, model):
    assert drop_toxic(no_documents, model).count() == 0


def test_query_precision_and_recall_on_held_out_documents(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "labels.parquet")
    labels = dict(zip(table["doc_id"].to_pylist(), table["toxic"].to_pylist()))
    scored_rows = queries.toxicity_scores(spark, str(data_root / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    outcomes = [
        (labels.get(row.doc_id), row.predicted) for row in scored_rows if row.held_out
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((1, 0)))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((0, 1)))
