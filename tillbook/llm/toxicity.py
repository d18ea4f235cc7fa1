"""Toxicity scoring with a bidirectional RNN over overlapping sliding windows of a text.

Each word is represented both as a whole token and by its character n-grams. Each representation gives
a learned embedding and a feature for how much more likely it is in toxic than in clean training texts.
A text's score is the maximum over its windows, so a long clean text cannot dilute a short toxic passage.

Labels are per text, so training uses multiple-instance learning. Spark counts words by label and selects
a few candidate windows per sampled text; the network trains on the highest-scoring window of each.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    first,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from tillbook.functions.columns import column
from tillbook.llm import recurrent
from tillbook.llm.arrays import (
    list_array,
    sizes_to_offsets,
    concat_ranges,
    rebatch_by_bytes,
)
from tillbook.llm.corpus import DocumentFields, map_texts, materialize
from tillbook.llm.words import (
    Lexicon,
    Tally,
    Words,
    hash_ngrams,
    tally_grams,
    tally_words,
)
from tillbook.session import tune_arrow_batch_size
from tillbook.shipping import ship_package
from tillbook.sources.storage import work_folder

_WINDOWS_PER_BATCH = 384
_BLOCK_BYTES = 4 << 20
_TRAINING_BLOCK_BYTES = 1 << 20
_MIN_TEXTS_FOR_EMBEDDING = 8
_NUM_NGRAM_EMBEDDINGS = 1 << 16


@dataclass(frozen=True)
class ToxicitySettings:
    """Model architecture and training hyperparameters.

    Training uses a random sample of at most `texts_per_label` texts per class and `windows_per_text`
    windows per text. The vocabulary holds the sample's `max_terms` most frequent words and as many
    n-grams. `input_noise` prevents overfitting to small differences in their counts.
    """

    window: int = 32
    stride: int = 24
    hidden: int = 12
    vector_size: int = 6
    texts_per_label: int = 15_000
    windows_per_text: int = 3
    max_terms: int = 200_000
    steps: int = 300
    batch_size: int = 96
    learning_rate: float = 0.02
    vector_rate: float = 1.0
    input_noise: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. It is picklable, and its size is bounded by its settings."""

    settings: ToxicitySettings
    lexicon: Lexicon
    weights: recurrent.Weights

    def score(self, text: Column) -> Column:
        """Return the probability that each text is toxic, or 0 if it is null or has no words.

        Every window is scored, regardless of text length. The score depends only on the text, so
        duplicate rows score the same, other columns are ignored, and empty input produces empty output.
        """
        return map_texts(
            self.score_block, make_valid_utf8(text), "double", _BLOCK_BYTES
        )

    def score_block(self, texts: pa.Array) -> pa.Array:
        """Score a batch of UTF-8 encoded texts."""
        words = Words.of(texts)
        window = self.settings.window
        embeddings = self.vectors(words.distinct, self.lexicon.entries(words.distinct))
        inputs = _add_padding_row(
            np.hstack([embeddings, self.lexicon.evidence(words.distinct)])
        )
        starts, stops, counts = words.windows(window, self.settings.stride)
        logits = np.empty(len(starts))
        for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(offset, offset + _WINDOWS_PER_BATCH)
            token_ids = words.spelled(starts[batch], stops[batch], window)
            logits[batch], _ = recurrent.forward(
                self.weights, inputs.take(token_ids, axis=0)
            )
        max_logits = np.maximum.reduceat(logits, sizes_to_offsets(counts)[:-1])
        return pa.array(
            np.where(np.diff(words.offsets) > 0, recurrent.sigmoid(max_logits), 0.0)
        )

    def vectors(self, words: pa.Array, vocab_ids: np.ndarray) -> np.ndarray:
        """Concatenate the word and n-gram embeddings of each word. Rare words share the last word embedding."""
        word_embeddings = self.weights["words"].take(vocab_ids, axis=0, mode="clip")
        subword_embeddings = np.empty_like(word_embeddings)
        for batch, hashes, counts in hash_ngrams(words):
            ngram_embeddings = self.weights["grams"].take(
                hashes & (_NUM_NGRAM_EMBEDDINGS - 1), axis=0
            )
            subword_embeddings[batch] = (
                np.add.reduceat(ngram_embeddings, sizes_to_offsets(counts)[:-1])
                / np.sqrt(counts)[:, None]
            )
        return np.hstack([word_embeddings, subword_embeddings])


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
    fields: DocumentFields = DocumentFields(),
) -> ToxicityModel:
    """Train a model on the `documents` whose id has a label of 0 or 1 in `labels`.

    The text is the only feature. Rows with a null id or any other label are ignored. If an id has
    several texts, only one is used, which keeps the sample within its size limit. Identical texts are
    deduplicated, and an id or text with conflicting labels is treated as toxic. If either class is
    missing, training is skipped and the model scores every text 0.
    """
    if not 0 < settings.stride <= settings.window:
        raise ValueError("stride must be from 1 to the window's length")
    ship_package(documents.sparkSession)
    tune_arrow_batch_size(documents.sparkSession, _BLOCK_BYTES)
    doc_id = column(fields.id).alias("id")
    label = column(label_column).try_cast("double")
    texts_df = documents.select(doc_id, make_valid_utf8(fields.content()).alias("text"))
    labelled_df = (
        labels.where(label.isin(0, 1))
        .groupBy(doc_id)
        .agg(F.max(label).cast("int").alias("label"))
    )
    labelled_df = labelled_df.join(texts_df.select("id").distinct(), "id", "left_semi")
    count_exprs = {
        name: count_if(col("label") == value)
        for value, name in enumerate(Tally._fields)
    }
    class_counts = Tally(*labelled_df.agg(*count_exprs.values()).first())

    with work_folder(documents.sparkSession, "toxicity") as folder:
        sample = materialize(
            _sample_by_label(texts_df, labelled_df, class_counts, settings),
            "sample",
            folder,
            **count_exprs,
        )
        sample_counts = Tally(*map(sample.measures.get, Tally._fields))
        model = _init_model(
            _build_lexicon(sample.rows, sample_counts, settings.max_terms), settings
        )
        if not all(sample_counts):
            model.weights["output_bias"] -= math.inf
            return model
        examples = _collect_training_windows(sample.rows, model.lexicon, settings)

    _fit(model, examples)
    # Training batches are class-balanced, so shift the bias to restore the true class prior.
    model.weights["output_bias"] += math.log(class_counts.flagged / class_counts.clean)
    return model


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    fields: DocumentFields = DocumentFields(),
) -> DataFrame:
    """Return the rows that score below `threshold`, with all columns. Null and empty texts are kept."""
    return documents.where(model.score(column(fields.text)) < threshold)


def _sample_by_label(
    texts_df: DataFrame,
    labelled_df: DataFrame,
    class_counts: Tally,
    settings: ToxicitySettings,
) -> DataFrame:
    """Sample up to `texts_per_label` distinct texts per label by id, returning `tag`, `text` and `label`."""
    max_texts, strata = settings.texts_per_label, []
    for label, count in enumerate(class_counts):
        sample_key = pmod(xxhash64("id", lit(settings.seed)), lit(max(count, 1)))
        # Pre-filter on the sample key so that each task does not send its own top `max_texts` rows.
        filtered_df = labelled_df.where(
            (col("label") == label) & (sample_key < 2 * max_texts)
        )
        strata.append(filtered_df.orderBy(sample_key, "id").limit(max_texts))
    # Select each id's text by its hash so that texts are sorted and shuffled only once.
    hashed_df = texts_df.withColumn("tag", xxhash64("text"))
    candidates_df = hashed_df.join(broadcast(strata[0].union(strata[1])), "id")
    selected_df = candidates_df.groupBy("id", "label").agg(F.min("tag").alias("tag"))
    return (
        hashed_df.join(broadcast(selected_df), ["id", "tag"])
        .groupBy("tag")
        .agg(first("text").alias("text"), F.max("label").alias("label"))
    )


def _build_lexicon(
    sample_df: DataFrame, sample_counts: Tally, max_terms: int
) -> Lexicon:
    def collect_top_terms(count_fn: Callable, term_type: str) -> tuple[pa.Array, Tally]:
        def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in rebatch_by_bytes(batches, "text", _TRAINING_BLOCK_BYTES):
                terms, counts = count_fn(
                    Words.of(block["text"]), block["label"].to_numpy()
                )
                yield pa.record_batch({"term": terms, **counts._asdict()})

        doc_frequency = col("clean") + col("flagged")
        top_terms = (
            sample_df.mapInArrow(
                count_terms, f"term {term_type}, clean long, flagged long"
            )
            .groupBy("term")
            .agg(*(F.sum(name).alias(name) for name in Tally._fields))
            .where(doc_frequency > 1)
            .orderBy(doc_frequency.desc(), "term")
            .limit(max_terms)
            .toArrow()
        )
        counts = (
            np.append(top_terms[name].to_numpy(), 0).astype(np.int32)
            for name in Tally._fields
        )
        return top_terms["term"].combine_chunks(), Tally(*counts)

    words, word_counts = collect_top_terms(tally_words, "string")
    ngrams, ngram_counts = collect_top_terms(tally_grams, "long")
    return Lexicon(
        words, word_counts, pd.Index(ngrams.to_numpy()), ngram_counts, sample_counts
    )


def _collect_training_windows(
    sample_df: DataFrame, lexicon: Lexicon, settings: ToxicitySettings
) -> pa.Table:
    def select_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, "text", _TRAINING_BLOCK_BYTES):
            windows = _select_candidate_windows(
                block["text"], block["label"].to_numpy(), lexicon, settings
            )
            yield pa.record_batch(
                {"tag": block["tag"], "label": block["label"], "windows": windows}
            )

    return (
        sample_df.mapInArrow(
            select_windows, "tag long, label int, windows array<string>"
        )
        .toArrow()
        .sort_by("tag")
    )


def _select_candidate_windows(
    texts: pa.Array, labels: np.ndarray, lexicon: Lexicon, settings: ToxicitySettings
) -> pa.ListArray:
    """Select the top windows of each sampled text, ranked by their highest per-word toxicity evidence."""
    words = Words.of(texts)
    evidence = np.stack(
        [lexicon.evidence(words.distinct, label).sum(axis=1) for label in (0, 1)]
    )
    word_scores = np.append(evidence[labels[words.owners()], words.indices], 0)
    starts, stops, counts = words.windows(settings.window, settings.stride)
    window_scores = np.maximum.reduceat(
        word_scores, np.column_stack([starts, stops]).ravel()
    )[::2]

    order = np.lexsort((-window_scores, np.repeat(np.arange(len(texts)), counts)))
    num_selected = np.minimum(counts, settings.windows_per_text)
    selected = order[concat_ranges(sizes_to_offsets(counts)[:-1], num_selected)]
    sizes = stops[selected] - starts[selected]
    tokens = words.distinct.take(
        words.indices[concat_ranges(starts[selected], sizes)]
    ).cast(pa.string())
    return list_array(
        pc.binary_join(list_array(tokens, sizes_to_offsets(sizes)), " "),
        sizes_to_offsets(num_selected),
    )


def _init_model(lexicon: Lexicon, settings: ToxicitySettings) -> ToxicityModel:
    embedding_dim = settings.vector_size
    rng = np.random.default_rng(settings.seed)
    weights = recurrent.init_weights(2 * embedding_dim + 2, settings.hidden, rng)
    num_frequent_words = np.count_nonzero(
        sum(lexicon.word_tally) >= _MIN_TEXTS_FOR_EMBEDDING
    )
    weights["words"] = np.zeros((num_frequent_words + 1, embedding_dim), np.float32)
    weights["grams"] = np.zeros((_NUM_NGRAM_EMBEDDINGS, embedding_dim), np.float32)
    return ToxicityModel(settings, lexicon, weights)


def _fit(model: ToxicityModel, examples: pa.Table) -> None:
    """Minimise the cross-entropy of each text's highest-scoring window, using class-balanced batches."""
    settings, weights = model.settings, model.weights
    bags = examples["windows"].combine_chunks()
    labels = examples["label"].to_numpy()
    words = Words.of(bags.values)
    bag_offsets = bags.offsets.to_numpy()
    vocab_ids = model.lexicon.entries(words.distinct)
    evidence = np.stack(
        [
            _add_padding_row(model.lexicon.evidence(words.distinct, label))
            for label in (0, 1)
        ]
    )
    indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    window_offsets = np.arange(settings.windows_per_text)[:, None]
    optimiser = recurrent.Adam()
    rng = np.random.default_rng(settings.seed)

    for step in range(settings.steps):
        batch = np.concatenate(
            [
                rng.choice(indices, settings.batch_size // 2)
                for indices in indices_by_label
            ]
        )
        windows = np.minimum(
            bag_offsets[batch] + window_offsets, bag_offsets[batch + 1] - 1
        ).ravel()
        token_ids = words.spelled(
            words.offsets[windows], words.offsets[windows + 1], settings.window
        )
        unique_ids, inverse = np.unique(token_ids, return_inverse=True)
        unique_ids = unique_ids[unique_ids < len(words.distinct)]
        batch_words = words.distinct.take(unique_ids)
        embeddings = _add_padding_row(model.vectors(batch_words, vocab_ids[unique_ids]))
        inputs = np.dstack(
            [
                embeddings[inverse],
                evidence[np.tile(labels[batch], len(window_offsets)), token_ids],
            ]
        )

        logits, _ = recurrent.forward(weights, inputs)
        top_windows = logits.reshape(len(window_offsets), -1).argmax(axis=0) * len(
            batch
        ) + np.arange(len(batch))
        noise = settings.input_noise * rng.standard_normal(
            inputs[:, top_windows].shape, np.float32
        )
        logits, backward = recurrent.forward(weights, inputs[:, top_windows] + noise)
        logit_grads = (recurrent.sigmoid(logits) - labels[batch]) / len(batch)
        weight_grads, input_grads = backward(logit_grads.astype(np.float32))

        lr_decay = 1 - step / settings.steps
        optimiser.step(weights, weight_grads, settings.learning_rate * lr_decay)
        updates = np.zeros_like(embeddings)
        np.add.at(
            updates,
            inverse[:, top_windows],
            -settings.vector_rate * lr_decay * input_grads[..., :-2],
        )
        _update_embeddings(weights, batch_words, vocab_ids[unique_ids], updates[:-1])


def _update_embeddings(
    weights: recurrent.Weights,
    words: pa.Array,
    vocab_ids: np.ndarray,
    updates: np.ndarray,
) -> None:
    """Apply plain SGD updates to the embeddings. An adaptive optimiser would overfit on rare words."""
    word_updates, subword_updates = np.hsplit(updates, 2)
    np.add.at(
        weights["words"], np.minimum(vocab_ids, len(weights["words"]) - 1), word_updates
    )
    for batch, hashes, counts in hash_ngrams(words):
        ngram_updates = (
            subword_updates[batch] / np.sqrt(counts, dtype=np.float32)[:, None]
        )
        np.add.at(
            weights["grams"],
            hashes & (_NUM_NGRAM_EMBEDDINGS - 1),
            np.repeat(ngram_updates, counts, axis=0),
        )


def _add_padding_row(rows: np.ndarray) -> np.ndarray:
    """Append the row of zeros used to pad short windows."""
    return np.pad(rows, ((0, 1), (0, 0)))
