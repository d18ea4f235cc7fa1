"""Word tokenisation, sliding windows, character n-grams and per-label term statistics."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import (
    binary_array,
    block_slices,
    sliding_uint_view,
    group_start_mask,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    mix64,
)

MAX_WORD_BYTES = 48

_NGRAM_BYTES = (4, 6)
_BYTES_PER_PASS = 1 << 16

# Smooth a term's odds as if it occurred in this many extra texts with the overall label distribution.
_PRIOR_TEXTS = 2.0

# Byte lookup table that lowercases ASCII letters and maps non-alphanumeric ASCII to a space.
_BYTE_NORMALISATION_TABLE = np.arange(256, dtype=np.uint8)
_BYTE_NORMALISATION_TABLE[:128] = [
    ord(chr(code).lower() if chr(code).isalnum() else " ") for code in range(128)
]


class Words(NamedTuple):
    """Tokenised texts, stored as `indices` into the `distinct` vocabulary with per-text `offsets`."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercase words on ASCII, Latin-1 and general punctuation and whitespace.

        Tokens longer than `MAX_WORD_BYTES` are split into several words, which bounds a window's size.
        """
        data, offsets = flatten_bytes(texts)
        normalised = _BYTE_NORMALISATION_TABLE[data]
        lead_idx = np.flatnonzero(data[:-1] >= 0xC2)
        latin_idx = lead_idx[data[lead_idx] == 0xC2]
        punct_idx = lead_idx[(data[lead_idx] == 0xE2) & (data[lead_idx + 1] == 0x80)]
        normalised[
            np.concatenate(
                [latin_idx, latin_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
            )
        ] = ord(" ")

        tokens = pc.ascii_split_whitespace(
            binary_array(normalised, offsets).view(pa.large_string())
        )
        chunks, chunk_offsets = _split_long_words(tokens.values)
        words = chunks.dictionary_encode()
        lowercased = pc.utf8_lower(words.dictionary).dictionary_encode()
        indices = lowercased.indices.to_numpy()[words.indices.to_numpy()]
        return cls(
            lowercased.dictionary, indices, chunk_offsets[tokens.offsets.to_numpy()]
        )

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each entry in `indices`."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def windows(
        self, width: int, stride: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return window start and stop offsets, and the number of windows per text (at least one)."""
        counts = 1 + np.maximum(-((width - np.diff(self.offsets)) // stride), 0)
        starts = (
            np.repeat(self.offsets[:-1], counts) + concat_ranges(0, counts) * stride
        )
        return (
            starts,
            np.minimum(starts + width, np.repeat(self.offsets[1:], counts)),
            counts,
        )

    def spelled(self, starts: np.ndarray, stops: np.ndarray, width: int) -> np.ndarray:
        """Return word ids with shape (width, windows), padding short windows with `len(distinct)`."""
        positions = starts + np.arange(width)[:, None]
        padded = np.full(positions.shape, len(self.distinct))
        padded[positions < stops] = self.indices[positions[positions < stops]]
        return padded


class Tally(NamedTuple):
    """Document frequencies in clean and flagged texts."""

    clean: np.ndarray | int
    flagged: np.ndarray | int

    def log_odds(self, totals: "Tally", held_out_label: int | None) -> np.ndarray:
        """Return each term's increase in the log odds of a flag, minus a standard error, floored at 0."""
        (clean, total_clean), (flagged, total_flagged) = (
            (
                np.maximum(count - (label == held_out_label), 0),
                max(total - (label == held_out_label), 1),
            )
            for label, (count, total) in enumerate(zip(self, totals))
        )
        prior = _PRIOR_TEXTS / max(sum(totals), 1)
        estimate = np.log(
            (flagged / total_flagged + prior) / (clean / total_clean + prior)
        )
        return np.maximum(estimate - 1 / np.sqrt(np.maximum(flagged, 1)), 0).astype(
            np.float32
        )


@dataclass(frozen=True)
class Lexicon:
    """Document frequencies of a labelled sample's `words` and hashed `grams`, with its text totals.

    Terms are sorted by descending frequency. Their counts end with a 0 for out-of-vocabulary terms.
    """

    words: pa.Array
    word_tally: Tally
    grams: pd.Index
    gram_tally: Tally
    totals: Tally

    def entries(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in `word_tally`. Unknown words map to the last entry."""
        return pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()

    def evidence(
        self, words: pa.Array, held_out_label: int | None = None
    ) -> np.ndarray:
        """Return one row per word: its log odds and the maximum log odds of its n-grams.

        For words from a sampled text, pass its label as `held_out_label` to use leave-one-out counts.
        This prevents target leakage, so a model relies on the counts only as far as they generalise.
        """
        features = np.empty((len(words), 2), np.float32)
        features[:, 0] = self.word_tally.log_odds(self.totals, held_out_label)[
            self.entries(words)
        ]
        ngram_log_odds = self.gram_tally.log_odds(self.totals, held_out_label)
        for batch, ngrams, counts in hash_ngrams(words):
            log_odds = ngram_log_odds[self.grams.get_indexer(ngrams)]
            features[batch, 1] = np.maximum.reduceat(
                log_odds, sizes_to_offsets(counts)[:-1]
            )
        return features


def hash_ngrams(words: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the slice, n-gram hashes and per-word n-gram counts for each batch of `words`.

    Words are padded with a space at both ends to distinguish prefixes and suffixes.
    """
    for batch in block_slices(pc.binary_length(words).to_numpy(), _BYTES_PER_PASS):
        data, offsets = flatten_bytes(words[batch])
        # N-grams are read from eight-byte windows, so separate the words with eight spaces.
        padded = np.insert(data, np.repeat(offsets, 8), ord(" "))
        counts = np.maximum(np.diff(offsets) + 3 - min(_NGRAM_BYTES), 1)
        windows = sliding_uint_view(padded)[
            concat_ranges(offsets[:-1] + 8 * np.arange(1, len(offsets)) - 1, counts)
        ]
        ngrams = np.column_stack(
            [windows & np.uint64(256**size - 1) for size in _NGRAM_BYTES]
        ).ravel()
        yield batch, mix64(ngrams).view(np.int64), counts * len(_NGRAM_BYTES)


def tally_words(words: Words, labels: np.ndarray) -> tuple[pa.Array, Tally]:
    """Return the distinct words and their document frequencies per label."""
    word_ids, text_ids = _deduplicate_terms_per_text(words.indices, words.owners())
    return words.distinct.cast(pa.string()), _count_terms_by_label(
        word_ids, labels[text_ids], len(words.distinct)
    )


def tally_grams(words: Words, labels: np.ndarray) -> tuple[np.ndarray, Tally]:
    """Return the distinct n-gram hashes and their document frequencies per label."""
    batches = [(ngrams, counts) for _, ngrams, counts in hash_ngrams(words.distinct)]
    ngrams, counts = map(np.concatenate, zip(np.empty((2, 0), np.int64), *batches))
    codes, unique_ngrams = pd.factorize(ngrams)
    term_ids, text_ids = _deduplicate_terms_per_text(words.indices, words.owners())
    ngram_ids = codes[
        concat_ranges(sizes_to_offsets(counts)[term_ids], counts[term_ids])
    ]
    term_ids, text_ids = _deduplicate_terms_per_text(
        ngram_ids, np.repeat(text_ids, counts[term_ids])
    )
    return unique_ngrams, _count_terms_by_label(
        term_ids, labels[text_ids], len(unique_ngrams)
    )


def _split_long_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return chunks split at UTF-8 boundaries, and per-word chunk offsets. Empty words have no chunks."""
    data, offsets = flatten_bytes(words)
    counts = -(-np.diff(offsets) // MAX_WORD_BYTES)
    starts = np.repeat(offsets[:-1], counts) + concat_ranges(0, counts) * MAX_WORD_BYTES
    while (is_continuation_byte := (data[starts] & 0xC0) == 0x80).any():
        starts -= is_continuation_byte
    return binary_array(data, np.append(starts, len(data))).view(
        pa.large_string()
    ), sizes_to_offsets(counts)


def _deduplicate_terms_per_text(
    term_ids: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    # Sorting takes a tenth of the memory that a hash table would.
    pairs = np.sort(text_ids << 32 | term_ids)
    pairs = pairs[group_start_mask(pairs)]
    return pairs & 0xFFFFFFFF, pairs >> 32


def _count_terms_by_label(
    term_ids: np.ndarray, labels: np.ndarray, vocab_size: int
) -> Tally:
    return Tally(
        *(
            np.bincount(term_ids[labels == label], minlength=vocab_size)
            for label in (0, 1)
        )
    )
