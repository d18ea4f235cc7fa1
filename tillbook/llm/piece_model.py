"""Array representation of a SentencePiece vocabulary, with edge weights for lattice search."""

from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

# SentencePiece's whitespace marker.
SPACE_MARK = "▁"

# A unigram model scores an unknown character as its lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Merges:
    """Byte-pair encoding (BPE) merge table: each piece merges `left` and `right` at step `rank`.

    A segmentation matches the BPE output if and only if every adjacent pair of pieces, encoded in
    isolation, yields that same pair (Berglund and van der Merwe, "Formalizing BPE Tokenization",
    2023). This reduces encoding to a path search. Single characters need no merge.
    """

    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: pd.Index
    pair_ranks: np.ndarray

    @classmethod
    def replay(cls, vocab: dict[str, int], scores: np.ndarray) -> "Merges":
        """Build the merge table by encoding each piece's text to find its final merge."""
        size = len(scores)
        merge_ranks = (-scores).tolist()
        rank = np.full(size, -np.inf)
        left = np.arange(size)
        right = np.arange(size)
        pairs = {}
        for piece, piece_id in vocab.items():
            for split in range(1, len(piece)):
                if piece[:split] in vocab and piece[split:] in vocab:
                    pairs[vocab[piece[:split]] * size + vocab[piece[split:]]] = (
                        merge_ranks[piece_id]
                    )
            parts = list(piece)
            while len(parts) > 1:
                merged_ids = (
                    vocab.get(first + second) for first, second in zip(parts, parts[1:])
                )
                candidates = [
                    (merge_ranks[merged], i)
                    for i, merged in enumerate(merged_ids)
                    if merged is not None
                ]
                if (
                    not candidates
                    or not vocab.keys() >= set(parts)
                    or min(candidates)[0] < rank[piece_id]
                ):
                    raise ValueError(
                        f"The piece {piece!r} is not built by merges in order of their scores"
                    )
                rank[piece_id], i = min(candidates)
                left[piece_id], right[piece_id] = vocab[parts[i]], vocab[parts[i + 1]]
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return cls(
            rank,
            left,
            right,
            pd.Index(list(pairs), np.int64),
            np.array([*pairs.values(), np.inf]),
        )

    def stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the piece pairs whose boundary no merge would cross.

        Each piece's merges are undone in reverse order. At every step, the two parts at the boundary
        must not merge before one is consumed by its own piece's merge. Ties go to the leftmost merge.
        """
        compatible = np.ones(len(left_ids), bool)
        pending = np.arange(len(left_ids))
        left_parent_rank = right_parent_rank = np.full(len(left_ids), np.inf)
        while len(pending):
            boundary_rank = self.pair_ranks[
                self.pairs.get_indexer(left_ids * len(self.rank) + right_ids)
            ]
            crosses_boundary = (boundary_rank < left_parent_rank) & (
                boundary_rank <= right_parent_rank
            )
            compatible[pending[crosses_boundary]] = False

            left_rank = self.rank[left_ids]
            right_rank = self.rank[right_ids]
            undo_left = left_rank > right_rank
            unresolved = ~crosses_boundary & (
                np.maximum(left_rank, right_rank) > -np.inf
            )
            left_parent_rank = np.where(undo_left, left_rank, left_parent_rank)[
                unresolved
            ]
            right_parent_rank = np.where(undo_left, right_parent_rank, right_rank)[
                unresolved
            ]
            left_ids = np.where(undo_left, self.right[left_ids], left_ids)[unresolved]
            right_ids = np.where(undo_left, right_ids, self.left[right_ids])[unresolved]
            pending = pending[unresolved]
        return compatible


class PieceModel:
    """A unigram or BPE model. The `sentencepiece` library is used only to load it and normalise text.

    Pieces are stored with `SPACE_MARK` replaced by a plain space. A BPE model is detected from its
    scores, which are integer merge ranks instead of log probabilities.
    """

    def __init__(self, model_proto: bytes):
        self._source = processor = SentencePieceProcessor(model_proto=model_proto)
        piece_ids = range(processor.get_piece_size())
        self._texts = [
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            for piece_id in piece_ids
        ]
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        vocab = {
            self._texts[i]: i
            for i in piece_ids
            if not any(check(i) for check in special_checks)
        }

        self.size = len(piece_ids)
        self.unknown = processor.unk_id()
        self.is_control = np.array(
            [processor.is_control(piece_id) for piece_id in piece_ids]
        )
        self.byte_ids = np.array(
            [piece_id for piece_id in piece_ids if processor.is_byte(piece_id)],
            np.int32,
        )
        self.adds_space = self.normalise(b"a").startswith(b" ")
        self.splits_at_spaces = not any(" " in text.lstrip(" ") for text in vocab)

        self.spellings = np.array(sorted(text.encode() for text in vocab))
        self.spelling_ids = np.array(
            [vocab[text] for text in sorted(vocab, key=str.encode)]
        )
        self.lengths = np.array(
            [len(text) if text in vocab else 1 for text in self._texts], np.int32
        )

        self._scores = np.array(
            [processor.get_score(piece_id) for piece_id in piece_ids]
        )
        self._merges = (
            None if np.any(self._scores % 1) else Merges.replay(vocab, self._scores)
        )
        self._scores[self.unknown] = self._scores.min() - _UNKNOWN_PENALTY

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a `.model` file. The path does not need to be accessible from executors."""
        return cls(Path(path).read_bytes())

    def normalise(self, text: bytes) -> bytes:
        """Apply the model's text normalisation, replacing `SPACE_MARK` with a plain space."""
        return self._source.normalize(text).replace(SPACE_MARK.encode(), b" ")

    def weights(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return the edge weight of each piece, given the preceding piece in `prev_ids`."""
        if self._merges is None:
            return self._scores[piece_ids]
        codes, pairs = pd.factorize(prev_ids.astype(np.int64) * self.size + piece_ids)
        return np.where(
            self._merges.stay_apart(*np.divmod(pairs, self.size)), 0.0, -np.inf
        )[codes]

    @cached_property
    def surfaces(self) -> pa.Array:
        """Lookup table of each id's decoded bytes, followed by each id's start-of-text variant.

        Control ids produce no output but still separate adjacent bytes. They map to the sentinel
        0xFF, which never occurs in UTF-8, so the byte piece for 0xFF maps to the equally invalid 0xFE.
        """
        regular = [text.encode() for text in self._texts]
        initial = (
            [text.removeprefix(b" ") for text in regular]
            if self.adds_space
            else list(regular)
        )
        overrides = dict.fromkeys(np.flatnonzero(self.is_control), b"\xff")
        overrides |= {
            piece_id: bytes([min(value, 0xFE)])
            for value, piece_id in enumerate(self.byte_ids)
        }
        overrides[self.unknown] = self._source.decode([self.unknown]).encode()
        for piece_id, surface in overrides.items():
            regular[piece_id] = initial[piece_id] = surface
        return pa.array(regular + initial, pa.large_binary())
