"""Statistical tests of whether tokens could be uniform random samples from their encoding's alphabet."""

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np

from tillbook.llm.arrays import sizes_to_offsets

# Alphabets used to encode secret keys, in ascending order of size.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": ascii_uppercase + ascii_lowercase + digits,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
    "mixed base64": ascii_uppercase + ascii_lowercase + digits + "+/-_",
}

_ALPHABET_SIZES = np.array([len(alphabet) for alphabet in ENCODINGS.values()])
_SYMBOL_VALUES = np.array(
    [
        [alphabet.find(chr(code)) for code in range(128)]
        for alphabet in ENCODINGS.values()
    ]
)
_ENCODING_MASKS = ((_SYMBOL_VALUES >= 0) << np.arange(len(ENCODINGS))[:, None]).sum(
    axis=0
)
_CHAR_CLASSES = np.array(
    [1 * chr(code).isupper() + 2 * chr(code).islower() for code in range(128)]
)
_CHAR_CLASS_PROBABILITIES = np.stack(
    [
        (_SYMBOL_VALUES >= 0)[:, _CHAR_CLASSES == char_class].sum(axis=1)
        / _ALPHABET_SIZES
        for char_class in range(3)
    ],
    1,
)

_erfc = np.vectorize(math.erfc, otypes=[float])


class RandomnessResults(NamedTuple):
    """Per-token results: the detected encoding (an index into `ENCODINGS`) and each test's p-value.

    A small p-value is evidence that the token is not random.
    """

    encoding: np.ndarray
    symbol_uniformity: np.ndarray
    class_uniformity: np.ndarray
    runs: np.ndarray
    serial_correlation: np.ndarray

    def p_value(self) -> np.ndarray:
        """Combine the p-values of all tests using Simes's method."""
        p_values = np.sort(np.stack(self[1:], axis=1), axis=1)
        return (p_values * p_values.shape[1] / np.arange(1, p_values.shape[1] + 1)).min(
            axis=1
        )


def run_randomness_tests(tokens: Sequence[str]) -> RandomnessResults:
    """Test tokens of two or more characters, each against its smallest matching alphabet.

    Natural-language words fit a single-case alphabet and are too short to distinguish from random
    strings over it, so letter-only tokens are treated as base62.
    """
    lengths = np.array([len(token) for token in tokens], np.int64)
    codes = np.frombuffer("".join(tokens).encode("ascii"), np.uint8)
    token_indices = np.repeat(np.arange(len(tokens)), lengths)
    class_counts = np.bincount(
        3 * token_indices + _CHAR_CLASSES[codes], minlength=3 * len(tokens)
    ).reshape(-1, 3)

    match_masks = np.bitwise_and.reduceat(
        _ENCODING_MASKS[codes], sizes_to_offsets(lengths)[:-1]
    )
    smallest_match = np.bitwise_count((match_masks & -match_masks) - 1)
    encoding = np.where(
        class_counts[:, 0] > 0, smallest_match, list(ENCODINGS).index("base62")
    ).astype(np.int64)
    sizes = _ALPHABET_SIZES[encoding]
    values = _SYMBOL_VALUES[encoding[token_indices], codes]

    def sum_adjacent_pairs(terms: np.ndarray) -> np.ndarray:
        return np.bincount(
            token_indices[1:],
            terms * (token_indices[1:] == token_indices[:-1]),
            len(tokens),
        )

    symbols, counts = np.unique(token_indices * 128 + values, return_counts=True)
    symbol_statistic = (
        sizes * np.bincount(symbols // 128, counts**2, len(tokens)) / lengths - lengths
    )

    # Short tokens have an expected count below one per symbol, so also pool the symbols into three
    # bins: digits, uppercase and lowercase.
    expected = _CHAR_CLASS_PROBABILITIES[encoding] * lengths[:, None]
    class_statistic = (
        (class_counts - expected) ** 2 / np.where(expected > 0, expected, 1)
    ).sum(axis=1)

    # Every alphabet has an even size, so each successive symbol starts a new run with probability 0.5.
    z_scores = (values - (sizes[token_indices] - 1) / 2) / np.sqrt(
        (sizes[token_indices] ** 2 - 1) / 12
    )
    sign_changes = sum_adjacent_pairs((z_scores[1:] > 0) != (z_scores[:-1] > 0))
    return RandomnessResults(
        encoding,
        _chi_squared_tail(symbol_statistic, sizes - 1),
        _chi_squared_tail(class_statistic, (expected > 0).sum(axis=1) - 1),
        _normal_tails((2 * sign_changes - (lengths - 1)) / np.sqrt(lengths - 1)),
        _normal_tails(
            sum_adjacent_pairs(z_scores[1:] * z_scores[:-1]) / np.sqrt(lengths - 1)
        ),
    )


def _normal_tails(z_scores: np.ndarray) -> np.ndarray:
    return _erfc(np.abs(z_scores) / math.sqrt(2))


def _chi_squared_tail(statistic: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Return the upper-tail probability: exact for `dof` <= 2, else the Wilson-Hilferty approximation."""
    variance = 2 / (9 * np.maximum(dof, 1))
    z_scores = (np.cbrt(statistic / np.maximum(dof, 1)) - 1 + variance) / np.sqrt(
        variance
    )
    exact = [1.0, _normal_tails(np.sqrt(np.abs(statistic))), np.exp(-statistic / 2)]
    return np.choose(np.minimum(dof, 3), [*exact, _erfc(z_scores / math.sqrt(2)) / 2])
