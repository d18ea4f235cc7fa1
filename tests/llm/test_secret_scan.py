import hashlib
import random

import numpy as np
import pytest
from tillbook.llm import queries
from tillbook.llm.randomness import ENCODINGS, run_randomness_tests

# All keys and passwords in this file are fake test data.
PATTERN_CASES = [
    "🙂 PassWord' : 'correct-horse.1' token=short",
    "apikey=0123456789abcdef0123 and AKIAEXAMPLEEXAMPLE7, AKIATOOSHORT",
    "secret=token=aaaaaaaaaaaa to\N{KELVIN SIGN}en=bbbbbbbbbbbb token\t=cccccccccccc",
    "token=x.secret = dddddddddddd 0123456789abcde 0123456789abcdefG",
]
NON_SECRET_TOKENS = [
    "Donaudampfschifffahrtsgesellschaft",
    "internationalisation",
    "AbstractSingletonProxyFactoryBean",
    "very_long_snake_case_identifier_2",
    "/usr/local/share/documentation/v2",
    "------------------------",
    "A1A1A1A1A1A1A1A1A1A1A1A1",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
]


def random_tokens(encoding: str, length: int, count: int) -> list[str]:
    rng = random.Random(length)
    return ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(count)]


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize("length", [20, 64, 400])
def test_random_tokens_rarely_fail_randomness_tests(encoding, length):
    results = run_randomness_tests(random_tokens(encoding, length, 2000))
    assert np.mean(results.p_value() < 0.01) < 0.04
    assert (
        length < 400
        or np.mean(results.encoding == list(ENCODINGS).index(encoding)) > 0.98
    )


def test_each_randomness_test_detects_its_target_pattern():
    low_entropy_token = "0f00ff0f0ff0f00f0fff000f"
    ascending_token = "00112233445566778899aabbccddeeff"
    results = run_randomness_tests(
        [low_entropy_token, "08192a3b4c5d6e7f" * 2, ascending_token]
    )
    assert (
        results.symbol_uniformity[0] < 1e-6 and min(results.symbol_uniformity[1:]) > 0.5
    )
    assert results.runs[1] < 1e-6 and results.serial_correlation[2] < 1e-5
