import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows
from tests.samples import NAN, create_df
from tillbook.operators.quantiles import (
    approximate_quantile,
    exact_quantiles,
    lower_medians,
)

FRACTIONS = {"least": 0.0, "low": 0.07, "median": 0.5, "greatest": 1.0}


def test_exact_quantiles_match_sort_based_reference(spark):
    rng = random.Random(3)
    edge_values = [None, NAN, math.inf, -math.inf, 0.0, 0.0, 0.0]
    rows = [
        (
            rng.choice([None, 1, 1, 1, 2]),
            rng.choice([rng.gauss(), rng.choice(edge_values)]),
        )
        for _ in range(3000)
    ]
    rows += [(3, 1.5), (4, NAN), *((5, float(n)) for n in range(100))]

    groups = defaultdict(list)
    for group, value in rows:
        if value is not None and not math.isnan(value):
            groups[group].append(value)

    def quantile(values, fraction):
        return sorted(values)[
            max(math.ceil(Fraction(str(fraction)) * len(values)), 1) - 1
        ]

    expected = [
        (
            group,
            *(quantile(values, fraction) for fraction in FRACTIONS.values()),
            len(values),
        )
        for group, values in groups.items()
    ]
    df = create_df(spark, "shop int, x double", *rows)
    assert_same_rows(
        exact_quantiles(df, "x", FRACTIONS, ["shop"], count_as="n"), expected
    )


def test_lower_medians_support_mixed_column_types(spark):
    df = create_df(
        spark, "a bigint, b string", (2**62 + 1, "x"), (2**62 + 2, None), (2**62, "y")
    )
    assert_same_rows(lower_medians(df, ["a", "b"]), [(2**62 + 1, "x")])


@pytest.mark.parametrize("rank_error", [0, -0.1, 1.5])
def test_out_of_range_rank_error_is_rejected(spark, rank_error):
    with pytest.raises(ValueError, match="rank_error"):
        approximate_quantile(col("x"), 0.5, rank_error)
