import random
from fractions import Fraction

import numpy as np
import pytest

from sirenlake.operators.quantiles import (
    MEDIAN,
    P90,
    group_duration_histograms,
    quantile,
    rounded_quantile,
    exact_quantiles,
    tally,
    with_cumulative_counts,
)
from sirenlake.schemas import DOUBLE, LONG, STRING, schema
from sirenlake.sources.literals import create_literal_df
from tests.support import assert_same_rows, collect_sorted_rows


def compute_reference_quantile(hundredths: list[int], p: Fraction) -> float:
    sorted_values = sorted(hundredths)
    index, fraction = divmod(p * (len(sorted_values) - 1), 1)
    low = sorted_values[index]
    high = sorted_values[index + (fraction > 0)]
    return (low + (high - low) * fraction + 5) // 10 / 10


def test_histogram_statistics_match_exact_arithmetic(spark):
    rng = random.Random(1)
    groups = {
        key: [rng.randrange(300, 360) for _ in range(1 + key % 13)]
        for key in range(400)
    }
    rows = [(key, value / 100) for key, values in groups.items() for value in values]
    df = create_literal_df(spark, rows, schema(key=LONG, minutes=DOUBLE))

    histograms = group_duration_histograms(df, ["key"], "minutes")
    result_df = histograms.agg(
        tally(), quantile(MEDIAN), rounded_quantile(MEDIAN), rounded_quantile(P90)
    )

    expected = [
        (
            key,
            len(v),
            float(np.median(v)) / 100,
            compute_reference_quantile(v, MEDIAN),
            compute_reference_quantile(v, P90),
        )
        for key, v in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)


def test_quantiles_stay_exact_for_trillions_of_rows(spark):
    bins = [(2000, 9 * 10**11), (2050, 10**11)]
    counts_df = create_literal_df(spark, bins, schema(hundredths=LONG, weight=LONG))
    histogram = with_cumulative_counts(counts_df, [])
    assert collect_sorted_rows(histogram.agg(tally(), rounded_quantile(P90))) == [
        (10**12, 20.1)
    ]


@pytest.mark.parametrize("bucket_bits", [0, 4, 20, 62])
def test_exact_quantiles_match_numpy(spark, bucket_bits):
    rng = random.Random(2)
    groups = {
        "spread": [rng.randrange(-(10**12), 10**12) for _ in range(500)],
        "crowded": [rng.randrange(40) for _ in range(1001)],
        "all sizes": [
            rng.choice((-1, 1)) * 2 ** (n % 40) + n % 3 - 1 for n in range(500)
        ],
        "far apart": [1, 10**15],
        "single": [-7],
        None: [5, 5, 5, 6],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_literal_df(
        spark, [*rows, ("no values", None)], schema(key=STRING, micros=LONG)
    )

    probabilities = {
        "least": Fraction(0),
        "median": MEDIAN,
        "p90": P90,
        "most": Fraction(1),
    }
    result_df = exact_quantiles(df, "key", "micros", probabilities, bucket_bits)

    expected = [
        (key, *np.quantile(v, [0, 0.5, 0.9, 1]).tolist()) for key, v in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)
