import random

import numpy as np
import pytest

from recordlake.operators import outliers
from recordlake.operators.quantiles import group_medians, quantile, value_distribution
from recordlake.operators.trimming import trim_outliers
from tests.builders import frame
from tests.comparison import assert_same_rows


def test_quantiles_match_numpy(either_spark):
    rng = random.Random(2)
    samples = {
        None: [rng.choice([1.0, rng.gauss(0, 1e6)]) for _ in range(200)],
        "narrow": [1e9 + rng.random() for _ in range(51)],
        "single": [3.0],
    }
    rows = [
        (key, value) for key, sample in samples.items() for value in [*sample, None]
    ] + [("empty", None)]
    probs = [0, 0.05, 0.5, 0.777, 1]
    grouped = value_distribution(
        frame(either_spark, "k string, v double", rows), ["k"], "v"
    ).groupBy("k")
    expected = [
        (key, *map(float, np.quantile(sample, probs)))
        for key, sample in samples.items()
    ]
    assert_same_rows(
        grouped.agg(*map(quantile, probs)).collect(),
        [*expected, ("empty", *[None] * len(probs))],
    )


def test_quantile_rejects_out_of_range_probability(spark):
    with pytest.raises(ValueError):
        quantile(50)


def test_group_medians_of_multiple_columns(spark):
    df = frame(
        spark, "k int, a int, b double", [(1, 1, None), (1, 2, 5.0), (2, 7, None)]
    )
    medians_df = group_medians(df, ["k"], {"x": "a", "y": "b"}).select(
        "k", "n_rows", "x", "y"
    )
    assert_same_rows(medians_df.collect(), [(1, 2, 1.5, 5.0), (2, 1, 7.0, None)])


def test_flags_only_values_strictly_outside_iqr_fences(spark):
    cohorts = {
        None: [1, 2, 3, 10, None],
        "constant": [5, 5, 5],
        "single": [9],
        "on the fence": [0, 0, 2, 4, 10],
    }
    df = frame(
        spark,
        "k string, v long",
        [(key, value) for key, sample in cohorts.items() for value in sample],
    )
    flagged_df = outliers.flag_iqr_outliers(df, "v", ["k"])
    assert flagged_df.filter("is_outlier").collect() == [
        (None, 10, 5, 1.75, 2.5, 4.75, -2.75, 9.25, True)
    ]
    assert flagged_df.filter("is_outlier IS NULL").select("k", "v").collect() == [
        (None, None)
    ]
    assert flagged_df.count() == df.count()


def test_outlier_summary_includes_total_row_for_empty_input(spark):
    summary_df = outliers.outlier_summary(
        frame(spark, "k string, v double", []), "v", ["k"], ["k"]
    )
    assert summary_df.collect() == [(True, None, 0, 0, 0, 0, None)]


def reference_trim_outliers(sample):
    iteration = 0
    while True:
        iteration += 1
        q1, q3 = map(float, np.quantile(sample, [0.25, 0.75]))
        lower, upper = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inliers = [value for value in sample if lower <= value <= upper]
        if len(inliers) == len(sample):
            return
        yield from (
            (value, iteration, lower, upper) for value in sample if value not in inliers
        )
        sample = inliers


def test_trim_outliers_iterates_until_convergence(either_spark):
    rng = random.Random(3)
    cohorts = {
        None: [2.0**n for n in range(12)],
        "both tails": [float(int(rng.gauss(0, 3) ** 3)) for _ in range(40)],
        "few": [1.0, 1.0, 1.0, 1.0, 50.0],
        "calm": [1.0, 2.0],
    }
    df = frame(
        either_spark,
        "k string, v double",
        [(k, v) for k, sample in cohorts.items() for v in sample],
    )
    expected = [
        (key, *outlier)
        for key, sample in cohorts.items()
        for outlier in reference_trim_outliers(sample)
    ]
    assert max(row[2] for row in expected) > 3
    assert_same_rows(trim_outliers(df, "v", ["k"]).collect(), expected)
