import random

import numpy as np
import pytest

from lapforge.operators import statistics
from tests.support import assert_rows, make_df, collect_sorted_rows

NAN = float("nan")


def column(spark, *values):
    return make_df(spark, "v double", [(value,) for value in values])


def test_describe_interpolates_and_handles_columns_with_few_values(spark):
    rows = [(1, None, None), (2, 5.0, None), (3, NAN, None), (4, None, None)]
    assert_rows(
        statistics.describe(
            make_df(spark, "four int, one double, zero int", rows),
            ["four", "one", "zero"],
        ),
        [
            ("four", 4, 2.5, (5 / 3) ** 0.5, 1.0, 1.75, 2.5, 3.25, 4.0),
            ("one", 1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0),
            ("zero", 0, *[None] * 7),
        ],
    )


def test_quantiles_are_exact_for_skewed_groups(spark):
    rng = random.Random(5)
    groups = {
        "hot": [float(rng.randrange(2000)) for _ in range(4001)],
        None: [1.0, 2.0],
        "one": [3.0],
    }
    df = make_df(
        spark,
        "key string, v double",
        [(key, v) for key, values in groups.items() for v in values],
    )
    quantiles = {"low": 0.013, "middle": 0.5, "top": 1.0}
    assert_rows(
        statistics.exact_quantiles(
            statistics.frequency_table(df, ["key", "v"]), ["key"], "v", quantiles
        ),
        [
            (key, *np.quantile(values, list(quantiles.values())).tolist())
            for key, values in groups.items()
        ],
    )


def test_column_profile_counts_nan_as_missing(spark):
    assert_rows(
        statistics.column_profile(column(spark, 1.0, NAN, None)),
        [("v", "double", 1, 2)],
    )


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        (
            (0.0, 0.0, 1.0, 3.0, None, NAN),
            [(1, 0.0, 1.0, 2), (2, 1.0, 2.0, 1), (3, 2.0, 3.0, 1)],
        ),
        (
            (4.0, 4.0),
            [(1, 3.5, 23 / 6, 0), (2, 23 / 6, 25 / 6, 2), (3, 25 / 6, 4.5, 0)],
        ),
        ((), []),
    ],
)
def test_histogram_edges(spark, values, bins):
    assert_rows(statistics.histogram(column(spark, *values), "v", bins=3), bins)


def test_density_curve_matches_reference_gaussian_kde(spark):
    values = np.array([0.0, 0.0, 0.0, 1.5, 4.0, 10.0])
    grid = np.linspace(0, 10, 5)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    density = (
        np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(1)
        / bandwidth
        / (2 * np.pi) ** 0.5
    )
    assert_rows(
        statistics.density_curve(column(spark, *values), "v", points=5, bins=2),
        zip(range(1, 6), grid.tolist(), density.tolist(), (density * 6 * 5).tolist()),
    )


@pytest.mark.parametrize("values", [(), (2.0, 2.0)])
def test_density_curve_is_empty_with_fewer_than_two_distinct_values(spark, values):
    assert (
        collect_sorted_rows(statistics.density_curve(column(spark, *values), "v")) == []
    )


def test_rankings_break_ties_by_key_and_skip_null_keys(spark):
    df = make_df(
        spark,
        "key int, v double",
        [(3, 5.0), (1, 2.0), (1, 3.0), (2, None), (2, None), (None, 9.0)],
    )
    assert_rows(statistics.value_counts(df, "key"), [(1, 2, 1), (2, 2, 2), (3, 1, 3)])
    totals_df = statistics.sum_by_key(df, ["key"], "v", "total")
    assert_rows(statistics.top_k(totals_df, "key", "total", 1), [(1, 1, 5.0)])
    assert_rows(
        statistics.top_k(totals_df, "key", "total", 9),
        [(1, 1, 5.0), (2, 3, 5.0), (3, 2, 0.0)],
    )
