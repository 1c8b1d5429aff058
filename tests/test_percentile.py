"""Exact and approximate fleet percentiles against brute force."""

from __future__ import annotations

import math
import random

import pytest

from voltlake.functions.percentile import approx_percentile, exact_percentile


def _brute(values, q):
    vals = sorted(v for v in values if v is not None and not math.isnan(v))
    if not vals:
        return None
    need = math.ceil(q * len(vals) - 1e-9)
    return vals[max(need, 1) - 1]


@pytest.mark.parametrize("n,seed", [(1, 1), (7, 2), (19, 3), (20, 4), (1000, 5), (30000, 6)])
def test_exact_percentile_matches_sorting(spark, n, seed):
    rnd = random.Random(seed)
    values = [round(rnd.gauss(33, 4), 2) for _ in range(n)]
    values += [None, float("nan")]
    values += [values[0]] * (n // 3)
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert exact_percentile(df, "x", 0.95) == _brute(values, 0.95)


def test_exact_percentile_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    assert exact_percentile(df, "x") is None


def test_approx_percentile_within_rank_error(spark):
    rnd = random.Random(9)
    values = [rnd.random() * 100 for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    p = approx_percentile(df, "x", 0.95)
    below = sum(v < p for v in values) / len(values)
    at_most = sum(v <= p for v in values) / len(values)
    assert p in values and below <= 0.96 and at_most >= 0.94


def test_exact_percentile_on_very_wide_and_equal_values(spark):
    import math

    from voltlake.functions.percentile import exact_percentile

    # Made-up values: huge, tiny, infinite, repeated and neighbouring ones.
    for values in (
        [1e300, -1e300, 1e-300, 0.0, 5.0, 5.0, math.nextafter(5.0, 6.0), 1e12, 1e12 + 1],
        [math.inf, -math.inf, 3.0, 4.0],
        [7.0] * 50,
        [float(x) for x in range(5000)],
    ):
        df = spark.createDataFrame([(v,) for v in values], "v double")
        for q in (0.01, 0.5, 0.95, 1.0):
            rank = max(1, math.ceil(q * len(values) - 1e-9))
            assert exact_percentile(df, "v", q) == sorted(values)[rank - 1], (values[:4], q)
