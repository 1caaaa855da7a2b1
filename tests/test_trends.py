"""Trends, level shifts and extremes of made-up series, by hand and by trying everything."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from emberlake.operators import trends


def test_seasonal_trend_by_hand(spark):
    # One busy month a year: it rises by 2, 4 and 3 in "up", is always equal in "flat" and has a tie in "tied".
    months = lambda *peaks: [n for peak in peaks for n in [0] * 6 + [peak] + [0] * 5]
    rows = spark.createDataFrame([("up", months(1, 3, 7, 10)), ("flat", months(4, 4, 4, 4)), ("tied", months(9, 5, 5, 1)),
                                  ("all", [year * 12 for year in range(4) for _ in range(12)])], "k string, counts array<long>")
    found = {r.k: (r.monthly_change, r.s, round(r.z, 6), r.trend) for r in trends.seasonal_trend(rows).collect()}
    assert found == {
        "up": (0.0, 6, round(5 / math.sqrt(156 / 18), 6), "none"), "flat": (0.0, 0, 0.0, "none"),
        "tied": (0.0, -5, round(-4 / math.sqrt((156 - 18) / 18), 6), "none"), "all": (12.0, 72, round(71 / math.sqrt(12 * 156 / 18), 6), "rising")}


def every_division(values, penalty):
    """The cheapest division found by trying all of them."""
    found = []
    for parts in range(len(values)):
        for cuts in combinations(range(1, len(values)), parts):
            edges = [0, *cuts, len(values)]
            cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + penalty * parts
            found.append((cost, parts, edges[:-1]))
    least = min(found)[0]
    return min((parts, starts) for cost, parts, starts in found if cost <= least + 1e-9)[1]


def test_segments_equal_trying_all_divisions():
    rng = random.Random(4)
    for _ in range(150):
        values = np.array([rng.choice([0, 0, 1, 2, 5]) + rng.choice([0, 0.5]) for _ in range(rng.randint(1, 9))], float)
        penalty = rng.choice([0, 0.5, 1, 3])
        assert trends.segment(values, penalty) == every_division(values, penalty), (values, penalty)


def test_level_shift_of_a_seasonal_series():
    season = [1, 1, 2, 4, 9, 20, 40, 20, 9, 4, 2, 1]
    counts = season * 2 + [10 * n for n in season] * 2
    assert [(at, months) for at, months, _ in trends.level_shifts(counts)] == [(0, 24), (24, 24)]
    assert trends.level_shifts([0] * 24) == [(0, 24, 0.0)]


@pytest.mark.parametrize("shape", [-0.2, 0.15])
def test_extremes_recover_known_parameters(shape):
    rng, scale, location = np.random.default_rng(6), 30.0, 100.0
    sample = [trends.extreme_level((shape, scale, location), p) for p in rng.uniform(size=200_000)]
    fit = trends.fit_extremes(sample)
    assert fit == pytest.approx((shape, scale, location), rel=0.05)
    assert trends.return_period(fit, trends.extreme_level(fit, 1 - 1 / 120)) == pytest.approx(120)
    assert trends.fit_extremes([5.0] * 30) is None
