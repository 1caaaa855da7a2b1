"""Statistics of monthly series: trends, shifts and rare extremes.

Detections are counted or reduced per month first, so a series holds one number per month and
everything after the aggregate works on a few rows per country.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTHS = 12
# The share of the standard normal distribution outside +-1.96 is 5 percent.
SIGNIFICANT_Z = 1.96
# Costs closer than this count as equal.
SAME_COST = 1e-9


def monthly_counts(rows: DataFrame, keys: Sequence[str], first_year: int, last_year: int) -> DataFrame:
    """Rows per month of ``acq_timestamp`` as an array ``counts`` from January of the first year, 0 when none.

    Rows outside the years are ignored; groups without rows inside them are left out.
    """
    month = (F.year("acq_timestamp") - first_year) * MONTHS + F.month("acq_timestamp") - 1
    length = (last_year - first_year + 1) * MONTHS
    counted = rows.select(*keys, month.alias("at")).where(F.col("at").between(0, length - 1)).groupBy(*keys, "at").agg(F.count(F.lit(1)).alias("n"))
    found = counted.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("at", "n"))).alias("found"))
    return found.select(*keys, F.transform(F.sequence(F.lit(0), F.lit(length - 1)), lambda i: F.coalesce(F.try_element_at("found", i), F.lit(0))).alias("counts"))


def seasonal_trend(series: DataFrame) -> DataFrame:
    """Add a trend test to rows with an array ``counts`` of whole years of months.

    Only equal calendar months are compared, so seasons do not matter.  ``monthly_change`` is the
    median change per year over all pairs of years (Sen's slope), ``s`` the rising less the
    falling pairs, ``z`` its normal score with ties allowed for (Mann-Kendall), and ``trend``
    is rising, falling or none.
    """
    others = "filter(sequence(0, size(counts) - 1), j -> j {} i AND (j - i) % 12 = 0)"
    every = "transform(sequence(0, size(counts) - 1), i -> {})"
    pairs = F.expr(f"flatten({every.format('transform(' + others.format('>') + ', j -> (counts[j] - counts[i]) * 12D / (j - i))')})")
    # A group of t equal counts takes t (t - 1) (2 t + 5) from the variance: each member its share.
    tied = F.expr(f"aggregate({every.format('size(filter(sequence(0, size(counts) - 1), j -> (j - i) % 12 = 0 AND counts[j] = counts[i]))')}, 0L, (sum, t) -> sum + (t - 1) * (2 * t + 5))")
    years = F.size("counts") / MONTHS
    measured = series.withColumns({"slopes": F.array_sort(pairs), "v": (MONTHS * years * (years - 1) * (2 * years + 5) - tied) / 18})
    s = F.expr("aggregate(slopes, 0L, (sum, x) -> sum + CAST(sign(x) AS BIGINT))")
    median = F.expr("(slopes[(size(slopes) - 1) div 2] + slopes[size(slopes) div 2]) / 2")
    scored = measured.withColumns({"monthly_change": median, "s": s})
    z = F.when(F.col("s") == 0, 0.0).otherwise((F.col("s") - F.sign("s")) / F.sqrt("v"))
    trend = F.when(F.col("z") > SIGNIFICANT_Z, "rising").when(F.col("z") < -SIGNIFICANT_Z, "falling").otherwise("none")
    return scored.withColumn("z", z).withColumn("trend", trend).drop("slopes", "v")


def segment(values: np.ndarray, penalty: float) -> list[int]:
    """Where the cheapest division of a series into level segments begins each segment.

    The cost is the squared distance of all values from their segment's mean, and ``penalty``
    for every segment after the first.  Among equally cheap divisions the one with the fewest
    segments counts, then the one that changes earliest.
    """
    n = len(values)
    sums, squares = np.concatenate([[0], values.cumsum()]), np.concatenate([[0], (values ** 2).cumsum()])
    start, end = np.arange(n + 1)[:, None], np.arange(n + 1)[None, :]
    with np.errstate(invalid="ignore", divide="ignore"):
        cost = np.where(end > start, np.maximum(squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start), 0), np.inf)
    # rest[k][i]: the least cost of values i and later in k + 1 segments.
    rest = [cost[:, n]]
    while len(rest) < n:
        rest.append((cost + rest[-1][None, :]).min(axis=1))
    totals = np.array([r[0] + penalty * k for k, r in enumerate(rest)])
    left = totals.min() + SAME_COST
    parts = int(np.argmax(totals <= left))
    left -= penalty * parts
    starts = [0]
    for more in reversed(range(parts)):
        at = int(np.argmax(cost[starts[-1]] + rest[more] <= left))
        left -= cost[starts[-1], at]
        starts.append(at)
    return starts


def level_shifts(counts: Sequence[int]) -> list[tuple[int, int, float]]:
    """Segments of a monthly series with a level of their own, as (start, months, mean count).

    Counts are compared by the logarithm of one more, less the mean of their calendar month.
    """
    counts = np.array(counts, float)
    logs = np.log1p(counts)
    values = (logs.reshape(-1, MONTHS) - logs.reshape(-1, MONTHS).mean(axis=0)).ravel()
    starts = segment(values, 1.5 * math.log(len(values)) * float(np.mean(np.diff(values) ** 2)))
    return [(a, b - a, float(counts[a:b].mean())) for a, b in zip(starts, [*starts[1:], len(counts)])]


def fit_extremes(sample: Sequence[float]) -> tuple[float, float, float] | None:
    """Shape, scale and location of the extreme-value distribution with the sample's L-moments.

    None where the sample does not vary.
    """
    x, n = np.sort(np.array(sample, float)), len(sample)
    rank = np.arange(n)
    b0, b1, b2 = x.mean(), (rank * x).mean() / (n - 1), (rank * (rank - 1) * x).mean() / ((n - 1) * (n - 2))
    l1, l2, l3 = b0, 2 * b1 - b0, 6 * b2 - 6 * b1 + b0
    if x[0] == x[-1]:
        return None
    c = 2 / (3 + l3 / l2) - math.log(2) / math.log(3)
    shape = 7.8590 * c + 2.9554 * c ** 2
    if shape == 0:
        scale = l2 / math.log(2)
        return 0.0, scale, l1 - scale * np.euler_gamma
    gamma = math.gamma(1 + shape)
    scale = l2 * shape / ((1 - 2 ** -shape) * gamma)
    return shape, scale, l1 - scale * (1 - gamma) / shape


def extreme_level(fit: tuple[float, float, float], probability: float) -> float:
    """The value that a month stays below with a probability."""
    shape, scale, location = fit
    y = -math.log(probability)
    return location + scale * (-math.log(y) if shape == 0 else (1 - y ** shape) / shape)


def return_period(fit: tuple[float, float, float], value: float) -> float | None:
    """Months in which a value is passed once on average; None where the distribution never passes it."""
    shape, scale, location = fit
    z = (value - location) / scale
    if shape == 0:
        below = math.exp(-math.exp(-z))
    else:
        inner = 1 - shape * z
        below = math.exp(-inner ** (1 / shape)) if inner > 0 else float(shape > 0)
    return None if below == 1 else 1 / (1 - below)
