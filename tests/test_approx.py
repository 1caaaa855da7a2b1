"""Approximate reports stay within their stated error of the exact ones."""

import math

from emberlake.plans import reports


def test_approx_cells_within_five_percent(spark, sf001):
    exact = {(r.country, r.acq_year, r.observation_type_description): r.cells
             for r in reports.distinct_hotspot_cells(spark, sf001).collect()}
    approx = {(r.country, r.acq_year, r.observation_type_description): (r.approx_cells, r.detections)
              for r in reports.approx_distinct_hotspot_cells(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for key, cells in exact.items():
        assert abs(approx[key][0] - cells) <= 0.05 * cells


def test_approx_quantiles_within_rank_error(spark, sf001):
    from emberlake.plans.tables import fact_from_detections
    from pyspark.sql import functions as F

    fact = fact_from_detections(spark, sf001, 2020, 2023).where(F.col("brightness_kelvin").isNotNull())
    values = {}
    for r in fact.select("country", "acq_year", "observation_type_description", "brightness_kelvin").collect():
        values.setdefault((r[0], r[1], r[2]), []).append(r[3])
    for r in reports.approx_intensity_quantiles(spark, sf001).collect():
        vals = sorted(values[(r.country, r.acq_year, r.observation_type_description)])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50_kelvin), (0.9, r.p90_kelvin)):
            target = math.ceil(q * n)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            slack = max(1, 0.01 * n)
            assert lo - slack <= target <= hi + slack


def test_exact_quantiles_do_not_depend_on_the_ranges(spark, sf001):
    from pyspark.sql import functions as F

    from emberlake.operators import reports as ops
    from emberlake.plans.tables import fact_from_detections

    fact = fact_from_detections(spark, sf001, 2020, 2023)
    whole = sorted(map(tuple, ops.intensity_quantiles(fact).collect()))
    one_range = sorted(map(tuple, ops.intensity_quantiles(fact, buckets=1).collect()))
    assert whole == one_range
    assert fact.where(F.col("brightness_kelvin").isNotNull()).count() == sum(r[3] for r in whole)
