"""Ties and gaps in the reports, on small invented fact rows."""

import datetime as dt

import pytest

from emberlake.operators import reports
from emberlake.schemas import FACT_COLUMNS

VEG, VOLC, OFF = "presumed vegetation fire", "active volcano", "offshore"


def _fact(spark, rows):
    """Invented fact rows: (timestamp, year, country, label, kelvin, area, land area)."""
    full = [(ts, yr, c, 0, lab, k, a, c, land) for ts, yr, c, lab, k, a, land in rows]
    return spark.createDataFrame(full, ", ".join(
        f"{n} {t}" for n, t in zip(FACT_COLUMNS, ["timestamp", "bigint", "string", "bigint", "string", "double",
                                                  "double", "string", "double"])))


def _t(y, m, d=1):
    return dt.datetime(y, m, d, 12, 0)


def test_hottest_keeps_tied_rows(spark):
    rows = [(_t(2021, 1), 2021, "A", VEG, k, 1.0, 10.0) for k in (400.0, 390.0, 390.0, 380.0, 370.0)]
    got = sorted((r.rank, r.brightness_kelvin) for r in reports.hottest_detections(_fact(spark, rows)).collect())
    assert got == [(1, 400.0), (2, 390.0), (2, 390.0)]
    rows.append((_t(2021, 2), 2021, "A", VEG, 380.0, 1.0, 10.0))
    more = sorted((r.rank, r.brightness_kelvin) for r in reports.hottest_detections(_fact(spark, rows), k=4).collect())
    assert more == [(1, 400.0), (2, 390.0), (2, 390.0), (4, 380.0), (4, 380.0)]


def test_dominant_type_tie_goes_to_first_label(spark):
    rows = [(_t(2021, 1), 2021, "A", VOLC, 300.0, 1.0, 10.0), (_t(2021, 2), 2021, "A", OFF, 300.0, 1.0, 10.0)]
    got = reports.dominant_type(_fact(spark, rows)).first()
    assert (got.observation_type_description, got.detections) == (VOLC, 1)


def test_fire_season_peak_tie_goes_to_earliest_month(spark):
    rows = [(_t(2022, m), 2022, "A", VEG, 300.0, 1.0, 10.0) for m in (9, 3, 9, 3, 5)]
    got = reports.fire_season_peak(_fact(spark, rows)).first()
    assert (got.peak_month, got.peak_detections, got.year_detections) == (3, 2, 5)
    assert got.peak_share == pytest.approx(0.4)


def test_growth_does_not_bridge_a_gap_year(spark):
    rows = [(_t(2020, 1), 2020, "A", VEG, 300.0, 1.0, 10.0),
            (_t(2022, 1), 2022, "A", VEG, 330.0, 2.0, 10.0), (_t(2022, 2), 2022, "A", VEG, 330.0, 2.0, 10.0),
            (_t(2023, 1), 2023, "A", VEG, 330.0, 2.0, 10.0)]
    got = {r.acq_year: (r.previous_detections, r.detections_growth)
           for r in reports.yearly_growth(_fact(spark, rows)).collect()}
    assert got[2020] == (None, None) and got[2022] == (None, None)
    assert got[2023] == (2, pytest.approx(-0.5))


def test_slopes_follow_least_squares_with_absent_years_as_zero(spark):
    counts = {"A": {2020: 1, 2023: 4}, "B": {2021: 2, 2022: 2}, "C": {2022: 3}}
    rows = [(_t(y, 1), y, c, VEG, 300.0, 1.0, 10.0) for c, per in counts.items() for y, n in per.items()
            for _ in range(n)]
    slopes = {r.country: r.slope for r in reports.trend_slopes(_fact(spark, rows), 2020, 2023).collect()}
    for c, per in counts.items():
        x = [2020, 2021, 2022, 2023]
        y = [per.get(v, 0) for v in x]
        mx, my = sum(x) / 4, sum(y) / 4
        expected = sum((a - mx) * (b - my) for a, b in zip(x, y)) / sum((a - mx) ** 2 for a in x)
        assert slopes[c] == pytest.approx(expected)
    ranked = [(r.rank, r.country) for r in reports.ranked_slopes(
        reports.trend_slopes(_fact(spark, rows), 2020, 2023), 2, descending=True).collect()]
    assert ranked == [(1, "A"), (2, "C")]


def test_zero_land_area_gives_null_rates(spark):
    rows = [(_t(2021, 1), 2021, "Laos", VEG, 300.0, 2.0, 0.0)]
    got = reports.land_normalised_rates(_fact(spark, rows)).first()
    assert got.detections_per_1000_km2 is None and got.area_ratio is None
