"""The invented golden case through cleaning, staging, fact and the yearly profile."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emberlake.operators import clean, models, reports
from emberlake.schemas import FACT_COLUMNS
from fixtures import golden_lookup, golden_raw

EXPECTED_FACT = [
    (dt.datetime(2020, 2, 29, 0, 7), 2020, "United States", 0, "presumed vegetation fire", 310.0, 1.0, "United States", 8e6),
    (dt.datetime(2020, 2, 29, 0, 7), 2020, "United States", 0, "presumed vegetation fire", 310.0, 1.0, "United States", 8e6),
    (dt.datetime(2020, 12, 31, 23, 59), 2020, "United States", 1, "active volcano", 400.0, 3.0, "United States", 8e6),
    (dt.datetime(2021, 1, 1, 0, 0), 2021, "United States", 0, "presumed vegetation fire", 330.0, 1.5, "United States", 8e6),
    (dt.datetime(2022, 7, 15, 9, 30), 2022, "Russia", 2, "other static land source", 305.5, 1.25, "Russia", 16e6),
    (dt.datetime(2023, 6, 1, 12, 0), 2023, "Russia", 3, "offshore", 320.0, 8.0, "Russia", 16e6),
    (dt.datetime(2023, 8, 1, 18, 45), 2023, "Canada", 0, "unknown", 315.0, 1.0, "Canada", 9e6),
    (dt.datetime(2023, 8, 2, 19, 0), 2023, "Canada", 9, "unknown", 325.0, None, "Canada", 9e6),
]

EXPECTED_PROFILE = [
    ("Canada", 2023, "unknown", 2, 1.0, 320.0, 325.0, 1.0),
    ("Russia", 2022, "other static land source", 1, 1.25, 305.5, 305.5, 1.0),
    ("Russia", 2023, "offshore", 1, 8.0, 320.0, 320.0, 1.0),
    ("United States", 2020, "active volcano", 1, 3.0, 400.0, 400.0, 1 / 3),
    ("United States", 2020, "presumed vegetation fire", 2, 2.0, 310.0, 310.0, 2 / 3),
    ("United States", 2021, "presumed vegetation fire", 1, 1.5, 330.0, 330.0, 1.0),
]


def _fact(spark):
    staged = models.staging(clean.clean_observations(golden_raw(spark)))
    return models.fact(staged, models.dimension(golden_lookup(spark)))


def test_clean_and_reject_partition_the_input(spark):
    raw = golden_raw(spark)
    assert clean.clean_observations(raw).count() == 9
    rejected = clean.rejected_observations(raw).collect()
    assert [(r.acq_time, r.reject_reason) for r in rejected] == [(2460, "invalid_time")]


def test_golden_fact(spark):
    fact = _fact(spark)
    assert fact.columns == FACT_COLUMNS
    got = sorted([tuple(r) for r in fact.collect()], key=lambda r: (r[0], r[3]))
    assert got == sorted(EXPECTED_FACT, key=lambda r: (r[0], r[3]))


def test_golden_yearly_profile(spark):
    profile = reports.yearly_profile(_fact(spark).where(F.col("acq_year").between(2020, 2023)))
    got = sorted(tuple(r) for r in profile.collect())
    assert len(got) == len(EXPECTED_PROFILE)
    for g, e in zip(got, sorted(EXPECTED_PROFILE)):
        assert g[:7] == e[:7]
        assert g[7] == pytest.approx(e[7])


def test_unmatched_name_is_reported_not_kept(spark):
    from emberlake.operators import quality

    staged = models.staging(clean.clean_observations(golden_raw(spark)))
    out = quality.unmatched_countries(staged, golden_lookup(spark)).collect()
    assert [(r.country, r.staged_rows, r.first_year, r.last_year) for r in out] == [("South_Africa", 1, 2021, 2021)]


def test_repeated_location_doubles_its_facts(spark):
    lookup = golden_lookup(spark)
    doubled = lookup.unionByName(lookup.where(F.col("location") == "Canada"))
    staged = models.staging(clean.clean_observations(golden_raw(spark)))
    fact = models.fact(staged, models.dimension(doubled))
    assert fact.where(F.col("country") == "Canada").count() == 4
    assert [r.location for r in models.repeated_locations(doubled).collect()] == ["Canada"]


def test_strict_mode_refuses_the_golden_rows(spark):
    raw = golden_raw(spark)
    counts = {r.rule: r.violations for r in clean.strict_violations(raw).collect()}
    assert counts == {"null_type": 1, "null_confidence": 0, "invalid_time": 1}
    with pytest.raises(Exception, match="strict cleaning refused"):
        clean.fail_on_violation(raw).count()


def test_cleaning_equals_a_per_country_pandas_version(spark, sf0001):
    """Cross-check: the one-projection cleaning against a grouped pandas implementation."""
    import pandas as pd

    from emberlake.plans.tables import detections
    from emberlake.schemas import OBSERVATION_SCHEMA

    def per_country(pdf: pd.DataFrame) -> pd.DataFrame:
        t = pdf["acq_time"]
        ok = pdf["acq_date"].notna() & t.notna() & (t >= 0) & (t <= 2359) & (t % 100 <= 59)
        kept = pdf[ok].copy()
        kept["acq_timestamp"] = (pd.to_datetime(kept["acq_date"]) + pd.to_timedelta(kept["acq_time"] // 100, unit="h")
                                 + pd.to_timedelta(kept["acq_time"] % 100, unit="m"))
        return kept[OBSERVATION_SCHEMA.fieldNames()]

    raw = detections(spark, sf0001)
    grouped = raw.groupBy("country").applyInPandas(per_country, OBSERVATION_SCHEMA)
    ours = clean.clean_observations(raw)
    assert ours.exceptAll(grouped).count() == 0 and grouped.exceptAll(ours).count() == 0
