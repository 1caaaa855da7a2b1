"""Every query with expected-result SQL beside it matches DuckDB over the same tables."""

import pytest

from emberlake.plans import checks, fires, hotspots, lakes, landing, migrate, pipelines, redeliver, refresh, reports, restore, trends
from oracle import diff

MODULES = [reports, checks, fires, hotspots, lakes, landing, migrate, pipelines, redeliver, refresh, restore, trends]


def _cases():
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                fn = getattr(module, name, None)
                if callable(fn):
                    yield pytest.param(fn, getattr(module, attr), id=name)


CASES = list(_cases())


def test_every_plan_module_has_expected_result_sql():
    assert len(CASES) >= 55


@pytest.mark.parametrize("query,sql", CASES)
def test_matches_expected_result_sql(spark, sf001, query, sql):
    assert diff(query(spark, sf001), sf001, sql) is None


@pytest.mark.parametrize("query,sql", [c for c in CASES if c.id in (
    "yearly_profile", "data_quality_report", "corrupt_csv_rows", "landing_file_quality", "coverage_gaps",
    "fact_year_refresh", "country_names", "intensity_quantiles", "transform_observation_data",
    "significant_hotspots", "fires_near_static_sources", "fire_events", "burnt_area", "terra_aqua_matches", "adaptive_map_tiles",
    "fire_trend_significance", "fire_power_return_periods", "lake_format_migration", "weekly_refresh", "build_warehouse")])
def test_matches_expected_result_sql_on_odd_rows(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    assert diff(query(spark, odd), odd, sql) is None
