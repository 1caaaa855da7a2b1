"""Run a report over a stored fact table, reading only the requested acquisition years.

Run it as ``python -m emberlake.plans.report --fact <path> --years 2020 2021 2022 2023
--report yearly_profile --out <path>``.  The fact is read through its mandatory year
list, so only those year-range folders are listed and scanned.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from emberlake.functions.labels import VEGETATION_FIRE
from emberlake.operators import catalog, reports
from emberlake.session import get_or_create


def _slopes(descending: bool) -> Callable[[DataFrame, Sequence[int]], DataFrame]:
    def run(fact: DataFrame, years: Sequence[int]) -> DataFrame:
        slopes = reports.trend_slopes(fact, min(years), max(years), VEGETATION_FIRE)
        return reports.ranked_slopes(slopes, 5, descending)
    return run


# Reports that take fact rows; each receives the fact already restricted to the years.
REPORTS: dict[str, Callable[[DataFrame, Sequence[int]], DataFrame]] = {
    "yearly_profile": lambda fact, years: reports.yearly_profile(fact),
    "type_trend": lambda fact, years: reports.type_trend(fact),
    "dominant_type": lambda fact, years: reports.dominant_type(fact),
    "land_normalised_rates": lambda fact, years: reports.land_normalised_rates(fact),
    "yearly_growth": lambda fact, years: reports.yearly_growth(fact),
    "fastest_growing_countries": _slopes(True),
    "fastest_declining_countries": _slopes(False),
    "country_scorecard": lambda fact, years: reports.country_scorecard(fact),
    "global_type_composition": lambda fact, years: reports.type_composition(fact, ["acq_year"]),
    "pooled_composition": lambda fact, years: reports.type_composition(fact, ["country"]),
    "top_countries_per_type": lambda fact, years: reports.top_countries_per_type(fact),
    "hottest_detections": lambda fact, years: reports.hottest_detections(fact),
    "monthly_type_counts": lambda fact, years: reports.monthly_type_counts(fact),
    "fire_season_peak": lambda fact, years: reports.fire_season_peak(fact),
    "intensity_quantiles": lambda fact, years: reports.intensity_quantiles(fact),
    "approx_intensity_quantiles": lambda fact, years: reports.approx_intensity_quantiles(fact),
}


def run_report(spark: SparkSession, fact_path: str, years: Sequence[int], report: str) -> DataFrame:
    """One named report over the stored fact rows of the given years."""
    if report not in REPORTS:
        raise ValueError(f"unknown report {report!r}; choose one of {sorted(REPORTS)}")
    return REPORTS[report](catalog.read_fact(spark, fact_path, years), [int(y) for y in years])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--fact", required=True, help="fact table folder")
    parser.add_argument("--years", required=True, nargs="+", type=int, help="acquisition years to read")
    parser.add_argument("--report", required=True, choices=sorted(REPORTS))
    parser.add_argument("--out", required=True, help="where to write the report (Parquet)")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = get_or_create("emberlake-report", args.master)
    run_report(spark, args.fact, args.years, args.report).write.mode("overwrite").parquet(args.out)
    print(f"{args.report} -> {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
