"""Physical plans: what reaches the scan, where the shuffles are, no Python in the hot path."""

from emberlake.operators import clean
from emberlake.plans import lakes, reports
from emberlake.plans.tables import detections


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_cleaning_is_one_fused_projection(spark, sf0001):
    plan = _plan(clean.clean_observations(detections(spark, sf0001)))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_fact_reports_broadcast_the_dimension_and_push_year_bounds(spark, sf0001):
    df = reports.yearly_profile(spark, sf0001)
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    formatted = _formatted(spark, df)
    assert "GreaterThanOrEqual(acq_date,2020-01-01)" in formatted


def test_top_k_is_cut_before_the_shuffle(spark, sf0001):
    df = reports.hottest_detections(spark, sf0001)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_year_slice_prunes_partitions(spark, sf0001):
    df = lakes.year_slice(spark, sf0001)
    formatted = _formatted(spark, df)
    assert "PartitionFilters" in formatted and "acq_year_range" in formatted


def _sorted_rows(df):
    from oracle import _key, _norm

    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def test_reports_over_a_stored_fact_match_the_direct_ones(spark, sf0001, tmp_dir):
    from emberlake.plans import report
    from emberlake.plans.lakes import write_fact_table

    fact_path = write_fact_table(spark, sf0001)
    years = [2020, 2021, 2022, 2023]
    for name in ("yearly_profile", "fastest_growing_countries", "intensity_quantiles"):
        stored = report.run_report(spark, fact_path, years, name)
        direct = getattr(reports, name)(spark, sf0001)
        rows = _sorted_rows
        assert rows(stored) == rows(direct), name
    plan = _formatted(spark, report.run_report(spark, fact_path, [2021], "type_trend"))
    assert "PartitionFilters" in plan and "acq_year_range" in plan
    assert report.main(["--fact", fact_path, "--years", "2021", "2022", "--report", "dominant_type",
                        "--out", f"{tmp_dir}/dominant"]) == 0
    assert spark.read.parquet(f"{tmp_dir}/dominant").count() > 0


def test_broadcast_guard_checks_rows_and_bytes(spark):
    from emberlake.operators import bounded

    small = spark.createDataFrame([("a" * 10, 1)] * 5, "s string, n int")
    assert bounded.size_at_most(small, 5, 10_000)
    assert not bounded.size_at_most(small, 4, 10_000)
    assert not bounded.size_at_most(small, 5, 5 * 10 + 5 * bounded.FIXED_ROW_BYTES - 1)
    plan = bounded.broadcast_if_small(small, 5, 10_000).join(small, "n")._jdf.queryExecution().executedPlan()
    assert "BroadcastHashJoin" in plan.toString()


def test_split_scan_write_plan_has_one_exchange(spark, tmp_dir):
    import os

    from emberlake.operators import lake
    from emberlake.sources import csv_text, landing
    from fixtures import golden_files

    for rel, content in golden_files().items():
        os.makedirs(os.path.dirname(f"{tmp_dir}/landing/{rel}"), exist_ok=True)
        with open(f"{tmp_dir}/landing/{rel}", "w") as fh:
            fh.write(content)
    lines, headers = landing.read_landed_lines(spark, f"{tmp_dir}/landing")
    raw = csv_text.split_scan_rows(lines, headers, keep=["file_path"])
    out = lake.lake_rows(clean.clean_observations(raw)).hint("rebalance", "year", "month")
    plan = _plan(out)
    assert "BroadcastHashJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan.split("BroadcastExchange")[0]
