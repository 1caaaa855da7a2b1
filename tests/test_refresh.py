"""Scheduled refresh, move to another lake format, model builds and the fire forecast."""

from pyspark.sql import functions as F

from emberlake.operators import catalog, lake, models
from emberlake.operators.layout import YearRanges
from emberlake.plans import forecast, migrate, pipelines
from emberlake.plans.lakes import write_lake
from emberlake.plans.refresh import refresh
from emberlake.plans.tables import country_lookup, raw_files
from emberlake.plans.transform import transform_files


def test_a_refresh_leaves_other_years_and_a_second_one_changes_nothing(spark, sf001, tmp_dir):
    files, dimension = raw_files(spark, sf001), models.dimension(country_lookup(spark, sf001))
    tables = [f"{tmp_dir}/{name}" for name in ("lake", "rejects", "fact", "report")]
    stored = lambda: [set(spark.read.parquet(path).inputFiles()) for path in tables]
    refresh(spark, files.where(~F.col("file_path").contains("2021")), dimension, *tables)
    before = stored()
    done = {r.acq_year: r for r in refresh(spark, files, dimension, *tables).collect()}
    after = stored()
    assert any(r.refreshed for r in done.values()) and not all(r.refreshed for r in done.values())
    for year, row in done.items():
        assert row.rows_after == row.rows_before + row.rows_added
        if year < 2023 and not row.refreshed:
            same = f"acq_year_range={year}/"
            assert {f for f in before[2] if same in f} == {f for f in after[2] if same in f}
    reported = spark.read.parquet(tables[3]).groupBy("acq_year").agg(F.sum("detections").alias("n")).collect()
    assert {r.acq_year: r.n for r in reported} == {y: r.rows_after for y, r in done.items() if 2020 <= y <= 2023}
    assert not any(r.refreshed for r in refresh(spark, files, dimension, *tables).collect())
    assert stored()[2:] == after[2:]


def test_readers_follow_a_right_copy_only(spark, sf0001, tmp_dir):
    path = write_lake(spark, sf0001)
    name = catalog.register_external_table(spark, path, "moved_lake", replace=True)
    migrate.migrate_lake(spark, path, f"{tmp_dir}/copy", "moved_lake", rebalance=False)
    assert all(".orc" in f for f in spark.table(name).inputFiles())
    # A copy folder that already holds a row makes its month differ.
    lake.append(lake.read(spark, path).limit(1), f"{tmp_dir}/wrong", fmt="orc")
    catalog.register_external_table(spark, path, "moved_lake", replace=True)
    report = migrate.migrate_lake(spark, path, f"{tmp_dir}/wrong", "moved_lake")
    assert report.agg(F.sum("extra_rows"), F.sum("missing_rows")).first()[:] == (1, 0)
    assert all(".parquet" in f for f in spark.table(name).inputFiles())


def test_the_transform_appends_in_the_format_of_the_lake(spark, sf0001, tmp_dir):
    for _ in range(2):
        transform_files(raw_files(spark, sf0001), f"{tmp_dir}/lake", f"{tmp_dir}/rejects", skip_loaded=True, fmt="orc", rebalance=False)
    assert lake.read(spark, f"{tmp_dir}/lake", fmt="orc").count() == pipelines.transform_observation_data(spark, sf0001).count()


def test_year_ranges_change_partitions_only(spark, sf0001):
    yearly = {r.model: r for r in pipelines.build_warehouse(spark, sf0001).collect()}
    wide = {r.model: r for r in pipelines.build_warehouse(spark, sf0001, ranges=YearRanges(2000, 2030, 10)).collect()}
    assert {m: r.row_count for m, r in yearly.items()} == {m: r.row_count for m, r in wide.items()}
    assert wide["fact_observations"].partitions == 2 < yearly["fact_observations"].partitions


def test_forecast_by_hand_and_against_last_year(spark, sf001):
    # Made-up counts: a rising country with two fire months, and one that last burned long ago.
    rows = [("A", 2020 + i, month, 10 * (i + 1)) for i in range(3) for month in (7, 8)] + [("A", 2023, 7, 999), ("B", 2010, 1, 5)]
    monthly = spark.createDataFrame(rows, "country string, acq_year bigint, month int, fires bigint")
    found = forecast.forecast(forecast.learn_seasons(monthly, 2022, 3), 2023).collect()
    assert len(found) == 24
    assert {(r.country, r.month): round(r.predicted, 6) for r in found if r.predicted} == {("A", 7): 40.0, ("A", 8): 40.0}
    compared = forecast.fire_forecast(spark, sf001)
    assert forecast.mean_absolute_error(compared) <= forecast.mean_absolute_error(compared, "previous")
