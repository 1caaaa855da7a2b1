"""A redelivery corrects the months it covers and can be applied again."""

from pyspark.sql import functions as F

from emberlake.operators import catalog, lake, models
from emberlake.plans.lakes import write_lake
from emberlake.plans import restore
from emberlake.plans.redeliver import apply_redelivery
from emberlake.plans.refresh import refresh
from emberlake.plans.tables import country_lookup, raw_files, read_table


def test_a_repeated_redelivery_changes_no_row(spark, sf001, tmp_dir):
    path = write_lake(spark, sf001)
    redelivery = read_table(spark, sf001, "season_detections").where("country = 'Brazil' and acq_date between date'2021-08-01' and date'2021-08-31'")
    other_months = lambda: {f for f in lake.read(spark, path).inputFiles() if "year=2021/month=8/" not in f}
    before = other_months()
    apply_redelivery(spark, path, redelivery, f"{tmp_dir}/rejects")
    once = lake.read(spark, path).collect()
    assert other_months() == before
    apply_redelivery(spark, path, redelivery, f"{tmp_dir}/rejects")
    assert sorted(map(str, once)) == sorted(map(str, lake.read(spark, path).collect()))


def _hotter(spark, sf001):
    """Brazil's 2021 detections again, equally many but a degree hotter."""
    again = read_table(spark, sf001, "detections").where("country = 'Brazil' and year(acq_date) = 2021")
    return again.withColumn("brightness", F.col("brightness") + 1)


def _content(rows):
    return sorted(str(r) for r in rows.drop("load_id").collect())


def test_earlier_loads_stay_readable_after_a_redelivery_and_its_undoing(spark, sf001, tmp_dir):
    path = f"{tmp_dir}/lake"
    lake.append(lake.stamp_load(lake.read(spark, write_lake(spark, sf001)), 1), path)
    loaded = _content(lake.read(spark, path))
    apply_redelivery(spark, path, _hotter(spark, sf001), f"{tmp_dir}/rejects")
    corrected = _content(lake.read(spark, path))
    assert corrected != loaded and len(corrected) == len(loaded)
    assert _content(lake.read(spark, path, as_of=1)) == loaded
    assert _content(lake.read(spark, path, as_of=2)) == corrected
    assert restore.main(["--lake", path, "--version", "1"]) == 0
    assert _content(lake.read(spark, path)) == loaded
    assert [_content(lake.read(spark, path, as_of=n)) for n in (1, 2, 3)] == [loaded, corrected, loaded]


def test_undoing_a_month_that_was_new_leaves_it_empty(spark, sf001, tmp_dir):
    path, rows = f"{tmp_dir}/lake", lake.read(spark, write_lake(spark, sf001))
    lake.append(lake.stamp_load(rows.where("year = 2020"), 1), path)
    apply_redelivery(spark, path, _hotter(spark, sf001), f"{tmp_dir}/rejects")
    lake.restore(spark, path, 1)
    assert lake.read(spark, path).where("year = 2021").count() == 0
    assert lake.read(spark, path, as_of=2).where("year = 2021").count() > 0


def test_a_redelivery_of_equally_many_rows_reaches_fact_and_report(spark, sf001, tmp_dir):
    dimension = models.dimension(country_lookup(spark, sf001))
    path, rejects, fact, report = (f"{tmp_dir}/{name}" for name in ("lake", "rejects", "fact", "report"))
    run = lambda: {r.acq_year for r in refresh(spark, raw_files(spark, sf001), dimension, path, rejects, fact, report).where("refreshed").collect()}
    run()
    place = spark.read.parquet(report).where("country = 'Canada'").orderBy(F.desc("detections")).first()
    chosen = (F.col("country") == place.country) & (F.col("acq_year") == place.acq_year)
    peak = lambda: (catalog.scan_fact(spark, fact).where(chosen).agg(F.max("brightness_kelvin")).first()[0],
                    spark.read.parquet(report).where(chosen).agg(F.max("max_kelvin")).first()[0])
    before = peak()
    again = lake.read(spark, path).where((F.col("country") == place.country) & (F.col("year") == place.acq_year)).withColumns(
        {"brightness": F.col("brightness") + 1, "acq_date": F.to_date("acq_timestamp"), "acq_time": F.hour("acq_timestamp") * 100 + F.minute("acq_timestamp")})
    again.write.parquet(f"{tmp_dir}/redelivery")
    apply_redelivery(spark, path, spark.read.parquet(f"{tmp_dir}/redelivery"), f"{tmp_dir}/other-rejects")
    assert run() == {place.acq_year}
    assert peak() == (before[0] + 1, before[1] + 1)
    assert run() == set()


def test_change_groups_rows_by_month_once(spark, sf001, tmp_dir, monkeypatch):
    path = write_lake(spark, sf001)
    append, grouped = lake.append, []
    monkeypatch.setattr(lake, "append", lambda *args, rebalance=True, **options: grouped.append(rebalance) or append(
        *args, rebalance=rebalance, **options))
    apply_redelivery(spark, path, _hotter(spark, sf001), f"{tmp_dir}/rejects")
    assert grouped == [True, False]
