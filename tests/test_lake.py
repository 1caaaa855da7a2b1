"""Lake round trips: layout, encoding, schema enforcement, loads, frozen scans, refresh."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from emberlake.operators import catalog, clean, lake, models
from emberlake.operators.layout import YearRanges
from fixtures import golden_lookup, golden_raw


def _rows(spark):
    return lake.lake_rows(clean.clean_observations(golden_raw(spark)))


def test_append_layout_and_encoding(spark, tmp_dir):
    path = f"{tmp_dir}/lake"
    lake.append(_rows(spark), path)
    back = lake.read(spark, path)
    assert back.count() == 9
    assert os.path.isdir(f"{path}/year=2020/month=2")
    files = glob.glob(f"{path}/year=*/month=*/*.parquet")
    meta = pq.ParquetFile(files[0]).metadata
    col = meta.row_group(0).column(0)
    assert col.compression == "ZSTD"
    ts_type = pq.ParquetFile(files[0]).schema_arrow.field("acq_timestamp").type
    assert str(ts_type).startswith("timestamp[ms")
    names = [meta.row_group(0).column(i).path_in_schema for i in range(meta.num_columns)]
    satellite = meta.row_group(0).column(names.index("satellite"))
    v2_only = {"RLE_DICTIONARY", "DELTA_BYTE_ARRAY", "DELTA_BINARY_PACKED", "DELTA_LENGTH_BYTE_ARRAY"}
    assert v2_only & set(satellite.encodings)
    lake.append(_rows(spark), path)
    assert lake.read(spark, path).count() == 18


def test_schema_enforcement_refuses_and_writes_nothing(spark, tmp_dir):
    path = f"{tmp_dir}/lake"
    rows = _rows(spark)
    lake.append(rows, path)
    lake.append_checked(rows.select(*reversed(rows.columns)), path)
    with pytest.raises(lake.SchemaMismatch, match="confidence"):
        lake.append_checked(rows.drop("confidence"), path)
    with pytest.raises(lake.SchemaMismatch, match="brightness is string"):
        lake.append_checked(rows.withColumn("brightness", F.col("brightness").cast("string")), path)
    assert lake.read(spark, path).count() == 18


def test_as_of_and_frozen_scan(spark, tmp_dir):
    path = f"{tmp_dir}/lake"
    rows = _rows(spark)
    first, second = rows.where(F.col("year") <= 2021), rows.where(F.col("year") > 2021)
    lake.append(lake.stamp_load(first, 1), path)
    lake.freeze(spark, path, "early")
    lake.append(lake.stamp_load(second, 2), path)
    assert lake.read(spark, path, as_of=1).count() == first.count() == 5
    assert lake.read(spark, path, as_of=2).count() == 9
    frozen = lake.frozen_scan(spark.newSession(), path, "early")
    assert frozen.count() == 5
    assert set(frozen.columns) >= {"year", "month"}


def test_inventory_and_month_slice(spark, tmp_dir):
    path = f"{tmp_dir}/lake"
    lake.append(_rows(spark), path)
    inv = {(r.year, r.month): (r.files, r.row_count) for r in lake.inventory(spark, path).collect()}
    assert inv[(2020, 2)][1] == 2 and inv[(2020, 2)][0] >= 1
    sliced = lake.month_slice(spark, path, 2023, [8])
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters: ["):].split("]")[0]
    assert "year" in filters and "month" in filters
    assert sliced.count() == 2


def test_external_table_sees_appends_after_recovery(spark, tmp_dir):
    path = f"{tmp_dir}/lake"
    rows = _rows(spark)
    lake.append(rows.where(F.col("year") == 2020), path)
    name = catalog.register_external_table(spark, path, "obs_test", "emberlake_test", replace=True)
    assert spark.table(name).count() == 3
    with pytest.raises(catalog.TableExists):
        catalog.register_external_table(spark, path, "obs_test", "emberlake_test")
    lake.append(rows.where(F.col("year") > 2020), path)
    catalog.recover_partitions(spark, name)
    assert spark.table(name).count() == 9


def test_fact_ranges_required_filter_and_refresh(spark, tmp_dir):
    staged = models.staging(clean.clean_observations(golden_raw(spark)))
    fact = models.fact(staged, models.dimension(golden_lookup(spark)))
    path = f"{tmp_dir}/fact"
    ranges = YearRanges(2000, 2023, 1)
    catalog.write_fact(fact, path, ranges)
    folders = sorted(d for d in os.listdir(path) if d.startswith("acq_year_range="))
    assert folders == ["acq_year_range=2020", "acq_year_range=2021", "acq_year_range=2022",
                       "acq_year_range=overflow"]
    with pytest.raises(ValueError):
        catalog.read_fact(spark, path, [])
    assert catalog.read_fact(spark, path, [2023]).count() == 3
    early = fact.where(F.col("acq_year") <= 2021)
    path2 = f"{tmp_dir}/fact2"
    catalog.write_fact(early, path2, ranges)
    before = sorted(glob.glob(f"{path2}/acq_year_range=2020/*.parquet"))
    catalog.refresh_fact_years(spark, fact, path2, [2022, 2023], f"{tmp_dir}/staging", ranges)
    assert catalog.scan_fact(spark, path2).count() == 8
    assert sorted(glob.glob(f"{path2}/acq_year_range=2020/*.parquet")) == before


def test_general_year_ranges(spark):
    ranges = YearRanges(2000, 2020, 5)
    df = spark.createDataFrame([(1999,), (2000,), (2004,), (2005,), (2019,), (2020,), (None,)], "y bigint")
    got = [r.p for r in df.select(ranges.partition_of("y").alias("p")).collect()]
    assert got == ["overflow", "2000", "2000", "2005", "2015", "overflow", "null"]
    assert ranges.partitions_for([2004, 2021]) == ["2000", "overflow"]


def test_a_hot_month_is_written_by_several_tasks(spark, tmp_dir):
    """All rows in one (year, month): the rebalanced write splits it instead of using one task."""
    import datetime as dt

    from emberlake.schemas import OBSERVATION_SCHEMA

    base = dt.datetime(2021, 8, 1)
    # Invented detections, all in August 2021 for one country.
    rows = [(1.0 * i, 2.0, 300.0 + i % 50, 1.0, 1.0, base + dt.timedelta(minutes=i % 40000), "Aqua", "MODIS",
             50, 6.1, 290.0, 3.0, "D", 0, "Brazil") for i in range(40_000)]
    hot = spark.createDataFrame(rows, OBSERVATION_SCHEMA).repartition(8)
    previous = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "65536")
    try:
        lake.append(lake.lake_rows(hot), f"{tmp_dir}/lake")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)
    files = glob.glob(f"{tmp_dir}/lake/year=2021/month=8/*.parquet")
    assert len(files) > 1
    assert lake.read(spark, f"{tmp_dir}/lake").count() == 40_000


def test_refresh_empties_a_partition_whose_year_lost_all_rows(spark, tmp_dir):
    staged = models.staging(clean.clean_observations(golden_raw(spark)))
    fact = models.fact(staged, models.dimension(golden_lookup(spark)))
    path = f"{tmp_dir}/fact"
    catalog.write_fact(fact, path)
    others = sorted(glob.glob(f"{path}/acq_year_range=2020/*.parquet"))
    without_2021 = fact.where(F.col("acq_year") != 2021)
    catalog.refresh_fact_years(spark, without_2021, path, [2021, 2023], f"{tmp_dir}/staging")
    back = catalog.scan_fact(spark, path)
    assert back.where(F.col("acq_year") == 2021).count() == 0
    assert back.where(F.col("acq_year") == 2023).count() == 3
    assert back.count() == 7
    assert sorted(glob.glob(f"{path}/acq_year_range=2020/*.parquet")) == others
