import pytest
from pyspark.sql import functions as F

from emberlake.functions import labels, measures, paths
from emberlake.functions import time as hhmm


def test_every_valid_hhmm_gives_that_minute(spark):
    df = spark.range(0, 2400).select(F.col("id").cast("int").alias("t"))
    out = df.select(
        "t",
        hhmm.valid_hhmm("t").alias("ok"),
        hhmm.acq_timestamp(F.lit("2021-03-04").cast("date"), "t").alias("ts"),
    ).collect()
    valid = [r for r in out if r.ok]
    assert len(valid) == 1440
    for r in out:
        if r.ok:
            assert (r.ts.hour, r.ts.minute, r.ts.day) == (r.t // 100, r.t % 100, 4)
        else:
            assert r.ts is None


@pytest.mark.parametrize(
    "value,hour,minute,valid",
    [(7, 0, 7, True), (930, 9, 30, True), (2359, 23, 59, True), (2400, 24, 0, False), (2460, 24, 60, False),
     (1260, 12, 60, False), (9999, 99, 99, False), (-1, 0, -1, False), (12345, 123, 45, False),
     (None, None, None, None)],
)
def test_hhmm_parts(spark, value, hour, minute, valid):
    df = spark.createDataFrame([(value,)], "t int")
    r = df.select(hhmm.hhmm_hour("t").alias("h"), hhmm.hhmm_minute("t").alias("m"),
                  hhmm.valid_hhmm("t").alias("v")).first()
    assert (r.h, r.m, r.v) == (hour, minute, valid)


def test_reject_reasons(spark):
    df = spark.createDataFrame([(None, 100), ("2021-01-01", None), ("2021-01-01", 2400), ("2021-01-01", 100)],
                               "d string, t int").select(F.col("d").cast("date").alias("d"), "t")
    got = [r.r for r in df.select(hhmm.reject_reason("d", "t").alias("r")).collect()]
    assert got == ["missing_date", "missing_time", "invalid_time", None]


def test_type_code_and_label_read_the_raw_code(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (3,), (9,), (-1,), (None,)], "type int")
    got = {r.type: (r.c, r.l) for r in df.select("type", labels.type_code("type").alias("c"),
                                                  labels.type_label("type").alias("l")).collect()}
    assert got[0] == (0, "presumed vegetation fire")
    assert got[3] == (3, "offshore")
    assert got[9] == (9, "unknown")
    assert got[-1] == (-1, "unknown")
    assert got[None] == (0, "unknown")


def test_country_names_default_and_extra_aliases(spark):
    df = spark.createDataFrame([("United_States",), ("Russian_Federation",), ("South_Africa",), ("brazil",),
                                ("Ghana ",)], "country string")
    default = [r.n for r in df.select(labels.country_name("country").alias("n")).collect()]
    assert default == ["United States", "Russia", "South_Africa", "brazil", "Ghana "]
    extra = [r.n for r in df.select(labels.country_name("country", {"South_Africa": "South Africa"}).alias("n")).collect()]
    assert extra[2] == "South Africa" and extra[0] == "United States"


def test_sql_functions_match_the_column_functions(spark):
    labels.register_sql_functions(spark)
    r = spark.sql("SELECT hot_spot_type_code(CAST(NULL AS INT)) c, hot_spot_type_label(2) l, "
                  "country_name('Russian_Federation') n").first()
    assert (r.c, r.l, r.n) == (0, "other static land source", "Russia")


def test_temperatures_and_area(spark):
    df = spark.createDataFrame([(300.0, 2.0, None)], "k double, s double, t double")
    r = df.select(measures.kelvin_to_celsius("k").alias("c"), measures.kelvin_to_fahrenheit("k").alias("f"),
                  measures.pixel_area("s", "s").alias("a"), measures.pixel_area("s", "t").alias("b")).first()
    assert r.c == pytest.approx(26.85) and r.f == pytest.approx(80.33)
    assert r.a == 4.0 and r.b is None


def test_paths(spark):
    df = spark.createDataFrame([("country=A_B/modis_2021_A_B_0001.csv",), ("country=A/.x.csv",),
                                ("country=A/_SUCCESS",), ("country=A/modis_2020_A.csv.1",)], "p string")
    rows = df.select(paths.is_data_file("p").alias("d"), paths.folder_country("p").alias("c"),
                     paths.file_year("p").alias("y")).collect()
    assert [r.d for r in rows] == [True, False, False, False]
    assert rows[0].c == "A_B" and rows[0].y == 2021
    r = spark.range(1).select(paths.archive_url("file:///a/", 2021, "X").alias("u"),
                              paths.landing_path(2021, "X").alias("l")).first()
    assert r.u == "file:///a/2021/modis_2021_X.csv" and r.l == "country=X/modis_2021_X.csv"
