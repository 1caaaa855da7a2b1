"""Fire runs on a few made-up detections."""

import datetime as dt
import random

import pyarrow as pa

from emberlake.plans import fires
from emberlake.plans.fires import fire_events, longest_burn_runs
from emberlake.plans.hotspots import fires_near_static_sources


def test_longest_burn_runs_by_hand(spark, tmp_dir):
    def row(day, lat, kind, time=900):
        return (lat, 20.05, 300.0, 1.0, 1.0, dt.date.fromisoformat(day), time, "Terra", "MODIS", 80, 6.1, 290.0, 5.0, "D", kind, "Chad")
    rows = [row("2020-12-30", 10.01, 0), row("2020-12-31", 10.02, 0), row("2020-12-31", 10.03, 0), row("2021-01-01", 10.01, 0),
            row("2021-03-01", 11.0, 2), row("2021-03-02", 11.0, 2), row("2021-03-03", 11.0, 2), row("2021-03-04", 11.0, 2, 2460)]
    schema = """latitude double, longitude double, brightness double, scan double, track double, acq_date date, acq_time int, satellite string,
        instrument string, confidence int, version double, bright_t31 double, frp double, daynight string, type int, country string"""
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_dir}/season_detections.parquet")
    found = sorted(map(tuple, longest_burn_runs(spark, tmp_dir).collect()))
    assert found == [("Chad", 2020, 2, dt.date(2020, 12, 30), 2), ("Chad", 2021, 3, dt.date(2021, 3, 1), 1)]


def test_connector_settings_reach_hadoop(spark):
    from emberlake.session import apply_settings

    apply_settings(spark, {"spark.hadoop.fs.example.option": "on"})
    hadoop = spark._jsparkSession.sessionState().newHadoopConf()
    assert hadoop.get("fs.example.option") == "on"


def test_a_source_counts_across_the_180th_meridian_and_at_the_pole(spark, tmp_dir):
    # Made-up detections: two fires beside a source, one at the same place twice, one 2 km away.
    rows = [(10.0, 179.999, 0), (10.0, 179.999, 0), (10.018, 180.0, 0), (10.0, -179.999, 1), (10.0, -179.999, 1), (89.9999, 0.0, 0), (89.9999, 180.0, 2), (None, 0.0, 0)]
    frame = spark.createDataFrame(rows, "latitude double, longitude double, type int").selectExpr(
        "latitude", "longitude", "300D brightness", "1D scan", "1D track", "date'2020-05-01' acq_date", "900 acq_time", "'Terra' satellite", "'MODIS' instrument",
        "80 confidence", "6.1D version", "290D bright_t31", "5D frp", "'D' daynight", "type", "'Chad' country")
    frame.write.parquet(f"{tmp_dir}/season_detections.parquet")
    assert list(map(tuple, fires_near_static_sources(spark, tmp_dir).collect())) == [("Chad", 2020, 4, 3, 0.75)]
    assert fires_near_static_sources(spark, tmp_dir, near_km=3.0).first().near_fires == 4


def test_fire_events_by_hand(spark, tmp_dir):
    # Made-up detections: a chain over a corner and New Year, its end in another country; the same place two days later; another type.
    rows = [("2020-12-31", -10.001, 20.0, 0, "Chad", 310.0), ("2021-01-01", 10.0, 20.0, 0, "Niger", 300.0),
            ("2020-12-30", 9.995, 19.995, 0, "Chad", None), ("2020-12-31", 10.005, 20.005, 0, "Chad", 320.0), ("2020-12-31", 10.005, 20.005, 0, "Niger", 320.0),
            ("2021-01-03", 10.0, 20.0, 0, "Chad", 300.0), ("2021-01-02", 10.0, 20.0, 2, "Chad", 300.0)]
    frame = spark.createDataFrame(rows, "day string, latitude double, longitude double, type int, country string, brightness double").selectExpr(
        "latitude", "longitude", "brightness", "1D scan", "1D track", "date(day) acq_date", "900 acq_time", "'Terra' satellite", "'MODIS' instrument",
        "80 confidence", "6.1D version", "290D bright_t31", "5D frp", "'D' daynight", "type", "country")
    frame.write.parquet(f"{tmp_dir}/season_detections.parquet")
    day = dt.date.fromisoformat
    assert sorted(map(tuple, fire_events(spark, tmp_dir).collect())) == [
        (day("2020-12-30"), 999, 1999, day("2021-01-01"), 3, 2, 4, 320.0, "Chad"),
        (day("2020-12-31"), -1001, 2000, day("2020-12-31"), 1, 1, 1, 310.0, "Chad"),
        (day("2021-01-03"), 1000, 2000, day("2021-01-03"), 1, 1, 1, 300.0, "Chad")]


def _write_fires(spark, folder, places):
    """Made-up vegetation fires, one for each (day, row, column) of 0.01-degree cells."""
    spark.createDataFrame(places, "day int, lat int, lon int").selectExpr(
        "(lat + 0.5D) / 100 latitude", "(lon + 0.5D) / 100 longitude", "300D brightness", "1D scan", "1D track", "date_from_unix_date(day) acq_date", "900 acq_time",
        "'Terra' satellite", "'MODIS' instrument", "80 confidence", "6.1D version", "290D bright_t31", "5D frp", "'D' daynight", "0 type", "'Chad' country",
    ).write.parquet(f"{folder}/season_detections.parquet")


def test_only_places_between_blocks_are_linked_one_by_one(spark, tmp_dir, monkeypatch):
    counts = []
    components = fires.connected_components
    monkeypatch.setattr(fires, "connected_components", lambda links: counts.append(links.count()) or components(links))
    _write_fires(spark, tmp_dir, [(18_000, row, column) for row in range(1, 31) for column in range(1, 31)])
    assert [event.cells for event in fire_events(spark, tmp_dir).collect()] == [900]
    assert counts == [0]


def test_fire_events_go_on_over_the_ends_of_blocks(spark, tmp_dir):
    # Crowded places around a corner where eight blocks meet, south and west of zero degrees too.
    rng = random.Random(5)
    places = {(day + rng.randrange(-4, 4), row + rng.randrange(-9, 9), column + rng.randrange(-9, 9))
              for day, row, column in [(18_016, 0, 0), (18_016, -64, 128)] for _ in range(260)}
    _write_fires(spark, tmp_dir, sorted(places))
    expected, left = [], set(places)
    while left:
        event, new = set(), {min(left)}
        while new:
            event |= new
            left -= new
            new = {p for p in left if any(all(abs(x - y) <= 1 for x, y in zip(p, q)) for q in new)}
        expected.append((*min(event), len(event), len({p[1:] for p in event})))
    found = fire_events(spark, tmp_dir).selectExpr("unix_date(first_day)", "cell_lat", "cell_lon", "detections", "cells").collect()
    assert len(expected) > 20 and sorted(map(tuple, found)) == sorted(expected)


def test_blocks_stay_whole_when_joined_in_parts(monkeypatch):
    monkeypatch.setattr(fires, "_ROWS_AT_ONCE", 3)
    rows = [(1, 10), (1, 11), (1, 50), (1, 12), (1, 13), (2, 14), (2, 90), (2, 15), (3, 16)]
    batches = [pa.RecordBatch.from_pylist([{"block": b, "place": p} for b, p in rows[at:at + 2]]) for at in range(0, len(rows), 2)]
    joined = [(row["place"], row["first"]) for batch in fires._join_blocks(iter(batches)) for row in batch.to_pylist()]
    assert joined == [(10, 10), (11, 10), (50, 50), (12, 10), (13, 10), (14, 14), (90, 90), (15, 14), (16, 16)]
