"""Alerts of new fires: delayed rows, restarts and rows set aside.  All detections are made up."""

import datetime as dt
import random

from emberlake.streaming import alerts

START = dt.date(2024, 1, 1)


def _deliver(spark, feed, rows):
    """Append (delivery, day, latitude, hot-spot type) with days counted from the start."""
    names = alerts.FEED_SCHEMA.names
    filled = [{"country": "Chad", "longitude": 18.05, "latitude": lat, "acq_time": 1200, "type": kind,
               "acq_date": START + dt.timedelta(day), "delivered": None if delivery is None else START + dt.timedelta(delivery)}
              for delivery, day, lat, kind in rows]
    spark.createDataFrame([tuple(row.get(n) for n in names) for row in filled], alerts.FEED_SCHEMA).write.mode("append").parquet(feed)


def test_alerts_in_order_equal_those_of_all_rows_at_once():
    rng = random.Random(5)
    for _ in range(200):
        days = sorted(rng.sample(range(300), rng.randint(1, 25)))
        expected = [(day, 1) for before, day in zip([-99, *days], days) if day - before > 30]
        burnt, alerted, found = [], [], []
        for day in days:
            found += alerts.outbreaks([(day, day, 1)], burnt, alerted)
        assert found == expected == alerts.outbreaks([(day, day, 1) for day in days], [], [])


def test_delayed_rows_follow_the_rule_and_restarts_repeat_nothing(spark, tmp_dir):
    paths = [f"{tmp_dir}/{name}" for name in ("feed", "alerts", "late", "checkpoint")]
    feed, found, late, _ = paths
    deliveries = [
        [(0, 0, 1.05, 0), (0, 0, 1.06, 0), (None, 0, 2.05, 0), (0, 0, 3.05, 2), (0, 0, 95.0, 0)],
        [(40, 40, 1.05, 0), (40, 40, 4.05, 0)],
        # A day before an alert, a day of a quiet cell, and a day that comes too late.
        [(45, 38, 4.05, 0), (45, 38, 5.05, 0), (45, 37, 6.05, 0)],
        # The delayed fire of the last delivery keeps its cell from being quiet.
        [(60, 60, 5.05, 0), (60, 60, 6.05, 0)],
        [(400, 400, 1.05, 0)],
    ]
    for rows in [*deliveries, []]:
        if rows:
            _deliver(spark, feed, rows)
        assert alerts.main(["--feed", feed, "--alerts", found, "--late", late, "--checkpoint", paths[3]]) == 0
    result = sorted((r.cell_lat, (r.alert_day - START).days, r.detections) for r in alerts.read_alerts(spark, found).collect())
    assert result == [(10, 0, 2), (10, 40, 1), (10, 400, 1), (20, 0, 1), (40, 40, 1), (50, 38, 1), (60, 60, 1)]
    assert [(r.latitude, r.delivered) for r in spark.read.parquet(late).collect()] == [(6.05, START + dt.timedelta(45))]


def test_neighbouring_cells_share_one_state(spark, tmp_dir):
    feed, found, late, checkpoint = (f"{tmp_dir}/{name}" for name in ("feed", "alerts", "late", "checkpoint"))
    for day, lats in ((0, (1.05, 1.15, 1.25)), (20, (1.15, 1.35)), (40, (1.05, 1.15))):
        _deliver(spark, feed, [(day, day, lat, 0) for lat in lats])
        alerts.run_alerts(spark, feed, found, late, checkpoint)
    result = sorted((r.cell_lat, (r.alert_day - START).days) for r in alerts.read_alerts(spark, found).collect())
    assert result == [(10, 0), (10, 40), (11, 0), (12, 0), (13, 20)]
    assert spark.read.format("statestore").load(f"{checkpoint}/alerts").count() == 1
