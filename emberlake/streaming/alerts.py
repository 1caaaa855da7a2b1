"""Alerts for places where vegetation fire breaks out after a quiet time, while detections stream in.

Run it as ``python -m emberlake.streaming.alerts --feed <path> --alerts <path> --late <path>
--checkpoint <path> [--quiet-days 30] [--late-days 7]``; each run takes what arrived since the last.

The feed is a folder of Parquet files with raw detections and the day on which they were
``delivered``, in order of delivery; without that day, a row counts as delivered on its own day.
A 0.1-degree cell of a country raises an alert for a day
with fire if none burnt there on the quiet days before.  A row that arrives up to ``late_days``
after its day raises its alert too, unless the cell has one within the quiet days after it.
Alerts are never withdrawn.  Rows that arrive later are set aside in a table of their own.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from emberlake.functions.labels import country_name
from emberlake.operators.clean import clean_observations
from emberlake.schemas import OBSERVATION_COLUMNS, RAW_SCHEMA
from emberlake.session import configure, get_or_create

QUIET_DAYS = 30
LATE_DAYS = 7
DELIVERED = "delivered"
CELL = ["country", "cell_lat", "cell_lon"]
FEED_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField(DELIVERED, T.DateType())])
ALERT_COLUMNS = [*CELL, "alert_day", "detections"]
ALERT_SCHEMA = "country string, cell_lat long, cell_lon long, alert_day date, detections long"
# Cells are watched in blocks of 10 by 10, since a call for every single cell takes far longer than its work.
BLOCK_CELLS = 10
# One entry for each known day with fire of each cell of a block.
STATE_SCHEMA = "cell_lat array<long>, cell_lon array<long>, day array<int>, alerted array<boolean>"
_DAY_MS = 86_400_000
_EPOCH = dt.date(1970, 1, 1)


def outbreaks(arrivals: list[tuple[int, int, int]], burnt: list[int], alerted: list[int],
              quiet_days: int = QUIET_DAYS) -> list[tuple[int, int]]:
    """The (day, detections) of each alert that one cell's arrivals raise.

    ``arrivals`` are (delivery, day, detections) with days as numbers.  ``burnt`` and
    ``alerted``, the cell's known days with fire and with an alert, are extended in place.
    """
    raised = []
    for _, day, detections in sorted(arrivals):
        if day in burnt:
            continue
        quiet = not any(day - quiet_days <= other < day for other in burnt)
        if quiet and not any(day < other <= day + quiet_days for other in alerted):
            raised.append((day, detections))
            alerted.append(day)
        burnt.append(day)
    return raised


def fire_counts(rows: DataFrame) -> DataFrame:
    """Vegetation fires of clean rows per cell, day and delivery, summed up within each batch of rows.

    So a cell with very many rows sends few of them through the shuffle; the sums are partial.
    """
    keys = [*CELL, "day", DELIVERED]

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.Table.from_batches([batch]).group_by(keys).aggregate([([], "count_all")])
            yield from counts.rename_columns([*keys, "detections"]).to_batches()

    placed = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    cells = rows.where((F.col("type") == 0) & placed).select(
        country_name("country").alias("country"), F.floor(F.col("latitude") * 10).alias("cell_lat"),
        F.floor(F.col("longitude") * 10).alias("cell_lon"), F.to_date("acq_timestamp").alias("day"), DELIVERED)
    return cells.mapInArrow(combine, f"country string, cell_lat long, cell_lon long, day date, {DELIVERED} date, detections long")


def new_fires(rows: DataFrame, quiet_days: int = QUIET_DAYS, late_days: int = LATE_DAYS) -> DataFrame:
    """The stream of alerts for a stream of clean rows that are not too late.

    Each block of cells keeps the days that can still matter to a late row.  The watermark follows
    the deliveries, and a block is forgotten once none of its days can matter any more.
    """
    reach = quiet_days + late_days

    def watch(block: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        arrivals: dict[tuple[int, int], dict[tuple[int, int], int]] = {}
        for chunk in chunks:
            for lat, lon, delivered, day, detections in zip(*(chunk[c].tolist() for c in ("cell_lat", "cell_lon", DELIVERED, "day", "detections"))):
                sums = arrivals.setdefault((lat, lon), {})
                sums[delivered, day] = sums.get((delivered, day), 0) + detections
        known: dict[tuple[int, int], tuple[list[int], list[int]]] = {}
        for lat, lon, day, alert in zip(*state.get) if state.exists else ():
            burnt, alerted = known.setdefault((lat, lon), ([], []))
            burnt.append(day)
            if alert:
                alerted.append(day)
        raised, kept = [], []
        passed = state.getCurrentWatermarkMs() // _DAY_MS
        for cell in known.keys() | arrivals.keys():
            burnt, alerted = known.get(cell, ([], []))
            sums = arrivals.get(cell, {})
            raised += [(block[0], *cell, _EPOCH + dt.timedelta(day), n)
                       for day, n in outbreaks([(*arrival, n) for arrival, n in sums.items()], burnt, alerted, quiet_days)]
            oldest = max((delivered for delivered, _ in sums), default=passed) - reach
            kept += [(*cell, day, day in alerted) for day in burnt if day >= oldest]
        newest = max(max(sums)[0] for sums in arrivals.values())
        state.update(tuple(map(list, zip(*kept))) if kept else ([], [], [], []))
        last = max([newest, *(day for _, _, day, _ in kept)])
        state.setTimeoutTimestamp(max(state.getCurrentWatermarkMs() + 1, (last + reach + 1) * _DAY_MS))
        if raised:
            yield pd.DataFrame(raised, columns=ALERT_COLUMNS)

    # Spark drops what lies behind the watermark, so it keeps a distance from the newest delivery.
    timed = fire_counts(rows).withColumn("delivery_time", F.col(DELIVERED).cast("timestamp")).withWatermark("delivery_time", f"{reach} days")
    blocks = timed.withColumns({
        "day": F.unix_date("day"), DELIVERED: F.unix_date(DELIVERED),
        "block_lat": F.floor(F.col("cell_lat") / BLOCK_CELLS), "block_lon": F.floor(F.col("cell_lon") / BLOCK_CELLS)})
    return blocks.groupBy("country", "block_lat", "block_lon").applyInPandasWithState(
        watch, ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def run_alerts(spark: SparkSession, feed: str, alerts: str, late: str, checkpoint: str,
               quiet_days: int = QUIET_DAYS, late_days: int = LATE_DAYS) -> None:
    """Process everything delivered since the last run, then stop.

    Both outputs are written by Spark's file sink, which records each finished batch, so a
    restart from the checkpoint repeats no row and loses none.
    """
    configure(spark)
    rows = clean_observations(spark.readStream.schema(FEED_SCHEMA).parquet(feed), [DELIVERED])
    rows = rows.withColumn(DELIVERED, F.coalesce(DELIVERED, F.to_date("acq_timestamp")))
    too_late = F.date_diff(DELIVERED, F.to_date("acq_timestamp")) > late_days
    outputs = {
        alerts: (new_fires(rows.where(~too_late), quiet_days, late_days), "alerts"),
        late: (rows.where(too_late).select(*OBSERVATION_COLUMNS, DELIVERED), "late"),
    }
    for path, (stream, name) in outputs.items():
        stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{checkpoint}/{name}").trigger(
            availableNow=True).start().awaitTermination()


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """All alerts of finished batches."""
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--feed", required=True, help="folder in which detections arrive")
    parser.add_argument("--alerts", required=True, help="folder of the alerts")
    parser.add_argument("--late", required=True, help="folder of the rows set aside as too late")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--quiet-days", type=int, default=QUIET_DAYS)
    parser.add_argument("--late-days", type=int, default=LATE_DAYS)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    run_alerts(get_or_create("emberlake-alerts", args.master), args.feed, args.alerts, args.late, args.checkpoint,
               args.quiet_days, args.late_days)
    return 0


if __name__ == "__main__":
    sys.exit(main())
