"""Jobs that follow single fires over the days of ``season_detections``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlake.functions.labels import VEGETATION_FIRE, country_name, type_label
from emberlake.functions.measures import pixel_area
from emberlake.operators.clean import clean_observations
from emberlake.operators.components import connected_components
from emberlake.operators.cover import covered_area, pixel_boxes
from emberlake.plans.tables import read_table
from emberlake.session import checkpointed


def _longest_runs(days: DataFrame) -> DataFrame:
    """Longest unbroken series of days of one cell, per country and year, and its first day."""
    cell = ["country", "acq_year", "lat_cell", "lon_cell"]
    number = F.row_number().over(Window.partitionBy(*cell).orderBy("day"))
    runs = days.withColumn("run", F.date_sub("day", number)).groupBy(*cell, "run").agg(
        F.count(F.lit(1)).alias("days"), F.min("day").alias("start"))
    best = F.max(F.struct("days", (-F.unix_date("start")).alias("early"))).alias("best")
    return runs.groupBy("country", "acq_year").agg(best).select(
        "country", "acq_year", F.col("best.days").alias("days"), F.date_from_unix_date(-F.col("best.early")).alias("start"))


def longest_burn_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest run of days on which one 0.1-degree cell burns, per country and year.

    ``fire_run_days`` counts only presumed vegetation fires, since static heat sources also
    last.  Detections are reduced to days per cell before the runs are formed, so the work of
    a country with many fires is spread over its cells.
    """
    rows = clean_observations(read_table(spark, tables_dir, "season_detections"))
    rows = rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    days = rows.groupBy(
        country_name("country").alias("country"), F.year("acq_timestamp").cast("bigint").alias("acq_year"),
        F.floor(F.col("latitude") * 10).alias("lat_cell"), F.floor(F.col("longitude") * 10).alias("lon_cell"),
        F.to_date("acq_timestamp").alias("day"),
    ).agg(F.max(type_label("type") == VEGETATION_FIRE).alias("fire"))
    every = _longest_runs(days).withColumnsRenamed({"days": "longest_run_days", "start": "run_start"})
    fires = _longest_runs(days.where("fire")).select("country", "acq_year", F.col("days").alias("fire_run_days"))
    return every.join(fires, ["country", "acq_year"], "left").fillna(0, ["fire_run_days"])


# A cell and day packed into one number: day, then row, then column, 21 bits each, so numbers
# sort by day first and a neighbour is a fixed step away.  Room for coordinates to 10,000 degrees.
_FIELD = 1 << 21
_HALF = _FIELD >> 1
# Steps to the later half of the 26 neighbours of a cell and day; the other half link back.
_STEPS = [step for step in ((day * _FIELD + row) * _FIELD + column for day in (-1, 0, 1) for row in (-1, 0, 1) for column in (-1, 0, 1)) if step > 0]


# Blocks of 32 days and 64 by 64 cells, named by their first place.
_BLOCK = ~((31 * _FIELD + 63) * _FIELD + 63)
# A place and its later neighbours, up to the one a day, a row and a column on.
_CORNERS = [(day * _FIELD + row) * _FIELD + column for day in (0, 1) for row in (0, 1) for column in (0, 1)]
# Whole blocks are joined up together until they have about this many rows.
_ROWS_AT_ONCE = 100_000


def _block(place: Column) -> Column:
    return place.bitwiseAND(F.lit(_BLOCK))


def _first_reached(places: np.ndarray) -> np.ndarray:
    """For sorted, distinct places, the smallest place that each is linked to through any chain."""
    links = []
    for step in _STEPS:
        at = np.minimum(np.searchsorted(places, places + step), len(places) - 1)
        found = np.flatnonzero(places[at] == places + step)
        links.append((found, at[found]))
    a, b = map(np.concatenate, zip(*links))
    first = np.arange(len(places))
    while (apart := first[a] != first[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(first, np.maximum(first[a], first[b]), np.minimum(first[a], first[b]))
        while (first != first[first]).any():
            first = first[first]
    return places[first]


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``first``, the smallest place reached within some whole blocks, to rows sorted by block."""
    def joined(held):
        table = pa.Table.from_batches(held)
        places, at = np.unique(table["place"].to_numpy(), return_inverse=True)
        return table.append_column("first", pa.array(_first_reached(places)[at])).to_batches()

    held, rows = [], 0
    for batch in batches:
        if rows >= _ROWS_AT_ONCE:
            same = int(np.searchsorted(batch["block"].to_numpy(), held[-1]["block"][-1].as_py(), side="right"))
            if same < len(batch):
                yield from joined([*held, batch.slice(0, same)])
                held, rows, batch = [], 0, batch.slice(same)
        if len(batch):
            held.append(batch)
            rows += len(batch)
    if held:
        yield from joined(held)


def fire_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fire events: vegetation-fire detections joined over touching 0.01-degree cells and successive days.

    Detections are first reduced to one row per cell, day and country and joined up within
    blocks of neighbouring cells and days.  Places at a block's end also go to the blocks they
    touch, so any two linked places meet in some block, and only these places are needed to
    join events across blocks.  An event's smallest number is its first day and the least cell
    of that day.
    """
    rows = clean_observations(read_table(spark, tables_dir, "season_detections"))
    rows = rows.where((F.col("type") == 0) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    place = (F.unix_date(F.to_date("acq_timestamp")).cast("long") * _FIELD + F.floor(F.col("latitude") * 100) + _HALF) * _FIELD \
        + F.floor(F.col("longitude") * 100) + _HALF
    burnt = rows.groupBy(place.alias("place"), country_name("country").alias("country")).agg(
        F.count(F.lit(1)).alias("detections"), F.max("brightness").alias("max_kelvin"))
    spread = burnt.withColumn("block", F.explode(F.array_distinct(F.array(*[_block(F.col("place") + step) for step in _CORNERS]))))
    spread = spread.repartition("block").sortWithinPartitions("block")
    parts = checkpointed(spread.mapInArrow(_join_blocks, T.StructType([*spread.schema, T.StructField("first", T.LongType())])))
    shared = parts.where(_block(F.col("place") + _CORNERS[-1]) != _block(F.col("place")))
    components = connected_components(shared.select(F.col("place").alias("a"), F.col("first").alias("b")))
    members = parts.where(F.col("block") == _block(F.col("place"))).join(components, F.col("first") == F.col("node"), "left").withColumn(
        "event", F.coalesce("component", "first"))
    main_country = members.groupBy("event", "country").agg(F.sum("detections").alias("n")).groupBy("event").agg(
        F.min(F.struct((-F.col("n")).alias("fewer"), "country"))["country"].alias("country"))
    events = members.groupBy("event").agg(
        F.max(F.shiftright("place", 42)).cast("int").alias("last"), F.count_distinct(F.col("place").bitwiseAND(_FIELD * _FIELD - 1)).alias("cells"),
        F.sum("detections").alias("detections"), F.max("max_kelvin").alias("max_kelvin"))
    first = F.shiftright("event", 42).cast("int")
    return events.join(main_country, "event").select(
        F.date_from_unix_date(first).alias("first_day"),
        (F.shiftright("event", 21).bitwiseAND(_FIELD - 1) - _HALF).alias("cell_lat"),
        (F.col("event").bitwiseAND(_FIELD - 1) - _HALF).alias("cell_lon"),
        F.date_from_unix_date("last").alias("last_day"), (F.col("last") - first + 1).alias("duration_days"),
        "cells", "detections", "max_kelvin", "country")


# Pixels of the sensor are at most this long and wide.
LARGEST_PIXEL_KM = 10


def burnt_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ground burnt by vegetation fires per country and year, counted once where detections overlap.

    ``footprint_km2`` adds up all pixels instead, so repeated sightings of one fire count again.
    """
    rows = clean_observations(read_table(spark, tables_dir, "season_detections"))
    fires = rows.where(
        (type_label("type") == VEGETATION_FIRE) & F.col("latitude").between(-89, 89) & F.col("longitude").between(-180, 180)
        & (F.col("scan") > 0) & (F.col("scan") <= LARGEST_PIXEL_KM) & (F.col("track") > 0) & (F.col("track") <= LARGEST_PIXEL_KM))
    keys = ["country", "acq_year"]
    fires = fires.select(country_name("country").alias("country"), F.year("acq_timestamp").cast("bigint").alias("acq_year"), "latitude", "longitude", "scan", "track")
    totals = fires.groupBy(*keys).agg(F.count(F.lit(1)).alias("detections"), F.sum(pixel_area("scan", "track")).alias("footprint_km2"))
    return totals.join(covered_area(pixel_boxes(fires.distinct(), keys), keys), keys).select(*keys, "detections", "footprint_km2", F.col("km2").alias("burnt_km2"))


# Expected-result SQL (DuckDB) over the tables registered as views under their own names.
BURNT_AREA_SQL = """
WITH fires AS (
    SELECT CASE country WHEN 'United_States' THEN 'United States' WHEN 'Russian_Federation' THEN 'Russia' ELSE country END AS country,
           CAST(year(acq_date) AS BIGINT) AS acq_year, scan, track,
           latitude - degrees(track / (2 * 6371.0088)) AS south, latitude + degrees(track / (2 * 6371.0088)) AS north,
           longitude - degrees(scan / (2 * 6371.0088 * cos(radians(latitude)))) AS west,
           longitude + degrees(scan / (2 * 6371.0088 * cos(radians(latitude)))) AS east
    FROM season_detections
    WHERE acq_date IS NOT NULL AND acq_time BETWEEN 0 AND 2359 AND acq_time % 100 <= 59 AND type = 0
      AND latitude BETWEEN -89 AND 89 AND longitude BETWEEN -180 AND 180 AND scan > 0 AND scan <= 10 AND track > 0 AND track <= 10),
boxes AS (
    SELECT DISTINCT country, acq_year, south, north, greatest(west + turn, -180) AS west, least(east + turn, 180) AS east
    FROM fires, (VALUES (-360), (0), (360)) AS turns(turn) WHERE west + turn < 180 AND east + turn > -180),
edges AS (SELECT country, acq_year, west AS x FROM boxes UNION SELECT country, acq_year, east FROM boxes),
strips AS (SELECT *, lead(x) OVER (PARTITION BY country, acq_year ORDER BY x) AS x2 FROM edges),
inside AS (
    SELECT s.country, s.acq_year, s.x, s.x2, b.south, b.north,
           max(b.north) OVER (PARTITION BY s.country, s.acq_year, s.x ORDER BY b.south, b.north ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM strips s JOIN boxes b ON b.country = s.country AND b.acq_year = s.acq_year AND b.west <= s.x AND b.east >= s.x2),
areas AS (
    SELECT country, acq_year, sum(6371.0088 * 6371.0088 * radians(x2 - x)
           * greatest(0, sin(radians(north)) - sin(radians(greatest(south, coalesce(before, south)))))) AS burnt_km2
    FROM inside GROUP BY ALL)
SELECT country, acq_year, count(*) AS detections, sum(scan * track) AS footprint_km2, any_value(burnt_km2) AS burnt_km2
FROM fires JOIN areas USING (country, acq_year) GROUP BY ALL
"""

FIRE_EVENTS_SQL = """
WITH RECURSIVE kept AS (
    SELECT CAST(floor(latitude * 100) AS BIGINT) AS cell_lat, CAST(floor(longitude * 100) AS BIGINT) AS cell_lon,
           CAST(acq_date AS DATE) AS day, brightness,
           CASE country WHEN 'United_States' THEN 'United States' WHEN 'Russian_Federation' THEN 'Russia' ELSE country END AS country
    FROM season_detections
    WHERE acq_date IS NOT NULL AND acq_time BETWEEN 0 AND 2359 AND acq_time % 100 <= 59
      AND type = 0 AND latitude IS NOT NULL AND longitude IS NOT NULL),
nodes AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY day, cell_lat, cell_lon) AS id
    FROM (SELECT DISTINCT day, cell_lat, cell_lon FROM kept)),
links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b
    FROM nodes a, range(-1, 2) x(dx), range(-1, 2) y(dy), range(-1, 2) t(dt), nodes b
    WHERE b.cell_lat = a.cell_lat + dx AND b.cell_lon = a.cell_lon + dy AND b.day = a.day + CAST(dt AS INTEGER)),
reach(id, event) USING KEY (id) AS (
    SELECT id, id FROM nodes
    UNION SELECT l.b, min(r.event) FROM reach r JOIN links l ON l.a = r.id JOIN recurring.reach known ON known.id = l.b
    WHERE r.event < known.event GROUP BY l.b),
members AS (
    SELECT k.*, e.event
    FROM kept k JOIN nodes n USING (day, cell_lat, cell_lon) JOIN reach e ON e.id = n.id),
countries AS (
    SELECT event, country FROM members GROUP BY event, country
    QUALIFY row_number() OVER (PARTITION BY event ORDER BY count(*) DESC, country) = 1)
SELECT f.day AS first_day, f.cell_lat, f.cell_lon, max(m.day) AS last_day, CAST(max(m.day) - f.day + 1 AS INTEGER) AS duration_days,
       count(DISTINCT (m.cell_lat, m.cell_lon)) AS cells, count(*) AS detections, max(m.brightness) AS max_kelvin, c.country
FROM members m JOIN nodes f ON f.id = m.event JOIN countries c ON c.event = m.event
GROUP BY f.day, f.cell_lat, f.cell_lon, c.country
"""
