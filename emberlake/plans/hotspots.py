"""Spatial jobs: where vegetation fires cluster, and which lie beside static heat sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.labels import TYPE_LABELS, VEGETATION_FIRE, country_name, type_label
from emberlake.functions.measures import EARTH_RADIUS_KM, pixel_area
from emberlake.operators.clean import clean_observations
from emberlake.plans.tables import FACT_CTES, clean_detections, read_table
from emberlake.session import checkpointed

# The gi_star above which a cluster is significant (two-sided, 99 percent).
SIGNIFICANT = 2.576
# The sensor's nominal pixel size.
NEAR_KM = 1.0
STATIC_SOURCES = [TYPE_LABELS[1], TYPE_LABELS[2]]


def _on_the_globe(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def _around(cells: DataFrame) -> DataFrame:
    """Each row once for its own cell and once for each of the eight cells around it."""
    moves = F.explode(F.expr("""transform(sequence(0, 8), i -> struct(
        cell_lat + i div 3 - 1 AS lat, pmod(cell_lon + i % 3 - 1 + 180, 360) - 180 AS lon))""")).alias("at")
    others = [c for c in cells.columns if c not in ("cell_lat", "cell_lon")]
    return cells.select(*others, moves).select(*others, F.col("at.lat").cast("int").alias("cell_lat"), F.col("at.lon").cast("int").alias("cell_lon"))


def significant_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Getis-Ord Gi* of vegetation fires per one-degree cell and year.

    Detections are counted per cell and year first; everything after works on at most 64,800
    cells a year.  The score is null where it is undefined, as on a grid without variance.
    """
    fires = _on_the_globe(clean_detections(spark, tables_dir)).where("type = 0")
    cell_lat = F.least(F.floor("latitude"), F.lit(89)).cast("int").alias("cell_lat")
    cell_lon = F.when(F.col("longitude") == 180, -180).otherwise(F.floor("longitude")).cast("int").alias("cell_lon")
    counts = checkpointed(fires.groupBy(F.year("acq_timestamp").cast("bigint").alias("acq_year"), cell_lat, cell_lon).agg(F.count(F.lit(1)).alias("detections")))
    grid = counts.select("cell_lat", "cell_lon").distinct()
    size = F.lit(grid.count()).cast("double")
    neighbours = _around(grid).groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("w"))
    totals = _around(counts).groupBy("acq_year", "cell_lat", "cell_lon").agg(F.sum("detections").alias("t"))
    exact = F.col("detections").cast("decimal(18,0)")
    years = counts.groupBy("acq_year").agg(F.sum("detections").alias("total"), F.sum(exact * exact).cast("double").alias("squares"))
    mean = F.col("total") / size
    deviation = F.sqrt(F.greatest(F.lit(0.0), size * F.col("squares") - F.col("total").cast("double") * F.col("total"))) / size
    spread = deviation * F.sqrt(F.try_divide(size * F.col("w") - F.col("w") * F.col("w"), size - 1))
    scored = counts.join(neighbours, ["cell_lat", "cell_lon"]).join(totals, ["acq_year", "cell_lat", "cell_lon"]).join(years, "acq_year")
    scored = scored.withColumn("gi_star", F.try_divide(F.col("t") - F.col("w") * mean, spread))
    return scored.select("acq_year", "cell_lat", "cell_lon", "detections", "gi_star",
                         F.coalesce(F.col("gi_star") > SIGNIFICANT, F.lit(False)).alias("significant"))


def _cube(axis: str, edge: float) -> Column:
    """The cube of side ``edge`` km that holds a position, along one axis through the earth's centre."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    along = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}[axis]
    return F.floor(along * (EARTH_RADIUS_KM / edge)).alias(axis)


def _distance_km() -> Column:
    """Great-circle distance between (latitude, longitude) and (source_lat, source_lon)."""
    lat, other = F.radians("latitude"), F.radians("source_lat")
    half = F.sin((lat - other) / 2) ** 2 + F.cos(lat) * F.cos(other) * F.sin(F.radians(F.col("longitude") - F.col("source_lon")) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def fires_near_static_sources(spark: SparkSession, tables_dir: str, near_km: float = NEAR_KM) -> DataFrame:
    """Vegetation fires within ``near_km`` of a volcano or static heat source, per country and year.

    Space is cut into cubes no smaller than the distance, so a source can only be near fires
    in its own and the 26 cubes around it, at the poles and the 180th meridian too.  Positions
    are made distinct first, and a semi join stops at the first source that is near.
    """
    rows = _on_the_globe(clean_observations(read_table(spark, tables_dir, "season_detections")))
    # A little wider than the distance, so rounding cannot put a near pair two cubes apart.
    edge = max(near_km, 0.001) * 1.001
    cubes = [_cube(axis, edge) for axis in "xyz"]
    label = type_label("type")
    fires = checkpointed(rows.where(label == VEGETATION_FIRE).groupBy(
        country_name("country").alias("country"), F.year("acq_timestamp").cast("bigint").alias("acq_year"), "latitude", "longitude",
    ).agg(F.count(F.lit(1)).alias("n")))
    around = F.explode(F.expr("""transform(sequence(0, 26), i -> struct(
        x + i div 9 - 1 AS x, y + i div 3 % 3 - 1 AS y, z + i % 3 - 1 AS z))""")).alias("cube")
    sources = rows.where(label.isin(STATIC_SOURCES)).select("latitude", "longitude").distinct().select("*", *cubes)
    sources = sources.select(F.col("latitude").alias("source_lat"), F.col("longitude").alias("source_lon"), around)
    sources = sources.select("source_lat", "source_lon", *(F.col(f"cube.{a}").alias(f"source_{a}") for a in "xyz"))
    same = [F.col(a) == F.col(f"source_{a}") for a in "xyz"]
    near = fires.select("*", *cubes).join(sources, [*same, _distance_km() <= near_km], "left_semi")
    near = near.groupBy("country", "acq_year").agg(F.sum("n").alias("near_fires"))
    every = fires.groupBy("country", "acq_year").agg(F.sum("n").alias("fires"))
    return every.join(near, ["country", "acq_year"], "left").fillna(0, ["near_fires"]).select(
        "country", "acq_year", "fires", "near_fires", (F.col("near_fires") / F.col("fires")).alias("near_share"))


# Sightings of one hot spot by both satellites lie at most so far apart.
MATCH_METRES = 1000
MATCH_HOURS = 6
TERRA, AQUA = ["Terra", "T"], ["Aqua", "A"]


def _blocks(metres: float, hours: float, reach: bool) -> list[Column]:
    """Blocks of space and time around a sighting, four times as wide as the greatest distance.

    Without ``reach`` only the block that holds it; with it, arrays of those within the distance.
    """
    edge = metres * 4 / 1000
    lat, lon = F.radians("latitude"), F.radians("longitude")
    along = [axis * EARTH_RADIUS_KM / edge for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    along.append(F.unix_seconds("acq_timestamp") / (hours * 4 * 3600))
    # A little wider than a quarter, so rounding cannot put a near sighting outside.
    return [F.sequence(F.floor(at - 0.2501), F.floor(at + 0.2501)) if reach else F.floor(at) for at in along]


def terra_aqua_matches(spark: SparkSession, tables_dir: str, metres: int = MATCH_METRES, hours: float = MATCH_HOURS) -> DataFrame:
    """Pairs of a Terra and an Aqua sighting that are each other's nearest.

    Near sightings meet by an equality join on blocks of space and time.  Each side keeps its
    best partner in the aggregate itself, so the pairs that meet are never gathered.
    """
    rows = _on_the_globe(clean_observations(read_table(spark, tables_dir, "season_detections")))
    seen = lambda names: rows.where(F.col("satellite").isin(names)).select("acq_timestamp", "latitude", "longitude").distinct()
    blocks = ["block_x", "block_y", "block_z", "block_t"]
    terra = seen(TERRA)
    for name, reach in zip(blocks, _blocks(metres + 1, hours, reach=True)):
        terra = terra.withColumn(name, F.explode(reach))
    aqua = seen(AQUA).select(F.col("acq_timestamp").alias("source_time"), F.col("latitude").alias("source_lat"), F.col("longitude").alias("source_lon"),
                             *(block.alias(name) for name, block in zip(blocks, _blocks(metres + 1, hours, reach=False))))
    apart = (F.unix_seconds("source_time") - F.unix_seconds("acq_timestamp")) / 60
    near = terra.join(aqua, blocks).withColumns({"metres": F.round(_distance_km() * 1000).cast("int"), "minutes": apart.cast("int")})
    near = checkpointed(near.where((F.col("metres") <= metres) & (F.abs("minutes") <= hours * 60)).drop(*blocks))
    one, other = ["acq_timestamp", "latitude", "longitude"], ["source_time", "source_lat", "source_lon"]

    def preferred(side: list[str], partner: list[str]) -> DataFrame:
        best = F.min(F.struct("metres", F.abs("minutes").alias("between"), *partner)).alias("best")
        return near.groupBy(*side).agg(best).select(*side, "best.metres", *(f"best.{c}" for c in partner))

    pairs = preferred(one, other).join(preferred(other, one).drop("metres"), [*one, *other])
    return pairs.select(
        F.col("acq_timestamp").alias("terra_time"), F.col("latitude").alias("terra_latitude"), F.col("longitude").alias("terra_longitude"),
        F.col("source_time").alias("aqua_time"), F.col("source_lat").alias("aqua_latitude"), F.col("source_lon").alias("aqua_longitude"),
        F.col("metres").alias("distance_m"), apart.cast("int").alias("minutes_apart"))


# A tile with more detections is divided, down to the finest level.
TILE_DETECTIONS = 1000
FINEST_LEVEL = 12


def adaptive_map_tiles(spark: SparkSession, tables_dir: str, tile_detections: int = TILE_DETECTIONS, finest: int = FINEST_LEVEL) -> DataFrame:
    """Map tiles of all detections, each divided into four while it holds more than ``tile_detections``.

    Detections are counted once, per tile of the finest level.  Those counts add up to every
    coarser level, and a tile is shown where its parent is divided and it is not.
    """
    rows = _on_the_globe(clean_detections(spark, tables_dir))
    across = 1 << finest
    # The 180th meridian belongs to the westernmost tile, the pole to the northernmost.
    tile_x = F.floor((F.col("longitude") + 180) / (360 / across)).cast("int") % across
    tile_y = F.least(F.floor((F.col("latitude") + 90) / (180 / across)).cast("int"), F.lit(across - 1))
    cells = rows.groupBy(tile_x.alias("x"), tile_y.alias("y")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce(pixel_area("scan", "track"), F.lit(0.0))).alias("km2"))
    levels = cells.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(finest))))
    up = F.expr(f"{finest} - level")
    tiles = checkpointed(levels.groupBy("level", F.call_function("shiftright", "x", up).alias("tile_x"), F.call_function("shiftright", "y", up).alias("tile_y")).agg(
        F.sum("n").alias("detections"), F.sum("km2").alias("footprint_km2")))
    divided = tiles.where((F.col("detections") > tile_detections) & (F.col("level") < finest))
    parents = divided.select((F.col("level") + 1).alias("level"), F.col("tile_x").alias("px"), F.col("tile_y").alias("py"))
    whole = tiles.where((F.col("detections") <= tile_detections) | (F.col("level") == finest))
    below = whole.withColumns({"px": F.shiftright("tile_x", 1), "py": F.shiftright("tile_y", 1)}).join(parents, ["level", "px", "py"], "left_semi")
    return below.drop("px", "py").unionByName(whole.where("level = 0")).select("level", "tile_x", "tile_y", "detections", "footprint_km2")


# Expected-result SQL (DuckDB) over the tables registered as views under their own names.
TERRA_AQUA_MATCHES_SQL = """
WITH seen AS (
    SELECT DISTINCT make_timestamp(year(acq_date), month(acq_date), day(acq_date), acq_time // 100, acq_time % 100, 0) AS t,
           latitude AS lat, longitude AS lon, satellite IN ('Terra', 'T') AS terra
    FROM season_detections
    WHERE acq_date IS NOT NULL AND acq_time BETWEEN 0 AND 2359 AND acq_time % 100 <= 59 AND satellite IN ('Terra', 'T', 'Aqua', 'A')
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
near AS (
    SELECT a.t AS time_a, a.lat AS alat, a.lon AS alon, b.t AS time_b, b.lat AS blat, b.lon AS blon,
           CAST(round(2000 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2))))) AS INTEGER) AS d,
           CAST(datediff('minute', a.t, b.t) AS INTEGER) AS m
    FROM (SELECT *, CAST(floor(lat * 50) AS INTEGER) + i AS band FROM seen, range(-1, 2) r(i) WHERE terra) a
    JOIN (SELECT *, CAST(floor(lat * 50) AS INTEGER) AS band FROM seen WHERE NOT terra) b
      ON a.band = b.band AND b.t BETWEEN a.t - INTERVAL 6 HOUR AND a.t + INTERVAL 6 HOUR),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY time_a, alat, alon ORDER BY d, abs(m), time_b, blat, blon) AS i,
           row_number() OVER (PARTITION BY time_b, blat, blon ORDER BY d, abs(m), time_a, alat, alon) AS j
    FROM near WHERE d <= 1000)
SELECT time_a AS terra_time, alat AS terra_latitude, alon AS terra_longitude, time_b AS aqua_time, blat AS aqua_latitude, blon AS aqua_longitude,
       d AS distance_m, m AS minutes_apart
FROM ranked WHERE i = 1 AND j = 1
"""

ADAPTIVE_MAP_TILES_SQL = FACT_CTES + """,
placed AS (
    SELECT CAST(floor((longitude + 180) / (360 / 4096)) AS INTEGER) % 4096 AS x, least(CAST(floor((latitude + 90) / (180 / 4096)) AS INTEGER), 4095) AS y,
           coalesce(scan * track, 0) AS km2
    FROM clean WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
tiles AS (
    SELECT CAST(l AS INTEGER) AS level, x >> (12 - l)::INTEGER AS tile_x, y >> (12 - l)::INTEGER AS tile_y, count(*) AS detections, sum(km2) AS footprint_km2
    FROM placed, range(0, 13) levels(l) GROUP BY ALL)
SELECT t.* FROM tiles t LEFT JOIN tiles p ON p.level = t.level - 1 AND p.tile_x = t.tile_x // 2 AND p.tile_y = t.tile_y // 2
WHERE (t.detections <= 1000 OR t.level = 12) AND (t.level = 0 OR p.detections > 1000)
"""

SIGNIFICANT_HOTSPOTS_SQL = FACT_CTES + """,
counts AS (
    SELECT CAST(year(acq_timestamp) AS BIGINT) AS acq_year, CAST(least(floor(latitude), 89) AS INTEGER) AS cell_lat,
           CAST(CASE WHEN longitude = 180 THEN -180 ELSE floor(longitude) END AS INTEGER) AS cell_lon, count(*) AS detections
    FROM clean WHERE type = 0 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL
),
grid AS (SELECT DISTINCT cell_lat, cell_lon FROM counts),
filled AS (
    SELECT y.acq_year, g.cell_lat, g.cell_lon, coalesce(c.detections, 0) AS x
    FROM (SELECT DISTINCT acq_year FROM counts) y CROSS JOIN grid g LEFT JOIN counts c USING (acq_year, cell_lat, cell_lon)
),
years AS (SELECT acq_year, count(*) AS n, avg(x) AS m, stddev_pop(x) AS s FROM filled GROUP BY acq_year),
sums AS (
    SELECT a.acq_year, a.cell_lat, a.cell_lon, a.x, count(*) AS w, sum(b.x) AS t
    FROM filled a JOIN filled b ON a.acq_year = b.acq_year AND abs(a.cell_lat - b.cell_lat) <= 1
         AND abs(a.cell_lon - b.cell_lon) IN (0, 1, 359)
    WHERE a.x > 0 GROUP BY ALL
),
scores AS (
    SELECT acq_year, cell_lat, cell_lon, x AS detections,
           (t - w * m) / nullif(s * sqrt((n * w - w * w) / nullif(n - 1, 0)), 0) AS gi_star
    FROM sums JOIN years USING (acq_year)
)
SELECT *, coalesce(gi_star > 2.576, false) AS significant FROM scores
"""

FIRES_NEAR_STATIC_SOURCES_SQL = """
WITH seen AS (
    SELECT CASE country WHEN 'United_States' THEN 'United States' WHEN 'Russian_Federation' THEN 'Russia' ELSE country END AS country,
           CAST(year(acq_date) AS BIGINT) AS acq_year, radians(latitude) AS lat, radians(longitude) AS lon, type
    FROM season_detections
    WHERE acq_date IS NOT NULL AND acq_time BETWEEN 0 AND 2359 AND acq_time % 100 <= 59
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
sources AS (SELECT DISTINCT lat, lon FROM seen WHERE type IN (1, 2)),
marked AS (
    SELECT country, acq_year, EXISTS (
        SELECT 1 FROM sources s WHERE abs(s.lat - f.lat) < 0.0002 AND 2 * 6371.0088 * asin(least(1, sqrt(
            pow(sin((f.lat - s.lat) / 2), 2) + cos(f.lat) * cos(s.lat) * pow(sin((f.lon - s.lon) / 2), 2)))) <= 1) AS near
    FROM seen f WHERE type = 0
)
SELECT country, acq_year, count(*) AS fires, count(*) FILTER (near) AS near_fires, count(*) FILTER (near) / count(*) AS near_share
FROM marked GROUP BY ALL
"""
