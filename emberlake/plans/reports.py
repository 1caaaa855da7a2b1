"""Report jobs over a tables folder: each takes (spark, tables_dir) and returns a DataFrame.

Reports cover acquisition years 2020 to 2023 unless stated, the years of the default
work list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.labels import VEGETATION_FIRE, country_name, type_label
from emberlake.operators import models, reports
from emberlake.plans.tables import FACT_CTES, clean_detections, country_lookup, fact_from_detections

FIRST_YEAR, LAST_YEAR = 2020, 2023


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_from_detections(spark, tables_dir, FIRST_YEAR, LAST_YEAR)


def yearly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, share, footprint and brightness per country, year and hot-spot type."""
    return reports.yearly_profile(_fact(spark, tables_dir))


def type_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly detections per country with one column per hot-spot type label."""
    return reports.type_trend(_fact(spark, tables_dir))


def dominant_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent hot-spot type label per country and year."""
    return reports.dominant_type(_fact(spark, tables_dir))


def land_normalised_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections per 1,000 km2 of land and footprint over land area."""
    return reports.land_normalised_rates(_fact(spark, tables_dir))


def yearly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change per country and label, gap years unbridged."""
    return reports.yearly_growth(_fact(spark, tables_dir))


def fastest_growing_countries(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k countries whose vegetation fires grew fastest over the report years."""
    slopes = reports.trend_slopes(_fact(spark, tables_dir), FIRST_YEAR, LAST_YEAR, VEGETATION_FIRE)
    return reports.ranked_slopes(slopes, k, descending=True)


def fastest_declining_countries(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k countries whose vegetation fires fell fastest over the report years."""
    slopes = reports.trend_slopes(_fact(spark, tables_dir), FIRST_YEAR, LAST_YEAR, VEGETATION_FIRE)
    return reports.ranked_slopes(slopes, k, descending=False)


def country_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per country and year."""
    return reports.country_scorecard(_fact(spark, tables_dir))


def global_type_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each label in all matched detections of each year."""
    return reports.type_composition(_fact(spark, tables_dir), ["acq_year"])


def pooled_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each label in each country's detections over the report years together."""
    return reports.type_composition(_fact(spark, tables_dir), ["country"])


def top_countries_per_type(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k countries with the most detections of each label in each year."""
    return reports.top_countries_per_type(_fact(spark, tables_dir), k)


def hottest_detections(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The brightest detections of each country in each year, ties sharing a rank."""
    return reports.hottest_detections(_fact(spark, tables_dir), k)


def monthly_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly detections per country and label."""
    return reports.monthly_type_counts(_fact(spark, tables_dir))


def fire_season_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak vegetation-fire month per country and year."""
    return reports.fire_season_peak(_fact(spark, tables_dir))


def _matched_clean_rows(spark: SparkSession, tables_dir: str,
                        columns: tuple[str, ...] = ("latitude", "longitude")) -> DataFrame:
    """Clean rows of the report years whose normalised country is a lookup location.

    A semi join: a location listed twice does not double anything here.  Rows keep the
    requested raw ``columns`` beside acq_year, the staging country name and the label.
    """
    clean_rows = clean_detections(spark, tables_dir, FIRST_YEAR, LAST_YEAR)
    rows = clean_rows.select(
        *columns,
        F.year("acq_timestamp").cast("bigint").alias("acq_year"),
        country_name("country").alias("country"),
        type_label("type").alias(reports.LABEL),
    ).where(F.col("acq_year").between(FIRST_YEAR, LAST_YEAR))
    return rows.join(models.known_locations(country_lookup(spark, tables_dir)),
                     F.col("country") == F.col("location"), "left_semi")


def _located_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched clean rows that have both coordinates."""
    return _matched_clean_rows(spark, tables_dir).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )


def distinct_hotspot_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct 0.1-degree grid cells with detections per country, year and label."""
    return reports.hotspot_cells(_located_rows(spark, tables_dir))


def approx_distinct_hotspot_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct grid cells (HLL sketches, under 1% standard error) per country, year and label."""
    return reports.hotspot_cells(_located_rows(spark, tables_dir), approximate=True)


def intensity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th-percentile brightness per country, year and label."""
    return reports.intensity_quantiles(_fact(spark, tables_dir))


def approx_intensity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile brightness with bounded rank error."""
    return reports.approx_intensity_quantiles(_fact(spark, tables_dir))


def frp_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fire radiative power (total, mean, peak) per country, year and hot-spot type."""
    return reports.frp_profile(_matched_clean_rows(spark, tables_dir, ("frp",)))


def day_night_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day and night detections, night share and mean brightness per country and year."""
    return reports.day_night_split(_matched_clean_rows(spark, tables_dir, ("daynight", "brightness")))


def satellite_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections per country, year and satellite platform."""
    return reports.satellite_mix(_matched_clean_rows(spark, tables_dir, ("satellite",)))


def confidence_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections per country, year, hot-spot type and confidence band (low, nominal, high, missing)."""
    return reports.confidence_bands(_matched_clean_rows(spark, tables_dir, ("confidence",)))


def repeat_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid cells seen on two or more days per country, year and hot-spot type, and their share."""
    rows = _matched_clean_rows(spark, tables_dir, ("latitude", "longitude", "acq_timestamp")).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    return reports.repeat_sightings(rows)


def recurring_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid cells burning in two or more consecutive report years, per country and hot-spot type."""
    return reports.recurring_cells(_located_rows(spark, tables_dir))


# Expected-result SQL (DuckDB) for the reports with an exact answer.
YEARLY_PROFILE_SQL = FACT_CTES + """
SELECT country, acq_year, observation_type_description, count(*) AS detections,
       sum(area_km2) AS total_area_km2, avg(brightness_kelvin) AS avg_kelvin, max(brightness_kelvin) AS max_kelvin,
       count(*) / sum(count(*)) OVER (PARTITION BY country, acq_year) AS share
FROM rfact GROUP BY country, acq_year, observation_type_description
"""

TYPE_TREND_SQL = FACT_CTES + """
SELECT country, acq_year,
       count(*) FILTER (WHERE observation_type_description = 'presumed vegetation fire') AS presumed_vegetation_fire,
       count(*) FILTER (WHERE observation_type_description = 'active volcano') AS active_volcano,
       count(*) FILTER (WHERE observation_type_description = 'other static land source') AS other_static_land_source,
       count(*) FILTER (WHERE observation_type_description = 'offshore') AS offshore,
       count(*) FILTER (WHERE observation_type_description = 'unknown') AS unknown
FROM rfact GROUP BY country, acq_year
"""

DOMINANT_TYPE_SQL = FACT_CTES + """
SELECT country, acq_year, observation_type_description, detections
FROM (SELECT country, acq_year, observation_type_description, count(*) AS detections
      FROM rfact GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY country, acq_year
                           ORDER BY detections DESC, observation_type_description) = 1
"""

LAND_NORMALISED_RATES_SQL = FACT_CTES + """
SELECT country, acq_year, observation_type_description, count(*) AS detections,
       max(land_area_km2) AS land_area_km2,
       CASE WHEN max(land_area_km2) <> 0 THEN count(*) * 1000 / max(land_area_km2) END AS detections_per_1000_km2,
       CASE WHEN max(land_area_km2) <> 0 THEN sum(area_km2) / max(land_area_km2) END AS area_ratio
FROM rfact GROUP BY ALL
"""

YEARLY_GROWTH_SQL = FACT_CTES + """,
g AS (SELECT country, observation_type_description, acq_year, count(*) AS d,
             sum(area_km2) AS a, avg(brightness_kelvin) AS k
      FROM rfact GROUP BY ALL)
SELECT g.country, g.observation_type_description, g.acq_year, g.d AS detections, p.d AS previous_detections,
       CASE WHEN p.d <> 0 THEN (g.d - p.d) / p.d END AS detections_growth,
       CASE WHEN p.a <> 0 THEN (g.a - p.a) / p.a END AS area_growth,
       CASE WHEN p.k <> 0 THEN (g.k - p.k) / p.k END AS kelvin_growth
FROM g LEFT JOIN g p
  ON p.country = g.country AND p.observation_type_description = g.observation_type_description
 AND p.acq_year = g.acq_year - 1
"""

_SLOPES = FACT_CTES + """,
s AS (SELECT country,
             sum(CASE acq_year WHEN 2020 THEN -3 WHEN 2021 THEN -1 WHEN 2022 THEN 1 WHEN 2023 THEN 3 END) / 10.0
                 AS slope
      FROM rfact WHERE observation_type_description = 'presumed vegetation fire' GROUP BY country)
"""
FASTEST_GROWING_COUNTRIES_SQL = _SLOPES + """
SELECT CAST(row_number() OVER (ORDER BY slope DESC, country) AS INTEGER) AS rank, country, slope
FROM s ORDER BY slope DESC, country LIMIT 5
"""
FASTEST_DECLINING_COUNTRIES_SQL = _SLOPES + """
SELECT CAST(row_number() OVER (ORDER BY slope, country) AS INTEGER) AS rank, country, slope
FROM s ORDER BY slope, country LIMIT 5
"""

COUNTRY_SCORECARD_SQL = FACT_CTES + """,
y AS (SELECT country, acq_year, count(*) AS detections,
             count(*) FILTER (WHERE observation_type_description = 'presumed vegetation fire') AS vegetation_fires,
             sum(area_km2) AS total_area_km2, avg(brightness_kelvin) AS avg_kelvin, max(land_area_km2) AS land
      FROM rfact GROUP BY ALL),
d AS (SELECT country, acq_year, observation_type_description AS dominant_type
      FROM (SELECT country, acq_year, observation_type_description, count(*) AS n FROM rfact GROUP BY ALL)
      QUALIFY row_number() OVER (PARTITION BY country, acq_year ORDER BY n DESC, observation_type_description) = 1)
SELECT y.country, y.acq_year, y.detections, y.vegetation_fires, y.vegetation_fires / y.detections AS vegetation_share,
       y.total_area_km2, y.avg_kelvin, d.dominant_type,
       CASE WHEN y.land <> 0 THEN y.detections * 1000 / y.land END AS detections_per_1000_km2,
       CASE WHEN p.detections <> 0 THEN (y.detections - p.detections) / p.detections END AS detections_growth
FROM y JOIN d ON d.country = y.country AND d.acq_year = y.acq_year
LEFT JOIN y p ON p.country = y.country AND p.acq_year = y.acq_year - 1
"""

GLOBAL_TYPE_COMPOSITION_SQL = FACT_CTES + """
SELECT acq_year, observation_type_description, count(*) AS detections,
       count(*) / sum(count(*)) OVER (PARTITION BY acq_year) AS share
FROM rfact GROUP BY acq_year, observation_type_description
"""

POOLED_COMPOSITION_SQL = FACT_CTES + """
SELECT country, observation_type_description, count(*) AS detections,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM rfact GROUP BY country, observation_type_description
"""

TOP_COUNTRIES_PER_TYPE_SQL = FACT_CTES + """
SELECT acq_year, observation_type_description,
       CAST(row_number() OVER (PARTITION BY acq_year, observation_type_description
                               ORDER BY detections DESC, country) AS INTEGER) AS rank,
       country, detections
FROM (SELECT acq_year, observation_type_description, country, count(*) AS detections FROM rfact GROUP BY ALL)
QUALIFY rank <= 3
"""

HOTTEST_DETECTIONS_SQL = FACT_CTES + """
SELECT country, acq_year,
       CAST(rank() OVER (PARTITION BY country, acq_year ORDER BY brightness_kelvin DESC) AS INTEGER) AS rank,
       acq_timestamp, observation_type_description, brightness_kelvin, area_km2
FROM rfact WHERE brightness_kelvin IS NOT NULL
QUALIFY rank <= 3
"""

MONTHLY_TYPE_COUNTS_SQL = FACT_CTES + """
SELECT country, acq_year, CAST(month(acq_timestamp) AS INTEGER) AS acq_month, observation_type_description,
       count(*) AS detections
FROM rfact GROUP BY ALL
"""

FIRE_SEASON_PEAK_SQL = FACT_CTES + """,
m AS (SELECT country, acq_year, CAST(month(acq_timestamp) AS INTEGER) AS month, count(*) AS n
      FROM rfact WHERE observation_type_description = 'presumed vegetation fire' GROUP BY ALL),
t AS (SELECT country, acq_year, sum(n) AS year_detections FROM m GROUP BY ALL)
SELECT m.country, m.acq_year, m.month AS peak_month, m.n AS peak_detections,
       CAST(t.year_detections AS BIGINT) AS year_detections, m.n / t.year_detections AS peak_share
FROM m JOIN t ON t.country = m.country AND t.acq_year = m.acq_year
QUALIFY row_number() OVER (PARTITION BY m.country, m.acq_year ORDER BY m.n DESC, m.month) = 1
"""

DISTINCT_HOTSPOT_CELLS_SQL = FACT_CTES + """,
cells AS (
    SELECT CASE country WHEN 'United_States' THEN 'United States'
                        WHEN 'Russian_Federation' THEN 'Russia' ELSE country END AS country,
           CAST(year(acq_timestamp) AS BIGINT) AS acq_year,
           CASE type WHEN 0 THEN 'presumed vegetation fire' WHEN 1 THEN 'active volcano'
                     WHEN 2 THEN 'other static land source' WHEN 3 THEN 'offshore'
                     ELSE 'unknown' END AS observation_type_description,
           CAST(floor(latitude * 10) AS BIGINT) AS lat_cell, CAST(floor(longitude * 10) AS BIGINT) AS lon_cell
    FROM clean WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT country, acq_year, observation_type_description,
       count(DISTINCT (lat_cell + 100000) * 1000000 + (lon_cell + 100000)) AS cells, count(*) AS detections
FROM cells
WHERE acq_year BETWEEN 2020 AND 2023 AND country IN (SELECT location FROM country_lookup)
GROUP BY ALL
"""

INTENSITY_QUANTILES_SQL = FACT_CTES + """,
r AS (SELECT country, acq_year, observation_type_description, brightness_kelvin AS v,
             row_number() OVER (PARTITION BY country, acq_year, observation_type_description
                                ORDER BY brightness_kelvin) AS rn,
             count(*) OVER (PARTITION BY country, acq_year, observation_type_description) AS n
      FROM rfact WHERE brightness_kelvin IS NOT NULL)
SELECT country, acq_year, observation_type_description, max(n) AS n,
       min(v) FILTER (WHERE rn * 2 >= n) AS p50_kelvin,
       min(v) FILTER (WHERE rn * 10 >= n * 9) AS p90_kelvin
FROM r GROUP BY ALL
"""

_MATCHED = FACT_CTES + """,
matched AS (
    SELECT *, CAST(year(acq_timestamp) AS BIGINT) AS acq_year,
           CASE country WHEN 'United_States' THEN 'United States'
                        WHEN 'Russian_Federation' THEN 'Russia' ELSE country END AS country_name,
           CASE type WHEN 0 THEN 'presumed vegetation fire' WHEN 1 THEN 'active volcano'
                     WHEN 2 THEN 'other static land source' WHEN 3 THEN 'offshore'
                     ELSE 'unknown' END AS observation_type_description
    FROM clean
    WHERE year(acq_timestamp) BETWEEN 2020 AND 2023
      AND (CASE country WHEN 'United_States' THEN 'United States'
                        WHEN 'Russian_Federation' THEN 'Russia' ELSE country END)
          IN (SELECT location FROM country_lookup))
"""

FRP_PROFILE_SQL = _MATCHED + """
SELECT country_name AS country, acq_year, observation_type_description, count(*) AS detections,
       sum(frp) AS total_frp_mw, avg(frp) AS avg_frp_mw, max(frp) AS max_frp_mw
FROM matched WHERE frp IS NOT NULL GROUP BY ALL
"""

DAY_NIGHT_SPLIT_SQL = _MATCHED + """
SELECT country_name AS country, acq_year,
       count(*) FILTER (WHERE daynight = 'D') AS day_detections,
       count(*) FILTER (WHERE daynight = 'N') AS night_detections,
       CASE WHEN count(*) FILTER (WHERE daynight IN ('D', 'N')) > 0
            THEN count(*) FILTER (WHERE daynight = 'N') / count(*) FILTER (WHERE daynight IN ('D', 'N')) END
           AS night_share,
       avg(brightness) FILTER (WHERE daynight = 'D') AS avg_kelvin_day,
       avg(brightness) FILTER (WHERE daynight = 'N') AS avg_kelvin_night
FROM matched GROUP BY country_name, acq_year
"""

SATELLITE_MIX_SQL = _MATCHED + """
SELECT country_name AS country, acq_year,
       CASE satellite WHEN 'T' THEN 'Terra' WHEN 'A' THEN 'Aqua' ELSE satellite END AS satellite,
       count(*) AS detections
FROM matched GROUP BY ALL
"""

CONFIDENCE_BANDS_SQL = _MATCHED + """
SELECT country_name AS country, acq_year, observation_type_description,
       CASE WHEN confidence IS NULL THEN 'missing' WHEN confidence < 30 THEN 'low'
            WHEN confidence >= 80 THEN 'high' ELSE 'nominal' END AS confidence_band,
       count(*) AS detections
FROM matched GROUP BY ALL
"""

REPEAT_SIGHTINGS_SQL = _MATCHED + """,
cell_days AS (
    SELECT DISTINCT country_name, acq_year, observation_type_description,
           CAST(floor(latitude * 10) AS BIGINT) AS lat_cell, CAST(floor(longitude * 10) AS BIGINT) AS lon_cell,
           CAST(acq_timestamp AS DATE) AS day
    FROM matched WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
per_cell AS (
    SELECT country_name, acq_year, observation_type_description, lat_cell, lon_cell, count(*) AS days
    FROM cell_days GROUP BY ALL)
SELECT country_name AS country, acq_year, observation_type_description, count(*) AS cells,
       count(*) FILTER (WHERE days >= 2) AS repeat_cells,
       count(*) FILTER (WHERE days >= 2) / count(*) AS repeat_share
FROM per_cell GROUP BY country_name, acq_year, observation_type_description
"""

RECURRING_CELLS_SQL = _MATCHED + """,
cell_years AS (
    SELECT DISTINCT country_name, observation_type_description,
           CAST(floor(latitude * 10) AS BIGINT) AS lat_cell, CAST(floor(longitude * 10) AS BIGINT) AS lon_cell,
           acq_year
    FROM matched WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
per_cell AS (
    SELECT c.country_name, c.observation_type_description, c.lat_cell, c.lon_cell,
           bool_or(p.acq_year IS NOT NULL) AS recurring
    FROM cell_years c LEFT JOIN cell_years p
      ON p.country_name = c.country_name AND p.observation_type_description = c.observation_type_description
     AND p.lat_cell = c.lat_cell AND p.lon_cell = c.lon_cell AND p.acq_year = c.acq_year - 1
    GROUP BY ALL)
SELECT country_name AS country, observation_type_description, count(*) AS cells,
       count(*) FILTER (WHERE recurring) AS recurring_cells,
       count(*) FILTER (WHERE recurring) / count(*) AS recurring_share
FROM per_cell GROUP BY country_name, observation_type_description
"""
