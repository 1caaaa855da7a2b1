"""Mapping and data-quality jobs over a tables folder; each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.labels import register_sql_functions, underscore_aliases
from emberlake.functions.measures import kelvin_to_celsius, kelvin_to_fahrenheit
from emberlake.functions.time import hhmm_hour, hhmm_minute, valid_hhmm
from emberlake.operators import clean, models, quality
from emberlake.operators.names import nearest_names
from emberlake.plans.tables import (
    FACT_CTES,
    country_lookup,
    detections,
    fact_from_detections,
    staged_detections,
    work_countries,
    work_years,
)
from emberlake.session import checkpointed
from emberlake.sources.worklists import pairs

# Underscored folder names of countries whose lookup name has spaces instead.
EXTRA_UNDERSCORED_COUNTRIES = [
    "South_Africa",
    "Democratic_Republic_of_the_Congo",
    "Central_African_Republic",
    "South_Sudan",
    "Papua_New_Guinea",
    "New_Zealand",
]


def clean_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw detections with a valid time, as lake rows without partition columns."""
    return clean.clean_observations(detections(spark, tables_dir))


def calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month and day of month of every clean detection's UTC timestamp."""
    obs = clean.with_calendar(clean.clean_observations(detections(spark, tables_dir)), day=True)
    return obs.select("acq_timestamp", "country", "year", "month", "day")


def hhmm_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw HHMM value split into hour and minute, with its validity."""
    counts = detections(spark, tables_dir).groupBy("acq_time").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select(
        "acq_time",
        hhmm_hour("acq_time").alias("hour"),
        hhmm_minute("acq_time").alias("minute"),
        valid_hhmm("acq_time").alias("valid"),
        "row_count",
    )


def type_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw type code with its staging code and label, through the SQL functions."""
    register_sql_functions(spark)
    counts = detections(spark, tables_dir).groupBy("type").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.selectExpr(
        "type",
        "hot_spot_type_code(type) AS observation_type",
        "hot_spot_type_label(type) AS observation_type_description",
        "row_count",
    )


def country_names(spark: SparkSession, tables_dir: str, extra_aliases: dict[str, str] | None = None) -> DataFrame:
    """Each distinct raw country name, its staging name and whether the lookup knows it."""
    return quality.country_names(detections(spark, tables_dir), country_lookup(spark, tables_dir), extra_aliases)


def temperature_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct brightness in kelvin, Celsius and Fahrenheit."""
    rows = detections(spark, tables_dir).where(F.col("brightness").isNotNull())
    counts = rows.groupBy(F.col("brightness").alias("brightness_kelvin")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select(
        "brightness_kelvin",
        kelvin_to_celsius("brightness_kelvin").alias("brightness_celsius"),
        kelvin_to_fahrenheit("brightness_kelvin").alias("brightness_fahrenheit"),
        "row_count",
    )


def strict_clean_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each strict-cleaning rule."""
    return clean.strict_violations(detections(spark, tables_dir))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw detections occurring more than once, with their copies."""
    return quality.exact_duplicate_rows(detections(spark, tables_dir))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row reconciliation from raw detections to the fact per raw country name."""
    return quality.data_quality_report(detections(spark, tables_dir), country_lookup(spark, tables_dir))


def lookup_quality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup rows that would distort the fact."""
    return quality.lookup_quality_check(country_lookup(spark, tables_dir))


def unmatched_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged names that no lookup location matches."""
    return quality.unmatched_countries(staged_detections(spark, tables_dir), country_lookup(spark, tables_dir))


def country_name_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most similar lookup name for every staged name that matches none, as a possible alias."""
    missing = checkpointed(unmatched_countries(spark, tables_dir).select("country", "staged_rows"))
    found = nearest_names(missing.select(F.col("country").alias("name")), country_lookup(spark, tables_dir).select(F.col("location").alias("known")))
    return missing.join(found, missing["country"] == found["name"], "left").select("country", "staged_rows", "suggestion", "distance")


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows per work-list (year, country) pair, showing pairs with no data."""
    work = pairs(work_years(spark, tables_dir), work_countries(spark, tables_dir))
    return quality.coverage(work, fact_from_detections(spark, tables_dir))


def fact_with_extra_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows per country and year when underscored names get their spaced aliases."""
    aliases = underscore_aliases(EXTRA_UNDERSCORED_COUNTRIES)
    fact = fact_from_detections(spark, tables_dir, extra_aliases=aliases)
    return fact.groupBy("country", "acq_year").agg(F.count(F.lit(1)).alias("fact_rows"))


def wide_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six lookup columns of every location (without materialising)."""
    return models.wide_dimension(country_lookup(spark, tables_dir))


# Expected-result SQL (DuckDB) over the tables registered as views under their own names.
_NAME = ("CASE country WHEN 'United_States' THEN 'United States' "
         "WHEN 'Russian_Federation' THEN 'Russia' ELSE country END")
_LABEL = ("CASE type WHEN 0 THEN 'presumed vegetation fire' WHEN 1 THEN 'active volcano' "
          "WHEN 2 THEN 'other static land source' WHEN 3 THEN 'offshore' ELSE 'unknown' END")
_CLEAN = "acq_date IS NOT NULL AND acq_time IS NOT NULL AND acq_time BETWEEN 0 AND 2359 AND acq_time % 100 <= 59"

CLEAN_OBSERVATIONS_SQL = FACT_CTES + "SELECT * FROM clean"

CALENDAR_COLUMNS_SQL = FACT_CTES + """
SELECT acq_timestamp, country, CAST(year(acq_timestamp) AS INTEGER) AS year,
       CAST(month(acq_timestamp) AS INTEGER) AS month, CAST(day(acq_timestamp) AS INTEGER) AS day
FROM clean
"""

HHMM_TIME_PARTS_SQL = """
SELECT acq_time, CAST(acq_time // 100 AS INTEGER) AS hour, CAST(acq_time % 100 AS INTEGER) AS minute,
       acq_time BETWEEN 0 AND 2359 AND acq_time % 100 <= 59 AS valid, count(*) AS row_count
FROM detections GROUP BY acq_time
"""

TYPE_LABELS_SQL = f"""
SELECT type, COALESCE(CAST(type AS BIGINT), 0) AS observation_type, {_LABEL} AS observation_type_description,
       count(*) AS row_count
FROM detections GROUP BY type
"""

COUNTRY_NAMES_SQL = f"""
SELECT country, {_NAME} AS country_name, {_NAME} IN (SELECT location FROM country_lookup) AS matched,
       count(*) AS row_count
FROM detections GROUP BY country
"""

TEMPERATURE_UNITS_SQL = """
SELECT brightness AS brightness_kelvin, brightness - 273.15 AS brightness_celsius,
       (brightness - 273.15) * 9 / 5 + 32 AS brightness_fahrenheit, count(*) AS row_count
FROM detections WHERE brightness IS NOT NULL GROUP BY brightness
"""

STRICT_CLEAN_CHECK_SQL = f"""
SELECT 'null_type' AS rule, count(*) FILTER (WHERE type IS NULL) AS violations FROM detections
UNION ALL SELECT 'null_confidence', count(*) FILTER (WHERE confidence IS NULL) FROM detections
UNION ALL SELECT 'invalid_time', count(*) FILTER (WHERE NOT COALESCE({_CLEAN}, false)) FROM detections
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT latitude, longitude, brightness, scan, track, acq_date, acq_time, satellite, instrument, confidence,
       version, bright_t31, frp, daynight, type, country, count(*) AS copies
FROM detections GROUP BY ALL HAVING count(*) > 1
"""

DATA_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT *, COALESCE({_CLEAN}, false) AS ok FROM detections),
per AS (SELECT country, count(*) AS raw_rows, count(*) FILTER (WHERE NOT ok) AS rejected_rows,
               count(*) FILTER (WHERE type IS NULL) AS null_type_rows FROM d GROUP BY country),
dist AS (SELECT country, count(*) AS distinct_rows
         FROM (SELECT DISTINCT latitude, longitude, brightness, scan, track, acq_date, acq_time, satellite,
                      instrument, confidence, version, bright_t31, frp, daynight, type, country FROM detections)
         GROUP BY country),
lk AS (SELECT location, count(*) AS n FROM country_lookup GROUP BY location)
SELECT per.country, per.raw_rows, per.rejected_rows, per.null_type_rows,
       per.raw_rows - dist.distinct_rows AS duplicate_rows,
       CASE WHEN lk.n IS NULL THEN per.raw_rows - per.rejected_rows ELSE 0 END AS unmatched_rows,
       (per.raw_rows - per.rejected_rows) * COALESCE(lk.n, 0) AS fact_rows
FROM per JOIN dist ON dist.country = per.country
LEFT JOIN lk ON lk.location = CASE per.country WHEN 'United_States' THEN 'United States'
                                             WHEN 'Russian_Federation' THEN 'Russia' ELSE per.country END
"""

LOOKUP_QUALITY_CHECK_SQL = r"""
SELECT location, 'repeated_location' AS issue, count(*) AS row_count FROM country_lookup
GROUP BY location HAVING count(*) > 1
UNION ALL
SELECT location, 'zero_land_area', count(*) FROM country_lookup WHERE land_area_km2 <= 0 GROUP BY location
UNION ALL
SELECT location, 'untrimmed_name', count(*) FROM country_lookup
WHERE regexp_matches(location, '^\s|\s$') GROUP BY location
"""

UNMATCHED_COUNTRIES_SQL = FACT_CTES + """
SELECT country, count(*) AS staged_rows, min(acq_year) AS first_year, max(acq_year) AS last_year
FROM staging WHERE country NOT IN (SELECT location FROM country_lookup) GROUP BY country
"""

WORK_PAIRS_SQL = r"""
work_pairs AS (
    SELECT CAST(y.e AS INTEGER) AS year, c.e AS country
    FROM (SELECT regexp_replace(year_entry, '^\s+|\s+$', '', 'g') AS e FROM work_years) y,
         (SELECT regexp_replace(country_entry, '^\s+|\s+$', '', 'g') AS e FROM work_countries) c
    WHERE y.e <> '' AND c.e <> '')
"""

COVERAGE_GAPS_SQL = FACT_CTES + "," + WORK_PAIRS_SQL + f"""
, counts AS (SELECT country, acq_year, count(*) AS n FROM fact GROUP BY ALL)
SELECT p.year, p.country, {_NAME.replace('country', 'p.country')} AS country_name,
       COALESCE(c.n, 0) AS fact_rows, COALESCE(c.n, 0) > 0 AS has_data
FROM work_pairs p LEFT JOIN counts c
  ON c.country = {_NAME.replace('country', 'p.country')} AND c.acq_year = p.year
"""

FACT_WITH_EXTRA_ALIASES_SQL = FACT_CTES.replace(
    "WHEN 'Russian_Federation' THEN 'Russia' ELSE country END AS country",
    "WHEN 'Russian_Federation' THEN 'Russia' "
    "WHEN 'South_Africa' THEN 'South Africa' "
    "WHEN 'Democratic_Republic_of_the_Congo' THEN 'Democratic Republic of the Congo' "
    "WHEN 'Central_African_Republic' THEN 'Central African Republic' "
    "WHEN 'South_Sudan' THEN 'South Sudan' "
    "WHEN 'Papua_New_Guinea' THEN 'Papua New Guinea' "
    "WHEN 'New_Zealand' THEN 'New Zealand' ELSE country END AS country",
) + """
SELECT country, acq_year, count(*) AS fact_rows FROM fact GROUP BY ALL
"""
