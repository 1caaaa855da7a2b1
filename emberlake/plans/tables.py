"""Readers for a folder of Parquet tables, and the fact built from raw detections.

A tables folder holds ``detections``, ``raw_files``, ``country_lookup``,
``work_years`` and ``work_countries`` as ``<name>.parquet``.  Every job that reports
on the fact composes cleaning, staging and the dimension join lazily, so Catalyst
sees one plan from the Parquet scan to the report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators import clean, models
from emberlake.session import configure
from emberlake.sources.lookup import conform


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    configure(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "detections")


def raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_files").select(
        "file_path", F.col("modified_at").cast("timestamp").alias("modified_at"), "content"
    )


def country_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, "country_lookup"))


def work_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "work_years")


def work_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "work_countries")


def date_bounds(raw: DataFrame, first_year: int | None, last_year: int | None) -> DataFrame:
    """Restrict raw rows to acquisition dates in the year range.

    A clean row's timestamp never leaves its date, so acq_year = year(acq_date); the
    bound on the raw date column reaches the Parquet scan as a pushed filter.
    """
    if first_year is not None:
        raw = raw.where(F.col("acq_date") >= F.lit(dt.date(int(first_year), 1, 1)))
    if last_year is not None:
        raw = raw.where(F.col("acq_date") <= F.lit(dt.date(int(last_year), 12, 31)))
    return raw


def clean_detections(spark: SparkSession, tables_dir: str, first_year: int | None = None,
                     last_year: int | None = None) -> DataFrame:
    """Clean observations of the detections table, optionally within a year range."""
    return clean.clean_observations(date_bounds(detections(spark, tables_dir), first_year, last_year))


def staged_detections(spark: SparkSession, tables_dir: str, first_year: int | None = None,
                      last_year: int | None = None, extra_aliases: Mapping[str, str] | None = None) -> DataFrame:
    return models.staging(clean_detections(spark, tables_dir, first_year, last_year), extra_aliases)


def fact_from_detections(spark: SparkSession, tables_dir: str, first_year: int | None = None,
                         last_year: int | None = None, extra_aliases: Mapping[str, str] | None = None,
                         years: Sequence[int] | None = None) -> DataFrame:
    """Fact rows (staging joined to the dimension) for the given years."""
    if years is not None:
        first_year = min(years) if first_year is None else first_year
        last_year = max(years) if last_year is None else last_year
    staged = staged_detections(spark, tables_dir, first_year, last_year, extra_aliases)
    staged = staged.where(models.year_filter(years, first_year, last_year))
    return models.fact(staged, models.dimension(country_lookup(spark, tables_dir)))


# Expected-result SQL (DuckDB dialect) over the tables registered as views under their own
# names.  The common prefix defines clean rows, staging, the fact and the fact for
# the report years 2020 to 2023; report queries append their final SELECT.
FACT_CTES = """
WITH clean AS (
    SELECT latitude, longitude, brightness, scan, track,
           CASE WHEN acq_time BETWEEN 0 AND 2359 AND acq_time % 100 <= 59
                THEN make_timestamp(year(acq_date), month(acq_date), day(acq_date), acq_time // 100, acq_time % 100, 0)
           END
               AS acq_timestamp,
           satellite, instrument, confidence, version, bright_t31, frp, daynight, type, country
    FROM detections
    WHERE acq_date IS NOT NULL AND acq_time IS NOT NULL
      AND acq_time BETWEEN 0 AND 2359 AND acq_time % 100 <= 59
),
staging AS (
    SELECT acq_timestamp,
           CAST(year(acq_timestamp) AS BIGINT) AS acq_year,
           CASE country WHEN 'United_States' THEN 'United States'
                        WHEN 'Russian_Federation' THEN 'Russia' ELSE country END AS country,
           COALESCE(CAST(type AS BIGINT), 0) AS observation_type,
           CASE type WHEN 0 THEN 'presumed vegetation fire' WHEN 1 THEN 'active volcano'
                     WHEN 2 THEN 'other static land source' WHEN 3 THEN 'offshore'
                     ELSE 'unknown' END AS observation_type_description,
           brightness AS brightness_kelvin,
           scan * track AS area_km2
    FROM clean
),
fact AS (
    SELECT s.*, l.location, l.land_area_km2
    FROM staging s JOIN country_lookup l ON s.country = l.location
),
rfact AS (SELECT * FROM fact WHERE acq_year BETWEEN 2020 AND 2023)
"""
