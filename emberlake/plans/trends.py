"""Jobs on each country's fires month by month: real trends, level shifts and rare extremes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.labels import VEGETATION_FIRE, country_name
from emberlake.operators import trends
from emberlake.plans.tables import FACT_CTES, clean_detections, staged_detections

FIRST_YEAR, LAST_YEAR = 2020, 2023
# Fewer months say too little about extremes.
LEAST_MONTHS = 24
RARE_MONTHS = 120


def _monthly_fires(spark: SparkSession, tables_dir: str, first_year: int, last_year: int) -> DataFrame:
    staged = staged_detections(spark, tables_dir, first_year, last_year)
    return trends.monthly_counts(staged.where(F.col("observation_type_description") == VEGETATION_FIRE), ["country"], first_year, last_year)


def _per_row(series: DataFrame, work: Callable[[dict], list[tuple]], schema: str) -> DataFrame:
    """Apply a Python function to every row of a small table; it returns the rows to put out."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [dict(zip(names, out)) for row in batch.to_pylist() for out in work(row)]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, kinds)

    arrow = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "date": pa.date32()}
    kinds = pa.schema([(name, arrow[field.split()[1]]) for name, field in zip(names, schema.split(", "))])
    return series.mapInArrow(run, schema)


def fire_trend_significance(spark: SparkSession, tables_dir: str, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Whether each country's vegetation fires rise or fall more than chance explains, and how fast."""
    return trends.seasonal_trend(_monthly_fires(spark, tables_dir, first_year, last_year)).select("country", "monthly_change", "s", "z", "trend")


def fire_change_points(spark: SparkSession, tables_dir: str, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """The months from which each country's vegetation fires kept to another level, seasons apart."""
    def shifts(row: dict) -> list[tuple]:
        return [(row["country"], dt.date(first_year + at // trends.MONTHS, at % trends.MONTHS + 1, 1), months, mean)
                for at, months, mean in trends.level_shifts(row["counts"])]

    return _per_row(_monthly_fires(spark, tables_dir, first_year, last_year), shifts, "country string, first_month date, months int, mean_fires double")


def fire_power_return_periods(spark: SparkSession, tables_dir: str, least_months: int = LEAST_MONTHS, rare_months: int = RARE_MONTHS) -> DataFrame:
    """How often each country's strongest vegetation fire is to be expected, and the peak power of a rare month.

    Works on each month's greatest fire power, to which an extreme-value distribution is fitted.
    """
    fires = clean_detections(spark, tables_dir).where((F.col("type") == 0) & (F.col("frp") > 0) & (F.col("frp") < float("inf")))
    peaks = fires.groupBy(country_name("country").alias("country"), F.year("acq_timestamp").alias("year"), F.month("acq_timestamp").alias("month")).agg(F.max("frp").alias("peak"))
    series = peaks.groupBy("country").agg(F.collect_list("peak").alias("peaks")).where(F.size("peaks") >= least_months)

    def rarity(row: dict) -> list[tuple]:
        peaks = row["peaks"]
        fit = trends.fit_extremes(peaks)
        found = (*fit, trends.extreme_level(fit, 1 - 1 / rare_months), trends.return_period(fit, max(peaks))) if fit else (None,) * 5
        return [(row["country"], len(peaks), max(peaks), *found)]

    return _per_row(series, rarity, "country string, months long, peak_mw double, shape double, scale double, location double, "
                                    "rare_peak_mw double, peak_return_months double")


# Expected-result SQL (DuckDB) over the tables registered as views under their own names.
FIRE_TREND_SIGNIFICANCE_SQL = FACT_CTES + """,
fires AS (SELECT country, acq_year, month(acq_timestamp) AS month FROM staging
          WHERE observation_type_description = 'presumed vegetation fire' AND acq_year BETWEEN 2020 AND 2023),
counts AS (
    SELECT c.country, y.year, m.month, count(f.country) AS n
    FROM (SELECT DISTINCT country FROM fires) c CROSS JOIN range(2020, 2024) y(year) CROSS JOIN range(1, 13) m(month)
    LEFT JOIN fires f ON f.country = c.country AND f.acq_year = y.year AND f.month = m.month GROUP BY ALL),
pairs AS (
    SELECT a.country, median((b.n - a.n) / (b.year - a.year)) AS monthly_change, CAST(sum(sign(b.n - a.n)) AS BIGINT) AS s
    FROM counts a JOIN counts b ON a.country = b.country AND a.month = b.month AND a.year < b.year GROUP BY a.country),
ties AS (SELECT country, month, n, count(*) AS t FROM counts GROUP BY ALL),
spread AS (SELECT country, (12 * 156 - sum(t * (t - 1) * (2 * t + 5))) / 18 AS v FROM ties GROUP BY country),
scores AS (SELECT country, monthly_change, s, CASE WHEN s = 0 THEN 0.0 ELSE (s - sign(s)) / sqrt(v) END AS z FROM pairs JOIN spread USING (country))
SELECT *, CASE WHEN z > 1.96 THEN 'rising' WHEN z < -1.96 THEN 'falling' ELSE 'none' END AS trend FROM scores
"""

FIRE_POWER_RETURN_PERIODS_SQL = FACT_CTES + """,
peaks AS (
    SELECT CASE country WHEN 'United_States' THEN 'United States' WHEN 'Russian_Federation' THEN 'Russia' ELSE country END AS country,
           max(frp) AS x
    FROM clean WHERE type = 0 AND frp > 0 AND isfinite(frp) GROUP BY 1, year(acq_timestamp), month(acq_timestamp)),
ranked AS (SELECT country, x, row_number() OVER (PARTITION BY country ORDER BY x) - 1 AS i, count(*) OVER (PARTITION BY country) AS n FROM peaks),
weighted AS (
    SELECT country, n AS months, max(x) AS peak_mw, avg(x) AS b0, avg(x * i) / (n - 1) AS b1, avg(x * i * (i - 1)) / ((n - 1) * (n - 2)) AS b2
    FROM ranked WHERE n >= 24 GROUP BY country, n),
moments AS (SELECT *, 2 * b1 - b0 AS l2, 2 / (3 + (6 * b2 - 6 * b1 + b0) / (2 * b1 - b0)) - ln(2) / ln(3) AS c FROM weighted),
shapes AS (SELECT *, 7.8590 * c + 2.9554 * c * c AS shape FROM moments),
scales AS (SELECT *, l2 * shape / ((1 - pow(2, -shape)) * gamma(1 + shape)) AS scale FROM shapes),
fits AS (SELECT *, b0 - scale * (1 - gamma(1 + shape)) / shape AS location FROM scales),
odds AS (SELECT *, exp(-pow(greatest(0, 1 - shape * (peak_mw - location) / scale), 1 / shape)) AS below FROM fits)
SELECT country, months, peak_mw, shape, scale, location, location + scale * (1 - pow(-ln(1 - 1 / 120), shape)) / shape AS rare_peak_mw,
       CASE WHEN below < 1 THEN 1 / (1 - below) END AS peak_return_months
FROM odds
"""
