"""Lake, catalog and model-building jobs over a tables folder.

Each job takes (spark, tables_dir), writes its tables into a new folder under the
session's shared folder (``spark.checkpoint.dir``) and returns what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators import catalog, clean, lake, models
from emberlake.operators.layout import DEFAULT_YEAR_RANGES, PARTITION_COLUMN
from emberlake.plans.tables import FACT_CTES, country_lookup, date_bounds, detections
from emberlake.schemas import FACT_COLUMNS, LAKE_COLUMNS, RAW_COLUMNS
from emberlake.session import new_work_dir

# Loads used to show reads as of a load: load 1 holds acquisition years up to this one.
FIRST_LOAD_LAST_YEAR = 2021
# Refresh example: the fact starts from detections before this date, then these years are rebuilt.
REFRESH_START_BEFORE = "2022-01-01"
REFRESH_YEARS = [2022, 2023]
SLICE_YEARS = [2021, 2022]
REPORT_YEARS = [2021, 2022, 2023]
REPORT_COUNTRIES = ["Brazil", "Canada", "Russia"]
MONTH_SLICE_YEAR, MONTH_SLICE_MONTHS = 2022, [7, 8]


def _clean_lake_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake.lake_rows(clean.clean_observations(detections(spark, tables_dir)))


def write_lake(spark: SparkSession, tables_dir: str, label: str = "lake", **append_options) -> str:
    """Append the clean detections to a new lake folder and return its path."""
    path = new_work_dir(spark, label)
    lake.append(_clean_lake_rows(spark, tables_dir), path, **append_options)
    return path


def rejected_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rows whose time cannot be assembled to their own table and read it back."""
    path = new_work_dir(spark, "rejected")
    clean.rejected_observations(detections(spark, tables_dir)).write.options(**lake.writer_options()).parquet(path)
    return spark.read.parquet(path).select(*RAW_COLUMNS, "reject_reason")


def lake_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append clean detections to an empty lake and read the lake back."""
    return lake.read(spark, write_lake(spark, tables_dir)).select(*LAKE_COLUMNS)


def country_sorted_lake_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake write whose files hold rows ordered by country and acquisition time."""
    path = write_lake(spark, tables_dir, "sorted-lake", sort_by_country=True)
    return lake.read(spark, path).select(*LAKE_COLUMNS)


def lake_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files and rows per (year, month) partition of the lake."""
    return lake.inventory(spark, write_lake(spark, tables_dir))


def lake_month_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake rows of July and August 2022, read through the partition columns only."""
    path = write_lake(spark, tables_dir)
    return lake.month_slice(spark, path, MONTH_SLICE_YEAR, MONTH_SLICE_MONTHS).select(*LAKE_COLUMNS)


def schema_enforced_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer three batches to the lake: reordered (accepted), two mismatched (refused)."""
    path = write_lake(spark, tables_dir)
    batch = _clean_lake_rows(spark, tables_dir)
    lake.append_checked(batch.select(*reversed(batch.columns)), path)
    refused = [
        batch.drop("confidence"),
        batch.withColumn("brightness", F.col("brightness").cast("string")),
    ]
    for offer in refused:
        try:
            lake.append_checked(offer, path)
        except lake.SchemaMismatch:
            continue
        raise RuntimeError("the lake accepted a batch whose schema does not match")
    return lake.read(spark, path).select(*LAKE_COLUMNS)


def _two_loads(spark: SparkSession, tables_dir: str):
    rows = _clean_lake_rows(spark, tables_dir)
    first = rows.where(F.year("acq_timestamp") <= FIRST_LOAD_LAST_YEAR)
    second = rows.where(F.year("acq_timestamp") > FIRST_LOAD_LAST_YEAR)
    return first, second


def write_loads(spark: SparkSession, tables_dir: str) -> str:
    """Append the clean detections to a new lake in two numbered loads and return its path."""
    path = new_work_dir(spark, "lake-loads")
    for number, rows in enumerate(_two_loads(spark, tables_dir), 1):
        lake.append(lake.stamp_load(rows, number), path)
    return path


def lake_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two stamped loads, then a read as of load 1."""
    return lake.read(spark, write_loads(spark, tables_dir), as_of=1).select(*LAKE_COLUMNS, lake.LOAD_ID)


def frozen_file_list_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A scan frozen at load 1's file list; load 2, appended later, stays invisible."""
    path = new_work_dir(spark, "lake-frozen")
    first, second = _two_loads(spark, tables_dir)
    lake.append(first, path)
    lake.freeze(spark, path, "first_load")
    lake.append(second, path)
    return lake.frozen_scan(spark, path, "first_load").select(*LAKE_COLUMNS)


def register_external_table(spark: SparkSession, tables_dir: str, namespace: str = "emberlake") -> DataFrame:
    """Register the lake as a named external table and read it by name."""
    path = write_lake(spark, tables_dir)
    name = catalog.register_external_table(spark, path, catalog.EXTERNAL_TABLE, namespace, replace=True)
    return spark.table(name).select(*LAKE_COLUMNS)


def build_staging_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging view over a lake table (a plan over the files, not a copy)."""
    path = write_lake(spark, tables_dir)
    catalog.create_view(models.staging(lake.read(spark, path)), catalog.STAGING_VIEW)
    return spark.table(catalog.STAGING_VIEW)


def _fact_rows(spark: SparkSession, tables_dir: str, raw: DataFrame | None = None) -> DataFrame:
    raw = detections(spark, tables_dir) if raw is None else raw
    staged = models.staging(clean.clean_observations(raw))
    return models.fact(staged, models.dimension(country_lookup(spark, tables_dir)))


def write_fact_table(spark: SparkSession, tables_dir: str) -> str:
    path = new_work_dir(spark, "fact")
    catalog.write_fact(_fact_rows(spark, tables_dir), path)
    return path


def build_fact_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialise the fact by acquisition-year ranges and read every row back."""
    path = write_fact_table(spark, tables_dir)
    return catalog.scan_fact(spark, path).select(*FACT_COLUMNS)


def year_range_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows per acquisition-year range partition of the written fact table."""
    path = write_fact_table(spark, tables_dir)
    return (
        catalog.scan_fact(spark, path)
        .groupBy(F.col(PARTITION_COLUMN).alias("partition_id"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def year_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact read through a mandatory list of years."""
    return catalog.read_fact(spark, write_fact_table(spark, tables_dir), SLICE_YEARS)


def report_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact sliced by a set of years and a set of countries."""
    fact = catalog.read_fact(spark, write_fact_table(spark, tables_dir), REPORT_YEARS)
    return fact.where(F.col("country").isin(REPORT_COUNTRIES))


def fact_year_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the fact from early detections, then rebuild only the refresh years."""
    path = new_work_dir(spark, "fact-refresh")
    early = detections(spark, tables_dir).where(F.col("acq_date") < F.lit(REFRESH_START_BEFORE).cast("date"))
    catalog.write_fact(_fact_rows(spark, tables_dir, early), path)
    current = date_bounds(detections(spark, tables_dir), min(REFRESH_YEARS), max(REFRESH_YEARS))
    catalog.refresh_fact_years(spark, _fact_rows(spark, tables_dir, current), path, REFRESH_YEARS,
                               new_work_dir(spark, "fact-refresh-staging"), DEFAULT_YEAR_RANGES)
    return catalog.scan_fact(spark, path).select(*FACT_COLUMNS)


def wide_country_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the wide dimension table in full and read it back."""
    path = new_work_dir(spark, "wide-dimension")
    catalog.rebuild(models.wide_dimension(country_lookup(spark, tables_dir)), path)
    return spark.read.parquet(path)


# Expected-result SQL (DuckDB) over the tables registered as views under their own names.
_LAKE = FACT_CTES + """,
lake AS (SELECT *, CAST(year(acq_timestamp) AS INTEGER) AS year, CAST(month(acq_timestamp) AS INTEGER) AS month
         FROM clean)
"""

REJECTED_OBSERVATIONS_SQL = """
SELECT *, CASE WHEN acq_date IS NULL THEN 'missing_date' WHEN acq_time IS NULL THEN 'missing_time'
               ELSE 'invalid_time' END AS reject_reason
FROM detections
WHERE NOT COALESCE(acq_date IS NOT NULL AND acq_time IS NOT NULL
                   AND acq_time BETWEEN 0 AND 2359 AND acq_time % 100 <= 59, false)
"""
LAKE_APPEND_SQL = _LAKE + "SELECT * FROM lake"
COUNTRY_SORTED_LAKE_WRITE_SQL = LAKE_APPEND_SQL
REGISTER_EXTERNAL_TABLE_SQL = LAKE_APPEND_SQL
LAKE_MONTH_SLICE_SQL = _LAKE + "SELECT * FROM lake WHERE year = 2022 AND month IN (7, 8)"
SCHEMA_ENFORCED_APPEND_SQL = _LAKE + "SELECT * FROM lake UNION ALL SELECT * FROM lake"
LAKE_AS_OF_SQL = _LAKE + "SELECT *, CAST(1 AS INTEGER) AS load_id FROM lake WHERE year <= 2021"
FROZEN_FILE_LIST_SCAN_SQL = _LAKE + "SELECT * FROM lake WHERE year <= 2021"
BUILD_STAGING_VIEW_SQL = FACT_CTES + "SELECT * FROM staging"
BUILD_FACT_OBSERVATIONS_SQL = FACT_CTES + "SELECT * FROM fact"
YEAR_RANGE_PARTITIONS_SQL = FACT_CTES + """
SELECT CASE WHEN acq_year IS NULL THEN 'null'
            WHEN acq_year >= 2000 AND acq_year < 2023 THEN CAST(acq_year AS VARCHAR)
            ELSE 'overflow' END AS partition_id,
       count(*) AS row_count
FROM fact GROUP BY ALL
"""
YEAR_SLICE_SQL = FACT_CTES + "SELECT * FROM fact WHERE acq_year IN (2021, 2022)"
REPORT_SLICE_SQL = FACT_CTES + """
SELECT * FROM fact WHERE acq_year IN (2021, 2022, 2023) AND country IN ('Brazil', 'Canada', 'Russia')
"""
FACT_YEAR_REFRESH_SQL = FACT_CTES + "SELECT * FROM fact WHERE acq_year <= 2023"
WIDE_COUNTRY_DIMENSION_SQL = "SELECT * FROM country_lookup"
