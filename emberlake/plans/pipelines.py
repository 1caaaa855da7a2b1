"""End-to-end runs over the table of landed files; each takes (spark, tables_dir).

The ``raw_files`` table has the shape of a landing folder read whole-file, so these
jobs run the same transform a landing folder gets, writing into new folders under the
session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlake.operators import catalog, lake
from emberlake.operators.layout import DEFAULT_YEAR_RANGES, YearRanges
from emberlake.plans import models as model_builds
from emberlake.plans.lakes import write_lake
from emberlake.plans.landing import PARSED_LINES_CTES
from emberlake.plans.tables import FACT_CTES, country_lookup, raw_files
from emberlake.plans.transform import transform_files
from emberlake.schemas import FACT_COLUMNS, LAKE_COLUMNS
from emberlake.session import apply_settings, new_work_dir

# Connector and writer settings passed straight through by the object-store run.
OBJECT_STORE_SETTINGS = {"spark.hadoop.fs.file.impl.disable.cache": "true"}
OBJECT_STORE_WRITER_OPTIONS = {"parquet.compression.codec.zstd.level": "3", "maxRecordsPerFile": "1000000"}


def _as_uri(path: str) -> str:
    return path if "://" in path or path.startswith("file:") else "file://" + path


def transform_observation_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files to a new lake, bad times to a reject table; the lake read back."""
    lake_path, rejects = new_work_dir(spark, "lake"), new_work_dir(spark, "rejects")
    transform_files(raw_files(spark, tables_dir), lake_path, rejects)
    return lake.read(spark, lake_path).select(*LAKE_COLUMNS)


def safe_rerun_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two runs over the same files: the second skips every file already loaded."""
    lake_path, rejects = new_work_dir(spark, "lake-rerun"), new_work_dir(spark, "rejects-rerun")
    for _ in range(2):
        transform_files(raw_files(spark, tables_dir), lake_path, rejects, record_source=True, skip_loaded=True)
    return lake.read(spark, lake_path).select(*LAKE_COLUMNS, lake.SOURCE_FILE)


def object_store_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transform with storage given as URIs and connector and writer settings passed through."""
    apply_settings(spark, OBJECT_STORE_SETTINGS)
    lake_path = _as_uri(new_work_dir(spark, "object-lake"))
    rejects = _as_uri(new_work_dir(spark, "object-rejects"))
    transform_files(raw_files(spark, tables_dir), lake_path, rejects, writer_options=OBJECT_STORE_WRITER_OPTIONS)
    return lake.read(spark, lake_path).select(*LAKE_COLUMNS)


def raw_to_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files through lake, external table, staging view and dimension to the fact."""
    lake_path, rejects = new_work_dir(spark, "lake"), new_work_dir(spark, "rejects")
    transform_files(raw_files(spark, tables_dir), lake_path, rejects)
    table = catalog.register_external_table(spark, lake_path, catalog.EXTERNAL_TABLE, "emberlake", replace=True)
    staged = model_builds.build_staging_view(spark, spark.table(table))
    dim, _ = model_builds.build_country_dimension(spark, country_lookup(spark, tables_dir),
                                                  new_work_dir(spark, "dimension"), "population_density", "emberlake")
    model_builds.build_fact_observations(spark, staged, dim, new_work_dir(spark, "fact"),
                                         table_name="fact_observations", namespace="emberlake")
    return spark.table("emberlake.fact_observations").select(*FACT_COLUMNS)


# Expected-result SQL (DuckDB) over the tables registered as views under their own names.
LANDED_LAKE_CTES = PARSED_LINES_CTES + """,
landed_clean AS (
    SELECT latitude, longitude, brightness, scan, track,
           CASE WHEN acq_time BETWEEN 0 AND 2359 AND acq_time % 100 <= 59
                THEN make_timestamp(year(acq_date), month(acq_date), day(acq_date), acq_time // 100, acq_time % 100, 0)
           END
               AS acq_timestamp,
           satellite, instrument, confidence, version, bright_t31, frp, daynight, type, country, file_path
    FROM parsed
    WHERE acq_date IS NOT NULL AND acq_time IS NOT NULL AND acq_time BETWEEN 0 AND 2359 AND acq_time % 100 <= 59),
landed_lake AS (
    SELECT * EXCLUDE (file_path), CAST(year(acq_timestamp) AS INTEGER) AS year,
           CAST(month(acq_timestamp) AS INTEGER) AS month, file_path AS source_file
    FROM landed_clean),
landed_staging AS (
    SELECT acq_timestamp, CAST(year(acq_timestamp) AS BIGINT) AS acq_year,
           CASE country WHEN 'United_States' THEN 'United States'
                        WHEN 'Russian_Federation' THEN 'Russia' ELSE country END AS country,
           COALESCE(CAST(type AS BIGINT), 0) AS observation_type,
           CASE type WHEN 0 THEN 'presumed vegetation fire' WHEN 1 THEN 'active volcano'
                     WHEN 2 THEN 'other static land source' WHEN 3 THEN 'offshore'
                     ELSE 'unknown' END AS observation_type_description,
           brightness AS brightness_kelvin, scan * track AS area_km2
    FROM landed_clean)
"""

TRANSFORM_OBSERVATION_DATA_SQL = LANDED_LAKE_CTES + "SELECT * EXCLUDE (source_file) FROM landed_lake"
OBJECT_STORE_TRANSFORM_SQL = TRANSFORM_OBSERVATION_DATA_SQL
SAFE_RERUN_TRANSFORM_SQL = LANDED_LAKE_CTES + "SELECT * FROM landed_lake"
RAW_TO_FACT_SQL = LANDED_LAKE_CTES + """
SELECT s.*, l.location, l.land_area_km2 FROM landed_staging s JOIN country_lookup l ON s.country = l.location
"""


def build_warehouse(spark: SparkSession, tables_dir: str, namespace: str = "emberlake_warehouse",
                    ranges: YearRanges = DEFAULT_YEAR_RANGES) -> DataFrame:
    """All reporting models from the lake's named table, with a report of each model's rows."""
    source = catalog.register_external_table(spark, write_lake(spark, tables_dir, "lake-warehouse"), catalog.EXTERNAL_TABLE, namespace, replace=True)
    return model_builds.build_models(spark, spark.table(source), country_lookup(spark, tables_dir), new_work_dir(spark, "dimension"),
                                     new_work_dir(spark, "fact"), ranges, namespace)


BUILD_WAREHOUSE_SQL = FACT_CTES + """
SELECT 'stg_observation_data' AS model, 'view' AS kind, count(*) AS row_count, CAST(NULL AS BIGINT) AS partitions FROM staging
UNION ALL SELECT 'population_density', 'table', count(*), NULL FROM country_lookup
UNION ALL SELECT 'fact_observations', 'table', count(*),
    count(DISTINCT CASE WHEN acq_year >= 2000 AND acq_year < 2023 THEN acq_year ELSE -1 END) FROM fact
"""
