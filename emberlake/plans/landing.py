"""Jobs over the table of landed raw files; each takes (spark, tables_dir).

The ``raw_files`` table holds one landed file per row (path, arrival time, text), the
same shape ``sources.landing.read_landed_files`` gives for a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlake.operators import files as file_checks
from emberlake.plans.checks import WORK_PAIRS_SQL
from emberlake.plans.tables import raw_files, work_countries, work_years
from emberlake.sources import csv_text, landing
from emberlake.schemas import (
    CANONICAL_HEADER,
    DATE_COLUMNS,
    DOUBLE_COLUMNS,
    INTEGER_COLUMNS,
    RAW_COLUMNS,
    RAW_CSV_COLUMNS,
)
from emberlake.sources.worklists import manifest


def _data_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.data_files(raw_files(spark, tables_dir))


def source_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One archive URL and landing path per (year, country) of the work lists."""
    return manifest(work_years(spark, tables_dir), work_countries(spark, tables_dir))


def raw_file_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV data files with size, country folder and year."""
    return landing.discover(raw_files(spark, tables_dir))


def csv_partitioned_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of every landed CSV file, typed by the declared raw schema."""
    return csv_text.raw_rows(_data_files(spark, tables_dir))


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each data file's header against the declared column order and names."""
    return csv_text.header_checks(_data_files(spark, tables_dir))


def corrupt_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines with a malformed field or the wrong number of fields."""
    return file_checks.corrupt_lines(_data_files(spark, tables_dir))


def landing_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed data file: data, corrupt, rejected and clean rows."""
    return file_checks.file_quality(_data_files(spark, tables_dir))


def out_of_year_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files holding rows from a year other than their name's."""
    return file_checks.out_of_year_rows(_data_files(spark, tables_dir))


# Expected-result SQL (DuckDB) over the tables registered as views under their own names.
_DATA_FILES = r"""
WITH named AS (SELECT file_path, content, regexp_extract(file_path, '[^/]*$') AS name FROM raw_files),
files AS (SELECT file_path, content FROM named
          WHERE suffix(name, '.csv') AND NOT starts_with(name, '_') AND NOT starts_with(name, '.'))
"""

RAW_FILE_DISCOVERY_SQL = _DATA_FILES + r"""
SELECT file_path, CAST(strlen(content) AS BIGINT) AS length,
       regexp_extract(file_path, '(^|/)country=([^/]*)/', 2) AS country,
       CAST(NULLIF(regexp_extract(regexp_extract(file_path, '[^/]*$'), '^modis_([0-9]{4})', 1), '') AS INTEGER)
           AS file_year
FROM files
"""

CSV_HEADER_CHECK_SQL = _DATA_FILES + f"""
SELECT file_path, regexp_extract(content, '^([^\\r\\n]*)', 1) AS header,
       regexp_extract(content, '^([^\\r\\n]*)', 1) = '{CANONICAL_HEADER}' AS same_order,
       list_sort(string_split(regexp_extract(content, '^([^\\r\\n]*)', 1), ','))
           = list_sort(string_split('{CANONICAL_HEADER}', ',')) AS same_names
FROM files
"""


def _typed_sql(name: str) -> str:
    v = f"f[list_position(header, '{name}')]"
    if name in DOUBLE_COLUMNS:
        return (f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
                f"THEN CAST({v} AS DOUBLE) END")
    if name in INTEGER_COLUMNS:
        return f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS INTEGER) END"
    if name in DATE_COLUMNS:
        return (f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN CAST(try_strptime({v}, '%Y-%m-%d') AS DATE) END")
    return f"NULLIF({v}, '')"


def _bad_sql(name: str) -> str:
    v = f"f[list_position(header, '{name}')]"
    return f"COALESCE({v} <> '' AND ({_typed_sql(name)}) IS NULL, false)"


PARSED_LINES_CTES = _DATA_FILES + r""",
split AS (SELECT file_path, string_split(regexp_extract(content, '^([^\r\n]*)', 1), ',') AS header,
                 string_split_regex(content, '\r?\n') AS parts FROM files),
numbered AS (SELECT file_path, header, parts, unnest(range(2, len(parts) + 1)) AS line_number FROM split),
lines AS (SELECT file_path, header, CAST(line_number AS INTEGER) AS line_number, parts[line_number] AS line,
                 string_split(parts[line_number], ',') AS f
          FROM numbered WHERE parts[line_number] <> ''),
parsed AS (
    SELECT file_path, line_number, line, len(f) <> 15 OR """ + " OR ".join(_bad_sql(c) for c in RAW_CSV_COLUMNS) + """ AS corrupt,
           """ + ",\n           ".join(f"{_typed_sql(c)} AS {c}" for c in RAW_CSV_COLUMNS) + """,
           NULLIF(regexp_extract(file_path, '(^|/)country=([^/]*)/', 2), '') AS country
    FROM lines)
"""

CSV_PARTITIONED_SCAN_SQL = PARSED_LINES_CTES + "SELECT " + ", ".join(RAW_COLUMNS) + " FROM parsed"

CORRUPT_CSV_ROWS_SQL = PARSED_LINES_CTES + "SELECT file_path, line_number, line FROM parsed WHERE corrupt"

LANDING_FILE_QUALITY_SQL = PARSED_LINES_CTES + """,
per AS (SELECT file_path, count(*) AS data_rows, count(*) FILTER (WHERE corrupt) AS corrupt_rows,
               count(*) FILTER (WHERE NOT COALESCE(acq_date IS NOT NULL AND acq_time IS NOT NULL
                                        AND acq_time BETWEEN 0 AND 2359 AND acq_time % 100 <= 59, false))
                   AS rejected_rows
        FROM parsed GROUP BY file_path)
SELECT f.file_path, COALESCE(p.data_rows, 0) AS data_rows, COALESCE(p.corrupt_rows, 0) AS corrupt_rows,
       COALESCE(p.rejected_rows, 0) AS rejected_rows,
       COALESCE(p.data_rows, 0) - COALESCE(p.rejected_rows, 0) AS clean_rows
FROM files f LEFT JOIN per p ON p.file_path = f.file_path
"""

OUT_OF_YEAR_ROWS_SQL = PARSED_LINES_CTES + r""",
y AS (SELECT *, CAST(NULLIF(regexp_extract(regexp_extract(file_path, '[^/]*$'), '^modis_([0-9]{4})', 1), '')
                        AS INTEGER) AS file_year
      FROM parsed)
SELECT file_path, file_year, count(*) AS row_count,
       count(*) FILTER (WHERE acq_date IS NOT NULL AND year(acq_date) <> file_year) AS outside_rows,
       min(acq_date) FILTER (WHERE acq_date IS NOT NULL AND year(acq_date) <> file_year) AS earliest
FROM y GROUP BY file_path, file_year
HAVING count(*) FILTER (WHERE acq_date IS NOT NULL AND year(acq_date) <> file_year) > 0
"""

SOURCE_MANIFEST_SQL = "WITH " + WORK_PAIRS_SQL + """
SELECT year, country,
       'file:///archive/modis/' || year || '/modis_' || year || '_' || country || '.csv' AS url,
       'country=' || country || '/modis_' || year || '_' || country || '.csv' AS landing_path
FROM work_pairs
"""
