"""Checks over landed raw files: corrupt lines, per-file triage and late rows.

All checks parse each file inside the task that reads it and aggregate per file; the
only shuffle carries one partial row per file and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.functions.paths import file_year
from emberlake.functions.time import is_clean_time
from emberlake.sources.csv_text import file_lines, parse_lines, scan_files


def corrupt_lines(files: DataFrame, strict: bool = False) -> DataFrame:
    """Every data line with the wrong number of fields or a malformed field.

    In strict mode the scan raises on the first corrupt line it meets.
    """
    rows = scan_files(files, with_checks=True)
    bad = rows.where(F.col("corrupt"))
    if strict:
        message = F.concat(F.lit("corrupt line "), F.col("line_number").cast("string"), F.lit(" in "), F.col("file_path"))
        bad = bad.where(F.raise_error(message).isNull())
    return bad.select("file_path", "line_number", "line")


def file_quality(files: DataFrame) -> DataFrame:
    """Per file: data lines, corrupt lines, rows rejected for their time and clean rows."""
    lines = file_lines(files, data_only=False)
    parsed = parse_lines(lines, keep=["file_path", "is_data"], with_checks=True)
    is_data = F.col("is_data")
    rejected = is_data & ~is_clean_time("acq_date", "acq_time")
    per_file = parsed.groupBy("file_path").agg(
        F.count_if(is_data).alias("data_rows"),
        F.count_if(is_data & F.col("corrupt")).alias("corrupt_rows"),
        F.count_if(rejected).alias("rejected_rows"),
    )
    return per_file.withColumn("clean_rows", F.col("data_rows") - F.col("rejected_rows"))


def out_of_year_rows(files: DataFrame) -> DataFrame:
    """Files holding rows acquired in a year other than the one in the file name."""
    rows = scan_files(files, keep=["file_path"])
    expected = file_year("file_path")
    outside = F.col("acq_date").isNotNull() & (F.year("acq_date") != expected)
    per_file = rows.groupBy("file_path").agg(
        F.first(expected).alias("file_year"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(outside).alias("outside_rows"),
        F.min(F.when(outside, F.col("acq_date"))).alias("earliest"),
    )
    return per_file.where(F.col("outside_rows") > 0)
