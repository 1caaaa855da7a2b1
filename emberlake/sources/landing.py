"""Landed raw files: read a landing folder as one row per file.

Files sit under ``<root>/country=<name>/``.  Reading uses Spark's text source in
whole-file mode, listing recursively and keeping only names that match ``*.csv``;
Spark's listing already skips hidden names that start with '_' or '.'.  Each row
carries the file's path relative to the root, its modification time and its text, the
same shape as a table of landed files, so both parse through ``csv_text``.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.paths import decode_uri_path, file_name, file_year, folder_country, is_data_file
from emberlake.session import checkpointed, parallelism


def root_marker(root: str) -> str:
    """The root as it appears inside the paths Spark reports, without a scheme."""
    if "://" in root:
        return root.rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.abspath(root).rstrip("/")


def relative_path(uri: Column, root: str) -> Column:
    """A file URI reported by Spark as a path relative to ``root``, percent-decoding undone."""
    marker = root_marker(root) + "/"
    full = decode_uri_path(uri)
    return F.substr(full, F.locate(marker, full) + F.lit(len(marker)))


def read_landed_files(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """One row per landed file under ``root``: file_path (relative), modified_at, content."""
    df = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(root, wholetext=True)
    return df.select(
        relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    ).where(is_data_file("file_path"))


def list_landed_files(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Landed data files under ``root`` with their size and arrival time, without reading them.

    Spark's binary-file source lists recursively; because its content column is never
    selected, no file is opened.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    return listing.select(
        relative_path(F.col("path"), root).alias("file_path"),
        F.col("length").cast("bigint").alias("length"),
        F.col("modificationTime").alias("modified_at"),
        folder_country(relative_path(F.col("path"), root)).alias("country"),
        file_year(relative_path(F.col("path"), root)).alias("file_year"),
    ).where(is_data_file("file_path"))


def data_files(files: DataFrame) -> DataFrame:
    """Keep the CSV data files of a table of landed files."""
    return files.where(is_data_file("file_path"))


def discover(files: DataFrame) -> DataFrame:
    """Data files with their byte length, country folder and year from the name."""
    return data_files(files).select(
        "file_path",
        F.octet_length("content").cast("bigint").alias("length"),
        folder_country("file_path").alias("country"),
        file_year("file_path").alias("file_year"),
    )


def _first_lines(batches):
    from emberlake.sources.storage import read_first_line

    for pdf in batches:
        yield pd.DataFrame({"uri": pdf["uri"], "header": [read_first_line(u) for u in pdf["uri"]]})


def file_headers(spark: SparkSession, uris: list[str], root: str) -> DataFrame:
    """The first line of each file, read in tasks that open only the start of their files."""
    listed = spark.createDataFrame([(u,) for u in uris], "uri string")
    tasks = max(1, min(len(uris), parallelism(spark) * 4))
    heads = listed.repartition(tasks).mapInPandas(_first_lines, "uri string, header string")
    return heads.select(relative_path(F.col("uri"), root).alias("file_path"), "header")


def read_landed_lines(spark: SparkSession, root: str, glob: str = "*.csv",
                      files: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Landed data files as a line-by-line scan that Spark splits within large files.

    Reads every ``glob`` file under ``root``, or only the given ``files`` (URIs under
    ``root``).  Returns (lines, headers): lines has file_path, block_start (byte
    offset of the split that read the line) and line, without each file's first line,
    which Spark drops wherever it splits the file; headers has file_path and
    header, one row per file, taken from the same file listing as the scan and
    checkpointed so the files' first lines are read once.
    """
    # One column per line: the separator never occurs in text and nothing is quoted.
    reader = spark.read.schema("value string").option("header", "true").option("sep", "\u0001").option("quote", "").option("escape", "")
    if files is None:
        scan = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).csv(root)
    else:
        scan = reader.csv(files)
    lines = scan.select(
        relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    ).where(is_data_file("file_path"))
    headers = checkpointed(file_headers(spark, scan.inputFiles(), root).where(is_data_file("file_path")))
    return lines, headers


__all__ = ["data_files", "discover", "file_headers", "file_name", "list_landed_files", "read_landed_files",
           "read_landed_lines"]
