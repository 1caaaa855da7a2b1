"""Transform job: landed CSV files to the lake, with a quarantine for bad times.

Reads every landed data file with the declared raw schema (each file's own header
names its fields; no inference), assembles UTC timestamps, appends clean rows to the
lake partitioned by year and month, and appends rows whose time cannot be assembled
to the reject table.  Strict mode refuses corrupt lines and strict-rule violations;
a refused run commits nothing.

Run it as ``python -m emberlake.plans.transform --landing <root> --lake <path>
--rejects <path>``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators import clean, lake
from emberlake.operators.bounded import broadcast_if_small
from emberlake.operators.files import corrupt_lines
from emberlake.operators.lake import table_exists
from emberlake.schemas import LAKE_COLUMNS
from emberlake.session import apply_settings, checkpointed, configure, get_or_create, new_work_dir
from emberlake.sources import csv_text, landing


def recorded_files(spark: SparkSession, path: str, column: str = "source_file", fmt: str = "parquet") -> DataFrame | None:
    """Distinct file paths recorded in ``column`` of the table at ``path`` (None when absent).

    One column of the table is read (pruned at the scan), reduced to one row per file
    and checkpointed, so its size check and its broadcast read the small result.
    """
    if not table_exists(spark, path, fmt):
        return None
    table = spark.read.format(fmt).load(path)
    if column not in table.columns:
        raise ValueError(f"the table at {path} does not record source files")
    return checkpointed(table.select(F.col(column).alias("_recorded")).distinct())


def without_files(rows: DataFrame, recorded: DataFrame | None, column: str = "file_path") -> DataFrame:
    """Rows whose ``column`` is not among the recorded files (broadcast when proven small)."""
    if recorded is None:
        return rows
    done = broadcast_if_small(recorded)
    return rows.join(done, rows[column] == done["_recorded"], "left_anti")


def ledger_path(lake_path: str) -> str:
    """Where the transform records files whose rows are fully written."""
    return lake_path.rstrip("/") + "_loaded_files"


def unloaded_files(files: DataFrame, lake_path: str) -> DataFrame:
    """Files not yet recorded as completely loaded into the lake at ``lake_path``."""
    return without_files(files, recorded_files(files.sparkSession, ledger_path(lake_path), "file_path"))


@dataclass(frozen=True)
class LoadedFiles:
    """Files that earlier runs loaded: completely, or only into the lake or the reject table."""

    complete: DataFrame | None
    in_lake: DataFrame | None
    in_rejects: DataFrame | None


def loaded_files(spark: SparkSession, lake_path: str, reject_path: str, fmt: str = "parquet") -> LoadedFiles:
    """What the ledger, the lake and the reject table record; each is read once."""
    complete = recorded_files(spark, ledger_path(lake_path), "file_path")

    def partly(path: str, fmt: str) -> DataFrame | None:
        names = recorded_files(spark, path, fmt=fmt)
        return names if names is None or complete is None else checkpointed(names.join(complete, "_recorded", "left_anti"))

    return LoadedFiles(complete, partly(lake_path, fmt), partly(reject_path, "parquet"))


def transform_rows(raw: DataFrame, lake_path: str, reject_path: str, strict: bool = False,
                   record_source: bool = False, writer_options: Mapping[str, str] | None = None,
                   skip_loaded: bool = False, fmt: str = "parquet", rebalance: bool = True,
                   loaded: LoadedFiles | None = None) -> None:
    """Write parsed raw rows (with ``source_file``) to the lake and the reject table.

    ``fmt`` is the lake's table format; ``rebalance`` groups rows by month before the write.

    With ``skip_loaded`` each output only receives rows of files it does not hold yet,
    and the files are then added to the ledger of completed files.  A run that stops
    between the writes is therefore completed by the next run without repeating rows,
    and files whose rows all land in one output are not parsed again.  ``loaded`` says what the
    outputs held when the run began, if the caller knows it.
    """
    spark = raw.sparkSession
    if strict:
        raw = clean.fail_on_violation(raw)
    extra = [lake.SOURCE_FILE] if record_source else []
    # Parsed rows feed two writes, so they are stored once in the shared folder.
    parsed = new_work_dir(spark, "parsed")
    raw.write.parquet(parsed)
    raw = spark.read.schema(raw.schema).parquet(parsed)
    rejects = clean.rejected_observations(raw, [lake.SOURCE_FILE])
    observations = clean.clean_observations(raw, [lake.SOURCE_FILE])
    if skip_loaded:
        loaded = loaded or loaded_files(spark, lake_path, reject_path, fmt)
        rejects = without_files(rejects, loaded.in_rejects, lake.SOURCE_FILE)
        observations = without_files(observations, loaded.in_lake, lake.SOURCE_FILE)
    rejects = rejects.select(*rejects.columns[:-1], *extra)
    rejects.write.mode("append").options(**lake.writer_options(writer_options)).parquet(reject_path)
    lake.append(lake.lake_rows(observations, extra), lake_path, writer_options, rebalance=rebalance, fmt=fmt)
    if skip_loaded:
        done = raw.select(F.col(lake.SOURCE_FILE).alias("file_path")).distinct()
        done.write.mode("append").parquet(ledger_path(lake_path))


def transform_files(files: DataFrame, lake_path: str, reject_path: str, strict: bool = False,
                    record_source: bool = False, skip_loaded: bool = False,
                    writer_options: Mapping[str, str] | None = None, fmt: str = "parquet", rebalance: bool = True) -> None:
    """Clean landed files given as rows of (file_path, content) into the lake and reject table.

    This is the form for a table of landed files or a stream of whole files.  With
    ``record_source`` every lake and reject row keeps its ``source_file``; with
    ``skip_loaded`` files already recorded in the lake are skipped, so re-running over
    the same files appends nothing.
    """
    configure(files.sparkSession)
    files = landing.data_files(files)
    if skip_loaded:
        files = unloaded_files(files, lake_path)
    if strict:
        corrupt_lines(files, strict=True).limit(1).collect()
    raw = csv_text.scan_files(files, keep=["file_path"]).withColumnRenamed("file_path", lake.SOURCE_FILE)
    transform_rows(raw, lake_path, reject_path, strict, record_source or skip_loaded, writer_options, skip_loaded, fmt, rebalance)


def transform_landing(spark: SparkSession, landing_root: str, lake_path: str, reject_path: str,
                      strict: bool = False, record_source: bool = False, skip_loaded: bool = False,
                      writer_options: Mapping[str, str] | None = None, files: list[str] | None = None,
                      fmt: str = "parquet", rebalance: bool = True, loaded: LoadedFiles | None = None) -> None:
    """Clean a landing folder (or the listed ``files`` in it) into the lake.

    Lines are scanned in splits, so a large file is parsed by many tasks; each file's
    header is read once from the start of the file and broadcast by file.  In strict
    mode a corrupt line fails the run as it is met, and the write commits nothing.  A caller
    that loads many lists of different files in one run passes what was ``loaded`` before it.
    """
    configure(spark)
    lines, headers = landing.read_landed_lines(spark, landing_root, files=files)
    if skip_loaded:
        loaded = loaded or loaded_files(spark, lake_path, reject_path, fmt)
        headers = without_files(headers, loaded.complete)
    raw = csv_text.split_scan_rows(lines, headers, keep=["file_path"], with_checks=strict)
    if strict:
        message = F.concat(F.lit("corrupt line in "), F.col("file_path"), F.lit(": "), F.col("line"))
        raw = raw.where(F.when(F.col("corrupt"), F.raise_error(message)).isNull())
    raw = raw.withColumnRenamed("file_path", lake.SOURCE_FILE)
    transform_rows(raw, lake_path, reject_path, strict, record_source or skip_loaded, writer_options, skip_loaded, fmt, rebalance,
                   loaded)


def transform_observation_data(spark: SparkSession, landing_root: str, lake_path: str, reject_path: str,
                               strict: bool = False, record_source: bool = False, skip_loaded: bool = False,
                               writer_options: Mapping[str, str] | None = None, fmt: str = "parquet",
                               rebalance: bool = True) -> DataFrame:
    """Run the transform over a landing folder and return the lake as read back."""
    transform_landing(spark, landing_root, lake_path, reject_path, strict, record_source, skip_loaded,
                      writer_options, fmt=fmt, rebalance=rebalance)
    return lake.read(spark, lake_path, fmt=fmt)


def _pairs(values: list[str]) -> dict[str, str]:
    out = {}
    for item in values or []:
        key, _, value = item.partition("=")
        out[key] = value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--landing", required=True, help="landing root holding country=<name>/ folders")
    parser.add_argument("--lake", required=True, help="lake table path (any Hadoop URI)")
    parser.add_argument("--rejects", required=True, help="reject table path")
    parser.add_argument("--strict", action="store_true", help="refuse corrupt lines and rule violations")
    parser.add_argument("--record-source", action="store_true", help="store the source file with each row")
    parser.add_argument("--skip-loaded", action="store_true", help="skip files already in the lake")
    parser.add_argument("--format", default="parquet", help="table format of the lake, such as parquet or orc")
    parser.add_argument("--no-rebalance", action="store_true", help="write rows as they come, not grouped by month")
    parser.add_argument("--writer-option", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                        help="runtime setting, such as a spark.hadoop.* connector option")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = get_or_create("emberlake-transform", args.master)
    apply_settings(spark, _pairs(args.conf))
    out = transform_observation_data(spark, args.landing, args.lake, args.rejects, args.strict,
                                     args.record_source or args.skip_loaded, args.skip_loaded,
                                     _pairs(args.writer_option), args.format, not args.no_rebalance)
    print(f"lake {args.lake}: {out.count()} rows")
    return 0


__all__ = ["LAKE_COLUMNS", "LoadedFiles", "ledger_path", "loaded_files", "main", "recorded_files", "transform_files", "transform_landing",
           "transform_observation_data", "transform_rows", "unloaded_files", "without_files"]

if __name__ == "__main__":
    sys.exit(main())
