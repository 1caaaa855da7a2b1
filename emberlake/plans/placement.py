"""Rewrite the lake so that files hold one region each, and switch its readers once that is complete.

Run it as ``python -m emberlake.plans.placement --lake <path> --copy <path> --table
<namespace.name> [--file-rows 100000]``.  The old files stay where they are.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators import catalog, lake, placement
from emberlake.plans.lakes import write_lake
from emberlake.plans.transform import ledger_path
from emberlake.schemas import PARTITION_COLUMNS
from emberlake.session import get_or_create, new_work_dir


class RowsDiffer(RuntimeError):
    """The rewritten lake does not hold the rows of the old one."""


def _content(rows: DataFrame) -> dict[tuple[int, int], tuple[int, int]]:
    """Number of rows and a checksum over them for each month."""
    # Half of a hash, so that the sum of billions of them fits.
    mark = F.shiftright(F.xxhash64(*sorted(rows.columns)), 32)
    found = rows.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"), F.sum(mark).alias("mark")).collect()
    return {(r["year"], r["month"]): (r["rows"], r["mark"]) for r in found}


def cluster_lake(spark: SparkSession, lake_path: str, copy_path: str, table: str, namespace: str | None = None,
                 file_rows: int = placement.FILE_ROWS) -> None:
    """Rewrite the lake by place into ``copy_path`` and let the name ``table`` lead there.

    Until the copy is complete and holds the same rows month by month, readers of the name see
    the old files.  The records beside the lake, its replaced rows, changes and loaded files,
    come along, so earlier loads stay readable and later runs go on with the copy.
    """
    placement.write_by_place(lake.read(spark, lake_path), copy_path, file_rows)
    lake.copy_records(spark, lake_path, copy_path)
    if lake.table_exists(spark, ledger_path(lake_path)):
        spark.read.parquet(ledger_path(lake_path)).write.parquet(ledger_path(copy_path))
    if _content(lake.read(spark, lake_path)) != _content(lake.read(spark, copy_path)):
        raise RowsDiffer(f"{copy_path} differs from {lake_path}, which may have changed meanwhile; {table} stays as it is")
    catalog.register_external_table(spark, copy_path, table, namespace, replace=True)


def cluster_lake_by_place(spark: SparkSession, tables_dir: str, file_rows: int = placement.FILE_ROWS) -> DataFrame:
    """Files that map queries open, per month, after the lake of all detections was rewritten by place."""
    copy = new_work_dir(spark, "lake-by-place")
    cluster_lake(spark, write_lake(spark, tables_dir), copy, catalog.EXTERNAL_TABLE, "emberlake_by_place", file_rows)
    return placement.tile_reads(spark, copy)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--lake", required=True, help="lake folder in Parquet")
    parser.add_argument("--copy", required=True, help="new folder for the rewritten lake")
    parser.add_argument("--table", required=True, help="the name by which the lake is read, as namespace.name")
    parser.add_argument("--file-rows", type=int, default=placement.FILE_ROWS, help="rows in one file at most")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = get_or_create("emberlake-placement", args.master)
    namespace, _, table = args.table.rpartition(".")
    cluster_lake(spark, args.lake, args.copy, table, namespace or None, args.file_rows)
    for label, path in (("before", args.lake), ("after", args.copy)):
        reads = placement.tile_reads(spark, path).agg(F.sum("tile_reads"), F.sum("files")).first()
        print(f"{label}: one query on each map tile and month opens {reads[0] or 0} files in all; the lake has {reads[1] or 0}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
