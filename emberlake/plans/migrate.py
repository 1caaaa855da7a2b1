"""Move the lake to another table format and switch its readers once both copies agree.

Run it as ``python -m emberlake.plans.migrate --lake <path> --copy <path> --table
<namespace.name> --format orc``.  Later transform runs append with ``--format`` as well.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators import catalog, lake
from emberlake.plans.lakes import write_lake
from emberlake.plans.tables import FACT_CTES
from emberlake.schemas import PARTITION_COLUMNS
from emberlake.session import checkpointed, get_or_create, new_work_dir

DEFAULT_FORMAT = "orc"


def _content(rows: DataFrame) -> DataFrame:
    """Number of rows and 128 bits of checksums over whole rows for each month."""
    columns = sorted(rows.columns)
    # A hash passes over nulls, so it also takes in which columns are null.
    nulls = F.array(*[F.col(c).isNull() for c in columns])
    marks = F.xxhash64(nulls, *columns), F.xxhash64(*reversed(columns), nulls)
    # Halves of a hash, so that the sums of billions of them fit.
    sums = [F.sum(half) for mark in marks for half in (F.shiftright(mark, 32), mark.bitwiseAND(0xFFFFFFFF))]
    return rows.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"), F.array(*sums).alias("marks"))


def reconcile(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Compare two lakes by whole rows, month by month.

    Months whose number of rows and checksums agree are equal; only the others are compared row
    by row, so the rows of a right copy are read but not moved.  Returns year, month,
    source_rows, copied_rows, missing_rows and extra_rows.
    """
    both = _content(source).unionByName(_content(copy))
    months = checkpointed(both.groupBy(*PARTITION_COLUMNS, "rows", "marks").agg(F.count(F.lit(1)).alias("sides")))
    none = F.lit(0).cast("long")
    same = months.where("sides = 2").select(
        *PARTITION_COLUMNS, F.col("rows").alias("source_rows"), F.col("rows").alias("copied_rows"),
        none.alias("missing_rows"), none.alias("extra_rows"))
    different = months.where("sides = 1").select(*PARTITION_COLUMNS).distinct()
    if different.isEmpty():
        return same

    def among(rows: DataFrame) -> DataFrame:
        match = [F.col(f"lake.{c}").eqNullSafe(F.col(f"months.{c}")) for c in PARTITION_COLUMNS]
        return rows.alias("lake").join(F.broadcast(different).alias("months"), match, "left_semi")

    return same.unionByName(compare_rows(among(source), among(copy)))


def compare_rows(source: DataFrame, copy: DataFrame) -> DataFrame:
    """The comparison of ``reconcile`` made row by row.

    Equal rows, nulls included, are counted on both sides in one aggregation, so a row that
    occurs n times must occur n times in the copy.
    """
    columns = source.columns
    sides = source.select(*columns, F.lit(1).alias("_source"), F.lit(0).alias("_copy")).unionByName(
        copy.select(*columns, F.lit(0).alias("_source"), F.lit(1).alias("_copy")))
    rows = sides.groupBy(*columns).agg(F.sum("_source").alias("_source"), F.sum("_copy").alias("_copy"))
    surplus = F.col("_source") - F.col("_copy")
    return rows.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("_source").alias("source_rows"), F.sum("_copy").alias("copied_rows"),
        F.sum(F.greatest(surplus, F.lit(0))).alias("missing_rows"), F.sum(F.greatest(-surplus, F.lit(0))).alias("extra_rows"))


def migrate_lake(spark: SparkSession, lake_path: str, copy_path: str, table: str, namespace: str | None = None,
                 fmt: str = DEFAULT_FORMAT, rebalance: bool = True) -> DataFrame:
    """Copy the lake to ``copy_path`` in format ``fmt`` and return the monthly comparison.

    The name ``table`` leads to the copy afterwards, but stays as it is if any month differs.
    """
    lake.append(lake.read(spark, lake_path), copy_path, rebalance=rebalance, fmt=fmt)
    report = checkpointed(reconcile(lake.read(spark, lake_path), lake.read(spark, copy_path, fmt=fmt)))
    if report.where("missing_rows > 0 or extra_rows > 0").isEmpty():
        catalog.register_external_table(spark, copy_path, table, namespace, replace=True, fmt=fmt)
    return report


def lake_format_migration(spark: SparkSession, tables_dir: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """The monthly comparison of the lake of all detections with its copy in another format."""
    path, namespace = write_lake(spark, tables_dir, "lake-old-format"), "emberlake_migration"
    catalog.register_external_table(spark, path, catalog.EXTERNAL_TABLE, namespace, replace=True)
    return migrate_lake(spark, path, new_work_dir(spark, f"lake-{fmt}"), catalog.EXTERNAL_TABLE, namespace, fmt)


# Expected-result SQL (DuckDB) over the tables registered as views under their own names.
LAKE_FORMAT_MIGRATION_SQL = FACT_CTES + """
SELECT CAST(year(acq_timestamp) AS INTEGER) AS year, CAST(month(acq_timestamp) AS INTEGER) AS month,
       count(*) AS source_rows, count(*) AS copied_rows, 0 AS missing_rows, 0 AS extra_rows
FROM clean GROUP BY 1, 2
"""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--lake", required=True, help="lake folder in Parquet")
    parser.add_argument("--copy", required=True, help="new folder for the copy")
    parser.add_argument("--table", required=True, help="the name by which the lake is read, as namespace.name")
    parser.add_argument("--format", default=DEFAULT_FORMAT)
    parser.add_argument("--no-rebalance", action="store_true", help="write rows as they come, not grouped by month")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = get_or_create("emberlake-migrate", args.master)
    namespace, _, table = args.table.rpartition(".")
    report = migrate_lake(spark, args.lake, args.copy, table, namespace or None, args.format, not args.no_rebalance)
    wrong = report.where("missing_rows > 0 or extra_rows > 0").orderBy(*PARTITION_COLUMNS).collect()
    for row in wrong:
        print(f"{row['year']}-{row['month']:02d}: {row['missing_rows']} rows missing, {row['extra_rows']} extra")
    print(f"{args.table} stays with {args.lake}" if wrong else f"{args.table} now reads {args.copy}")
    return 1 if wrong else 0


if __name__ == "__main__":
    sys.exit(main())
