"""Correct the lake with a redelivery of whole months of some countries.

Run it as ``python -m emberlake.plans.redeliver --lake <path> --redelivery <path>
--rejects <path>``; the redelivery is Parquet with the raw detection columns.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators import clean, lake
from emberlake.plans.lakes import write_lake
from emberlake.plans.tables import FACT_CTES, read_table
from emberlake.schemas import LAKE_COLUMNS
from emberlake.session import get_or_create, new_work_dir


def apply_redelivery(spark: SparkSession, lake_path: str, redelivery: DataFrame, rejects_path: str) -> None:
    """Replace each (country, year, month) of the lake that ``redelivery`` has clean rows of.

    Only the month partitions it covers are read and rewritten; other countries in them keep
    their rows.  The new partitions are complete in a work folder before the lake changes, so
    a run that was stopped can be repeated; a repeated run changes no row.  In a lake with load
    numbers the replaced rows stay readable as of earlier loads.  Rows with bad times go to the
    reject table, which a run appends to.
    """
    rows = lake.lake_rows(clean.clean_observations(redelivery))
    covered = rows.select("country", "year", "month").distinct()

    def split(current: DataFrame) -> tuple[DataFrame, DataFrame]:
        same = [F.col(f"lake.{c}").eqNullSafe(F.col(f"covered.{c}")) for c in covered.columns]
        return tuple(current.alias("lake").join(covered.alias("covered"), same, how) for how in ("left_anti", "left_semi"))

    # At most one entry per calendar month.
    months = [tuple(r) for r in covered.select("year", "month").distinct().collect()]
    if months:
        lake.change_months(spark, lake_path, months, split, rows)
    clean.rejected_observations(redelivery).write.options(**lake.writer_options()).mode("append").parquet(rejects_path)


def replace_redelivered_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake of all detections after season_detections has replaced the months it covers."""
    path = write_lake(spark, tables_dir, "lake-redelivered")
    apply_redelivery(spark, path, read_table(spark, tables_dir, "season_detections"), new_work_dir(spark, "redelivery-rejects"))
    return lake.read(spark, path).select(*LAKE_COLUMNS)


# Expected-result SQL (DuckDB) over the tables registered as views under their own names.
REDELIVERED_CTES = FACT_CTES + """,
delivered AS (
    SELECT latitude, longitude, brightness, scan, track,
           make_timestamp(year(acq_date), month(acq_date), day(acq_date), acq_time // 100, acq_time % 100, 0) AS acq_timestamp,
           satellite, instrument, confidence, version, bright_t31, frp, daynight, type, country
    FROM (SELECT * FROM season_detections WHERE acq_date IS NOT NULL AND acq_time BETWEEN 0 AND 2359 AND acq_time % 100 <= 59)
),
both_sources AS (
    SELECT *, 0 AS redelivered FROM clean c WHERE NOT EXISTS (
        SELECT 1 FROM delivered d WHERE d.country = c.country AND date_trunc('month', d.acq_timestamp) = date_trunc('month', c.acq_timestamp))
    UNION ALL SELECT *, 1 FROM delivered
)
"""
REPLACE_REDELIVERED_MONTHS_SQL = REDELIVERED_CTES + """
SELECT * EXCLUDE (redelivered), CAST(year(acq_timestamp) AS INTEGER) AS year, CAST(month(acq_timestamp) AS INTEGER) AS month FROM both_sources
"""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--lake", required=True, help="lake folder (any Hadoop URI)")
    parser.add_argument("--redelivery", required=True, help="Parquet folder of redelivered raw detections")
    parser.add_argument("--rejects", required=True, help="reject table that rows with bad times are added to")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = get_or_create("emberlake-redeliver", args.master)
    apply_redelivery(spark, args.lake, spark.read.parquet(args.redelivery), args.rejects)
    return 0


if __name__ == "__main__":
    sys.exit(main())
