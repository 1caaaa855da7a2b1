"""Undo changes of the lake that proved wrong, such as a bad redelivery.

Run it as ``python -m emberlake.plans.restore --lake <path> --version <load>``; the lake then
holds what it held after that load, and every version stays readable.
"""

from __future__ import annotations

import argparse
import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators import lake
from emberlake.plans.lakes import write_loads
from emberlake.plans.redeliver import REDELIVERED_CTES, apply_redelivery
from emberlake.plans.tables import read_table
from emberlake.session import get_or_create, new_work_dir


def undo_redelivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two loads, a redelivery and its undoing; the lake's content per month after each of them."""
    path = write_loads(spark, tables_dir)
    loaded = lake.last_change(spark, path)
    apply_redelivery(spark, path, read_table(spark, tables_dir, "season_detections"), new_work_dir(spark, "redelivery-rejects"))
    redelivery = lake.last_change(spark, path)
    lake.restore(spark, path, loaded)
    versions = [lake.read(spark, path, as_of=n).groupBy(F.lit(n).alias("version"), "year", "month").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(lake.LOAD_ID) == redelivery).alias("redelivered_rows"),
        F.count_distinct("country").alias("countries")) for n in range(1, lake.last_change(spark, path) + 1)]
    return reduce(DataFrame.unionByName, versions)


# Expected-result SQL (DuckDB) over the tables registered as views under their own names.
UNDO_REDELIVERY_SQL = REDELIVERED_CTES + """,
versions AS (
    SELECT v AS version, clean.*, 0 AS redelivered FROM clean, (VALUES (1), (2), (4)) t(v) WHERE v > 1 OR year(acq_timestamp) <= 2021
    UNION ALL SELECT 3, * FROM both_sources)
SELECT version, CAST(year(acq_timestamp) AS INTEGER) AS year, CAST(month(acq_timestamp) AS INTEGER) AS month, count(*) AS row_count,
       CAST(sum(redelivered) AS BIGINT) AS redelivered_rows, count(DISTINCT country) AS countries
FROM versions GROUP BY ALL
"""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--lake", required=True, help="lake folder (any Hadoop URI)")
    parser.add_argument("--version", required=True, type=int, help="number of the load to go back to")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    lake.restore(get_or_create("emberlake-restore", args.master), args.lake, args.version)
    return 0


if __name__ == "__main__":
    sys.exit(main())
