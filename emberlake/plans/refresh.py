"""Scheduled refresh: newly arrived files into the lake, the fact table and the yearly report.

Run it as ``python -m emberlake.plans.refresh --files <path> --seed <csv> --lake <path>
--rejects <path> --fact <path> --report <path>``; the files table is Parquet with file_path,
modified_at and content.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators import catalog, lake, models, reports
from emberlake.operators.lake import table_exists
from emberlake.plans.pipelines import LANDED_LAKE_CTES
from emberlake.plans.reports import FIRST_YEAR, LAST_YEAR
from emberlake.plans.tables import country_lookup, raw_files
from emberlake.plans.transform import transform_files
from emberlake.session import get_or_create, new_work_dir
from emberlake.schemas import STAGING_COLUMNS
from emberlake.sources.lookup import read_seed

ARRIVED_BEFORE = "2024-01-01 00:00:00"


# Column of the stored report: the checksum of the fact rows it was made from.
CHECKSUM = "fact_checksum"


def _state_of_years(rows: DataFrame, weight: str = "1") -> dict[int, tuple[int, int]]:
    """Number of rows and a checksum over them for each acquisition year: one entry per calendar year."""
    # Half of a hash, so that the sum of billions of them fits.
    mark = F.shiftright(F.xxhash64(*STAGING_COLUMNS), 32) * F.expr(weight)
    found = rows.groupBy("acq_year").agg(F.sum(F.expr(f"bigint({weight})")).alias("rows"), F.sum(mark).alias("mark"))
    return {r["acq_year"]: (r["rows"], r["mark"]) for r in found.collect()}


def _expected_years(spark: SparkSession, lake_path: str, dimension: DataFrame) -> dict[int, tuple[int, int]]:
    """The same for the fact rows that the lake gives; a location listed twice counts twice."""
    places = dimension.groupBy("location").agg(F.count(F.lit(1)).alias("times"))
    return _state_of_years(models.staging(lake.read(spark, lake_path)).join(places, F.col("country") == F.col("location")), "times")


def refresh(spark: SparkSession, files: DataFrame, dimension: DataFrame, lake_path: str, rejects_path: str,
            fact_path: str, report_path: str) -> DataFrame:
    """Load the files not loaded before and bring the fact and the stored report up to date.

    A year of the fact is out of date when its number of rows, or a checksum over them, differs
    from what the lake gives; only those years are rebuilt.  The report keeps the checksum that
    it was made from and is compared in the same way.  So corrections of the lake are noticed
    even where they leave as many rows as before, a run that was stopped anywhere is completed
    by the next one, and a run without new files changes no table.  Returns acq_year,
    rows_before, rows_added, rows_after and refreshed for each year of the fact.
    """
    transform_files(files, lake_path, rejects_path, skip_loaded=True)
    stored = table_exists(spark, fact_path)
    nothing = (0, 0)
    before = _state_of_years(catalog.scan_fact(spark, fact_path)) if stored else {}
    after = _expected_years(spark, lake_path, dimension) if table_exists(spark, lake_path) else {}
    # A year that the lake lost has no rows any more.
    after = dict.fromkeys(before, nothing) | after
    changed = [year for year in sorted(after) if after[year] != before.get(year, nothing)]
    if changed:
        rows = models.fact(models.staging(lake.read(spark, lake_path).where(F.col("year").isin(changed))), dimension)
        if stored:
            catalog.refresh_fact_years(spark, rows, fact_path, changed, new_work_dir(spark, "fact-refresh"))
        else:
            catalog.write_fact(rows, fact_path)
    reported = {}
    if table_exists(spark, report_path):
        made_from = spark.read.parquet(report_path).groupBy("acq_year").agg(F.sum("detections").alias("rows"), F.max(CHECKSUM).alias(CHECKSUM))
        reported = {r["acq_year"]: (r["rows"], r[CHECKSUM]) for r in made_from.collect()}
    stale = [year for year in sorted(after) if FIRST_YEAR <= year <= LAST_YEAR and after[year] != reported.get(year, nothing)]
    if stale:
        sums = F.create_map(*(F.lit(x).cast("bigint") for year in stale for x in (year, after[year][1])))
        profile = reports.yearly_profile(catalog.read_fact(spark, fact_path, stale)).withColumn(CHECKSUM, sums[F.col("acq_year")])
        profile.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("acq_year").parquet(report_path)
        for year in stale:
            if after[year] == nothing:  # Spark replaces only partitions that have rows
                profile.drop("acq_year").limit(0).write.mode("overwrite").parquet(f"{report_path}/acq_year={year}")
    return spark.createDataFrame(
        [(year, before.get(year, nothing)[0], rows - before.get(year, nothing)[0], rows, year in changed) for year, (rows, _) in sorted(after.items())],
        "acq_year bigint, rows_before bigint, rows_added bigint, rows_after bigint, refreshed boolean")


def weekly_refresh(spark: SparkSession, tables_dir: str, arrived_before: str = ARRIVED_BEFORE) -> DataFrame:
    """Load the files that arrived before a time, then refresh with all others; returns what the refresh changed."""
    files, dimension = raw_files(spark, tables_dir), models.dimension(country_lookup(spark, tables_dir))
    tables = [new_work_dir(spark, f"refresh-{name}") for name in ("lake", "rejects", "fact", "report")]
    refresh(spark, files.where(F.col("modified_at") < F.lit(arrived_before).cast("timestamp")), dimension, *tables)
    return refresh(spark, files, dimension, *tables)


# Expected-result SQL (DuckDB) over the tables registered as views under their own names.
WEEKLY_REFRESH_SQL = LANDED_LAKE_CTES + """,
dated AS (
    SELECT CAST(k.year AS BIGINT) AS acq_year, r.modified_at < TIMESTAMP '2024-01-01 00:00:00' AS early
    FROM landed_lake k JOIN raw_files r ON r.file_path = k.source_file
    JOIN country_lookup l ON l.location = CASE k.country WHEN 'United_States' THEN 'United States'
                                                         WHEN 'Russian_Federation' THEN 'Russia' ELSE k.country END)
SELECT acq_year, count(*) FILTER (WHERE early) AS rows_before, count(*) FILTER (WHERE NOT early) AS rows_added,
       count(*) AS rows_after, count(*) FILTER (WHERE NOT early) > 0 AS refreshed
FROM dated GROUP BY acq_year
"""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    for name, what in (("files", "Parquet table of landed files"), ("seed", "country lookup CSV"), ("lake", "lake folder"),
                       ("rejects", "reject table"), ("fact", "fact table"), ("report", "stored yearly report")):
        parser.add_argument(f"--{name}", required=True, help=what)
    parser.add_argument("--arrived-before", default=None, help="only take files that arrived before this UTC time")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = get_or_create("emberlake-refresh", args.master)
    files = spark.read.parquet(args.files)
    if args.arrived_before:
        files = files.where(F.col("modified_at") < F.lit(args.arrived_before).cast("timestamp"))
    done = refresh(spark, files, models.dimension(read_seed(spark, args.seed, False)), args.lake, args.rejects, args.fact, args.report)
    for row in done.where("refreshed").collect():
        print(f"{row['acq_year']}: {row['rows_added']} rows added")
    return 0


if __name__ == "__main__":
    sys.exit(main())
