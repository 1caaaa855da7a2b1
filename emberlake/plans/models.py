"""Model builds: country dimension from the seed, staging view and fact over the lake.

Run ``python -m emberlake.plans.models --seed <csv> --source <namespace.table> --dimension <path>
--fact <path>`` to rebuild all models from a named source table, or give a lake folder with
``--lake`` in place of ``--source``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators import catalog, lake, models
from emberlake.operators.layout import DEFAULT_YEAR_RANGES, PARTITION_COLUMN, YearRanges
from emberlake.schemas import DIMENSION_COLUMNS, FACT_COLUMNS
from emberlake.session import get_or_create
from emberlake.sources.lookup import read_seed


def _named(spark: SparkSession, path: str, table_name: str | None, namespace: str | None) -> None:
    if table_name:
        catalog.register_external_table(spark, path, table_name, namespace, replace=True)


def build_country_dimension(spark: SparkSession, lookup: DataFrame, table_path: str, table_name: str | None = None,
                            namespace: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Rebuild the two-column dimension table in full, optionally registered by name.

    Returns the table as read back and the locations that occur more than once, which
    would multiply their facts.
    """
    catalog.rebuild(models.dimension(lookup), table_path)
    _named(spark, table_path, table_name, namespace)
    return spark.read.parquet(table_path).select(*DIMENSION_COLUMNS), models.repeated_locations(lookup)


def build_dimension_from_seed(spark: SparkSession, seed_path: str, table_path: str,
                              strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Read the seed CSV with its declared types and rebuild the dimension table."""
    return build_country_dimension(spark, read_seed(spark, seed_path, strict), table_path)


def build_staging_view(spark: SparkSession, source: DataFrame, name: str = catalog.STAGING_VIEW) -> DataFrame:
    """Register the staging view over lake rows (a plan over the files, not a copy)."""
    catalog.create_view(models.staging(source), name)
    return spark.table(name)


def build_fact_observations(spark: SparkSession, staged: DataFrame, dimension: DataFrame, fact_path: str,
                            ranges: YearRanges = DEFAULT_YEAR_RANGES, table_name: str | None = None,
                            namespace: str | None = None) -> DataFrame:
    """Join staging to the dimension and rebuild the fact table by year ranges, optionally named."""
    catalog.write_fact(models.fact(staged, dimension), fact_path, ranges)
    _named(spark, fact_path, table_name, namespace)
    return catalog.scan_fact(spark, fact_path).select(*FACT_COLUMNS)


def build_models(spark: SparkSession, source: DataFrame, lookup: DataFrame, dimension_path: str, fact_path: str,
                 ranges: YearRanges = DEFAULT_YEAR_RANGES, namespace: str | None = None) -> DataFrame:
    """Build the staging view, the country dimension and the fact from a source table.

    Dimension and fact are rebuilt in full, and registered by name where a ``namespace`` is
    given.  Returns a report with one row per model: model, kind, row_count and, for the fact,
    the number of year partitions that hold rows.
    """
    staged = build_staging_view(spark, source)
    dimension_name, fact_name = ("population_density", "fact_observations")
    dim, _ = build_country_dimension(spark, lookup, dimension_path, dimension_name if namespace else None, namespace)
    build_fact_observations(spark, staged, dim, fact_path, ranges, fact_name if namespace else None, namespace)

    def counted(df: DataFrame, model: str, kind: str, partitions=F.lit(None).cast("bigint")) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count"), partitions.alias("partitions")).select(
            F.lit(model).alias("model"), F.lit(kind).alias("kind"), "row_count", "partitions")

    return counted(staged, catalog.STAGING_VIEW, "view").unionByName(counted(dim, dimension_name, "table")).unionByName(
        counted(catalog.scan_fact(spark, fact_path), fact_name, "table", F.count_distinct(PARTITION_COLUMN)))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--seed", required=True)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--source", help="source table, as namespace.table")
    source.add_argument("--lake", help="lake folder, where no table is registered")
    parser.add_argument("--dimension", required=True)
    parser.add_argument("--fact", required=True)
    parser.add_argument("--namespace", default=None, help="register dimension and fact under this namespace")
    parser.add_argument("--year-start", type=int, default=DEFAULT_YEAR_RANGES.start)
    parser.add_argument("--year-end", type=int, default=DEFAULT_YEAR_RANGES.end, help="first year beyond the ranges")
    parser.add_argument("--year-step", type=int, default=DEFAULT_YEAR_RANGES.step)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = get_or_create("emberlake-models", args.master)
    lookup = read_seed(spark, args.seed, False)
    for row in models.repeated_locations(lookup).collect():
        print(f"location {row['location']!r} occurs {row['rows']} times")
    rows = spark.table(args.source) if args.source else lake.read(spark, args.lake)
    ranges = YearRanges(args.year_start, args.year_end, args.year_step)
    for row in build_models(spark, rows, lookup, args.dimension, args.fact, ranges, args.namespace).collect():
        print(f"{row['kind']} {row['model']}: {row['row_count']} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
