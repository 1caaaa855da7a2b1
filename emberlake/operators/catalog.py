"""Catalog objects over stored data: external tables, views and rebuilt tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlake.operators.layout import DEFAULT_YEAR_RANGES, PARTITION_COLUMN, YearRanges
from emberlake.schemas import DIMENSION_COLUMNS, FACT_COLUMNS, LOOKUP_SCHEMA, STAGING_SCHEMA
from emberlake.session import shared_dir

EXTERNAL_TABLE = "observation_external"
STAGING_VIEW = "stg_observation_data"


# The stored fact: staging and dimension columns, then the text id of the year range.
FACT_TABLE_SCHEMA = T.StructType(
    STAGING_SCHEMA.fields
    + [LOOKUP_SCHEMA[c] for c in DIMENSION_COLUMNS]
    + [T.StructField(PARTITION_COLUMN, T.StringType(), True)]
)


class TableExists(RuntimeError):
    """Registering a name that already exists without asking to replace it."""


def qualified(name: str, namespace: str | None) -> str:
    return f"{namespace}.{name}" if namespace else name


def register_external_table(spark: SparkSession, path: str, name: str = EXTERNAL_TABLE,
                            namespace: str | None = None, replace: bool = False, fmt: str = "parquet") -> str:
    """Register the folder at ``path``, in format ``fmt``, as an unmanaged table; no data is copied.

    Partition columns are discovered from the folder names and their partitions are
    recovered; call ``recover_partitions`` again after each append.
    """
    if namespace and not spark.catalog.databaseExists(namespace):
        location = f"{shared_dir(spark)}/emberlake/catalog/{namespace}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    full = qualified(name, namespace)
    if spark.catalog.tableExists(full):
        if not replace:
            raise TableExists(f"table {full} already exists")
        spark.sql(f"DROP TABLE {full}")
    spark.catalog.createTable(full, path=path, source=fmt)
    recover_partitions(spark, full)
    return full


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Make partitions added since registration visible."""
    try:
        spark.catalog.recoverPartitions(table)
    except Exception as err:  # a table without partition columns has nothing to recover
        if "not partitioned" not in str(err).lower() and "NOT_A_PARTITIONED_TABLE" not in str(err):
            raise
    spark.catalog.refreshTable(table)


def create_view(df: DataFrame, name: str) -> str:
    """Expose ``df`` as a temporary view; the view stores a plan, not data."""
    df.createOrReplaceTempView(name)
    return name


def rebuild(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_within: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` in full with ``df``."""
    out = df.sortWithinPartitions(*partition_by, *sort_within) if (partition_by or sort_within) else df
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_fact(fact: DataFrame, path: str, ranges: YearRanges = DEFAULT_YEAR_RANGES) -> None:
    """Rebuild the fact table, one folder per acquisition-year range, rows clustered by year."""
    laid_out = fact.withColumn(PARTITION_COLUMN, ranges.partition_of("acq_year"))
    rebuild(laid_out.hint("rebalance", PARTITION_COLUMN), path, [PARTITION_COLUMN], ["acq_year", "country"])


def scan_fact(spark: SparkSession, path: str) -> DataFrame:
    """Every stored fact row, the range id read as text whatever the folder names look like."""
    return spark.read.schema(FACT_TABLE_SCHEMA).parquet(path)


def read_fact(spark: SparkSession, path: str, years: Sequence[int] | None,
              ranges: YearRanges = DEFAULT_YEAR_RANGES) -> DataFrame:
    """Read the fact through a mandatory, non-empty list of acquisition years.

    The years are turned into partition ids first, so only those folders are listed
    and scanned; the exact year filter then applies inside them.
    """
    if not years:
        raise ValueError("reading the fact requires a non-empty list of acquisition years")
    wanted = [int(y) for y in years]
    df = scan_fact(spark, path)
    return df.where(
        F.col(PARTITION_COLUMN).isin(ranges.partitions_for(wanted)) & F.col("acq_year").isin(wanted)
    ).select(*FACT_COLUMNS)


def refresh_fact_years(spark: SparkSession, fact_rows: DataFrame, path: str, years: Sequence[int],
                       staging_path: str, ranges: YearRanges = DEFAULT_YEAR_RANGES) -> None:
    """Replace the rows of ``years`` in the fact table, touching only their partitions.

    A partition shared with other years (the overflow range) keeps those years' rows.
    The replacement rows are first written to ``staging_path``, which cuts the lineage to
    the table being overwritten.  Each affected range partition is then replaced with a
    static-partition ``INSERT OVERWRITE`` through a temporary external table over the
    fact folder, so a partition left without rows is emptied too; other partitions'
    files are not touched.
    """
    wanted = [int(y) for y in years]
    ids = ranges.partitions_for(wanted)
    current = scan_fact(spark, path)
    kept = current.where(F.col(PARTITION_COLUMN).isin(ids) & ~F.col("acq_year").isin(wanted))
    fresh = fact_rows.where(F.col("acq_year").isin(wanted)).withColumn(
        PARTITION_COLUMN, ranges.partition_of("acq_year")
    )
    replacement = kept.select(*FACT_COLUMNS, PARTITION_COLUMN).unionByName(fresh.select(*FACT_COLUMNS, PARTITION_COLUMN))
    replacement.write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(staging_path)
    staged_view = f"emberlake_refresh_rows_{uuid.uuid4().hex[:12]}"
    table = f"emberlake_refresh_fact_{uuid.uuid4().hex[:12]}"
    scan_fact(spark, staging_path).createOrReplaceTempView(staged_view)
    columns = ", ".join(f"`{c}`" for c in FACT_COLUMNS)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FACT_TABLE_SCHEMA.fields)
    spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet PARTITIONED BY ({PARTITION_COLUMN}) LOCATION '{path}'")
    try:
        spark.catalog.recoverPartitions(table)
        for pid in ids:
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION ({PARTITION_COLUMN} = '{pid}') "
                f"SELECT /*+ REBALANCE(acq_year) */ {columns} FROM {staged_view} WHERE {PARTITION_COLUMN} = '{pid}' "
                f"SORT BY acq_year, country"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.dropTempView(staged_view)
