"""Data-quality checks: duplicates, reconciliation, lookup issues and unmatched names.

Checks only report; no check removes or alters a row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.functions.labels import country_name
from emberlake.functions.time import is_clean_time
from emberlake.operators.bounded import broadcast_if_small
from emberlake.schemas import RAW_COLUMNS

REPEATED_LOCATION = "repeated_location"
ZERO_LAND_AREA = "zero_land_area"
UNTRIMMED_NAME = "untrimmed_name"


def row_copies(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each distinct row (NULLs equal to NULLs) with its number of ``copies``."""
    return raw.groupBy(*(columns or RAW_COLUMNS)).agg(F.count(F.lit(1)).alias("copies"))


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that occur at least twice, with their number of copies."""
    return row_copies(raw).where(F.col("copies") > 1)


def lookup_matches(lookup: DataFrame) -> DataFrame:
    """Number of lookup rows per exact location string (lookup-sized, broadcast when small)."""
    return broadcast_if_small(lookup.groupBy("location").agg(F.count(F.lit(1)).alias("lookup_rows")))


def data_quality_report(raw: DataFrame, lookup: DataFrame,
                        extra_aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Per raw country name: raw, rejected, null-type, repeated, unmatched and fact rows.

    Distinct rows are counted once per (row, copies) group, so the whole report costs
    one shuffle on the full row followed by a per-country aggregate of distinct rows.
    """
    clean = is_clean_time("acq_date", "acq_time")
    per_country = row_copies(raw).groupBy("country").agg(
        F.sum("copies").alias("raw_rows"),
        F.sum(F.when(~clean, F.col("copies")).otherwise(0)).alias("rejected_rows"),
        F.sum(F.when(F.col("type").isNull(), F.col("copies")).otherwise(0)).alias("null_type_rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("duplicate_rows"),
    )
    matches = lookup_matches(lookup)
    joined = per_country.join(matches, country_name("country", extra_aliases) == matches["location"], "left")
    clean_rows = F.col("raw_rows") - F.col("rejected_rows")
    lookup_rows = F.coalesce(F.col("lookup_rows"), F.lit(0))
    return joined.select(
        "country",
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        F.col("rejected_rows").cast("bigint").alias("rejected_rows"),
        F.col("null_type_rows").cast("bigint").alias("null_type_rows"),
        F.col("duplicate_rows").cast("bigint").alias("duplicate_rows"),
        F.when(lookup_rows == 0, clean_rows).otherwise(0).cast("bigint").alias("unmatched_rows"),
        (clean_rows * lookup_rows).cast("bigint").alias("fact_rows"),
    )


def lookup_quality_check(lookup: DataFrame) -> DataFrame:
    """One row per (location, issue): repeated location, zero land area, untrimmed name."""
    repeated = (
        lookup.groupBy("location").agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select("location", F.lit(REPEATED_LOCATION).alias("issue"), "row_count")
    )

    def flagged(condition, issue):
        return (
            lookup.where(condition).groupBy("location").agg(F.count(F.lit(1)).alias("row_count"))
            .select("location", F.lit(issue).alias("issue"), "row_count")
        )

    zero = flagged(F.col("land_area_km2") <= 0, ZERO_LAND_AREA)
    untrimmed = flagged(F.col("location").rlike(r"^\s|\s$"), UNTRIMMED_NAME)
    return repeated.unionByName(zero).unionByName(untrimmed)


def unmatched_countries(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Staged names matching no lookup location: rows, first and last year."""
    locations = broadcast_if_small(lookup.select("location").distinct())
    return (
        staged.join(locations, staged["country"] == locations["location"], "left_anti")
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("staged_rows"),
            F.min("acq_year").alias("first_year"),
            F.max("acq_year").alias("last_year"),
        )
    )


def country_names(raw: DataFrame, lookup: DataFrame, extra_aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Each distinct raw country with its staging name, lookup match and raw row count."""
    counts = raw.groupBy("country").agg(F.count(F.lit(1)).alias("row_count"))
    named = counts.select("country", country_name("country", extra_aliases).alias("country_name"), "row_count")
    locations = broadcast_if_small(lookup.select(F.col("location").alias("_loc")).distinct())
    return named.join(locations, named["country_name"] == locations["_loc"], "left").select(
        "country", "country_name", F.col("_loc").isNotNull().alias("matched"), "row_count"
    )


def coverage(pairs: DataFrame, fact: DataFrame, extra_aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Fact rows per work-list (year, country) pair; 0 and has_data false where none."""
    counts = fact.groupBy("country", "acq_year").agg(F.count(F.lit(1)).alias("_n"))
    named = pairs.select("year", "country", country_name("country", extra_aliases).alias("country_name"))
    joined = named.join(
        counts.withColumnRenamed("country", "_c"),
        (F.col("country_name") == F.col("_c")) & (F.col("year").cast("bigint") == F.col("acq_year")),
        "left",
    )
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return joined.select("year", "country", "country_name", n.alias("fact_rows"), (n > 0).alias("has_data"))
