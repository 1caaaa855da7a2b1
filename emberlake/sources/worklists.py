"""Work lists: which years and countries to fetch, one entry per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.paths import DEFAULT_ARCHIVE_BASE, archive_url, landing_path


def trim_space(c: Column | str) -> Column:
    """Strip surrounding white space of any kind (spaces, tabs, line ends)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def read_list(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read a one-entry-per-line text file as a single string column."""
    return spark.read.text(path).select(F.col("value").alias(column))


def entries(df: DataFrame, column: str) -> DataFrame:
    """Trimmed, non-empty entries of one work-list column."""
    return df.select(trim_space(column).alias(column)).where(F.col(column) != "")


def pairs(years: DataFrame, countries: DataFrame, year_column: str = "year_entry",
          country_column: str = "country_entry") -> DataFrame:
    """Every (year, country) pair of the two lists; year as int, country as typed.

    The product of the two lists is the work to do; Spark chooses how to form it.
    """
    y = entries(years, year_column).select(F.col(year_column).try_cast("int").alias("year"))
    c = entries(countries, country_column).select(F.col(country_column).alias("country"))
    return y.crossJoin(c).select("year", "country")


def manifest(years: DataFrame, countries: DataFrame, base: str = DEFAULT_ARCHIVE_BASE,
             year_column: str = "year_entry", country_column: str = "country_entry") -> DataFrame:
    """One archive URL and landing path per (year, country) pair."""
    return pairs(years, countries, year_column, country_column).select(
        "year",
        "country",
        archive_url(base, F.col("year"), F.col("country")).alias("url"),
        landing_path(F.col("year"), F.col("country")).alias("landing_path"),
    )
