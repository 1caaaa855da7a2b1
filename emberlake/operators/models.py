"""Staging view, country dimension and fact: the reporting model over the lake.

The fact is staging joined to the dimension on ``country = location``, exact and
case-sensitive.  The dimension is a lookup-sized table; it is broadcast only after its
row count has been checked, so the large side is never shuffled for the join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.labels import country_name, type_code, type_label
from emberlake.functions.measures import pixel_area
from emberlake.operators.bounded import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from emberlake.schemas import DIMENSION_COLUMNS, FACT_COLUMNS, LOOKUP_COLUMNS, STAGING_COLUMNS


def staging(lake: DataFrame, extra_aliases: Mapping[str, str] | None = None) -> DataFrame:
    """The seven staging columns over lake rows (or clean observations)."""
    return lake.select(
        F.col("acq_timestamp").cast("timestamp").alias("acq_timestamp"),
        F.year("acq_timestamp").cast("bigint").alias("acq_year"),
        country_name("country", extra_aliases).alias("country"),
        type_code("type").alias("observation_type"),
        type_label("type").alias("observation_type_description"),
        F.col("brightness").alias("brightness_kelvin"),
        pixel_area("scan", "track").alias("area_km2"),
    )


def dimension(lookup: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Location and land area of every lookup row, plus any ``extra_columns``; nothing merged."""
    extra = [c for c in extra_columns if c not in DIMENSION_COLUMNS]
    unknown = [c for c in extra if c not in LOOKUP_COLUMNS]
    if unknown:
        raise ValueError(f"not lookup columns: {unknown}")
    return lookup.select(*DIMENSION_COLUMNS, *extra)


def wide_dimension(lookup: DataFrame) -> DataFrame:
    """All six lookup columns of every row."""
    return dimension(lookup, [c for c in LOOKUP_COLUMNS if c not in DIMENSION_COLUMNS]).select(*LOOKUP_COLUMNS)


def repeated_locations(lookup: DataFrame) -> DataFrame:
    """Locations that occur more than once; each would multiply its facts."""
    return lookup.groupBy("location").count().where(F.col("count") > 1).withColumnRenamed("count", "rows")


def fact(staged: DataFrame, dim: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Inner join of staging to the dimension; every matching dimension row gives a fact row."""
    d = broadcast_if_small(dim.select(*DIMENSION_COLUMNS), broadcast_rows)
    return staged.join(d, staged["country"] == d["location"], "inner").select(*FACT_COLUMNS)


def known_locations(lookup: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Distinct lookup locations, broadcast when proven small; for semi and anti joins."""
    return broadcast_if_small(lookup.select("location").distinct(), broadcast_rows)


def year_filter(years: Sequence[int] | None = None, first: int | None = None, last: int | None = None) -> Column:
    """Predicate on ``acq_year`` for a list of years or an inclusive range."""
    cond = F.lit(True)
    if years is not None:
        cond = cond & F.col("acq_year").isin([int(y) for y in years])
    if first is not None:
        cond = cond & (F.col("acq_year") >= int(first))
    if last is not None:
        cond = cond & (F.col("acq_year") <= int(last))
    return cond


__all__ = [
    "STAGING_COLUMNS", "dimension", "fact", "known_locations", "repeated_locations", "staging",
    "wide_dimension", "year_filter",
]
