"""Country lookup seed: one row per location with population, densities and land areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.schemas import LOOKUP_SCHEMA


def read_seed(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read the seed CSV with its declared types (no inference).

    The CSV reader handles CRLF line ends and quoted commas; names keep any
    surrounding white space, since the fact joins on them exactly.  In strict mode a field
    that does not fit its declared type fails the read instead of becoming NULL.
    """
    return spark.read.csv(
        path,
        header=True,
        schema=LOOKUP_SCHEMA,
        enforceSchema=False,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        mode="FAILFAST" if strict else "PERMISSIVE",
    )


def conform(lookup: DataFrame) -> DataFrame:
    """Select the six declared columns with their declared types."""
    return lookup.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LOOKUP_SCHEMA.fields])
