"""Declared schemas of every table the pipeline reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw CSV columns in the canonical header order; `country` comes from the folder name.
RAW_CSV_COLUMNS = [
    "latitude", "longitude", "brightness", "scan", "track", "acq_date", "acq_time",
    "satellite", "instrument", "confidence", "version", "bright_t31", "frp", "daynight", "type",
]
CANONICAL_HEADER = ",".join(RAW_CSV_COLUMNS)

DOUBLE_COLUMNS = ["latitude", "longitude", "brightness", "scan", "track", "version", "bright_t31", "frp"]
INTEGER_COLUMNS = ["acq_time", "confidence", "type"]
DATE_COLUMNS = ["acq_date"]
STRING_COLUMNS = ["satellite", "instrument", "daynight"]


def _type_of(name: str) -> T.DataType:
    if name in DOUBLE_COLUMNS:
        return T.DoubleType()
    if name in INTEGER_COLUMNS:
        return T.IntegerType()
    if name in DATE_COLUMNS:
        return T.DateType()
    return T.StringType()


RAW_SCHEMA = T.StructType(
    [T.StructField(c, _type_of(c), True) for c in RAW_CSV_COLUMNS]
    + [T.StructField("country", T.StringType(), True)]
)
RAW_COLUMNS = RAW_SCHEMA.fieldNames()

# Clean observation columns, in lake order (before the partition columns).
OBSERVATION_COLUMNS = [
    "latitude", "longitude", "brightness", "scan", "track", "acq_timestamp", "satellite", "instrument",
    "confidence", "version", "bright_t31", "frp", "daynight", "type", "country",
]
OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField(c, T.TimestampType() if c == "acq_timestamp" else RAW_SCHEMA[c].dataType, True)
        for c in OBSERVATION_COLUMNS
    ]
)
PARTITION_COLUMNS = ["year", "month"]
LAKE_SCHEMA = T.StructType(
    OBSERVATION_SCHEMA.fields + [T.StructField(c, T.IntegerType(), True) for c in PARTITION_COLUMNS]
)
LAKE_COLUMNS = LAKE_SCHEMA.fieldNames()

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType(), True),
        T.StructField("density_km2", T.DoubleType(), True),
        T.StructField("density_mi2", T.DoubleType(), True),
        T.StructField("population", T.LongType(), True),
        T.StructField("land_area_km2", T.DoubleType(), True),
        T.StructField("land_area_mi2", T.DoubleType(), True),
    ]
)
LOOKUP_COLUMNS = LOOKUP_SCHEMA.fieldNames()
DIMENSION_COLUMNS = ["location", "land_area_km2"]

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("acq_timestamp", T.TimestampType(), True),
        T.StructField("acq_year", T.LongType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("observation_type", T.LongType(), True),
        T.StructField("observation_type_description", T.StringType(), True),
        T.StructField("brightness_kelvin", T.DoubleType(), True),
        T.StructField("area_km2", T.DoubleType(), True),
    ]
)
STAGING_COLUMNS = STAGING_SCHEMA.fieldNames()
FACT_COLUMNS = STAGING_COLUMNS + DIMENSION_COLUMNS

LANDED_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("modified_at", T.TimestampType(), True),
        T.StructField("content", T.StringType(), True),
    ]
)
