"""Small invented inputs for the tests; every row here is made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from emberlake.schemas import LOOKUP_SCHEMA, RAW_CSV_COLUMNS, RAW_SCHEMA

# Invented raw detections covering the edge cases: repeats, leap day, zero-padded
# times, first and last minute of a year, both aliases, NULL and unknown type codes,
# a NULL scan, an unmatched underscored name and an invalid time.
GOLDEN_CSV = """\
country,latitude,longitude,brightness,scan,track,acq_date,acq_time,satellite,instrument,confidence,version,bright_t31,frp,daynight,type
United_States,40.5,-120.5,310.0,1.0,1.0,2020-02-29,0007,Terra,MODIS,80,6.25,290.0,10.0,N,0
United_States,40.5,-120.5,310.0,1.0,1.0,2020-02-29,0007,Terra,MODIS,80,6.25,290.0,10.0,N,0
United_States,19.5,-155.25,400.0,2.0,1.5,2020-12-31,2359,Aqua,MODIS,100,6.25,300.0,250.0,N,1
United_States,41.0,-121.0,330.0,1.5,1.0,2021-01-01,0000,Terra,MODIS,55,6.25,285.0,20.0,N,0
Russian_Federation,61.0,73.0,305.5,1.25,1.0,2022-07-15,0930,Aqua,MODIS,0,6.25,280.0,5.0,D,2
Russian_Federation,70.0,60.0,320.0,4.0,2.0,2023-06-01,1200,Terra,MODIS,60,6.25,275.0,30.0,D,3
Canada,55.0,-110.0,315.0,1.0,1.0,2023-08-01,1845,Aqua,MODIS,70,6.25,288.0,12.0,D,
Canada,56.0,-111.0,325.0,,1.0,2023-08-02,1900,Aqua,MODIS,70,6.25,289.0,14.0,D,9
South_Africa,-26.0,28.0,312.0,1.0,1.0,2021-09-09,1100,Terra,MODIS,65,6.25,295.0,8.0,D,0
Canada,57.0,-112.0,318.0,1.0,1.0,2023-08-03,2460,Terra,MODIS,50,6.25,287.0,9.0,N,0
"""

# Invented lookup rows: an aggregate row, a 64-bit population, a quoted comma.
GOLDEN_LOOKUP_CSV = (
    "location,density_km2,density_mi2,population,land_area_km2,land_area_mi2\r\n"
    "World,50,130,8000000000,160000000,61776000\r\n"
    "United States,40,104,320000000,8000000,3088800\r\n"
    "Russia,8.5,22,136000000,16000000,6177600\r\n"
    "Canada,4,10,36000000,9000000,3474900\r\n"
    "South Africa,50,130,60000000,1200000,463320\r\n"
    '"Isle, North and South(XX)",0.8,2.1,2,2.5,0.97\r\n'
)


def _convert(name: str, text: str):
    if text == "":
        return None
    t = RAW_SCHEMA[name].dataType.simpleString()
    if t == "double":
        return float(text)
    if t == "int":
        return int(text)
    if t == "date":
        return dt.date.fromisoformat(text)
    return text


def golden_rows() -> list[tuple]:
    lines = GOLDEN_CSV.strip().split("\n")
    header = lines[0].split(",")
    rows = []
    for line in lines[1:]:
        values = dict(zip(header, line.split(",")))
        rows.append(tuple(_convert(c, values[c]) for c in RAW_SCHEMA.fieldNames()))
    return rows


def golden_raw(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(golden_rows(), RAW_SCHEMA)


def golden_lookup(spark: SparkSession) -> DataFrame:
    rows = []
    import csv
    import io

    for rec in csv.DictReader(io.StringIO(GOLDEN_LOOKUP_CSV)):
        rows.append((rec["location"], float(rec["density_km2"]), float(rec["density_mi2"]), int(rec["population"]),
                     float(rec["land_area_km2"]), float(rec["land_area_mi2"])))
    return spark.createDataFrame(rows, LOOKUP_SCHEMA)


def golden_files() -> dict[str, str]:
    """The golden rows split into landed files by country and year (header in canonical order)."""
    files: dict[str, list[str]] = {}
    lines = GOLDEN_CSV.strip().split("\n")
    header = lines[0].split(",")
    for line in lines[1:]:
        values = dict(zip(header, line.split(",")))
        key = f"country={values['country']}/modis_{values['acq_date'][:4]}_{values['country']}.csv"
        files.setdefault(key, []).append(",".join(values[c] for c in RAW_CSV_COLUMNS))
    return {k: ",".join(RAW_CSV_COLUMNS) + "\n" + "\n".join(v) + "\n" for k, v in files.items()}
