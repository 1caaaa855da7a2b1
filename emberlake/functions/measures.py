"""Physical measures: temperatures, pixel footprint and grid cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset between kelvin and degrees Celsius.
KELVIN_AT_ZERO_CELSIUS = 273.15
# Mean radius of the earth, taken as a sphere.
EARTH_RADIUS_KM = 6371.0088


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kelvin_to_celsius(kelvin: Column | str) -> Column:
    return _col(kelvin) - F.lit(KELVIN_AT_ZERO_CELSIUS)


def kelvin_to_fahrenheit(kelvin: Column | str) -> Column:
    """(K - 273.15) x 9 / 5 + 32, evaluated in that order."""
    return (_col(kelvin) - F.lit(KELVIN_AT_ZERO_CELSIUS)) * 9 / 5 + 32


def pixel_area(scan: Column | str, track: Column | str) -> Column:
    """Footprint of one pixel in km2: scan x track, NULL when either is NULL."""
    return _col(scan) * _col(track)


def grid_cell(latitude: Column | str, longitude: Column | str, cells_per_degree: int = 10) -> Column:
    """The grid cell holding a point, as a struct of floored scaled coordinates."""
    return F.struct(
        F.floor(_col(latitude) * float(cells_per_degree)).alias("lat_cell"),
        F.floor(_col(longitude) * float(cells_per_degree)).alias("lon_cell"),
    )
