"""Names and paths of landed files and archive entries.

Landed files sit at ``country=<name>/modis_<year>_<name>[_<batch>].csv``; the archive
keeps one file per year at ``<base>/<year>/modis_<year>_<name>.csv``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ARCHIVE_BASE = "file:///archive/modis"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _text(v) -> Column:
    return v.cast("string") if isinstance(v, Column) else F.lit(str(v))


def file_name(path: Column | str) -> Column:
    """The text after the last '/'."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def is_data_file(path: Column | str) -> Column:
    """A CSV data file: the name ends in '.csv' and starts with neither '_' nor '.'."""
    name = file_name(path)
    return name.endswith(".csv") & ~name.startswith("_") & ~name.startswith(".")


def folder_country(path: Column | str) -> Column:
    """The folder name after 'country=', NULL when the path has no such folder."""
    value = F.regexp_extract(_col(path), r"(?:^|/)country=([^/]*)/", 1)
    return F.when(value != "", value)


def file_year(path: Column | str) -> Column:
    """The four digits after 'modis_' at the start of the file name, as an integer."""
    return F.regexp_extract(file_name(path), r"^modis_(\d{4})", 1).try_cast("int")


def landing_path(year, country) -> Column:
    """country=<country>/modis_<year>_<country>.csv"""
    y, c = _text(year), _text(country)
    return F.concat(F.lit("country="), c, F.lit("/modis_"), y, F.lit("_"), c, F.lit(".csv"))


def archive_url(base: str, year, country) -> Column:
    """<base>/<year>/modis_<year>_<country>.csv"""
    y, c = _text(year), _text(country)
    return F.concat(F.lit(base.rstrip("/")), F.lit("/"), y, F.lit("/modis_"), y, F.lit("_"), c, F.lit(".csv"))


def decode_uri_path(uri: Column | str) -> Column:
    """Undo the percent-encoding of a file URI, keeping literal '+' signs."""
    return F.url_decode(F.replace(_col(uri), F.lit("+"), F.lit("%2B")))
