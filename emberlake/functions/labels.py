"""Hot-spot type codes and labels, and country-name normalisation.

The label is read from the raw type code, not from the defaulted staging code: a NULL
type becomes code 0 but keeps the label 'unknown', and any code outside 0..3 keeps its
value and is labelled 'unknown'.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Labels of the MODIS hot-spot type codes 0 to 3; every other code is UNKNOWN_LABEL.
TYPE_LABELS = {
    0: "presumed vegetation fire",
    1: "active volcano",
    2: "other static land source",
    3: "offshore",
}
UNKNOWN_LABEL = "unknown"
ALL_LABELS = [*TYPE_LABELS.values(), UNKNOWN_LABEL]
VEGETATION_FIRE = TYPE_LABELS[0]

# Raw folder names that differ from the lookup's location names.
DEFAULT_COUNTRY_ALIASES = {
    "United_States": "United States",
    "Russian_Federation": "Russia",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def type_code(raw_type: Column | str) -> Column:
    """Staging code: the raw code as a 64-bit integer, 0 when missing or not a number."""
    return F.coalesce(_col(raw_type).try_cast("bigint"), F.lit(0).cast("bigint"))


def type_label(raw_type: Column | str) -> Column:
    """Label of the raw code; NULL and unlisted codes are 'unknown'."""
    code = _col(raw_type).try_cast("int")
    expr = None
    for value, label in TYPE_LABELS.items():
        expr = (F.when if expr is None else expr.when)(code == value, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_LABEL))


def country_aliases(extra: Mapping[str, str] | None = None) -> dict[str, str]:
    """The default aliases, extended or overridden by ``extra``."""
    merged = dict(DEFAULT_COUNTRY_ALIASES)
    merged.update(extra or {})
    return merged


def country_name(raw_country: Column | str, extra_aliases: Mapping[str, str] | None = None) -> Column:
    """Staging name: exact alias matches are replaced, every other name is kept as is."""
    c = _col(raw_country).try_cast("string")
    expr = None
    for raw, name in country_aliases(extra_aliases).items():
        expr = (F.when if expr is None else expr.when)(c == F.lit(raw), F.lit(name))
    return c if expr is None else expr.otherwise(c)


def underscore_aliases(names: list[str]) -> dict[str, str]:
    """Aliases that turn each underscored folder name into the same name with spaces."""
    return {n: n.replace("_", " ") for n in names}


def _sql_case(subject: str, pairs: Mapping, default: str, quote_keys: bool) -> str:
    def q(v):
        return "'" + str(v).replace("'", "''") + "'"

    whens = " ".join(f"WHEN {subject} = {q(k) if quote_keys else k} THEN {q(v)}" for k, v in pairs.items())
    return f"CASE {whens} ELSE {default} END"


def register_sql_functions(spark: SparkSession, extra_aliases: Mapping[str, str] | None = None) -> list[str]:
    """Register the three mappings as temporary SQL functions for SQL users.

    ``hot_spot_type_code(t)``, ``hot_spot_type_label(t)`` and ``country_name(c)``
    are SQL-bodied functions, so Catalyst inlines them with no Python involved.
    """
    label_case = _sql_case("try_cast(t AS INT)", TYPE_LABELS, f"'{UNKNOWN_LABEL}'", quote_keys=False)
    name_case = _sql_case("c", country_aliases(extra_aliases), "c", quote_keys=True)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION hot_spot_type_code(t INT) RETURNS BIGINT "
        "RETURN coalesce(try_cast(t AS BIGINT), 0)"
    )
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION hot_spot_type_label(t INT) RETURNS STRING RETURN {label_case}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION country_name(c STRING) RETURNS STRING RETURN {name_case}")
    return ["hot_spot_type_code", "hot_spot_type_label", "country_name"]


# Legacy one-letter satellite codes and the platform names they stand for.
SATELLITE_CODES = {"T": "Terra", "A": "Aqua"}


def satellite_name(raw_satellite: Column | str) -> Column:
    """Platform name: legacy 'T' and 'A' become 'Terra' and 'Aqua'; other values are kept."""
    c = _col(raw_satellite)
    expr = None
    for code, name in SATELLITE_CODES.items():
        expr = (F.when if expr is None else expr.when)(c == F.lit(code), F.lit(name))
    return expr.otherwise(c)
