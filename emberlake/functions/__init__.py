"""Column-to-column expressions used by every job: times, labels, measures and paths."""

from emberlake.functions.labels import (
    ALL_LABELS,
    DEFAULT_COUNTRY_ALIASES,
    TYPE_LABELS,
    UNKNOWN_LABEL,
    VEGETATION_FIRE,
    country_name,
    register_sql_functions,
    type_code,
    type_label,
)
from emberlake.functions.measures import grid_cell, kelvin_to_celsius, kelvin_to_fahrenheit, pixel_area
from emberlake.functions.time import acq_timestamp, hhmm_hour, hhmm_minute, is_clean_time, reject_reason, valid_hhmm

__all__ = [
    "ALL_LABELS", "DEFAULT_COUNTRY_ALIASES", "TYPE_LABELS", "UNKNOWN_LABEL", "VEGETATION_FIRE",
    "acq_timestamp", "country_name", "grid_cell", "hhmm_hour", "hhmm_minute", "is_clean_time",
    "kelvin_to_celsius", "kelvin_to_fahrenheit", "pixel_area", "register_sql_functions",
    "reject_reason", "type_code", "type_label", "valid_hhmm",
]
