"""Acquisition time: HHMM integers split into hour and minute, and UTC timestamps.

An HHMM value is valid when it lies in 0..2359 and its minute part is at most 59.
Invalid values are never rolled into the next hour or day: 2400 and 1260 are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_DATE = "missing_date"
MISSING_TIME = "missing_time"
INVALID_TIME = "invalid_time"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hhmm_hour(hhmm: Column | str) -> Column:
    """Quotient of HHMM by 100, truncated toward zero (-1 gives 0, 12345 gives 123)."""
    c = _col(hhmm)
    return ((c - c % 100) / 100).cast("int")


def hhmm_minute(hhmm: Column | str) -> Column:
    """Remainder of HHMM by 100 with the sign of the dividend (-1 gives -1)."""
    return (_col(hhmm) % 100).cast("int")


def valid_hhmm(hhmm: Column | str) -> Column:
    """True for 0..2359 with minute at most 59; NULL for NULL."""
    c = _col(hhmm)
    return c.between(0, 2359) & (c % 100 <= 59)


def is_clean_time(acq_date: Column | str, acq_time: Column | str) -> Column:
    """True when a timestamp can be assembled: both parts present and the time valid."""
    d, t = _col(acq_date), _col(acq_time)
    return d.isNotNull() & t.isNotNull() & F.coalesce(valid_hhmm(t), F.lit(False))


def acq_timestamp(acq_date: Column | str, acq_time: Column | str) -> Column:
    """UTC timestamp of the date at HH:MM:00; NULL when the parts are missing or invalid."""
    d, t = _col(acq_date), _col(acq_time)
    return F.when(
        is_clean_time(d, t),
        F.make_timestamp(
            F.year(d), F.month(d), F.dayofmonth(d), hhmm_hour(t), hhmm_minute(t), F.lit(0), F.lit("UTC")
        ),
    )


def reject_reason(acq_date: Column | str, acq_time: Column | str) -> Column:
    """Why a row cannot get a timestamp, or NULL when it can."""
    d, t = _col(acq_date), _col(acq_time)
    return (
        F.when(d.isNull(), F.lit(MISSING_DATE))
        .when(t.isNull(), F.lit(MISSING_TIME))
        .when(~valid_hhmm(t), F.lit(INVALID_TIME))
    )
