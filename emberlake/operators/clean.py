"""Cleaning raw detections into lake rows, with a quarantine for bad times.

Everything is one projection over the raw rows: no grouping, no shuffle, no Python
worker.  Clean rows and rejected rows partition the input exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.functions.time import (
    INVALID_TIME,
    acq_timestamp,
    is_clean_time,
    reject_reason,
)
from emberlake.schemas import OBSERVATION_COLUMNS, RAW_COLUMNS

STRICT_RULES = ["null_type", "null_confidence", "invalid_time"]


def clean_observations(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Rows whose time is valid, with the UTC timestamp replacing date and HHMM time.

    ``extra`` columns of the raw rows (such as the source file) are carried along.
    """
    cols = [acq_timestamp("acq_date", "acq_time").alias(c) if c == "acq_timestamp" else F.col(c)
            for c in OBSERVATION_COLUMNS]
    return raw.where(is_clean_time("acq_date", "acq_time")).select(*cols, *extra)


def rejected_observations(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Rows whose time cannot be assembled, unchanged, with ``reject_reason``."""
    return raw.where(~is_clean_time("acq_date", "acq_time")).select(
        *RAW_COLUMNS, reject_reason("acq_date", "acq_time").alias("reject_reason"), *extra
    )


def with_calendar(observations: DataFrame, day: bool = False) -> DataFrame:
    """Add the lake partition keys ``year`` and ``month`` (and ``day`` on request)."""
    extra = {"year": F.year("acq_timestamp"), "month": F.month("acq_timestamp")}
    if day:
        extra["day"] = F.dayofmonth("acq_timestamp")
    return observations.withColumns(extra)


def strict_violations(raw: DataFrame) -> DataFrame:
    """Rows breaking each strict rule, in one aggregate pass; every rule has a row."""
    counts = raw.agg(
        F.count_if(F.col("type").isNull()).alias("null_type"),
        F.count_if(F.col("confidence").isNull()).alias("null_confidence"),
        F.count_if(~is_clean_time("acq_date", "acq_time")).alias(INVALID_TIME),
    )
    stack = ", ".join(f"'{r}', {r}" for r in STRICT_RULES)
    return counts.selectExpr(f"stack({len(STRICT_RULES)}, {stack}) as (rule, violations)").select(
        "rule", F.col("violations").cast("bigint")
    )


def fail_on_violation(raw: DataFrame) -> DataFrame:
    """Raw rows that raise an error when any strict rule is broken.

    The check rides along the write itself, so a strict run reads its input once; a
    failing task aborts the write job and the commit protocol keeps the table as it was.
    """
    broken = (
        F.when(F.col("type").isNull(), F.lit("null_type"))
        .when(F.col("confidence").isNull(), F.lit("null_confidence"))
        .when(~is_clean_time("acq_date", "acq_time"), F.lit(INVALID_TIME))
    )
    guard = F.when(broken.isNotNull(), F.raise_error(F.concat(F.lit("strict cleaning refused a row: "), broken)))
    return raw.where(guard.isNull())
