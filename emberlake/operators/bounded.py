"""Size checks that guard broadcasts and small driver-side results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lookup-sized inputs: a dimension of locations is a few hundred rows.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Upper bound on the text carried by a broadcast table (strings and binaries).
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
# Bytes counted per row for its fixed-width fields.
FIXED_ROW_BYTES = 64


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most limit + 1 rows."""
    return df.limit(limit + 1).count() <= limit


def require_at_most(df: DataFrame, limit: int, what: str) -> DataFrame:
    """Return ``df`` unchanged, or raise when it holds more than ``limit`` rows."""
    if not row_count_at_most(df, limit):
        raise ValueError(f"{what} holds more than {limit} rows")
    return df


def size_at_most(df: DataFrame, max_rows: int, max_bytes: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and at most about ``max_bytes``.

    One aggregate over at most max_rows + 1 rows counts them and sums the byte length
    of every string and binary column, plus a fixed allowance per row for the rest.
    """
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    sizes = [F.coalesce(F.sum(F.octet_length(F.col(c))), F.lit(0)) for c in text]
    total = sizes[0] if sizes else F.lit(0)
    for extra in sizes[1:]:
        total = total + extra
    row = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), total.alias("text_bytes")).first()
    return row["rows"] <= max_rows and row["text_bytes"] + row["rows"] * FIXED_ROW_BYTES <= max_bytes


def broadcast_if_small(df: DataFrame, limit: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its rows and bytes are proven within bounds.

    Otherwise the plan is left to the optimizer (a shuffle join, with adaptive
    execution re-planning at run time and splitting skewed partitions).
    """
    return F.broadcast(df) if size_at_most(df, limit, max_bytes) else df
