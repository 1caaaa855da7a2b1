"""Parse landed CSV files with each file's own header naming its fields.

Files whose header lists the columns in another order still parse correctly.  Fields
are split on commas; LF and CRLF line ends are accepted.  An empty or malformed field
becomes NULL and the row is kept; ``with_checks`` flags such lines as corrupt.

Two input shapes:

* whole files, one per row (``file_path``, ``content``): a table of landed files or
  ``landing.read_landed_files``.  A generator expands each file's lines inside the task
  that holds the file, which also gives line numbers.
* a line scan (``landing.read_landed_lines``) that Spark splits within large files,
  plus one header row per file, broadcast to the lines (``split_scan_rows``).

Either way the parse is one projection: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.paths import folder_country
from emberlake.schemas import (
    CANONICAL_HEADER,
    DATE_COLUMNS,
    DOUBLE_COLUMNS,
    INTEGER_COLUMNS,
    RAW_COLUMNS,
    RAW_CSV_COLUMNS,
)

# Text forms accepted for each field type.
DOUBLE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
LINE_BREAK = r"\r?\n"
EXPECTED_FIELDS = len(RAW_CSV_COLUMNS)


def header_line(content: Column | str = "content") -> Column:
    """The first line of a file, without its line end."""
    c = F.col(content) if isinstance(content, str) else content
    return F.regexp_extract(c, r"^([^\r\n]*)", 1)


def _position(name: str) -> str:
    return f"_pos_{name}"


def _typed(raw: Column, name: str) -> Column:
    """The typed value of a raw field; NULL when empty or not of the column's form."""
    if name in DOUBLE_COLUMNS:
        return F.when(raw.rlike(DOUBLE_PATTERN), raw.try_cast("double"))
    if name in INTEGER_COLUMNS:
        return F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("int"))
    if name in DATE_COLUMNS:
        return F.when(raw.rlike(DATE_PATTERN), F.try_to_date(raw, "yyyy-MM-dd"))
    return F.when(raw != "", raw)


def _malformed(raw: Column, name: str) -> Column:
    """True when a non-empty field does not parse as its column's type."""
    if name in DOUBLE_COLUMNS + INTEGER_COLUMNS + DATE_COLUMNS:
        return F.coalesce((raw != "") & _typed(raw, name).isNull(), F.lit(False))
    return F.lit(False)


def file_lines(files: DataFrame, keep: list[str] | None = None, data_only: bool = True) -> DataFrame:
    """One row per non-empty line after the header.

    Columns: the ``keep`` columns, ``file_path``, ``line_number`` (1-based, the header
    being line 1), ``line`` and, per raw column, the 1-based position its header gives
    it (0 when the header lacks it).  With ``data_only=False`` every line is kept,
    header and blank ones included, and ``is_data`` marks the data lines, so each file
    yields at least one row.
    """
    keep = [c for c in (keep or []) if c != "file_path"]
    header_fields = F.split(header_line("content"), ",", -1)
    positions = [F.array_position(header_fields, F.lit(c)).cast("int").alias(_position(c)) for c in RAW_CSV_COLUMNS]
    # Header positions are computed once per file, in a projection below the generator;
    # expressions listed beside a generator would be evaluated again for every line.
    per_file = files.select(*keep, "file_path", *positions, "content")
    exploded = per_file.select(
        *keep,
        "file_path",
        *[_position(c) for c in RAW_CSV_COLUMNS],
        F.posexplode(F.split(F.col("content"), LINE_BREAK, -1)).alias("_pos", "line"),
    )
    is_data = (F.col("_pos") >= 1) & (F.col("line") != "")
    numbered = exploded.withColumn("line_number", (F.col("_pos") + 1).cast("int"))
    if data_only:
        return numbered.where(is_data).drop("_pos")
    return numbered.withColumn("is_data", is_data).drop("_pos")


def _fields(lines: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    # Split in a projection of its own: once per line, not once for every use of a field.
    split = lines.withColumn("_fields", F.split(F.col("line"), ",", -1))
    return split, {c: F.get("_fields", F.col(_position(c)) - 1) for c in RAW_CSV_COLUMNS}


def parse_lines(lines: DataFrame, keep: list[str] | None = None, with_checks: bool = False) -> DataFrame:
    """Typed raw columns from ``file_lines`` output.

    Returns ``keep`` columns, the 15 raw CSV columns and ``country`` from the folder
    name; with ``with_checks`` also ``n_fields`` and ``corrupt`` (wrong field count or
    a malformed non-empty field).
    """
    keep = keep or []
    lines, raw = _fields(lines)
    typed = [_typed(raw[c], c).alias(c) for c in RAW_CSV_COLUMNS]
    extra = []
    if with_checks:
        malformed = [_malformed(raw[c], c) for c in RAW_CSV_COLUMNS]
        any_malformed = malformed[0]
        for m in malformed[1:]:
            any_malformed = any_malformed | m
        extra = [
            F.size("_fields").alias("n_fields"),
            ((F.size("_fields") != EXPECTED_FIELDS) | any_malformed).alias("corrupt"),
        ]
    return lines.select(*keep, *typed, folder_country("file_path").alias("country"), *extra)


def scan_files(files: DataFrame, keep: list[str] | None = None, with_checks: bool = False) -> DataFrame:
    """Raw rows of every line of every file given (file filtering is the caller's)."""
    keep = keep or []
    lines = file_lines(files, keep=keep)
    located = ["file_path", "line_number", "line"] if with_checks else []
    return parse_lines(lines, keep=keep + [c for c in located if c not in keep], with_checks=with_checks)


def raw_rows(files: DataFrame) -> DataFrame:
    """Raw rows with exactly the declared raw columns."""
    return scan_files(files).select(*RAW_COLUMNS)


def header_checks(files: DataFrame, strict: bool = False) -> DataFrame:
    """Per file: its header, whether it equals the canonical header, and whether it
    holds the 15 canonical names once each in any order.

    In strict mode the check raises on the first file whose names differ.
    """
    header = header_line("content")
    canonical_sorted = F.array_sort(F.array(*[F.lit(c) for c in RAW_CSV_COLUMNS]))
    same_names = F.array_sort(F.split(header, ",", -1)) == canonical_sorted
    if strict:
        message = F.concat(F.lit("header names differ in "), F.col("file_path"))
        same_names = F.when(~same_names, F.raise_error(message)).otherwise(same_names)
    return files.select(
        "file_path",
        header.alias("header"),
        (header == F.lit(CANONICAL_HEADER)).alias("same_order"),
        same_names.alias("same_names"),
    )


def header_positions(headers: DataFrame) -> DataFrame:
    """Per file: its header text and, per raw column, the 1-based position the header gives it."""
    fields = F.split(F.col("header"), ",", -1)
    return headers.select(
        "file_path", "header",
        *[F.array_position(fields, F.lit(c)).cast("int").alias(_position(c)) for c in RAW_CSV_COLUMNS],
    )


def split_scan_rows(lines: DataFrame, headers: DataFrame, keep: list[str] | None = None,
                    with_checks: bool = False) -> DataFrame:
    """Raw rows from a line-by-line scan (``landing.read_landed_lines``).

    Each line meets its file's header positions through a broadcast of one row per
    file (size-checked), so a large file is parsed by as many tasks as it has splits.
    The scan leaves out each file's first line only, so a repeated header line is data.
    """
    from emberlake.operators.bounded import broadcast_if_small

    positions = broadcast_if_small(header_positions(headers))
    joined = lines.join(positions, "file_path")
    data = joined.where(F.col("line") != "")
    keep = keep or []
    located = ["file_path", "line"] if with_checks else []
    return parse_lines(data, keep=keep + [c for c in located if c not in keep], with_checks=with_checks)
