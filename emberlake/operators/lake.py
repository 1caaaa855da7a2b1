"""The lake: clean observations as Parquet, partitioned by year and month.

Appends are shuffled once by (year, month) with a rebalance hint, so each month gets
few files while adaptive execution still splits an oversized month across tasks.
Files are zstd-compressed Parquet, writer version 2, millisecond UTC timestamps.

Rows may carry the number of the load that brought them.  A later change then keeps the rows it
replaces in a history table beside the lake, so the lake can be read as it stood after any load.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlake.schemas import LAKE_COLUMNS, LAKE_SCHEMA, PARTITION_COLUMNS
from emberlake.session import configure, new_work_dir

# Writer options of every lake file; callers may add or override entries.
DEFAULT_WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
}
LOAD_ID = "load_id"
SOURCE_FILE = "source_file"
# In the history table: the change that took a row out of the lake.
REPLACED_BY = "replaced_by"


class SchemaMismatch(ValueError):
    """A batch whose columns do not match the lake table's schema."""


def writer_options(extra: Mapping[str, str] | None = None) -> dict[str, str]:
    merged = dict(DEFAULT_WRITER_OPTIONS)
    merged.update({k: str(v) for k, v in (extra or {}).items()})
    return merged


def lake_rows(observations: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Observations with year and month, in lake column order, plus any extra columns."""
    cols = [c for c in LAKE_COLUMNS if c not in observations.columns]
    if cols == PARTITION_COLUMNS:
        observations = observations.withColumns(
            {"year": F.year("acq_timestamp"), "month": F.month("acq_timestamp")}
        )
    return observations.select(*LAKE_COLUMNS, *extra_columns)


def append(rows: DataFrame, path: str, options: Mapping[str, str] | None = None,
           sort_by_country: bool = False, rebalance: bool = True, fmt: str = "parquet",
           mode: str = "append") -> None:
    """Append lake rows to ``path``, partitioned by year then month.

    ``sort_by_country`` orders rows by country and acquisition time inside every file.
    ``fmt`` may name any installed table format (``delta`` where available).
    """
    configure(rows.sparkSession)
    df = rows
    if rebalance:
        df = df.hint("rebalance", *PARTITION_COLUMNS)
    if sort_by_country:
        df = df.sortWithinPartitions(*PARTITION_COLUMNS, "country", "acq_timestamp")
    (
        df.write.format(fmt)
        .options(**writer_options(options))
        .partitionBy(*PARTITION_COLUMNS)
        .mode(mode)
        .save(path)
    )


def read(spark: SparkSession, path: str, as_of: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Read the lake in its format; with ``as_of``, as it stood after that load.

    Rows without a load number count as there from the start.
    """
    configure(spark)
    df = spark.read.format(fmt).load(path)
    if as_of is not None:
        if LOAD_ID not in df.columns:
            raise ValueError("this lake has no load numbers")
        df = df.where(_load() <= int(as_of)).unionByName(_replaced(spark, path, int(as_of)), allowMissingColumns=True)
    return df


def _load() -> Column:
    return F.coalesce(F.col(LOAD_ID), F.lit(0))


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether ``path`` holds a table with data files."""
    try:
        spark.read.format(fmt).load(path).schema
    except Exception as err:
        if any(s in str(err) for s in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "does not exist")):
            return False
        raise
    return True


def last_change(spark: SparkSession, path: str) -> int:
    """The number of the newest load or other change of the lake; 0 without any."""
    known = [spark.read.parquet(path).agg(F.max(_load())).first()[0]]
    if table_exists(spark, f"{path}_changes"):
        known.append(spark.read.parquet(f"{path}_changes").agg(F.max(LOAD_ID)).first()[0])
    return max(n or 0 for n in known)


def _replaced(spark: SparkSession, path: str, as_of: int) -> DataFrame:
    """Rows that the lake held after a load and lost since.  Changes that were not completed do not count."""
    if not table_exists(spark, f"{path}_history"):
        return spark.read.parquet(path).limit(0)
    rows = spark.read.parquet(f"{path}_history").where((_load() <= as_of) & (F.col(REPLACED_BY) > as_of))
    return rows.where(F.col(REPLACED_BY) <= last_change(spark, path)).drop(REPLACED_BY)


def copy_records(spark: SparkSession, path: str, copy: str) -> None:
    """Copy the replaced rows and the list of changes kept beside one lake to another that continues it."""
    if table_exists(spark, f"{path}_history"):
        spark.read.parquet(f"{path}_history").write.options(**writer_options()).partitionBy(REPLACED_BY).parquet(f"{copy}_history")
    if table_exists(spark, f"{path}_changes"):
        spark.read.parquet(f"{path}_changes").write.parquet(f"{copy}_changes")


def change_months(spark: SparkSession, path: str, months: Iterable[tuple[int, int]],
                  split: Callable[[DataFrame], tuple[DataFrame, DataFrame]], added: DataFrame) -> None:
    """Take rows out of some (year, month) partitions of the lake and put others in.

    ``split`` divides the partitions' rows into those that stay and those that go.  Only these partitions are read and rewritten, and their
    new content is complete in a work folder before the lake changes.  In a lake with load
    numbers the change gets the next one: it is stamped on the added rows, and the rows taken
    out go to the history table.
    """
    months = sorted(set(months))
    current = read(spark, path).where((F.col("year") * 100 + F.col("month")).isin([y * 100 + m for y, m in months]))
    stays, gone = split(current)
    numbered = LOAD_ID in current.columns
    if numbered:
        change = last_change(spark, path) + 1
        added = stamp_load(added, change)
        gone.write.options(**writer_options()).mode("overwrite").parquet(f"{path}_history/{REPLACED_BY}={change}")
    staged = new_work_dir(spark, "changed-months")
    append(stays.unionByName(added, allowMissingColumns=True), staged)
    if table_exists(spark, staged):
        rows = spark.read.parquet(staged)
        # The staged files hold one month each, so the rows need not be grouped again.
        append(rows, path, {"partitionOverwriteMode": "dynamic"}, rebalance=False, mode="overwrite")
        months = [m for m in months if m not in {tuple(r) for r in rows.select("year", "month").distinct().collect()}]
    for year, month in months:
        # Spark replaces only partitions that have rows, so one left without any is written by itself.
        current.limit(0).drop(*PARTITION_COLUMNS).write.options(**writer_options()).mode("overwrite").parquet(f"{path}/year={year}/month={month}")
    if numbered:
        spark.range(1).select(F.lit(change).alias(LOAD_ID)).write.mode("append").parquet(f"{path}_changes")


def restore(spark: SparkSession, path: str, version: int) -> None:
    """Bring the lake back to how it stood after a load, as a change of its own.

    Later rows leave and replaced ones return; every earlier version stays readable.
    """
    current, back = read(spark, path), _replaced(spark, path, version)
    if LOAD_ID not in current.columns:
        raise ValueError("this lake has no load numbers")
    newer = _load() > version
    touched = current.where(newer).select("year", "month").unionByName(back.select("year", "month")).distinct()
    months = [(r["year"], r["month"]) for r in touched.collect()]
    if months:
        change_months(spark, path, months, lambda rows: (rows.where(~newer), rows.where(newer)), back)


def stamp_load(rows: DataFrame, load_id: int) -> DataFrame:
    """Mark every row with the number of the load that appends it."""
    return rows.withColumn(LOAD_ID, F.lit(int(load_id)).cast("int"))


def check_schema(batch: DataFrame, table_schema: T.StructType = LAKE_SCHEMA) -> DataFrame:
    """Align ``batch`` to the table's column order, or raise naming every mismatch.

    Columns are matched by name; a missing, extra or differently typed column refuses
    the whole batch before anything is written.
    """
    have = {f.name: f.dataType for f in batch.schema.fields}
    want = {f.name: f.dataType for f in table_schema.fields}
    problems = []
    missing = [c for c in want if c not in have]
    extra = [c for c in have if c not in want]
    if missing:
        problems.append(f"missing columns {missing}")
    if extra:
        problems.append(f"unexpected columns {extra}")
    for name, dtype in want.items():
        if name in have and have[name] != dtype:
            problems.append(f"column {name} is {have[name].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise SchemaMismatch("batch refused: " + "; ".join(problems))
    return batch.select(*table_schema.fieldNames())


def table_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema of the lake at ``path``, partition columns included."""
    return spark.read.parquet(path).schema


def append_checked(batch: DataFrame, path: str, options: Mapping[str, str] | None = None) -> None:
    """Append only when the batch matches the existing lake's schema."""
    aligned = check_schema(batch, table_schema(batch.sparkSession, path))
    append(aligned, path, options)


def inventory(spark: SparkSession, path: str) -> DataFrame:
    """Per (year, month): data files ending in '.parquet' and rows."""
    df = spark.read.parquet(path).select(*PARTITION_COLUMNS, F.col("_metadata.file_path").alias("file"))
    per_file = df.groupBy(*PARTITION_COLUMNS, "file").agg(F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy(*PARTITION_COLUMNS).agg(
        F.count_if(F.col("file").endswith(".parquet")).alias("files"),
        F.sum("rows").cast("bigint").alias("row_count"),
    )


def month_slice(spark: SparkSession, path: str, year: int, months: Sequence[int]) -> DataFrame:
    """Lake rows of the chosen months, selected on the partition columns (pruned at listing)."""
    return read(spark, path).where((F.col("year") == int(year)) & F.col("month").isin([int(m) for m in months]))


def freeze(spark: SparkSession, path: str, name: str) -> None:
    """Store the lake's present list of data files under a name; fails if the name is taken.

    The list comes from the file index (metadata only), one short row per file.
    """
    files = [(f,) for f in read(spark, path).inputFiles() if f.endswith(".parquet")]
    if not files:
        raise ValueError(f"no data files under {path}")
    spark.createDataFrame(files, "file string").coalesce(1).write.parquet(f"{path}_frozen/{name}")


def frozen_scan(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the lake's files as listed by ``freeze``, in any session; later appends stay invisible.

    The lake folder is the base path, so year and month still come from the directories.
    """
    files = [r["file"] for r in spark.read.parquet(f"{path}_frozen/{name}").collect()]
    return spark.read.option("basePath", path).parquet(*files)
