"""Incremental ingest: clean each newly landed file once and append it to the lake.

A stream of landed file paths (oldest first; no file content is read by the stream)
hands each micro-batch its list of new files, and the batch runs the same split-scan
transform as the batch job over exactly those files.  The stream's checkpoint records
which files are done, so a restart resumes where it stopped.  A run also skips files
that were recorded in the lake when it began, which keeps a replayed batch from appending
twice; within a run the stream hands out each file once, so later batches need not look again.
Runs stop once caught up (``availableNow``); there is no watermark and no state, so late
files land in the partitions of their acquisition month.

Running counts use the same path stream; their running totals live in a small table
with one version per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators import lake
from emberlake.operators.models import staging
from emberlake.operators.clean import clean_observations
from emberlake.plans.transform import loaded_files, transform_landing
from emberlake.session import configure
from emberlake.sources import csv_text
from emberlake.sources.landing import read_landed_lines

# A file older than this, relative to the newest one seen, would be ignored by the
# file source; landed files can arrive years after their acquisition, so keep all.
MAX_FILE_AGE = "36500d"
# The fixed schema of Spark's binary-file source; only `path` is selected, so no content is read.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# A micro-batch takes files of this size together, so that many small ones do not make many batches.
BATCH_BYTES = 1 << 30


def landed_path_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of newly landed CSV file URIs; the files themselves are not read.

    A micro-batch has ``max_files_per_trigger`` files at most or, without that, ``BATCH_BYTES``.
    """
    configure(spark)
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    stream = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .option("maxFileAge", MAX_FILE_AGE)
        .option(*limit)
        .load(landing_root)
    )
    return stream.select("path")


def run_ingest(spark: SparkSession, landing_root: str, lake_path: str, reject_path: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """Process every file not seen before, then stop."""
    loaded = None

    def batch(paths: DataFrame, _batch_id: int) -> None:
        nonlocal loaded
        # The batch's file list, not its data.
        uris = [row.path for row in paths.collect()]
        if uris:
            loaded = loaded or loaded_files(spark, lake_path, reject_path)
            transform_landing(spark, landing_root, lake_path, reject_path, record_source=True, skip_loaded=True,
                              files=uris, loaded=loaded)

    query = (
        landed_path_stream(spark, landing_root, max_files_per_trigger)
        .writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


COUNT_KEYS = ["country", "acq_year", "observation_type_description"]
BATCH_COLUMN = "batch_id"


def latest_counts(spark: SparkSession, counts_path: str, before: int | None = None) -> DataFrame | None:
    """The newest version of the running counts (older than ``before`` when given)."""
    try:
        versions = spark.read.parquet(counts_path)
    except Exception as err:
        if any(s in str(err) for s in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "does not exist")):
            return None
        raise
    if before is not None:
        versions = versions.where(F.col(BATCH_COLUMN) < before)
    newest = versions.agg(F.max(BATCH_COLUMN)).first()[0]
    if newest is None:
        return None
    return versions.where(F.col(BATCH_COLUMN) == newest).drop(BATCH_COLUMN)


def run_type_counts(spark: SparkSession, landing_root: str, counts_path: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Keep running counts per country, year and label over the stream of landed files.

    Each micro-batch split-scans its new files, counts their staged rows, adds the
    counts of the previous version and writes the result as version ``batch_id``
    (replacing only that version, so a replayed batch writes the same rows again).
    The stream's checkpoint carries the file progress across restarts; the counts table
    holds one small version per batch.
    """

    def batch(paths: DataFrame, batch_id: int) -> None:
        uris = [row.path for row in paths.collect()]
        if not uris:
            return
        lines, headers = read_landed_lines(spark, landing_root, files=uris)
        staged = staging(clean_observations(csv_text.split_scan_rows(lines, headers)))
        counts = staged.groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("detections"))
        previous = latest_counts(spark, counts_path, before=batch_id)
        if previous is not None:
            counts = counts.unionByName(previous)
        merged = counts.groupBy(*COUNT_KEYS).agg(F.sum("detections").cast("bigint").alias("detections"))
        (
            merged.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            .repartition(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(counts_path)
        )

    query = (
        landed_path_stream(spark, landing_root, max_files_per_trigger)
        .writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """The ingested lake without its bookkeeping column."""
    return lake.read(spark, lake_path).drop(lake.SOURCE_FILE)
