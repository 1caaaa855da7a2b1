"""Session settings and the shared work folder.

Every job in this package assumes UTC: detections carry UTC dates and times, and
year and month partitions must not shift with the driver's zone.  Writers store
Parquet with zstd, format version 2 and millisecond timestamps.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings applied by configure(): UTC times and the lake's Parquet encoding.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MILLIS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Long lists of files and folders are looked up by this many tasks, not by one task for each entry.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job here relies on; returns the session."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply settings to a running session, connector options included.

    Storage connectors read Hadoop's configuration.  Spark copies ``spark.hadoop.*`` keys into
    it only at start; later it takes a session's keys as they are, so the prefix is dropped.
    """
    for key, value in settings.items():
        spark.conf.set(key.removeprefix("spark.hadoop."), value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.  Without it,
    a checkpoint folder already set on the SparkContext is used; only a local session
    with neither gets a fresh temporary folder of its own.
    """
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    context = _context(spark)
    if context is None:
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder shared by all executors")
    configured = context.getConf().get(CHECKPOINT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.conf.get("spark.master", "").startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="emberlake-")
    context.setCheckpointDir(folder)
    return context.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder for one run of a job."""
    path = f"{shared_dir(spark)}/emberlake/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path and not path.startswith("file:"):
        os.makedirs(os.path.dirname(path), exist_ok=True)
    return path


def get_or_create(app_name: str = "emberlake", master: str | None = None) -> SparkSession:
    """Build a session for the command-line entry points and apply ``configure``."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a derived table feeds several branches of one plan, so its inputs are
    scanned once; the checkpoint survives the loss of executors.
    """
    spark = df.sparkSession
    context = _context(spark)
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def parallelism(spark: SparkSession) -> int:
    """The cluster's default task parallelism."""
    context = _context(spark)
    if context is not None:
        return context.defaultParallelism
    return int(spark.conf.get("spark.default.parallelism", None) or spark.conf.get("spark.sql.shuffle.partitions"))


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None
