"""WARC archives of web pages and a Merkle audit of their replicas.

Every record is hashed.  Ordered ranges of byte offsets are the nodes of one tree per file:
a leaf range hashes its records' offsets and digests, and a node hashes its children.  The
audit compares the roots of two replicas and goes down only where hashes differ, so sound
files cost one comparison each and damage is located to the record.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
from collections.abc import Callable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.session import checkpointed

FILE_RECORDS = 5_000
RANGE_BYTES = 64 << 10
FANOUT = 16
# Ranges of 64 KiB under five levels of 16 cover files of 64 GiB.
LEVELS = 5

RECORD_SCHEMA = "file string, offset long, n_bytes long, page_id long, digest binary"


def record_of(page_id: Column, url: Column, html: Column, captured: dt.datetime) -> Column:
    """A resource record without its last line feed, which ends the line that holds it.

    A page without a url is named by its record's own identifier.
    """
    name = F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")))
    body = F.coalesce(html, F.lit(""))
    clean_url = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20]", "")
    date = captured.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return F.concat(
        F.lit(f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        F.when(clean_url != "", clean_url).otherwise(name), F.lit("\r\nWARC-Record-ID: <"), name, F.lit(">\r\n"),
        F.lit("Content-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"), body, F.lit("\r\n\r"))


def write_archive(pages: DataFrame, path: str, captured: dt.datetime, files: int | None = None,
                  copies: Sequence[str] = (), change: Callable[[DataFrame], DataFrame] = lambda pages: pages) -> None:
    """Write ``pages`` (page_id long, url, html string) as gzipped WARC files in a new folder.

    Null texts are empty.  Pages are spread over ``files`` files by page_id, 5,000 or so in
    each unless stated, and ordered inside them, so equal pages
    ``captured`` at the same time give equal archives.

    With ``copies``, each name gets an archive of its own in the folder ``copy=<name>``, and
    ``change`` filters or edits the pages of the copies, told apart by their column ``copy``.
    Pages are moved to their files once, however many copies there are.
    """
    files = files or max(1, -(-pages.count() // FILE_RECORDS))
    record = record_of(F.col("page_id"), F.col("url"), F.col("html"), captured).alias("value")
    placed, folders = pages.repartition(files, "page_id"), []
    if copies:
        placed, folders = change(placed.withColumn("copy", F.explode(F.array(*map(F.lit, copies))))), ["copy"]
    (placed.sortWithinPartitions(*folders, "page_id", "url", "html").select(record, *folders)
     .write.partitionBy(*folders).option("lineSep", "\n").option("compression", "gzip").text(path))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: file (its number), offset when unzipped, n_bytes, page_id and SHA-256.

    Bytes that are no sound record, up to the next record's start, are one row without page_id.
    """
    def run(batches):
        for batch in batches:
            for name, content in zip(batch["file"].to_pylist(), batch["content"]):
                rows = list(_records(gzip.decompress(content.as_buffer())))
                yield pa.RecordBatch.from_arrays([
                    pa.array([name] * len(rows), pa.string()), *(pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                    ["file", "offset", "n_bytes", "page_id", "digest"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    number = F.regexp_extract("path", r"part-(\d+)", 1)
    return files.select(number.alias("file"), "content").mapInArrow(run, RECORD_SCHEMA)


def _records(whole: bytes):
    data, at = memoryview(whole), 0
    while at < len(whole):
        end, page = _sound_record(whole, at)
        if end is None:
            end = whole.find(b"\r\n\r\nWARC/1.1\r\n", at)
            end, page = (end + 4 if end >= 0 else len(whole)), None
        yield at, end - at, page, hashlib.sha256(data[at:end]).digest()
        at = end


def _sound_record(data: bytes, at: int) -> tuple[int | None, int | None]:
    """The end and page_id of the record at ``at``; no end when its frame is damaged."""
    body = data.find(b"\r\n\r\n", at)
    if body < 0 or not data.startswith(b"WARC/1.1\r\n", at):
        return None, None
    fields = dict(line.split(b": ", 1) for line in data[at:body].split(b"\r\n")[1:] if b": " in line)
    size, page = fields.get(b"Content-Length", b""), fields.get(b"WARC-Record-ID", b"")[10:-1]
    if not size.isdigit() or data[body + 4 + int(size):body + 8 + int(size)] != b"\r\n\r\n":
        return None, None
    return body + 8 + int(size), int(page) if page.lstrip(b"-").isdigit() else None


def hash_trees(records: DataFrame) -> DataFrame:
    """The nodes of every file's tree: level (0 for ranges of records), file, node and hash.

    A node has at most 16 children and a range at most 64 KiB of record starts, so no group is
    large, whatever the size of the archive.
    """
    def joined(parts: Column) -> Column:
        return F.sha2(F.array_join(F.transform(F.array_sort(F.collect_list(parts)), lambda p: F.concat_ws(":", p["at"], p["hash"])), ","), 256)

    leaves = records.groupBy("file", F.floor(F.col("offset") / RANGE_BYTES).alias("node")).agg(
        joined(F.struct(F.col("offset").alias("at"), F.hex("digest").alias("hash"))).alias("hash"))
    levels = [leaves]
    for _ in range(LEVELS):
        levels.append(levels[-1].groupBy("file", F.floor(F.col("node") / FANOUT).alias("node")).agg(
            joined(F.struct(F.col("node").alias("at"), "hash")).alias("hash")))
    return reduce(DataFrame.unionByName, [nodes.withColumn("level", F.lit(level)) for level, nodes in enumerate(levels)])


def audit_replicas(records: DataFrame, replica: DataFrame) -> DataFrame:
    """Locate the differences between two archives' records (from ``read_records``).

    Returns one row per differing page: file, offset (in the first archive that has it),
    page_id and finding: ``changed`` (both have the page, with other bytes), ``missing`` or
    ``extra`` (only the first or the second has it, or has more copies of it).  A lost record
    shifts the offsets after it; records that only moved are not reported.  Bytes that are no
    sound record have no page_id and count together per file.  Equal archives give no rows.
    """
    records, replica = checkpointed(records), checkpointed(replica)
    trees = checkpointed(hash_trees(records).withColumn("side", F.lit(0)).unionByName(hash_trees(replica).withColumn("side", F.lit(1))))
    suspects = None
    for level in range(LEVELS, -1, -1):
        nodes = trees.where(F.col("level") == level)
        if suspects is not None:
            parents = suspects.select(F.col("file"), F.col("node").alias("parent"))
            nodes = nodes.withColumn("parent", F.floor(F.col("node") / FANOUT)).join(parents, ["file", "parent"], "left_semi")
        suspects = nodes.groupBy("file", "node").agg(F.count(F.lit(1)).alias("sides"), F.min("hash").alias("a"), F.max("hash").alias("b"))
        suspects = suspects.where((F.col("sides") < 2) | (F.col("a") != F.col("b"))).select("file", "node")
    suspects = checkpointed(suspects)

    def in_doubt(side: DataFrame, sign: int) -> DataFrame:
        ranged = side.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(suspects, ["file", "node"], "left_semi")
        return ranged.select("file", "offset", "page_id", "digest", F.lit(sign).alias("sign"))

    records_in_doubt = in_doubt(records, 1).unionByName(in_doubt(replica, -1))
    # Equal records cancel out wherever they stand.
    uneven = records_in_doubt.groupBy("file", "page_id", "digest").agg(
        F.sum("sign").alias("more"), F.min(F.struct((-F.col("sign")).alias("side"), "offset")).alias("at")).where("more != 0")
    pages = uneven.groupBy("file", "page_id").agg(F.min("at").alias("at"), F.max("more").alias("most"), F.min("more").alias("least"))
    finding = F.when(F.col("least") > 0, "missing").when(F.col("most") < 0, "extra").otherwise("changed")
    return pages.select("file", "at.offset", "page_id", finding.alias("finding"))
