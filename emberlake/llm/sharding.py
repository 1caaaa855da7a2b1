"""Shards under a byte limit by extendible hashing.

A document's hash decides its place.  The directory starts with as many hash bits as an even
spread needs, and only a bucket over the limit is split on one more bit, so a heavy bucket
does not make the others smaller.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.session import checkpointed

SHARD_BYTES = 64 << 20
# Bits beyond the starting depth that one pass over the documents measures.
PASS_BITS = 5
MOST_BITS = 62


def prefix(bits: int | Column) -> Column:
    """The first ``bits`` bits of a document's hash as a number."""
    return F.when(F.lit(bits) > 0, F.call_function("shiftrightunsigned", F.col("hash"), (F.lit(64) - bits).cast("int"))).otherwise(F.lit(0).cast("long"))


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Assign every row of ``docs`` (doc_id long, text string) to a shard of at most ``limit`` bytes.

    Returns one row per input row: doc_id, hash (of doc_id and text), n_bytes (UTF-8, 0 for
    null), shard (the bits its hashes start with), shard_bytes and oversized.  Rows equal in doc_id and text, and single
    texts above the limit, cannot be parted by more bits: such a shard holds nothing else and
    is marked oversized.  Only sizes per hash prefix are shuffled and kept, never texts.
    """
    sized = checkpointed(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("hash"),
                                     F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")))
    total = sized.agg(F.sum("n_bytes")).first()[0] or 0
    depth = max(0, ceil(log2(max(1.0, total / limit))))
    left, leaves = sized, []
    while True:
        deepest = min(depth + PASS_BITS, MOST_BITS)
        cells = left.groupBy(prefix(deepest).alias("cell")).agg(
            F.sum("n_bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        levels = F.explode(F.sequence(F.lit(depth), F.lit(deepest))).alias("bits")
        buckets = cells.select("*", levels).withColumn("bucket", F.call_function("shiftright", "cell", F.lit(deepest) - F.col("bits")))
        buckets = buckets.groupBy("bits", "bucket").agg(F.sum("bytes").alias("shard_bytes"), F.min("low").alias("low"), F.max("high").alias("high"))
        # A bucket is final once it fits or holds one hash; its parents are not.
        final = (F.col("shard_bytes") <= limit) | (F.col("low") == F.col("high"))
        buckets = checkpointed(buckets.withColumn("final", final))
        shortest = _shortest(buckets.where("final"), depth, deepest)
        leaves.append(shortest)
        open_cells = buckets.where(~F.col("final") & (F.col("bits") == deepest)).select(F.col("bucket").alias("open"))
        if deepest == MOST_BITS or open_cells.isEmpty():
            break
        left = checkpointed(left.join(open_cells, prefix(deepest) == F.col("open"), "left_semi"))
        depth = deepest + 1
    directory = reduce(DataFrame.unionByName, leaves)
    depths = sorted(r["bits"] for r in directory.select("bits").distinct().collect())
    keys = F.explode(F.array(*[F.struct(F.lit(d).alias("bits"), prefix(d).alias("bucket")) for d in depths])) if depths else None
    if keys is None:
        return sized.select("doc_id", "hash", "n_bytes", F.lit("").alias("shard"), F.lit(0).cast("long").alias("shard_bytes"), F.lit(False).alias("oversized"))
    placed = sized.select("doc_id", "n_bytes", "hash", keys.alias("key")).select("doc_id", "hash", "n_bytes", "key.*")
    shard = F.when(F.col("bits") > 0, F.lpad(F.expr("bin(bucket)"), F.col("bits"), F.lit("0"))).otherwise(F.lit(""))
    return placed.join(directory, ["bits", "bucket"]).select(
        "doc_id", "hash", "n_bytes", shard.alias("shard"), "shard_bytes", (F.col("shard_bytes") > limit).alias("oversized"))


def _shortest(final: DataFrame, depth: int, deepest: int) -> DataFrame:
    """The final buckets that lie in no shorter final one."""
    above = F.explode(F.sequence(F.lit(depth), F.col("bits"))).alias("upper")
    chain = final.select("bits", "bucket", "shard_bytes", above).withColumn(
        "ancestor", F.call_function("shiftright", "bucket", F.col("bits") - F.col("upper")))
    parents = final.select(F.col("bits").alias("upper"), F.col("bucket").alias("ancestor"))
    return (chain.join(parents, ["upper", "ancestor"]).groupBy("bits", "bucket")
            .agg(F.min("upper").alias("first"), F.first("shard_bytes").alias("shard_bytes"))
            .where("first = bits").select("bits", "bucket", "shard_bytes"))


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write ``docs`` as Parquet with one folder ``shard=b<bits>`` per shard.

    A column of docs named shard is replaced by the new one.  A shard that many tasks fill is
    written as several files.
    """
    places = assign_shards(docs, limit).select(F.col("hash").alias("_hash"), F.concat(F.lit("b"), "shard").alias("_shard")).distinct()
    joined = docs.join(places, F.xxhash64("doc_id", "text") == F.col("_hash")).drop("_hash", "shard").withColumnRenamed("_shard", "shard")
    joined.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
