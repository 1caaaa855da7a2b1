"""Exact duplicates, found through a minimal perfect hash over digests seen before.

History is kept as an index of shards.  A shard holds a few thousand distinct digests in a
minimal perfect hash: as many slots as digests, each slot with the whole digest, the id of
the row that stays (the winner's locator) and the number of copies.  A new digest is looked
up in its one possible slot and compared byte for byte; a match joins the slot's group and
any other digest forms a group of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.session import checkpointed

SHARD_DIGESTS = 4096
BUCKET_DIGESTS = 4
DIGEST_BYTES = 32

INDEX_SCHEMA = "shard long, moves binary, digests binary, keep_ids binary, copies binary"
GROUP_SCHEMA = "digest binary, keep_id long, group_size long"


def digest_of(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes, as 32 bytes; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def grouped(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: the largest doc_id and the number of rows."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def shard_of(shards: int) -> Column:
    """The shard of a digest."""
    return F.pmod(F.xxhash64("digest"), F.lit(shards))


def build_index(groups: DataFrame, shards: int) -> DataFrame:
    """Store distinct digests (digest, keep_id, group_size) as perfect-hash shards."""
    return groups.withColumn("shard", shard_of(shards)).groupBy("shard").applyInArrow(_index_shard, INDEX_SCHEMA)


def merge_groups(groups: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Look new digests up in the index; returns the groups of both, one row per digest.

    A digest found in its slot adds its copies to the slot's group, whose winner becomes the
    larger doc_id; digests that are not members stay groups of their own.
    """
    new = groups.withColumn("shard", shard_of(shards))
    return new.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(_look_up, GROUP_SCHEMA)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Mark exact copies in ``docs`` (doc_id long, text string).

    Returns one row per input row: doc_id, keep_id (the largest doc_id with the same text),
    group_size, kept (doc_id equals keep_id) and text_sha256.  Null and empty texts are
    equal.  Rows that repeat a doc_id with the same text are all marked alike; a null doc_id
    wins only where its whole group has none.

    The rows with the lower half of the id range are indexed as history, then the others are
    looked up in it.  Each digest is counted before it moves, so a text that a third of all
    rows share arrives as one row per task.
    """
    digests = checkpointed(docs.select("doc_id", digest_of(F.col("text")).alias("digest")))
    rows, low, high = digests.agg(F.count(F.lit(1)), F.min("doc_id"), F.max("doc_id")).first()
    shards = max(1, -(-rows // SHARD_DIGESTS))
    middle = (low + high) // 2 if low is not None else 0
    is_old = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(True))
    index = build_index(grouped(digests.where(is_old)), shards)
    groups = merge_groups(grouped(digests.where(~is_old)), index, shards)
    repeated = groups.where(F.col("group_size") > 1)
    return digests.join(repeated, "digest", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.when(F.col("group_size").isNull(), F.lit(True)).otherwise(F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row of each distinct text, the one with the largest doc_id; all columns stay.

    Rows that repeat both doc_id and text are reduced to one of them.
    """
    marks = find_exact_duplicates(docs).select("doc_id", "kept", F.unhex("text_sha256").alias("digest"))
    winners = marks.where("kept").groupBy("doc_id", "digest").agg(F.count(F.lit(1)).alias("times"))
    winners = winners.select(F.col("doc_id").alias("_winner"), F.col("digest").alias("_digest"), F.col("times").alias("_times"))
    same = F.col("doc_id").eqNullSafe(F.col("_winner")) & (digest_of(F.col("text")) == F.col("_digest"))
    kept = docs.join(winners, same)
    once = kept.where(F.col("_times") == 1)
    repeated = kept.where(F.col("_times") > 1).dropDuplicates(["_winner", "_digest"])
    return once.unionByName(repeated).select(docs.columns)


def _hashes(digests: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, first slot and step of each digest, from three words of its bytes."""
    words = digests.view("<u8")
    buckets = max(1, slots // BUCKET_DIGESTS)
    return ((words[:, 0] % np.uint64(buckets)).astype(np.int64), (words[:, 1] % np.uint64(slots)).astype(np.int64),
            (words[:, 2] >> np.uint64(1)).astype(np.int64))


def _spread(step: np.ndarray, move: np.ndarray) -> np.ndarray:
    """How far a move shifts a digest: it scrambles step and move, so moves never run in a cycle."""
    mixed = (step.astype(np.uint64) + np.uint64(1)) * (move.astype(np.uint64) * np.uint64(2) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(32))) >> np.uint64(8)).astype(np.int64) & 0xFFFFFFFF


def perfect_slots(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give each of n distinct digests its own slot below n.

    Returns one move per bucket and the slot of each digest.  Buckets go from large to small;
    each takes the first move, a multiple of its digests' steps, that lands all of them on
    free slots.  A bucket of one digest takes the next free slot and stores it as -slot - 1.
    """
    n = len(digests)
    bucket, first, step = _hashes(digests, n)
    sizes = np.bincount(bucket, minlength=max(1, n // BUCKET_DIGESTS))
    order = np.argsort(bucket, kind="stable")
    starts = np.concatenate([[0], np.cumsum(sizes)])
    moves, slots, used = np.zeros(len(sizes), np.int64), np.zeros(n, np.int64), np.zeros(n, bool)
    by_size = np.argsort(-sizes, kind="stable")
    for b in by_size[sizes[by_size] > 1]:
        mine = order[starts[b]:starts[b + 1]]
        base = 0
        while True:
            tries = np.arange(base, base + 64)
            at = (first[mine][:, None] + _spread(step[mine][:, None], tries)) % n
            lands = ~used[at].any(axis=0)
            apart = np.sort(at, axis=0)
            lands &= (apart[1:] != apart[:-1]).all(axis=0)
            if lands.any():
                k = int(np.argmax(lands))
                moves[b], slots[mine], used[at[:, k]] = base + k, at[:, k], True
                break
            base += 64
    single = by_size[sizes[by_size] == 1]
    free = np.flatnonzero(~used)[:len(single)]
    moves[single], slots[order[starts[single]]] = -free - 1, free
    return moves, slots


def find_slots(digests: np.ndarray, moves: np.ndarray, slots: int) -> np.ndarray:
    """The only slot in which each digest can be stored."""
    bucket, first, step = _hashes(digests, slots)
    move = moves[bucket]
    return np.where(move < 0, -move - 1, (first + _spread(step, np.maximum(move, 0))) % slots)


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, np.uint8).reshape(-1, DIGEST_BYTES)


def _longs(column: pa.ChunkedArray, null: int) -> np.ndarray:
    return column.fill_null(null).to_numpy().astype(np.int64)


# Stands for a null doc_id inside the index, below every real id.
NO_ID = -(2**63)


def _index_shard(table: pa.Table) -> pa.Table:
    digests = _digests(table["digest"])
    moves, slots = perfect_slots(digests)
    order = np.argsort(slots)
    return pa.table({
        "shard": table["shard"].slice(0, 1), "moves": [moves.tobytes()], "digests": [digests[order].tobytes()],
        "keep_ids": [_longs(table["keep_id"], NO_ID)[order].tobytes()],
        "copies": [_longs(table["group_size"], 0)[order].tobytes()],
    })


def _look_up(new: pa.Table, index: pa.Table) -> pa.Table:
    digests, keep, copies = _digests(new["digest"]), _longs(new["keep_id"], NO_ID), _longs(new["group_size"], 0)
    if index.num_rows:
        stored = np.frombuffer(index["digests"][0].as_py(), np.uint8).reshape(-1, DIGEST_BYTES)
        stored_keep = np.frombuffer(index["keep_ids"][0].as_py(), np.int64).copy()
        stored_copies = np.frombuffer(index["copies"][0].as_py(), np.int64).copy()
        moves = np.frombuffer(index["moves"][0].as_py(), np.int64)
        at = find_slots(digests, moves, len(stored))
        member = (stored[at] == digests).all(axis=1)
        stored_copies[at[member]] += copies[member]
        stored_keep[at[member]] = np.maximum(stored_keep[at[member]], keep[member])
        digests = np.concatenate([stored, digests[~member]])
        keep, copies = np.concatenate([stored_keep, keep[~member]]), np.concatenate([stored_copies, copies[~member]])
    return pa.table({
        "digest": pa.array([row.tobytes() for row in digests], pa.binary()),
        "keep_id": pa.array(keep, mask=keep == NO_ID), "group_size": pa.array(copies),
    })
