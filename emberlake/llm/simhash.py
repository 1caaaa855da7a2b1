"""Near-duplicate documents by SimHash fingerprints, linked with a generalised pigeonhole search.

A fingerprint's 64 bits are grouped into parts, correlated bits together.  Each part i gets a
threshold t_i with sum(t_i) = distance - parts + 1, so two fingerprints within the distance
are within t_i on at least one part.  The thresholds are the cheapest such set by dynamic
programming over estimated candidate counts, so parts that many fingerprints share get low
thresholds, or -1, which skips the part.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.operators.components import connected_components
from emberlake.session import checkpointed

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Parts of 16 bits: a part's histogram has at most 65,536 values, whatever the input.
PARTS = 4
HASH_SEED = 42
# Probes are costed for at least so many rows, as each one also lengthens the plan.
LEAST_ROWS = 1000
# Shingles whose bits are counted at a time, to bound the memory of a very long text.
BLOCK_SHINGLES = 65_536


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as an unsigned number; 0 for a text without words.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case.  A bit is
    set when it is set in over half of the XXH64 hashes of all word shingles.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, total = iter([b" ".join(words)]), 1
    else:
        shingles, total = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))), len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, total)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, total, BLOCK_SHINGLES):
        block = hashes[start:start + BLOCK_SHINGLES].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_hash and fingerprint (the 64 bits as a signed long) of every row of ``docs``."""
    def run(batches):
        for batch in batches:
            marks = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(marks.view(np.int64))], ["doc_id", "text_hash", "fingerprint"])
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def bit_groups(marks: DataFrame, parts: int = PARTS) -> list[list[int]]:
    """Split the 64 bits into equal parts, putting correlated bits together.

    The correlations come from all fingerprints: each task adds up its bit products and only
    64 x 64 sums reach the planner.  Each part starts at the lowest bit left and takes the
    bits most correlated with those it has.
    """
    def run(batches):
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            values = batch["fingerprint"].to_numpy(zero_copy_only=False).astype(np.int64)
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
            bits = np.hstack([bits, np.ones((len(bits), 1))])
            total += bits.T @ bits
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size, dtype=np.int32), "total": total.ravel()})
    sums = np.zeros((BITS + 1) ** 2)
    for row in marks.select("fingerprint").mapInArrow(run, "cell int, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect():
        sums[row["cell"]] = row["total"]
    sums = sums.reshape(BITS + 1, BITS + 1)
    rows = max(sums[-1, -1], 1)
    mean = sums[-1, :-1] / rows
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    related = np.abs(sums[:-1, :-1] / rows - np.outer(mean, mean)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for _ in range(parts):
        group = [left.pop(0)]
        while len(group) < BITS // parts:
            best = max(left, key=lambda bit: related[bit, group].sum())
            left.remove(best)
            group.append(best)
        groups.append(sorted(group))
    return groups


def part_value(group: list[int], mark: str = "fingerprint"):
    """The bits of one part as a small number."""
    value = F.lit(0).cast("long")
    for at, bit in enumerate(group):
        value = value.bitwiseOR(F.shiftleft(F.shiftrightunsigned(F.col(mark), bit).bitwiseAND(F.lit(1).cast("long")), at))
    return value


def flips(width: int, threshold: int) -> list[int]:
    """Every pattern of at most ``threshold`` changed bits in a part of ``width`` bits."""
    return [sum(1 << b for b in chosen) for n in range(threshold + 1) for chosen in combinations(range(width), n)]


def allocate_thresholds(costs: list[list[float]], total: int) -> list[int]:
    """The cheapest thresholds that add up to ``total``; costs[i][t + 1] is part i's cost at t >= -1."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (so_far, chosen) in best.items():
            for t, more in enumerate(cost, start=-1):
                option = (so_far + more, [*chosen, t])
                if used + t not in step or option < step[used + t]:
                    step[used + t] = option
        best = step
    return best[total][1]


def plan_thresholds(marks: DataFrame, groups: list[list[int]], distance: int) -> list[int]:
    """Allocate the thresholds from the histogram of every part over all fingerprints.

    A part's cost at threshold t is its number of candidate pairs, those within t on it, plus
    the probes it takes.
    """
    parts, width = len(groups), len(groups[0])
    keyed = marks.select(F.posexplode(F.array(*[part_value(g) for g in groups])).alias("part", "value"))
    counts = np.zeros((parts, 1 << width))
    for row in keyed.groupBy("part", "value").count().collect():
        counts[row["part"], row["value"]] = row["count"]
    costs = []
    values = np.arange(1 << width)
    for c in counts:
        cost, pairs = [0.0], 0.0
        for t in range(distance + 1):
            if t > 2:
                pairs *= width / (t + 1)
            else:
                fresh = [f for f in flips(width, t) if f.bit_count() == t]
                pairs += sum(float(c @ c[values ^ f]) for f in fresh)
            cost.append(pairs + (c.sum() + LEAST_ROWS) * len(flips(width, t)))
        costs.append(cost)
    return allocate_thresholds(costs, distance - parts + 1)


def link_fingerprints(marks: DataFrame, distance: int = MAX_DISTANCE, parts: int = PARTS) -> DataFrame:
    """Group distinct fingerprints connected by links of at most ``distance`` differing bits.

    ``marks`` has one row per fingerprint: a ``doc_id`` of its own, the fingerprint and its
    ``size`` in rows.  Returns node and component, both such doc_ids, for every fingerprint.

    A dense group would have a link for each of its pairs.  So all fingerprints are first
    linked to one pivot per part value, and then only pairs of different components are
    looked for: no component is missed, and pairs inside one are never listed.
    """
    groups = bit_groups(marks, parts)
    thresholds = plan_thresholds(marks, groups, distance)
    used = [(i, g, t) for i, (g, t) in enumerate(zip(groups, thresholds)) if t >= 0]
    keys = F.array(*[F.struct(F.lit(i).alias("part"), part_value(g).alias("value")) for i, g, _ in used])
    probes = F.array(*[F.struct(F.lit(i).alias("part"), F.col(f"part_{i}").bitwiseXOR(F.lit(f).cast("long")).alias("value"))
                       for i, g, t in used for f in flips(len(g), t)])
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other_mark"))) <= distance

    def stored(frame):
        return frame.select("doc_id", "fingerprint", "size", "component", F.inline(keys))

    def probing(frame):
        valued = frame.select("*", *[part_value(g).alias(f"part_{i}") for i, g, _ in used])
        return valued.select(F.col("doc_id").alias("other"), F.col("fingerprint").alias("other_mark"),
                            F.col("component").alias("other_component"), F.inline(probes))

    def relabelled(frame, links):
        return checkpointed(_relabel(frame, connected_components(links)))

    nodes = marks.withColumn("component", F.col("doc_id"))
    pivots = stored(nodes).groupBy("part", "value").agg(
        F.max_by(F.struct("doc_id", "fingerprint"), F.struct("size", "doc_id")).alias("pivot"))
    pivots = pivots.select("part", "value", "pivot.*")
    to_pivots = probing(nodes).join(pivots, ["part", "value"]).where(near & (F.col("doc_id") != F.col("other")))
    nodes = relabelled(nodes, to_pivots.select(F.col("doc_id").alias("a"), F.col("other").alias("b")))
    apart = F.col("component") != F.col("other_component")
    rest = stored(nodes).join(probing(nodes), ["part", "value"]).where(near & apart)
    nodes = relabelled(nodes, rest.select(F.col("component").alias("a"), F.col("other_component").alias("b")).distinct())
    return nodes.select(F.col("doc_id").alias("node"), "component")


def _relabel(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each node's component by the one it now belongs to."""
    moved = components.select(F.col("node").alias("component"), F.col("component").alias("joined"))
    return nodes.join(moved, "component", "left").withColumn("component", F.coalesce("joined", "component")).drop("joined")


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, text_hash and fingerprint of every row, and ``first``, the row that leads its group.

    That is the doc_id and text_hash of the smallest row that links of fingerprints reach.  Rows
    are grouped by fingerprint alone, so a doc_id repeated with different texts joins nothing.
    """
    prints = checkpointed(fingerprints(docs, shingle_words))
    marks = checkpointed(prints.where(F.col("doc_id").isNotNull()).groupBy("fingerprint").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.count(F.lit(1)).alias("size")))
    groups = link_fingerprints(marks.select(F.col("fingerprint").alias("doc_id"), "fingerprint", "size"), distance)
    members = checkpointed(marks.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint"))
    leaders = members.groupBy("component").agg(F.min("first").alias("first"))
    named = members.select("fingerprint", "component").join(leaders, "component").drop("component")
    return prints.join(named, "fingerprint", "left")


def find_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Group the rows of ``docs`` (doc_id long, text string) by near-equal text.

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and component_id, the
    smallest doc_id that links of at most ``distance`` differing bits reach, itself included.
    Texts without words have fingerprint zero and are linked like any other.  Rows with a
    null doc_id get a component only through rows that have one, else null.
    """
    return group_near_duplicates(docs, shingle_words, distance).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep one row of each near-duplicate group, the one with the smallest doc_id; all columns stay.

    Rows are told apart by doc_id and text, so another text under the same doc_id is judged by
    itself; rows equal in both stay or go together.  Rows with a null doc_id all stay.
    """
    found = group_near_duplicates(docs, shingle_words, distance)
    gone = found.where(F.struct("doc_id", "text_hash") != F.col("first"))
    gone = gone.select(F.col("doc_id").alias("_gone"), F.col("text_hash").alias("_gone_text")).distinct()
    return docs.join(gone, (F.col("doc_id") == F.col("_gone")) & (F.xxhash64("text") == F.col("_gone_text")), "left_anti")
