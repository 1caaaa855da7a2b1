"""Removal of repeated passages: every byte covered by a long string that also starts earlier.

A string of 100 bytes that repeats has the same smallest 32-byte gram, by hash, wherever it
stands.  So each text is cut into runs of neighbouring strings that share that gram, and runs
meet in shards by its hash.  A run whose bytes were all seen before is removed as a whole.
Different runs that share a gram may still share strings; they are compared in a
Burrows-Wheeler transform of their bytes.  Its rows start as one interval, and each step
extends all intervals backward by one byte, which finds the borders between rows with
common prefixes of 0, 1, 2, ... bytes in turn.  Before the step for 100 bytes it stops: rows
without a border between them share that many.

A gram with more different runs than one transform takes would keep one task busy.  Its runs are
cut into single strings, which meet in shards by their own hash, so they spread over tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.session import checkpointed

STRING_BYTES = 100
GRAM_BYTES = 32
# Text scanned at a time, text per shard of runs, and text transformed at a time.
SCAN_BYTES = 1 << 20
SHARD_BYTES = 32 << 20
TRANSFORM_BYTES = 1 << 20
# Rows that repeat a doc_id are told apart in the bits above a byte position.
PART_SHIFT = 40
NO_ID = -(2**63)

RUN = np.dtype([("gram", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("at", "<i8"), ("size", "<i4")])
SPAN_SCHEMA = "doc long, at long, size int"
# In place of a shard: runs to remove, and runs to cut into single strings.
REMOVED, SINGLE = -1, -2
# Single strings packed at a time.
STRINGS_PER_PACK = 1 << 18


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes from each position, by joining hashes of neighbouring halves."""
    hashes = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    span = 1
    while span < GRAM_BYTES:
        hashes = hashes[:-span] * np.uint64(0xD6E8FEB86659FD93 + 2 * span) + hashes[span:]
        hashes ^= hashes >> np.uint64(29)
        span *= 2
    return hashes * np.uint64(0xBF58476D1CE4E5B9)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum over ``width`` values from each position."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def find_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one smallest gram, the leftmost on ties, in texts that stop at ``ends``.

    Returns each run's gram hash, first position and number of strings; no string crosses an
    end.  Equal strings have the gram at the same offset, so no run holds two of them.
    """
    grams, starts, sizes = [], [], []
    place = np.uint64(2 * SCAN_BYTES - 1)
    for low in range(0, len(data) - STRING_BYTES + 1, SCAN_BYTES):
        hashes = _gram_hashes(data[low:low + SCAN_BYTES + STRING_BYTES - 1])
        marked = hashes & ~place | np.arange(len(hashes), dtype=np.uint64)
        smallest = (_smallest(marked, STRING_BYTES - GRAM_BYTES + 1) & place).astype(np.int64)
        at = np.arange(low, low + len(smallest))
        text = np.searchsorted(ends, at, side="right")
        inside = at + STRING_BYTES <= ends[np.minimum(text, len(ends) - 1)]
        new = np.ones(len(at), bool)
        new[1:] = (smallest[1:] != smallest[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
        edges = np.flatnonzero(new)
        lengths = np.diff(np.append(edges, len(at)))
        real = inside[edges]
        grams.append(hashes[smallest[edges[real]]])
        starts.append(at[edges[real]])
        sizes.append(lengths[real])
    if not grams:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(grams), np.concatenate(starts), np.concatenate(sizes)


def _split_seen(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest run of each content, in order of gram and content, and all others."""
    runs = runs[np.lexsort((runs["at"], runs["doc"], runs["content"], runs["gram"]))]
    again = np.zeros(len(runs), bool)
    again[1:] = (runs["gram"][1:] == runs["gram"][:-1]) & (runs["content"][1:] == runs["content"][:-1])
    return runs[~again], runs[again]


def _texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a batch's texts and where each one ends."""
    column = batch["text"].cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets[1:] - offsets[0]


def _scan(shards: int):
    """Pack the runs of a task's texts by shard, each content once; repeats need no meeting."""
    def run(batches):
        for batch in batches:
            data, ends = _texts(batch)
            if not len(ends):
                continue
            grams, starts, sizes = find_runs(data, ends)
            text = np.searchsorted(ends, starts, side="right")
            runs = np.empty(len(grams), RUN)
            view = memoryview(data)
            runs["gram"], runs["size"] = grams, sizes
            runs["content"] = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(starts.tolist(), (starts + sizes + STRING_BYTES - 1).tolist())]
            runs["doc"] = batch["doc"].to_numpy(zero_copy_only=False)[text]
            runs["at"] = starts - np.concatenate([[0], ends])[text] + (batch["part"].to_numpy(zero_copy_only=False).astype(np.int64)[text] << PART_SHIFT)
            yield _pack(runs, shards)
    return run


def _pack(runs: np.ndarray, shards: int) -> pa.RecordBatch:
    """Runs by shard, each content once."""
    first, again = _split_seen(runs)
    shard = (first["gram"] >> np.uint64(20)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    first, edges = first[order], np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))
    packed = [(s, first[a:b].tobytes()) for s, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
    # Repeats inside the batch are known already; they go along in a shard of their documents.
    packed += [(-1 - int(s), part.tobytes()) for s, part in _by_document(_joined(again), shards)]
    return pa.RecordBatch.from_arrays([pa.array([p[0] for p in packed], pa.int64()), pa.array([p[1] for p in packed], pa.binary())], ["shard", "runs"])


def _joined(runs: np.ndarray) -> np.ndarray:
    """Runs to remove, with those that follow on one another in a document made one."""
    runs = runs[np.lexsort((runs["at"], runs["doc"]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs["doc"][1:] != runs["doc"][:-1]) | (runs["at"][1:] != runs["at"][:-1] + runs["size"][:-1])
    edges = np.flatnonzero(new)
    joined = runs[edges]
    if len(edges):
        joined["size"] = np.add.reduceat(runs["size"], edges)
    return joined


def _single_strings(shards: int):
    """Cut runs into single strings and pack them by the shard of their own hash."""
    def run(batches):
        grams, contents, docs, places = [], [], [], []

        def pack():
            runs = np.empty(len(grams), RUN)
            runs["gram"], runs["content"], runs["doc"], runs["at"], runs["size"] = grams, contents, docs, places, 1
            for part in (grams, contents, docs, places):
                part.clear()
            return _pack(runs, shards)

        for batch in _cut(batches):
            for gram, doc, at, snippet in zip(*(batch[c].to_pylist() for c in ("gram", "doc", "at", "snippet"))):
                view, count = memoryview(snippet), len(snippet) - STRING_BYTES + 1
                # The string's hash stands in for the gram, so strings that differ never meet.
                grams += [xxhash.xxh3_64_intdigest(view[i:i + STRING_BYTES]) for i in range(count)]
                contents += [gram % 2**64] * count
                docs += [doc] * count
                places += range(at, at + count)
                if len(grams) >= STRINGS_PER_PACK:
                    yield pack()
        if grams:
            yield pack()
    return run


def _by_document(runs: np.ndarray, shards: int):
    home = runs["doc"] % shards
    return [(s, runs[home == s]) for s in np.unique(home)]


def _spans(runs: np.ndarray, shard: int | np.ndarray = REMOVED) -> pa.Table:
    """Table rows for runs: to remove, to cut into single strings, or to compare in a shard."""
    return pa.table({"doc": runs["doc"], "at": runs["at"], "size": runs["size"], "gram": runs["gram"].view(np.int64),
                     "shard": np.broadcast_to(np.int64(shard), len(runs)).copy()})


def _meet(table: pa.Table) -> pa.Table:
    """Within a shard: repeated contents are removed; different ones with one gram are compared."""
    runs = np.concatenate([np.frombuffer(x.as_py(), RUN) for x in table["runs"]])
    shard = table["shard"][0].as_py()
    if shard < 0:
        return _spans(runs)
    first, again = _split_seen(runs)
    shared = np.zeros(len(first), bool)
    same = first["gram"][1:] == first["gram"][:-1]
    shared[1:] |= same
    shared[:-1] |= same
    first = first[shared]
    _, group = np.unique(first["gram"], return_inverse=True)
    large = np.bincount(group, first["size"] + STRING_BYTES - 1) > TRANSFORM_BYTES
    return pa.concat_tables([_spans(again), _spans(first, np.where(large[group], SINGLE, shard))])


def sort_rotations(data: np.ndarray, depth: int) -> np.ndarray:
    """Order all rotations of ``data`` by at least their first ``depth`` bytes."""
    n, span = len(data), 8
    key = np.zeros(n, np.uint64)
    for i in range(span):
        key = (key << np.uint64(8)) | np.roll(data, -i)
    while True:
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])]).astype(np.uint64)
        if span >= depth or key[-1] == 0 and n == 1:
            return order
        key = rank * np.uint64(n) + np.roll(rank, -span % n if span % n else 0)
        span *= 2


def shared_prefixes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rotations in sorted order, and whether each shares ``length`` bytes with the one before.

    Row p of the sorted rotations comes, one byte later in the text, from row back[p].  There
    is a border of ``depth`` bytes before p when one of fewer bytes lies between the rows that
    p and the row before it come from.
    """
    order = sort_rotations(data, length)
    last = data[order - 1]
    back = np.argsort(last, kind="stable")
    border = np.ones(len(data), bool)
    border[1:] = last[back[1:]] != last[back[:-1]]
    open_rows = np.flatnonzero(~border)
    for _ in range(1, length):
        if not len(open_rows):
            break
        passed = np.cumsum(border, dtype=np.int32)
        found = passed[back[open_rows]] > passed[back[open_rows - 1]]
        border[open_rows[found]] = True
        open_rows = open_rows[~found]
    return order, ~border


def repeated_starts(snippets: list[bytes]) -> np.ndarray:
    """Positions in the joined snippets of strings that also start earlier in them."""
    data = np.frombuffer(b"".join(snippets), np.uint8)
    ends = np.cumsum([len(s) for s in snippets])
    order, shares = shared_prefixes(data, STRING_BYTES)
    whole = np.arange(len(data)) + STRING_BYTES <= np.repeat(ends, [len(s) for s in snippets])
    group = np.cumsum(~shares)
    keep = whole[order]
    order, group = order[keep], group[keep]
    by = np.lexsort((order, group))
    order, group = order[by], group[by]
    again = np.zeros(len(order), bool)
    again[1:] = group[1:] == group[:-1]
    return np.sort(order[again])


def _cut(batches):
    """Cut the runs still to compare out of their texts."""
    for batch in batches:
        out = {"shard": [], "gram": [], "doc": [], "at": [], "snippet": []}
        for doc, text, runs in zip(batch["doc"].to_pylist(), batch["text"], batch["runs"]):
            data = memoryview(text.as_py().encode("utf-8"))
            for run in runs.as_py():
                at = run["at"] & ((1 << PART_SHIFT) - 1)
                out["shard"].append(run["shard"])
                out["gram"].append(run["gram"])
                out["doc"].append(doc)
                out["at"].append(run["at"])
                out["snippet"].append(bytes(data[at:at + run["size"] + STRING_BYTES - 1]))
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([("shard", pa.int64()), ("gram", pa.int64()), ("doc", pa.int64()), ("at", pa.int64()), ("snippet", pa.binary())]))


def _compare(table: pa.Table) -> pa.Table:
    """Transform a shard's snippets, whole gram groups at a time, and return the repeated strings."""
    table = table.sort_by([("gram", "ascending"), ("doc", "ascending"), ("at", "ascending")])
    gram, doc, at = (table[c].to_numpy() for c in ("gram", "doc", "at"))
    sizes = np.array([len(s.as_py()) for s in table["snippet"]])
    groups = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))
    filled = np.concatenate([[0], np.cumsum(sizes)])
    found, low = [], 0
    while low < len(gram):
        # As many whole groups as fit; each one does.
        edges = np.append(groups[groups > low], len(gram))
        high = edges[max(0, np.searchsorted(filled[edges], filled[low] + TRANSFORM_BYTES, side="right") - 1)]
        order = low + np.lexsort((at[low:high], doc[low:high]))
        hits = repeated_starts([table["snippet"][int(i)].as_py() for i in order])
        starts = np.concatenate([[0], np.cumsum(sizes[order])])
        inside = np.searchsorted(starts, hits, side="right") - 1
        found.append((doc[order][inside], at[order][inside] + hits - starts[inside]))
        low = high
    docs, places = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
    by = np.lexsort((places, docs))
    docs, places = docs[by], places[by]
    first = np.ones(len(docs), bool)
    first[1:] = (docs[1:] != docs[:-1]) | (places[1:] > places[:-1] + 1)
    edges = np.flatnonzero(first)
    size = places[np.append(edges[1:], len(docs)) - 1] - places[edges] + 1 if len(docs) else places
    return pa.table({"doc": docs[edges], "at": places[edges], "size": size.astype(np.int32)})


def _remove(batches):
    """Take each document's repeated strings out of its bytes."""
    for batch in batches:
        kept, total, removed, spans = [], [], [], []
        for text, part, runs in zip(batch["text"], batch["part"].to_pylist(), batch["runs"]):
            data = text.as_py().encode("utf-8")
            cuts = sorted((r["at"] & ((1 << PART_SHIFT) - 1), r["size"] + STRING_BYTES - 1) for r in runs.as_py() or [] if r["at"] >> PART_SHIFT == part)
            pieces, at, count, gone = [], 0, 0, -1
            for start, size in cuts:
                if start > gone:
                    pieces.append(data[at:start])
                    count += 1
                at = gone = max(gone, start + size)
            pieces.append(data[at:])
            kept.append(b"".join(pieces))
            total.append(len(data))
            removed.append(len(data) - len(kept[-1]))
            spans.append(count)
        yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                         ["doc", "n_bytes", "n_removed", "n_spans", "kept"])


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with never-null ids; rows that repeat an id are numbered by text."""
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    repeated = docs.groupBy("doc").count().where("count > 1").select("doc")
    if repeated.isEmpty():
        return docs.withColumn("part", F.lit(0))
    numbered = docs.join(repeated, "doc", "left_semi").withColumn("part", F.row_number().over(Window.partitionBy("doc").orderBy("text")))
    return docs.join(repeated, "doc", "left_anti").withColumn("part", F.lit(0)).unionByName(numbered)


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Remove repeated 100-byte strings from ``docs`` (doc_id long, text string).

    A byte goes when it is covered by a string that also starts earlier: in a document with a
    smaller doc_id, or before it in the same one.  Returns one row per input row: doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs) and kept, the remaining bytes joined.
    A null text is empty and a null doc_id comes first; rows that repeat a doc_id count as
    separate documents in order of their texts.
    """
    docs = _numbered(docs)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(total // SHARD_BYTES) + 1
    packed = docs.mapInArrow(_scan(shards), "shard long, runs binary")
    runs = checkpointed(packed.groupBy("shard").applyInArrow(_meet, "doc long, at long, size int, gram long, shard long"))
    snippets = _with_runs(docs, runs.where("shard >= 0")).mapInArrow(_cut, "shard long, gram long, doc long, at long, snippet binary")
    compared = snippets.groupBy("shard").applyInArrow(_compare, SPAN_SCHEMA)
    spans = runs.where(F.col("shard") == REMOVED).select("doc", "at", "size").unionByName(compared)
    single = runs.where(F.col("shard") == SINGLE)
    strings = single.agg(F.sum("size")).first()[0]
    if strings:
        packed = _with_runs(docs, single).mapInArrow(_single_strings(int(strings * RUN.itemsize // SHARD_BYTES) + 1), "shard long, runs binary")
        met = packed.groupBy("shard").applyInArrow(_meet, "doc long, at long, size int, gram long, shard long")
        spans = spans.unionByName(met.where(F.col("shard") == REMOVED).select("doc", "at", "size"))
    spans = spans.groupBy("doc").agg(F.collect_list(F.struct("at", "size")).alias("runs"))
    done = docs.join(spans, "doc", "left").select("doc", "text", "part", "runs").mapInArrow(
        _remove, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
    return done.withColumn("doc_id", F.when(F.col("doc") != NO_ID, F.col("doc"))).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept")


def _with_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that have runs, each with the runs of its own part."""
    listed = runs.groupBy("doc").agg(F.collect_list(F.struct("shard", "gram", "at", "size")).alias("runs"))
    own = F.filter("runs", lambda r: F.shiftright(r["at"], PART_SHIFT) == F.col("part"))
    return docs.join(listed, "doc").withColumn("runs", own).select("doc", "text", "runs")
