"""Benchmark passages in documents, found despite edits.

Edits shift words, so positions cannot be compared directly.  But k edits cut an item of n words
into at most k + 1 parts that keep n - k words together, so one part of at least
(n - k) / (k + 1) words stands unedited in the document.  Runs of that many words, two to four
for all lengths of items, are looked up; so every edited copy within the allowed share is a
candidate, and the exact edit distance between the item and the document's words decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Word edits allowed, as a share of an item's words.
EDIT_SHARE = 0.2
# Items with fewer words are no evidence and match nothing.
LEAST_WORDS = 5
# Words compared at a time when candidates are weeded out.
BLOCK_WORDS = 1 << 20
# Items compared in one pass over the documents.
ITEMS_PER_PASS = 20_000


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of the texts, in order, and the number of words in each text.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII, in lower case.
    """
    column = pc.utf8_lower(texts.fill_null("")).cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    # One separator at the front, so every word has a byte before it.
    raw = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    hashes, places = [], []
    low = 0
    while low < len(raw):
        high = min(len(raw), low + (1 << 20))
        while high < len(raw) and _IN_WORD[raw[high]] and high - low < 1 << 24:
            high += 1
        block = raw[low:high]
        inside = _IN_WORD[block]
        new = inside.copy()
        new[1:] &= ~inside[:-1]
        edges = offsets - offsets[0] - low
        cuts = edges[(edges > 0) & (edges < len(block))]
        new[cuts] = inside[cuts]
        starts = np.flatnonzero(new)
        if len(starts):
            within = np.arange(len(block)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(block)]])))
            values = np.where(inside, _BYTE_HASH[block] * _POWERS[within & 63], np.uint64(0))
            found = np.add.reduceat(values, starts)
            hashes.append(found ^ (found >> np.uint64(31)))
            places.append(starts + low)
        low = high
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    counts = np.diff(np.searchsorted(np.concatenate(places), offsets - offsets[0]))
    return np.concatenate(hashes), counts


_RANDOM = np.random.default_rng(20)
_BYTE_HASH = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_MIX = np.uint64(0x9E3779B97F4A7C15)


def allowed_edits(size: int) -> int:
    """The word edits allowed in an item of ``size`` words."""
    return int(size * EDIT_SHARE)


def unedited_run(size: int) -> int:
    """The words in a row that the allowed edits leave in any copy of an item of ``size`` words."""
    edits = allowed_edits(size)
    return -(-(size - edits) // (edits + 1))


def run_keys(words: np.ndarray, run: int) -> np.ndarray:
    """A key of the ``run`` words from each word that has so many."""
    count = max(0, len(words) - run + 1)
    keys = np.zeros(count, np.uint64)
    for step in range(run):
        keys = (keys ^ words[step:step + count]) * _MIX
        keys ^= keys >> np.uint64(32)
    return keys * _MIX


def least_edits(item: np.ndarray, words: np.ndarray) -> int:
    """The least number of word edits that turn ``item`` into some part of ``words``.

    Keeps a whole column of the edit table as bits of two numbers.
    """
    size = len(item)
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every, last = (1 << size) - 1, 1 << (size - 1)
    up, down, score = every, 0, size
    best = score
    for word in words.tolist():
        match = places.get(word, 0)
        level = (((match & up) + up) ^ up) | match | down
        rise, fall = (down | ~(level | up)) & every, up & level
        score += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 & every, fall << 1 & every
        up, down = (fall | ~((match | down) | rise)) & every, rise & (match | down)
        best = min(best, score)
    return best


class ItemIndex:
    """Keys of every run of every item, by the length of the runs, for one pass."""

    def __init__(self, items: list[tuple[int, str]]):
        words, counts = word_hashes(pa.array([text for _, text in items], pa.string()))
        ends = np.cumsum(counts)
        self.items = [(item, words[end - n:end]) for (item, _), n, end in zip(items, counts, ends) if n >= LEAST_WORDS]
        self.sizes = np.array([len(w) for _, w in self.items], np.int64)
        self.slacks = np.array([allowed_edits(len(w)) for _, w in self.items], np.int64)
        self.members = np.unique(np.concatenate([_member_keys(w, np.full(len(w), n, np.uint64)) for n, (_, w) in enumerate(self.items)] or [np.zeros(0, np.uint64)]))
        found: dict[int, list[np.ndarray]] = {}
        for number, (_, item) in enumerate(self.items):
            run = unedited_run(len(item))
            keys = run_keys(item, run)
            found.setdefault(run, []).append(np.stack([keys, np.full(len(keys), number, np.uint64), np.arange(len(keys), dtype=np.uint64)]))
        self.by_run = {}
        for run, parts in found.items():
            table = np.concatenate(parts, axis=1)
            table = table[:, np.argsort(table[0], kind="stable")]
            maybe = np.zeros(1 << 20, bool)
            maybe[table[0] >> np.uint64(44)] = True
            self.by_run[run] = maybe, table[0], table[1:].astype(np.int64)

    def candidates(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Distinct (text, item number, first word at which the item would start), in order."""
        found = [np.zeros((3, 0), np.int64)]
        for run, (maybe, keys, (numbers, offsets)) in self.by_run.items():
            asked = run_keys(words, run)
            at = np.flatnonzero(maybe[asked >> np.uint64(44)])
            low, high = np.searchsorted(keys, asked[at]), np.searchsorted(keys, asked[at], side="right")
            text = np.searchsorted(ends, at, side="right")
            times = np.where(at + run <= ends[text], high - low, 0)
            at, low, text = np.repeat(at, times), np.repeat(low, times), np.repeat(text, times)
            each = low + np.arange(len(low)) - np.repeat(np.cumsum(times) - times, times)
            found.append(np.stack([text, numbers[each], at - offsets[each]]))
        return np.unique(np.concatenate(found, axis=1), axis=1)

    def plausible(self, words: np.ndarray, low: np.ndarray, high: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Whether the words from ``low`` to ``high`` hold as many of the item's words as a match needs."""
        enough = np.zeros(len(low), bool)
        filled = np.cumsum(high - low)
        first = 0
        while first < len(low):
            done = filled[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(filled, done + BLOCK_WORDS, side="right")))
            part = slice(first, last)
            sizes = (high - low)[part]
            starts = np.cumsum(sizes) - sizes
            at = np.repeat(low[part] - starts, sizes) + np.arange(sizes.sum())
            asked = _member_keys(words[at], np.repeat(numbers[part], sizes).astype(np.uint64))
            place = np.minimum(np.searchsorted(self.members, asked), len(self.members) - 1)
            held = np.add.reduceat(self.members[place] == asked, starts, dtype=np.int64)
            enough[part] = held >= (self.sizes - self.slacks)[numbers[part]]
            first = last
        return enough


def _member_keys(words: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """A key of each word as a word of an item."""
    return (words ^ (numbers + np.uint64(1)) * _BYTE_HASH[0]) * _MIX


def _matches(index: ItemIndex, words: np.ndarray, counts: np.ndarray):
    """(text, item, edits, item words) for each item that a text contains."""
    ends = np.cumsum(counts)
    texts, numbers, starts = index.candidates(words, ends)
    slacks = index.slacks[numbers]
    low = np.maximum((ends - counts)[texts], starts - slacks)
    high = np.minimum(ends[texts], starts + index.sizes[numbers] + slacks)
    kept = index.plausible(words, low, high, numbers)
    best: dict[tuple[int, int], int] = {}
    for text, number, first, last, slack in zip(*(x[kept].tolist() for x in (texts, numbers, low, high, slacks))):
        if best.get((text, number)) == 0:
            continue
        edits = least_edits(index.items[number][1], words[first:last])
        if edits <= slack and edits < best.get((text, number), slack + 1):
            best[text, number] = edits
    for (text, number), edits in sorted(best.items()):
        yield text, index.items[number][0], edits, len(index.items[number][1])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the items of ``benchmark`` (item_id, text) in ``docs`` (doc_id long, text string).

    Returns doc_id, item_id, edits and similarity (1 less the edits per item word, 0.8 at
    least), one row per document row and item.  Null and empty texts hold and match nothing,
    and neither do items of fewer than five words, which are no evidence.
    The benchmark is the query set: it is read in passes of a fixed number of items.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    schema = "doc_id long, item_id long, edits int, similarity double"
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    result = None
    for number in range(passes):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).distinct().orderBy("item_id", "text").collect()
        shared = spark.sparkContext.broadcast([tuple(row) for row in chosen])
        found = texts.mapInArrow(_searching(shared), schema)
        result = found if result is None else result.unionByName(found)
    return result


def _searching(shared):
    def run(batches):
        index = ItemIndex(shared.value)
        for batch in batches:
            words, counts = word_hashes(batch["text"])
            rows = list(_matches(index, words, counts)) if len(words) and index.items else []
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array([r[0] for r in rows], pa.int64())), pa.array([r[1] for r in rows], pa.int64()),
                pa.array([r[2] for r in rows], pa.int32()), pa.array([1 - r[2] / r[3] for r in rows], pa.float64())],
                ["doc_id", "item_id", "edits", "similarity"])
    return run


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents that hold no benchmark item; all columns stay.

    Rows are judged by their own text, even where a doc_id is null or repeated.
    """
    row = F.xxhash64("doc_id", "text")
    leaked = find_leaks(docs.select(row.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, row == F.col("_leaked"), "left_anti")
