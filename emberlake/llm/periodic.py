"""Periodic runs of words: stretches in which the same words come again and again.

A run repeats its period at least four times, so each of its words occurs at least four times
inside it.  Words that are rarer than that within a segment split it, their removal makes other
words rarer, and so on until nothing changes.  Ordinary text falls apart at once; what survives
is scanned lag by lag.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run is at least so many periods and so many words long.
LEAST_PERIODS = 4
LEAST_WORDS = 6
WORD = re.compile("[^\x20\x09-\x0d]+")


def segments(ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches in which every word occurs at least LEAST_PERIODS times, as (start, end)."""
    waiting = [(0, len(ids))]
    while waiting:
        start, end = waiting.pop()
        if end - start < LEAST_WORDS:
            continue
        _, word, counts = np.unique(ids[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[word] < LEAST_PERIODS)
        if not rare.size:
            yield start, end
            continue
        edges = np.concatenate([[-1], rare, [end - start]])
        for at in np.flatnonzero(np.diff(edges) > LEAST_WORDS):
            waiting.append((start + int(edges[at]) + 1, start + int(edges[at + 1])))


def _same_until(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading items two arrays share, found in steps that double."""
    at, step, length = 0, 16, min(len(left), len(right))
    left, right = left[:length], right[:length]
    while at < length:
        different = np.flatnonzero(left[at:at + step] != right[at:at + step])
        if different.size:
            return at + int(different[0])
        at, step = at + step, step * 2
    return length


def _scan(ids: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Every run of one segment, by rising period.

    A run with period q covers four multiples of q in a row, so only every q-th word is
    compared; where four agree, the stretch around them is measured.  A stretch inside a
    known run has that run's shorter period and is passed over.
    """
    length = len(ids)
    # Per word: where the known run that reaches furthest from it ends.
    reach = np.zeros(length, np.int64)
    for period in range(1, length // LEAST_PERIODS + 1):
        every = ids[::period]
        same = every[1:] == every[:-1]
        hits = np.flatnonzero(same[2:] & same[1:-1] & same[:-2]) * period
        done = 0
        for at in hits[reach[hits] <= hits + 3 * period].tolist() if hits.size else ():
            if at < done:
                continue
            start = at - _same_until(ids[:at][::-1], ids[:at + period][::-1])
            done = at + _same_until(ids[at:], ids[at + period:])
            end = done + period
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period) and reach[start] < end:
                np.maximum(reach[start:end], end, out=reach[start:end])
                yield start, end - start, period


def find_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs of a list of words as (start, length, period), in order."""
    numbers: dict[str, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    return sorted((start + at, length, period) for start, end in segments(ids) for at, length, period in _scan(ids[start:end]))


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words without the repeats: of each run only the first period stays."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every text of ``docs`` (doc_id long, text string).

    Words are separated by ASCII white space and numbered from 0.  A run is a stretch of words
    with smallest period q, at least 4 q and at least 6 words long, that no neighbouring word
    extends.  Returns one row per input row, repeated ones too: doc_id; runs, an array of
    (start, length, period) by start; and collapsed, the words outside the repeats joined by
    single spaces.  Null and empty texts have no runs and an empty collapsed text.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches):
        for batch in batches:
            found, texts = [], []
            for text in batch["text"]:
                words = WORD.findall(text.as_py() or "")
                runs = find_runs(words)
                found.append([{"start": s, "length": n, "period": q} for s, n, q in runs])
                texts.append(" ".join(collapse(words, runs)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(run_type)), pa.array(texts, pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
