"""Repair of damaged conversations with the cheapest edits.

Each turn becomes one symbol: its role and whether it is cut off, or that it must go.  Equal
symbols in a row form a run.  A table of least costs, from where a conversation stands before a
turn to where it stands after it, serves every turn of a run, and its powers take a whole run in
a few steps.  Walking forward again with the costs still to come gives the edits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import groupby
from operator import add, itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.session import checkpointed

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
# Where a conversation stands: nothing said, after the system, after the user, after the assistant.
PLACES = range(4)
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
# The role that may follow at each place besides the system.
EXPECTED = ["user", "user", "assistant", "user"]
# The cost of completing a conversation at each place by insertions.
CLOSING = (0, 2 * INSERT_COST, INSERT_COST, 0)
# The symbol of a turn that must go; others are the role's initial, in upper case if cut off.
MUST_GO = "-"
OTHER_ROLE = "x"

PLAN_SCHEMA = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPAIRED_SCHEMA = "conv_id long, position long, edit string, role string, text string"


def _after(place: int) -> int:
    """The place after a turn of the expected role."""
    return NEXT[place, EXPECTED[place][0]]


def _turn_costs(symbol: str, place: int) -> list[tuple[str, float, int]]:
    """The edits of one turn at a place: letter, cost and the place after it."""
    options = [("D", DELETE_COST, place)]
    if symbol != MUST_GO:
        extra = TRUNCATED_COST if symbol.isupper() else 0
        if (place, symbol.lower()) in NEXT:
            options.append(("K", extra, NEXT[place, symbol.lower()]))
        options.append(("R", REROLE_COST + extra, _after(place)))
    return options


@cache
def _transition(symbol: str, power: int) -> tuple[tuple[float, ...], ...]:
    """Least costs from place to place over 2 ** power turns of one symbol, insertions included."""
    if power:
        half = _transition(symbol, power - 1)
        return tuple(tuple(min(row[k] + half[k][j] for k in PLACES) for j in PLACES) for row in half)
    table = []
    for start in PLACES:
        costs, place = [float("inf")] * len(PLACES), start
        for inserted in PLACES:
            for _, cost, end in _turn_costs(symbol, place):
                costs[end] = min(costs[end], inserted * INSERT_COST + cost)
            place = _after(place)
        table.append(tuple(costs))
    return tuple(table)


def _before(symbol: str, turns: int, after: tuple[float, ...]) -> tuple[float, ...]:
    """Costs still to come before a run of turns, given those after it."""
    power = 0
    while turns >> power:
        if turns >> power & 1:
            after = tuple(min(map(add, row, after)) for row in _transition(symbol, power))
        power += 1
    return after


def _unroll(symbol: str, turns: int, after: tuple[float, ...], place: int, letters: list[str]) -> int:
    """Append the edits of a run, the alphabetically first of the cheapest; returns the place reached."""
    if turns > 1:
        place = _unroll(symbol, turns - turns // 2, _before(symbol, turns // 2, after), place, letters)
        return _unroll(symbol, turns // 2, after, place, letters)
    before = _before(symbol, 1, after)
    while True:
        options = [*_turn_costs(symbol, place), ("I", INSERT_COST, _after(place))]
        letter, end = min((letter, end) for letter, cost, end in options if cost + (before if letter == "I" else after)[end] == before[place])
        letters.append(letter)
        place = end
        if letter != "I":
            return place


@lru_cache(maxsize=100_000)
def cheapest_edits(runs: tuple[tuple[str, int], ...]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation, given as runs of (symbol, turns).

    The letters stand for Delete, Insert, Keep and Rerole; among equally cheap edits the
    alphabetically first are taken.
    """
    ahead = [CLOSING]
    for symbol, turns in reversed(runs):
        ahead.append(_before(symbol, turns, ahead[-1]))
    cost, place, letters = ahead.pop()[0], 0, []
    for symbol, turns in runs:
        place = _unroll(symbol, turns, ahead.pop(), place, letters)
    letters.append("I" * (CLOSING[place] // INSERT_COST))
    return int(cost), "".join(letters)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield _batch(waiting, schema)
            waiting = []
    if waiting:
        yield _batch(waiting, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _arrow(schema: str) -> pa.Schema:
    return pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in (f.split() for f in schema.split(", "))])


def _plan(turns: Iterable[tuple]) -> tuple:
    """Counts and edits of one conversation, read once in order; keeps only its runs of symbols."""
    runs, counts = [], dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
    last, first, highest = None, None, None
    for _, turn, initial, fault in turns:
        if turn is not None:
            if first is None:
                first, highest = turn, turn
            elif turn != highest:
                counts["gaps"] += turn - highest - 1
                highest = turn
        if fault:
            counts[fault] += 1
        counts["illegal"] += last is not None and last + initial not in ("su", "ua", "au")
        last = initial
        symbol = initial if initial in ("s", "u", "a") else OTHER_ROLE
        symbol = MUST_GO if fault in ("blank", "duplicate") else symbol.upper() if fault else symbol
        if runs and runs[-1][0] == symbol:
            runs[-1][1] += 1
        else:
            runs.append([symbol, 1])
    cost, audit = cheapest_edits(tuple(map(tuple, runs)))
    return *counts.values(), cost, audit


def _apply(conv_id: int | None, audit: str, turns: Iterator[tuple]) -> Iterator[tuple]:
    """The turns that the edits leave or add."""
    place, position = 0, 0
    for edit in audit:
        role, text = EXPECTED[place], ""
        if edit != "I":
            kept_role, text = next(turns)
            if edit == "D":
                continue
            role = kept_role if edit == "K" else role
        place = NEXT[place, role[0]]
        yield conv_id, position, edit, role, text
        position += 1


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation of ``turns`` (conv_id long, turn long, role, text string).

    A repaired conversation is empty, or an optional system turn and then user and assistant in
    turns.  Blank turns and repeats of an earlier role and text are deleted, at a cost of 4 each;
    other turns are kept, deleted (4) or given another role (3), and a kept turn that does not
    end in ``.``, ``!`` or ``?`` costs 3 more; an empty turn may be added anywhere (3).

    Returns two tables.  The first has one row per conversation: conv_id; gaps, the turn numbers
    missing between its first and last; blank, duplicate and truncated, its turns by first
    fault; illegal, the neighbours out of order; cost and audit, the cheapest edits as letters
    (Delete, Insert, Keep, Rerole), the alphabetically first of several.  The second holds the
    repaired turns: conv_id, position from 0, edit, role and text; those of one conversation lie
    together and in order within a partition.

    Turns are ordered by turn, nulls first, then role, then text.  Null roles and texts count as
    empty, and rows with a null conv_id are one conversation.  A conversation streams through one
    task, which holds only its edits.
    """
    said = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    said = checkpointed(said.withColumn("again", F.row_number().over(same) > 1))
    fault = (F.when(~F.col("text").rlike("[^\\x20\\x09-\\x0D]"), "blank").when(F.col("again"), "duplicate")
             .when(~F.col("text").rlike("[.!?][\\x20\\x09-\\x0D]*\\z"), "truncated"))
    order = [F.asc_nulls_first("turn"), "role", "text", "again"]
    plan_schema, repaired_schema = _arrow(PLAN_SCHEMA), _arrow(REPAIRED_SCHEMA)

    def plan(batches):
        found = ((conv_id, *_plan(rows)) for conv_id, rows in groupby(_rows(batches), itemgetter(0)))
        return _batches(found, plan_schema)

    def repair(batches):
        found = (row for conv_id, rows in groupby(_rows(batches), itemgetter(0))
                 for row in _apply(conv_id, next(rows)[1], (r[2:] for r in rows)))
        return _batches(found, repaired_schema)

    plans = checkpointed(said.repartition("conv_id").sortWithinPartitions("conv_id", *order)
                         .select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")).mapInArrow(plan, PLAN_SCHEMA))
    # Each conversation's edits travel ahead of its turns, so no task looks them up.
    lead = plans.select("conv_id", "audit", *(F.lit(None).cast(said.schema[c].dataType).alias(c) for c in ("turn", "role", "text", "again")))
    both = lead.unionByName(said.withColumn("audit", F.lit(None).cast("string")))
    repaired = (both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *order)
                .select("conv_id", "audit", "role", "text").mapInArrow(repair, REPAIRED_SCHEMA))
    return plans, repaired
