"""Conversations rendered as training text, with a loss mask aligned to token offsets.

A conversation becomes ``MARK role MARK text`` for each turn and a closing ``MARK``.  MARK is
the tokenizer's own special token, so no token spans a border between a text and the
template.  Inside roles and texts, the bars after every ``<`` are one more than in the
original, so no text can hold a MARK, and taking one bar away restores the text.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MARK = "<|endoftext|>"
LEARNED_ROLE = "assistant"

FORMATTED_SCHEMA = "conv_id long, formatted string, token_ids array<int>, loss_mask array<boolean>"
READ_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def escape(text: str) -> str:
    """Make a text unable to hold a MARK."""
    return re.sub(r"<(\|+)", r"<\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<\|(\|+)", r"<\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Render (role, text) turns; returns the text and the sorted spans of learned texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = MARK + escape(role) + MARK, escape(text)
        at += len(head)
        if role == LEARNED_ROLE and body:
            spans.append((at, at + len(body)))
        at += len(body)
        parts += [head, body]
    return "".join([*parts, MARK]), spans


def mask_tokens(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in a span: one binary search over the span starts for all tokens."""
    if not spans or not offsets:
        return np.zeros(len(offsets), bool)
    tokens, edges = np.array(offsets), np.array(spans)
    at = np.searchsorted(edges[:, 0], tokens[:, 0], side="right") - 1
    return (at >= 0) & (tokens[:, 1] <= edges[at, 1]) & (tokens[:, 0] < edges[at, 1])


def format_conversations(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Format every conversation of ``turns`` (conv_id long, turn long, role, text string).

    ``vocabulary`` is the path of a byte-level tokenizer definition whose special token is
    MARK.  Returns conv_id, formatted, token_ids and loss_mask, which is true for exactly the
    tokens of assistant texts.  Turns are ordered by turn, then role, then text; repeated
    rows are turns of their own, and null roles and texts are empty.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = turns.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        tokenizer = Tokenizer.from_str(shared.value)
        for batch in batches:
            texts, ids, masks = [], [], []
            for turns_of in batch["turns"].to_pylist():
                text, spans = render([(t["role"], t["text"]) for t in turns_of])
                encoded = tokenizer.encode(text, add_special_tokens=False)
                texts.append(text)
                ids.append(encoded.ids)
                masks.append(mask_tokens(encoded.offsets, spans))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(texts, pa.string()), pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))],
                ["conv_id", "formatted", "token_ids", "loss_mask"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return grouped.mapInArrow(run, FORMATTED_SCHEMA)


def read_conversations(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """Read formatted conversations back from their tokens and mask, as a check of both.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed per turn),
    loss_chars and loss_sha256 (of all text under the mask) and formatted_chars.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = formatted.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        tokenizer = Tokenizer.from_str(shared.value)
        decode = lambda ids: tokenizer.decode(ids, skip_special_tokens=False)
        for batch in batches:
            rows = []
            for conv, ids, mask in zip(batch["conv_id"].to_pylist(), batch["token_ids"].to_pylist(), batch["loss_mask"].to_pylist()):
                text = decode(ids)
                fields = [unescape(x) for x in text.split(MARK)[1:-1]]
                turns = "".join(f"{role}\n{said}\n" for role, said in zip(fields[::2], fields[1::2]))
                edges = np.flatnonzero(np.diff(np.concatenate([[0], np.array(mask, np.int8), [0]])))
                learned = "".join(unescape(decode(ids[a:b])) for a, b in zip(edges[::2], edges[1::2]))
                rows.append((conv, len(fields) // 2, _sha(turns), len(learned), _sha(learned), len(text)))
            names = [x.split()[0] for x in READ_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))) if rows else {n: [] for n in names},
                                             schema=pa.schema([(x.split()[0], pa.int64() if x.endswith("long") else pa.string()) for x in READ_SCHEMA.split(", ")]))

    return formatted.select("conv_id", "token_ids", "loss_mask").mapInArrow(run, READ_SCHEMA)


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()
