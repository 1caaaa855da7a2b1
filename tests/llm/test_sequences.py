"""Periodic runs, conversation repair and SentencePiece encoding against brute-force versions."""

import os
import random
import re
from itertools import groupby

import pytest
from sentencepiece import SentencePieceProcessor

from emberlake.llm import periodic, pieces, repair

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, runs string, decoded string"
# Made-up texts: nulls, odd white space, characters outside vocabularies, control strings, long runs.
ODD_TEXTS = [None, "", " ", "a  b ", "ﬁ Å é", "x▁y ▁▁", "a\x00b\n\tc", "<s> </s> <0x41>", "日本　語👍🏽", "a" * 3000, " " * 77 + "ﬁ" + " " * 33 + "the"]


def all_runs(words):
    """Every maximal stretch with smallest period q, at least 4 q and 6 words long, by trying all."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            part = words[at:end + q]
            if end > at and len(part) >= max(6, 4 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                found.append((at, len(part), q))
            at = end + 1
    return sorted(found)


def test_runs_equal_trying_all_stretches():
    rng = random.Random(1)
    for _ in range(3000):
        words, letters = [], "abcdefg"[:rng.choice([1, 2, 3, 5])]
        for _ in range(rng.randint(0, 6)):
            words += [rng.choice(letters) for _ in range(rng.randint(1, 7))] * rng.randint(1, 6) + ["x"] * rng.randint(0, 1)
        assert periodic.find_runs(words) == all_runs(words), words


def test_periodic_runs_of_odd_texts(spark):
    texts = [*ODD_TEXTS, "go on " * 5 + "now", "go on " * 5 + "now", "no\xa0break " * 6]
    rows = spark.createDataFrame([(i % 12, t, "r", "c") for i, t in enumerate(texts)], SCHEMA)
    found = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic.find_periodic_runs(rows).collect())
    expected = [(i % 12, all_runs(w := re.findall("[^ \t-\r]+", t or "")), w) for i, t in enumerate(texts)]
    assert [(i, runs) for i, runs, _ in found] == sorted((i, runs) for i, runs, _ in expected)
    assert sorted(c for _, runs, c in found if runs) == ["go on now", "go on now", "no\xa0break"]
    assert periodic.find_periodic_runs(rows.limit(0)).count() == 0


def cheapest(symbols):
    """Cost and letters of the cheapest repair, by carrying the best letters of every place along."""
    def put(best, place, entry):
        best[place] = min(entry, best.get(place, entry))

    def with_insertions(best):
        for _ in range(4):
            for place, (cost, letters) in list(best.items()):
                put(best, 3 if place == 2 else 2, (cost + 3, letters + "I"))
        return best

    follows = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
    best = with_insertions({0: (0, "")})
    for symbol in symbols:
        after = {}
        for place, (cost, letters) in best.items():
            put(after, place, (cost + 4, letters + "D"))
            if symbol != "-":
                extra = 3 * symbol.isupper()
                put(after, 3 if place == 2 else 2, (cost + 3 + extra, letters + "R"))
                if (place, symbol.lower()) in follows:
                    put(after, follows[place, symbol.lower()], (cost + extra, letters + "K"))
        best = with_insertions(after)
    return min(best[place] for place in (0, 3) if place in best)


def test_repairs_equal_a_search_turn_by_turn():
    rng = random.Random(2)
    for _ in range(3000):
        symbols = "".join(rng.choice("suaSUAxX-") * rng.choice([1, 1, 2, 9]) for _ in range(rng.randint(0, 7)))
        runs = tuple((s, len(list(turns))) for s, turns in groupby(symbols))
        assert repair.cheapest_edits(runs) == cheapest(symbols), symbols


def test_repaired_conversations_by_hand(spark):
    # Made-up turns with every fault, a null conversation, a null turn number and clashing column names.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "assistant", "cut"),
            (2, None, "system", "Be brief."), (2, 0, "user", None), (2, 1, None, "Who?"), (None, 0, "user", " \t")]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], "conv_id long, turn long, role string, text string, audit string, again string")
    plans, repaired = repair.repair_conversations(turns)
    assert {r[0]: tuple(r)[1:] for r in plans.collect()} == {
        1: (2, 0, 1, 1, 2, 8, "KKDD"), 2: (0, 1, 0, 0, 1, 10, "KDIR"), None: (0, 1, 0, 0, 0, 4, "D")}
    found = sorted(tuple(r) for r in repaired.collect())
    assert found == [(1, 0, "K", "user", "Hi."), (1, 1, "K", "assistant", "Yes."),
                     (2, 0, "K", "system", "Be brief."), (2, 1, "I", "user", ""), (2, 2, "R", "assistant", "Who?")]
    assert repair.repair_conversations(turns.limit(0))[1].count() == 0


@needs_tokenizers
def test_pieces_equal_the_library(spark):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library, rng = SentencePieceProcessor(model_file=path), random.Random(3)
    parts = ["a", "b", "the", "ing", " ", "  ", "er", "é", "日", "\n", "x", "0", "ﬁ", "in", "n", "t", "h", "e", "s"]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(500)]
    rows = spark.createDataFrame([(i, t, "r", "d") for i, t in enumerate(texts)], SCHEMA)
    for row in pieces.encode_pieces(rows, path, outputs="tokens").collect():
        ids = library.encode(texts[row.doc_id] or "", add_eos=True)
        assert row.token_ids == ids and row.n_tokens == len(ids) and row.decoded == library.decode(ids)


@needs_tokenizers
def test_a_word_is_looked_up_once_whatever_punctuation_follows():
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    with open(path, "rb") as file:
        encoder = pieces.PieceEncoder(file.read())
    text = "the sea, the sea. The sea!! (sea) sea². sea_2, sea\n\nsea;sea"
    ids, decoded = encoder.run(text)
    library = SentencePieceProcessor(model_file=path)
    assert [*map(int, ids.split(" "))] == library.encode(text, add_eos=True) and decoded == library.decode(library.encode(text))
    assert sorted(word for word in encoder if "sea" in word) == ["sea", "▁sea"]


def test_texts_are_cut_only_where_no_piece_goes_on():
    cut = lambda pieces_, text: pieces._word_pattern(pieces_).findall(text)
    assert cut(["▁a", "b", ".", "▁."], "▁ab..b▁▁.▁") == ["▁ab", "..", "b", "▁▁.", "▁"]
    assert cut(["a", "².", "²"], "a².a") == ["a", "².", "a"]
    assert cut(["a", "a.", "ab"], "▁ab.a▁b") == ["▁ab.a", "▁b"]
    assert cut(["a", "a\n", "ab"], "▁ab\na▁b") == ["▁ab\na", "▁b"]
    assert cut(["a▁b"], "▁a▁b\n") == ["▁a▁b\n"]
