"""Exact, near and substring duplicates against brute force on small tables."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from emberlake.llm import exact, simhash, substrings

SCHEMA = "doc_id long, text string, digest string, component string"
RNG = random.Random(5)
WORDS = ["".join(RNG.choice("abcdefgé") for _ in range(6)) for _ in range(400)]
LONG = " ".join(RNG.choice(WORDS) for _ in range(300))
NEAR = LONG.split()
NEAR[150] = "changed"
# Made-up rows: copies, a near copy, nulls, empty texts, a repeated row and very long texts.
ROWS = [(i, t, "x", None) for i, t in [
    (1, LONG), (2, LONG), (3, " ".join(NEAR)), (4, None), (5, ""), (6, " \t"), (7, "One two"), (8, "one TWO"), (9, "one two"), (9, "one two"),
    (None, "one two"), (10, "a" * 5000), (11, "ab" * 3000), (12, "x " + LONG[40:700]), (13, LONG * 20), (14, "É" * 99), (-3, LONG[:99])]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def by_text(rows):
    return sorted(rows, key=str)


def test_perfect_slots_are_a_permutation():
    for n in (1, 2, 7, 500):
        digests = np.random.default_rng(n).integers(0, 256, (n, 32), dtype=np.uint8)
        moves, slots = exact.perfect_slots(digests)
        assert sorted(slots) == list(range(n))
        assert (exact.find_slots(digests, moves, n) == slots).all()


def test_exact_duplicates_match_grouping_by_text(docs):
    groups = {}
    for i, text, *_ in ROWS:
        groups.setdefault(text or "", []).append(i)
    want = []
    for i, text, *_ in ROWS:
        ids = groups[text or ""]
        keep = max(x for x in ids if x is not None)
        want.append((i, keep, len(ids), i == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    assert by_text(map(tuple, exact.find_exact_duplicates(docs).collect())) == by_text(want)


def test_one_row_of_each_text_stays(docs):
    kept = exact.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted({t or "" for _, t, *_ in ROWS})


def test_fingerprint_follows_its_definition():
    text = "The quick  brown\nfox JUMPS é over"
    words = ["the", "quick", "brown", "fox", "jumps", "é", "over"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(4)]
    assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash.fingerprint("a B") == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \t") == 0


def test_near_duplicates_match_all_pairs(spark):
    # Chains of fingerprints a few bits apart, so components are wider than one link.
    rng, marks = random.Random(2), []
    for _ in range(30):
        mark = rng.getrandbits(64)
        for _ in range(8):
            marks.append(mark)
            for _ in range(rng.randrange(1, 7)):
                mark ^= 1 << rng.randrange(64)
    marks = sorted(set(marks))
    signed = [(i, m - (1 << 64) if m >> 63 else m, 1) for i, m in enumerate(marks)]
    found = simhash.link_fingerprints(spark.createDataFrame(signed, "doc_id long, fingerprint long, size long"))
    label = list(range(len(marks)))
    for _ in marks:
        for i, a in enumerate(marks):
            for j in range(i):
                if (a ^ marks[j]).bit_count() <= 4:
                    label[i] = label[j] = min(label[i], label[j])
    assert {r.node: r.component for r in found.collect()} == dict(enumerate(label))


def test_thresholds_add_up_and_avoid_a_heavy_part():
    costs = [[0, 5, 9, 50], [0, 5, 9, 50], [0, 900, 9000, 90000], [0, 5, 9, 50]]
    chosen = simhash.allocate_thresholds(costs, 1)
    assert sum(chosen) == 1 and chosen[2] == -1


def test_near_duplicates_keep_the_smallest_id(docs):
    found = {r.doc_id: r.component_id for r in simhash.find_near_duplicates(docs).collect()}
    assert found[2] == 1 and found[4] == found[5] == found[6] == 4 and found[8] == 7
    assert simhash.drop_near_duplicates(docs).columns == docs.columns


def removed_by_brute_force(rows):
    seen, out = set(), []
    for i, text in sorted(((i, t or "") for i, t, *_ in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        data = text.encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(data[p:p + 100])
        runs = sum(1 for p, g in enumerate(gone) if g and not (p and gone[p - 1]))
        out.append((i, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def test_repeated_strings_match_brute_force(docs):
    found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in substrings.remove_repeated_strings(docs).collect()]
    assert by_text(found) == by_text(removed_by_brute_force(ROWS))


def test_a_passage_with_many_surroundings_spreads_over_tasks(spark):
    # Made-up texts: one passage between random letters, in enough rows to exceed one transform.
    rng = random.Random(8)
    around = lambda: "".join(rng.choices("abcdefghij", k=90))
    rows = [(i, around() + LONG[:130] + around(), "x", None) for i in range(12_000)]
    data = "".join(r[1] for r in rows).encode()
    ends = np.cumsum([len(r[1].encode()) for r in rows])
    grams, starts, sizes = substrings.find_runs(np.frombuffer(data, np.uint8), ends)
    runs = np.zeros(len(grams), substrings.RUN)
    runs["gram"], runs["content"], runs["at"], runs["size"] = grams, np.arange(len(grams)), starts, sizes
    met = substrings._meet(pa.table({"shard": [0], "runs": [runs.tobytes()]})).to_pandas()
    together = met[met["shard"] >= 0].groupby("gram")["size"].agg(lambda s: (s + substrings.STRING_BYTES - 1).sum())
    assert len(met) > 12_000 and (together <= substrings.TRANSFORM_BYTES).all()
    found = substrings.remove_repeated_strings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert by_text((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == by_text(removed_by_brute_force(rows))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact.find_exact_duplicates(none).count() == 0
    assert exact.drop_exact_duplicates(none).count() == 0
    assert simhash.find_near_duplicates(none).count() == 0
    assert substrings.remove_repeated_strings(none).count() == 0
