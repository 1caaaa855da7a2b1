"""Name suggestions against a comparison of all pairs."""

import random

from emberlake.operators.names import nearest_names


def distance(a, b):
    """Edit distance by the textbook table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_comparing_all_pairs(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdé_ ", k=rng.randint(0, 9)))
    # Made-up names, some in other case, with outer spaces, far from everything or empty.
    names = sorted({word() for _ in range(150)} | {"Türkiye", "  ABCD_", "", "zzzzzzzzzzzzzzzzzzzzzzzz"})
    known = [word() for _ in range(60)] + ["Abcd", "abcd", "Turkiye", "Turkiye"]
    fold = lambda s: s.lower().replace("_", " ").strip()
    expected = {n: min((distance(fold(n), fold(k)), k.encode()) for k in known) for n in names}
    found = nearest_names(spark.createDataFrame([(n,) for n in [*names, None]], "name string"), spark.createDataFrame([(k,) for k in [*known, None]], "known string")).collect()
    assert {r.name: (r.distance, r.suggestion.encode()) for r in found if r.name is not None} == expected
    assert len(found) == len(names) + 1
    nothing = nearest_names(spark.createDataFrame([("a",)], "name string"), spark.createDataFrame([], "known string")).collect()
    assert [tuple(r) for r in nothing] == [("a", None, None)]
