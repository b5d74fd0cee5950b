"""Suggested corrections of tag names against a comparison of every pair."""

from __future__ import annotations

import random

from plantflux.operators.similar_names import nearest_names, suggest_corrections


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_names_equal_all_pairs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("ab.é😀") for _ in range(rng.randrange(0, 7))) for _ in range(160)]
    names, candidates = set(words[:60]), set(words[60:])
    got = {tuple(r) for r in nearest_names(spark.createDataFrame([(n,) for n in [*names, None]], "name string"),
                                           spark.createDataFrame([(c,) for c in [*candidates, None]],
                                                                 "candidate string")).collect()}
    want = set()
    for n in names:
        best = min(edits(n, c) for c in candidates)
        want |= {(n, c, best) for c in candidates if edits(n, c) == best and best <= 2}
    assert got == want


def test_suggestions(spark):
    listings = spark.createDataFrame(
        [("S1", " P1.Wind "), ("s1", "p1.wind"), ("S1", "P1.WNID"), (None, "P1.POWER"), ("S1", "MOVED"),
         ("S1", "NOTHING.LIKE.IT")], "server string, tag string")
    catalog = spark.createDataFrame([("S1", "P1.WIND"), ("S1", "P1.WIDE"), ("S2", "P1.Wide"), ("S2", "Moved"),
                                     ("S1", "P1.POWR"), ("S1", "P1.POWR")], "server string, tag string")
    got = {tuple(r) for r in suggest_corrections(listings, catalog).collect()}
    assert got == {("s1", "p1.wnid", "S1", "P1.WIDE", 2), ("s1", "p1.wnid", "S2", "P1.Wide", 2),
                   (None, "p1.power", "S1", "P1.POWR", 1), ("s1", "moved", "S2", "Moved", 0),
                   ("s1", "nothing.like.it", None, None, None)}
