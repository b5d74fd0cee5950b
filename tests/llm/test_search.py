"""Ranked search against SQL and brute force, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from plantflux.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, score string, item_id long, terms int, n string"


def terms(text):
    return TERM.findall((text or "").translate(FOLD))


def ranked(docs, items, best):
    """Every item's documents, scored one by one."""
    held = {d: Counter(terms(t)) for d, t in docs}
    n = {d: sum(c.values()) for d, c in held.items()}
    some, total = sum(v > 0 for v in n.values()), sum(n.values())
    df = Counter(t for c in held.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for d, c in held.items():
            m = 25 + (75 * n[d] * some) // total
            s = sum(math.floor(1000 * math.log((2 * some + 2) / (2 * df[t] + 1)))
                    * ((10 ** 9 * c[t]) // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            scores.append((-s, d))
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(x for x in scores if x[0] < 0)[:best])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    words = [f"t{i}" for i in range(60)] + ["Éa", "éa", "ß9", "the", "THE"]
    docs = [(i, " ".join(rnd.choices(words, k=rnd.choice([1, 3, 20, 80])))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, " .;- "), (303, docs[4][1]), (304, docs[4][1]), (305, "the " * 50_000),
             (306, "x" * 100_000)]
    items = [(1, "the T3 t3 t4"), (2, " ".join(words)), (3, None), (4, ""), (5, "unheard of"), (6, docs[7][1]),
             (7, "x" * 100_000), (8, " ".join(words * 2) + " more " + " ".join(f"t{i}x" for i in range(90)))]
    return docs, items


def test_search(spark, rows):
    docs, items = rows
    table = spark.createDataFrame([(*d, "s", 1, 2, "n") for d in docs], SCHEMA).repartition(5)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    want = ranked(docs, items, 10)
    assert sorted(map(tuple, search.search(table, asked).collect())) == want
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.execute("CREATE TABLE benchmark (item_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", docs)
    con.executemany("INSERT INTO benchmark VALUES (?, ?)", items)
    assert sorted(con.sql(search.LEXICAL_SEARCH_SQL).fetchall()) == want
    assert search.search(table.limit(0), asked).count() == 0
    assert search.search(table, asked.limit(0)).count() == 0


def test_search_in_passes(spark, rows, monkeypatch):
    docs, items = rows
    monkeypatch.setattr(search, "ITEM_BYTES", 60_000)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = search.search(table, spark.createDataFrame(items, "item_id long, text string"), best=3)
    assert sorted(map(tuple, got.collect())) == ranked(docs, items, 3)


def test_groups_by_mask():
    rng = np.random.default_rng(2)
    holds = rng.random((95, 200)) < 0.3
    holds[:, 100:] = holds[:, :100]  # every document twice
    most = rng.integers(0, 1000, 95)
    group, bound = search.group_by_mask([np.flatnonzero(h) for h in holds], most, 200)
    assert (group[100:] == group[:100]).all() and len(bound) == len({h.tobytes() for h in holds.T})
    assert (bound[group] == most @ holds).all()
