"""The shuffle into shards: exact sizes, nothing lost, counts drawn as a uniform shuffle would."""

from __future__ import annotations

from collections import Counter

import numpy as np

from plantflux.llm import sharding


def test_shards_hold_every_row_once(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_ROWS", 20)
    rows = [(i, f"text {i}", "old", i % 3) for i in range(1003)] + [(None, None, None, None)] * 4 + [(7, "text 7", "old", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, source int").repartition(7)
    got = sharding.shuffle_into_shards(docs, 5)
    assert got.columns == ["doc_id", "text", "source", "shard", "slot"]
    out = got.collect()
    assert Counter((r["doc_id"], r["text"], r["source"]) for r in out) == Counter((a, b, d) for a, b, _, d in rows)
    places: dict[int, list[int]] = {}
    for r in out:
        places.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(places) == [0, 1, 2, 3, 4]
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert {len(p) for p in places.values()} == {201, 202}
    order = [r["doc_id"] for r in sorted(out, key=lambda r: (r["shard"], r["slot"])) if r["doc_id"] is not None]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.15
    assert sharding.shuffle_into_shards(docs.limit(0), 5).count() == 0
    few = sharding.shuffle_into_shards(docs.limit(2), 5).collect()
    assert sorted((r["shard"], r["slot"]) for r in few) == [(0, 0), (1, 0)]


def test_counts_of_all_parts_fit():
    rng = np.random.default_rng(3)
    sizes = rng.integers(0, 60, 41)
    matrix = np.array([sharding.counts_of_part(sizes, 7, 1, i) for i in range(41)])
    assert (matrix >= 0).all() and (matrix.sum(axis=1) == sizes).all() and np.ptp(matrix.sum(axis=0)) <= 1


def test_counts_are_hypergeometric():
    rng = np.random.default_rng(4)
    ours = np.bincount([sharding.draw_count(rng, 12, 20, 9) for _ in range(20_000)], minlength=10)
    theirs = np.bincount(rng.hypergeometric(12, 20, 9, 200_000), minlength=10) / 10
    assert ((ours - theirs) ** 2 / (theirs + 1)).sum() < 30
    large = sharding.draw_count(rng, 4 * 10 ** 9, 28 * 10 ** 9, 16 * 10 ** 9)
    assert abs(large - 2 * 10 ** 9) < 10 ** 6
