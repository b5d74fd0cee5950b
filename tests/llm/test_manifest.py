"""The hash tree against one hashed level by level, on rows made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from plantflux.llm import manifest

ROW = "doc_id long, text string, source string, lang string, n_chars long, tree string"


def digest(*parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    values = (row["doc_id"], row["source"], row["lang"], row["n_chars"], row["text"])
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root and each leaf's siblings."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            run = nodes[a // 16 * 16:a // 16 * 16 + 16]
            siblings[i] += run[:a % 16] + run[a % 16 + 1:]
        at = [a // 16 for a in at]
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], siblings


def test_manifest_and_checks(spark):
    many = spark.range(4200).select(  # more than one block of leaves
        F.col("id").alias("doc_id"), F.concat(F.lit("Text "), "id").alias("text"), F.lit("big").alias("source"),
        F.lit("en").alias("lang"), F.lit(3).cast("long").alias("n_chars"), F.lit("x").alias("tree"))
    odd = [(9000, "", None, None, None, None), (9001, None, None, "en", 0, None), (9002, "é" * 60_000, "é", "", 1, "")]
    odd += [(9100 + i, f"T{i}", f"s{i}", "en", i, None) for i in range(17)]
    docs = many.unionByName(spark.createDataFrame(odd, ROW)).repartition(6)
    stored = manifest.build_manifest(docs)
    rows = sorted(docs.collect(), key=lambda r: r["doc_id"])
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf(r) for r in rows if r["source"] == s]) for s in sources}
    root, above = climb([trees[s][0] for s in sources])
    want = {}
    for source, last in zip(sources, above):
        for row, first in zip([r for r in rows if r["source"] == source], trees[source][1]):
            want[row["doc_id"]] = (leaf(row), trees[source][0], root, "".join(first + last))
    later = docs.withColumn("text", F.when(F.col("doc_id") % 10 == 3, "changed").otherwise(F.col("text")))
    later = later.unionByName(docs.where("doc_id = 5").withColumn("doc_id", F.lit(77_777).cast("long")))
    got = {r["doc_id"]: r for r in manifest.check_documents(later, stored).collect()}
    new = got.pop(77_777)
    assert (new["leaf"], new["siblings"], new["folded_root"], new["verified"]) == (None, None, None, False)
    assert got.keys() == want.keys()
    for i, row in got.items():
        assert tuple(row[c].hex() for c in ("leaf", "subroot", "root", "siblings")) == want[i]
        assert row["verified"] == (i % 10 != 3) == (row["folded_root"] == row["root"])


def test_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string, source string, lang string, n_chars long"
    docs = spark.createDataFrame([(1, "a", "s", "l", 1)] * 3 + [(None, "b", "s", "l", 1), (1, "c", "s", "l", 1)], schema)
    stored = manifest.build_manifest(docs)
    assert [r["verified"] for r in manifest.check_documents(docs, stored).collect()] == [True] * 5
    none = manifest.build_manifest(docs.limit(0))
    assert none.root is None
    assert [r["verified"] for r in manifest.check_documents(docs, none).collect()] == [False] * 5
    assert manifest.check_documents(docs.limit(0), stored).count() == 0


def test_nodes_lie_in_parts_cut_at_half_height():
    places = [manifest.address(d, np.arange(16 ** d), 4) for d in range(4)]
    assert sorted(np.concatenate(places)) == list(range(manifest.nodes_in(4)))
    assert list(places[1]) == list(range(1, 17))  # root and first level come first
    assert list(places[3][:16]) == list(range(18, 34)) and places[2][0] == 17  # then each part below, in one piece
