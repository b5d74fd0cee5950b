"""Web archives and nearest neighbours against brute force, on rows made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from plantflux.llm import archives, neighbours


def test_archives_round_trip(spark, tmp_path):
    long = "".join(f"<p>{i}</p>" for i in range(90_000))
    html = {1: None, 2: "", 3: "<p>é</p>", 4: "<p>é</p>", 5: "a\r\n\r\nb", 6: long, 7: long} | {
        i: f"<html>page {i} {'text ' * (i % 50)}</html>" for i in range(10, 300)}
    pages = spark.createDataFrame([(i, f"http://a/{i} x", h, "t") for i, h in html.items()] + [(None, None, "n", None)],
                                  "page_id long, url string, html string, archive string").repartition(3)
    files = archives.write_archives(pages, f"file://{tmp_path}/out")
    got = {r["page_id"]: r for r in archives.read_archives(files).collect()}
    assert len(got) == len(html) + 1 and got[None]["record_type"] == "response"
    for i, h in html.items():
        payload = (h or "").encode()
        last = max(k for k, v in html.items() if (v or "") == (h or ""))
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(payload), archives.payload_digest(payload))
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("response", None) if i == last else ("revisit", last))
    few = archives.read_archives(archives.write_archives(pages.limit(0), str(tmp_path / "none")))
    assert few.count() == 0
    large = archives.read_archives(archives.write_archives(pages, str(tmp_path / "large"), revisit_from=100))
    assert {r["page_id"] for r in large.where("record_type = 'revisit'").collect()} == {6}


def test_nearest_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 700)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 24))
    vectors = (centres[rng.integers(0, 12, 2000)] + rng.normal(size=(2000, 24)) * 0.6).astype(np.float32)
    vectors[100:160] = vectors[100]  # one vector many times
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(9000, None, ""), (9001, [0.0] * 24, ""), (9002, [float("nan")] + [1.0] * 23, ""), (9003, [None] * 24, ""),
           (9004, [float("inf")] * 24, ""), (9005, [1.0], ""), (None, [1.0] * 24, "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string")
    got: dict[int, list] = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    wide = vectors.astype(np.float64)
    hits = 0
    for q in range(0, 2000, 20):
        score = np.einsum("nd,d->n", wide, wide[q])
        order = [i for i in np.lexsort((np.arange(2000), -score.round(9))) if i != q][:20]
        assert len(got[q]) == 20 and all(abs(score[i] - s) < 1e-9 for i, s in got[q])
        assert [s for _, s in got[q]] == sorted((s for _, s in got[q]), reverse=True)
        hits += len(set(order) & {i for i, _ in got[q]})
    assert set(got) == set(range(0, 2000, 20)) and hits / 2000 > 0.95
    assert [i for i, _ in got[100]] == list(range(101, 121))  # ties go to the smaller id
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
