"""Resume points, slices, batches, backfill and checkpoint advance on small made-up tables."""

from __future__ import annotations

import datetime as dt

from plantflux.operators import incremental as inc

CK = "export string, plant string, tag string, last_ts timestamp, run_ts timestamp"


def utc(*a):
    return dt.datetime(*a, tzinfo=dt.timezone.utc)


def test_slices_tile_the_range(spark):
    starts = spark.createDataFrame([("P", "T", utc(2024, 1, 1))], "plant string, tag string, start timestamp")
    s = inc.time_slices(starts, utc(2024, 1, 11), 4, "10m").orderBy("slice_no").collect()
    assert [r["n_buckets"] for r in s] == [576, 576, 288]
    assert s[-1]["last_bucket"] == dt.datetime(2024, 1, 10, 23, 50)
    assert all(a["slice_end"] == b["slice_start"] for a, b in zip(s, s[1:]))


def test_batches_by_list_order(spark):
    rows = [("solar", "P", f"T{i:04d}", utc(2024, 1, 1), "s", "x", i, 0) for i in range(1001)]
    df = spark.createDataFrame(rows, "export string, plant string, tag string, start timestamp, _src string, "
                                     "_sheet string, _col int, _row int")
    counts = sorted(r["count"] for r in inc.tag_batches(df, 1000).groupBy("batch").count().collect())
    assert counts == [1, 1000]
    counts = sorted(r["count"] for r in inc.tag_batches(df, 500).groupBy("batch").count().collect())
    assert counts == [1, 500, 500]


def test_resume_backfill_and_new(spark):
    listed = spark.createDataFrame([("P", "A", utc(2024, 1, 1)), ("P", "B", utc(2024, 1, 1)),
                                    ("Q", "C", None)], "plant string, tag string, cod timestamp")
    cps = spark.createDataFrame([("solar", "P", "A ", utc(2024, 1, 4, 23, 50), utc(2024, 1, 5)),
                                 ("solar", "P", "A", utc(2024, 1, 3, 23, 50), utc(2024, 1, 4)),
                                 ("solar", "P", "B", None, utc(2024, 1, 5))], CK)
    r = {r["tag"]: r for r in inc.resume_points(listed, cps, "solar", "10m").collect()}
    assert r["A"]["start"] == dt.datetime(2024, 1, 5) and r["A"]["source"] == "checkpoint"
    assert r["B"]["source"] == "cod" and r["C"]["source"] == "none"
    new = {r["tag"]: r["is_new"] for r in inc.split_new_tags(listed, cps, "solar").collect()}
    assert new == {"A": False, "B": True, "C": True}
    b = inc.backfill_ranges(listed, cps, "solar", utc(2024, 1, 11)).collect()
    assert [(x["tag"], x["range_start"], x["range_end"]) for x in b] == [
        ("B", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 5))]


def test_checkpoint_stops_before_a_failed_slice(spark):
    slices = spark.createDataFrame([
        ("solar", "P", "T", 0, "f0", utc(2024, 1, 4, 23, 50)), ("solar", "P", "T", 1, "f1", utc(2024, 1, 8, 23, 50)),
        ("solar", "P", "T", 2, "f2", utc(2024, 1, 10, 23, 50)), ("solar", "P", "U", 0, "g0", utc(2024, 1, 4, 23, 50))],
        "export string, plant string, tag string, slice_no int, file string, last_bucket timestamp")
    delivered = spark.createDataFrame([("f0", True), ("f1", False), ("f2", True), ("g0", False)],
                                      "file string, delivered boolean")
    got = {r["tag"]: r["last_ts"] for r in inc.advance_checkpoints(slices, delivered).collect()}
    assert got == {"T": dt.datetime(2024, 1, 4, 23, 50)}


def test_upsert_keeps_other_entries(spark):
    old = spark.createDataFrame([("solar", "P", "A", utc(2024, 1, 1), utc(2024, 1, 2)),
                                 ("wind", "W", "X", utc(2024, 1, 1), utc(2024, 1, 2))], CK)
    upd = spark.createDataFrame([("solar", "P", "A", utc(2024, 1, 9))], "export string, plant string, tag string, "
                                                                      "last_ts timestamp")
    got = {(r["export"], r["tag"]): (r["last_ts"], r["run_ts"])
           for r in inc.upsert_checkpoints(old, upd, utc(2024, 1, 10)).collect()}
    assert got[("solar", "A")] == (dt.datetime(2024, 1, 9), dt.datetime(2024, 1, 10))
    assert got[("wind", "X")] == (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2))


def test_backlog(spark):
    starts = spark.createDataFrame([("P", "A", utc(2024, 1, 10)), ("P", "B", utc(2024, 1, 9)),
                                    ("Q", "C", utc(2024, 1, 12))], "plant string, tag string, start timestamp")
    got = {r["plant"]: r for r in inc.estimate_backlog(starts, utc(2024, 1, 11), "10m").collect()}
    assert set(got) == {"P"}
    assert got["P"]["n_tags"] == 2 and got["P"]["max_intervals"] == 288 and got["P"]["points"] == 576
    assert got["P"]["tag_days"] == 3.0 and got["P"]["fleet_tag_days"] == 3.0
