"""Stored hourly summaries: arrivals in any order give the same periods and refresh only their own hours."""

from __future__ import annotations

import random

import pytest
from conftest import exchanges, make_readings
from pyspark.sql import functions as F

from plantflux.operators.samples import last_samples
from plantflux.operators.summaries import summarize
from plantflux.operators.summary_store import SummaryStore


def test_arrivals_in_any_order(spark, tmp_path):
    rnd = random.Random(4)
    rows = [(rnd.choice("AB"), f"2024-01-0{rnd.randrange(1, 5)} {rnd.randrange(24):02d}:{rnd.randrange(60):02d}",
             1e9 + rnd.random(), rnd.random() < 0.9) for _ in range(150)] + [("C", "2024-01-01 05:00", 7.0, True)]
    readings = make_readings(spark, rows)
    store = SummaryStore(spark, f"file://{tmp_path}/store")
    parts = [readings.where(F.col("seq") % 3 == i) for i in (2, 0, 1)]
    seen = None
    for part in parts:
        seen = part if seen is None else seen.unionByName(part)
        store.refresh(seen, part)
    store.refresh(seen, parts[0].limit(0))
    got = {(r["tag"], r["level"], r["period_ts"]): r for r in store.periods("2024-01-02", "2024-01-05").collect()}
    for level, step in (("day", "1d"), ("total", "3d")):
        want = summarize(readings, "2024-01-02", "2024-01-05", step, counts=True).collect()
        assert {k for k in got if k[1] == level} == {(r["tag"], level, r["bucket_ts"]) for r in want}
        for r in want:
            mine = got[r["tag"], level, r["bucket_ts"]]
            assert [mine[c] for c in ("avg", "min", "max", "covered_us", "n_good")] == pytest.approx(
                [r[c] for c in ("avg", "min", "max", "covered_us", "n_good")], rel=1e-12)
            assert mine["std"] == pytest.approx(r["std"], abs=1e-6)
    last = spark.read.parquet(f"file://{tmp_path}/store/refresh=3")
    touched = {(t, d) for (t, d, *_), i in zip(rows, range(len(rows))) if i % 3 == 1 for d in [d[:13]]}
    assert last.count() == len(touched)


def test_search_back_reads_only_what_it_needs(spark):
    readings = make_readings(spark, [("A", "2024-03-01 00:00", 1.0, True), ("A", "2024-03-01 00:00", 9.0, True),
                                     ("A", "2024-01-05 00:00", 2.0, True), ("B", "2023-06-01 00:00", 3.0, True),
                                     ("C", "2024-03-09 00:00", 4.0, True)])
    tags = spark.createDataFrame([("S1", t) for t in "ABCD"], "server string, tag string")
    got = last_samples(readings, tags, "2024-03-05").collect()
    assert {r["tag"]: r["value"] for r in got} == {"A": 1.0, "B": 3.0}
    assert last_samples(readings, tags, "2020-01-01") is None
    week = summarize(readings, "2024-03-05", "2024-03-10", "5d", tags=tags)
    assert {r["tag"]: r["covered_us"] / 86400e6 for r in week.collect()} == {"A": 5, "B": 5, "C": 1}
    plan = summarize(readings, "2024-03-05", "2024-03-10", "5d", tags=tags.where("tag = 'A'"))._jdf.queryExecution().toString()
    assert "2024-02-27" in plan  # the scan's lower bound


def test_periods_move_stored_hours_once(spark, tmp_path):
    readings = make_readings(spark, [("A", "2024-01-01 05:00", 7.0, True), ("A", "2024-01-02 06:00", 8.0, True)])
    store = SummaryStore(spark, str(tmp_path / "store"))
    store.refresh(readings, readings)
    assert exchanges(store.periods("2024-01-01", "2024-01-03")) == 1
