"""As-of lookups, interpolation, raw ranges and gap filling on hand-made series."""

from __future__ import annotations

import datetime as dt

from plantflux.operators import cleaning
from tests.conftest import make_readings, ts

SERIES = [
    ("A", "2024-01-01 00:00", 10.0, True),
    ("A", "2024-01-01 00:04", 20.0, True),
    ("A", "2024-01-01 00:10", 40.0, True),
    ("A", "2024-01-01 00:15", None, False),
    ("A", "2024-01-01 00:18", 30.0, True),
    ("A", "2024-01-01 00:20", 30.0, True),
]


def naive(text):
    return ts(text).replace(tzinfo=None)


def test_fill_every_gap(spark):
    rows = [("G", "2024-01-01 00:00", 1.0, True), ("G", "2024-01-01 00:10", 2.0, True),
            ("G", "2024-01-01 00:40", 3.0, True), ("G", "2024-01-01 01:10", 4.0, True)]
    out = cleaning.fill_gaps(make_readings(spark, rows), "10m", chunk="20m")
    filled = sorted((r["ts"], r["value"]) for r in out.collect() if r["filled"])
    assert filled == [(naive("2024-01-01 00:20"), 2.0), (naive("2024-01-01 00:30"), 2.0),
                      (naive("2024-01-01 00:50"), 3.0), (naive("2024-01-01 01:00"), 3.0)]
    gaps = cleaning.find_gaps(make_readings(spark, rows), "10m", chunk="20m").collect()
    assert sorted(r["gap_minutes"] for r in gaps) == [30.0, 30.0]


def test_dedupe_and_conflicts(spark):
    rows = [("D", "2024-01-01 00:00", 1.0, True, 3), ("D", "2024-01-01 00:00", 2.0, True, 1),
            ("D", "2024-01-01 00:00", 2.0, True, 1), ("D", "2024-01-01 00:01", float("nan"), False, 4),
            ("D", "2024-01-01 00:01", float("nan"), False, 5)]
    df = make_readings(spark, rows)
    kept = {r["ts"]: r["seq"] for r in cleaning.dedupe_timestamps(df).collect()}
    assert kept == {naive("2024-01-01 00:00"): 1, naive("2024-01-01 00:01"): 4}
    conf = {r["ts"]: r for r in cleaning.duplicate_conflicts(df).collect()}
    assert conf[naive("2024-01-01 00:00")]["conflict"] and conf[naive("2024-01-01 00:00")]["deliveries"] == 2
    assert not conf[naive("2024-01-01 00:01")]["conflict"]
