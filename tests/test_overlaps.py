"""Overlapping held values against brute force, and turbine reports worked out by hand."""

from __future__ import annotations

import random

import pytest
from conftest import ts

from plantflux.functions.timefuncs import instant_micros
from plantflux.operators import turbines
from plantflux.operators.overlaps import overlaps, samples_during

SAMPLES = ("plant string, turbine string, signal string, ts timestamp, value double, state string, is_good boolean, "
           "seq long")
START, END = "2024-03-01 00:00", "2024-03-02 00:00"


def samples(spark, rows):
    """Samples of one turbine from (signal, time of day, value or state[, is_good])."""
    return spark.createDataFrame([
        ("V", "T1", s, ts(f"2024-03-01 {at}"), v if isinstance(v, float) else None, v if isinstance(v, str) else None,
         good[0] if good else True, i) for i, (s, at, v, *good) in enumerate(rows)], SAMPLES)


def test_overlaps_equal_brute_force(spark):
    rnd = random.Random(1)

    def side(n, name, longest):
        rows = []
        for i in range(n):
            begin = rnd.randrange(0, 10 ** 10)
            rows.append((rnd.choice("ab"), begin, begin + rnd.randrange(1, longest), i))
        return rows, spark.createDataFrame(rows, f"k string, begin long, stop long, {name} long")

    (few, left), (many, right) = side(40, "x", 5 * 10 ** 9), side(300, "y", 10 ** 8)
    got: dict = {}
    for r in overlaps(left, right, ["k"]).collect():
        assert r["begin"] < r["stop"]
        got[r["x"], r["y"]] = got.get((r["x"], r["y"]), 0) + r["stop"] - r["begin"]
    assert got == {(x, y): min(d, f) - max(c, e) for a, c, d, x in few for b, e, f, y in many
                   if a == b and c < f and e < d}


def test_power_while_running(spark):
    got = turbines.power_in_state(samples(spark, [
        ("Active Power", "00:00", 100.0), ("Active Power", "00:30", 200.0), ("Active Power", "01:00", 5.0, False),
        ("State", "00:00", "Stopped"), ("State", "00:15", " RUNNING "), ("State", "00:40", "Fault")]),
        "running", START, END).collect()
    assert [(r["bucket_ts"].hour, r["avg"], r["pass_minutes"]) for r in got] == [(0, pytest.approx(140), 25.0)]


def test_faults_are_unbroken_stretches(spark):
    rows = [("State", "00:00", "fault"), ("State", "01:00", "Running"), ("State", "02:00", "FAULT"),
            ("State", "02:30", "fault"), ("State", "03:00", "noise", False), ("State", "03:30", "Fault"),
            ("Wind Speed", "01:30", 8.0), ("Wind Speed", "01:45", 12.0), ("Active Power", "00:10", 50.0)]
    got = turbines.fault_events(samples(spark, rows), START, END).orderBy("start_ts").collect()
    assert [(r["start_ts"].strftime("%H:%M"), r["end_ts"] and r["end_ts"].strftime("%H:%M"), r["minutes"],
             r["state_before"]) for r in got] == [("00:00", "01:00", 60.0, None), ("02:00", "03:00", 60.0, "running"),
                                                  ("03:30", None, 1230.0, None)]
    assert [(r["speed_before"], r["power_before"]) for r in got] == [(None, None), (10.0, 50.0), (12.0, 50.0)]


def test_samples_filtered_by_another_signal(spark):
    power = samples(spark, [("Active Power", f"0{h}:{m:02d}", float(h)) for h in range(4) for m in (0, 59)])
    at = lambda text: instant_micros(f"2024-03-01 {text}")
    passing = spark.createDataFrame([("V", "T1", at("00:59"), at("01:00")), ("V", "T1", at("02:00"), at("03:30"))],
                                    "plant string, turbine string, begin long, stop long")
    got = samples_during(power, passing, turbines.TURBINE)
    assert got.columns == power.columns
    assert sorted(r["ts"].strftime("%H:%M") for r in got.collect()) == ["00:59", "02:00", "02:59", "03:00"]
