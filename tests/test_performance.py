"""Power curves, energy balances, REST history and channel-list reviews on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from plantflux.operators.performance import energy_balance, power_curves, specific_yield
from plantflux.operators.validation import review_listings
from plantflux.sources.fetch import history_of_fetches
from tests.conftest import make_readings, ts

LISTED = ("source string, sheet string, row_no int, col_no int, plant string, asset string, server string, "
          "label string, tag string")


def listed(spark, rows):
    return spark.createDataFrame([("book", "sheet", i, 0, *r) for i, r in enumerate(rows)], LISTED)


def test_power_curve_bins_common_intervals(spark):
    signals = listed(spark, [("W", "T1", "s1", "Wind Speed", "ws"), ("W", "T1", "s1", "Active Power", "kw"),
                             ("W", "T1", "s1", "Wind Speed", "OTHER"), ("W", None, "s1", "Wind Speed", "OTHER")])
    r = make_readings(spark, [("WS", "2024-03-01 00:00", 5.2, True), ("WS", "2024-03-01 00:10", 5.4, True),
                              ("WS", "2024-03-01 00:20", 7.0, True), ("KW", "2024-03-01 00:00", 100.0, True),
                              ("KW", "2024-03-01 00:10", -20.0, True), ("KW", "2024-03-01 00:20", 0.0, False),
                              ("OTHER", "2024-03-01 00:00", 30.0, True)])
    got = power_curves(r, signals, "2024-03-01 00:00:00", "2024-03-01 00:30:00", speed_label="Wind Speed",
                       power_label="Active Power").collect()
    assert [(g["plant"], g["turbine"], g["speed_bin"], g["n_buckets"]) for g in got] == [("W", "T1", 5.0, 2)]
    assert got[0]["mean_speed"] == pytest.approx(5.3) and got[0]["mean_power"] == pytest.approx(40.0)


def test_energy_balance(spark):
    tags = listed(spark, [("P", "I1", "S1", "Inverter Power Tag", "inv"), ("P", "I1", "S1", "Inverter Power Tag", "INV"),
                          ("P", None, "S1", "Revenue Power Tag", "rev"), ("P", None, "S1", "Revenue Energy Tag", "cnt")])
    r = make_readings(spark, [("INV", "2024-03-01 12:00", 500.0, True), ("INV", "2024-03-01 18:00", 0.0, False),
                              ("CNT", "2024-02-29 20:00", 10.0, True), ("CNT", "2024-03-01 20:00", 13.0, True),
                              ("CNT", "2024-03-01 23:00", 99.0, False), ("CNT", "2024-03-03 00:00", 14.5, True)])
    got = energy_balance(r, tags, "2024-03-01 00:00:00", 2, inverter_label="Inverter Power Tag",
                         revenue_label="Revenue Power Tag", counter_label="Revenue Energy Tag").orderBy("day").collect()
    assert [(g["day"].day, g["revenue_mwh"], g["counter_mwh"], g["inverters"]) for g in got] == \
        [(1, None, 3.0, 1), (2, None, 1.5, 0)]
    assert got[0]["inverter_mwh"] == pytest.approx(3.0) and got[1]["inverter_mwh"] is None


def test_specific_yield_against_the_plants_median(spark):
    inverters = spark.createDataFrame(
        [("book", 3, "P", "I1", 2.0, "s1", "a"), ("book", 4, "P", "I2", 1.0, "S1", "B"),
         ("copy", 3, "P", "I1", 1.0, "S1", "A"), ("book", 9, "Q", "I1", 1.0, "S1", "C")],
        "source string, row_no int, plant string, group_name string, dc_cap_mw double, server string, tag string")
    r = make_readings(spark, [("A", "2024-03-01 06:00", 1000.0, True), ("A", "2024-03-01 18:00", 0.0, False),
                              ("B", "2024-03-01 12:00", 500.0, True), ("B", "2024-03-01 16:00", 0.0, False),
                              ("C", "2024-03-01 12:00", 0.0, True), ("C", "2024-03-01 13:00", None, False)])
    got = {(g["source"], g["row_no"]): g for g in specific_yield(r, inverters, "2024-03-01 00:00:00", 2).collect()}
    assert {k: (g["energy_mwh"], g["covered_hours"], g["specific_yield"], g["plant_median"]) for k, g in got.items()} == {
        ("book", 3): (12.0, 12.0, 6.0, 6.0), ("book", 4): (2.0, 4.0, 2.0, 6.0), ("copy", 3): (12.0, 12.0, 12.0, 6.0),
        ("book", 9): (0.0, 1.0, 0.0, 0.0)}
    assert got["copy", 3]["relative_yield"] == 2.0 and got["book", 9]["relative_yield"] is None


def page(response_id, request_id, page_no, points, status="Good"):
    """A received page with made-up points (minute, value) of tag A."""
    data = {"A": [{"t": f"2024-03-01T00:{m:02d}:00Z", "v": v} for m, v in points]}
    body = json.dumps({"statusCode": status, "data": data})
    return response_id, request_id, page_no, "R", ts("2024-03-02 00:00"), status, None, body


def test_fetched_lists_are_halved_to_the_failing_pair(spark):
    when = dt.datetime(2024, 3, 1)
    fetches = spark.createDataFrame([(1, ["A", None, "B", "C", "A", "D"]), (2, ["E"])],
                                    "fetch_id long, tags array<string>")
    replies = spark.createDataFrame(
        [(1, "A", 1, "Good", [(when, 5.0)]), (1, "A", 0, "Good", [(when, 1.0)]), (1, "B", 0, "Good", [(when, None)]),
         (1, "C", 0, "Good", [(when, 3.0)]), (1, "D", 0, "Good", [(when, 4.0)]), (1, "D", 1, "Error", None)],
        "fetch_id long, tag string, page_no int, status string, points array<struct<ts:timestamp,value:double>>")
    got = {(g["fetch_id"], g["kind"], g["tag"], g["value"]) for g in history_of_fetches(fetches, replies).collect()}
    assert got == {(1, "point", "A", 1.0), (1, "point", "B", None), (1, "dropped", "C", None), (1, "dropped", "D", None)}


def test_review_of_listings(spark):
    schema = "export string, plant string, server string, tag string"
    now = spark.createDataFrame([("solar", "P ", "S1", "A"), ("solar", "P", "S1", "b"), ("solar", "P", "S1", "B")], schema)
    new = spark.createDataFrame([("solar", "P", "S2", "a"), ("solar", "P", "S1", "C"), ("solar", "P", "s2", "c"),
                                 ("solar", "Q", None, "A")], schema)
    catalog = spark.createDataFrame([("S2", "C"), ("S1", "A")], "server string, tag string")
    rows = {(g["plant"], g["tag"], g["change"], g["known"]) for g in review_listings(now, new, catalog).collect()}
    assert rows == {("P", "b", "removed", False), ("P", "c", "added", True), ("Q", "a", "added", False)}
    assert {(g["tag"], g["change"]) for g in review_listings(new, now, catalog).collect()} == \
        {("b", "added"), ("c", "removed"), ("a", "removed")}
