"""Scalar column functions: dates, numbers, rounding, tag names and wildcards."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from plantflux.functions import coerce_numeric, parse_instant_text, round_to_second, to_utc, truncate_to_second
from plantflux.functions.tagfuncs import path_server, path_tag, tag_leaf, trim_tag, wildcard_regex
from plantflux.functions.timefuncs import export_cutoff, interval_micros


def _one(spark, col, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("y")).first()["y"]


@pytest.mark.parametrize("text, expected", [
    ("45292.5", dt.datetime(2024, 1, 1, 12, 0)),
    ("2024-01-01T00:10:00.0000000-06:00", dt.datetime(2024, 1, 1, 6, 10)),
    ("2024-03-01", dt.datetime(2024, 3, 1)),
    ("2024-03-01 05:06:07", dt.datetime(2024, 3, 1, 5, 6, 7)),
    ("3/7/2024", dt.datetime(2024, 3, 7)),
    ("2024-03-01T00:00:00Z", dt.datetime(2024, 3, 1)),
    (" 2024-03-01 ", dt.datetime(2024, 3, 1)),
    ("TBD", None), ("", None), (None, None), ("-5798", None), ("None", None),
])
def test_to_utc(spark, text, expected):
    assert _one(spark, to_utc(F.col("x")), text) == expected


def test_fraction_digits_are_truncated(spark):
    got = _one(spark, parse_instant_text(F.col("x")), "2024-03-11T15:55:19.1234567+01:00")
    assert got == dt.datetime(2024, 3, 11, 14, 55, 19, 123456)


@pytest.mark.parametrize("text, expected", [
    ("1.5", 1.5), (" 2 ", 2.0), ("\t-3e2", -300.0), (".5", 0.5), ("Bad", None), ("", None), ("NaN", None),
    ("1d", None), ("Infinity", None), ("-Infinity", None), (None, None), ("Comm Fail", None),
])
def test_coerce_numeric(spark, text, expected):
    assert _one(spark, coerce_numeric(F.col("x")), text) == expected


def test_round_half_even_and_truncate(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(base + dt.timedelta(seconds=s),) for s in (0.5, 1.5, 2.500001)]
    df = spark.createDataFrame(rows, "ts timestamp").select(round_to_second("ts").alias("r"),
                                                           truncate_to_second("ts").alias("t"))
    got = [(r["r"].second, r["t"].second) for r in df.collect()]
    assert got == [(0, 0), (2, 1), (3, 2)]


def test_tag_helpers(spark):
    df = spark.createDataFrame([(" \\\\HIST-A\\B1.P_KW\t",), ("//HIST-B/B2.SOC",), ("B3.V_DC ",)], "x string")
    out = df.select(path_server("x").alias("s"), path_tag("x").alias("t"), tag_leaf(trim_tag("x")).alias("l"))
    assert [tuple(r) for r in out.collect()] == [
        ("HIST-A", "B1.P_KW", "B1.P_KW"), ("HIST-B", "B2.SOC", "B2.SOC"), (None, "B3.V_DC", "B3.V_DC")]


def test_wildcards():
    rx = re.compile(wildcard_regex("*.wtg0?.state").replace("\\Q", "").replace("\\E", "").replace("(?is)", ""),
                    re.I)
    assert rx.match("W00000.WTG01.STATE") and not rx.match("W00000.WTG10.STATE")


def test_intervals_and_cutoff():
    assert interval_micros("10m") == 600_000_000 and interval_micros("1d") == 86_400_000_000
    assert interval_micros("00:15:00") == 900_000_000
    assert export_cutoff("2024-01-11 08:00") == dt.datetime(2024, 1, 11, tzinfo=dt.timezone.utc)
