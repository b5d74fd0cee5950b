"""Time-weighted and event-weighted summaries on small hand-made series."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from plantflux.operators.samples import needed_readings
from plantflux.operators.summaries import event_weighted, summarize
from tests.conftest import exchanges, make_readings, ts

# One irregular series: 10, 20, 40, bad, 30, 30 at 00:00, 00:04, 00:10, 00:15, 00:18, 00:20.
SERIES = [
    ("A", "2024-01-01 00:00", 10.0, True),
    ("A", "2024-01-01 00:04", 20.0, True),
    ("A", "2024-01-01 00:10", 40.0, True),
    ("A", "2024-01-01 00:15", None, False),
    ("A", "2024-01-01 00:18", 30.0, True),
    ("A", "2024-01-01 00:20", 30.0, True),
]


def _rows(df):
    return {r["bucket_ts"].replace(tzinfo=dt.timezone.utc): r for r in df.collect()}


@pytest.fixture(scope="module")
def series(spark):
    return make_readings(spark, SERIES)


def test_step_mean_std_min_max(series):
    out = _rows(summarize(series, "2024-01-01 00:00", "2024-01-01 00:20", "10m"))
    a, b = out[ts("2024-01-01 00:00")], out[ts("2024-01-01 00:10")]
    assert a["covered_us"] == 10 * 60e6 and b["covered_us"] == 7 * 60e6
    assert a["avg"] == pytest.approx(16) and b["avg"] == pytest.approx(37.142857, abs=1e-6)
    assert a["std"] == pytest.approx(4.898979, abs=1e-6) and b["std"] == pytest.approx(4.517540, abs=1e-6)
    assert (a["min"], a["max"], b["min"], b["max"]) == (10, 20, 30, 40)


def test_linear(series):
    out = _rows(summarize(series, "2024-01-01 00:00", "2024-01-01 00:20", "10m", method="linear"))
    a, b = out[ts("2024-01-01 00:00")], out[ts("2024-01-01 00:10")]
    assert a["avg"] == pytest.approx(24) and b["avg"] == pytest.approx(37.142857, abs=1e-6)
    assert a["std"] == pytest.approx(8.793937, abs=1e-6) and b["std"] == pytest.approx(4.517540, abs=1e-6)
    assert (a["min"], a["max"]) == (10, 40)


def test_whole_range_and_carry_in(series):
    whole = summarize(series, "2024-01-01 00:00", "2024-01-01 00:20", "20m").collect()
    assert whole[0]["avg"] == pytest.approx(24.705882, abs=1e-6)
    carried = summarize(series, "2024-01-01 00:02", "2024-01-01 00:10", "8m").collect()
    assert carried[0]["avg"] == pytest.approx(17.5)


def test_filtered(series):
    out = _rows(summarize(series, "2024-01-01 00:00", "2024-01-01 00:20", "10m", where=F.col("_v") >= 20))
    assert out[ts("2024-01-01 00:00")]["avg"] == pytest.approx(20)
    assert out[ts("2024-01-01 00:10")]["avg"] == pytest.approx(37.142857, abs=1e-6)


def test_event_weighted(series):
    out = _rows(event_weighted(series, "2024-01-01 00:00", "10m", end="2024-01-01 00:20"))
    a, b = out[ts("2024-01-01 00:00")], out[ts("2024-01-01 00:10")]
    assert a["avg"] == 15 and b["avg"] == 35
    assert a["std"] == pytest.approx(7.071068, abs=1e-6) and b["std"] == pytest.approx(7.071068, abs=1e-6)


def test_constant_large_value_has_zero_deviation(spark):
    rows = [("C", f"2024-01-01 00:{m:02d}", 123456789.123, True) for m in range(0, 60, 3)]
    out = summarize(make_readings(spark, rows), "2024-01-01 00:00", "2024-01-01 02:00", "10m").collect()
    assert out and all(r["std"] == 0 for r in out)


def test_sub_bucket_combination_matches_direct(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for i in range(300):
        m = rnd.randrange(0, 3 * 24 * 60)
        rows.append(("R", f"2024-01-0{1 + m // 1440} {m % 1440 // 60:02d}:{m % 60:02d}", 1e6 + rnd.random(),
                     rnd.random() > 0.1))
    df = make_readings(spark, rows)
    direct = _rows(summarize(df, "2024-01-01", "2024-01-04", "1d", chunk="7d"))
    split = _rows(summarize(df, "2024-01-01", "2024-01-04", "1d", chunk="1h"))
    assert direct.keys() == split.keys()
    for k in direct:
        for f in ("avg", "min", "max", "covered_us"):
            assert split[k][f] == pytest.approx(direct[k][f], rel=1e-12)
        assert math.isclose(split[k]["std"], direct[k]["std"], rel_tol=1e-6, abs_tol=1e-9)


def test_input_order_and_duplicates_do_not_matter(spark):
    base = SERIES + [("A", "2024-01-01 00:04", 99.0, True, 100)]
    df1 = make_readings(spark, base)
    df2 = make_readings(spark, list(reversed(base)))
    a = summarize(df1, "2024-01-01 00:00", "2024-01-01 00:20", "10m").orderBy("bucket_ts").collect()
    b = summarize(df2, "2024-01-01 00:00", "2024-01-01 00:20", "10m").orderBy("bucket_ts").collect()
    assert [r["avg"] for r in a] == pytest.approx([r["avg"] for r in b])


def test_ranges_of_known_tags_read_history_only_for_silent_ones(spark, tmp_path):
    rows = [("BUSY", f"2024-03-{d:02d} 12:00", float(d), True) for d in range(1, 15)]
    rows += [("SILENT", "2024-01-01 00:00", 3.0, True), ("SILENT", "2024-01-02 00:00", 5.0, True),
             ("SILENT", "2024-01-02 00:00", 6.0, True), ("NEW", "2024-03-14 06:00", 1.0, True)]
    make_readings(spark, rows).write.parquet(str(tmp_path / "readings"))
    readings = spark.read.parquet(str(tmp_path / "readings"))
    bounds = spark.createDataFrame([("S1", t, ts("2024-03-14 00:00"), ts("2024-03-15 00:00"))
                                    for t in ("BUSY", "SILENT", "NEW", "NONE")],
                                   "server string, tag string, range_start timestamp, range_end timestamp")
    got = summarize(readings, end="2024-03-15", interval="12h", bounds=bounds)
    values = {(r["tag"], r["bucket_ts"].hour): (r["avg"], r["covered_us"] / 3.6e9) for r in got.collect()}
    assert values == {("BUSY", 0): (13.0, 12), ("BUSY", 12): (14.0, 12), ("SILENT", 0): (5.0, 12),
                      ("SILENT", 12): (5.0, 12), ("NEW", 0): (1.0, 6), ("NEW", 12): (1.0, 12)}
    busy = summarize(readings, end="2024-03-15", interval="12h", bounds=bounds.where("tag = 'BUSY'"))
    plan = busy._jdf.queryExecution().toString()
    scans = [line for line in plan.splitlines() if "PushedFilters" in line and "LessThan(ts," in line]
    assert scans and all("GreaterThanOrEqual(ts,2024-03-07" in line for line in scans)


def test_a_hot_day_is_cut_below_a_day(spark):
    readings = make_readings(spark, [("HOT", f"2024-03-01 {h:02d}:{m:02d}", float(h * m % 7), m % 9 > 0)
                                     for h in range(24) for m in range(60)])
    day = {"start": "2024-03-01", "end": "2024-03-02", "interval": "1d", "counts": True}
    split, whole = (summarize(readings, **day, chunk=c).first() for c in (None, "1d"))
    assert split["avg"] == pytest.approx(whole["avg"]) and split["std"] == pytest.approx(whole["std"])
    assert (split["min"], split["max"], split["covered_us"], split["n_good"], split["n_bad"]) == \
        (whole["min"], whole["max"], whole["covered_us"], whole["n_good"], whole["n_bad"])


def test_samples_of_a_bucket_move_once(series):
    assert exchanges(event_weighted(series, "2024-01-01 00:00", "10m")) == 1


def test_tests_within_a_bucket_move_no_more_rows(series):
    span = ("2024-01-01 00:00", "2024-01-01 01:00", "1h")
    tested = summarize(series, *span, where=F.col("_v") >= 0, test_every="10m")
    assert exchanges(tested) == exchanges(summarize(series, *span))


def test_ranges_read_the_readings_once(spark, tmp_path):
    path = str(tmp_path / "readings")
    make_readings(spark, [("A", "2023-12-01 00:00", 1.0, True), ("A", "2024-01-01 00:00", 1.0, True), ("A", "2024-01-02 00:30", 3.0, True),
                          ("B", "2024-01-02 00:00", 9.0, True)]).write.parquet(path)
    bounds = spark.createDataFrame([("S1", "A", ts("2024-01-02"), ts("2024-01-02 01:00"))],
                                   "server string, tag string, range_start timestamp, range_end timestamp")
    out = summarize(spark.read.parquet(path), end="2024-01-02 01:00", interval="1h", bounds=bounds)
    assert [(r["tag"], r["avg"]) for r in out.collect()] == [("A", 2.0)]
    assert not any(path in f for f in out.inputFiles())
    starts = spark.createDataFrame([("S1", "A", ts("2024-01-02"))], "server string, tag string, _blo timestamp")
    needed = needed_readings(spark.read.parquet(path), starts.withColumn("_blo", F.unix_micros("_blo")))
    assert {(r["tag"], r["ts"].day) for r in needed.collect()} == {("A", 1), ("A", 2)} and needed.count() == 2
