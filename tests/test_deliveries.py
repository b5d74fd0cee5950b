"""What an export delivers over several runs equals one clean run, on a few made-up tags."""

from __future__ import annotations

import os

import pytest
from conftest import make_cells, make_readings, ts
from pyspark.sql import functions as F
from plantflux.plans import export_jobs
from plantflux.plans import exports as ex
from plantflux.sinks import files

CATALOG = "server string, tag string, point_id long, point_type string"
LOG = "export string, plant string, tag string, last_ts timestamp, run_ts timestamp"


def solar_cells(spark):
    header = ["PlantName", "PI Server Name", "Plant Start (COD)", "Inverter Group Name", "Revenue Power Tag",
              "Revenue Energy Tag", "Revenue Reactive Tag", "Inverter Power Tag", "Inverter Energy Tag",
              "Inverter Reactive Tag"]
    return make_cells(spark, "solar.xlsx", "Channel_Tags", [header, ["P", "S1", "2024-01-01", "INV1", None, None, None,
                                                                     "P.INV1.KW"]])


def wind_cells(spark, mast_on_both=True):
    header = ["PlantName", "PI Server Name", "Plant Start (COD)", "Turbine Name", "Plant Active Power",
              "Wind Turbine Operating State", "Wind Speed"]
    return make_cells(spark, "wind.xlsx", "Channel_Tags", [
        header, ["W", "S1", "2024-01-01", "T1", "W.MW", "W.T1.STATE", "W.MAST.WS"],
        [None, None, None, "T2", None, "W.T2.STATE", "W.MAST.WS"]])


def hourly(tag, days):
    return [(tag, f"2024-01-{1 + h // 24:02d} {h % 24:02d}:00", float(h), True) for h in range(24 * days)]


def catalog(spark, *tags):
    return spark.createDataFrame([("S1", t, i, "Float64") for i, t in enumerate(tags)], CATALOG)


@pytest.fixture()
def solar(spark):
    return (make_readings(spark, hourly("P.INV1.KW", 7)), solar_cells(spark), catalog(spark, "P.INV1.KW"))


def delivered(run):
    """Rows of the files that a run wrote and delivered."""
    sent = run.audit.where("delivered").select("file")
    return {(r["tag"], r["asset"], r["statistic"], r["bucket_ts"]): r["value"]
            for r in run.values.join(sent, "file", "left_semi").collect()}


def last(run):
    return {r["tag"]: str(r["last_ts"]) for r in run.checkpoints.collect()}


def test_grown_slice_is_sent_again(spark, solar, tmp_path):
    none = spark.createDataFrame([], LOG)

    def refuse_first(path):
        if "_202401010000_" in os.path.basename(path):
            raise OSError("refused")

    first = ex.run_export(spark, *solar, none, None, ex.SOLAR, "2024-01-06", state_dir=str(tmp_path / "a"),
                          copy=refuse_first, attempts=1)
    assert last(first) == {}
    second = ex.run_export(spark, *solar, first.checkpoints, None, ex.SOLAR, "2024-01-07",
                           state_dir=str(tmp_path / "a"), copy=lambda path: None)
    clean = ex.run_export(spark, *solar, none, None, ex.SOLAR, "2024-01-07", state_dir=str(tmp_path / "b"))
    assert delivered(first) | delivered(second) == delivered(clean)
    assert last(second) == last(clean) == {"P.INV1.KW": "2024-01-06 23:50:00"}


def summarised(spark, run):
    """The saved buckets of a run's summaries."""
    return [str(r["bucket_ts"]) for r in spark.read.parquet(os.path.join(run.run_dir, "summaries")).collect()]


def test_rerun_summarises_only_what_is_missing(spark, solar, tmp_path):
    def refuse_first(path):
        if "_202401010000_" in os.path.basename(path):
            raise OSError("refused")

    args = dict(state_dir=str(tmp_path), attempts=1)
    first = ex.run_export(spark, *solar, spark.createDataFrame([], LOG), None, ex.SOLAR, "2024-01-07", copy=refuse_first, **args)
    again = ex.run_export(spark, *solar, first.checkpoints, None, ex.SOLAR, "2024-01-07", copy=lambda path: None, **args)
    assert len(summarised(spark, first)) == 6 * 144
    assert len(summarised(spark, again)) == 4 * 144 and max(summarised(spark, again)) == "2024-01-04 23:50:00"
    assert again.values.count() == 6 * 144


def test_rewound_checkpoint_is_sent_again(spark, solar, tmp_path):
    none = spark.createDataFrame([], LOG)
    run = ex.run_export(spark, *solar, none, None, ex.SOLAR, "2024-01-07", state_dir=str(tmp_path))
    back = run.checkpoints.withColumn("last_ts", F.lit(ts("2024-01-04 23:50")))
    again = ex.run_export(spark, *solar, back, None, ex.SOLAR, "2024-01-07", state_dir=str(tmp_path))
    assert {k: v for k, v in delivered(run).items() if str(k[3]) >= "2024-01-05"} == delivered(again)
    assert len(delivered(again)) == 2 * 144


def test_shared_tag_stays_in_both_turbines_files(spark, tmp_path):
    tags = ["W.MW", "W.T1.STATE", "W.T2.STATE", "W.MAST.WS"]
    readings = make_readings(spark, [row for t in tags for row in hourly(t, 7)])
    log = spark.createDataFrame([("wind", "W", "W.T1.STATE", ts("2024-01-02 23:50"), ts("2024-01-03 01:00"))], LOG)
    run = ex.run_export(spark, readings, wind_cells(spark), catalog(spark, *tags), log, None, ex.TURBINES, "2024-01-07",
                        state_dir=str(tmp_path))
    rows = delivered(run)
    assert {k[1] for k in rows if k[0] == "W.MAST.WS"} == {"T1", "T2"}
    assert {str(k[3])[:10] for k in rows if k[0] == "W.T1.STATE"} == {f"2024-01-0{d}" for d in range(3, 7)}
    files = run.manifest.select("asset", "slice_start").collect()
    assert len(files) == len(set(files)) == 4  # two turbines, two slices, whatever the tags' starts
    assert set(last(run)) == {"W.T1.STATE", "W.T2.STATE", "W.MAST.WS"}


def test_battery_tag_known_later_gets_its_history(spark, tmp_path):
    sheet = make_cells(spark, "best.xlsx", "BEST_Tags", [
        ["PlantName", "PI Server Name", "Plant Start (COD)", "BEST Tags"], ["B", "S1", "2024-01-01", "B.A"],
        [None, None, None, r"\\S1\B.B"]])
    readings = make_readings(spark, hourly("B.A", 7) + hourly("B.B", 7))
    none = spark.createDataFrame([], LOG)
    first = ex.run_export(spark, readings, sheet, catalog(spark, "B.A"), none, None, ex.BATTERY, "2024-01-06",
                          state_dir=str(tmp_path / "a"))
    both = catalog(spark, "B.A", "B.B")
    second = ex.run_export(spark, readings, sheet, both, first.checkpoints, None, ex.BATTERY, "2024-01-07",
                           state_dir=str(tmp_path / "a"))
    clean = ex.run_export(spark, readings, sheet, both, none, None, ex.BATTERY, "2024-01-07",
                          state_dir=str(tmp_path / "b"))
    assert delivered(first) | delivered(second) == delivered(clean)
    assert last(second) == last(clean) == {"B.A": "2024-01-06 23:50:00", "B.B": "2024-01-06 23:50:00"}
    new = second.values.where("bucket_ts >= due").groupBy("tag").count().collect()
    assert {r["tag"]: r["count"] for r in new} == {"B.A": 144, "B.B": 6 * 144}


def test_daily_runs_read_their_own_days(spark, solar, tmp_path, monkeypatch):
    """Each run gets its day's readings and the value carried into it, and late rows change only later runs."""
    late = make_readings(spark, [("P.INV1.KW", "2024-01-01 23:30", 500.0, True, 1000)]).withColumn(
        "received_at", F.lit(ts("2024-01-02 12:00")))
    log = spark.createDataFrame([("solar", "P", "P.INV1.KW", ts("2023-12-31 23:50"), ts("2024-01-01"))], LOG)
    names = spark.createDataFrame([], "map_file string, row_no int, old_tag string, new_tag string")
    readings = solar[0].unionByName(late)
    for name, table in zip(("readings", "cells", "tag_catalog", "checkpoints", "tag_map"), (readings, *solar[1:], log, names)):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    got, run_export = [], ex.run_export

    def spy(spark, seen, *args, **options):
        got.append(seen.count())
        return run_export(spark, seen, *args, **options)

    monkeypatch.setattr(ex, "run_export", spy)
    rows = export_jobs.replay_daily_runs(spark, str(tmp_path), ex.SOLAR, "2024-01-01", 3, str(tmp_path / "state")).collect()
    assert len(rows) == 3 * 144 and all(r["run_no"] == r["bucket_ts"].day for r in rows)
    assert all(r["value"] == 24 * (r["bucket_ts"].day - 1) + r["bucket_ts"].hour for r in rows)
    assert got[0] == 24 and max(got) < 24 + 10
