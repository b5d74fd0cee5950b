"""Export shaping: statistic names, renaming with collisions, widening on ordinals."""

from __future__ import annotations

import datetime as dt

from plantflux.operators import reshape


def test_statistic_names(spark):
    roles = spark.createDataFrame([("W", "T1", "W.T1.WSPD", "signal"), ("W", "T1", "W.T1.STATE", "state"),
                                   ("W", None, "W.PLANT.P", "plant")], "plant string, turbine string, tag string, role string")
    names = {(r["tag"], r["statistic"]): r["column_name"] for r in reshape.name_statistics(roles).collect()}
    assert names[("W.T1.WSPD", "StD")] == "W.T1.WSPD_StD" and names[("W.PLANT.P", "Min")] == "W.PLANT.P_Min"
    assert [k for k in names if k[0] == "W.T1.STATE"] == [("W.T1.STATE", "Avg")]


def test_renaming_flags_collisions(spark):
    names = spark.createDataFrame([("solar", "P", "A"), ("solar", "P", "B"), ("solar", "P", "C"), ("solar", "Q", "A")],
                                  "export string, plant string, source_name string")
    mapping = spark.createDataFrame([("m.csv", "A", "X"), ("m.csv", "B", "X"), ("other.csv", "C", "Y")],
                                    "map_file string, old_tag string, new_tag string")
    got = {(r["plant"], r["source_name"]): (r["column_name"], r["collides"])
           for r in reshape.apply_tag_map(names, mapping, map_file="m.csv").collect()}
    assert got[("P", "A")] == ("X", True) and got[("P", "B")] == ("X", True)
    assert got[("P", "C")] == ("C", False) and got[("Q", "A")] == ("X", False)


def test_wide_on_ordinals(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 10)
    long = spark.createDataFrame(
        [("f", t0, 4, "a.b", 1.0), ("f", t0, 7, "A.B", 2.0), ("f", t1, 7, "A.B", 3.0), ("g", t0, 1, "c", 4.0)],
        "file string, bucket_ts timestamp, ordinal int, column_name string, value double").selectExpr(
        "*", "column_name AS tag", "'Avg' AS statistic")
    wide = {(r["file"], r["bucket_ts"]): (r["names"], r["1"], r["2"]) for r in reshape.to_wide(long, ("file",)).collect()}
    assert wide == {("f", t0): (["a.b", "A.B"], 1.0, 2.0), ("f", t1): (["a.b", "A.B"], None, 3.0),
                    ("g", t0): (["c"], 4.0, None)}


def test_command_line_finds_jobs():
    from plantflux.__main__ import find_job
    from plantflux.plans.summary_reports import time_weighted_avg
    assert find_job("time_weighted_avg") is time_weighted_avg


def test_rows_meet_before_they_are_widened(spark):
    long = spark.createDataFrame([("f", dt.datetime(2024, 1, 1), i, f"t{i}", "Avg", f"t{i}", float(i)) for i in range(30)],
                                 "file string, bucket_ts timestamp, ordinal int, tag string, statistic string, "
                                 "column_name string, value double")
    plan = reshape.to_wide(long, ("file",))._jdf.queryExecution().executedPlan().toString()
    moved = plan[:plan.rindex("pivotfirst")].count("Exchange hashpartitioning(file")
    assert "pivotfirst" in plan and "REPARTITION_BY_COL" in plan[plan.rindex("pivotfirst"):] and moved <= 1


def test_wide_rows_are_shared_out_by_their_size(spark, monkeypatch):
    monkeypatch.setattr(reshape, "TASK_BYTES", 200)
    long = spark.createDataFrame([("f", dt.datetime(2024, 1, 1 + d), i, f"t{i}", "Avg", f"t{i}", float(i))
                                  for i in range(25) for d in range(7)],
                                 "file string, bucket_ts timestamp, ordinal int, tag string, statistic string, "
                                 "column_name string, value double")
    wide = reshape.to_wide(long, ("file",))
    plan = wide._jdf.queryExecution().executedPlan().toString()
    assert ", 7), REPARTITION_BY_NUM" in plan and "SortMergeJoin" not in plan
    assert [r["25"] for r in wide.collect()] == [24.0] * 7
