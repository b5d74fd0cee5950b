"""Properties of the summaries and of incremental runs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plantflux.operators.summaries import summarize
from plantflux.plans import exports as ex
from plantflux.sources import tables

SCHEMA = ("server string, tag string, ts timestamp, value double, value_str string, is_good boolean, seq bigint, "
          "received_at timestamp")
BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

samples = st.lists(st.tuples(st.integers(0, 6 * 3600), st.floats(-1e6, 1e6, allow_nan=False),
                             st.booleans()), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(samples)
def test_mean_between_extremes_and_recombines(spark, rows):
    data = [("S", "T", BASE + dt.timedelta(seconds=s), v, None, g, i, BASE) for i, (s, v, g) in enumerate(rows)]
    df = spark.createDataFrame(data, SCHEMA)
    hourly = summarize(df, BASE, BASE + dt.timedelta(hours=6), "1h").collect()
    for r in hourly:
        assert r["min"] - 1e-6 <= r["avg"] <= r["max"] + 1e-6 and r["std"] >= 0
    whole = summarize(df, BASE, BASE + dt.timedelta(hours=6), "6h").collect()
    w = sum(r["covered_us"] for r in hourly)
    if whole:
        combined = sum(r["avg"] * r["covered_us"] for r in hourly) / w
        assert abs(combined - whole[0]["avg"]) <= 1e-6 * max(1.0, abs(combined))
        assert abs(w - whole[0]["covered_us"]) < 1
    else:
        assert not hourly


def test_split_runs_equal_one_run(spark, small_dir, tmp_path):
    args = [tables.readings(spark, small_dir), tables.cells(spark, small_dir), tables.tag_catalog(spark, small_dir)]
    cps, tag_map = tables.checkpoints(spark, small_dir), tables.tag_map(spark, small_dir)
    one = ex.run_export(spark, *args, cps, tag_map, ex.SOLAR, "2024-03-15", state_dir=str(tmp_path / "one"))
    first = ex.run_export(spark, *args, cps, tag_map, ex.SOLAR, "2024-03-08", state_dir=str(tmp_path / "two"))
    second = ex.run_export(spark, *args, first.checkpoints, tag_map, ex.SOLAR, "2024-03-15",
                           state_dir=str(tmp_path / "two"))
    cols = ["plant", "tag", "bucket_ts", "value"]
    split = first.values.select(*cols).unionByName(second.values.select(*cols))
    assert split.count() == one.values.count()
    diff = one.values.select(*cols).alias("a").join(split.alias("b"), ["plant", "tag", "bucket_ts"], "full").where(
        ~F.col("a.value").eqNullSafe(F.col("b.value")) & ~(F.abs(F.col("a.value") - F.col("b.value")) < 1e-9))
    assert diff.count() == 0
