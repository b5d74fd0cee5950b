"""Export runs end to end: files read back equal the long rows, reruns, failed deliveries, replay."""

from __future__ import annotations

import datetime as dt
import glob
import io
import os
import zipfile

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plantflux.operators import incremental as inc
from plantflux.plans import exports as ex
from plantflux.sinks import files
from plantflux.sources import tables

AS_OF = "2024-03-15 00:00:00"


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return (tables.readings(spark, small_dir), tables.cells(spark, small_dir), tables.tag_catalog(spark, small_dir),
            tables.checkpoints(spark, small_dir), tables.tag_map(spark, small_dir))


def _read_zip(path):
    with zipfile.ZipFile(path) as zf:
        (name,) = zf.namelist()
        return pd.read_csv(io.BytesIO(zf.read(name)))


def test_files_read_back_equal_the_rows(spark, inputs, tmp_path):
    run = ex.run_export(spark, *inputs, ex.SOLAR, AS_OF, state_dir=str(tmp_path), copy=None,
                        run_ts="2024-03-15 01:00")
    manifest = run.manifest.toPandas()
    assert len(manifest) > 0
    staged = glob.glob(os.path.join(run.run_dir, "staging", "*.csv.zip"))
    assert len(staged) == len(manifest)
    row = manifest.iloc[0]
    wide = _read_zip(os.path.join(run.run_dir, "staging", row["file"]))
    long = run.values.where(F.col("file") == row["file"]).toPandas()
    assert list(wide.columns[1:]) == list(long.sort_values("ordinal").drop_duplicates("ordinal")["column_name"])
    assert len(wide) == long["bucket_ts"].nunique() == row["n_rows"]
    assert wide["timestamp"].is_monotonic_increasing
    pivot = long.pivot_table(index="bucket_ts", columns="column_name", values="value", aggfunc="first")
    for col in wide.columns[1:]:
        a = wide[col].to_numpy(dtype=float)
        b = pivot[col].reindex(pd.to_datetime(wide["timestamp"])).to_numpy(dtype=float)
        assert ((abs(a - b) < 1e-6) | (pd.isna(a) & pd.isna(b))).all()
    cps = {(r["plant"], r["tag"]): r["last_ts"] for r in run.checkpoints.where(F.col("export") == "solar").collect()}
    exported = run.values.select("plant", "tag").distinct().collect()
    assert all(str(cps[(r["plant"], r["tag"])]) == "2024-03-14 23:50:00" for r in exported)
    again = ex.run_export(spark, inputs[0], inputs[1], inputs[2], run.checkpoints, inputs[4], ex.SOLAR, AS_OF,
                          state_dir=str(tmp_path), copy=None)
    assert again.manifest.count() == 0


def test_failed_delivery_then_rerun(spark, inputs, tmp_path):
    dest = str(tmp_path / "host")
    cutoff = "2024-03-15"
    layout = ex.export_layout(ex.planned_tags(inputs[1], inputs[2], inputs[3], ex.SOLAR, cutoff), ex.SOLAR,
                              cutoff, None)
    second = {r["file"] for r in layout.where(F.col("slice_no") == 1).select("file").distinct().collect()}
    deliver = files.folder_publisher(dest)

    def refuse_second(path):
        if os.path.basename(path) in second:
            raise OSError("refused")
        deliver(path)

    first = ex.run_export(spark, *inputs, ex.SOLAR, AS_OF, state_dir=str(tmp_path / "state"), copy=refuse_second,
                          attempts=2)
    audit = first.audit.toPandas()
    failed = audit[~audit["delivered"]]
    assert set(failed["file"]) == second and (failed["attempts"] == 2).all()
    assert all(os.path.exists(os.path.join(first.run_dir, "staging", f)) for f in failed["file"])
    ck = {(r["plant"], r["tag"]): r["last_ts"] for r in inc.effective_checkpoints(first.checkpoints, "solar").collect()}
    starts = layout.where(F.col("slice_no") == 0).select("plant", "tag", "slice_end").distinct().collect()
    assert all(ck[(r["plant"], r["tag"])] < r["slice_end"] for r in starts)
    rerun = ex.run_export(spark, inputs[0], inputs[1], inputs[2], first.checkpoints, inputs[4], ex.SOLAR, AS_OF,
                          state_dir=str(tmp_path / "state"), copy=deliver)
    rewritten = {r["file"] for r in rerun.manifest.collect()}
    assert rewritten == second
    final = inc.effective_checkpoints(rerun.checkpoints, "solar")
    exported = first.values.select("plant", "tag").distinct()
    got = final.join(exported, ["plant", "tag"]).select("last_ts").distinct().collect()
    assert [str(r["last_ts"]) for r in got] == ["2024-03-14 23:50:00"]
    assert len(os.listdir(dest)) == len({r["file"] for r in first.values.select("file").distinct().collect()})


def test_battery_names_and_plain_csv(spark, inputs, tmp_path):
    run = ex.run_export(spark, *inputs, ex.BATTERY, AS_OF, state_dir=str(tmp_path), copy=None)
    names = [r["file"] for r in run.manifest.collect()]
    assert names and all("BEST-File01_" in n and n.endswith(".csv") for n in names)
    df = pd.read_csv(os.path.join(run.run_dir, "staging", names[0]))
    assert df.columns[0] == "timestamp"


def test_wide_file_takes_the_first_filled_value():
    times = [dt.datetime(2024, 1, 1, 0, m, tzinfo=dt.timezone.utc) for m in (10, 0, 0, 0)]
    long = pa.table({"bucket_ts": pa.array(times, pa.timestamp("us", "UTC")), "ordinal": pa.array([1, 3, 3, 2], pa.int32()),
                     "column_name": ["a", "c", "c", "b"], "value": pa.array([1.5, None, 2.0, None])})
    assert files._csv_bytes(long).decode().splitlines() == [
        "timestamp,a,b,c", "2024-01-01 00:00:00,,,2.0", "2024-01-01 00:10:00,1.5,,"]
