"""Files on shared folders named as paths or URIs, and the versioned progress log."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from conftest import ts
from plantflux.sinks.progress_log import ProgressLog
from plantflux.sources.tables import CHECKPOINT_SCHEMA


def entries(df):
    return {(r["export"], r["tag"]): str(r["last_ts"])[:10] for r in df.collect()}


def test_runs_at_the_same_time_lose_no_entry(spark, tmp_path):
    log = ProgressLog(spark, f"file://{tmp_path}/log")
    assert log.latest() == 0 and log.read().count() == 0

    def run(i: int) -> int:
        export = ["solar", "wind"][i % 2]
        rows = [(export, "P", t, ts(f"2024-01-{d:02d}"), ts("2024-02-01")) for t, d in ((f"T{i}", i + 1), ("ALL", 9 - i))]
        version, _ = ProgressLog(spark, log.folder).add_run(spark.createDataFrame(rows, CHECKPOINT_SCHEMA), [export])
        return version

    with ThreadPoolExecutor(6) as pool:
        versions = list(pool.map(run, range(6)))
    assert sorted(versions) == [1, 2, 3, 4, 5, 6] and log.latest() == 6
    want = {("solar" if i % 2 == 0 else "wind", f"T{i}"): f"2024-01-{i + 1:02d}" for i in range(6)}
    want |= {("solar", "ALL"): "2024-01-09", ("wind", "ALL"): "2024-01-08"}  # never moved back
    assert entries(log.read()) == want
    assert len(entries(log.read(versions[0]))) >= 2 and log.read(0).count() == 0


def test_outdated_commit_is_refused(spark, tmp_path):
    log = ProgressLog(spark, str(tmp_path / "log"))
    rows = spark.createDataFrame([("solar", "P", "A", ts("2024-01-01"), ts("2024-02-01"))], CHECKPOINT_SCHEMA)
    log.add_run(rows, ["solar"])
    late = log.write_entries(0, "solar", rows)
    assert not log.commit(0, {"solar": late}) and log.latest() == 1
