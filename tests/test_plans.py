"""Physical plans: summaries stay JVM-side, time filters reach the scan, no quadratic joins."""

from __future__ import annotations
from plantflux.operators.summaries import summarize
from plantflux.sources import tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_plan(spark, small_dir):
    df = summarize(tables.readings(spark, small_dir), "2024-03-01", "2024-03-15", "1h")
    plan = _plan(df)
    assert not any(f in plan for f in FORBIDDEN)
    assert "PushedFilters: [IsNotNull(ts), LessThan(ts," in plan
    assert "ReadSchema: struct<server:string,tag:string,ts:timestamp,value:double,is_good:boolean,seq:bigint>" in plan
