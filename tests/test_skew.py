"""A tag holding most rows is cut into many window groups; results do not change."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from plantflux.functions.timefuncs import instant_micros
from plantflux.operators.cleaning import successive_samples
from plantflux.operators.samples import sample_sequence
from plantflux.operators.summaries import pieces

SCHEMA = ("server string, tag string, ts timestamp, value double, value_str string, is_good boolean, seq bigint, "
          "received_at timestamp")
BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
HOUR = 3600 * 10 ** 6


def _rows():
    rnd = random.Random(11)
    rows = [("S", "HOT", BASE + dt.timedelta(seconds=rnd.randrange(0, 10 * 3600)), rnd.random() * 100, None,
             rnd.random() > 0.05, i, BASE) for i in range(3000)]
    rows += [("S", "COLD", BASE + dt.timedelta(minutes=37 * i), float(i), None, True, 10_000 + i, BASE)
             for i in range(12)]
    return rows


def test_hot_tag_is_split_and_results_match(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    lo, hi = F.lit(instant_micros(BASE)), F.lit(instant_micros(BASE + dt.timedelta(hours=10)))
    split = sample_sequence(df, lo=lo, hi=hi, chunk_unit_us=HOUR, max_chunk_rows=100)
    chunks = {r["tag"]: r["n"] for r in split.groupBy("tag").agg(F.count_distinct("_chunk").alias("n")).collect()}
    assert chunks["HOT"] >= 10 and chunks["COLD"] == 1
    whole = sample_sequence(df, lo=lo, hi=hi, chunk_us=10 * HOUR)
    cols = ["tag", "_t", "_next_t", "_next_v", "_next_good"]
    assert sorted(tuple(r) for r in split.select(*cols).collect()) == \
        sorted(tuple(r) for r in whole.select(*cols).collect())

    def moments(seq):
        p = pieces(seq, interval_us=HOUR)
        return {(r["tag"], r["_k"]): r["w"] for r in p.groupBy("tag", "_k").agg(F.sum("w").alias("w")).collect()}

    assert moments(split) == moments(whole)


def test_hot_tag_is_split_below_a_day_when_all_time_is_read(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    split = successive_samples(df, max_chunk_rows=200)
    groups = split.groupBy("tag", "_chunk").count().collect()
    assert max(r["count"] for r in groups) <= 400
    assert sum(r["tag"] == "COLD" for r in groups) <= 2
    cols = ["tag", "_t", "_next_t"]
    assert sorted(map(tuple, split.select(*cols).collect()), key=str) == \
        sorted(map(tuple, successive_samples(df, chunk="30d").select(*cols).collect()), key=str)


def test_samples_beside_the_range_need_no_pass_of_their_own(spark, tmp_path):
    spark.createDataFrame(_rows(), SCHEMA).write.parquet(str(tmp_path / "rows"))
    lo, hi = (F.lit(instant_micros(BASE + dt.timedelta(hours=h))) for h in (2, 8))
    seq = sample_sequence(spark.read.parquet(str(tmp_path / "rows")), lo=lo, hi=hi, chunk_unit_us=HOUR, look_ahead=True)
    assert seq._jdf.queryExecution().optimizedPlan().toString().count("received_at") == 2
    cold = [r["_t"] for r in seq.where("tag = 'COLD'").orderBy("_t").collect()]
    assert cold == [instant_micros(BASE + dt.timedelta(minutes=37 * i)) for i in range(3, 12)]
