"""Held values as time intervals, and the times at which two series hold values together.

A filter on another signal (power while the turbine runs), or a look at what other signals held during an
event, is a join of intervals that overlap. Both sides are cut at the same chunk borders and joined on series and chunk,
so no series meets itself whole and dense ones are spread over as many tasks as they have chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflux.functions.timefuncs import floor_div, instant_micros, interval_micros
from plantflux.operators.samples import KEYS, sample_sequence

# Length of the pieces that meet in the join.
CHUNK = "10m"


def held_values(samples: DataFrame, start, end, *, keys=KEYS, value: str = "value",
                good: Column | None = None) -> DataFrame:
    """Each good sample's value with the time that it holds in ``[start, end)``: keys, ``begin``, ``stop``, ``held``.

    Times are epoch microseconds. A sample holds until the series' next one, good or bad; the last until ``end``.
    """
    lo, hi = (F.lit(instant_micros(t)).cast("long") for t in (start, end))
    s = sample_sequence(samples, lo=lo, hi=hi, keys=keys, value=value, good=good, scan_hi=end,
                        chunk_unit_us=interval_micros("1h"))
    return s.where("_good").select(
        *keys, F.greatest("_t", lo).alias("begin"), F.least(F.coalesce("_next_t", hi), hi).alias("stop"),
        F.col("_v").alias("held")).where("begin < stop")


def _cut(intervals: DataFrame, chunk_us: int) -> DataFrame:
    first, last = floor_div(F.col("begin"), chunk_us), floor_div(F.col("stop") - 1, chunk_us)
    chunk = F.col("_chunk") * F.lit(chunk_us)
    return (intervals.withColumn("_chunk", F.explode(F.sequence(first, last)))
            .withColumn("begin", F.greatest("begin", chunk))
            .withColumn("stop", F.least(F.col("stop"), chunk + F.lit(chunk_us))))


def overlaps(left: DataFrame, right: DataFrame, keys, chunk=CHUNK) -> DataFrame:
    """The times (``begin``, ``stop``) shared by intervals of both sides with equal ``keys``, with all their columns.

    Longer times come in pieces, none of which crosses a multiple of ``chunk`` since 1970. Other columns
    must have different names on both sides.
    """
    chunk_us = interval_micros(chunk)
    other = _cut(right, chunk_us).withColumnsRenamed({"begin": "_begin", "stop": "_stop"})
    both = _cut(left, chunk_us).join(other, [*keys, "_chunk"]).where("begin < _stop AND _begin < stop")
    return (both.withColumn("begin", F.greatest("begin", "_begin")).withColumn("stop", F.least("stop", "_stop"))
            .drop("_chunk", "_begin", "_stop"))


def mean_during(values: DataFrame, passing: DataFrame, interval, keys=KEYS) -> DataFrame:
    """Time-weighted mean of held values per bucket over the times that ``passing`` holds intervals for.

    Buckets are counted from 1970 and must be a whole number of ten minutes long. Intervals of ``passing`` with equal
    keys must not overlap. Returns keys, ``bucket_ts``, ``avg`` and ``covered_us``.
    """
    step = interval_micros(interval)
    if step % interval_micros(CHUNK):
        raise ValueError(f"buckets must be a multiple of {CHUNK}")
    both = overlaps(values, passing.select(*keys, "begin", "stop"), keys)
    bucket = floor_div(F.col("begin"), step) * F.lit(step)
    width = (F.col("stop") - F.col("begin")).cast("double")
    return (both.groupBy(*keys, F.timestamp_micros(bucket).alias("bucket_ts"))
            .agg((F.sum(F.col("held") * width) / F.sum(width)).alias("avg"), F.sum(width).alias("covered_us")))


def samples_during(samples: DataFrame, passing: DataFrame, keys=KEYS) -> DataFrame:
    """The samples whose time lies in an interval of ``passing`` with equal keys."""
    at = F.unix_micros("ts")
    points = samples.withColumn("begin", at).withColumn("stop", at + 1)
    return overlaps(points, passing.select(*keys, "begin", "stop"), keys).drop("begin", "stop")
