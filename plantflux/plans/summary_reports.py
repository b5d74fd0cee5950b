"""Interval-statistics reports over a fleet's readings.

Each job takes ``(spark, folder)`` where ``folder`` holds the input tables, and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results as
brute-force DuckDB SQL over views named like the tables; tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflux.functions.timefuncs import (MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, instant_micros,
                                           to_datetime)
from plantflux.operators.catalog import catalog_points
from plantflux.operators.samples import KEYS
from plantflux.operators.summaries import event_weighted, summarize
from plantflux.operators.summary_store import SummaryStore
from plantflux.plans.stream_jobs import new_state_dir
from plantflux.sources import tables

# Reporting period of the fleet reports: two weeks of March 2024, UTC.
PERIOD_START = "2024-03-01 00:00:00"
PERIOD_END = "2024-03-15 00:00:00"
# The week summarised as a single bucket.
WEEK_START = "2024-03-05 00:00:00"
WEEK_END = "2024-03-12 00:00:00"

KEY = ["server", "tag", "bucket_ts"]


def time_weighted_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly time-weighted mean of every tag, holding each good sample until the next sample."""
    s = summarize(tables.readings(spark, folder), PERIOD_START, PERIOD_END, "1h")
    return s.select(*KEY, "avg")


def bucket_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly minimum and maximum held value, including the value carried into the bucket."""
    s = summarize(tables.readings(spark, folder), PERIOD_START, PERIOD_END, "1h")
    return s.select(*KEY, "min", "max")


def time_weighted_std(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly population time-weighted standard deviation."""
    s = summarize(tables.readings(spark, folder), PERIOD_START, PERIOD_END, "1h")
    return s.select(*KEY, "std")


def linear_time_weighted_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean, minimum and maximum with values ramping linearly between good samples."""
    s = summarize(tables.readings(spark, folder), PERIOD_START, PERIOD_END, "1h", method="linear")
    return s.select(*KEY, "avg", "min", "max")


def summarize_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean, extremes, deviation, good-sample count and coverage, labelled by bucket end, with units."""
    s = summarize(tables.readings(spark, folder), PERIOD_START, PERIOD_END, "1d", label="end", counts=True)
    units = catalog_points(tables.tag_catalog(spark, folder)).select("server", "tag", "units")
    out = s.join(units, on=["server", "tag"], how="left")
    return out.select(*KEY, "avg", "min", "max", "std", "n_good",
                      (F.col("covered_us") / F.lit(float(MICROS_PER_DAY)) * 100).alias("pct_good"), "units")


def summarize_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean counting only time whose opening sample is at least zero."""
    s = summarize(tables.readings(spark, folder), PERIOD_START, PERIOD_END, "1h", where=F.col("_v") >= 0)
    return s.select(*KEY, "avg", (F.col("covered_us") / F.lit(float(MICROS_PER_MINUTE))).alias("pass_minutes"))


def summarize_filtered_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean over the ten-minute steps that open with a held value of at least zero."""
    s = summarize(tables.readings(spark, folder), PERIOD_START, PERIOD_END, "1h", where=F.col("_v") >= 0,
                  test_every="10m")
    return s.select(*KEY, "avg", (F.col("covered_us") / F.lit(float(MICROS_PER_MINUTE))).alias("pass_minutes"))


def good_coverage_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag and day: minutes covered by good data and counts of good and bad samples."""
    s = summarize(tables.readings(spark, folder), PERIOD_START, PERIOD_END, "1d", counts=True, keep_empty=True)
    s = s.where((F.col("covered_us") > 0) | (F.col("n_good") + F.col("n_bad") > 0))
    minutes = F.col("covered_us") / F.lit(float(MICROS_PER_MINUTE))
    return s.select(*KEY, minutes.alias("good_minutes"), "n_good", "n_bad", (minutes / 1440 * 100).alias("pct"))


def sample_std(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly sample standard deviation of good samples, each counted once."""
    return event_weighted(tables.readings(spark, folder), PERIOD_START, "1h").select(*KEY, "std")


def event_weighted_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly average, minimum, maximum, sample deviation and count of good samples."""
    return event_weighted(tables.readings(spark, folder), PERIOD_START, "1h").select(
        *KEY, "avg", "min", "max", "std", "n")


def summarize_range(spark: SparkSession, folder: str) -> DataFrame:
    """One time-weighted summary per tag over a whole week."""
    s = summarize(tables.readings(spark, folder), WEEK_START, WEEK_END, "7d")
    return s.select("server", "tag", "avg", "min", "max", "std",
                    (F.col("covered_us") / F.lit(float(MICROS_PER_MINUTE))).alias("covered_minutes"))


def _kept_sql() -> str:
    return """
    kept AS (
      SELECT server, tag, epoch_us(ts) AS t, value, value_str, is_good, seq
      FROM (SELECT *, row_number() OVER (PARTITION BY server, tag, ts ORDER BY seq) AS rn FROM readings)
      WHERE rn = 1),
    nexts AS (
      SELECT *, coalesce(is_good AND value IS NOT NULL AND isfinite(value), false) AS good,
             lead(t) OVER (PARTITION BY server, tag ORDER BY t) AS nt,
             lead(value) OVER (PARTITION BY server, tag ORDER BY t) AS nv,
             lead(coalesce(is_good AND value IS NOT NULL AND isfinite(value), false))
               OVER (PARTITION BY server, tag ORDER BY t) AS ngood
      FROM kept)"""


def time_weighted_sql(start: str, end: str, interval_us: int, *, linear: bool = False, where: str = "true",
                      label_shift: int = 0) -> str:
    """Brute-force DuckDB SQL for time-weighted bucket statistics (mean, min, max, population std, W)."""
    lo, hi, step = instant_micros(start), instant_micros(end), interval_us
    slope = "CASE WHEN ngood AND nt IS NOT NULL THEN (nv - value) / (nt - t) ELSE 0 END" if linear else "0"
    return f"""
    WITH {_kept_sql().strip()},
    seg AS (
      SELECT server, tag, t, value, {slope} AS slope, greatest(t, {lo}) AS s0,
             least(coalesce(nt, {hi}), {hi}) AS s1
      FROM nexts WHERE good AND ({where}) AND t < {hi}),
    buckets AS (SELECT range AS k, {lo} + range * {step} AS bs, {lo} + (range + 1) * {step} AS be
                FROM range(0, ({hi} - {lo} + {step} - 1) // {step})),
    piece AS (
      SELECT server, tag, k, greatest(s0, bs) AS p0, least(s1, be) AS p1, t, value, slope
      FROM seg JOIN buckets ON s0 < be AND s1 > bs WHERE s1 > s0),
    pv AS (SELECT server, tag, k, (p1 - p0)::DOUBLE AS w, value + slope * (p0 - t) AS x,
                  value + slope * (p1 - t) AS y FROM piece),
    m AS (SELECT server, tag, k, sum(w) AS tot_w, sum(w * (x + y) / 2) / sum(w) AS mean,
                 min(least(x, y)) AS mn, max(greatest(x, y)) AS mx FROM pv GROUP BY ALL)
    SELECT pv.server, pv.tag, make_timestamp({lo} + pv.k * {step} + {label_shift}) AS bucket_ts,
           any_value(m.mean) AS avg, any_value(m.mn) AS min, any_value(m.mx) AS max,
           sqrt(greatest(sum(w * ((x - m.mean) * (x - m.mean) + (x - m.mean) * (y - m.mean)
                + (y - m.mean) * (y - m.mean)) / 3) / any_value(m.tot_w), 0)) AS std,
           any_value(m.tot_w) AS covered_us
    FROM pv JOIN m USING (server, tag, k) GROUP BY pv.server, pv.tag, pv.k"""


def _select(sql: str, cols: str) -> str:
    return f"SELECT {cols} FROM ({sql})"


_HOURLY = time_weighted_sql(PERIOD_START, PERIOD_END, MICROS_PER_HOUR)

TIME_WEIGHTED_AVG_SQL = _select(_HOURLY, "server, tag, bucket_ts, avg")
BUCKET_MIN_MAX_SQL = _select(_HOURLY, "server, tag, bucket_ts, min, max")
TIME_WEIGHTED_STD_SQL = _select(_HOURLY, "server, tag, bucket_ts, std")
LINEAR_TIME_WEIGHTED_AVG_SQL = _select(
    time_weighted_sql(PERIOD_START, PERIOD_END, MICROS_PER_HOUR, linear=True), "server, tag, bucket_ts, avg, min, max")
SUMMARIZE_FILTERED_SQL = _select(
    time_weighted_sql(PERIOD_START, PERIOD_END, MICROS_PER_HOUR, where="value >= 0"),
    "server, tag, bucket_ts, avg, covered_us / 60e6 AS pass_minutes")
_TEN_MINUTES = 10 * MICROS_PER_MINUTE
SUMMARIZE_FILTERED_INTERVAL_SQL = f"""
WITH steps AS ({time_weighted_sql(PERIOD_START, PERIOD_END, _TEN_MINUTES)}),
{_kept_sql().strip()},
tested AS (SELECT steps.*, epoch_us(bucket_ts) AS bs, nexts.good AND nexts.value >= 0 AS passes
           FROM steps JOIN nexts ON steps.server = nexts.server AND steps.tag = nexts.tag
             AND nexts.t <= epoch_us(bucket_ts) AND coalesce(nexts.nt > epoch_us(bucket_ts), true))
SELECT server, tag, make_timestamp(bs // {MICROS_PER_HOUR} * {MICROS_PER_HOUR}) AS bucket_ts,
       sum(avg * covered_us) / sum(covered_us) AS avg, sum(covered_us) / 60e6 AS pass_minutes
FROM tested WHERE passes GROUP BY ALL"""
SUMMARIZE_RANGE_SQL = _select(
    time_weighted_sql(WEEK_START, WEEK_END, 7 * MICROS_PER_DAY),
    "server, tag, avg, min, max, std, covered_us / 60e6 AS covered_minutes")

_DAY_LO = instant_micros(PERIOD_START)

SUMMARIZE_LABELLED_SQL = f"""
WITH tw AS ({time_weighted_sql(PERIOD_START, PERIOD_END, MICROS_PER_DAY, label_shift=MICROS_PER_DAY)}),
{_kept_sql().strip()},
counts AS (
  SELECT server, tag, make_timestamp({_DAY_LO} + ((t - {_DAY_LO}) // {MICROS_PER_DAY} + 1) * {MICROS_PER_DAY})
           AS bucket_ts, count(*) FILTER (WHERE good) AS n_good
  FROM nexts WHERE t >= {_DAY_LO} AND t < {instant_micros(PERIOD_END)} GROUP BY ALL),
units AS (SELECT DISTINCT server, tag, units FROM tag_catalog)
SELECT tw.server, tw.tag, tw.bucket_ts, avg, min, max, std, coalesce(n_good, 0) AS n_good,
       covered_us / {float(MICROS_PER_DAY)} * 100 AS pct_good, units.units
FROM tw LEFT JOIN counts USING (server, tag, bucket_ts) LEFT JOIN units USING (server, tag)"""

GOOD_COVERAGE_MINUTES_SQL = f"""
WITH tw AS ({time_weighted_sql(PERIOD_START, PERIOD_END, MICROS_PER_DAY)}),
{_kept_sql().strip()},
counts AS (
  SELECT server, tag, make_timestamp({_DAY_LO} + ((t - {_DAY_LO}) // {MICROS_PER_DAY}) * {MICROS_PER_DAY})
           AS bucket_ts, count(*) FILTER (WHERE good) AS n_good, count(*) FILTER (WHERE NOT good) AS n_bad
  FROM nexts WHERE t >= {_DAY_LO} AND t < {instant_micros(PERIOD_END)} GROUP BY ALL)
SELECT server, tag, bucket_ts, coalesce(covered_us, 0) / 60e6 AS good_minutes, coalesce(n_good, 0) AS n_good,
       coalesce(n_bad, 0) AS n_bad, coalesce(covered_us, 0) / 60e6 / 1440 * 100 AS pct
FROM tw FULL OUTER JOIN counts USING (server, tag, bucket_ts)"""

_EVENT = f"""
WITH {_kept_sql().strip()}
SELECT server, tag, make_timestamp({_DAY_LO} + ((t - {_DAY_LO}) // {MICROS_PER_HOUR}) * {MICROS_PER_HOUR}) AS bucket_ts,
       avg(value) AS avg, min(value) AS min, max(value) AS max, stddev_samp(value) AS std, count(*) AS n
FROM nexts WHERE good AND t >= {_DAY_LO} GROUP BY ALL"""

EVENT_WEIGHTED_STATS_SQL = _EVENT
SAMPLE_STD_SQL = _select(_EVENT, "server, tag, bucket_ts, std")


# The store takes in everything received before this time at once, later arrivals day by day.
STORE_LOADED = "2024-03-10 00:00:00"

MAINTAIN_SUMMARY_STORE_SQL = f"""
WITH kept AS (
  SELECT server, tag, epoch_us(ts) AS t, value, coalesce(is_good AND isfinite(value), false) AS good
  FROM readings WHERE ts < TIMESTAMP '{PERIOD_END}' QUALIFY row_number() OVER (PARTITION BY server, tag, ts ORDER BY seq) = 1),
held AS (SELECT *, coalesce(lead(t) OVER (PARTITION BY server, tag ORDER BY t), {instant_micros(PERIOD_END)}) AS e FROM kept),
periods AS (
  SELECT 'total' AS level, {instant_micros(PERIOD_START)} AS b, {instant_micros(PERIOD_END)} AS f
  UNION ALL SELECT 'day', {instant_micros(PERIOD_START)} + range * {MICROS_PER_DAY},
                   {instant_micros(PERIOD_START)} + (range + 1) * {MICROS_PER_DAY} FROM range(0, 14)),
pieces AS (
  SELECT server, tag, level, b, value, least(e, f) - greatest(t, b) AS w, (t >= b)::INT AS own
  FROM held JOIN periods ON t < f AND e > b WHERE good),
means AS (SELECT server, tag, level, b, sum(value * w) / sum(w) AS avg, sum(w) AS covered, sum(own)::BIGINT AS n_good,
                 min(value) AS min, max(value) AS max FROM pieces GROUP BY ALL)
SELECT server, tag, level, make_timestamp(b) AS period_ts, any_value(avg) AS avg, any_value(m.min) AS min,
       any_value(m.max) AS max, round(sqrt(sum(w * (value - avg) ** 2) / any_value(covered)), 6) AS std,
       any_value(covered) / 60e6 AS covered_minutes, any_value(n_good) AS n_good
FROM pieces JOIN means m USING (server, tag, level, b) GROUP BY server, tag, level, b"""


def maintain_summary_store(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and overall statistics of every tag from stored hourly summaries, kept up to date as readings arrive."""
    r = tables.readings(spark, folder)
    store = SummaryStore(spark, new_state_dir(spark, "summary-store"))
    loaded = F.lit(to_datetime(STORE_LOADED))
    arrived = r.where(F.col("received_at") < loaded)
    store.refresh(arrived, arrived)
    days = r.where(F.col("received_at") >= loaded).select(F.to_date("received_at").alias("day")).distinct().collect()
    for day in sorted(row["day"] for row in days):
        until = F.date_add(F.lit(day), 1).cast("timestamp")
        store.refresh(r.where(F.col("received_at") < until),
                      r.where((F.col("received_at") >= F.lit(day).cast("timestamp")) & (F.col("received_at") < until)))
    return store.periods(PERIOD_START, PERIOD_END).select(
        *KEYS, "level", "period_ts", "avg", "min", "max", F.round("std", 6).alias("std"),
        (F.col("covered_us") / 60e6).alias("covered_minutes"), "n_good")
