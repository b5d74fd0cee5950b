"""Reports over the samples of wind turbines' controllers.

Each job takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantflux.functions.timefuncs import instant_micros
from plantflux.operators import turbines
from plantflux.plans.summary_reports import PERIOD_END, PERIOD_START
from plantflux.sources import tables

_LO, _HI = instant_micros(PERIOD_START), instant_micros(PERIOD_END)

# Held values of every series: (plant, turbine, signal, b, e, value, state), times in epoch microseconds.
_HELD = f"""
kept AS (
  SELECT plant, turbine, signal, epoch_us(ts) AS t, value, lower(trim(state, ' \t')) AS state,
         CASE WHEN signal = 'State' THEN is_good AND state IS NOT NULL
              ELSE coalesce(is_good AND isfinite(value), false) END AS good
  FROM turbine_samples WHERE epoch_us(ts) < {_HI}
  QUALIFY row_number() OVER (PARTITION BY plant, turbine, signal, ts ORDER BY seq) = 1),
held AS (
  SELECT plant, turbine, signal, t AS b, coalesce(lead(t) OVER (PARTITION BY plant, turbine, signal ORDER BY t), {_HI}) AS e,
         value, state, good FROM kept)"""

RUNNING_TURBINE_POWER_SQL = f"""
WITH {_HELD},
both_held AS (
  SELECT p.plant, p.turbine, p.value, greatest(p.b, s.b, {_LO}) AS b, least(p.e, s.e) AS e
  FROM held p JOIN held s ON p.plant = s.plant AND p.turbine = s.turbine AND p.b < s.e AND s.b < p.e
  WHERE p.signal = 'Active Power' AND p.good AND s.signal = 'State' AND s.good AND s.state = 'running'),
pieces AS (
  SELECT plant, turbine, value, h, least(e, h + 3600000000) - greatest(b, h) AS w
  FROM both_held JOIN (SELECT {_LO} + range * 3600000000 AS h FROM range(0, 336)) ON h < e AND h + 3600000000 > b)
SELECT plant, turbine, make_timestamp(h) AS bucket_ts, sum(value * w) / sum(w) AS avg, sum(w) / 60e6 AS pass_minutes
FROM pieces GROUP BY plant, turbine, h"""

TURBINE_FAULT_EVENTS_SQL = f"""
WITH {_HELD},
marked AS (
  SELECT *, good AND state = 'fault' AS fault,
         coalesce(lag(good AND state = 'fault') OVER series, false) AS was_fault,
         lag(CASE WHEN good THEN state END) OVER series AS before
  FROM held WHERE signal = 'State' WINDOW series AS (PARTITION BY plant, turbine ORDER BY b)),
numbered AS (SELECT *, sum((fault AND NOT was_fault)::INT) OVER (PARTITION BY plant, turbine ORDER BY b) AS n FROM marked),
faults AS (SELECT plant, turbine, min(b) AS b, max(e) AS e, first(before ORDER BY b) AS before
           FROM numbered WHERE fault GROUP BY plant, turbine, n),
earlier AS (
  SELECT f.plant, f.turbine, f.b, h.signal, h.value, least(h.e, f.b) - greatest(h.b, f.b - 3600000000) AS w
  FROM faults f JOIN held h ON f.plant = h.plant AND f.turbine = h.turbine AND h.b < f.b AND h.e > f.b - 3600000000
  WHERE h.signal <> 'State' AND h.good),
means AS (
  SELECT plant, turbine, b, sum(value * w) FILTER (WHERE signal = 'Wind Speed') / sum(w) FILTER (WHERE signal = 'Wind Speed')
         AS speed, sum(value * w) FILTER (WHERE signal = 'Active Power') / sum(w) FILTER (WHERE signal = 'Active Power') AS power
  FROM earlier GROUP BY ALL)
SELECT f.plant, f.turbine, make_timestamp(f.b) AS start_ts, CASE WHEN f.e < {_HI} THEN make_timestamp(f.e) END AS end_ts,
       (f.e - f.b) / 60e6 AS minutes, before AS state_before, speed AS speed_before, power AS power_before
FROM faults f LEFT JOIN means USING (plant, turbine, b)"""

TURBINE_LOST_ENERGY_SQL = f"""
WITH {_HELD},
pieces AS (
  SELECT plant, turbine, signal, value, state, h, least(e, h + 600000000) - greatest(b, h) AS w
  FROM held JOIN (SELECT {_LO} + range * 600000000 AS h FROM range(0, 2016)) ON h < e AND h + 600000000 > b WHERE good),
means AS (
  SELECT plant, turbine, h, sum(value * w) FILTER (WHERE signal = 'Wind Speed') / sum(w) FILTER (WHERE signal = 'Wind Speed')
         AS speed, sum(value * w) FILTER (WHERE signal = 'Active Power') / sum(w) FILTER (WHERE signal = 'Active Power') AS power
  FROM pieces GROUP BY ALL),
states AS (SELECT plant, turbine, h, state, sum(w) AS w FROM pieces WHERE signal = 'State' GROUP BY ALL),
longest AS (SELECT plant, turbine, h, state, w FROM states
            QUALIFY row_number() OVER (PARTITION BY plant, turbine, h ORDER BY w DESC, state) = 1),
rows AS (SELECT *, floor(round(speed, 6) / 0.5) AS bin FROM means JOIN longest USING (plant, turbine, h)
         WHERE speed IS NOT NULL AND power IS NOT NULL),
curve AS (SELECT plant, turbine, bin, avg(power) AS expected FROM rows WHERE state = 'running' AND w = 600000000 GROUP BY ALL)
SELECT plant, turbine, make_timestamp(h)::DATE AS day, state, count(*) AS buckets, count(expected) AS rated,
       round(sum(expected - power) / 6, 3) AS lost_kwh
FROM rows LEFT JOIN curve USING (plant, turbine, bin) GROUP BY ALL"""


def running_turbine_power(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean power of every wind turbine over the time that it runs."""
    return turbines.power_in_state(tables.read_table(spark, folder, tables.TURBINE_SAMPLES), "running", PERIOD_START,
                                   PERIOD_END)


def turbine_fault_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every fault of every wind turbine, with its length and what the turbine did in the hour before."""
    return turbines.fault_events(tables.read_table(spark, folder, tables.TURBINE_SAMPLES), PERIOD_START, PERIOD_END)


def turbine_lost_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Energy that every wind turbine lost per day and operating state, against its own power curve."""
    return turbines.lost_energy(tables.read_table(spark, folder, tables.TURBINE_SAMPLES), PERIOD_START, PERIOD_END)
