"""Raw-value lookups and cleaning reports over a fleet's readings.

Each job takes ``(spark, folder)`` and returns a lazy DataFrame; the ``*_SQL``
constants state the same results as brute-force DuckDB SQL over views named
like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflux.functions.numeric import good_value
from plantflux.operators import cleaning, retrieval
from plantflux.operators.catalog import catalog_points
from plantflux.sources import tables

# The day of raw data shown by the lookup reports, and its daytime window.
SCAN_START, SCAN_END = "2024-03-05 00:00:00", "2024-03-06 00:00:00"
WINDOW_START, WINDOW_END = "2024-03-05 06:00:00", "2024-03-05 18:00:00"
LOOKUP_INSTANT = "2024-03-10 12:00:00"
GRID_START, GRID_END = "2024-03-10 00:00:00", "2024-03-11 00:00:00"
# Ranges of the filtered reads: a week of samples, two weeks of hourly values.
FILTER_WEEK_START, FILTER_WEEK_END = "2024-03-04 00:00:00", "2024-03-11 00:00:00"
FILTER_GRID_START, FILTER_GRID_END = "2024-03-01 00:00:00", "2024-03-15 00:00:00"
STALE_AS_OF = "2024-03-15 00:00:00"
# Points whose engineering units are exactly this form the tag set of the range reports.
TAG_SET_UNITS = "MW"


def unit_tag_set(spark: SparkSession, folder: str) -> DataFrame:
    pts = catalog_points(tables.tag_catalog(spark, folder))
    return pts.where(F.col("units") == TAG_SET_UNITS).select("server", "tag")


def scan_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings of the megawatt points over one day, as delivered."""
    return retrieval.scan_readings(tables.readings(spark, folder), unit_tag_set(spark, folder), SCAN_START, SCAN_END)


def recorded_values_inside(spark: SparkSession, folder: str) -> DataFrame:
    """Kept samples of the megawatt points inside a closed daytime window, with quality flags."""
    r = retrieval.recorded_values(tables.readings(spark, folder), unit_tag_set(spark, folder), WINDOW_START,
                                  WINDOW_END, "inside")
    return r.select("server", "tag", "ts", "value", "value_str", "is_good")


def recorded_values_outside(spark: SparkSession, folder: str) -> DataFrame:
    """Samples inside the window plus the nearest sample beyond each end without an exact hit."""
    r = retrieval.recorded_values(tables.readings(spark, folder), unit_tag_set(spark, folder), WINDOW_START,
                                  WINDOW_END, "outside")
    return r.select("server", "tag", "ts", "position", "value", "is_good")


def recorded_values_interpolated(spark: SparkSession, folder: str) -> DataFrame:
    """Samples inside the window plus an interpolated value at each end without an exact sample."""
    r = retrieval.recorded_values(tables.readings(spark, folder), unit_tag_set(spark, folder), WINDOW_START,
                                  WINDOW_END, "interpolated")
    return r.select("server", "tag", "ts", "interpolated", "value", "is_good")


def recorded_values_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """A week's samples of every tag, each marked whether it is good and above zero."""
    r = retrieval.recorded_values(tables.readings(spark, folder), None, FILTER_WEEK_START, FILTER_WEEK_END)
    return retrieval.filter_samples(r, F.col("value") > 0, keep_failed=True).select(
        "server", "tag", "ts", "value", "value_str", "is_good", "passed")


def interpolate_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly interpolated values of two weeks, where they are above zero."""
    return retrieval.interpolated_values(tables.readings(spark, folder), FILTER_GRID_START, FILTER_GRID_END, "1h",
                                         where=F.col("value") > 0)


def value_at(spark: SparkSession, folder: str) -> DataFrame:
    """Every tag's sample at one instant under each retrieval mode."""
    return retrieval.value_at(tables.readings(spark, folder), LOOKUP_INSTANT)


def interpolate_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every tag's value on an hourly grid over one day, both ends included."""
    return retrieval.interpolate_grid(tables.readings(spark, folder), GRID_START, GRID_END, "1h")


def plot_values(spark: SparkSession, folder: str) -> DataFrame:
    """A day of each tag reduced to first, last, lowest and highest good sample per hour."""
    return retrieval.plot_values(tables.readings(spark, folder), GRID_START, GRID_END, 24)


def current_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each tag's latest recorded sample."""
    return retrieval.current_values(tables.readings(spark, folder)).select(
        "server", "tag", "ts", "value", "value_str", "is_good", "seq")


def dedupe_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per tag and timestamp, the first to arrive."""
    return cleaning.dedupe_timestamps(tables.readings(spark, folder))


def find_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive samples of each tag more than ten minutes apart."""
    return cleaning.find_gaps(tables.readings(spark, folder), "10m")


def fill_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every gap over ten minutes filled with ten-minute rows copying the sample before it."""
    return cleaning.fill_gaps(tables.readings(spark, folder), "10m")


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Sample times delivered more than once, with first and last values and whether they disagree."""
    return cleaning.duplicate_conflicts(tables.readings(spark, folder))


def typed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading cast to its catalog point's type."""
    return cleaning.typed_values(tables.readings(spark, folder), tables.tag_catalog(spark, folder))


def round_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Sample times rounded to the second for export and truncated for checkpoints."""
    return cleaning.round_timestamps(tables.readings(spark, folder))


def stale_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog points whose latest good sample is over a day old at the run time, or that never reported."""
    from plantflux.functions.timefuncs import to_datetime
    as_of = to_datetime(STALE_AS_OF)
    r = tables.readings(spark, folder).where(F.col("ts") < F.lit(as_of)).where(good_value("is_good", "value"))
    last = r.groupBy("server", "tag").agg(F.max("ts").alias("last_good"))
    pts = catalog_points(tables.tag_catalog(spark, folder)).select("server", "tag")
    j = pts.join(last, on=["server", "tag"], how="left")
    cutoff = F.lit(as_of) - F.expr("INTERVAL 24 HOURS")
    hours = (F.lit(int(as_of.timestamp() * 1e6)) - F.unix_micros("last_good")) / F.lit(3600e6)
    return j.where(F.col("last_good").isNull() | (F.col("last_good") < cutoff)).select(
        "server", "tag", "last_good", hours.alias("hours_silent"))


_KEPT = """kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY server, tag, ts ORDER BY seq) AS rn FROM readings) WHERE rn = 1)"""
_MW = "mw AS (SELECT DISTINCT server, tag FROM tag_catalog WHERE units = 'MW')"

SCAN_READINGS_SQL = f"""
WITH {_MW}
SELECT r.* FROM readings r JOIN mw USING (server, tag)
WHERE r.ts >= TIMESTAMPTZ '{SCAN_START}+00' AND r.ts < TIMESTAMPTZ '{SCAN_END}+00'"""

RECORDED_VALUES_INSIDE_SQL = f"""
WITH {_MW}, {_KEPT}
SELECT server, tag, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, value_str, is_good
FROM kept JOIN mw USING (server, tag)
WHERE ts BETWEEN TIMESTAMPTZ '{WINDOW_START}+00' AND TIMESTAMPTZ '{WINDOW_END}+00'"""

RECORDED_VALUES_OUTSIDE_SQL = f"""
WITH {_MW}, {_KEPT},
k AS (SELECT kept.* FROM kept JOIN mw USING (server, tag)),
lo AS (SELECT TIMESTAMPTZ '{WINDOW_START}+00' AS t), hi AS (SELECT TIMESTAMPTZ '{WINDOW_END}+00' AS t),
inside AS (SELECT server, tag, ts, 'inside' AS position, value, is_good FROM k
           WHERE ts BETWEEN (SELECT t FROM lo) AND (SELECT t FROM hi)),
before AS (SELECT server, tag, ts, 'before' AS position, value, is_good FROM (
             SELECT *, row_number() OVER (PARTITION BY server, tag ORDER BY ts DESC) AS rn FROM k
             WHERE ts < (SELECT t FROM lo)
               AND (server, tag) NOT IN (SELECT server, tag FROM k WHERE ts = (SELECT t FROM lo))) WHERE rn = 1),
after AS (SELECT server, tag, ts, 'after' AS position, value, is_good FROM (
             SELECT *, row_number() OVER (PARTITION BY server, tag ORDER BY ts) AS rn FROM k
             WHERE ts > (SELECT t FROM hi)
               AND (server, tag) NOT IN (SELECT server, tag FROM k WHERE ts = (SELECT t FROM hi))) WHERE rn = 1)
SELECT server, tag, ts, position, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, is_good
FROM (SELECT * FROM inside UNION ALL SELECT * FROM before UNION ALL SELECT * FROM after)"""


def _interp_sql(point_sql: str) -> str:
    """SQL computing, for (server, tag, g) points, the interpolated value and step text."""
    return f"""
    WITH {_KEPT},
    k AS (SELECT server, tag, ts, value, value_str,
                 coalesce(is_good AND value IS NOT NULL AND isfinite(value), false) AS good FROM kept),
    pts AS ({point_sql}),
    pq AS (
      SELECT pts.server, pts.tag, pts.g,
             (SELECT struct_pack(ts := k.ts, value := k.value, value_str := k.value_str, good := k.good)
              FROM k WHERE k.server = pts.server AND k.tag = pts.tag AND k.ts <= pts.g
              ORDER BY k.ts DESC LIMIT 1) AS p
      FROM pts),
    pq2 AS (
      SELECT pq.*, (SELECT struct_pack(ts := k.ts, value := k.value, good := k.good) FROM k
                    WHERE k.server = pq.server AND k.tag = pq.tag AND k.ts > pq.p.ts ORDER BY k.ts LIMIT 1) AS q
      FROM pq)
    SELECT server, tag, g AS ts,
           CASE WHEN p IS NULL OR NOT p.good THEN NULL
                WHEN p.ts = g OR q IS NULL OR NOT q.good THEN p.value
                ELSE p.value + (q.value - p.value) * (epoch_us(g) - epoch_us(p.ts)) / (epoch_us(q.ts) - epoch_us(p.ts))
           END AS value,
           CASE WHEN p IS NOT NULL AND p.good THEN p.value_str END AS text_value
    FROM pq2"""


RECORDED_VALUES_INTERPOLATED_SQL = f"""
WITH {_MW}, {_KEPT},
inside AS (SELECT server, tag, ts, false AS interpolated, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
                  is_good FROM kept JOIN mw USING (server, tag)
           WHERE ts BETWEEN TIMESTAMPTZ '{WINDOW_START}+00' AND TIMESTAMPTZ '{WINDOW_END}+00'),
ends AS ({{ends}})
SELECT * FROM inside UNION ALL SELECT server, tag, ts, true, value, NULL FROM ends"""

INTERPOLATE_GRID_SQL = _interp_sql(f"""
      SELECT DISTINCT server, tag, g FROM readings,
        (SELECT unnest(generate_series(TIMESTAMPTZ '{GRID_START}+00', TIMESTAMPTZ '{GRID_END}+00',
                                       INTERVAL 1 HOUR)) AS g)""")

INTERPOLATE_FILTERED_SQL = "SELECT server, tag, ts, value FROM (" + _interp_sql(f"""
      SELECT DISTINCT server, tag, g FROM readings,
        (SELECT unnest(generate_series(TIMESTAMPTZ '{FILTER_GRID_START}+00', TIMESTAMPTZ '{FILTER_GRID_END}+00',
                                       INTERVAL 1 HOUR)) AS g)""") + ") WHERE value > 0"

RECORDED_VALUES_FILTERED_SQL = f"""
WITH {_KEPT}
SELECT server, tag, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, value_str, is_good,
       coalesce(is_good AND isfinite(value) AND value > 0, false) AS passed
FROM kept WHERE ts BETWEEN TIMESTAMPTZ '{FILTER_WEEK_START}+00' AND TIMESTAMPTZ '{FILTER_WEEK_END}+00'"""

VALUE_AT_SQL = f"""
WITH {_KEPT},
t AS (SELECT TIMESTAMPTZ '{LOOKUP_INSTANT}+00' AS t),
tags AS (SELECT DISTINCT server, tag FROM readings),
modes AS (SELECT unnest(['at_or_before', 'before', 'at_or_after', 'after', 'exact']) AS mode),
pick AS (
  SELECT tags.server, tags.tag, modes.mode,
    (SELECT struct_pack(ts := k.ts, value := k.value, value_str := k.value_str, is_good := k.is_good) FROM kept k
     WHERE k.server = tags.server AND k.tag = tags.tag AND (
       (modes.mode = 'at_or_before' AND k.ts <= (SELECT t FROM t)) OR (modes.mode = 'before' AND k.ts < (SELECT t FROM t))
       OR (modes.mode = 'at_or_after' AND k.ts >= (SELECT t FROM t)) OR (modes.mode = 'after' AND k.ts > (SELECT t FROM t))
       OR (modes.mode = 'exact' AND k.ts = (SELECT t FROM t)))
     ORDER BY CASE WHEN modes.mode IN ('at_or_before', 'before') THEN -epoch_us(k.ts) ELSE epoch_us(k.ts) END
     LIMIT 1) AS s
  FROM tags, modes),
interp AS ({_interp_sql("SELECT DISTINCT server, tag, TIMESTAMPTZ '" + LOOKUP_INSTANT + "+00' AS g FROM readings")})
SELECT server, tag, mode, s.ts AS sample_ts, CASE WHEN isnan(s.value) THEN NULL ELSE s.value END AS value,
       s.value_str AS value_str, s.is_good AS is_good FROM pick
UNION ALL
SELECT server, tag, 'interpolated', ts, value, text_value, NULL FROM interp"""

PLOT_VALUES_SQL = f"""
WITH {_KEPT},
g AS (SELECT server, tag, ts, value,
             CAST(floor((epoch_us(ts) - epoch_us(TIMESTAMPTZ '{GRID_START}+00')) / 3600e6) AS INTEGER) AS interval_no
      FROM kept WHERE is_good AND value IS NOT NULL AND isfinite(value)
        AND ts >= TIMESTAMPTZ '{GRID_START}+00' AND ts < TIMESTAMPTZ '{GRID_END}+00'),
r AS (SELECT *, row_number() OVER (PARTITION BY server, tag, interval_no ORDER BY ts) AS a,
             row_number() OVER (PARTITION BY server, tag, interval_no ORDER BY ts DESC) AS b,
             row_number() OVER (PARTITION BY server, tag, interval_no ORDER BY value, ts) AS c,
             row_number() OVER (PARTITION BY server, tag, interval_no ORDER BY value DESC, ts) AS d FROM g)
SELECT DISTINCT server, tag, interval_no, ts, value FROM r WHERE a = 1 OR b = 1 OR c = 1 OR d = 1"""

CURRENT_VALUES_SQL = """
SELECT server, tag, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, value_str, is_good, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY server, tag ORDER BY ts DESC, seq DESC) AS rn FROM readings)
WHERE rn = 1"""

DEDUPE_TIMESTAMPS_SQL = f"WITH {_KEPT} SELECT server, tag, ts, value, value_str, is_good, seq, received_at FROM kept"

FIND_GAPS_SQL = f"""
WITH {_KEPT},
n AS (SELECT server, tag, ts, lead(ts) OVER (PARTITION BY server, tag ORDER BY ts) AS nts FROM kept)
SELECT server, tag, ts AS gap_start, nts AS gap_end, (epoch_us(nts) - epoch_us(ts)) / 60e6 AS gap_minutes
FROM n WHERE epoch_us(nts) - epoch_us(ts) > 600000000"""

FILL_GAPS_SQL = f"""
WITH {_KEPT},
n AS (SELECT *, lead(ts) OVER (PARTITION BY server, tag ORDER BY ts) AS nts FROM kept)
SELECT server, tag, ts, value, value_str, is_good, false AS filled FROM kept
UNION ALL
SELECT server, tag, make_timestamp(epoch_us(ts) + k * 600000000) AS ts, value, value_str, is_good, true
FROM n, LATERAL (SELECT unnest(range(1, CAST(ceil((epoch_us(nts) - epoch_us(ts)) / 600000000.0) AS BIGINT))) AS k)
WHERE nts IS NOT NULL AND epoch_us(nts) - epoch_us(ts) > 600000000"""

DUPLICATE_CONFLICTS_SQL = """
SELECT server, tag, ts, deliveries, first_value, last_value,
       NOT (coalesce(first_value IS NULL AND last_value IS NULL, false)
            OR coalesce(isnan(first_value) AND isnan(last_value), false)
            OR coalesce(first_value = last_value, false)) AS conflict
FROM (SELECT server, tag, ts, count(DISTINCT seq) AS deliveries, first(value ORDER BY seq) AS first_value,
             last(value ORDER BY seq) AS last_value
      FROM readings GROUP BY server, tag, ts HAVING count(DISTINCT seq) >= 2)"""

TYPED_VALUES_SQL = """
WITH p AS (SELECT DISTINCT server, tag, point_type FROM tag_catalog)
SELECT r.server, r.tag, r.ts, r.seq, p.point_type,
  CASE WHEN NOT r.is_good THEN NULL
       WHEN p.point_type IN ('Float16', 'Float32', 'Float64') THEN CASE WHEN isnan(r.value) THEN NULL ELSE r.value END
       WHEN p.point_type IN ('Int16', 'Int32') AND isfinite(r.value) THEN CAST(round(r.value) AS DOUBLE) END AS num_value,
  CASE WHEN r.is_good AND p.point_type IN ('Int16', 'Int32', 'Digital') AND isfinite(r.value)
       THEN CAST(round(r.value) AS BIGINT) END AS int_value,
  CASE WHEN r.is_good AND p.point_type IN ('Digital', 'String') THEN r.value_str END AS text_value
FROM readings r JOIN p USING (server, tag)"""

ROUND_TIMESTAMPS_SQL = """
SELECT seq, ts, make_timestamp(CAST(round_even(epoch_us(ts) / 1e6, 0) * 1e6 AS BIGINT)) AS ts_rounded,
       date_trunc('second', ts) AS ts_truncated
FROM (SELECT DISTINCT seq, ts FROM readings)"""

STALE_TAGS_SQL = f"""
WITH lg AS (SELECT server, tag, max(ts) AS last_good FROM readings
            WHERE is_good AND value IS NOT NULL AND isfinite(value) AND ts < TIMESTAMPTZ '{STALE_AS_OF}+00'
            GROUP BY ALL),
p AS (SELECT DISTINCT server, tag FROM tag_catalog)
SELECT p.server, p.tag, lg.last_good,
       (epoch_us(TIMESTAMPTZ '{STALE_AS_OF}+00') - epoch_us(lg.last_good)) / 3600e6 AS hours_silent
FROM p LEFT JOIN lg USING (server, tag)
WHERE lg.last_good IS NULL OR lg.last_good < TIMESTAMPTZ '{STALE_AS_OF}+00' - INTERVAL 24 HOUR"""

RECORDED_VALUES_INTERPOLATED_SQL = RECORDED_VALUES_INTERPOLATED_SQL.replace("{ends}", _interp_sql(f"""
      SELECT DISTINCT r.server, r.tag, e.g FROM readings r JOIN mw USING (server, tag),
        (SELECT unnest([TIMESTAMPTZ '{WINDOW_START}+00', TIMESTAMPTZ '{WINDOW_END}+00']) AS g) e
      WHERE NOT EXISTS (SELECT 1 FROM readings x WHERE x.server = r.server AND x.tag = r.tag AND x.ts = e.g)"""))
