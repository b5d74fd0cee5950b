"""Interval summaries of raw readings: time-weighted and event-weighted statistics.

Time weighting follows the historian convention:

* each good kept sample opens a *segment* that lasts until the tag's next kept
  sample (good or bad), the last one until the range end (optionally limited
  by ``max_hold``); bad samples and time before the first sample cover nothing;
* ``method='step'`` holds the value over the segment, ``'linear'`` ramps to the
  next value when that sample is good and holds otherwise;
* a sample before the range carries its value into it;
* buckets are half-open ``[start + k*I, start + (k+1)*I)`` anchored at the range
  start (per tag when ranges differ by tag).

Segments are cut at bucket edges into *pieces* (weight ``w``, end values
``x``/``y``). Moments are accumulated relative to a reference value shared by
all pieces of a bucket (the first good value of the bucket's time chunk), so
the variance does not cancel catastrophically on large, near-constant values,
while aggregation stays a single map-side-combined ``groupBy``. Buckets longer
than a chunk are built from chunk-sized sub-buckets combined exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantflux.functions.timefuncs import floor_div, instant_micros, interval_micros, to_datetime
from plantflux.operators.samples import KEYS, needed_readings, sample_sequence
from plantflux.session import bounded_broadcast

ALL_STATS = ("avg", "min", "max", "std", "covered", "n_good", "n_bad")


def _lit_us(value) -> Column:
    return F.lit(instant_micros(value)).cast("long")


# Buckets longer than this are built from sub-buckets so a dense tag can be cut finer than one bucket.
MAX_SUB_BUCKET = "4h"


def _plan_grain(interval_us: int, chunk) -> tuple[int, int | None]:
    """Sub-bucket length (divides the interval) and a fixed chunk length (a multiple of it), or None
    for chunks sized per tag."""
    target = interval_micros(chunk if chunk is not None else MAX_SUB_BUCKET)
    if interval_us <= target:
        sub = interval_us
    else:
        n = -(-interval_us // target)
        while interval_us % n:
            n += 1
        sub = interval_us // n
    if chunk is None:
        return sub, None
    return sub, sub * max(1, round(target / sub))


def pieces(seq: DataFrame, *, interval_us: int, method: str = "step", max_hold_us: int | None = None,
           where: Column | None = None, where_at_start: bool = False, counts: bool = False, keys=KEYS) -> DataFrame:
    """Cut each sample's held segment at bucket edges.

    Returns keys, ``_lo``, ``_k`` (bucket index), ``w`` (µs, NULL on count-only
    rows), ``x``/``y`` (value at piece start/end), ``ref``, ``n_good``, ``n_bad``.
    With ``where_at_start`` no piece is left out; instead ``passes`` marks the piece that
    opens its bucket if the sample held there meets ``where``.
    """
    if method not in ("step", "linear"):
        raise ValueError("method must be 'step' or 'linear'")
    t, lo, hi = F.col("_t"), F.col("_lo"), F.col("_hi")
    s0 = F.greatest(t, lo)
    s1 = F.least(F.coalesce(F.col("_next_t"), hi), hi)
    if max_hold_us is not None:
        s1 = F.least(s1, t + F.lit(max_hold_us))
    opens = F.col("_good")
    if where is not None and not where_at_start:
        opens = opens & F.coalesce(where, F.lit(False))
    valid = opens & (s0 < s1)
    if method == "linear":
        ramp = F.coalesce(F.col("_next_good"), F.lit(False)) & F.col("_next_t").isNotNull()
        slope = F.when(ramp, (F.col("_next_v") - F.col("_v")) / (F.col("_next_t") - t).cast("double")) \
            .otherwise(F.lit(0.0))
    else:
        slope = F.lit(0.0)
    inside = (t >= lo) & (t < hi)
    kt = floor_div(t - lo, interval_us)
    b0 = floor_div(s0 - lo, interval_us)
    b1 = floor_div(s1 - F.lit(1) - lo, interval_us)
    keep = valid | inside if counts else valid
    df = (seq.withColumn("_s0", s0).withColumn("_s1", s1).withColumn("_valid", valid)
          .withColumn("_slope", slope).withColumn("_inside", inside).withColumn("_kt", kt)
          .where(keep)
          .withColumn("_k", F.explode(F.sequence(F.when(F.col("_valid"), b0).otherwise(F.col("_kt")),
                                                 F.when(F.col("_valid"), b1).otherwise(F.col("_kt"))))))
    bstart = lo + F.col("_k") * F.lit(interval_us)
    p0 = F.greatest(F.col("_s0"), bstart)
    p1 = F.least(F.col("_s1"), bstart + F.lit(interval_us))
    bchunk = floor_div(F.col("_k") * F.lit(interval_us), F.col("_chunk_us"))
    ref = (F.when(bchunk == F.col("_chunk"), F.col("_ref"))
           .when(bchunk == F.col("_next_chunk"), F.coalesce(F.col("_next_ref"), F.col("_v")))
           .otherwise(F.col("_v")))
    own = F.col("_inside") & (F.col("_k") == F.col("_kt"))
    passes = [(F.col("_valid") & (p0 == bstart) & F.coalesce(where, F.lit(False))).alias("passes")] \
        if where_at_start else []
    return df.select(
        *keys, "_lo", "_k",
        F.when(F.col("_valid"), (p1 - p0).cast("double")).alias("w"),
        F.when(F.col("_valid"), F.col("_v") + F.col("_slope") * (p0 - t).cast("double")).alias("x"),
        F.when(F.col("_valid"), F.col("_v") + F.col("_slope") * (p1 - t).cast("double")).alias("y"),
        F.when(F.col("_valid"), ref).alias("ref"),
        F.when(own & F.col("_good"), 1).otherwise(0).alias("n_good"),
        F.when(own & ~F.col("_good"), 1).otherwise(0).alias("n_bad"), *passes)


def _moments(df: DataFrame, group_cols) -> DataFrame:
    d = F.col("x") - F.col("ref")
    e = F.col("y") - F.col("ref")
    return df.groupBy(*group_cols).agg(
        F.sum("w").alias("_W"),
        F.sum(F.col("w") * (d + e) / 2).alias("_M1"),
        F.sum(F.col("w") * (d * d + d * e + e * e) / 3).alias("_M2"),
        F.max("ref").alias("_ref"),
        F.min(F.least("x", "y")).alias("min"),
        F.max(F.greatest("x", "y")).alias("max"),
        F.sum("n_good").cast("long").alias("n_good"),
        F.sum("n_bad").cast("long").alias("n_bad"),
        *([F.max("passes").alias("passes")] if "passes" in df.columns else []))


def _finish(df: DataFrame) -> DataFrame:
    W = F.col("_W")
    mean = F.col("_ref") + F.col("_M1") / W
    var = F.greatest(F.col("_M2") / W - (F.col("_M1") / W) * (F.col("_M1") / W), F.lit(0.0))
    var = F.when(F.col("min") == F.col("max"), F.lit(0.0)).otherwise(var)
    return (df.withColumn("avg", F.when(W > 0, mean))
            .withColumn("var", F.when(W > 0, var))
            .withColumn("covered", F.coalesce(W, F.lit(0.0))))


def summarize(readings: DataFrame, start=None, end=None, interval="1h", *, method: str = "step",
              label: str = "start", max_hold=None, chunk=None, where: Column | None = None, test_every=None,
              counts: bool = False, bounds: DataFrame | None = None, tags: DataFrame | None = None, keys=KEYS,
              keep_empty: bool = False) -> DataFrame:
    """Time-weighted statistics per ``(keys, bucket)``.

    ``start``/``end`` fix one range for every tag; with ``tags`` (keys) only these are summarised, and older history is
    read only as far back as their carried-in values need. Alternatively ``bounds`` gives
    each tag its own range (columns keys, ``range_start``, ``range_end``) and
    ``end``, when given, is used as a literal scan bound.

    Returns keys, ``bucket_ts``, ``avg``, ``min``, ``max``, ``std`` (population),
    ``covered_us`` and, with ``counts``, ``n_good``/``n_bad`` (kept samples with
    ``ts`` in the bucket). Buckets without covered time are dropped unless
    ``keep_empty`` (then they appear with NULL statistics when they hold samples).

    ``where`` is a condition on a sample's value ``_v``. It decides for the time that the
    sample holds, or, with ``test_every``, is tested at set times counted from the range
    start: each test of the sample held then decides for all covered time up to the next one.
    """
    interval_us = interval_micros(interval)
    sub_us, chunk_us = _plan_grain(interval_us, chunk)
    if test_every is not None:
        sub_us = interval_micros(test_every)
        if where is None or interval_us % sub_us or sub_us > interval_micros("1d"):
            raise ValueError("test_every needs a condition and must divide the interval, at most a day long")
        chunk_us = None
    max_hold_us = interval_micros(max_hold) if max_hold is not None else None
    r = readings
    if tags is not None and bounds is None:
        bounds = tags.select(*keys, F.lit(to_datetime(start)).alias("range_start"),
                             F.lit(to_datetime(end)).alias("range_end")).distinct()
    if bounds is not None:
        b = bounded_broadcast(bounds.select(*keys, F.unix_micros("range_start").alias("_blo"),
                                            F.unix_micros("range_end").alias("_bhi")))
        own = [k for k in keys if k in readings.columns]
        if end is not None and method == "step":
            r = r.where(F.col("ts") < F.lit(to_datetime(end)))
        if max_hold_us is None:
            r = needed_readings(r, b, keys=own)
        r = r.join(b, on=own, how="inner")
        lo, hi = F.col("_blo"), F.col("_bhi")
    else:
        lo, hi = _lit_us(start), _lit_us(end)
    seq = sample_sequence(r, lo=lo, hi=hi, chunk_us=chunk_us, keys=keys, look_ahead=(method == "linear"),
                          lookback_us=max_hold_us, scan_hi=end if method != "linear" else None,
                          chunk_unit_us=sub_us)
    p = pieces(seq, interval_us=sub_us, method=method, max_hold_us=max_hold_us,
               where=where, where_at_start=test_every is not None, counts=counts, keys=keys)
    n = interval_us // sub_us
    if test_every is None:
        level1 = _finish(_moments(p, [*keys, "_lo", "_k"]))
    else:  # few samples lie between tests: their pieces move once, to where the whole bucket is computed
        p = p.withColumn("_whole", floor_div(F.col("_k"), n))
        if method == "step":  # held values end as they begin
            p = p.drop("y").repartition(*keys, "_lo", "_whole").withColumn("y", F.col("x"))
        else:
            p = p.repartition(*keys, "_lo", "_whole")
        level1 = _finish(_moments(p, [*keys, "_lo", "_whole", "_k"])).where("passes")
    if sub_us == interval_us:
        out = level1
    else:
        sub = level1.withColumn("_k", floor_div(F.col("_k"), n) if test_every is None else F.col("_whole"))
        wb = Window.partitionBy(*keys, "_lo", "_k")
        sub = sub.withColumn("_bmean", F.sum(F.col("covered") * F.col("avg")).over(wb) / F.sum(
            F.when(F.col("_W") > 0, F.col("covered"))).over(wb))
        dev = F.col("avg") - F.col("_bmean")
        out = sub.groupBy(*keys, "_lo", "_k").agg(
            F.sum("_W").alias("_W"),
            F.max("_bmean").alias("avg"),
            F.sum(F.when(F.col("_W") > 0, F.col("covered") * (F.col("var") + dev * dev))).alias("_S"),
            F.min("min").alias("min"), F.max("max").alias("max"),
            F.sum("n_good").cast("long").alias("n_good"), F.sum("n_bad").cast("long").alias("n_bad"))
        flat = F.col("min") == F.col("max")
        out = (out.withColumn("var", F.when(F.col("_W") > 0, F.when(flat, F.lit(0.0)).otherwise(
            F.greatest(F.col("_S") / F.col("_W"), F.lit(0.0)))))
               .withColumn("avg", F.when(F.col("_W") > 0, F.col("avg")))
               .withColumn("covered", F.coalesce(F.col("_W"), F.lit(0.0))))
    if not keep_empty:
        out = out.where(F.col("_W") > 0)
    shift = interval_us if label == "end" else 0
    bucket = F.timestamp_micros(F.col("_lo") + F.col("_k") * F.lit(interval_us) + F.lit(shift))
    cols = [*keys, bucket.alias("bucket_ts"), "avg",
            F.when(F.col("_W") > 0, F.col("min")).alias("min"),
            F.when(F.col("_W") > 0, F.col("max")).alias("max"),
            F.sqrt("var").alias("std"), F.col("covered").alias("covered_us")]
    if counts:
        cols += ["n_good", "n_bad"]
    return out.select(*cols)


def event_weighted(readings: DataFrame, start, interval="1h", *, end=None, keys=KEYS) -> DataFrame:
    """Statistics of good kept samples inside each bucket, each sample counted once.

    Returns keys, ``bucket_ts``, ``avg``, ``min``, ``max``, ``std`` (sample
    deviation, NULL for one sample) and ``n``.
    """
    from plantflux.functions.numeric import good_value
    from plantflux.operators.samples import kept_samples

    interval_us = interval_micros(interval)
    lo = instant_micros(start)
    r = readings.where(F.col("ts") >= F.lit(to_datetime(start)))
    if end is not None:
        r = r.where(F.col("ts") < F.lit(to_datetime(end)))
    k = floor_div(F.unix_micros("ts") - F.lit(lo), interval_us)
    # One exchange brings a bucket's samples together, for the first deliveries and for the statistics.
    r = r.select(*keys, "ts", "seq", "value", "is_good", k.alias("_k")).repartition(*keys, "_k")
    good = kept_samples(r, keys=(*keys, "_k")).where(good_value("is_good", "value"))
    return (good.groupBy(*keys, "_k")
            .agg(F.avg("value").alias("avg"), F.min("value").alias("min"), F.max("value").alias("max"),
                 F.stddev_samp("value").alias("std"), F.count(F.lit(1)).alias("n"))
            .select(*keys, F.timestamp_micros(F.lit(lo) + F.col("_k") * F.lit(interval_us)).alias("bucket_ts"),
                    "avg", "min", "max", "std", "n"))


def state_durations(readings: DataFrame, start, end, interval="1d", *, chunk=None, keys=KEYS) -> DataFrame:
    """Time each tag holds each state text per bucket.

    A good sample (flagged good with a state text) holds its ``value_str`` until
    the tag's next sample; the last one until ``end``. Returns keys,
    ``bucket_ts``, ``state`` and ``held_us``.
    """
    interval_us = interval_micros(interval)
    _, chunk_us = _plan_grain(interval_us, chunk)
    good = F.coalesce(F.col("is_good"), F.lit(False)) & F.col("value_str").isNotNull()
    seq = sample_sequence(readings, lo=_lit_us(start), hi=_lit_us(end), chunk_us=chunk_us, keys=keys,
                          value="value_str", good=good, scan_hi=end, chunk_unit_us=interval_micros("1h"))
    t, lo, hi = F.col("_t"), F.col("_lo"), F.col("_hi")
    s0 = F.greatest(t, lo)
    s1 = F.least(F.coalesce(F.col("_next_t"), hi), hi)
    segs = seq.where(F.col("_good") & (s0 < s1)).withColumn("_s0", s0).withColumn("_s1", s1)
    k = F.explode(F.sequence(floor_div(F.col("_s0") - lo, interval_us),
                             floor_div(F.col("_s1") - F.lit(1) - lo, interval_us)))
    p = segs.withColumn("_k", k)
    bstart = lo + F.col("_k") * F.lit(interval_us)
    w = F.least(F.col("_s1"), bstart + F.lit(interval_us)) - F.greatest(F.col("_s0"), bstart)
    p = p.select(*keys, "_lo", "_k", F.col("_v").alias("state"), w.alias("_w"))
    out = p.groupBy(*keys, "_lo", "_k", "state").agg(F.sum("_w").alias("held_us"))
    return out.select(*keys, F.timestamp_micros(F.col("_lo") + F.col("_k") * F.lit(interval_us)).alias("bucket_ts"),
                      "state", F.col("held_us").cast("double").alias("held_us"))
