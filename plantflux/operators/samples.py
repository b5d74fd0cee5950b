"""Kept samples and their successors, partitioned by (tag, time chunk).

Most operators need, for each sample, the tag's *next* sample. A window over
the whole tag would put a hot tag (one meter can hold a large share of all
rows) on a single task, so samples are windowed per ``(server, tag, chunk)``
where a chunk is a fixed slice of event time. The last sample of each chunk
is then stitched to the first sample of the tag's next non-empty chunk through
a small per-chunk table (one row per tag and chunk), which never grows with
the number of samples in a chunk.

A *kept* sample is the first delivery of a ``(server, tag, ts)``: the row with
the lowest ``seq``. Exact repeated rows share a ``seq`` and collapse.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantflux.functions.numeric import good_value
from plantflux.functions.timefuncs import floor_div, instant_micros, interval_micros, to_datetime
from plantflux.session import bounded_broadcast, cut_lineage

KEYS = ("server", "tag")


@dataclass(frozen=True)
class Range:
    """A half-open event-time range ``[start, end)`` in epoch microseconds."""

    start: int
    end: int

    @classmethod
    def of(cls, start, end) -> "Range":
        return cls(instant_micros(start), instant_micros(end))

    @property
    def start_dt(self):
        return to_datetime(self.start)

    @property
    def end_dt(self):
        return to_datetime(self.end)


def chunk_micros(interval_us: int, chunk) -> int:
    """Chunk length: a whole number of intervals close to the requested chunk size."""
    target = interval_micros(chunk)
    return interval_us * max(1, round(target / interval_us))


def kept_samples(readings: DataFrame, keys=KEYS, payload=()) -> DataFrame:
    """One row per ``(keys, ts)``: the lowest-``seq`` delivery (map-side combined).

    Rows sharing a ``seq`` are copies, so ``min_by`` over ``seq`` picks one
    delivery consistently for every field; with numeric fields only the
    aggregation stays hash-based.
    """
    fields = ["value", "value_str", "is_good", *payload]
    fields = [f for f in dict.fromkeys(fields) if f in readings.columns and f != "seq"]
    picked = [F.min_by(F.col(f), F.col("seq")).alias(f) for f in fields]
    out = readings.groupBy(*keys, "ts").agg(F.min("seq").alias("seq"), *picked)
    return out.select(*keys, "ts", "seq", *fields)


def order_key(t: Column, seq: Column, latest_first: bool = False) -> Column:
    """An exact single-value ordering of (time, seq): ``min`` picks the earliest time, lowest seq;
    with ``latest_first``, ``max`` picks the latest time, lowest seq.

    A decimal keeps aggregation hash-based (struct keys force sort-based aggregation).
    """
    scaled = t.cast("decimal(38,0)") * F.lit(10 ** 18).cast("decimal(38,0)")
    return scaled - seq.cast("decimal(38,0)") if latest_first else scaled + seq.cast("decimal(38,0)")


# How long before the earliest range the samples that carry into it are looked for first.
CARRY_REACH = "7d"


def needed_readings(readings: DataFrame, starts: DataFrame, keys=KEYS, reach=CARRY_REACH) -> DataFrame:
    """The readings that ranges of known tags need, without reading all history.

    ``starts`` holds keys and ``_blo``, where each tag's range starts (epoch microseconds). Returned are
    these tags' readings from ``reach`` before the earliest start, a bound that the Parquet scan gets, and for
    tags silent between the two their last kept sample before (``last_samples``). They are saved as a table,
    since summaries read them several times.
    """
    first = starts.agg(F.min("_blo")).first()[0]
    if first is None:
        return readings
    begin, edge = (F.lit(to_datetime(t)) for t in (first - interval_micros(reach), first))
    fields = [*keys, "ts", "seq", "value", "is_good"]
    recent = readings.where(F.col("ts") >= begin).select(*fields).join(starts, on=list(keys), how="left_semi")
    recent = cut_lineage(recent).where(F.col("ts") >= begin)  # so that plans still show the bound
    heard = recent.where(F.col("ts") < edge).select(*keys).distinct()
    silent = starts.select(*keys).distinct().join(heard, on=list(keys), how="left_anti")
    older = last_samples(readings.select(*fields), silent, first - interval_micros(reach), keys, reach)
    return recent if older is None else recent.unionByName(older)


def last_samples(readings: DataFrame, tags: DataFrame, before, keys=KEYS, reach=CARRY_REACH) -> DataFrame | None:
    """Each given tag's last kept sample before an instant, found by looking back in ever longer steps.

    The first step reads ``reach`` of history, each further one twice as much as the one before, and only for tags
    not found yet. So the history read follows how long tags were silent, not how long it is. None if no tag
    has an earlier sample.
    """
    upto, span, found = instant_micros(before), interval_micros(reach), None
    key = order_key(F.unix_micros("ts"), F.col("seq"), latest_first=True)
    fields = [c for c in readings.columns if c not in keys]
    missing = bounded_broadcast(tags.select(*keys).distinct())
    while not missing.isEmpty():
        older = readings.where(F.col("ts") < F.lit(to_datetime(upto)))
        if older.isEmpty():
            break
        older = older.where(F.col("ts") >= F.lit(to_datetime(upto - span))).join(missing, on=list(keys))
        older = cut_lineage(older.groupBy(*keys).agg(*[F.max_by(F.col(c), key).alias(c) for c in fields]))
        found = older if found is None else found.unionByName(older)
        missing = bounded_broadcast(missing.join(older.select(*keys), on=list(keys), how="left_anti"))
        upto, span = upto - span, 2 * span
    return None if found is None else found.select(*readings.columns)


# Most rows one (tag, chunk) window group may hold when chunks are sized per tag.
MAX_CHUNK_ROWS = 2_000_000
# Longest event-time span of one chunk: keeps the moment reference near every bucket's values.
MAX_CHUNK_SPAN_US = 24 * 3600 * 1_000_000


def sample_sequence(readings: DataFrame, *, lo, hi, chunk_us: int | None = None, keys=KEYS, value: str = "value",
                    good: Column | None = None, payload=(), carry_in: bool = True, look_ahead: bool = False,
                    lookback_us: int | None = None, scan_lo=None, scan_hi=None, chunk_unit_us: int | None = None,
                    max_chunk_rows: int = MAX_CHUNK_ROWS) -> DataFrame:
    """Kept samples in ``[lo, hi)`` with carry-in and look-ahead, each with its successor.

    ``lo``/``hi`` are Columns of epoch microseconds (literals or per-tag columns
    already present on ``readings``). ``scan_lo``/``scan_hi`` are optional
    instants used as literal filters so the Parquet scan prunes row groups.

    Chunks are ``chunk_us`` long, or, when that is None, sized per tag as a
    multiple of ``chunk_unit_us`` holding about ``max_chunk_rows`` rows.

    Output columns: keys, ``_t`` (µs), ``seq``, ``_v`` (the value column),
    ``_good``, payload columns, ``_chunk``, ``_chunk_us``, ``_ref`` (first good
    value of the chunk), ``_next_t``, ``_next_v``, ``_next_good``,
    ``_next_chunk``, ``_next_ref``, plus ``_lo``/``_hi``.

    One exchange by ``(keys, chunk)`` feeds a single sort and two window passes
    (first-delivery filter, then successor). The successor of a chunk's last
    sample comes from a per-chunk table built by a map-side-combined aggregate
    over the same rows, so the windows run once.
    """
    good_col = good if good is not None else good_value("is_good", value)
    base = (readings
            .withColumn("_t", F.unix_micros("ts"))
            .withColumn("_v", F.col(value))
            .withColumn("_good", good_col)
            .withColumn("_lo", lo)
            .withColumn("_hi", hi))
    if scan_hi is not None:
        base = base.where(F.col("ts") < F.lit(to_datetime(scan_hi)))
    carried = ["_v", "_good", "is_good", *payload]
    carried = list(dict.fromkeys(carried))
    cols = [*keys, "_t", "seq", *carried, "_lo", "_hi"]
    base = base.select(*cols)
    t = F.col("_t")
    inside = (t >= F.col("_lo")) & (t < F.col("_hi"))
    if scan_lo is not None:
        inside = inside & (t >= F.lit(instant_micros(scan_lo)))

    # One row per tag, from plain minima, maxima and counts: its number, its chunk length, and the times of the samples
    # next to the range, so that these are picked where the range's own samples are.
    before = t < F.col("_lo")
    if lookback_us is not None:
        before = before & (t >= F.col("_lo") - F.lit(lookback_us))
    per_tag = base.groupBy(*keys).agg(
        F.max(F.when(before, t) if carry_in else F.lit(None).cast("long")).alias("_before"),
        F.min(F.when(t >= F.col("_hi"), t) if look_ahead else F.lit(None).cast("long")).alias("_after"),
        F.count(F.when(inside, 1)).alias("_n"), F.min("_lo").alias("_first"), F.max("_hi").alias("_end"),
        (F.max(F.when(inside, t)) - F.min(F.when(inside, t))).alias("_held"))
    if chunk_us is not None:
        length = F.lit(chunk_us)
    else:
        unit_us = chunk_unit_us
        # Density over the time that the tag's samples span, which may be far shorter than the range.
        span_units = F.greatest(F.lit(1), F.ceil(F.coalesce("_held", F.lit(0)) / F.lit(unit_us)))
        cap = F.greatest(F.lit(1), F.ceil(F.least(F.col("_end") - F.col("_first"), F.lit(MAX_CHUNK_SPAN_US)) / F.lit(unit_us)))
        fit = F.greatest(F.lit(1), F.floor(span_units * F.lit(max_chunk_rows) / F.greatest(F.lit(1), F.col("_n"))))
        length = F.least(fit, cap) * F.lit(unit_us)
    per_tag = bounded_broadcast(per_tag.select(
        *[F.col(k).alias(f"_of_{k}") for k in keys], "_before", "_after", length.cast("long").alias("_chunk_us"),
        F.col("_first").alias("_lo"), F.col("_end").alias("_hi"), F.monotonically_increasing_id().alias("_id")))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    rows = (base.drop("_lo", "_hi").join(per_tag, same)
            .where(inside | F.coalesce((t == F.col("_before")) | (t == F.col("_after")), F.lit(False)))
            .select(*cols, "_chunk_us", "_id"))
    first_key = order_key(F.col("_t"), F.col("seq"))
    good_key = F.when(F.col("_good"), first_key)
    rows = rows.withColumn("_chunk", floor_div(F.col("_t") - F.col("_lo"), F.col("_chunk_us")))

    # Per tag and chunk: the first kept sample and the first good value (both by time, then seq).
    per_chunk = rows.groupBy("_id", "_chunk").agg(
        F.min("_t").alias("_f_t"), F.min_by("_v", first_key).alias("_f_v"),
        F.min_by("_good", first_key).alias("_f_good"), F.min_by("_v", good_key).alias("_cref"))
    wc = Window.partitionBy("_id").orderBy("_chunk")
    stitch = per_chunk.select(
        "_id", "_chunk", F.col("_cref").alias("_ref"),
        F.lead("_f_t").over(wc).alias("_s_t"), F.lead("_f_v").over(wc).alias("_s_v"),
        F.lead("_f_good").over(wc).alias("_s_good"), F.lead("_cref").over(wc).alias("_s_ref"),
        F.lead("_chunk").over(wc).alias("_s_chunk"))

    w = Window.partitionBy("_id", "_chunk").orderBy("_t", "seq")
    rows = (rows.withColumn("_prev_t", F.lag("_t").over(w))
            .where(F.col("_prev_t").isNull() | (F.col("_prev_t") != F.col("_t")))
            .drop("_prev_t"))
    rows = (rows
            .withColumn("_next_t", F.lead("_t").over(w))
            .withColumn("_next_v", F.lead("_v").over(w))
            .withColumn("_next_good", F.lead("_good").over(w)))

    joined = rows.join(stitch, on=["_id", "_chunk"], how="left")
    tail = F.col("_next_t").isNull()
    return (joined
            .withColumn("_next_chunk", F.when(tail, F.col("_s_chunk")).otherwise(F.col("_chunk")))
            .withColumn("_next_ref", F.when(tail, F.col("_s_ref")))
            .withColumn("_next_v", F.when(tail, F.col("_s_v")).otherwise(F.col("_next_v")))
            .withColumn("_next_good", F.when(tail, F.col("_s_good")).otherwise(F.col("_next_good")))
            .withColumn("_next_t", F.when(tail, F.col("_s_t")).otherwise(F.col("_next_t")))
            .drop("_s_t", "_s_v", "_s_good", "_s_ref", "_s_chunk", "_id"))
