"""Cleaning: first deliveries, gaps and gap filling, duplicate deliveries, typed values, rounding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflux.functions.numeric import is_finite, nan_to_null
from plantflux.functions.timefuncs import interval_micros, round_to_second, truncate_to_second
from plantflux.operators.samples import KEYS, MAX_CHUNK_ROWS, kept_samples, sample_sequence
from plantflux.session import bounded_broadcast

# Anchor and horizon (epoch microseconds) for sequences over all of a tag's history.
_EPOCH_US = 0
_FOREVER_US = 1 << 62


def dedupe_timestamps(readings: DataFrame, keys=KEYS) -> DataFrame:
    """One row per ``(keys, ts)``: the first delivery (lowest ``seq``), all columns unchanged."""
    return kept_samples(readings, keys=keys, payload=("received_at",)).select(
        *keys, "ts", "value", "value_str", "is_good", "seq", "received_at")


# Chunks of all-time sequences are whole minutes, sized per tag.
_CHUNK_UNIT = "1m"


def successive_samples(readings: DataFrame, *, chunk=None, keys=KEYS, payload=(),
                       max_chunk_rows: int = MAX_CHUNK_ROWS) -> DataFrame:
    """Kept samples (good or bad) of all time, each with its tag's next kept sample.

    ``chunk`` fixes the window chunk length; by default chunks are sized per tag to hold about ``max_chunk_rows``.
    """
    return sample_sequence(readings, lo=F.lit(_EPOCH_US).cast("long"), hi=F.lit(_FOREVER_US).cast("long"),
                           chunk_us=interval_micros(chunk) if chunk is not None else None, keys=keys,
                           good=F.lit(True), carry_in=False, payload=payload,
                           chunk_unit_us=interval_micros(_CHUNK_UNIT), max_chunk_rows=max_chunk_rows)


def find_gaps(readings: DataFrame, threshold="10m", *, chunk=None, keys=KEYS) -> DataFrame:
    """Consecutive kept samples of a tag more than ``threshold`` apart (exactly the threshold is no gap)."""
    limit = interval_micros(threshold)
    s = successive_samples(readings, chunk=chunk, keys=keys)
    gaps = s.where(F.col("_next_t").isNotNull() & (F.col("_next_t") - F.col("_t") > F.lit(limit)))
    return gaps.select(*keys, F.timestamp_micros("_t").alias("gap_start"),
                       F.timestamp_micros("_next_t").alias("gap_end"),
                       ((F.col("_next_t") - F.col("_t")) / F.lit(60e6)).alias("gap_minutes"))


def fill_gaps(readings: DataFrame, step="10m", *, chunk=None, keys=KEYS) -> DataFrame:
    """All kept samples plus, inside every gap longer than ``step``, grid rows copying the sample before it."""
    step_us = interval_micros(step)
    s = successive_samples(readings, chunk=chunk, keys=keys, payload=("value", "value_str"))
    kept = s.select(*keys, F.timestamp_micros("_t").alias("ts"), "value", "value_str", "is_good",
                    F.lit(False).alias("filled"))
    gap = F.col("_next_t") - F.col("_t")
    n_fill = F.ceil(gap / F.lit(step_us)).cast("long") - 1
    filled = (s.where(F.col("_next_t").isNotNull() & (gap > F.lit(step_us)))
              .withColumn("_k", F.explode(F.sequence(F.lit(1).cast("long"), n_fill)))
              .select(*keys, F.timestamp_micros(F.col("_t") + F.col("_k") * F.lit(step_us)).alias("ts"),
                      "value", "value_str", "is_good", F.lit(True).alias("filled")))
    return kept.unionByName(filled)


def duplicate_conflicts(readings: DataFrame, keys=KEYS) -> DataFrame:
    """Sample times delivered more than once, with first and last delivered values and whether they differ."""
    agg = readings.groupBy(*keys, "ts").agg(
        F.count_distinct("seq").alias("deliveries"),
        F.min(F.struct("seq", "value")).alias("_f"), F.max(F.struct("seq", "value")).alias("_l"))
    f, last = F.col("_f.value"), F.col("_l.value")
    return agg.where(F.col("deliveries") >= 2).select(
        *keys, "ts", "deliveries", f.alias("first_value"), last.alias("last_value"),
        (~f.eqNullSafe(last)).alias("conflict"))


def typed_values(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Readings cast by their point's type; bad samples give NULLs. Readings without a point are dropped."""
    points = bounded_broadcast(catalog.dropDuplicates(["server", "tag"]).select("server", "tag", "point_type"))
    r = readings.join(points, on=["server", "tag"], how="inner")
    pt, good, v = F.col("point_type"), F.col("is_good"), F.col("value")
    is_float = pt.isin("Float16", "Float32", "Float64")
    is_int = pt.isin("Int16", "Int32")
    rounded = F.when(is_finite(v), F.round(v, 0).cast("long"))
    num = F.when(good & is_float, nan_to_null(v)).when(good & is_int, rounded.cast("double"))
    integer = F.when(good & (is_int | (pt == "Digital")), rounded)
    text = F.when(good & pt.isin("Digital", "String"), F.col("value_str"))
    return r.select("server", "tag", "ts", "seq", "point_type", num.alias("num_value"),
                    integer.alias("int_value"), text.alias("text_value"))


def round_timestamps(readings: DataFrame) -> DataFrame:
    """One row per delivery ``seq``: time rounded to the second (halves to even) and truncated."""
    return (readings.select("seq", "ts").dropDuplicates(["seq"])
            .select("seq", "ts", round_to_second("ts").alias("ts_rounded"),
                    truncate_to_second("ts").alias("ts_truncated")))
