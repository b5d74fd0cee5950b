"""Incremental export state: resume points, backfill, slices, batches, backlog, checkpoint upserts.

Everything here works on small per-tag tables (one row per listed tag or per
tag and slice); the readings are touched only by the summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantflux.functions.timefuncs import MICROS_PER_DAY, instant_micros, interval_micros, to_datetime
from plantflux.sources.tag_map import read_checkpoints


def effective_checkpoints(checkpoints: DataFrame, export: str | None = None) -> DataFrame:
    """Latest non-null checkpoint per ``(export, plant, tag)``; optionally of one export only."""
    c = read_checkpoints(checkpoints)
    return c.where(F.col("export") == export) if export else c


def resume_points(listed: DataFrame, checkpoints: DataFrame, export: str, interval) -> DataFrame:
    """Each listed ``(plant, tag)``'s next start: checkpoint + one interval, else the plant's start date.

    ``listed`` has ``plant``, ``tag`` and ``cod``. ``source`` tells which rule applied
    (``checkpoint``, ``cod`` or ``none``, when neither exists).
    """
    step = interval_micros(interval)
    ck = effective_checkpoints(checkpoints, export).select("plant", "tag", "last_ts")
    tags = listed.groupBy("plant", "tag").agg(F.min("cod").alias("cod"))
    j = tags.join(ck, on=["plant", "tag"], how="left")
    start = F.when(F.col("last_ts").isNotNull(), F.timestamp_micros(F.unix_micros("last_ts") + F.lit(step))) \
        .otherwise(F.col("cod"))
    source = F.when(F.col("last_ts").isNotNull(), "checkpoint").when(F.col("cod").isNotNull(), "cod") \
        .otherwise("none")
    return j.select("plant", "tag", start.alias("start"), source.alias("source"), "cod", "last_ts")


def split_new_tags(listed: DataFrame, checkpoints: DataFrame, export: str) -> DataFrame:
    """Listed ``(plant, tag)`` rows with ``is_new`` when no checkpoint of the export has that exact name."""
    ck = effective_checkpoints(checkpoints, export).select("plant", "tag", F.lit(True).alias("_has"))
    tags = listed.select("plant", "tag").distinct()
    return tags.join(ck, on=["plant", "tag"], how="left").select(
        "plant", "tag", F.col("_has").isNull().alias("is_new"))


def backfill_ranges(listed: DataFrame, checkpoints: DataFrame, export: str, cutoff) -> DataFrame:
    """New tags' catch-up range ``[plant start date, end)``.

    ``end`` is the start of the day after the latest checkpoint among the
    plant's checkpointed listed tags, or the cutoff when there is none, so the
    backfill never overlaps what the main run exports from ``end`` on.
    """
    ck = effective_checkpoints(checkpoints, export).select("plant", "tag", "last_ts")
    tags = listed.groupBy("plant", "tag").agg(F.min("cod").alias("cod"))
    j = tags.join(ck, on=["plant", "tag"], how="left")
    w = Window.partitionBy("plant")
    latest = F.max("last_ts").over(w)
    end = F.coalesce(F.date_add(F.to_date(latest), 1).cast("timestamp"), F.lit(to_datetime(cutoff)))
    j = j.withColumn("range_end", end)
    new = j.where(F.col("last_ts").isNull() & F.col("cod").isNotNull() & (F.col("cod") < F.col("range_end")))
    return new.select("plant", "tag", F.col("cod").alias("range_start"), "range_end")


def time_slices(starts: DataFrame, cutoff, max_days: int, interval, keys=("plant", "tag")) -> DataFrame:
    """Cut each ``[start, cutoff)`` into files of at most ``max_days`` days.

    Slice ``k`` starts at ``start + k*max_days`` days and ends at the earlier of
    the next slice start and the cutoff (exclusive); slices tile the range.
    """
    step = interval_micros(interval)
    span = max_days * MICROS_PER_DAY
    cut = instant_micros(cutoff)
    s = starts.where(F.col("start").isNotNull() & (F.col("start") < F.lit(to_datetime(cutoff))))
    s0 = F.unix_micros("start")
    n = F.ceil((F.lit(cut) - s0) / F.lit(span)).cast("long")
    s = s.withColumn("slice_no", F.explode(F.sequence(F.lit(0).cast("long"), n - 1)))
    lo = s0 + F.col("slice_no") * F.lit(span)
    hi = F.least(lo + F.lit(span), F.lit(cut))
    return s.select(*keys, "start", F.col("slice_no").cast("int").alias("slice_no"),
                    F.timestamp_micros(lo).alias("slice_start"), F.timestamp_micros(hi).alias("slice_end"),
                    F.timestamp_micros(hi - F.lit(step)).alias("last_bucket"),
                    F.ceil((hi - lo) / F.lit(step)).cast("long").alias("n_buckets"))


def tag_batches(tags: DataFrame, size: int, group_cols=("export", "plant", "start"),
                order_cols=("_src", "_sheet", "_col", "_row")) -> DataFrame:
    """Number tags within each group by list order and cut them into batches of ``size``."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols, "tag")
    return tags.withColumn("batch", ((F.row_number().over(w) - 1) / F.lit(size)).cast("int") + 1)


def estimate_backlog(starts: DataFrame, cutoff, interval) -> DataFrame:
    """Per plant with pending tags: tag count, most pending intervals, points and tag-days; fleet tag-days."""
    step = interval_micros(interval)
    cut = instant_micros(cutoff)
    p = starts.where(F.col("start").isNotNull() & (F.col("start") < F.lit(to_datetime(cutoff))))
    pending = F.lit(cut) - F.unix_micros("start")
    per = p.groupBy("plant").agg(
        F.count_distinct("tag").alias("n_tags"),
        F.max(F.ceil(pending / F.lit(step))).cast("long").alias("max_intervals"),
        F.sum(pending / F.lit(float(MICROS_PER_DAY))).alias("tag_days"))
    fleet = per.agg(F.sum("tag_days").alias("fleet_tag_days")).withColumn("_k", F.lit(0))
    out = per.withColumn("_k", F.lit(0)).join(fleet, on="_k").drop("_k")
    return out.select("plant", "n_tags", "max_intervals",
                      (F.col("n_tags") * F.greatest(F.col("max_intervals"), F.lit(1))).cast("long").alias("points"),
                      "tag_days", "fleet_tag_days")


def advance_checkpoints(slices: DataFrame, delivered: DataFrame, keys=("export", "plant", "tag")) -> DataFrame:
    """New ``last_ts`` per tag: the last bucket of the last slice delivered without a gap from the tag's start.

    ``slices`` has keys, ``slice_no``, ``last_bucket`` and ``file``; ``delivered``
    has ``file`` and ``delivered``. Tags whose first slice failed get no row.
    """
    d = delivered.groupBy("file").agg(F.max("delivered").alias("_ok"))
    s = slices.join(d, on="file", how="left").withColumn("_ok", F.coalesce("_ok", F.lit(False)))
    per = s.groupBy(*keys).agg(
        F.min(F.when(~F.col("_ok"), F.col("slice_no"))).alias("_fail"),
        F.max(F.struct("slice_no", "last_bucket")).alias("_last"),
        F.collect_list(F.struct("slice_no", "last_bucket")).alias("_all"))
    upto = F.coalesce(F.col("_fail") - 1, F.col("_last.slice_no"))
    last = F.filter("_all", lambda x: x["slice_no"] == upto)
    return per.where(upto >= 0).select(*keys, F.element_at(last, 1)["last_bucket"].alias("last_ts"))


def upsert_checkpoints(old: DataFrame, updates: DataFrame, run_ts) -> DataFrame:
    """Merge a run into the progress log: updated tags take their new ``last_ts`` and the run time,
    every other entry keeps its values. ``old`` is an effective snapshot."""
    u = updates.select("export", "plant", "tag", "last_ts", F.lit(to_datetime(run_ts)).alias("run_ts"))
    kept = old.join(u.select("export", "plant", "tag"), on=["export", "plant", "tag"], how="left_anti")
    return kept.select("export", "plant", "tag", "last_ts", "run_ts").unionByName(u)
