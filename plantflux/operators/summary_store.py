"""Stored hourly summaries of every tag, from which longer periods are answered without their readings.

An hour's summary covers only the time between its first and its last sample, so it depends on no other hour. The value
held from an hour's last sample to the first one of the tag's next hour follows from the two stored rows. Late rows
therefore change just the hours that they fall into, and any period of whole hours combines exactly.
"""

from __future__ import annotations

from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflux import storage
from plantflux.functions.numeric import good_value
from plantflux.functions.timefuncs import MICROS_PER_DAY, MICROS_PER_HOUR, floor_div, instant_micros, to_datetime
from plantflux.operators.samples import KEYS, kept_samples
from plantflux.session import BROADCAST_MAX_ROWS, cut_lineage

FIELDS = ["first_t", "last_t", "last_value", "last_good", "n_good", "weight", "mean", "squares", "low", "high"]


def hourly_partials(readings: DataFrame) -> DataFrame:
    """One row per tag and hour with samples: keys, ``hour`` (since 1970) and ``FIELDS``.

    ``readings`` holds their ``hour`` too, and is not moved again if it comes partitioned by keys and hour.

    ``weight`` is the time in microseconds in which good values are held between the hour's samples; ``mean``,
    ``squares`` (weighted squared deviations from it), ``low`` and ``high`` are over that time. ``first_t`` and ``last_t``
    are the times of its first and last sample.
    """
    kept = kept_samples(readings.select(*KEYS, "hour", "ts", "seq", "value", "is_good"), keys=(*KEYS, "hour"))
    rows = kept.select(*KEYS, "hour", F.unix_micros("ts").alias("t"), "value", good_value("is_good", "value").alias("good"))
    hour = Window.partitionBy(*KEYS, "hour")
    width = F.when(F.col("good"), F.lead("t").over(hour.orderBy("t")) - F.col("t")).cast("double")
    rows = rows.withColumn("w", width)
    # Deviations from a value of the hour, so that large and nearly constant values keep their digits.
    base = F.max(F.when(F.col("w").isNotNull(), F.col("value"))).over(hour)
    rows = rows.withColumn("base", base).withColumn("d", F.col("value") - F.col("base"))
    held = F.when(F.col("w").isNotNull(), F.col("value"))
    out = rows.groupBy(*KEYS, "hour").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.max_by("value", "t").alias("last_value"),
        F.max_by("good", "t").alias("last_good"), F.count_if("good").alias("n_good"),
        F.coalesce(F.sum("w"), F.lit(0.0)).alias("weight"), F.max("base").alias("base"),
        F.sum(F.col("w") * F.col("d")).alias("m1"), F.sum(F.col("w") * F.col("d") * F.col("d")).alias("m2"),
        F.min(held).alias("low"), F.max(held).alias("high"))
    shift = F.col("m1") / F.col("weight")
    return out.select(*KEYS, "hour", *[
        {"mean": F.when(F.col("weight") > 0, F.col("base") + shift),
         "squares": F.when(F.col("weight") > 0, F.greatest(F.col("m2") - F.col("m1") * shift, F.lit(0.0)))}
        .get(c, F.col(c)).alias(c) for c in FIELDS])


class SummaryStore:
    """Hourly summaries in a shared folder, one table per refresh; an hour's latest row counts."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def refresh(self, readings: DataFrame, new: DataFrame) -> None:
        """Summarise again the hours of the rows in ``new``; ``readings`` holds all rows received, these included.

        Only readings from the first to the last of these hours are scanned. A repeated refresh changes nothing.
        """
        hours = new.select(*KEYS, floor_div(F.unix_micros("ts"), MICROS_PER_HOUR).alias("hour")).distinct()
        hours = cut_lineage(hours)
        few = hours.count() <= BROADCAST_MAX_ROWS
        first, last = hours.agg(F.min("hour"), F.max("hour")).first()
        if first is None:
            return
        begin, end = (to_datetime(h * MICROS_PER_HOUR) for h in (first, last + 1))
        rows = readings.where((F.col("ts") >= F.lit(begin)) & (F.col("ts") < F.lit(end)))
        rows = rows.select(*KEYS, floor_div(F.unix_micros("ts"), MICROS_PER_HOUR).alias("hour"), "ts", "seq", "value",
                           "is_good").join(hours.hint("broadcast" if few else "merge"), [*KEYS, "hour"], "left_semi")
        if few:
            rows = rows.repartition(*KEYS, "hour")
        done = [int(n.split("=")[1]) for n in storage.names_in(self.folder, FileType.Directory) if n.startswith("refresh=")]
        hourly_partials(rows).write.parquet(storage.join(self.folder, f"refresh={max(done, default=0) + 1}"))

    def hours(self) -> DataFrame:
        """The current summary of every tag and hour."""
        stored = self.spark.read.option("basePath", self.folder).parquet(self.folder).repartition(*KEYS)
        return stored.groupBy(*KEYS, "hour").agg(*[F.max_by(c, "refresh").alias(c) for c in FIELDS])

    def periods(self, start, end) -> DataFrame:
        """Time-weighted statistics of every UTC day and of the whole of ``[start, end)``, from stored hours alone.

        Both ends lie on whole hours. Returns keys, ``level`` (``day`` or ``total``), ``period_ts``, ``avg``, ``min``,
        ``max``, ``std``, ``covered_us`` and ``n_good``, for periods in which a good value is held.
        """
        lo, hi = instant_micros(start), instant_micros(end)
        if lo % MICROS_PER_HOUR or hi % MICROS_PER_HOUR:
            raise ValueError("periods begin and end on whole hours")
        rows = self.hours().where(F.col("hour") * MICROS_PER_HOUR < hi)
        upto = F.lead("first_t").over(Window.partitionBy(*KEYS).orderBy("hour"))
        rows = rows.withColumn("upto", F.least(F.coalesce(upto, F.lit(hi)), F.lit(hi)))
        day = lambda t: floor_div(t, MICROS_PER_DAY)
        rows = rows.withColumn("last_t", F.greatest("last_t", F.lit(lo)))
        # A tag's rows stay together from here on: each hour gives its own part and, per day, what it holds afterwards.
        value = F.col("last_value")

        def held_on(d: Column) -> Column:
            width = F.least(F.col("upto"), (d + 1) * MICROS_PER_DAY) - F.greatest("last_t", d * MICROS_PER_DAY)
            return F.struct(d.alias("day"), F.lit(0).cast("long").alias("n_good"), width.cast("double").alias("weight"),
                            value.alias("mean"), F.lit(0.0).alias("squares"), value.alias("low"), value.alias("high"))

        own = F.array(F.struct(day(F.col("first_t")).alias("day"), "n_good", "weight", "mean", "squares", "low", "high"))
        held = F.transform(F.sequence(day(F.col("last_t")), day(F.col("upto") - 1)), held_on)
        own = F.when(F.col("hour") * MICROS_PER_HOUR >= lo, own)
        held = F.when(F.col("last_good") & (F.col("last_t") < F.col("upto")), held)
        parts = rows.select(*KEYS, F.explode(F.flatten(F.array_compact(F.array(own, held)))).alias("_part")).select(
            *KEYS, "_part.*")
        midnight = F.col("day") * F.lit(MICROS_PER_DAY)
        levels = F.array(
            F.struct(F.lit("day").alias("level"), F.greatest(midnight, F.lit(lo)).alias("period")),
            F.struct(F.lit("total").alias("level"), F.lit(lo).alias("period")))
        parts = parts.withColumn("_p", F.explode(levels)).select("*", "_p.*")
        whole = Window.partitionBy(*KEYS, "level", "period")
        mean = F.sum(F.col("weight") * F.col("mean")).over(whole) / F.sum("weight").over(whole)
        parts = parts.withColumn("avg", F.when(F.sum("weight").over(whole) > 0, mean))
        off = F.col("mean") - F.col("avg")
        out = parts.groupBy(*KEYS, "level", "period").agg(
            F.max("avg").alias("avg"), F.min("low").alias("min"), F.max("high").alias("max"),
            F.sum(F.col("squares") + F.col("weight") * off * off).alias("squares"),
            F.sum("weight").alias("covered_us"), F.sum("n_good").alias("n_good")).where("covered_us > 0")
        std = F.when(F.col("min") == F.col("max"), F.lit(0.0)).otherwise(F.sqrt(F.col("squares") / F.col("covered_us")))
        return out.select(*KEYS, "level", F.timestamp_micros("period").alias("period_ts"), "avg", "min", "max",
                          std.alias("std"), "covered_us", "n_good")
