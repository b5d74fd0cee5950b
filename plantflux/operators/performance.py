"""Plant performance from listed tags and raw readings: power curves and energy balances.

Listings name their tags in any case, so readings are matched by lower-cased server
and tag. The listings are small (one row per tag) and are joined as size-checked tables;
the readings of all other tags are left out before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantflux.functions.numeric import good_value
from plantflux.functions.timefuncs import MICROS_PER_DAY, MICROS_PER_HOUR, floor_div, instant_micros, to_datetime
from plantflux.operators.samples import KEYS, kept_samples
from plantflux.operators.summaries import summarize
from plantflux.session import bounded_broadcast, cut_lineage

_LOWER = ["_lserver", "_ltag"]


def _lowered(df: DataFrame) -> DataFrame:
    return df.withColumn("_lserver", F.lower("server")).withColumn("_ltag", F.lower("tag"))


def readings_of(readings: DataFrame, listed: DataFrame) -> DataFrame:
    """Readings of listed ``(_lserver, _ltag)`` tags, whatever the case of their names."""
    wanted = bounded_broadcast(listed.select(*_LOWER).distinct())
    return _lowered(readings).join(wanted, on=_LOWER, how="left_semi").drop(*_LOWER)


def power_curves(readings: DataFrame, listed: DataFrame, start, end, *, speed_label: str, power_label: str,
                 interval="10m", bin_width: float = 0.5) -> DataFrame:
    """Mean power per wind speed bin of each turbine, from interval means of both signals.

    ``listed`` holds ``source``, ``row_no``, ``col_no``, ``plant``, ``asset``, ``server``, ``label`` and ``tag``;
    a turbine's signal is its first listing under the label. Intervals that lack one of
    the two means don't count. Speed means are rounded to 6 decimals before binning.
    """
    turbines = listed.where(F.col("asset").isNotNull() & F.col("label").isin(speed_label, power_label))
    first = F.min_by(F.struct("server", "tag"), F.struct("source", "row_no", "sheet", "col_no"))
    signals = cut_lineage(_lowered(turbines.groupBy("plant", F.col("asset").alias("turbine"), "label")
                                   .agg(first.alias("_t")).select("plant", "turbine", "label", "_t.*"))
                          .drop("server", "tag"))
    means = _lowered(summarize(readings_of(readings, signals), start, end, interval)
                     .select(*KEYS, "bucket_ts", "avg")).drop(*KEYS)
    both = means.join(signals, on=_LOWER).groupBy("plant", "turbine", "bucket_ts").agg(
        F.max(F.when(F.col("label") == speed_label, F.col("avg"))).alias("speed"),
        F.max(F.when(F.col("label") == power_label, F.col("avg"))).alias("power"))
    both = both.where(F.col("speed").isNotNull() & F.col("power").isNotNull())
    speed_bin = F.floor(F.round("speed", 6) / F.lit(bin_width)) * F.lit(bin_width)
    return both.groupBy("plant", "turbine", speed_bin.cast("double").alias("speed_bin")).agg(
        F.count(F.lit(1)).alias("n_buckets"), F.avg("speed").alias("mean_speed"), F.avg("power").alias("mean_power"))


def counter_steps(readings: DataFrame, start, days: int) -> DataFrame:
    """How far each running counter moved per day: its latest good value at or before the day's end less that
    at or before the day's start. Days without both are left out. Returns keys, ``day`` and ``step``."""
    lo = instant_micros(start)
    end = to_datetime(lo + days * MICROS_PER_DAY)
    kept = kept_samples(readings.where(F.col("ts") <= F.lit(end)).select(*KEYS, "ts", "seq", "value", "is_good"))
    # The first midnight at or after a sample, counted from the start; older samples count for the start itself.
    edge = F.greatest(F.lit(0).cast("long"),
                      floor_div(F.unix_micros("ts") - F.lit(lo) + F.lit(MICROS_PER_DAY - 1), MICROS_PER_DAY))
    last = (kept.where(good_value("is_good", "value")).groupBy(*KEYS, edge.alias("_edge"))
            .agg(F.max_by("value", "ts").alias("_v")))
    grid = last.select(*KEYS).distinct().withColumn("_edge", F.explode(F.sequence(F.lit(0).cast("long"),
                                                                               F.lit(days).cast("long"))))
    w = Window.partitionBy(*KEYS).orderBy("_edge")
    at = grid.join(last, on=[*KEYS, "_edge"], how="left").withColumn("_at", F.last("_v", ignorenulls=True).over(w))
    steps = at.withColumn("step", F.col("_at") - F.lag("_at").over(w)).where(F.col("step").isNotNull())
    day = F.to_date(F.timestamp_micros(F.lit(lo) + (F.col("_edge") - 1) * F.lit(MICROS_PER_DAY)))
    return steps.select(*KEYS, day.alias("day"), "step")


def daily_energy(readings: DataFrame, power: DataFrame, start, days: int) -> DataFrame:
    """Held power times hours per day of covered time: keys, ``day``, ``energy`` and ``covered_hours``.

    ``power`` holds the lower-cased names of the tags that count."""
    end = to_datetime(instant_micros(start) + days * MICROS_PER_DAY)
    hours = F.col("covered_us") / F.lit(float(MICROS_PER_HOUR))
    return summarize(readings_of(readings, power), start, end, "1d").select(
        *KEYS, F.to_date("bucket_ts").alias("day"), (F.col("avg") * hours).alias("energy"),
        hours.alias("covered_hours"))


def specific_yield(readings: DataFrame, inverters: DataFrame, start, days: int) -> DataFrame:
    """Daily energy of each inverter per installed capacity, compared with the median of its plant's inverters.

    ``inverters`` holds ``source``, ``row_no``, ``plant``, ``group_name``, ``dc_cap_mw``, ``server`` and ``tag`` (power
    in kW). Days without covered time give no row. ``relative_yield`` is NULL unless the median is above 0.
    """
    listed = cut_lineage(_lowered(inverters).drop(*KEYS))
    energy = _lowered(daily_energy(readings, listed, start, days)).join(listed, on=_LOWER)
    about = ["source", "row_no", "plant", "group_name", "dc_cap_mw"]
    per = energy.groupBy(*about, "day").agg((F.sum("energy") / 1000).alias("energy_mwh"),
                                            F.max("covered_hours").alias("covered_hours"))
    per = per.withColumn("specific_yield", F.col("energy_mwh") / F.col("dc_cap_mw"))
    median = F.median("specific_yield").over(Window.partitionBy("plant", "day"))
    relative = F.when(F.col("plant_median") > 0, F.col("specific_yield") / F.col("plant_median"))
    return (per.withColumn("plant_median", median).withColumn("relative_yield", relative)
            .select("source", "row_no", "plant", "group_name", "day", "energy_mwh", "covered_hours", "specific_yield",
                    "plant_median", "relative_yield"))


def energy_balance(readings: DataFrame, listed: DataFrame, start, days: int, *, inverter_label: str,
                   revenue_label: str, counter_label: str) -> DataFrame:
    """Daily energy per plant three ways: inverter power (kW), revenue meter power (MW) and the meter's counter (MWh).

    Power is held between samples and integrated over covered time. A tag listed more than once counts once per
    plant. A figure is NULL on days when no tag contributes; days without any figure are left out.
    """
    tags = cut_lineage(_lowered(listed.where(F.col("label").isin(inverter_label, revenue_label, counter_label)))
                       .select("plant", "label", *_LOWER).distinct())
    power, counters = tags.where(F.col("label") != counter_label), tags.where(F.col("label") == counter_label)
    held = daily_energy(readings, power, start, days).drop("covered_hours")
    moved = counter_steps(readings_of(readings, counters), start, days).withColumnRenamed("step", "energy")
    rows = (_lowered(held).join(power, on=_LOWER)
            .unionByName(_lowered(moved).join(counters, on=_LOWER)))

    def total(label):
        return F.sum(F.when(F.col("label") == label, F.col("energy")))

    return rows.groupBy("plant", "day").agg(
        (total(inverter_label) / 1000).alias("inverter_mwh"), total(revenue_label).alias("revenue_mwh"),
        total(counter_label).alias("counter_mwh"), F.count_if(F.col("label") == inverter_label).alias("inverters"))
