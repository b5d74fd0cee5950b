"""What wind turbines did in each operating state, from their controllers' samples.

Samples hold ``plant``, ``turbine``, ``signal``, ``ts``, ``value``, ``state``, ``is_good`` and ``seq``. States are
compared without case and surrounding white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantflux.functions.tagfuncs import trim_tag
from plantflux.functions.timefuncs import instant_micros, interval_micros
from plantflux.operators.overlaps import held_values, mean_during, overlaps
from plantflux.operators.samples import sample_sequence
from plantflux.operators.summaries import state_durations, summarize

TURBINE = ("plant", "turbine")
SERIES = (*TURBINE, "signal")
STATE, POWER, SPEED = "State", "Active Power", "Wind Speed"


def state_samples(samples: DataFrame) -> DataFrame:
    """The samples of operating states, spelt alike, as text samples (``value_str``)."""
    return samples.where(F.col("signal") == STATE).select(
        *TURBINE, "ts", "seq", "is_good", F.lower(trim_tag("state")).alias("value_str"))


def _good_state():
    return F.coalesce("is_good", F.lit(False)) & F.col("value_str").isNotNull()


def power_in_state(samples: DataFrame, state: str, start, end, interval="1h") -> DataFrame:
    """Mean power of every turbine per bucket over the time that it holds ``state``.

    Returns ``plant``, ``turbine``, ``bucket_ts``, ``avg`` and ``pass_minutes``.
    """
    power = held_values(samples.where(F.col("signal") == POWER), start, end, keys=TURBINE)
    states = held_values(state_samples(samples), start, end, keys=TURBINE, value="value_str", good=_good_state())
    means = mean_during(power, states.where(F.col("held") == state), interval, TURBINE)
    return means.select(*TURBINE, "bucket_ts", "avg", (F.col("covered_us") / 60e6).alias("pass_minutes"))


def state_events(samples: DataFrame, state: str, start, end) -> DataFrame:
    """Unbroken stretches in which a turbine holds ``state``: ``begin``, ``stop`` (NULL if held at ``end``) and
    ``state_before``.

    Stretches begin and end where two consecutive samples differ, so only these changes are put in order.
    """
    lo, hi = (F.lit(instant_micros(t)).cast("long") for t in (start, end))
    s = sample_sequence(state_samples(samples), lo=lo, hi=hi, keys=TURBINE, value="value_str", good=_good_state(),
                        scan_hi=end, chunk_unit_us=interval_micros("1h"))
    now = F.col("_good") & (F.col("_v") == state)
    then = F.coalesce(F.col("_next_good") & (F.col("_next_v") == state), F.lit(False))
    s = s.select(*TURBINE, "_t", "_next_t", F.when(F.col("_good"), F.col("_v")).alias("before"),
                 F.coalesce(now, F.lit(False)).alias("now"), then.alias("then"))
    first = s.groupBy(*TURBINE).agg(F.min("_t").alias("begin"), F.min_by("now", "_t").alias("now")).where("now")
    begins = (s.where("then AND NOT now").select(*TURBINE, F.col("_next_t").alias("begin"), "before")
              .unionByName(first.select(*TURBINE, "begin", F.lit(None).cast("string").alias("before"))))
    stops = s.where("now AND NOT then").select(*TURBINE, "_t", F.col("_next_t").alias("stop"))

    def numbered(df: DataFrame, by: str) -> DataFrame:
        return df.withColumn("_n", F.row_number().over(Window.partitionBy(*TURBINE).orderBy(by)))

    return (numbered(begins, "begin").join(numbered(stops, "_t"), [*TURBINE, "_n"])
            .select(*TURBINE, "begin", "stop", F.col("before").alias("state_before")))


def fault_events(samples: DataFrame, start, end, look_back="1h") -> DataFrame:
    """Every fault of every turbine, its length, and mean wind speed and power in the time before it."""
    back = interval_micros(look_back)
    faults = state_events(samples, "fault", start, end)
    earlier = faults.select(*TURBINE, F.col("begin").alias("fault"), (F.col("begin") - F.lit(back)).alias("begin"),
                            F.col("begin").alias("stop"))
    values = held_values(samples.where(F.col("signal").isin(SPEED, POWER)), instant_micros(start) - back, end, keys=SERIES)
    width = (F.col("stop") - F.col("begin")).cast("double")

    def mean(signal: str):
        own = F.col("signal") == signal
        return F.sum(F.when(own, F.col("held") * width)) / F.sum(F.when(own, width))

    means = overlaps(values, earlier, TURBINE, look_back).groupBy(*TURBINE, F.col("fault").alias("begin")).agg(
        mean(SPEED).alias("speed_before"), mean(POWER).alias("power_before"))
    minutes = (F.coalesce("stop", F.lit(instant_micros(end))) - F.col("begin")) / 60e6
    return faults.join(means, [*TURBINE, "begin"], "left").select(
        *TURBINE, F.timestamp_micros("begin").alias("start_ts"), F.timestamp_micros("stop").alias("end_ts"),
        minutes.alias("minutes"), "state_before", "speed_before", "power_before")


def lost_energy(samples: DataFrame, start, end, bin_width: float = 0.5) -> DataFrame:
    """Energy lost per turbine, day and state against the turbine's own power curve, from ten-minute means.

    The curve is the mean power per wind speed bin over the intervals that ran throughout.
    """
    step = interval_micros("10m")
    signals = samples.where(F.col("signal").isin(SPEED, POWER))
    means = summarize(signals, start, end, "10m", keys=SERIES).groupBy(*TURBINE, "bucket_ts").agg(
        F.max(F.when(F.col("signal") == SPEED, F.col("avg"))).alias("speed"),
        F.max(F.when(F.col("signal") == POWER, F.col("avg"))).alias("power"))
    states = state_durations(state_samples(samples), start, end, "10m", keys=TURBINE).groupBy(*TURBINE, "bucket_ts").agg(
        F.min_by("state", F.struct(-F.col("held_us"), F.col("state"))).alias("state"),
        F.max(F.when(F.col("state") == "running", F.col("held_us"))).alias("running_us"))
    rows = means.where("speed IS NOT NULL AND power IS NOT NULL").join(states, [*TURBINE, "bucket_ts"])
    rows = rows.withColumn("speed_bin", F.floor(F.round("speed", 6) / F.lit(bin_width)))
    curve = rows.where(F.col("running_us") == step).groupBy(*TURBINE, "speed_bin").agg(F.avg("power").alias("expected"))
    lost = F.sum(F.col("expected") - F.col("power")) / 6
    return rows.join(curve, [*TURBINE, "speed_bin"], "left").groupBy(
        *TURBINE, F.to_date("bucket_ts").alias("day"), "state").agg(
        F.count(F.lit(1)).alias("buckets"), F.count("expected").alias("rated"), F.round(lost, 3).alias("lost_kwh"))
