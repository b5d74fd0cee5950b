"""Charge cycles of batteries, counted by the rainflow method (ASTM E1049-85, 5.4.4).

A cycle is closed once the swings on both sides of it are at least as large. That can be seen from the four points
around it alone, so each day of a tag is counted by itself; the few turning points that are left open are then
joined in order and counted on. Swings still open at the end count half.
"""

from __future__ import annotations

from collections import Counter
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflux.functions.numeric import good_value
from plantflux.functions.timefuncs import MICROS_PER_DAY, floor_div
from plantflux.operators.samples import KEYS, kept_samples
from plantflux.session import cut_lineage

_DAY_SCHEMA = "server string, tag string, _day long, depth double, cycles double, open array<double>"
_CYCLE_SCHEMA = "server string, tag string, depth double, cycles double"


def turning_points(values: np.ndarray) -> np.ndarray:
    """The values at which the direction changes, with the first and the last."""
    values = values[np.append(True, np.diff(values) != 0)] if len(values) else values
    if len(values) < 3:
        return values
    turns = np.diff(np.sign(np.diff(values))) != 0
    return values[np.concatenate([[True], turns, [True]])]


def close_cycles(values: np.ndarray) -> tuple[Counter, list[float]]:
    """Closed cycles by range, and the turning points left open."""
    closed, rest = Counter(), []
    for point in turning_points(values).tolist():
        rest.append(point)
        while len(rest) >= 4:
            before, inner, after = (round(abs(a - b), 6) for a, b in zip(rest[-4:-1], rest[-3:]))
            if inner > before or inner > after:
                break
            closed[inner] += 1
            del rest[-3:-1]
    return closed, rest


def charge_cycles(readings: DataFrame, bin_width: int = 10) -> DataFrame:
    """Cycles of each tag per depth: their number (half cycles as 0.5) and the full cycles they add up to.

    First deliveries of good samples count. ``depth_bin`` is the range in percent, down to a multiple of
    ``bin_width``. A tag whose value never changes has no cycles.
    """
    good = kept_samples(readings.select(*KEYS, "ts", "seq", "value", "is_good")).where(good_value("is_good", "value"))
    daily = good.withColumn("_day", floor_div(F.unix_micros("ts"), MICROS_PER_DAY)).select(*KEYS, "_day", "ts", "value")

    def count_day(key: tuple[Any, ...], rows: pd.DataFrame) -> pd.DataFrame:
        closed, rest = close_cycles(rows.sort_values("ts")["value"].to_numpy())
        out = [(*key, depth, float(n), None) for depth, n in closed.items()]
        return pd.DataFrame(out + [(*key, None, None, rest)], columns=[*KEYS, "_day", "depth", "cycles", "open"])

    def count_rest(key: tuple[Any, ...], rows: pd.DataFrame) -> pd.DataFrame:
        parts = rows.sort_values("_day")["open"]
        closed, rest = close_cycles(np.concatenate(parts.to_list()))
        out = [(*key, depth, float(n)) for depth, n in closed.items()]
        out += [(*key, round(abs(a - b), 6), 0.5) for a, b in zip(rest, rest[1:])]
        return pd.DataFrame(out, columns=[*KEYS, "depth", "cycles"]).astype({"depth": float, "cycles": float})

    days = cut_lineage(daily.groupBy(*KEYS, "_day").applyInPandas(count_day, _DAY_SCHEMA))
    rest = days.where(F.col("open").isNotNull()).select(*KEYS, "_day", "open")
    cycles = (days.where(F.col("open").isNull()).select(*KEYS, "depth", "cycles")
              .unionByName(rest.groupBy(*KEYS).applyInPandas(count_rest, _CYCLE_SCHEMA)))
    depth_bin = (F.floor(F.col("depth") / F.lit(bin_width)) * F.lit(bin_width)).cast("int")
    return cycles.groupBy(*KEYS, depth_bin.alias("depth_bin")).agg(
        F.sum("cycles").alias("cycles"), (F.sum(F.col("cycles") * F.col("depth")) / 100).alias("full_cycles"))
