"""Charge cycles against the standard's example and a plain three-point count."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from plantflux.operators.cycles import charge_cycles
from tests.conftest import READING_SCHEMA


def three_point_count(values):
    """Cycles by range as the standard words it: compare the latest two ranges, and mind the starting point."""
    points = []
    for v in values:
        if points and v == points[-1]:
            continue
        if len(points) > 1 and (points[-1] > points[-2]) == (v > points[-1]):
            points.pop()
        points.append(v)
    cycles, stack = Counter(), []
    for point in points:
        stack.append(point)
        while len(stack) >= 3 and abs(stack[-1] - stack[-2]) >= abs(stack[-2] - stack[-3]):
            size = abs(stack[-2] - stack[-3])
            if len(stack) == 3:
                cycles[size] += 0.5
                del stack[0]
            else:
                cycles[size] += 1
                del stack[-3:-1]
    for a, b in zip(stack, stack[1:]):
        cycles[abs(a - b)] += 0.5
    return cycles


def test_cycles_across_days(spark):
    rng = random.Random(5)
    series = {"GOLDEN": [-2, 1, -3, 5, -1, 3, -4, 4, -2], "FLAT": [7, 7, 7], "ONE": [3]}
    series |= {f"R{i}": [rng.randrange(0, 101, rng.choice([1, 10, 50])) for _ in range(rng.randrange(2, 120))]
               for i in range(12)}
    start, rows = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), []
    for tag, values in series.items():
        step = dt.timedelta(hours=rng.choice([1, 5, 30]))
        for i, v in enumerate(values):
            rows.append(("S", tag, start + i * step, float(v), None, True, 2 * i, start))
            # A later delivery of the same instant and a bad sample, neither of which counts.
            rows.append(("S", tag, start + i * step, 99.0, None, True, 2 * i + 1, start))
            rows.append(("S", tag, start + i * step + step / 2, 0.0, None, False, 1000 + i, start))
    rng.shuffle(rows)
    got = {}
    for r in charge_cycles(spark.createDataFrame(rows, READING_SCHEMA)).collect():
        got[r["tag"], r["depth_bin"]] = (r["cycles"], round(r["full_cycles"], 9))
    want = {}
    for tag, values in series.items():
        for size, n in three_point_count(values).items():
            cycles, full = want.get((tag, size // 10 * 10), (0, 0))
            want[tag, size // 10 * 10] = (cycles + n, round(full + n * size / 100, 9))
    assert got == want
    assert got["GOLDEN", 0][0] == 4.0
    for tag, values in series.items():
        moved = sum(abs(a - b) for a, b in zip(values, values[1:]))
        assert abs(200 * sum(full for (t, _), (_, full) in got.items() if t == tag) - moved) < 1e-6
