"""Daily tracks as lines with the fewest points that still pass near every report.

A line may jump from one position to a later one if all positions between them lie near the straight
segment. The shortest chain of such jumps from the first position to the last is the answer. Dropping
points one by one, as most simplifiers do, is quicker but keeps more of them than needed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.config import EARTH_RADIUS_KM
from tidewatch.functions.timeutil import utc_day

# Pairs of points compared at once: enough to keep numpy busy, few enough for a processor's cache.
BLOCK_CELLS = 16_384
LINE_SCHEMA = "mmsi bigint, day date, reports bigint, points bigint, line array<array<double>>"


def _turn(angle, zero):
    """The angle measured from ``zero``, from -pi to pi."""
    return np.remainder(angle - zero + np.pi, 2 * np.pi) - np.pi


def fewest_points(x: np.ndarray, y: np.ndarray, limit: float) -> list[int]:
    """Indices of the fewest points whose line leaves no other point more than ``limit`` away from the
    segment that spans it.

    A point is near a segment exactly if it is near both rays that start at one end and pass through the
    other. Seen from the start of a ray, every point further away than ``limit`` allows a range of
    directions, so it is enough to remember, for each earlier point, the range that all later points
    still allow. Points are taken in blocks, with a row for each point of the block and a column for each
    earlier one. Memory grows with the number of points, time at most with its square.
    """
    n = len(x)
    steps, before = np.zeros(n, np.int64), np.zeros(n, np.int64)
    zero, low, high = np.full(n, np.nan), np.full(n, -np.inf), np.full(n, np.inf)
    first, start = 0, 1
    while start < n:
        first += int(np.argmax(low[first:start] <= high[first:start]))
        end = min(n, start + max(4, min(64, BLOCK_CELLS // (start - first))))
        past, block = slice(first, end - 1), np.arange(start, end)[:, None]
        earlier = np.arange(first, end - 1) < block
        dx, dy = x[block] - x[past], y[block] - y[past]
        away = np.hypot(dx, dy)
        there = np.arctan2(dy, dx)
        far = earlier & (away > limit)
        spread = np.arcsin(limit / np.where(far, away, limit))

        # Rays from the earlier points to those of the block; the first far point gives the angle to measure from.
        opening = np.where(far.any(axis=0), there[far.argmax(axis=0), np.arange(far.shape[1])], np.nan)
        free = np.isnan(zero[past]) & (np.cumsum(far, axis=0) - far == 0)
        zero[past] = np.where(np.isnan(zero[past]), opening, zero[past])
        turn = _turn(there, zero[past])
        lows = np.maximum.accumulate(np.vstack([low[past], np.where(far, turn - spread, -np.inf)]))
        highs = np.minimum.accumulate(np.vstack([high[past], np.where(far, turn + spread, np.inf)]))
        onward = free | ((away > 0) & (lows[:-1] <= turn) & (turn <= highs[:-1]))
        low[past], high[past] = lows[-1], highs[-1]

        # Rays from the block's points back to the earlier ones; the last far point is the first to restrict them.
        last = far.shape[1] - 1 - far[:, ::-1].argmax(axis=1)[:, None]
        turn = _turn(there, np.take_along_axis(there, last, axis=1))
        lows = np.maximum.accumulate(np.where(far, turn - spread, -np.inf)[:, ::-1], axis=1)[:, ::-1]
        highs = np.minimum.accumulate(np.where(far, turn + spread, np.inf)[:, ::-1], axis=1)[:, ::-1]
        back = np.ones(far.shape, bool)
        back[:, :-1] = np.isinf(lows[:, 1:]) | ((away[:, :-1] > 0) & (lows[:, 1:] <= turn[:, :-1]) & (turn[:, :-1] <= highs[:, 1:]))

        near = earlier & onward & back
        for j in range(start, end):
            reach = np.flatnonzero(near[j - start]) + first
            before[j] = reach[steps[reach].argmin()]
            steps[j] = steps[before[j]] + 1
        start = end
    kept = [n - 1]
    while kept[-1]:
        kept.append(int(before[kept[-1]]))
    return kept[::-1]


def simplified_tracks(clean: DataFrame, limit_m: float = 50.0) -> DataFrame:
    """Per vessel and UTC day: reports, points and line, a list of [lon, lat] in time order.

    Of several reports at one time the last by position counts, so a day has at most one position a
    second, however often its reports are repeated.
    """

    def simplify(key: tuple, day: pd.DataFrame) -> pd.DataFrame:
        day = day.sort_values("ts")
        lat, lon = day["lat"].to_numpy(), day["lon"].to_numpy()
        radius = EARTH_RADIUS_KM * 1000
        kept = fewest_points(radius * np.radians(lon) * np.cos(np.radians(lat[0])), radius * np.radians(lat), limit_m)
        line = [[float(lon[i]), float(lat[i])] for i in kept]
        return pd.DataFrame({"mmsi": [key[0]], "day": [key[1]], "reports": [len(day)], "points": [len(line)], "line": [line]})

    points = clean.groupBy("mmsi", "ts").agg(F.max(F.struct("lat", "lon", "sog")).alias("p"))
    daily = points.select("mmsi", utc_day("ts").alias("day"), F.unix_seconds("ts").alias("ts"), "p.lat", "p.lon")
    return daily.groupBy("mmsi", "day").applyInPandas(simplify, LINE_SCHEMA)
