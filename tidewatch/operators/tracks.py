"""Per-vessel track operators: previous report, implied speed and GPS-jump removal.

A vessel's reports are ordered by (ts, lat, lon, sog), then by the remaining columns so the
order is total and results never depend on input order. Spark sorts NaN after every number.

Scale: a window partitioned by ``mmsi`` alone would send a whole month of a busy vessel (a
shuttle ferry can hold a large share of all rows) to one task. The window is therefore
partitioned by (mmsi, time bucket). The one row each bucket needs from outside it, the last report
of the vessel's previous non-empty bucket, comes from a second window over the first and last rows
of its buckets, whose number is bounded by the time span, not by the data volume. The input is
scanned once.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.config import EARTH_RADIUS_KM, NM_KM, VesselFilters
from tidewatch.functions.geo import haversine_km
from tidewatch.operators.filters import POSITION_COLUMNS

TRACK_ORDER = ("ts", "lat", "lon", "sog")
KINEMATIC_COLUMNS = ("prev_ts", "prev_lat", "prev_lon", "dt_hours", "step_km", "implied_knots")
DEFAULT_BUCKET_SECONDS = 3600


def track_order(columns=POSITION_COLUMNS, keys=("mmsi",)) -> list[Column]:
    """Total order of one vessel's rows: time and position first, then every other column."""
    first = [c for c in TRACK_ORDER if c in columns]
    rest = [c for c in columns if c not in TRACK_ORDER and c not in keys]
    return [F.col(c).asc_nulls_first() for c in (*first, *rest)]


def with_previous(
    df: DataFrame,
    carry=("ts", "lat", "lon"),
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    keys=("mmsi",),
) -> DataFrame:
    """Add ``prev_<c>`` for each carried column: its value on the previous row of the same key.

    Equivalent to ``lag(c).over(partitionBy(*keys).orderBy(track_order))`` but with window
    partitions bounded by (key, time bucket). Only the first row of each bucket looks outside
    it: it takes the carried values of the last row of the key's previous non-empty bucket.
    """
    keys = (keys,) if isinstance(keys, str) else tuple(keys)
    columns = df.columns
    order = track_order(columns, keys)
    bucket = F.floor(F.unix_seconds("ts") / F.lit(bucket_seconds)).cast("bigint")
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    judged = df.withColumn("_bucket", bucket).select(
        "*",
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry],
        (F.row_number().over(w) == 1).alias("_first"),
        F.lead(F.lit(1)).over(w).isNull().alias("_last"),
    )

    # The first and last rows of all buckets of a key (two per bucket, however many reports there
    # are) meet in one group, where the row before a bucket's first is the last of the bucket before.
    edge = F.col("_first") | F.col("_last")
    across = Window.partitionBy(*keys, F.when(~edge, F.col("_bucket"))).orderBy("_bucket", F.col("_first").desc())
    return judged.select(
        *columns,
        *[F.when(F.col("_first"), F.lag(c).over(across)).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}") for c in carry],
    )


def step_kinematics(
    df: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, keys=("mmsi",)
) -> DataFrame:
    """Each report with its vessel's previous report and the speed implied by the step.

    dt_hours uses whole seconds; implied_knots = step_km / dt_hours / 1.852 when dt_hours > 0,
    else 0.0 (also for a vessel's first row, whose prev_* are null).
    """
    return _with_speed(with_previous(df, ("ts", "lat", "lon"), bucket_seconds, keys))


def _with_speed(prev: DataFrame) -> DataFrame:
    return prev.selectExpr(
        "*",
        "(unix_seconds(ts) - unix_seconds(prev_ts)) / 3600.0D AS dt_hours",
    ).select("*", haversine_km("prev_lat", "prev_lon", "lat", "lon").alias("step_km")).selectExpr(
        "*",
        f"CASE WHEN dt_hours > 0 THEN step_km / dt_hours / {NM_KM!r}D ELSE 0.0D END AS implied_knots",
    )


def is_plausible(filters: VesselFilters) -> Column:
    return F.col("prev_ts").isNull() | (F.col("implied_knots") <= F.lit(filters.max_plausible_knots))


def drop_position_jumps(
    df: DataFrame,
    filters: VesselFilters = VesselFilters(),
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    keys=("mmsi",),
) -> DataFrame:
    """One pass of GPS-jump removal: keep a vessel's first row and rows whose implied speed
    from the previous row (judged before anything is removed) is plausible.

    A lone spike therefore also removes the next good row, and a spike repeated in the same
    second stays (speed 0), by design of the single pass.
    """
    judged = step_kinematics(df, bucket_seconds, keys)
    return judged.where(is_plausible(filters)).drop(*KINEMATIC_COLUMNS)


def _knots(seconds, lat0, lon0, lat1, lon1):
    """``implied_knots`` for numbers or arrays; 0 where no time has passed."""
    lat0, lon0, lat1, lon1 = (np.radians(x) for x in (lat0, lon0, lat1, lon1))
    half = np.sin((lat1 - lat0) / 2) ** 2 + np.cos(lat0) * np.cos(lat1) * np.sin((lon1 - lon0) / 2) ** 2
    km = EARTH_RADIUS_KM * 2 * np.arcsin(np.sqrt(half))
    return np.where(seconds > 0, km / (np.maximum(seconds, 1) / 3600) / NM_KM, 0.0)


def _last_pass(before: list[tuple], report: tuple, max_knots: float) -> float:
    """The pass of jump removal that takes a report away, or infinity.

    ``before`` holds the earlier reports that it is ever judged from, as (pass that removes it, time,
    lat, lon): the last one first, and when that one goes, the one before which stays longer. The report
    itself takes the place of those that it outlasts.
    """
    passed, gone = 0, math.inf
    while before:
        stays, seconds, lat, lon = before[-1]
        if not _knots(report[0] - seconds, lat, lon, *report[1:]) <= max_knots:
            gone = passed + 1
            break
        if stays == math.inf:
            break
        passed = stays
        before.pop()
    while before and before[-1][0] <= gone:
        before.pop()
    before.append((gone, *report))
    return gone


def _stable_reports(max_knots: float):
    def keep(batches):
        import pyarrow as pa

        vessel, before = None, []
        for batch in batches:
            mmsi, seconds, lat, lon = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("mmsi", "_seconds", "lat", "lon"))
            n = len(mmsi)
            stays = np.ones(n, bool)
            same = mmsi[1:] == mmsi[:-1]
            plausible = _knots(np.diff(seconds), lat[:-1], lon[:-1], lat[1:], lon[1:]) <= max_knots
            jumps = np.append(np.flatnonzero(same & ~plausible) + 1, n)
            i = 0
            while i < n:
                if mmsi[i] == vessel:
                    stays[i] = _last_pass(before, (int(seconds[i]), float(lat[i]), float(lon[i])), max_knots) == math.inf
                    if not stays[i]:
                        i += 1
                        continue
                # After a report that stays, all stay up to the next jump.
                i = int(jumps[np.searchsorted(jumps, i, side="right")])
                vessel, before = mmsi[i - 1], [(math.inf, int(seconds[i - 1]), float(lat[i - 1]), float(lon[i - 1]))]
            yield batch.filter(pa.array(stays))

    return keep


def drop_jumps_until_stable(df: DataFrame, filters: VesselFilters = VesselFilters()) -> DataFrame:
    """Repeat jump removal on the survivors until a pass removes nothing.

    The passes are not run one by one: which pass takes a report away depends only on the vessel's
    earlier reports, so one walk along each track finds it. Tracks stream through their task in time order,
    and only the few reports that the next one can be judged from stay in memory. ``df`` must have
    no null in mmsi, ts, lat and lon.
    """
    ordered = df.withColumn("_seconds", F.unix_seconds("ts")).repartition("mmsi").sortWithinPartitions("mmsi", *track_order(df.columns))
    return ordered.mapInArrow(_stable_reports(filters.max_plausible_knots), ordered.schema).select(*df.columns)
