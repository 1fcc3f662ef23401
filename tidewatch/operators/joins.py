"""Join helpers: size-checked broadcast and a time-bucketed interval (range) join.

Spark has no interval join. A range condition alone plans as a nested-loop join, and joining on
the vessel alone puts a busy vessel's whole history in one task. Both sides are therefore keyed
by (key, time bucket): each interval is repeated for the few buckets it overlaps, and each point
sits in exactly one bucket, so a point meets an interval exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row count up to which a dimension table is broadcast instead of shuffled.
DEFAULT_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows; otherwise return it
    unhinted so Spark plans a shuffle join."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_circles(points: DataFrame, circles: DataFrame, inside: Column) -> DataFrame:
    """Inner join of points (lat, lon) with circles (center_lat, center_lon, radius_nm) where
    ``inside`` holds, which must imply that the point lies in the circle.

    Both sides are keyed by one-degree cells: a circle is repeated for the cells it can touch, a
    point has one cell. The join therefore has equality keys however many circles there are.
    """
    reach = F.col("radius_nm") / 60
    ratio = F.sin(F.radians(reach)) / F.cos(F.radians("center_lat"))
    # A circle over a pole touches every longitude.
    width = F.when(F.abs("center_lat") + reach < 89, F.degrees(F.asin(ratio))).otherwise(F.lit(180.0))

    def cells(low: Column, high: Column) -> Column:
        return F.sequence(F.floor(low), F.floor(high))

    keyed = circles.withColumn("_lat", F.explode(cells(F.col("center_lat") - reach, F.col("center_lat") + reach))).withColumn(
        "_lon", F.explode(F.array_distinct(F.transform(cells(F.col("center_lon") - width, F.col("center_lon") + width), lambda x: F.pmod(x, F.lit(360)))))
    )
    placed = points.withColumn("_lat", F.floor("lat")).withColumn("_lon", F.pmod(F.floor("lon"), F.lit(360)))
    return placed.join(keyed, ["_lat", "_lon"]).where(inside).drop("_lat", "_lon")


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(bucket_seconds)).cast("bigint")


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    ts: str,
    start: str,
    end: str,
    bucket_seconds: int = 600,
    include_start: bool = True,
    include_end: bool = True,
) -> DataFrame:
    """Inner join of points (key, ts, ...) with intervals (key, start, end, ...) where the point's
    ts lies in [start, end] (bounds as chosen), equal keys.

    ``points`` and ``intervals`` must not share column names other than ``key``.
    """
    iv = intervals.withColumn(
        "_b",
        F.explode(
            F.sequence(_bucket(F.col(start), bucket_seconds), _bucket(F.col(end), bucket_seconds))
        ),
    )
    pts = points.withColumn("_b", _bucket(F.col(ts), bucket_seconds))
    lo = F.col(ts) >= F.col(start) if include_start else F.col(ts) > F.col(start)
    hi = F.col(ts) <= F.col(end) if include_end else F.col(ts) < F.col(end)
    return pts.join(iv, [key, "_b"], "inner").where(lo & hi).drop("_b")
