"""Collision warnings: vessel pairs whose present course and speed will bring them close.

Vessels that will meet can be far apart now, the faster the farther, so no fixed distance finds them all.
Each vessel's expected way is cut into short steps of time. For every step it is entered in the grid
cells that it can touch, with half the wanted distance around it. Two vessels that will be close at
some moment then share a cell of that step: the search is a join on equal keys, and its reach follows
each vessel's own speed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.config import EARTH_RADIUS_KM, Detection
from tidewatch.functions.timeutil import epoch_minute

RADIUS_M = EARTH_RADIUS_KM * 1000
KNOT_MS = 1852 / 3600
#: Speeds from here on mean that none is available.
NO_SPEED_KNOTS = 102.3
CELL_DEG = 0.02


def latest_motion(reports: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Each vessel's last report of every minute that has a usable speed and course, with its speed
    north and east in m/s (vn, ve)."""
    usable = reports.where(f"sog < {NO_SPEED_KNOTS}D and cog >= 0 and cog < 360")
    last = usable.groupBy("mmsi", epoch_minute("ts", bucket_seconds).alias("t_min")).agg(F.max(F.struct("ts", "lat", "lon", "sog", "cog")).alias("r"))
    return last.select("mmsi", "t_min", "r.*").selectExpr(
        "mmsi", "t_min", "ts", "lat", "lon", f"sog * {KNOT_MS!r}D * cos(radians(cog)) AS vn", f"sog * {KNOT_MS!r}D * sin(radians(cog)) AS ve"
    )


def _cells_ahead(motion: DataFrame, close_m: float, ahead_s: int, step_s: int, bucket_seconds: int) -> DataFrame:
    """Every vessel repeated for the steps of time ahead and the cells that it can touch in each."""
    fastest = NO_SPEED_KNOTS * KNOT_MS * (ahead_s + bucket_seconds)
    way = f"(sqrt(vn * vn + ve * ve) * {ahead_s + bucket_seconds}D)"
    # A metre east is a little more or less of a degree at the latitude of the other vessel.
    tangent = f"tan(radians(least(89D, abs(lat) + {fastest / 111_000!r}D)))"
    margin = f"({close_m / 2 + 1!r}D + {way} * ({way} + {fastest + close_m!r}D) * {tangent} / {RADIUS_M!r}D)"
    north = [f"(lat + degrees(vn * {s} / {RADIUS_M!r}D))" for s in ("_from", "_to")]
    east = [f"(lon + degrees(ve * {s} / ({RADIUS_M!r}D * cos(radians(lat)))))" for s in ("_from", "_to")]
    up, side = f"degrees({margin} / {RADIUS_M!r}D)", f"degrees({margin} / ({RADIUS_M!r}D * cos(radians(least(89D, abs(lat) + {fastest / 111_000!r}D)))))"

    def cells(ends: list[str], reach: str) -> str:
        return f"sequence(floor((least({ends[0]}, {ends[1]}) - {reach}) / {CELL_DEG}D), floor((greatest({ends[0]}, {ends[1]}) + {reach}) / {CELL_DEG}D))"

    steps = motion.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(-(-ahead_s // step_s) - 1)))).selectExpr(
        "*", f"(t_min + 1) * {bucket_seconds} - unix_seconds(ts) + step * {step_s} AS _from"
    ).selectExpr("*", f"_from + {step_s} AS _to")
    rows = steps.selectExpr("*", f"explode({cells(north, up)}) AS cell_lat")
    return rows.selectExpr("mmsi", "t_min", "ts", "lat", "lon", "vn", "ve", "step", "cell_lat", f"explode({cells(east, side)}) AS cell_lon")


def collision_warnings(reports: DataFrame, detection: Detection = Detection(), ahead_s: int = 600, step_s: int = 60) -> DataFrame:
    """Pairs that are at least ``close_m`` apart at the start of a minute and will come closer than that
    within ``ahead_s`` seconds, if both keep the speed and course they last reported.

    ``reports`` are clean positions with the column cog. Vessels are compared if both reported in the
    minute before. Returns mmsi_a, mmsi_b, warn_ts, distance_m (at warn_ts), predicted_m (the least
    distance) and seconds_to_closest.
    """
    motion = latest_motion(reports, detection.bucket_seconds)
    placed = _cells_ahead(motion, detection.close_m, ahead_s, step_s, detection.bucket_seconds)
    keys = ["t_min", "step", "cell_lat", "cell_lon"]
    a, b = (placed.select(*keys, *[F.col(c).alias(f"{c}_{side}") for c in ("mmsi", "ts", "lat", "lon", "vn", "ve")]) for side in "ab")
    start = f"(t_min + 1) * {detection.bucket_seconds}"
    pairs = a.join(b, keys).where("mmsi_a < mmsi_b").selectExpr(
        "mmsi_a", "mmsi_b", f"timestamp_seconds({start}) AS warn_ts", "vn_b - vn_a AS vn", "ve_b - ve_a AS ve",
        f"{RADIUS_M!r}D * radians(lat_b - lat_a) + vn_b * ({start} - unix_seconds(ts_b)) - vn_a * ({start} - unix_seconds(ts_a)) AS n",
        f"{RADIUS_M!r}D * radians(lon_b - lon_a) * cos(radians((lat_a + lat_b) / 2))"
        f" + ve_b * ({start} - unix_seconds(ts_b)) - ve_a * ({start} - unix_seconds(ts_a)) AS e",
    )
    judged = pairs.selectExpr(
        "*", "sqrt(n * n + e * e) AS distance_m",
        f"CASE WHEN vn = 0 AND ve = 0 THEN 0D ELSE greatest(0D, least({ahead_s}D, -(n * vn + e * ve) / (vn * vn + ve * ve))) END AS seconds_to_closest",
    ).selectExpr("*", "sqrt(pow(n + vn * seconds_to_closest, 2) + pow(e + ve * seconds_to_closest, 2)) AS predicted_m")
    warned = judged.where(f"distance_m >= {detection.close_m!r}D and predicted_m < {detection.close_m!r}D")
    # A pair can share several cells.
    return warned.select("mmsi_a", "mmsi_b", "warn_ts", "distance_m", "predicted_m", "seconds_to_closest").dropDuplicates(["mmsi_a", "mmsi_b", "warn_ts"])
