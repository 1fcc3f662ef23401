"""Distance between two ships' hulls, where positions are those of their antennas.

A hull is a rectangle around the antenna, turned to the ship's heading. Both are compared at every time
that either ship reported, with positions interpolated as for the closest approach and the heading last
heard by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.config import EARTH_RADIUS_KM
from tidewatch.operators.cpa import encounter_windows, window_segments
from tidewatch.plans.session import checkpoint, store

_PAIR = ("mmsi_a", "mmsi_b")
_HOUR = "unix_seconds(ts) div 3600"


def vessel_hulls(reports: DataFrame) -> DataFrame:
    """Each vessel's most frequent antenna offsets from bow, stern, port and starboard (a, b, c, d).

    One missing offset follows from the length or width. Offsets must be finite and not negative and
    give the hull a length and a width; of equally frequent ones the smallest count.
    """
    whole = reports.selectExpr(
        "mmsi", "coalesce(a, length - b) AS a", "coalesce(b, length - a) AS b", "coalesce(c, width - d) AS c", "coalesce(d, width - c) AS d"
    )
    usable = " and ".join(f"{x} >= 0 and {x} < double('infinity')" for x in "abcd")
    counts = whole.where(f"{usable} and a + b > 0 and c + d > 0").groupBy("mmsi", *"abcd").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("mmsi").agg(F.min(F.struct((-F.col("n")).alias("n"), *"abcd")).alias("hull")).select("mmsi", *[f"hull.{x}" for x in "abcd"])


def last_known(times: DataFrame, reports: DataFrame, column: str) -> DataFrame:
    """``times`` (mmsi, ts) with the value of ``column`` that the vessel last reported by then (of several
    at one time the smallest); without one, no row.

    Reports of the same hour are compared one by one, and earlier hours only by their last value, so
    a busy vessel's month is never sorted in one task.
    """
    known = reports.select("mmsi", F.expr(_HOUR).alias("hour"), F.struct(F.col("ts").alias("at"), (-F.col(column)).alias("v")).alias("last"))
    asked = times.select("mmsi", "ts", F.expr(_HOUR).alias("hour"))
    same = asked.join(known, ["mmsi", "hour"]).where("last.at <= ts").groupBy("mmsi", "ts").agg(F.max("last").alias("same"))
    ends = known.groupBy("mmsi", F.col("hour").alias("before")).agg(F.max("last").alias("last"))
    older = asked.select("mmsi", "hour").distinct().join(ends, "mmsi").where("before < hour").groupBy("mmsi", "hour").agg(F.max("last").alias("older"))
    found = asked.join(same, ["mmsi", "ts"], "left").join(older, ["mmsi", "hour"], "left")
    return found.where("same is not null or older is not null").select("mmsi", "ts", (-F.coalesce("same", "older")["v"]).alias(column))


def positions_at(times: DataFrame, segments: DataFrame, side: str) -> DataFrame:
    """Where one vessel of each pair was at the given times (mmsi_a, mmsi_b, ts), if it has a position then."""
    placed = segments.withColumn("_b", F.explode(F.expr("sequence(unix_seconds(t0) div 60, unix_seconds(t1) div 60)")))
    hit = times.withColumn("_b", F.expr("unix_seconds(ts) div 60")).join(placed, [*_PAIR, "_b"]).where("ts between t0 and t1")
    share = "((unix_micros(ts) - unix_micros(t0)) / (unix_micros(t1) - unix_micros(t0)))"
    at = hit.select(*_PAIR, "ts", F.struct("t0", F.expr(f"lat0 + (lat1 - lat0) * {share}").alias("lat"), F.expr(f"lon0 + (lon1 - lon0) * {share}").alias("lon")).alias("p"))
    # Where two segments meet, the later one begins at the report itself.
    return at.groupBy(*_PAIR, "ts").agg(F.max("p").alias("p")).select(*_PAIR, "ts", F.col("p.lat").alias(f"lat_{side}"), F.col("p.lon").alias(f"lon_{side}"))


def _corners(of: str, seen_from: str) -> str:
    """The corners of one hull as metres ahead (f) and to starboard (s) of the other ship's antenna."""
    turn = f"radians(heading_{of})", f"radians(heading_{seen_from})"
    sign = "" if of == "b" else "-"
    corners = ", ".join(f"named_struct('f', {f}_{of} * {i}D, 's', {s}_{of} * {j}D)" for f, i in (("a", 1), ("b", -1)) for s, j in (("d", 1), ("c", -1)))
    east = f"({sign}east + p.f * sin({turn[0]}) + p.s * cos({turn[0]}))"
    north = f"({sign}north + p.f * cos({turn[0]}) - p.s * sin({turn[0]}))"
    return (
        f"transform(array({corners}), p -> named_struct('f', {east} * sin({turn[1]}) + {north} * cos({turn[1]}),"
        f" 's', {east} * cos({turn[1]}) - {north} * sin({turn[1]})))"
    )


def with_hull_gap(meetings: DataFrame) -> DataFrame:
    """Add gap_m, the distance between two hulls, 0 if they overlap.

    Needs for both sides the antenna offsets (a_a, b_a, c_a, d_a, a_b, ...) and headings, and how many
    metres east and north of the first antenna the second is. Hulls are apart exactly if one lies
    beyond a side of the other; the nearest point then belongs to a corner of one of them.
    """
    seen = meetings.selectExpr("*", f"{_corners('b', 'a')} AS in_a", f"{_corners('a', 'b')} AS in_b")
    apart, nearest = [], []
    for side in "ab":
        f, s = (f"transform(in_{side}, p -> p.{x})" for x in "fs")
        apart.append(f"array_min({f}) > a_{side} or array_max({f}) < -b_{side} or array_min({s}) > d_{side} or array_max({s}) < -c_{side}")
        nearest.append(
            f"array_min(transform(in_{side}, p -> sqrt(pow(greatest(0D, p.f - a_{side}, -b_{side} - p.f), 2) + pow(greatest(0D, p.s - d_{side}, -c_{side} - p.s), 2))))"
        )
    return seen.selectExpr("*", f"CASE WHEN {' or '.join(apart)} THEN least({', '.join(nearest)}) ELSE 0D END AS gap_m").drop("in_a", "in_b")


def hull_clearance(pairs: DataFrame, minutes: DataFrame, clean: DataFrame, reports: DataFrame, max_gap_s: int = 120, margin_s: int = 60) -> DataFrame:
    """Per encounter pair, how near the two hulls came (hull_gap_m), null if they can never be compared.

    ``reports`` are all reports with a time: mmsi, ts, heading, length, width and the antenna offsets a to d.
    """
    pairs = pairs.select(*_PAIR)
    vessels = checkpoint(pairs.select(F.explode(F.array(*_PAIR)).alias("mmsi")).distinct())
    reports = store(reports.join(vessels, "mmsi", "left_semi"))
    windows = encounter_windows(pairs, minutes, margin_s)
    segments = {side: store(window_segments(windows, clean, side, max_gap_s)) for side in "ab"}
    ends = [s.select(*_PAIR, "w0", "w1", F.explode(F.array("t0", "t1")).alias("ts")) for s in segments.values()]
    times = checkpoint(ends[0].unionByName(ends[1]).where("ts between w0 and w1").select(*_PAIR, "ts").distinct())

    moments = times.select(F.explode(F.array(*_PAIR)).alias("mmsi"), "ts").distinct()
    headings = checkpoint(last_known(moments, reports.where("heading between 0 and 359"), "heading"))
    hulls, meetings = vessel_hulls(reports), times
    for side in "ab":
        facts = headings.join(hulls, "mmsi").select(F.col("mmsi").alias(f"mmsi_{side}"), "ts", *[F.col(c).alias(f"{c}_{side}") for c in ("heading", *"abcd")])
        meetings = meetings.join(positions_at(times, segments[side], side), [*_PAIR, "ts"]).join(facts, [f"mmsi_{side}", "ts"])
    radius = f"{EARTH_RADIUS_KM * 1000!r}D"
    placed = meetings.selectExpr("*", f"{radius} * radians(lat_b - lat_a) AS north", f"{radius} * radians(lon_b - lon_a) * cos(radians(lat_a)) AS east")
    nearest = with_hull_gap(placed).groupBy(*_PAIR).agg(F.min("gap_m").alias("hull_gap_m"))
    return pairs.join(nearest, list(_PAIR), "left")
