"""How two vessels met, and which of them had to give way under the collision regulations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.cpa import window_segments
from tidewatch.operators.hulls import last_known, positions_at
from tidewatch.plans.session import checkpoint

_PAIR = ["mmsi_a", "mmsi_b"]


def with_situation(sights: DataFrame) -> DataFrame:
    """Add situation and give_way to vessel pairs that see each other at the angles ``sees_a`` and
    ``sees_b``, in degrees clockwise from their own bow; null in, null out.

    A vessel that comes up from behind overtakes and keeps clear. Of two that cross, the one with the
    other on its starboard side gives way. Head-on, both turn.
    """
    astern = {s: f"(sees_{s} > 112.5 AND sees_{s} < 247.5)" for s in "ab"}
    ahead = " AND ".join(f"(sees_{s} <= 10 OR sees_{s} >= 350)" for s in "ab")
    starboard = {s: f"(sees_{s} > 0 AND sees_{s} <= 112.5)" for s in "ab"}
    judged = sights.withColumn("situation", F.expr(
        f"CASE WHEN sees_a IS NULL OR sees_b IS NULL OR ({astern['a']} AND {astern['b']}) THEN NULL"
        f" WHEN {astern['a']} OR {astern['b']} THEN 'overtaking' WHEN {ahead} THEN 'head_on' ELSE 'crossing' END"
    ))
    return judged.withColumn("give_way", F.expr(
        f"CASE WHEN situation = 'overtaking' THEN if({astern['a']}, mmsi_b, mmsi_a)"
        f" WHEN situation = 'crossing' AND {starboard['a']} <> {starboard['b']} THEN if({starboard['a']}, mmsi_a, mmsi_b) END"
    ))


def encounter_situations(encounters: DataFrame, clean: DataFrame, before_s: int = 300, max_gap_s: int = 120) -> DataFrame:
    """Each encounter (mmsi_a, mmsi_b, event_ts) with its situation ``before_s`` seconds before the event.

    ``clean`` are the clean positions with the course over ground (cog). Without both positions and both
    courses at that time, situation and give_way are null.
    """
    times = checkpoint(encounters.select(*_PAIR, (F.col("event_ts") - F.make_dt_interval(secs=F.lit(before_s))).alias("ts")))
    moments = times.select(F.explode(F.array(*_PAIR)).alias("mmsi"), "ts").distinct()
    tracks = checkpoint(clean.select("mmsi", "ts", "lat", "lon", "sog", "cog").join(moments.select("mmsi").distinct(), "mmsi", "left_semi"))
    courses = checkpoint(last_known(moments, tracks.where("cog >= 0 AND cog < 360"), "cog"))
    windows, met = times.selectExpr(*_PAIR, "ts AS w0", "ts AS w1"), times
    for side in "ab":
        course = courses.select(F.col("mmsi").alias(f"mmsi_{side}"), "ts", F.col("cog").alias(f"cog_{side}"))
        met = met.join(positions_at(times, window_segments(windows, tracks, side, max_gap_s), side), [*_PAIR, "ts"], "left").join(course, [f"mmsi_{side}", "ts"], "left")
    north, east = "(lat_b - lat_a)", "((lon_b - lon_a) * cos(radians(lat_a)))"
    sights = met.selectExpr(
        *_PAIR, f"pmod(degrees(atan2({east}, {north})) - cog_a, 360D) AS sees_a", f"pmod(degrees(atan2(-{east}, -{north})) - cog_b, 360D) AS sees_b"
    )
    return with_situation(sights).select(*_PAIR, "situation", "give_way")
