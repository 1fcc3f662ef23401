"""Closest point of approach with both tracks interpolated in time.

A vessel's position at time t is linear in time between the reports before and after it, both ends
included, when those are at most ``max_gap_s`` apart. Each track is cut into such
segments; segments of the two vessels of an encounter are matched on overlapping time (an
equi-join on pair and minute bucket, each overlap kept once), and on each overlap the relative
motion is linear, so the time of least separation has a closed form (found in a local flat
frame, then measured exactly with the haversine formula at that time and at both ends).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.geo import haversine_km
from tidewatch.operators.joins import interval_join
from tidewatch.operators.tracks import with_previous


def _secs(ts) -> Column:
    return F.unix_micros(ts) / F.lit(1e6)


def encounter_windows(pairs: DataFrame, minutes: DataFrame, margin_s: int = 60, bucket_seconds: int = 60) -> DataFrame:
    """For each pair, the time from the start of its first close minute minus ``margin_s`` (w0) to the
    end of its last plus ``margin_s`` (w1)."""
    span = minutes.join(pairs.select("mmsi_a", "mmsi_b"), ["mmsi_a", "mmsi_b"], "left_semi").groupBy(
        "mmsi_a", "mmsi_b"
    ).agg(F.min("t_min").alias("_first"), F.max("t_min").alias("_last"))
    return span.select(
        "mmsi_a", "mmsi_b",
        F.timestamp_seconds(F.col("_first") * bucket_seconds - margin_s).alias("w0"),
        F.timestamp_seconds((F.col("_last") + 1) * bucket_seconds + margin_s).alias("w1"),
    )


def window_segments(windows: DataFrame, clean: DataFrame, which: str, max_gap_s: int = 120) -> DataFrame:
    """The track of one vessel (``which``: a or b) of each pair around its window, as segments
    (t0, lat0, lon0) -> (t1, lat1, lon1) between successive report times at most ``max_gap_s`` apart.

    Of several reports at one time the last by position counts. Only reports near a window are looked at.
    """
    gap = F.make_dt_interval(secs=F.lit(max_gap_s))
    sides = windows.select(
        F.col(f"mmsi_{which}").alias("mmsi"), "mmsi_a", "mmsi_b", "w0", "w1", (F.col("w0") - gap).alias("_from"), (F.col("w1") + gap).alias("_to")
    )
    near = interval_join(clean.select("mmsi", "ts", "lat", "lon", "sog"), sides, "mmsi", "ts", "_from", "_to", bucket_seconds=600)
    pair = ("mmsi_a", "mmsi_b", "w0", "w1")
    points = near.groupBy(*pair, "ts").agg(F.max(F.struct("lat", "lon", "sog")).alias("_last")).select(*pair, "ts", "_last.lat", "_last.lon")
    prev = with_previous(points, keys=pair)
    return prev.where(F.unix_seconds("ts") - F.unix_seconds("prev_ts") <= max_gap_s).select(
        *pair,
        F.col("prev_ts").alias("t0"), F.col("prev_lat").alias("lat0"), F.col("prev_lon").alias("lon0"),
        F.col("ts").alias("t1"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"),
    )


def _at(seg: str, t: Column, coord: str) -> Column:
    t0, t1 = _secs(F.col(f"{seg}_t0")), _secs(F.col(f"{seg}_t1"))
    c0, c1 = F.col(f"{seg}_{coord}0"), F.col(f"{seg}_{coord}1")
    return c0 + (c1 - c0) * ((t - t0) / (t1 - t0))


def interpolated_closest_approach(
    pairs: DataFrame, minutes: DataFrame, clean: DataFrame, max_gap_s: int = 120, margin_s: int = 60,
    bucket_seconds: int = 60,
) -> DataFrame:
    """Per encounter pair: cpa_m (metres) and a time cpa_ts attaining it, over the window from
    the start of its first close minute minus ``margin_s`` to the end of its last plus
    ``margin_s``; null when the interpolated tracks never coexist in the window."""
    windows = encounter_windows(pairs, minutes, margin_s, bucket_seconds)

    def side(which: str) -> DataFrame:
        s = window_segments(windows, clean, which, max_gap_s).select(
            "mmsi_a", "mmsi_b", "w0", "w1",
            *[F.col(c).alias(f"{which}_{c}") for c in ("t0", "lat0", "lon0", "t1", "lat1", "lon1")],
        )
        first = F.floor(_secs(F.col(f"{which}_t0")) / bucket_seconds).cast("bigint")
        last = F.floor(_secs(F.col(f"{which}_t1")) / bucket_seconds).cast("bigint")
        return s.withColumn("_b", F.explode(F.sequence(first, last)))

    a, b = side("a"), side("b").drop("w0", "w1")
    both = a.join(b, ["mmsi_a", "mmsi_b", "_b"])
    lo = F.greatest(_secs(F.col("a_t0")), _secs(F.col("b_t0")), _secs(F.col("w0")))
    hi = F.least(_secs(F.col("a_t1")), _secs(F.col("b_t1")), _secs(F.col("w1")))
    both = both.withColumn("_lo", lo).withColumn("_hi", hi).where(
        (F.col("_lo") <= F.col("_hi")) & (F.floor(F.col("_lo") / bucket_seconds) == F.col("_b"))
    )
    pos = {}
    for name, t in (("lo", F.col("_lo")), ("hi", F.col("_hi"))):
        for seg in ("a", "b"):
            for coord in ("lat", "lon"):
                pos[f"{seg}{coord}_{name}"] = _at(seg, t, coord)
    both = both.select("mmsi_a", "mmsi_b", "_lo", "_hi", *[v.alias(k) for k, v in pos.items()])
    scale = F.cos(F.radians((F.col("alat_lo") + F.col("blat_lo")) / 2))
    dy0 = F.col("blat_lo") - F.col("alat_lo")
    dx0 = (F.col("blon_lo") - F.col("alon_lo")) * scale
    vy = (F.col("blat_hi") - F.col("alat_hi")) - dy0
    vx = (F.col("blon_hi") - F.col("alon_hi")) * scale - dx0
    vv = vx * vx + vy * vy
    s_star = F.when(vv > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), -(dx0 * vx + dy0 * vy) / vv))).otherwise(F.lit(0.0))

    def dist_at(s: Column) -> Column:
        lat_a = F.col("alat_lo") + (F.col("alat_hi") - F.col("alat_lo")) * s
        lon_a = F.col("alon_lo") + (F.col("alon_hi") - F.col("alon_lo")) * s
        lat_b = F.col("blat_lo") + (F.col("blat_hi") - F.col("blat_lo")) * s
        lon_b = F.col("blon_lo") + (F.col("blon_hi") - F.col("blon_lo")) * s
        return haversine_km(lat_a, lon_a, lat_b, lon_b) * F.lit(1000.0)

    span_s = F.col("_hi") - F.col("_lo")
    candidates = F.array(
        F.struct(dist_at(F.lit(0.0)).alias("d"), F.col("_lo").alias("t")),
        F.struct(dist_at(s_star).alias("d"), (F.col("_lo") + s_star * span_s).alias("t")),
        F.struct(dist_at(F.lit(1.0)).alias("d"), F.col("_hi").alias("t")),
    )
    best = both.select("mmsi_a", "mmsi_b", F.array_min(candidates).alias("_c")).groupBy("mmsi_a", "mmsi_b").agg(
        F.min("_c").alias("_m")
    )
    out = pairs.select("mmsi_a", "mmsi_b").join(best, ["mmsi_a", "mmsi_b"], "left")
    return out.select(
        "mmsi_a", "mmsi_b",
        F.timestamp_micros(F.round(F.col("_m.t") * 1e6).cast("bigint")).alias("cpa_ts"),
        F.col("_m.d").alias("cpa_m"),
    )
