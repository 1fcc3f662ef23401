"""Periods in which a vessel declares itself moored or at anchor."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.geo import haversine_km


def stationary_periods(
    positions: DataFrame,
    statuses=("Moored", "At anchor"),
    gap_seconds: int = 1800,
    bucket_seconds: int = 14_400,
) -> DataFrame:
    """One row per vessel, status and period, with the number of reports, the median position and
    the median distance from it (null without a usable position).

    A period ends where the vessel is silent for more than ``gap_seconds`` or reports another
    status. Only the last ``gap_seconds`` before a report decide whether it continues a period, so
    each time bucket is judged by itself with that much of the bucket before it, and a busy vessel
    is spread over many tasks. Reports are counted per position before periods are summed up.
    """
    from tidewatch.plans.session import checkpoint

    bucket = F.floor(F.col("_s") / bucket_seconds)
    usable = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    rows = positions.where("nav_status is not null").select(
        "mmsi", "nav_status", "ts", F.unix_seconds("ts").alias("_s"), F.when(usable, F.col("lat")).alias("lat"), F.when(usable, F.col("lon")).alias("lon")
    )
    rows = rows.withColumn("_own", bucket).withColumn("_bucket", F.explode(F.array_distinct(F.array(bucket, F.floor((F.col("_s") + gap_seconds) / bucket_seconds)))))

    before = Window.partitionBy("mmsi", "_bucket").orderBy("_s").rangeBetween(Window.unboundedPreceding, -1)
    same, other = (
        reduce(lambda out, s: out.when(F.col("nav_status") == s, F.max(F.when(match(s), F.col("_s"))).over(before)), statuses, F)
        for match in (lambda s: F.col("nav_status") == s, lambda s: F.col("nav_status") != s)
    )
    judged = rows.withColumn("_same", same).withColumn("_other", other).where(F.col("nav_status").isin(*statuses) & (F.col("_own") == F.col("_bucket")))
    continues = (F.col("_s") - F.col("_same") <= gap_seconds) & (F.col("_other").isNull() | (F.col("_other") <= F.col("_same")))
    until = Window.partitionBy("mmsi", "nav_status", "_bucket").orderBy("_s").rangeBetween(Window.unboundedPreceding, 0)
    started = judged.withColumn("_start", F.max(F.when(~F.coalesce(continues, F.lit(False)), F.col("ts"))).over(until))
    spots = checkpoint(started.groupBy("mmsi", "nav_status", "_bucket", "_start", "lat", "lon").agg(F.count(F.lit(1)).alias("_n"), F.max("ts").alias("_end")))

    # Reports that continue a period of an earlier bucket take its start from there.
    earlier = Window.partitionBy("mmsi", "nav_status").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = spots.groupBy("mmsi", "nav_status", "_bucket").agg(F.max("_start").alias("_latest")).withColumn("_carried", F.max("_latest").over(earlier))
    key = ["mmsi", "nav_status", "period_start"]
    placed = spots.join(carried, ["mmsi", "nav_status", "_bucket"]).withColumn("period_start", F.coalesce("_start", "_carried"))
    periods = placed.groupBy(*key).agg(
        F.max("_end").alias("period_end"),
        F.sum("_n").alias("reports"),
        F.percentile("lat", 0.5, F.col("_n")).alias("center_lat"),
        F.percentile("lon", 0.5, F.col("_n")).alias("center_lon"),
    )
    away = haversine_km("lat", "lon", "center_lat", "center_lon") * 1000
    return placed.select(*key, "lat", "lon", "_n").join(periods, key).groupBy(*periods.columns).agg(F.percentile(away, 0.5, F.col("_n")).alias("spread_m"))
