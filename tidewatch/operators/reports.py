"""Result records around encounters: tracks near the event, report rows and map geometry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.timeutil import utc_text
from tidewatch.operators.joins import interval_join


def encounter_sides(encounters: DataFrame) -> DataFrame:
    """One row per encounter and vessel: mmsi_a, mmsi_b, mmsi, event_ts."""
    base = encounters.select("mmsi_a", "mmsi_b", "event_ts")
    return base.withColumn("mmsi", F.col("mmsi_a")).unionByName(base.withColumn("mmsi", F.col("mmsi_b")))


def trajectory_window(encounters: DataFrame, clean: DataFrame, minutes: int = 10) -> DataFrame:
    """Each encounter vessel's clean reports within ``minutes`` either side of the event time,
    both ends included: mmsi_a, mmsi_b, mmsi, ts, lat, lon, sog."""
    half = F.make_dt_interval(mins=F.lit(minutes))
    sides = encounter_sides(encounters).select(
        "mmsi", "mmsi_a", "mmsi_b",
        (F.col("event_ts") - half).alias("_from"),
        (F.col("event_ts") + half).alias("_to"),
    )
    points = clean.select("mmsi", "ts", "lat", "lon", "sog")
    joined = interval_join(points, sides, "mmsi", "ts", "_from", "_to", bucket_seconds=minutes * 60)
    return joined.select("mmsi_a", "mmsi_b", "mmsi", "ts", "lat", "lon", "sog")


def reports_after(encounters: DataFrame, reports: DataFrame, minutes: int = 30) -> DataFrame:
    """Per encounter, each vessel's reports in (event_ts, event_ts + minutes], repeats counted,
    and whether exactly one of the two vessels fell silent."""
    sides = encounter_sides(encounters).select(
        "mmsi", "mmsi_a", "mmsi_b", "event_ts",
        F.col("event_ts").alias("_from"),
        (F.col("event_ts") + F.make_dt_interval(mins=F.lit(minutes))).alias("_to"),
    )
    hits = interval_join(
        reports.select("mmsi", "ts"), sides, "mmsi", "ts", "_from", "_to",
        bucket_seconds=minutes * 60, include_start=False,
    )
    counts = hits.groupBy("mmsi_a", "mmsi_b").agg(
        F.count_if(F.col("mmsi") == F.col("mmsi_a")).alias("reports_after_a"),
        F.count_if(F.col("mmsi") == F.col("mmsi_b")).alias("reports_after_b"),
    )
    out = encounters.select("mmsi_a", "mmsi_b", "event_ts").join(counts, ["mmsi_a", "mmsi_b"], "left")
    a = F.coalesce("reports_after_a", F.lit(0)).cast("bigint")
    b = F.coalesce("reports_after_b", F.lit(0)).cast("bigint")
    return out.select(
        "mmsi_a", "mmsi_b", "event_ts", a.alias("reports_after_a"), b.alias("reports_after_b"),
        ((a == 0) != (b == 0)).alias("one_sided_silence"),
    )


def track_rows_for_export(trajectory: DataFrame) -> DataFrame:
    """Trajectory rows as written to the per-vessel CSVs: ts as UTC text."""
    return trajectory.select(
        "mmsi", utc_text("ts").alias("ts"), "lat", "lon", "sog"
    )


def event_time_text(ts) -> F.Column:
    """'yyyy-MM-dd HH:mm:ss', followed by '.ffffff' when the time has a fraction of a second."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(utc_text(ts), frac)


def encounter_geometry(report: DataFrame, trajectory: DataFrame, names: DataFrame) -> DataFrame:
    """Map data per encounter: for each vessel with trajectory rows a 'track' line and 'start' and
    'end' points labelled '<name> (MMSI <mmsi>)', and one 'marker' at the closest approach.
    Coordinates are [lon, lat]."""
    ordered = trajectory.groupBy("mmsi_a", "mmsi_b", "mmsi").agg(
        F.array_sort(F.collect_list(F.struct("ts", "lat", "lon", "sog"))).alias("_pts")
    )
    coords = F.transform("_pts", lambda p: F.array(p["lon"], p["lat"]))
    labelled = ordered.join(names.select("mmsi", "name"), "mmsi", "left").withColumn(
        "label",
        F.concat(F.coalesce("name", F.col("mmsi").cast("string")), F.lit(" (MMSI "), F.col("mmsi").cast("string"), F.lit(")")),
    ).withColumn("_coords", coords)
    lines = labelled.select(
        "mmsi_a", "mmsi_b", F.lit("track").alias("kind"), "mmsi", "label", F.col("_coords").alias("coords")
    )
    starts = labelled.select(
        "mmsi_a", "mmsi_b", F.lit("start").alias("kind"), "mmsi", "label",
        F.array(F.element_at("_coords", 1)).alias("coords"),
    )
    ends = labelled.select(
        "mmsi_a", "mmsi_b", F.lit("end").alias("kind"), "mmsi", "label",
        F.array(F.element_at("_coords", -1)).alias("coords"),
    )
    marker_label = F.concat(
        F.lit("Collision @ "), event_time_text(F.col("event_ts")), F.lit(" ("),
        F.bround("dist_m", 0).cast("bigint").cast("string"), F.lit(" m)"),
    )
    markers = report.select(
        "mmsi_a", "mmsi_b", F.lit("marker").alias("kind"), F.lit(None).cast("bigint").alias("mmsi"),
        marker_label.alias("label"),
        F.array(F.array((F.col("lon_a") + F.col("lon_b")) / 2, (F.col("lat_a") + F.col("lat_b")) / 2)).alias("coords"),
    )
    return lines.unionByName(starts).unionByName(ends).unionByName(markers)
