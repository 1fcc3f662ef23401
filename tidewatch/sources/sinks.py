"""Writers for the job outputs. Every writer overwrites its target, so a re-run replaces it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.timeutil import utc_text


def write_tracks(trajectory: DataFrame, path: str, by_encounter: bool = False) -> None:
    """One CSV folder per vessel (``mmsi=<n>``), header ts,lat,lon,sog, rows in time order.

    A vessel can be in several encounters; ``by_encounter`` keeps its tracks apart in a folder
    per encounter (``encounter=<mmsi_a>-<mmsi_b>``) above. The rows of a folder are hashed to one
    task and sorted there, so every folder holds a single time-ordered file.
    """
    keys = ["encounter", "mmsi"] if by_encounter else ["mmsi"]
    rows = trajectory.select(
        F.concat_ws("-", "mmsi_a", "mmsi_b").alias("encounter"), "mmsi", utc_text("ts").alias("ts"), "lat", "lon", "sog"
    )
    (
        rows.select(*keys, "ts", "lat", "lon", "sog")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "ts", "lat", "lon", "sog")
        .write.mode("overwrite")
        .partitionBy(*keys)
        .option("header", True)
        .csv(path)
    )


def report_text(report: DataFrame) -> DataFrame:
    """One text record per encounter: when and how near, then one line for each vessel."""
    def vessel(side: str):
        return F.format_string(
            "  %s [%d] at %.6f, %.6f", f"name_{side}", f"mmsi_{side}", f"lat_{side}", f"lon_{side}"
        )

    head = F.format_string(
        "#%d  %s UTC  %.1f m apart, close for %d min", "rank", utc_text("event_ts", micros=True), "dist_m", "close_minutes"
    )
    return report.select("rank", F.concat_ws("\n", head, vessel("a"), vessel("b")).alias("value"))


def write_report(report: DataFrame, path: str) -> None:
    report_text(report).orderBy("rank").select("value").coalesce(1).write.mode("overwrite").text(path)


def geometry_features(geometry: DataFrame) -> DataFrame:
    """GeoJSON Feature per geometry row (longitude first), one JSON document per line."""
    gtype = F.when(F.col("kind") == "track", F.lit("LineString")).otherwise(F.lit("Point"))
    coordinates = F.when(F.col("kind") == "track", F.to_json("coords")).otherwise(
        F.to_json(F.element_at("coords", 1))
    )
    props = F.to_json(F.struct("mmsi_a", "mmsi_b", "kind", "mmsi", "label"))
    return geometry.select(
        F.concat(
            F.lit('{"type":"Feature","geometry":{"type":"'), gtype, F.lit('","coordinates":'),
            coordinates, F.lit('},"properties":'), props, F.lit("}"),
        ).alias("value")
    )


def write_geometry(geometry: DataFrame, path: str) -> None:
    geometry_features(geometry).coalesce(1).write.mode("overwrite").text(path)
