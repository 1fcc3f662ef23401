"""Vessel activity over time: daily summaries, silences and visits to watch areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.joins import join_circles
from tidewatch.functions.geo import haversine_km
from tidewatch.functions.timeutil import utc_day
from tidewatch.operators.sessions import gaps, sessions
from tidewatch.operators.tracks import with_previous


def vessel_daily_summary(clean: DataFrame) -> DataFrame:
    """Per vessel and UTC day: reports, first and last time, distance sailed between consecutive
    reports on that day, and max and mean SOG (NaN ranks highest and makes the mean NaN)."""
    prev = with_previous(clean, ("ts", "lat", "lon"))
    day = utc_day("ts")
    step = F.when(
        F.col("prev_ts").isNotNull() & (utc_day("prev_ts") == day),
        haversine_km("prev_lat", "prev_lon", "lat", "lon"),
    )
    return prev.groupBy("mmsi", day.alias("day")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.coalesce(F.sum(step), F.lit(0.0)).alias("distance_km"),
        F.max("sog").alias("max_sog"),
        F.avg("sog").alias("mean_sog"),
    )


def reporting_gaps(reports: DataFrame, gap_minutes: float = 10) -> DataFrame:
    """Every silence of a station longer than ``gap_minutes``: between consecutive distinct
    report times more than that far apart."""
    found = gaps(reports.select("mmsi", "ts"), ["mmsi"], "ts", int(gap_minutes * 60))
    return found.select(
        "mmsi", "gap_start", "gap_end",
        ((F.unix_seconds("gap_end") - F.unix_seconds("gap_start")) / F.lit(60.0)).alias("gap_minutes"),
    )


def area_membership(reports: DataFrame, areas: DataFrame) -> DataFrame:
    """Reports tagged with every watch area they fall in (period and great-circle radius).

    A short area table that the caller broadcasts needs no shuffle of the reports.
    """
    a = areas.select(
        "area_id", "center_lat", "center_lon", "radius_nm", "period_start", "period_end"
    )
    inside = (
        (F.col("ts") >= F.col("period_start"))
        & (F.col("ts") < F.col("period_end"))
        & (haversine_km("lat", "lon", "center_lat", "center_lon") <= F.col("radius_nm") * F.lit(1.852))
    )
    return join_circles(reports, a, inside).drop(
        "center_lat", "center_lon", "radius_nm", "period_start", "period_end"
    )


def area_visits(reports: DataFrame, areas: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Per area and vessel, each visit: a run of in-area reports with no silence longer than
    ``gap_minutes``, as visit_start, visit_end and reports."""
    tagged = area_membership(reports.select("mmsi", "ts", "lat", "lon"), areas)
    visits = sessions(tagged, ["area_id", "mmsi"], "ts", int(gap_minutes * 60))
    return visits.select(
        "area_id", "mmsi", F.col("start").alias("visit_start"), F.col("end").alias("visit_end"),
        F.col("rows").alias("reports"),
    )
