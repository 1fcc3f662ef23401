"""Queries that report encounters: tracks around the event, result records, map data, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.config import DEFAULT, Settings
from tidewatch.functions.timeutil import utc_day
from tidewatch.operators import density, reports
from tidewatch.operators import encounters as enc
from tidewatch.operators import proximity as prox
from tidewatch.operators.ranking import global_rank
from tidewatch.operators.vessels import vessel_names
from tidewatch.plans import sql
from tidewatch.plans.encounters import (
    CLOSEST_APPROACH_SQL,
    DETECT_COLLISION_SQL,
    QUALIFYING_SQL,
    VESSEL_NAMES_SQL,
    load_close_pairs,
    top_encounters,
    top_vessels,
    vessel_tracks,
    with_names,
)
from tidewatch.plans.feed import DROP_MALFORMED_SQL
from tidewatch.plans.positions import load_clean_positions, load_keyed_positions, load_moving_reports
from tidewatch.plans.session import checkpoint

REPORT_COLUMNS = (
    "rank", "mmsi_a", "name_a", "mmsi_b", "name_b", "event_ts", "lat_a", "lon_a", "lat_b", "lon_b",
    "dist_m", "close_minutes",
)


def qualifying_with_approach(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every qualifying encounter of the report table, see ``with_approach``."""
    return with_approach(load_close_pairs(spark, data_dir, settings), settings)


def with_approach(close_pairs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every qualifying encounter joined with its closest approach (event_ts, ts_a, ts_b,
    positions, dist_m)."""
    return checkpoint(enc.qualifying_with_approach(enc.pair_minutes(close_pairs, nearest=True), settings.detection))


def trajectory_window(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    top = top_encounters(spark, data_dir, k)
    tracks = vessel_tracks(spark, data_dir, top_vessels(top))
    return reports.trajectory_window(top, tracks, DEFAULT.detection.trajectory_minutes)


def export_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.track_rows_for_export(trajectory_window(spark, data_dir, 1))


def encounter_report(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    return top_encounters(spark, data_dir, k).select(*REPORT_COLUMNS)


def encounter_geometry(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    top = top_encounters(spark, data_dir, k)
    vessels = top_vessels(top)
    trajectory = reports.trajectory_window(top, vessel_tracks(spark, data_dir, vessels), DEFAULT.detection.trajectory_minutes)
    names = vessel_names(load_moving_reports(spark, data_dir).where(F.col("mmsi").isin(vessels)))
    return reports.encounter_geometry(top, trajectory, names)


def all_encounters_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranked_encounters(qualifying_with_approach(spark, data_dir), load_moving_reports(spark, data_dir))


def ranked_encounters(found: DataFrame, moving: DataFrame) -> DataFrame:
    """Encounters with their closest approach, named from the vessels' reports and ranked by distance."""
    named = with_names(found, vessel_names(moving))
    ranked = global_rank(named, [F.col("min_dist_m"), F.col("mmsi_a"), F.col("mmsi_b")])
    return ranked.select(
        "rank", "mmsi_a", "name_a", "mmsi_b", "name_b", "event_ts", "lat_a", "lon_a", "lat_b",
        "lon_b", "min_dist_m", "close_minutes", "mean_sog_a", "mean_sog_b",
    )


def daily_closest_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    found = qualifying_with_approach(spark, data_dir).withColumn("day", utc_day("event_ts"))
    best = found.groupBy("day").agg(
        F.min(F.struct("min_dist_m", "mmsi_a", "mmsi_b", "event_ts", "close_minutes")).alias("_b")
    )
    return best.select(
        "day", "_b.mmsi_a", "_b.mmsi_b", "_b.event_ts", "_b.min_dist_m", "_b.close_minutes"
    )


def encounter_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return density.encounter_hotspots(qualifying_with_approach(spark, data_dir), DEFAULT.detection.cell_deg)


def silent_after_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reports_after(qualifying_with_approach(spark, data_dir), load_keyed_positions(spark, data_dir), 30)


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests

_QA = f"SELECT q.*, ap.event_ts, ap.ts_a, ap.ts_b, ap.lat_a, ap.lon_a, ap.lat_b, ap.lon_b, ap.dist_m FROM ({QUALIFYING_SQL}) q JOIN ({CLOSEST_APPROACH_SQL}) ap USING (mmsi_a, mmsi_b)"
_CLEAN = sql.clean_positions_sql()
_TRAJECTORY_SQL = f"""
WITH d AS ({DETECT_COLLISION_SQL}),
s AS (SELECT mmsi_a, mmsi_b, mmsi_a AS mmsi, event_ts FROM d UNION ALL SELECT mmsi_a, mmsi_b, mmsi_b, event_ts FROM d)
SELECT s.mmsi_a, s.mmsi_b, s.mmsi, c.ts, c.lat, c.lon, c.sog
FROM s JOIN ({_CLEAN}) c ON c.mmsi = s.mmsi
 AND c.ts BETWEEN s.event_ts - INTERVAL 10 MINUTE AND s.event_ts + INTERVAL 10 MINUTE"""
TRAJECTORY_WINDOW_SQL = _TRAJECTORY_SQL
EXPORT_TRACKS_SQL = f"SELECT mmsi, strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts, lat, lon, sog FROM ({_TRAJECTORY_SQL})"
ENCOUNTER_REPORT_SQL = f"""
SELECT CAST(1 AS INTEGER) AS rank, mmsi_a, name_a, mmsi_b, name_b, event_ts, lat_a, lon_a, lat_b, lon_b, dist_m, close_minutes
FROM ({DETECT_COLLISION_SQL})"""
ALL_ENCOUNTERS_REPORT_SQL = f"""
WITH qa AS ({_QA}), nm AS ({VESSEL_NAMES_SQL})
SELECT CAST(row_number() OVER (ORDER BY min_dist_m, qa.mmsi_a, qa.mmsi_b) AS INTEGER) AS rank,
  qa.mmsi_a, coalesce(na.name, 'UNKNOWN') AS name_a, qa.mmsi_b, coalesce(nb.name, 'UNKNOWN') AS name_b,
  event_ts, lat_a, lon_a, lat_b, lon_b, min_dist_m, close_minutes, mean_sog_a, mean_sog_b
FROM qa LEFT JOIN nm na ON na.mmsi = qa.mmsi_a LEFT JOIN nm nb ON nb.mmsi = qa.mmsi_b"""
DETECT_FROM_DAILY_FILES_SQL = f"""
WITH ais_messages AS MATERIALIZED ({DROP_MALFORMED_SQL}) SELECT * FROM ({ALL_ENCOUNTERS_REPORT_SQL})"""
DAILY_CLOSEST_ENCOUNTER_SQL = f"""
SELECT day, mmsi_a, mmsi_b, event_ts, min_dist_m, close_minutes FROM (
  SELECT CAST(event_ts AS DATE) AS day, *, row_number() OVER (PARTITION BY CAST(event_ts AS DATE)
    ORDER BY min_dist_m, mmsi_a, mmsi_b) AS rn FROM ({_QA})) WHERE rn = 1"""
ENCOUNTER_HOTSPOTS_SQL = f"""
SELECT CAST(floor(((lat_a + lat_b) / 2) / 0.01::DOUBLE) AS BIGINT) AS cell_lat,
  CAST(floor(((lon_a + lon_b) / 2) / 0.01::DOUBLE) AS BIGINT) AS cell_lon,
  count(*) AS encounters, min(min_dist_m) AS closest_m
FROM ({_QA}) GROUP BY 1, 2"""
SILENT_AFTER_ENCOUNTER_SQL = f"""
WITH qa AS ({_QA}), k AS ({sql.KEYED_POSITIONS_SQL}),
c AS (
  SELECT qa.mmsi_a, qa.mmsi_b, qa.event_ts,
    (SELECT count(*) FROM k WHERE k.mmsi = qa.mmsi_a AND k.ts > qa.event_ts AND k.ts <= qa.event_ts + INTERVAL 30 MINUTE) AS reports_after_a,
    (SELECT count(*) FROM k WHERE k.mmsi = qa.mmsi_b AND k.ts > qa.event_ts AND k.ts <= qa.event_ts + INTERVAL 30 MINUTE) AS reports_after_b
  FROM qa)
SELECT *, (reports_after_a = 0) <> (reports_after_b = 0) AS one_sided_silence FROM c"""


def interpolated_closest_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closest point of approach of every qualifying pair with both tracks interpolated."""
    from tidewatch.operators.cpa import interpolated_closest_approach as cpa

    clean = checkpoint(load_clean_positions(spark, data_dir))
    close = prox.close_pairs(clean, DEFAULT.detection, DEFAULT.area)
    minutes = checkpoint(enc.pair_minutes(close))
    qualifying = enc.qualifying_encounters(enc.encounter_summary(minutes), DEFAULT.detection)
    return cpa(qualifying, minutes, clean)


def encounter_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every qualifying encounter as a likely collision, learned from analyst labels."""
    from tidewatch.operators.classifier import encounter_classifier as classify
    from tidewatch.sources.tables import read_table

    found = checkpoint(qualifying_with_approach(spark, data_dir))
    silence = reports.reports_after(found, load_keyed_positions(spark, data_dir), 30)
    encounters = checkpoint(found.join(silence.select("mmsi_a", "mmsi_b", "one_sided_silence"), ["mmsi_a", "mmsi_b"]))
    return classify(encounters, read_table(spark, data_dir, "encounter_labels"))
