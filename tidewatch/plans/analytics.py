"""Queries describing traffic, stations, feed quality and labels, beyond the single detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.config import DEFAULT
from tidewatch.operators import activity, density, labels, quality, vessels
from tidewatch.operators.filters import ship_stations as keep_ship_stations
from tidewatch.operators.joins import broadcast_if_small
from tidewatch.plans import sql
from tidewatch.plans.encounters import load_cells, load_qualifying
from tidewatch.plans.positions import load_clean_positions, load_keyed_positions, load_positions
from tidewatch.sources.tables import read_table


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return density.traffic_density_grid(load_cells(spark, data_dir))


def approx_traffic_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return density.approx_traffic_density(load_cells(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return density.approx_speed_quantiles(load_clean_positions(spark, data_dir))


def file_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.file_quality_summary(read_table(spark, data_dir, "ais_messages"))


def station_kind_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = read_table(spark, data_dir, "ais_messages", ["mmsi"])
    ranges = broadcast_if_small(read_table(spark, data_dir, "station_ranges"))
    return vessels.station_kind_mix(reports, ranges)


def vessel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return vessels.vessel_profile(load_positions(spark, data_dir))


def vessel_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.vessel_daily_summary(load_clean_positions(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    ships = keep_ship_stations(load_keyed_positions(spark, data_dir), DEFAULT.filters)
    return activity.reporting_gaps(ships, 10)


def area_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    areas = broadcast_if_small(read_table(spark, data_dir, "watch_areas"))
    return activity.area_visits(load_keyed_positions(spark, data_dir), areas, 30)


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.label_conflicts(read_table(spark, data_dir, "encounter_labels"))


def detector_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.detector_label_agreement(
        read_table(spark, data_dir, "encounter_labels"), load_qualifying(spark, data_dir)
    )


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests

_CELLS = sql.cells_sql()
TRAFFIC_DENSITY_GRID_SQL = f"""
SELECT CAST(ts AS DATE) AS day, cell_lat, cell_lon, count(*) AS reports, count(DISTINCT mmsi) AS vessels
FROM ({_CELLS}) GROUP BY ALL"""
FILE_QUALITY_SUMMARY_SQL = r"""
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(ts_text, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(ts_text, '%d/%m/%Y %H:%M:%S') END AS ts,
    CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_day
  FROM ais_messages),
f AS (
  SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE ts IS NULL) AS bad_time,
    count(*) FILTER (WHERE mmsi IS NULL) AS null_mmsi,
    count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)
      OR latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180) AS bad_position,
    count(*) FILTER (WHERE ts IS NOT NULL AND CAST(ts AS DATE) < file_day) AS late_rows
  FROM p GROUP BY source_file),
d AS (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM ais_messages) GROUP BY source_file)
SELECT f.source_file, rows, bad_time, null_mmsi, bad_position, late_rows, rows - d.n AS duplicate_rows
FROM f JOIN d USING (source_file)"""
STATION_KIND_MIX_SQL = """
SELECT coalesce(r.station_kind, 'unassigned') AS station_kind, count(*) AS reports, count(DISTINCT m.mmsi) AS stations
FROM ais_messages m LEFT JOIN station_ranges r ON m.mmsi BETWEEN r.first_mmsi AND r.last_mmsi
WHERE m.mmsi IS NOT NULL GROUP BY 1"""


def _mode_sql(column: str) -> str:
    return f"""
SELECT mmsi, {column} FROM (
  SELECT mmsi, {column}, row_number() OVER (PARTITION BY mmsi ORDER BY count(*) DESC, {column}) AS rn
  FROM n WHERE {column} IS NOT NULL GROUP BY mmsi, {column}) WHERE rn = 1"""


VESSEL_PROFILE_SQL = f"""
WITH n AS (SELECT * FROM ({sql.NORMALIZED_POSITIONS_SQL}) WHERE mmsi IS NOT NULL),
b AS (SELECT mmsi, count(*) AS reports, min(ts) AS first_ts, max(ts) AS last_ts,
        count(DISTINCT name) AS distinct_names FROM n GROUP BY mmsi),
nm AS ({_mode_sql('name')}), st AS ({_mode_sql('ship_type')}), mt AS ({_mode_sql('mobile_type')})
SELECT b.mmsi, reports, first_ts, last_ts, nm.name, st.ship_type, mt.mobile_type, distinct_names
FROM b LEFT JOIN nm USING (mmsi) LEFT JOIN st USING (mmsi) LEFT JOIN mt USING (mmsi)"""
_CLEAN = sql.clean_positions_sql()
VESSEL_DAILY_SUMMARY_SQL = f"""
SELECT mmsi, CAST(ts AS DATE) AS day, count(*) AS reports, min(ts) AS first_ts, max(ts) AS last_ts,
  coalesce(sum(CASE WHEN prev_ts IS NOT NULL AND CAST(prev_ts AS DATE) = CAST(ts AS DATE)
                    THEN {sql.haversine_sql('prev_lat', 'prev_lon', 'lat', 'lon')} END), 0.0) AS distance_km,
  max(sog) AS max_sog, avg(sog) AS mean_sog
FROM (SELECT *, lag(ts) OVER w AS prev_ts, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
      FROM ({_CLEAN}) WINDOW w AS ({sql.TRACK_WINDOW_SQL}))
GROUP BY mmsi, CAST(ts AS DATE)"""
REPORTING_GAPS_SQL = f"""
SELECT mmsi, prev AS gap_start, ts AS gap_end, date_diff('second', prev, ts) / 60.0 AS gap_minutes
FROM (SELECT mmsi, ts, lag(ts) OVER (PARTITION BY mmsi ORDER BY ts) AS prev
      FROM (SELECT DISTINCT mmsi, ts FROM ({sql.KEYED_POSITIONS_SQL}) WHERE mmsi BETWEEN 200000000 AND 799999999))
WHERE date_diff('second', prev, ts) > 600"""
AREA_VISITS_SQL = f"""
WITH t AS (
  SELECT a.area_id, k.mmsi, k.ts FROM ({sql.KEYED_POSITIONS_SQL}) k JOIN watch_areas a
    ON k.ts >= a.period_start::TIMESTAMP AND k.ts < a.period_end::TIMESTAMP
   AND {sql.haversine_sql('k.lat', 'k.lon', 'a.center_lat', 'a.center_lon')} <= a.radius_nm * 1.852),
g AS (SELECT *, CASE WHEN prev IS NULL OR date_diff('second', prev, ts) > 1800 THEN 1 ELSE 0 END AS new_visit
      FROM (SELECT *, lag(ts) OVER (PARTITION BY area_id, mmsi ORDER BY ts) AS prev FROM t)),
v AS (SELECT *, sum(new_visit) OVER (PARTITION BY area_id, mmsi ORDER BY ts, new_visit DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM g)
SELECT area_id, mmsi, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS reports
FROM v GROUP BY area_id, mmsi, visit"""
LABEL_CONFLICTS_SQL = """
SELECT least(mmsi_a, mmsi_b) AS mmsi_lo, greatest(mmsi_a, mmsi_b) AS mmsi_hi,
  list_sort(list(DISTINCT label)) AS labels, count(*) AS label_rows
FROM encounter_labels GROUP BY 1, 2 HAVING count(DISTINCT label) > 1"""
DETECTOR_LABEL_AGREEMENT_SQL = f"""
WITH lp AS (SELECT DISTINCT least(mmsi_a, mmsi_b) AS lo, greatest(mmsi_a, mmsi_b) AS hi, label FROM encounter_labels),
q AS ({sql.qualifying_sql()})
SELECT label, count(*) AS labelled_pairs, count(q.mmsi_a) AS detected_pairs,
  count(q.mmsi_a) / count(*) AS detected_share
FROM lp LEFT JOIN q ON q.mmsi_a = lp.lo AND q.mmsi_b = lp.hi GROUP BY label"""
