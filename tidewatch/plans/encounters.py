"""Encounter queries: from clean positions to close pairs, qualifying encounters and the result.

Every query here runs over the whole report table; the only limits are the top-k of the
ranking queries, where the limit is the feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.config import DEFAULT, Settings
from tidewatch.operators import encounters as enc
from tidewatch.operators import proximity as prox
from tidewatch.operators.vessels import vessel_names as names_of
from tidewatch.plans import sql
from tidewatch.plans.positions import load_clean_positions, load_clean_tracks, load_moving_reports
from tidewatch.plans.session import checkpoint

# ---------------------------------------------------------------- shared inputs


def load_cells(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return prox.spacetime_cells(load_clean_positions(spark, data_dir, settings), settings.detection)


def load_close_pairs(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Weighted close pairs (repeats collapsed), the input of every encounter aggregate."""
    clean = load_clean_tracks(spark, data_dir, settings)
    return prox.close_pairs(clean, settings.detection, settings.area)


def load_qualifying(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    summary = enc.encounter_summary(enc.pair_minutes(load_close_pairs(spark, data_dir, settings)))
    return enc.qualifying_encounters(summary, settings.detection)


def approach_for(close_pairs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Closest approach of the given pairs only: the pair list (top-k, bounded by k) is
    broadcast and semi-joined into the close pairs before the aggregate."""
    keys = F.broadcast(pairs.select(*enc.PAIR_KEY))
    return enc.closest_approach(close_pairs.join(keys, list(enc.PAIR_KEY), "left_semi"))


def with_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """Attach name_a and name_b, 'UNKNOWN' when a vessel reported no name."""
    na = names.select(F.col("mmsi").alias("mmsi_a"), F.col("name").alias("name_a"))
    nb = names.select(F.col("mmsi").alias("mmsi_b"), F.col("name").alias("name_b"))
    return (
        df.join(na, "mmsi_a", "left")
        .join(nb, "mmsi_b", "left")
        .withColumn("name_a", F.coalesce("name_a", F.lit("UNKNOWN")))
        .withColumn("name_b", F.coalesce("name_b", F.lit("UNKNOWN")))
    )


def top_vessels(top: DataFrame) -> list[int]:
    """The MMSIs of a top-k encounter table: at most 2k values, so they are collected and used as
    a literal filter that Parquet can apply at the scan."""
    return sorted({v for r in top.select("mmsi_a", "mmsi_b").collect() for v in r})


def vessel_tracks(spark: SparkSession, data_dir: str, vessels: list[int], settings: Settings = DEFAULT) -> DataFrame:
    """Clean positions of the given vessels only. The jump filter works per vessel, so keeping
    whole vessels before it gives exactly their rows of the full clean table."""
    moving = load_moving_reports(spark, data_dir, settings).where(F.col("mmsi").isin(vessels))
    from tidewatch.operators.tracks import drop_position_jumps

    return drop_position_jumps(moving, settings.filters)


def top_encounters(spark: SparkSession, data_dir: str, k: int = 1, settings: Settings = DEFAULT) -> DataFrame:
    """The k closest qualifying encounters joined with their closest approach and names:
    rank, mmsi_a, name_a, mmsi_b, name_b, event_ts, ts_a, ts_b, positions, dist_m,
    close_minutes, mean speeds. The result (k rows) is checkpointed, so the callers that use it
    more than once do not recompute the detection."""
    # Close pairs feed both the ranking and the closest approach; materialize them once.
    close = checkpoint(load_close_pairs(spark, data_dir, settings))
    qualifying = enc.qualifying_encounters(enc.encounter_summary(enc.pair_minutes(close)), settings.detection)
    top = checkpoint(enc.closest_encounters(qualifying, k))
    vessels = top_vessels(top)
    names = names_of(load_moving_reports(spark, data_dir, settings).where(F.col("mmsi").isin(vessels)))
    joined = top.join(approach_for(close, top), list(enc.PAIR_KEY), "inner")
    return checkpoint(with_names(joined, names))


# ---------------------------------------------------------------- queries


def spacetime_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_cells(spark, data_dir)


def neighbour_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return prox.neighbour_cells(load_cells(spark, data_dir))


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return prox.candidate_pairs(load_cells(spark, data_dir))


def proximity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return prox.proximity_join(load_cells(spark, data_dir), DEFAULT.detection, DEFAULT.area)


def time_tolerant_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    return prox.time_tolerant_proximity(load_clean_positions(spark, data_dir), DEFAULT.detection)


def pair_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return enc.pair_minutes(load_close_pairs(spark, data_dir))


def encounter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return enc.encounter_summary(enc.pair_minutes(load_close_pairs(spark, data_dir)))


def persistent_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return enc.persistent_encounters(encounter_summary(spark, data_dir))


def brief_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return enc.brief_encounters(encounter_summary(spark, data_dir))


def underway_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return enc.underway_encounters(encounter_summary(spark, data_dir))


def closest_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return enc.closest_encounters(load_qualifying(spark, data_dir), k=1)


def closest_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    return enc.closest_approach(load_close_pairs(spark, data_dir))


def collision_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return enc.collision_flags(load_qualifying(spark, data_dir))


def consecutive_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return enc.consecutive_encounters(enc.pair_minutes(load_close_pairs(spark, data_dir)))


def vessel_encounter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return enc.vessel_encounter_counts(load_qualifying(spark, data_dir))


def vessel_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return names_of(load_moving_reports(spark, data_dir))


DETECT_COLUMNS = (
    "mmsi_a", "name_a", "mmsi_b", "name_b", "event_ts", "ts_a", "ts_b", "lat_a", "lon_a", "lat_b",
    "lon_b", "dist_m", "close_minutes", "mean_sog_a", "mean_sog_b",
)


def detect_collision(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship: the pair of moving vessels that came closest, with the moment, both
    positions, names and close minutes. No row when nothing qualifies."""
    return top_encounters(spark, data_dir, k=1).select(*DETECT_COLUMNS)


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests

SPACETIME_CELLS_SQL = sql.cells_sql()
PROXIMITY_JOIN_SQL = sql.close_pairs_sql()
TIME_TOLERANT_PROXIMITY_SQL = f"""
SELECT * FROM (
  SELECT a.mmsi AS mmsi_a, a.ts AS ts_a, a.lat AS lat_a, a.lon AS lon_a, a.sog AS sog_a,
    b.mmsi AS mmsi_b, b.ts AS ts_b, b.lat AS lat_b, b.lon AS lon_b, b.sog AS sog_b,
    date_diff('second', a.ts, b.ts) AS dt_s,
    {sql.haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} * 1000.0 AS dist_m
  FROM ({sql.clean_positions_sql()}) a JOIN ({sql.clean_positions_sql()}) b
    ON a.mmsi < b.mmsi AND abs(date_diff('second', a.ts, b.ts)) <= 60
) WHERE dist_m < 500.0"""
NEIGHBOUR_CELLS_SQL = f"""
SELECT mmsi, ts, lat, lon, sog, t_min, cell_lat + dlat AS cell_lat, cell_lon + dlon AS cell_lon
FROM ({sql.cells_sql()}) CROSS JOIN (SELECT unnest([-1, 0, 1]) AS dlat) CROSS JOIN (SELECT unnest([-1, 0, 1]) AS dlon)"""
CANDIDATE_PAIRS_SQL = f"""
SELECT a.t_min, a.cell_lat, a.cell_lon,
  a.mmsi AS mmsi_a, a.ts AS ts_a, a.lat AS lat_a, a.lon AS lon_a, a.sog AS sog_a,
  b.mmsi AS mmsi_b, b.ts AS ts_b, b.lat AS lat_b, b.lon AS lon_b, b.sog AS sog_b
FROM ({sql.cells_sql()}) a JOIN ({sql.cells_sql()}) b
  ON a.t_min = b.t_min AND a.mmsi < b.mmsi
 AND abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1"""
PAIR_MINUTES_SQL = sql.pair_minutes_sql()
ENCOUNTER_SUMMARY_SQL = sql.encounter_summary_sql()
PERSISTENT_ENCOUNTERS_SQL = f"SELECT * FROM ({ENCOUNTER_SUMMARY_SQL}) WHERE close_minutes >= 2"
BRIEF_ENCOUNTERS_SQL = f"SELECT * FROM ({ENCOUNTER_SUMMARY_SQL}) WHERE close_minutes <= 30"
UNDERWAY_ENCOUNTERS_SQL = f"SELECT * FROM ({ENCOUNTER_SUMMARY_SQL}) WHERE mean_sog_a >= 2.0 AND mean_sog_b >= 2.0"
QUALIFYING_SQL = sql.qualifying_sql()
CLOSEST_ENCOUNTERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY min_dist_m, mmsi_a, mmsi_b) AS INTEGER) AS rank,
  mmsi_a, mmsi_b, min_dist_m, close_minutes, mean_sog_a, mean_sog_b
FROM ({QUALIFYING_SQL}) ORDER BY min_dist_m, mmsi_a, mmsi_b LIMIT 1"""
CLOSEST_APPROACH_SQL = sql.closest_approach_sql()
COLLISION_FLAGS_SQL = f"SELECT *, min_dist_m < 100.0 AS is_collision FROM ({QUALIFYING_SQL})"
CONSECUTIVE_ENCOUNTERS_SQL = f"""
SELECT mmsi_a, mmsi_b, min(t_min) AS run_start_min, max(t_min) AS run_end_min,
  count(*) AS run_minutes, min(min_dist_m) AS min_dist_m
FROM (SELECT *, t_min - row_number() OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY t_min) AS grp
      FROM ({PAIR_MINUTES_SQL}))
GROUP BY mmsi_a, mmsi_b, grp"""
VESSEL_ENCOUNTER_COUNTS_SQL = f"""
SELECT mmsi, count(*) AS encounters, min(min_dist_m) AS closest_m FROM (
  SELECT mmsi_a AS mmsi, min_dist_m FROM ({QUALIFYING_SQL})
  UNION ALL SELECT mmsi_b, min_dist_m FROM ({QUALIFYING_SQL})
) GROUP BY mmsi"""
VESSEL_NAMES_SQL = sql.vessel_names_sql()
DETECT_COLLISION_SQL = f"""
WITH top AS ({CLOSEST_ENCOUNTERS_SQL}),
ap AS ({CLOSEST_APPROACH_SQL}),
nm AS ({VESSEL_NAMES_SQL})
SELECT top.mmsi_a, coalesce(na.name, 'UNKNOWN') AS name_a, top.mmsi_b, coalesce(nb.name, 'UNKNOWN') AS name_b,
  ap.event_ts, ap.ts_a, ap.ts_b, ap.lat_a, ap.lon_a, ap.lat_b, ap.lon_b, ap.dist_m,
  top.close_minutes, top.mean_sog_a, top.mean_sog_b
FROM top JOIN ap USING (mmsi_a, mmsi_b)
LEFT JOIN nm na ON na.mmsi = top.mmsi_a LEFT JOIN nm nb ON nb.mmsi = top.mmsi_b"""


# ---------------------------------------------------------------- many areas, groups


def encounters_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying encounters for every watch area at once, each with its own parameters."""
    from tidewatch.operators.areas import encounters_by_area as by_area
    from tidewatch.operators.joins import broadcast_if_small
    from tidewatch.plans.positions import load_positions
    from tidewatch.sources.tables import read_table

    areas = read_table(spark, data_dir, "watch_areas")
    extent = areas.agg(F.max(F.greatest(F.abs("lat_min"), F.abs("lat_max"))).alias("m")).first()["m"]
    found = by_area(load_positions(spark, data_dir), broadcast_if_small(areas), float(extent or 0.0),
                    DEFAULT.filters, DEFAULT.detection)
    return found.select("area_id", *enc.SUMMARY_COLUMNS)


def encounter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessels linked by chains of qualifying encounters, grouped."""
    from tidewatch.operators.groups import encounter_groups as groups

    return groups(load_qualifying(spark, data_dir))


def _area_steps_sql() -> str:
    preds = dict(sql.filter_predicates())
    independent = " AND ".join(
        f"({preds[s]})" for s in ("require_keys", "ship_stations", "allowed_class", "exclude_stationary",
                                  "min_speed", "exclude_service_types", "exclude_service_names")
    )
    dist = sql.haversine_sql("n.lat", "n.lon", "a.center_lat", "a.center_lon")
    step = sql.haversine_sql("prev_lat", "prev_lon", "lat", "lon")
    pair = sql.haversine_sql("x.lat", "x.lon", "y.lat", "y.lon")
    return f"""
WITH n AS (SELECT * FROM ({sql.NORMALIZED_POSITIONS_SQL}) WHERE {independent}),
r AS (SELECT a.area_id, n.* FROM n JOIN watch_areas a
        ON n.lat BETWEEN a.lat_min AND a.lat_max AND n.lon BETWEEN a.lon_min AND a.lon_max
       AND n.ts >= a.period_start::TIMESTAMP AND n.ts < a.period_end::TIMESTAMP
       AND {dist} <= a.radius_nm * 1.852),
k AS (SELECT *, lag(ts) OVER w AS prev_ts, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
      FROM r WINDOW w AS (PARTITION BY area_id, {sql.TRACK_WINDOW_SQL.replace('PARTITION BY ', '')})),
j AS (SELECT *, date_diff('second', prev_ts, ts) / 3600.0 AS dt_hours, {step} AS step_km FROM k),
c AS (SELECT area_id, mmsi, ts, lat, lon, sog, CAST(floor(epoch(ts) / 60) AS BIGINT) AS t_min FROM j
      WHERE prev_ts IS NULL OR (CASE WHEN dt_hours > 0 THEN step_km / dt_hours / 1.852 ELSE 0.0 END) <= 60.0),
p AS (SELECT * FROM (SELECT x.area_id, x.t_min, x.mmsi AS mmsi_a, y.mmsi AS mmsi_b, x.sog AS sog_a, y.sog AS sog_b,
        x.ts AS ts_a, y.ts AS ts_b, {pair} * 1000.0 AS dist_m FROM c x JOIN c y ON x.area_id = y.area_id AND x.t_min = y.t_min AND x.mmsi < y.mmsi)
      WHERE dist_m < 500.0),
m AS (SELECT area_id, mmsi_a, mmsi_b, t_min, min(dist_m) AS d, avg(sog_a) AS sa, avg(sog_b) AS sb FROM p GROUP BY ALL),
s AS (SELECT area_id, mmsi_a, mmsi_b, min(d) AS min_dist_m, count(*) AS close_minutes, avg(sa) AS mean_sog_a,
        avg(sb) AS mean_sog_b FROM m GROUP BY area_id, mmsi_a, mmsi_b),
q AS (SELECT * FROM s WHERE close_minutes BETWEEN 2 AND 30 AND mean_sog_a >= 2.0 AND mean_sog_b >= 2.0)"""


AREA_STEPS_SQL = _area_steps_sql()
ENCOUNTERS_BY_AREA_SQL = f"{AREA_STEPS_SQL}\nSELECT * FROM q"
ENCOUNTER_GROUPS_SQL = f"""
WITH RECURSIVE q AS ({QUALIFYING_SQL}),
e AS (SELECT mmsi_a AS s, mmsi_b AS d FROM q UNION SELECT mmsi_b, mmsi_a FROM q),
r(v, w) AS (SELECT s, s FROM e UNION SELECT r.v, e.d FROM r JOIN e ON e.s = r.w),
g AS (SELECT v AS mmsi, min(w) AS group_id FROM r GROUP BY v)
SELECT mmsi, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g"""
