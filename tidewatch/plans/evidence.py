"""Queries around encounters: warnings before them, and what a filter or an encounter is worth.

Each function takes (spark, data_dir) and returns a DataFrame. The ``*_SQL`` constants restate the same
results in DuckDB SQL for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.config import DEFAULT
from tidewatch.functions.timeutil import parse_report_time
from tidewatch.operators import encounters as enc
from tidewatch.operators import filters as flt
from tidewatch.operators import forecast, hidden, hulls, identities, neighbours, situations, tracks
from tidewatch.operators import proximity as prox
from tidewatch.plans import sql
from tidewatch.plans.dossier import moving_with_course
from tidewatch.plans.encounters import CLOSEST_APPROACH_SQL, QUALIFYING_SQL
from tidewatch.plans.positions import load_clean_positions, load_clean_tracks, load_positions
from tidewatch.plans.reports import with_approach
from tidewatch.plans.session import checkpoint, store
from tidewatch.sources.tables import REPORT_COLUMNS, ais_messages


def encounters_hidden_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each filter of the detection, the encounters that it alone hides."""
    return hidden.encounters_hidden_by_filter(load_positions(spark, data_dir))


def _clean_with_course(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.drop_position_jumps(moving_with_course(ais_messages(spark, data_dir, (*REPORT_COLUMNS, "cog"))), DEFAULT.filters)


def collision_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute by minute, the pairs that will come close within ten minutes on their present course."""
    return forecast.collision_warnings(_clean_with_course(spark, data_dir), DEFAULT.detection)


def encounter_situations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the vessels of each encounter met head-on, crossing or overtaking, and who had to give way."""
    clean = checkpoint(_clean_with_course(spark, data_dir))
    return situations.encounter_situations(with_approach(prox.close_pairs(clean, DEFAULT.detection, DEFAULT.area)), clean)


def hull_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How near the hulls came in every qualifying encounter."""
    clean = store(load_clean_tracks(spark, data_dir))
    minutes = store(enc.pair_minutes(prox.close_pairs(clean, DEFAULT.detection, DEFAULT.area)))
    pairs = enc.qualifying_encounters(enc.encounter_summary(minutes), DEFAULT.detection)
    reports = ais_messages(spark, data_dir, ("mmsi", "ts_text", "heading", "length", "width", "a", "b", "c", "d"))
    timed = reports.withColumn("ts", parse_report_time("ts_text")).drop("ts_text")
    return hulls.hull_clearance(checkpoint(pairs), minutes, clean, timed)


def shared_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The separate ships behind each identity number, told apart by their tracks."""
    ships = flt.ship_stations(flt.require_keys(load_positions(spark, data_dir)), DEFAULT.filters)
    return identities.shared_identities(ships.where("lat between -90 and 90 and lon between -180 and 180").select("mmsi", "ts", "lat", "lon"))


def nearest_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three nearest other vessels of every moving vessel at every full minute."""
    return neighbours.nearest_vessels(neighbours.minute_positions(load_clean_positions(spark, data_dir)))


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests


def _hidden_sql() -> str:
    """The whole detection once for every filter, with the text of its test replaced by TRUE."""
    tests = {name: f"({test})" for name, test in sql.filter_predicates() if name in hidden.ROW_FILTERS}
    tests["drop_position_jumps"] = "prev_ts IS NULL OR implied_knots <= 60.0"
    tests["persistent_encounters"] = "close_minutes >= 2"
    tests["brief_encounters"] = "close_minutes <= 30"
    tests["underway_encounters"] = "mean_sog_a >= 2.0 AND mean_sog_b >= 2.0"
    whole = sql.qualifying_sql()
    runs = [f"SELECT '{name}' AS filter, * FROM ({whole.replace(test, 'TRUE')})" for name, test in tests.items()]
    return f"WITH q AS ({whole}) SELECT r.* FROM ({' UNION ALL '.join(runs)}) r ANTI JOIN q USING (mmsi_a, mmsi_b)"


ENCOUNTERS_HIDDEN_BY_FILTER_SQL = _hidden_sql()

_CLEAN_WITH_COURSE = sql.clean_positions_sql().replace("ship_type, imo\nFROM ais_messages", "ship_type, imo, cog\nFROM ais_messages").replace(
    f"SELECT {sql.POSITION_COLUMNS_SQL} FROM", f"SELECT {sql.POSITION_COLUMNS_SQL}, cog FROM"
)
COLLISION_WARNINGS_SQL = f"""
WITH c AS (SELECT *, CAST(floor(epoch(ts) / 60) AS BIGINT) AS t_min FROM ({_CLEAN_WITH_COURSE}) WHERE sog < 102.3 AND cog >= 0 AND cog < 360),
l AS (SELECT mmsi, (t_min + 1) * 60 AS t, lat, lon, (t_min + 1) * 60 - epoch(ts) AS age,
    sog * 1852 / 3600 * cos(radians(cog)) AS vn, sog * 1852 / 3600 * sin(radians(cog)) AS ve
  FROM c QUALIFY row_number() OVER (PARTITION BY mmsi, t_min ORDER BY ts DESC, lat DESC, lon DESC, sog DESC, cog DESC) = 1),
p AS (SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.t, b.vn - a.vn AS vn, b.ve - a.ve AS ve,
    6371008.8 * radians(b.lat - a.lat) + b.vn * b.age - a.vn * a.age AS n,
    6371008.8 * radians(b.lon - a.lon) * cos(radians((a.lat + b.lat) / 2)) + b.ve * b.age - a.ve * a.age AS e
  FROM l a JOIN l b ON a.t = b.t AND a.mmsi < b.mmsi),
s AS (SELECT *, CASE WHEN vn = 0 AND ve = 0 THEN 0 ELSE greatest(0, least(600, -(n * vn + e * ve) / (vn * vn + ve * ve))) END AS s FROM p)
SELECT mmsi_a, mmsi_b, make_timestamp(CAST(t * 1000000 AS BIGINT)) AS warn_ts, sqrt(n * n + e * e) AS distance_m,
  sqrt(pow(n + vn * s, 2) + pow(e + ve * s, 2)) AS predicted_m, CAST(s AS DOUBLE) AS seconds_to_closest
FROM s WHERE sqrt(n * n + e * e) >= 500 AND sqrt(pow(n + vn * s, 2) + pow(e + ve * s, 2)) < 500"""

# Chains of links, one number after another: each report takes the least report that it can reach.
SHARED_IDENTITIES_SQL = f"""
WITH RECURSIVE r AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY mmsi, ts, lat, lon) AS id FROM (SELECT mmsi, epoch(ts) AS s, ts, lat, lon, count(*) AS n
    FROM ({sql.KEYED_POSITIONS_SQL}) WHERE mmsi BETWEEN 200000000 AND 799999999 AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY ALL)),
e AS MATERIALIZED (SELECT a.id AS a, b.id AS b FROM r a JOIN r b ON a.mmsi = b.mmsi AND abs(a.s - b.s) <= 600
    AND {sql.haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= (abs(a.s - b.s) + 1) * 60 * 1.852 / 3600),
c(id, root) USING KEY (id) AS (SELECT id, id FROM r UNION
  SELECT e.b, min(c.root) FROM c JOIN e ON e.a = c.id JOIN recurring.c AS old ON old.id = e.b WHERE c.root < old.root GROUP BY e.b),
t AS (SELECT mmsi, root, min(ts) AS track_start, max(ts) AS track_end, CAST(sum(n) AS BIGINT) AS reports, min(lat) AS lat_min, max(lat) AS lat_max,
    min(lon) AS lon_min, max(lon) AS lon_max FROM r JOIN c USING (id) GROUP BY mmsi, root HAVING max(s) - min(s) >= 600)
SELECT mmsi, track_start, track_end, reports, lat_min, lat_max, lon_min, lon_max,
  EXISTS (SELECT 1 FROM t o WHERE o.mmsi = t.mmsi AND o.root <> t.root AND o.track_start <= t.track_end AND o.track_end >= t.track_start) AS shared
FROM t"""

NEAREST_VESSELS_SQL = f"""
WITH r AS (SELECT mmsi, epoch(ts) AS t, lat, lon FROM ({sql.clean_positions_sql()})
  QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY lat DESC, lon DESC) = 1),
s AS (SELECT mmsi, t AS t0, lat AS lat0, lon AS lon0, lead(t) OVER w AS t1, lead(lat) OVER w AS lat1, lead(lon) OVER w AS lon1
  FROM r WINDOW w AS (PARTITION BY mmsi ORDER BY t)),
m AS (SELECT *, unnest(range(CAST(ceil(t0 / 60) AS BIGINT), CAST(floor(t1 / 60) AS BIGINT) + 1)) * 60 AS t FROM s WHERE t1 - t0 <= 120),
p AS (SELECT mmsi, t, lat0 + (lat1 - lat0) * ((t - t0) / (t1 - t0)) AS lat, lon0 + (lon1 - lon0) * ((t - t0) / (t1 - t0)) AS lon
  FROM m QUALIFY row_number() OVER (PARTITION BY mmsi, t ORDER BY t0 DESC) = 1),
d AS (SELECT a.t, a.mmsi, b.mmsi AS neighbour_mmsi, {sql.haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} * 1000 AS distance_m
  FROM p a JOIN p b ON a.t = b.t AND a.mmsi <> b.mmsi)
SELECT make_timestamp(CAST(t * 1000000 AS BIGINT)) AS minute_ts, mmsi,
  CAST(row_number() OVER (PARTITION BY t, mmsi ORDER BY distance_m, neighbour_mmsi) AS INTEGER) AS rank, neighbour_mmsi, distance_m
FROM d QUALIFY rank <= 3"""

ENCOUNTER_SITUATIONS_SQL = f"""
WITH c AS MATERIALIZED ({_CLEAN_WITH_COURSE}),
e AS MATERIALIZED (SELECT mmsi_a, mmsi_b, event_ts - INTERVAL 5 MINUTE AS t FROM ({QUALIFYING_SQL}) JOIN ({CLOSEST_APPROACH_SQL}) USING (mmsi_a, mmsi_b)),
m AS (SELECT mmsi_a AS mmsi, t FROM e UNION SELECT mmsi_b, t FROM e),
r AS (SELECT mmsi, ts, lat, lon FROM c QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY lat DESC, lon DESC, sog DESC) = 1),
s AS (SELECT mmsi, ts AS t0, lat AS lat0, lon AS lon0, lead(ts) OVER w AS t1, lead(lat) OVER w AS lat1, lead(lon) OVER w AS lon1
  FROM r WINDOW w AS (PARTITION BY mmsi ORDER BY ts)),
p AS (SELECT mmsi, t, lat0 + (lat1 - lat0) * f AS lat, lon0 + (lon1 - lon0) * f AS lon FROM (
    SELECT *, (epoch_us(t) - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0)) AS f FROM m JOIN s USING (mmsi) WHERE t BETWEEN t0 AND t1 AND t1 - t0 <= INTERVAL 2 MINUTE)
  QUALIFY row_number() OVER (PARTITION BY mmsi, t ORDER BY t0 DESC) = 1),
k AS (SELECT mmsi, t, cog FROM m JOIN c USING (mmsi) WHERE ts <= t AND cog >= 0 AND cog < 360 QUALIFY row_number() OVER (PARTITION BY mmsi, t ORDER BY ts DESC, cog) = 1),
v AS (SELECT * FROM p JOIN k USING (mmsi, t)),
d AS (SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.cog AS cog_a, b.cog AS cog_b,
    degrees(atan2((b.lon - a.lon) * cos(radians(a.lat)), b.lat - a.lat)) AS bearing
  FROM e JOIN v a ON a.mmsi = mmsi_a AND a.t = e.t JOIN v b ON b.mmsi = mmsi_b AND b.t = e.t),
g AS (SELECT mmsi_a, mmsi_b, (bearing - cog_a + 720) % 360 AS x, (bearing + 180 - cog_b + 720) % 360 AS y FROM d),
j AS (SELECT *, x > 112.5 AND x < 247.5 AS behind_a, y > 112.5 AND y < 247.5 AS behind_b, x > 0 AND x <= 112.5 AS right_a, y > 0 AND y <= 112.5 AS right_b FROM g)
SELECT mmsi_a, mmsi_b, CASE WHEN behind_a AND behind_b THEN NULL WHEN behind_a OR behind_b THEN 'overtaking'
    WHEN least(x, 360 - x) <= 10 AND least(y, 360 - y) <= 10 THEN 'head_on' WHEN x IS NOT NULL THEN 'crossing' END AS situation,
  CASE WHEN behind_a AND behind_b THEN NULL WHEN behind_a THEN mmsi_b WHEN behind_b THEN mmsi_a
    WHEN least(x, 360 - x) <= 10 AND least(y, 360 - y) <= 10 THEN NULL WHEN right_a AND NOT right_b THEN mmsi_a WHEN right_b AND NOT right_a THEN mmsi_b END AS give_way
FROM e LEFT JOIN j USING (mmsi_a, mmsi_b)"""
