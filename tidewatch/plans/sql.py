"""Building blocks of DuckDB SQL that states what the queries return, for tests.

The SQL is a brute-force restatement used to test the Spark jobs: no grid, no bucketing, one
global window per vessel. It reads views named after the tables.
"""

from __future__ import annotations

from tidewatch.config import DEFAULT, EARTH_RADIUS_KM, Settings


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Haversine distance in km, the same formula and operation order as the Spark expression."""
    return (
        f"({EARTH_RADIUS_KM!r} * (2 * asin(sqrt(pow(sin(radians(({lat2}) - ({lat1})) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians(({lon2}) - ({lon1})) / 2), 2)))))"
    )


def _quote_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _contains_any(expr: str, terms) -> str:
    return "(" + " OR ".join(f"contains({expr}, '{t}')" for t in terms) + ")"


NORMALIZED_POSITIONS_SQL = r"""
SELECT
  CASE WHEN regexp_full_match(ts_text, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(ts_text, '%d/%m/%Y %H:%M:%S') END AS ts,
  mmsi, latitude AS lat, longitude AS lon, nav_status, sog, mobile_type, name, ship_type, imo
FROM ais_messages
"""

KEYED_POSITIONS_SQL = f"SELECT * FROM ({NORMALIZED_POSITIONS_SQL}) WHERE ts IS NOT NULL AND mmsi IS NOT NULL"


def filter_predicates(settings: Settings = DEFAULT) -> list[tuple[str, str]]:
    """The ten row filters as (stage, SQL predicate) pairs, in job order."""
    a, f = settings.area, settings.filters
    start = a.period_start.strftime("%Y-%m-%d %H:%M:%S")
    end = a.period_end.strftime("%Y-%m-%d %H:%M:%S")
    return [
        ("require_keys", "ts IS NOT NULL AND mmsi IS NOT NULL"),
        ("within_bbox", f"lat BETWEEN {a.lat_min!r} AND {a.lat_max!r} AND lon BETWEEN {a.lon_min!r} AND {a.lon_max!r}"),
        ("ship_stations", f"mmsi BETWEEN {f.mmsi_min} AND {f.mmsi_max}"),
        ("within_period", f"ts >= TIMESTAMP '{start}' AND ts < TIMESTAMP '{end}'"),
        ("within_radius", f"{haversine_sql('lat', 'lon', repr(a.center_lat), repr(a.center_lon))} <= {a.radius_km!r}"),
        ("allowed_class", f"mobile_type IN ({_quote_list(f.allowed_classes)})"),
        ("exclude_stationary", f"(nav_status IS NULL OR nav_status NOT IN ({_quote_list(f.stationary_statuses)}))"),
        ("min_speed", f"sog >= {f.min_sog_knots!r}"),
        ("exclude_service_types", f"(ship_type IS NULL OR NOT {_contains_any('lower(ship_type)', f.service_type_terms)})"),
        ("exclude_service_names", f"(name IS NULL OR NOT {_contains_any('upper(name)', f.service_name_terms)})"),
    ]


def moving_reports_sql(settings: Settings = DEFAULT) -> str:
    cond = " AND ".join(f"({p})" for _, p in filter_predicates(settings))
    return f"SELECT * FROM ({NORMALIZED_POSITIONS_SQL}) WHERE {cond}"


TRACK_WINDOW_SQL = (
    "PARTITION BY mmsi ORDER BY ts NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, sog NULLS FIRST, "
    "nav_status NULLS FIRST, mobile_type NULLS FIRST, name NULLS FIRST, ship_type NULLS FIRST, "
    "imo NULLS FIRST"
)


def step_kinematics_sql(source_sql: str) -> str:
    step = haversine_sql("prev_lat", "prev_lon", "lat", "lon")
    return f"""
SELECT *, CASE WHEN dt_hours > 0 THEN step_km / dt_hours / 1.852 ELSE 0.0 END AS implied_knots
FROM (
  SELECT *, date_diff('second', prev_ts, ts) / 3600.0 AS dt_hours, {step} AS step_km
  FROM (
    SELECT *, lag(ts) OVER w AS prev_ts, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
    FROM ({source_sql}) WINDOW w AS ({TRACK_WINDOW_SQL})
  )
)"""


POSITION_COLUMNS_SQL = "ts, mmsi, lat, lon, nav_status, sog, mobile_type, name, ship_type, imo"


def clean_positions_sql(settings: Settings = DEFAULT) -> str:
    kin = step_kinematics_sql(moving_reports_sql(settings))
    limit = settings.filters.max_plausible_knots
    return f"SELECT {POSITION_COLUMNS_SQL} FROM ({kin}) WHERE prev_ts IS NULL OR implied_knots <= {limit!r}"


def cells_sql(settings: Settings = DEFAULT) -> str:
    d = settings.detection
    return f"""
SELECT mmsi, ts, lat, lon, sog,
  CAST(floor(epoch(ts) / {d.bucket_seconds}) AS BIGINT) AS t_min,
  CAST(floor(lat / {d.cell_deg!r}::DOUBLE) AS BIGINT) AS cell_lat,
  CAST(floor(lon / {d.cell_deg!r}::DOUBLE) AS BIGINT) AS cell_lon
FROM ({clean_positions_sql(settings)})"""


def close_pairs_sql(settings: Settings = DEFAULT) -> str:
    """Brute force: every pair of clean reports in the same minute under the threshold, no grid."""
    dist = haversine_sql("a.lat", "a.lon", "b.lat", "b.lon")
    return f"""
SELECT * FROM (
  SELECT a.t_min, a.cell_lat, a.cell_lon,
    a.mmsi AS mmsi_a, a.ts AS ts_a, a.lat AS lat_a, a.lon AS lon_a, a.sog AS sog_a,
    b.mmsi AS mmsi_b, b.ts AS ts_b, b.lat AS lat_b, b.lon AS lon_b, b.sog AS sog_b,
    {dist} * 1000.0 AS dist_m
  FROM ({cells_sql(settings)}) a JOIN ({cells_sql(settings)}) b
    ON a.t_min = b.t_min AND a.mmsi < b.mmsi
) WHERE dist_m < {settings.detection.close_m!r}"""


def pair_minutes_sql(settings: Settings = DEFAULT) -> str:
    return f"""
SELECT mmsi_a, mmsi_b, t_min, min(dist_m) AS min_dist_m, avg(sog_a) AS mean_sog_a, avg(sog_b) AS mean_sog_b
FROM ({close_pairs_sql(settings)}) GROUP BY mmsi_a, mmsi_b, t_min"""


def encounter_summary_sql(settings: Settings = DEFAULT) -> str:
    return f"""
SELECT mmsi_a, mmsi_b, min(min_dist_m) AS min_dist_m, count(*) AS close_minutes,
  avg(mean_sog_a) AS mean_sog_a, avg(mean_sog_b) AS mean_sog_b
FROM ({pair_minutes_sql(settings)}) GROUP BY mmsi_a, mmsi_b"""


def qualifying_sql(settings: Settings = DEFAULT) -> str:
    d = settings.detection
    return f"""
SELECT * FROM ({encounter_summary_sql(settings)})
WHERE close_minutes >= {d.min_close_minutes} AND close_minutes <= {d.max_close_minutes}
  AND mean_sog_a >= {d.min_mean_sog_knots!r} AND mean_sog_b >= {d.min_mean_sog_knots!r}"""


def closest_approach_sql(settings: Settings = DEFAULT) -> str:
    return f"""
SELECT mmsi_a, mmsi_b,
  make_timestamp(CAST(floor((epoch_us(ts_a) + epoch_us(ts_b)) / 2) AS BIGINT)) AS event_ts,
  ts_a, ts_b, lat_a, lon_a, lat_b, lon_b, dist_m
FROM (
  SELECT *, row_number() OVER (PARTITION BY mmsi_a, mmsi_b
      ORDER BY dist_m, ts_a, ts_b, lat_a, lon_a, lat_b, lon_b) AS rn
  FROM ({close_pairs_sql(settings)})
) WHERE rn = 1"""


def vessel_names_sql(settings: Settings = DEFAULT) -> str:
    return f"""
SELECT mmsi, name, name_reports FROM (
  SELECT mmsi, name, count(*) AS name_reports,
    row_number() OVER (PARTITION BY mmsi ORDER BY count(*) DESC, name) AS rn
  FROM ({moving_reports_sql(settings)}) WHERE name IS NOT NULL GROUP BY mmsi, name
) WHERE rn = 1"""
