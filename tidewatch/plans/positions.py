"""Queries over the report table: the row filters, the cleaning job and its stage counts.

Each function takes (spark, data_dir), reads the tables it needs from ``data_dir`` and returns a
lazy DataFrame. The ``*_SQL`` constants restate the same results in DuckDB SQL for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewatch.config import DEFAULT, Settings
from tidewatch.functions.geo import haversine_km
from tidewatch.operators import filters as flt
from tidewatch.operators import tracks
from tidewatch.operators.proximity import PAIR_SIDE_COLUMNS, close_pairs
from tidewatch.plans import sql
from tidewatch.plans.session import checkpoint
from tidewatch.sources.tables import ais_messages

# ---------------------------------------------------------------- shared inputs


def load_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report table reduced to the ten detection columns, time parsed."""
    return flt.normalize_positions(ais_messages(spark, data_dir))


def load_keyed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return flt.require_keys(load_positions(spark, data_dir))


def load_moving_reports(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Positions passing the ten row filters (before the jump filter)."""
    return flt.moving_vessel_reports(load_positions(spark, data_dir), settings.area, settings.filters)


def load_clean_positions(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Positions passing all eleven filters: the input of every detection step."""
    return tracks.drop_position_jumps(load_moving_reports(spark, data_dir, settings), settings.filters)


def load_clean_tracks(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The same rows with the columns of a track only (mmsi, ts, lat, lon, sog). They decide which
    reports are jumps, so the others need not be sorted and sent along."""
    return tracks.drop_position_jumps(load_moving_reports(spark, data_dir, settings).select(*PAIR_SIDE_COLUMNS), settings.filters)


# ---------------------------------------------------------------- queries


def normalize_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_positions(spark, data_dir)


def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_keyed_positions(spark, data_dir)


def within_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return flt.within_bbox(load_keyed_positions(spark, data_dir), DEFAULT.area)


def ship_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return flt.ship_stations(load_keyed_positions(spark, data_dir), DEFAULT.filters)


def within_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return flt.within_period(load_keyed_positions(spark, data_dir), DEFAULT.area)


def within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    return flt.within_radius(load_keyed_positions(spark, data_dir), DEFAULT.area)


def allowed_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return flt.allowed_class(load_keyed_positions(spark, data_dir), DEFAULT.filters)


def exclude_stationary(spark: SparkSession, data_dir: str) -> DataFrame:
    return flt.exclude_stationary(load_keyed_positions(spark, data_dir), DEFAULT.filters)


def min_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return flt.min_speed(load_keyed_positions(spark, data_dir), DEFAULT.filters)


def exclude_service_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return flt.exclude_service_types(load_keyed_positions(spark, data_dir), DEFAULT.filters)


def exclude_service_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return flt.exclude_service_names(load_keyed_positions(spark, data_dir), DEFAULT.filters)


def clean_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_clean_positions(spark, data_dir)


def step_kinematics(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.step_kinematics(load_moving_reports(spark, data_dir))


def drop_position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_clean_positions(spark, data_dir)


def drop_jumps_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.drop_jumps_until_stable(load_moving_reports(spark, data_dir), DEFAULT.filters)


def great_circle_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every report from the study centre, out-of-range coordinates used as given."""
    a = DEFAULT.area
    raw = ais_messages(spark, data_dir, ("mmsi", "ts_text", "latitude", "longitude"))
    return raw.select(
        "mmsi", "ts_text", "latitude", "longitude",
        haversine_km("latitude", "longitude", F.lit(a.center_lat), F.lit(a.center_lon)).alias("dist_km"),
    )


def count_row_filters(positions: DataFrame, settings: Settings = DEFAULT) -> tuple[DataFrame, list[tuple[str, int]]]:
    """The positions that pass all ten row filters, written to the checkpoint folder, and the number of
    rows left after each filter. The counts are taken on the way, so the reports are read once."""
    stages = flt.row_filter_stages(settings.area, settings.filters)
    passed, counts = F.lit(True), [F.count(F.lit(1)).alias("input")]
    for name, predicate in stages:
        passed = passed & predicate
        counts.append(F.count_if(F.coalesce(passed, F.lit(False))).alias(name))
    seen = Observation()
    moving = checkpoint(flt.moving_vessel_reports(positions.observe(seen, *counts), settings.area, settings.filters))
    return moving, list(seen.get.items())


def stage_counts_frame(row_filters: list[tuple[str, int]], clean: DataFrame, close_pairs: DataFrame) -> DataFrame:
    """Rows left after each stage of the detection, as (stage_no, stage, rows): the row filters as
    counted, the jump filter and the close pairs."""
    counted = F.sum("weight") if "weight" in close_pairs.columns else F.count(F.lit(1))
    last = len(row_filters)
    rows = [(k, name, n) for k, (name, n) in enumerate(row_filters, start=1)]
    filtered = clean.sparkSession.createDataFrame(rows, "stage_no int, stage string, rows long")
    jumps = clean.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(last + 1).alias("stage_no"), F.lit("drop_position_jumps").alias("stage"), "rows")
    pairs = close_pairs.agg(F.coalesce(counted.cast("bigint"), F.lit(0)).alias("rows")).select(F.lit(last + 2).alias("stage_no"), F.lit("close_pairs").alias("stage"), "rows")
    return filtered.unionByName(jumps).unionByName(pairs)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    moving, counted = count_row_filters(load_positions(spark, data_dir))
    clean = checkpoint(tracks.drop_position_jumps(moving, DEFAULT.filters))
    return stage_counts_frame(counted, clean, close_pairs(clean, DEFAULT.detection, DEFAULT.area))


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests

NORMALIZE_POSITIONS_SQL = sql.NORMALIZED_POSITIONS_SQL
REQUIRE_KEYS_SQL = sql.KEYED_POSITIONS_SQL
_PREDICATES = dict(sql.filter_predicates())


def _keyed_where(stage: str) -> str:
    return f"SELECT * FROM ({sql.KEYED_POSITIONS_SQL}) WHERE {_PREDICATES[stage]}"


WITHIN_BBOX_SQL = _keyed_where("within_bbox")
SHIP_STATIONS_SQL = _keyed_where("ship_stations")
WITHIN_PERIOD_SQL = _keyed_where("within_period")
WITHIN_RADIUS_SQL = _keyed_where("within_radius")
ALLOWED_CLASS_SQL = _keyed_where("allowed_class")
EXCLUDE_STATIONARY_SQL = _keyed_where("exclude_stationary")
MIN_SPEED_SQL = _keyed_where("min_speed")
EXCLUDE_SERVICE_TYPES_SQL = _keyed_where("exclude_service_types")
EXCLUDE_SERVICE_NAMES_SQL = _keyed_where("exclude_service_names")
CLEAN_POSITIONS_SQL = sql.clean_positions_sql()
STEP_KINEMATICS_SQL = sql.step_kinematics_sql(sql.moving_reports_sql())
GREAT_CIRCLE_DISTANCE_SQL = f"""
SELECT mmsi, ts_text, latitude, longitude,
  {sql.haversine_sql('latitude', 'longitude', repr(DEFAULT.area.center_lat), repr(DEFAULT.area.center_lon))} AS dist_km
FROM ais_messages"""


def _stage_counts_sql() -> str:
    parts = ["SELECT 1 AS stage_no, 'input' AS stage, count(*) AS rows FROM ais_messages"]
    cond = []
    for i, (name, predicate) in enumerate(sql.filter_predicates(), start=2):
        cond.append(f"({predicate})")
        parts.append(
            f"SELECT {i}, '{name}', count(*) FROM ({sql.NORMALIZED_POSITIONS_SQL}) WHERE {' AND '.join(cond)}"
        )
    parts.append(f"SELECT 12, 'drop_position_jumps', count(*) FROM ({sql.clean_positions_sql()})")
    parts.append(f"SELECT 13, 'close_pairs', count(*) FROM ({sql.close_pairs_sql()})")
    return "\nUNION ALL\n".join(parts)


STAGE_COUNTS_SQL = _stage_counts_sql()
