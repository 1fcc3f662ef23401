"""Queries on regular traffic: voyages between ports, vessels that travel together and tracks for maps.

Each function takes (spark, data_dir) and returns a DataFrame. The ``*_SQL`` constants restate the same
results in DuckDB SQL for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.config import DEFAULT
from tidewatch.operators import companions, simplify, voyages
from tidewatch.operators import filters as flt
from tidewatch.operators.joins import broadcast_if_small
from tidewatch.plans import encounters, sql
from tidewatch.plans.positions import load_clean_positions, load_keyed_positions
from tidewatch.sources.tables import read_table


def port_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every voyage from one port to another, with departure and arrival."""
    ships = flt.ship_stations(load_keyed_positions(spark, data_dir), DEFAULT.filters)
    return voyages.port_voyages(ships, broadcast_if_small(read_table(spark, data_dir, "ports")))


def travelling_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vessels that were together for more than half an hour."""
    return companions.travelling_companions(encounters.pair_minutes(spark, data_dir))


def simplified_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vessel's daily track as a line within 50 metres of every report."""
    return simplify.simplified_tracks(load_clean_positions(spark, data_dir))


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests

PORT_VOYAGES_SQL = f"""
WITH k AS (SELECT DISTINCT mmsi, ts, lat, lon FROM ({sql.KEYED_POSITIONS_SQL}) WHERE mmsi BETWEEN 200000000 AND 799999999 AND sog < 0.5),
d AS (SELECT k.*, port_id, center_lat, center_lon, radius_nm, {sql.haversine_sql('lat', 'lon', 'center_lat', 'center_lon')} AS km FROM k CROSS JOIN ports),
n AS (SELECT * FROM d WHERE km <= radius_nm * 1.852 QUALIFY row_number() OVER (PARTITION BY mmsi, ts, lat, lon ORDER BY km, port_id) = 1),
s AS (SELECT *, lead(ts) OVER w AS arrived, lead(port_id) OVER w AS to_port_id, lead(center_lat) OVER w AS to_lat, lead(center_lon) OVER w AS to_lon
  FROM (SELECT DISTINCT mmsi, ts, port_id, center_lat, center_lon FROM n) WINDOW w AS (PARTITION BY mmsi ORDER BY ts, port_id))
SELECT mmsi, port_id AS from_port_id, to_port_id, ts AS departed, arrived FROM s
WHERE port_id <> to_port_id AND arrived > ts
  AND {sql.haversine_sql('center_lat', 'center_lon', 'to_lat', 'to_lon')} / 1.852 <= 60 * date_diff('second', ts, arrived) / 3600.0"""
