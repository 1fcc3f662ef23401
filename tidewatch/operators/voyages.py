"""Voyages between ports, read off where vessels lay still and not off what they declare."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.config import NM_KM
from tidewatch.functions.geo import haversine_km
from tidewatch.operators.joins import join_circles
from tidewatch.operators.tracks import with_previous


def port_stops(reports: DataFrame, ports: DataFrame, below_knots: float = 0.5) -> DataFrame:
    """When a vessel lay (nearly) still in a port: mmsi, ts, port_id and the port's centre.

    Where port circles overlap, a position belongs to the port with the nearest centre, then to the
    smallest port_id. Repeated reports give one stop.
    """
    still = reports.where(F.col("sog") < below_knots).select("mmsi", "ts", "lat", "lon")
    away = haversine_km("lat", "lon", "center_lat", "center_lon")
    inside = join_circles(still, ports.select("port_id", "center_lat", "center_lon", "radius_nm"), away <= F.col("radius_nm") * NM_KM)
    nearest = inside.groupBy("mmsi", "ts", "lat", "lon").agg(F.min(F.struct(away.alias("km"), "port_id", "center_lat", "center_lon")).alias("p"))
    return nearest.select("mmsi", "ts", "p.port_id", "p.center_lat", "p.center_lon").distinct()


def port_voyages(reports: DataFrame, ports: DataFrame, max_knots: float = 60.0) -> DataFrame:
    """One row per voyage: the last stop in one port followed by the first in another.

    Voyages that take no time or need more than ``max_knots`` between the port centres are position
    errors and left out.
    """
    steps = with_previous(port_stops(reports, ports), ("ts", "port_id", "center_lat", "center_lon"))
    hours = (F.unix_seconds("ts") - F.unix_seconds("prev_ts")) / F.lit(3600.0)
    km = haversine_km("prev_center_lat", "prev_center_lon", "center_lat", "center_lon")
    sailed = steps.where((F.col("prev_port_id") != F.col("port_id")) & (hours > 0)).where(km <= hours * F.lit(max_knots * NM_KM))
    return sailed.select(
        "mmsi", F.col("prev_port_id").alias("from_port_id"), F.col("port_id").alias("to_port_id"), F.col("prev_ts").alias("departed"), F.col("ts").alias("arrived")
    )
