"""Great-circle distance and grid cells as Spark column expressions (JVM side, codegen-friendly)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.config import EARTH_RADIUS_KM


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_operand(c) -> str | None:
    if isinstance(c, str):
        return f"`{c}`" if "." not in c else c
    if isinstance(c, (int, float)) and not isinstance(c, bool):
        return f"CAST({float(c)!r} AS DOUBLE)"
    return None


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km on a sphere; null in, null out.

    2R * asin(sqrt(sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2))), with the differences
    taken in degrees and then converted, so results agree bit for bit with the same formula
    written in SQL. Arguments are column names, numbers or Columns; with names and numbers only,
    the expression is parsed from SQL text in one call instead of built piece by piece.
    """
    operands = [_sql_operand(c) for c in (lat1, lon1, lat2, lon2)]
    if all(o is not None for o in operands):
        a1, o1, a2, o2 = operands
        return F.expr(
            f"CAST({float(radius_km)!r} AS DOUBLE) * (2 * asin(sqrt(pow(sin(radians({a2} - {a1}) / 2), 2)"
            f" + cos(radians({a1})) * cos(radians({a2})) * pow(sin(radians({o2} - {o1}) / 2), 2))))"
        )
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlon / 2), 2
    )
    return F.lit(radius_km) * (F.lit(2) * F.asin(F.sqrt(a)))


def grid_index(coord, cell_deg: float) -> Column:
    """Cell number along one axis: floor(coord / cell_deg) in double arithmetic."""
    return F.floor(_col(coord) / F.lit(float(cell_deg))).cast("bigint")


def neighbour_reach(close_m: float, cell_deg: float, max_abs_lat: float) -> tuple[int, int]:
    """Cells to search on each side so that no pair closer than ``close_m`` is missed.

    A cell is ``cell_deg`` of latitude tall (about 111 km per degree) and ``cell_deg * cos(lat)``
    wide, so the longitude reach grows toward the poles. Returns (lat_reach, lon_reach).
    """
    km_per_deg = math.pi * EARTH_RADIUS_KM / 180.0
    cell_h_m = cell_deg * km_per_deg * 1000.0
    lat_reach = max(1, math.ceil(close_m / cell_h_m))
    cos_lat = math.cos(math.radians(min(abs(max_abs_lat), 89.999)))
    lon_reach = max(1, math.ceil(close_m / (cell_h_m * cos_lat)))
    return lat_reach, lon_reach
