"""The nearest other vessels of every vessel, minute by minute, however far away they are.

No fixed distance finds them: in a harbour the nearest ship is metres away, at sea many miles. So the
search starts with small grid cells and looks at a vessel's own cell and the eight around it. Whoever
has enough neighbours nearer than the edge of that block is done; only the others go on to larger
cells. Crowded waters are settled among near vessels, and few are left for the wide searches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.config import EARTH_RADIUS_KM
from tidewatch.functions.geo import haversine_km
from tidewatch.operators.tracks import with_previous

#: Cell sizes in degrees, each a divisor of 360. After the last one, all vessels of the minute are compared.
CELL_DEGREES = (0.01, 0.05, 0.25, 1.25, 7.5)
_VESSEL = ("minute_ts", "mmsi")


def minute_positions(clean: DataFrame, max_gap_s: int = 120) -> DataFrame:
    """Where each vessel was at every full minute: minute_ts, mmsi, lat, lon.

    Positions run linearly between successive report times at most ``max_gap_s`` apart; elsewhere a
    vessel has none. Of several reports at one time the last by position counts.
    """
    points = clean.groupBy("mmsi", "ts").agg(F.max(F.struct("lat", "lon")).alias("p")).select("mmsi", "ts", "p.*")
    steps = with_previous(points, keys=("mmsi",)).selectExpr(
        "mmsi", "unix_seconds(prev_ts) AS t0", "prev_lat AS lat0", "prev_lon AS lon0", "unix_seconds(ts) AS t1", "lat AS lat1", "lon AS lon1"
    )
    minutes = steps.where(f"t1 - t0 <= {max_gap_s} and ceil(t0 / 60) <= floor(t1 / 60)").selectExpr(
        "*", "explode(transform(sequence(ceil(t0 / 60), floor(t1 / 60)), m -> m * 60)) AS t"
    )
    placed = minutes.selectExpr(
        "mmsi", "t", "t0", "lat0 + (lat1 - lat0) * ((t - t0) / (t1 - t0)) AS lat", "lon0 + (lon1 - lon0) * ((t - t0) / (t1 - t0)) AS lon"
    )
    # A report at a full minute ends one step and starts the next.
    last = placed.groupBy("t", "mmsi").agg(F.max(F.struct("t0", "lat", "lon")).alias("p"))
    return last.selectExpr("timestamp_seconds(t) AS minute_ts", "mmsi", "p.lat", "p.lon")


def _ranked(searching: DataFrame, others: DataFrame, keys: list[str], k: int) -> DataFrame:
    others = others.select(*keys, F.col("mmsi").alias("neighbour_mmsi"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    pairs = searching.join(others, keys).where("mmsi <> neighbour_mmsi")
    pairs = pairs.select(*_VESSEL, "lat", "neighbour_mmsi", (haversine_km("lat", "lon", "_lat", "_lon") * 1000).alias("distance_m"))
    order = Window.partitionBy(*_VESSEL).orderBy("distance_m", "neighbour_mmsi")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_vessels(positions: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` nearest other vessels of each vessel and minute, nearest first, ties by smaller mmsi.

    ``positions`` has one row per minute_ts and mmsi with lat and lon. Returns minute_ts, mmsi, rank,
    neighbour_mmsi and distance_m; fewer than ``k`` rows where a minute has fewer other vessels.
    """
    from tidewatch.plans.session import checkpoint

    positions = checkpoint(positions.select(*_VESSEL, "lat", "lon"))
    searching, found = positions, []
    for degrees in CELL_DEGREES:
        around = round(360 / degrees)
        cells = f"floor(lat / {degrees}D) AS cell_lat", f"pmod(floor((lon + 180) / {degrees}D), {around}L) AS cell_lon"
        block = searching.selectExpr("*", *cells).selectExpr(*_VESSEL, "lat", "lon", "cell_lon", "explode(sequence(cell_lat - 1, cell_lat + 1)) AS cell_lat")
        block = block.withColumn("cell_lon", F.explode(F.expr(f"transform(array(-1L, 0L, 1L), d -> pmod(cell_lon + d, {around}L))")))
        ranked = checkpoint(_ranked(block, positions.selectExpr("*", *cells), ["minute_ts", "cell_lat", "cell_lon"], k))
        # Whatever lies outside the block is at least one cell away: the meridian there is the nearest way out.
        edge_m = F.expr(f"{EARTH_RADIUS_KM * 1000!r}D * asin(cos(radians(lat)) * sin(radians({degrees}D))) - 0.001D")
        settled = ranked.where((F.col("rank") == k) & (F.col("distance_m") < edge_m)).select(*_VESSEL)
        found.append(ranked.join(settled, list(_VESSEL), "left_semi"))
        searching = checkpoint(searching.join(settled, list(_VESSEL), "left_anti"))
        if searching.isEmpty():
            break
    else:
        found.append(_ranked(searching, positions, ["minute_ts"], k))
    return reduce(DataFrame.unionByName, found).select(*_VESSEL, "rank", "neighbour_mmsi", "distance_m")
