"""The distance join: pairs of reports from two vessels in the same clock minute and close in space.

Spark has no spatial join, so the distance join is written as an equi-join on a space-time grid
key (minute, lat cell, lon cell) plus a residual distance predicate. One side is expanded to its
neighbouring cells with ``explode`` over a literal array (a generator, no nested-loop join), so a
pair straddling a cell edge is still found, exactly once. Only the five needed columns of each
report go through the shuffle.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.config import EARTH_RADIUS_KM, Detection, StudyArea
from tidewatch.functions.geo import grid_index, haversine_km, neighbour_reach
from tidewatch.functions.timeutil import epoch_minute

PAIR_SIDE_COLUMNS = ("mmsi", "ts", "lat", "lon", "sog")
# Least cell size of the close-pair join. A report is offered to every cell that a partner can be in:
# 4.9 cells of 0.01 degrees on average, but 1.7 of 0.04.
JOIN_CELL_DEG = 0.04


def spacetime_cells(clean: DataFrame, detection: Detection = Detection(), by=()) -> DataFrame:
    """Each report with its clock minute and grid cell, the keys of the proximity join.
    ``by`` names extra key columns (such as an area id) carried along."""
    return clean.select(
        *by,
        "mmsi", "ts", "lat", "lon", "sog",
        epoch_minute("ts", detection.bucket_seconds).alias("t_min"),
        grid_index("lat", detection.cell_deg).alias("cell_lat"),
        grid_index("lon", detection.cell_deg).alias("cell_lon"),
    )


def weighted_cells(clean: DataFrame, detection: Detection = Detection(), by=()) -> DataFrame:
    """``spacetime_cells`` with exact repeats collapsed: one row per distinct (mmsi, ts, lat,
    lon, sog) with its number of ``copies``.

    A report heard many times would otherwise meet every copy of its partner in the self-join
    (copies times copies rows); collapsing first is a partial aggregate on the map side, and the
    pair weight copies_a * copies_b keeps every count and mean exactly as with the repeats.
    """
    distinct = clean.groupBy(*by, *PAIR_SIDE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return distinct.select(
        *by, *PAIR_SIDE_COLUMNS, "copies",
        epoch_minute("ts", detection.bucket_seconds).alias("t_min"),
        grid_index("lat", detection.cell_deg).alias("cell_lat"),
        grid_index("lon", detection.cell_deg).alias("cell_lon"),
    )


def _side_columns(cells: DataFrame) -> tuple[str, ...]:
    return (*PAIR_SIDE_COLUMNS, "copies") if "copies" in cells.columns else PAIR_SIDE_COLUMNS


def _side(cells: DataFrame, suffix: str) -> list:
    return [F.col(c).alias(f"{c}_{suffix}") for c in _side_columns(cells)]


def _cell_gap_bound_m(cell_deg: float, close_m: float) -> Column:
    """Lower bound, in metres, of the great-circle distance from a b report (lat_b, lon_b, in
    cell cell_lat/cell_lon) to any point of the neighbour cell (cell + offset _o).

    Latitude: a path between two latitudes is at least as long as the meridian arc between them.
    Longitude: 2R cos(phi_max) sin(dlon/2) bounds the distance from below, with phi_max the
    largest latitude a partner within ``close_m`` can have.
    """
    r_m = EARTH_RADIUS_KM * 1000.0
    c = f"CAST({float(cell_deg)!r} AS DOUBLE)"
    reach_deg = math.degrees(close_m / r_m) + cell_deg
    lo_lat = f"((cell_lat + _o.dlat) * {c})"
    lo_lon = f"((cell_lon + _o.dlon) * {c})"
    gap_lat = f"greatest(0.0D, {lo_lat} - lat_b, lat_b - ({lo_lat} + {c}))"
    gap_lon = f"greatest(0.0D, {lo_lon} - lon_b, lon_b - ({lo_lon} + {c}))"
    phi_max = f"radians(least(90.0D, abs(lat_b) + CAST({reach_deg!r} AS DOUBLE)))"
    return F.expr(
        f"greatest(CAST({r_m!r} AS DOUBLE) * radians({gap_lat}),"
        f" CAST({2 * r_m!r} AS DOUBLE) * cos({phi_max}) * sin(radians({gap_lon}) / 2))"
    )


def neighbour_offsets(lat_reach: int = 1, lon_reach: int = 1):
    """Literal array of (dlat, dlon) cell offsets around a cell, the cell itself included."""
    items = ", ".join(
        f"named_struct('dlat', CAST({i} AS BIGINT), 'dlon', CAST({j} AS BIGINT))"
        for i in range(-lat_reach, lat_reach + 1)
        for j in range(-lon_reach, lon_reach + 1)
    )
    return F.expr(f"array({items})")


def neighbour_cells(cells: DataFrame, lat_reach: int = 1, lon_reach: int = 1) -> DataFrame:
    """Each report repeated for its own cell and each neighbouring cell (9 rows at reach 1), by a
    generator over a literal array: no join, no broadcast, nothing shuffled. The cell columns
    name the cell the copy is offered to."""
    return cells.select(
        "mmsi", "ts", "lat", "lon", "sog", "t_min",
        F.explode(neighbour_offsets(lat_reach, lon_reach)).alias("_o"), "cell_lat", "cell_lon",
    ).select(
        "mmsi", "ts", "lat", "lon", "sog", "t_min",
        (F.col("cell_lat") + F.col("_o.dlat")).alias("cell_lat"),
        (F.col("cell_lon") + F.col("_o.dlon")).alias("cell_lon"),
    )


def _wrapped(cell_lon, around: int | None):
    return F.pmod(cell_lon, F.lit(around)) if around else cell_lon


def lon_cells_around(cell_deg: float) -> int | None:
    """Number of longitude cells around the globe when ``cell_deg`` divides 360, else None."""
    n = round(360.0 / cell_deg)
    return n if abs(n * cell_deg - 360.0) < 1e-9 and n > 2 else None


def hot_cells(cells: DataFrame, min_rows: int, by=()) -> DataFrame:
    """Cell-minutes holding more than ``min_rows`` reports, from one partial aggregate over the
    cells. The limit does not depend on the size of the input."""
    keys = [*by, "t_min", "cell_lat", "cell_lon"]
    counts = cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > min_rows).select(*keys, F.lit(True).alias("_hot"))


def candidate_pairs(cells: DataFrame, lat_reach: int = 1, lon_reach: int = 1, by=(),
                    prune_beyond_m: float | None = None, cell_deg: float = 0.01,
                    wrap_lon: bool = False, hot: DataFrame | None = None, salt: int = 16) -> DataFrame:
    """All pairs of reports of two vessels (mmsi_a < mmsi_b) in the same minute whose cells are
    at most ``lat_reach``/``lon_reach`` apart. t_min and the cells are those of side a.

    Repeated input rows give repeated pairs; a vessel never pairs with itself. With
    ``prune_beyond_m``, a b report is only offered to neighbour cells that could hold a partner
    nearer than that distance, which leaves about half of the nine copies at the defaults and
    shrinks the shuffle accordingly; no pair under that distance is lost. With ``wrap_lon``
    the longitude cells wrap around the globe, so cells either side of 180 degrees neighbour.

    ``hot`` (from ``hot_cells``) names cell-minutes too big for one task: their a reports are
    spread over ``salt`` sub-keys by a hash and their b copies repeated once per sub-key, so
    each pair still meets exactly once but a hot cell is joined by ``salt`` tasks.
    """
    around = lon_cells_around(cell_deg) if wrap_lon else None
    offsets = neighbour_offsets(lat_reach, lon_reach)
    a = cells.select(*by, "t_min", "cell_lat", "cell_lon", *_side(cells, "a"))
    b = cells.select(
        *by,
        "t_min",
        *_side(cells, "b"),
        F.explode(offsets).alias("_o"),
        "cell_lat",
        "cell_lon",
    )
    if prune_beyond_m is not None:
        b = b.where(_cell_gap_bound_m(cell_deg, prune_beyond_m) <= F.lit(prune_beyond_m + 1.0))
    b_lon = F.col("cell_lon") + F.col("_o.dlon")
    side_cols = _side_columns(cells)
    b = b.select(
        *by,
        "t_min",
        (F.col("cell_lat") + F.col("_o.dlat")).alias("cell_lat"),
        (F.pmod(b_lon, F.lit(around)) if around else b_lon).alias("cell_lon"),
        *[f"{c}_b" for c in side_cols],
    )
    if hot is not None:
        key = [*by, "t_min", "cell_lat", "cell_lon"]
        marks = hot.withColumn("cell_lon", _wrapped(F.col("cell_lon"), around))
        spread = F.pmod(F.xxhash64("mmsi_a", "ts_a", "lat_a", "lon_a"), F.lit(salt))
        a = a.withColumn("_wrapped_lon", F.pmod("cell_lon", F.lit(around)) if around else F.col("cell_lon"))
        a = a.join(marks.withColumnRenamed("cell_lon", "_wrapped_lon"),
                   [*by, "t_min", "cell_lat", "_wrapped_lon"], "left").withColumn(
            "_salt", F.when(F.col("_hot"), spread).otherwise(F.lit(0))
        ).drop("_hot", "_wrapped_lon")
        b = b.join(marks, key, "left").withColumn(
            "_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt - 1))).otherwise(F.array(F.lit(0))))
        ).drop("_hot")
    a_lon = F.pmod(a.cell_lon, F.lit(around)) if around else a.cell_lon
    cond = (
        (a.t_min == b.t_min)
        & (a.cell_lat == b.cell_lat)
        & (a_lon == b.cell_lon)
        & (a.mmsi_a < b.mmsi_b)
    )
    if hot is not None:
        cond = cond & (a["_salt"] == b["_salt"])
    for c in by:
        cond = cond & (a[c] == b[c])
    joined = a.join(b, cond, "inner")
    out = joined.select(
        *[a[c] for c in by],
        a.t_min, a.cell_lat, a.cell_lon,
        *[f"{c}_a" for c in PAIR_SIDE_COLUMNS],
        *[f"{c}_b" for c in PAIR_SIDE_COLUMNS],
        *([(F.col("copies_a") * F.col("copies_b")).alias("weight")] if "copies" in side_cols else []),
    )
    return out


def with_pair_distance(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("dist_m", haversine_km("lat_a", "lon_a", "lat_b", "lon_b") * F.lit(1000.0))


def proximity_join(
    cells: DataFrame,
    detection: Detection = Detection(),
    area: StudyArea | None = StudyArea(),
    by=(),
    max_abs_lat: float | None = None,
    hot_cell_rows: int | None = None,
) -> DataFrame:
    """Close pairs: candidate pairs with their distance, keeping dist_m < close_m (strict).

    The neighbour reach is derived from the threshold, the cell size and the highest latitude
    of the area's box, so no close pair is hidden by the grid; at the defaults it is one cell.
    """
    if max_abs_lat is None and area is not None:
        max_abs_lat = max(abs(area.lat_min), abs(area.lat_max))
    if max_abs_lat is None:
        raise ValueError("give an area or max_abs_lat: the grid's reach depends on the highest latitude")
    lat_reach, lon_reach = neighbour_reach(detection.close_m, detection.cell_deg, max_abs_lat)
    hot = hot_cells(cells, hot_cell_rows, by=by) if hot_cell_rows else None
    pairs = with_pair_distance(
        candidate_pairs(cells, lat_reach, lon_reach, by, prune_beyond_m=detection.close_m,
                        cell_deg=detection.cell_deg, wrap_lon=True, hot=hot)
    )
    return pairs.where(F.col("dist_m") < F.lit(float(detection.close_m)))


def close_pairs(
    clean: DataFrame,
    detection: Detection = Detection(),
    area: StudyArea | None = StudyArea(),
    by=(),
    max_abs_lat: float | None = None,
    hot_cell_rows: int | None = None,
) -> DataFrame:
    """Close pairs of distinct reports with a ``weight`` (how many repeated pair rows each
    stands for), the input of the encounter aggregates; see ``weighted_cells``. With
    ``hot_cell_rows``, cell-minutes above that size are salted (see ``candidate_pairs``); this
    costs one extra aggregate pass, so it suits a materialized input. The pairs have no cell columns."""
    coarse = replace(detection, cell_deg=max(detection.cell_deg, JOIN_CELL_DEG))
    cells = weighted_cells(clean, coarse, by)
    return proximity_join(cells, coarse, area, by, max_abs_lat, hot_cell_rows).drop("cell_lat", "cell_lon")


def time_tolerant_proximity(clean: DataFrame, detection: Detection = Detection(), max_dt_s: int = 60,
                            area: StudyArea = StudyArea()) -> DataFrame:
    """Close pairs without clock-minute edges: |ts_b - ts_a| <= max_dt_s and dist_m < close_m.

    Same grid join, but each b report is also offered to the neighbouring time buckets, so two
    reports seconds apart across a minute boundary still meet. Each pair appears once because
    side a keeps its own single bucket.
    """
    max_abs_lat = max(abs(area.lat_min), abs(area.lat_max))
    lat_reach, lon_reach = neighbour_reach(detection.close_m, detection.cell_deg, max_abs_lat)
    span = -(-max_dt_s // detection.bucket_seconds)
    around = lon_cells_around(detection.cell_deg)
    cells = spacetime_cells(clean, detection)
    items = ", ".join(
        f"named_struct('dt', CAST({k} AS BIGINT), 'dlat', CAST({i} AS BIGINT), 'dlon', CAST({j} AS BIGINT))"
        for k in range(-span, span + 1)
        for i in range(-lat_reach, lat_reach + 1)
        for j in range(-lon_reach, lon_reach + 1)
    )
    offsets = F.expr(f"array({items})")
    a = cells.select("t_min", "cell_lat", "cell_lon", *_side(cells, "a"))
    b = cells.select(*_side(cells, "b"), F.explode(offsets).alias("_o"), "t_min", "cell_lat", "cell_lon")
    b = b.where(_cell_gap_bound_m(detection.cell_deg, detection.close_m) <= F.lit(detection.close_m + 1.0)).select(
        (F.col("t_min") + F.col("_o.dt")).alias("t_min"),
        (F.col("cell_lat") + F.col("_o.dlat")).alias("cell_lat"),
        _wrapped(F.col("cell_lon") + F.col("_o.dlon"), around).alias("cell_lon"),
        *[f"{c}_b" for c in PAIR_SIDE_COLUMNS],
    )
    dt_s = F.unix_seconds(b.ts_b) - F.unix_seconds(a.ts_a)
    joined = a.join(
        b,
        (a.t_min == b.t_min)
        & (a.cell_lat == b.cell_lat)
        & (_wrapped(a.cell_lon, around) == b.cell_lon)
        & (a.mmsi_a < b.mmsi_b)
        & (F.abs(dt_s) <= F.lit(max_dt_s)),
        "inner",
    )
    out = joined.select(
        *[f"{c}_a" for c in PAIR_SIDE_COLUMNS],
        *[f"{c}_b" for c in PAIR_SIDE_COLUMNS],
        (F.unix_seconds("ts_b") - F.unix_seconds("ts_a")).alias("dt_s"),
    )
    out = with_pair_distance(out)
    return out.where(F.col("dist_m") < F.lit(float(detection.close_m)))
