"""Traffic density and speed distributions over clean positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.timeutil import utc_day


def traffic_density_grid(cells: DataFrame) -> DataFrame:
    """Per UTC day and grid cell: reports (repeats counted) and distinct vessels."""
    return cells.groupBy(utc_day("ts").alias("day"), "cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("mmsi").alias("vessels")
    )


def approx_traffic_density(cells: DataFrame, log2_slots: int = 14) -> DataFrame:
    """Per grid cell over the whole period: exact reports and a HyperLogLog estimate of distinct
    vessels, whose sketches merge map-side. Cells with few vessels are counted almost exactly;
    the relative standard deviation of large ones is about 1 / sqrt(2 ** log2_slots)."""
    return cells.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("reports"),
        F.hll_sketch_estimate(F.hll_sketch_agg("mmsi", log2_slots)).cast("double").alias("vessels_est"),
    )


def approx_speed_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per declared ship type (null its own group): n and approximate 50/90/99th percentiles of
    SOG, NaN excluded. Rank error is at most n / ``accuracy``."""
    rows = clean.where(~F.isnan("sog"))
    q = F.percentile_approx("sog", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("ship_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "ship_type", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def encounter_hotspots(encounters_with_approach: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Per grid cell of the closest-approach midpoint: qualifying encounters and the least
    closest distance."""
    mid_lat = (F.col("lat_a") + F.col("lat_b")) / 2
    mid_lon = (F.col("lon_a") + F.col("lon_b")) / 2
    return encounters_with_approach.groupBy(
        F.floor(mid_lat / F.lit(cell_deg)).cast("bigint").alias("cell_lat"),
        F.floor(mid_lon / F.lit(cell_deg)).cast("bigint").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("encounters"), F.min("min_dist_m").alias("closest_m"))
