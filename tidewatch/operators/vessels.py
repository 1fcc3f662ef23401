"""Per-station descriptions: most frequent names and types, activity, identity ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(df: DataFrame, key: str, value: str, count_name: str = "n") -> DataFrame:
    """Per ``key``, the most frequent non-null ``value`` and its count; ties go to the smallest
    value in code-point order.

    Two partial aggregates (count per key and value, then the best per key), so a station with a
    huge share of rows is reduced on the map side instead of being gathered in one task.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(key).agg(F.min(F.struct((-F.col("_n")).alias("neg"), F.col(value).alias("v"))).alias("_b"))
    return best.select(key, F.col("_b.v").alias(value), (-F.col("_b.neg")).alias(count_name))


def vessel_names(reports: DataFrame) -> DataFrame:
    """The name each vessel reports most often (exact text), with how many rows carry it."""
    return most_frequent(reports, "mmsi", "name", "name_reports")


def vessel_profile(positions: DataFrame) -> DataFrame:
    """One row per station: reports, first and last parsed time, most common name, ship type and
    class, and the number of distinct names."""
    keyed = positions.where(F.col("mmsi").isNotNull())
    base = keyed.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct("name").alias("distinct_names"),
    )
    out = base
    for column in ("name", "ship_type", "mobile_type"):
        out = out.join(most_frequent(keyed, "mmsi", column).drop("n"), "mmsi", "left")
    return out.select(
        "mmsi", "reports", "first_ts", "last_ts", "name", "ship_type", "mobile_type", "distinct_names"
    )


def station_kind_mix(reports: DataFrame, station_ranges: DataFrame) -> DataFrame:
    """Reports and distinct stations per station kind, by MMSI range ('unassigned' if none).

    Reports are counted per station first, so only one row per station meets the range table.
    """
    ranges = station_ranges.select("station_kind", "first_mmsi", "last_mmsi")
    stations = reports.where(F.col("mmsi").isNotNull()).groupBy("mmsi").agg(F.count(F.lit(1)).alias("_n"))
    per_station = stations.join(
        ranges, (stations.mmsi >= ranges.first_mmsi) & (stations.mmsi <= ranges.last_mmsi), "left"
    ).select("mmsi", "_n", F.coalesce("station_kind", F.lit("unassigned")).alias("station_kind"))
    return per_station.groupBy("station_kind").agg(
        F.sum("_n").cast("bigint").alias("reports"), F.count(F.lit(1)).alias("stations")
    )
