"""Analyst labels of vessel pairs: conflicts and agreement with the detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unordered_pairs(labels: DataFrame) -> DataFrame:
    """Labels with the pair as (mmsi_lo, mmsi_hi), so (a, b) and (b, a) are the same pair."""
    return labels.withColumn("mmsi_lo", F.least("mmsi_a", "mmsi_b")).withColumn(
        "mmsi_hi", F.greatest("mmsi_a", "mmsi_b")
    )


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Pairs labelled with more than one distinct label text: the sorted labels and all rows."""
    grouped = unordered_pairs(labels).groupBy("mmsi_lo", "mmsi_hi").agg(
        F.array_sort(F.collect_set("label")).alias("labels"), F.count(F.lit(1)).alias("label_rows")
    )
    return grouped.where(F.size("labels") > 1)


def detector_label_agreement(labels: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Per label text: distinct labelled pairs, how many of them are qualifying encounters,
    and the share."""
    pairs = unordered_pairs(labels).select("mmsi_lo", "mmsi_hi", "label").distinct()
    found = qualifying.select(
        F.col("mmsi_a").alias("mmsi_lo"), F.col("mmsi_b").alias("mmsi_hi"), F.lit(True).alias("_hit")
    )
    joined = pairs.join(found, ["mmsi_lo", "mmsi_hi"], "left")
    return joined.groupBy("label").agg(
        F.count(F.lit(1)).alias("labelled_pairs"), F.count("_hit").alias("detected_pairs")
    ).withColumn("detected_share", F.col("detected_pairs") / F.col("labelled_pairs"))
