"""Groups of vessels that stay together: convoys, escorts, fishing pairs.

In each minute, vessels linked by chains of close pairs form a party. A group is a set of vessels that
shared a party in many minutes and that no further vessel joined every time. The search starts with
single vessels and adds one vessel at a time; whoever was always there as well joins at once. A set is
followed up only where it was reached by adding its vessels in ascending order, so none is met twice and
no list of known sets is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.components import connected_components
from tidewatch.plans.session import checkpoint

_MMSI_LIMIT = 1_000_000_000
_MINUTES_A_DAY = 1440
_COMMON = "aggregate({0}, {0}[0], (x, y) -> array_intersect(x, y))"


def parties(minutes: DataFrame) -> DataFrame:
    """Vessels linked by close pairs in one minute: t_min and their numbers in ascending order."""
    ends = minutes.selectExpr(*[f"t_min * {_MMSI_LIMIT} + mmsi_{s} AS {s}" for s in "ab"])
    members = connected_components(ends).selectExpr("component", f"node div {_MMSI_LIMIT} AS t_min", f"node % {_MMSI_LIMIT} AS mmsi")
    return members.groupBy("t_min", "component").agg(F.array_sort(F.collect_set("mmsi")).alias("party")).select("t_min", "party")


def travelling_companions(minutes: DataFrame, more_than: int = 30) -> DataFrame:
    """Groups that were together in more than ``more_than`` minutes, consecutive or not.

    ``minutes`` has one row per close pair and minute (mmsi_a, mmsi_b, t_min). Returns vessels, minutes,
    first_min and last_min. Parties are compared day by day first, so no task gathers a group's whole history.
    """
    followed = checkpoint(parties(minutes).selectExpr("CAST(array() AS array<bigint>) AS vessels", "-1L AS newest", "t_min", "party"))
    key, found = ["vessels", "added"], []
    while True:
        grown = followed.selectExpr("vessels", "t_min", "party", "explode(filter(party, v -> v > newest AND NOT array_contains(vessels, v))) AS added")
        often = grown.groupBy(*key).agg(F.count(F.lit(1)).alias("minutes"), F.min("t_min").alias("first_min"), F.max("t_min").alias("last_min"))
        often = often.where(F.col("minutes") > more_than)
        grown = checkpoint(grown.join(often.select(*key), key, "left_semi"))
        daily = grown.groupBy(*key, F.expr(f"t_min div {_MINUTES_A_DAY}").alias("day")).agg(
            F.count(F.lit(1)).alias("n"), F.min("t_min").alias("first"), F.max("t_min").alias("last"), F.collect_set("party").alias("all")
        ).withColumn("all", F.expr(_COMMON.format("all")))
        sets = daily.groupBy(*key).agg(F.sum("n").alias("minutes"), F.min("first").alias("first_min"), F.max("last").alias("last_min"), F.collect_set("all").alias("all"))
        # A smaller number that joins only now was, or will be, added before this one.
        sets = checkpoint(sets.withColumn("all", F.expr(_COMMON.format("all"))).where("filter(all, v -> v < added) = filter(vessels, v -> v < added)"))
        found.append(sets.where("size(all) > 1").select(F.col("all").alias("vessels"), "minutes", "first_min", "last_min"))
        if sets.isEmpty():
            return reduce(DataFrame.unionByName, found)
        followed = grown.join(sets.select(*key, "all"), key).select(F.col("all").alias("vessels"), F.col("added").alias("newest"), "t_min", "party")
