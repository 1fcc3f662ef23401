"""Connected groups of vessels linked by encounters (convoys, multi-vessel operations)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.components import connected_components


def encounter_groups(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected graph mmsi_a - mmsi_b: each vessel with the
    smallest MMSI of its component (group_id) and the component's size."""
    groups = connected_components(edges, "mmsi_a", "mmsi_b").select(
        F.col("node").alias("mmsi"), F.col("component").alias("group_id")
    )
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("mmsi", "group_id", "group_size")
