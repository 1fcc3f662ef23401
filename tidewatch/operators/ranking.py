"""Dense 1..n numbering of a whole table in a given order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Here the table is
range-partitioned by the order (Spark samples the bounds), checkpointed so partition ids are
fixed, numbered within each partition, and shifted by the sizes of the partitions before it
(one small row per partition, broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.plans.session import checkpoint


def global_rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """``df`` with ``name`` = 1 + number of rows before it in ``order`` (order must be total)."""
    ranged = checkpoint(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn("_pos", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = local.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_pos")).cast("int")
    )
    return ranked.drop("_part", "_pos", "_offset")
