"""Sessions and gaps in per-key time series without gathering a key's history in one task.

A session is a maximal run of rows whose consecutive times are at most ``gap_seconds`` apart.
Level 1 finds session pieces inside each (key, day); level 2 merges pieces across day
boundaries on the piece table, which has at most a few rows per key and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_pieces(df: DataFrame, keys, ts: str = "ts", gap_seconds: int = 1800,
                   bucket_seconds: int = 86400) -> DataFrame:
    keys = list(keys)
    bucketed = df.select(*keys, ts).withColumn(
        "_bucket", F.floor(F.unix_seconds(ts) / F.lit(bucket_seconds)).cast("bigint")
    )
    w = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    gap = F.unix_seconds(ts) - F.unix_seconds(F.lag(ts).over(w))
    flagged = bucketed.withColumn("_new", F.when(gap.isNull() | (gap > gap_seconds), 1).otherwise(0))
    numbered = flagged.withColumn(
        "_piece", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*keys, "_bucket", "_piece").agg(
        F.min(ts).alias("start"), F.max(ts).alias("end"), F.count(F.lit(1)).alias("rows")
    ).drop("_bucket", "_piece")


def _merge_flags(pieces: DataFrame, keys, gap_seconds: int) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("start")
    prev_end = F.lag("end").over(w)
    gap = F.unix_seconds("start") - F.unix_seconds(prev_end)
    return pieces.withColumn("prev_end", prev_end).withColumn(
        "_new", F.when(gap.isNull() | (gap > gap_seconds), 1).otherwise(0)
    )


def sessions(df: DataFrame, keys, ts: str = "ts", gap_seconds: int = 1800,
             bucket_seconds: int = 86400) -> DataFrame:
    """One row per session: keys, start, end (first and last ts) and rows (repeats counted)."""
    keys = list(keys)
    pieces = _merge_flags(session_pieces(df, keys, ts, gap_seconds, bucket_seconds), keys, gap_seconds)
    w = Window.partitionBy(*keys).orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = pieces.withColumn("_session", F.sum("_new").over(w))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("rows").cast("bigint").alias("rows")
    ).drop("_session")


def gaps(df: DataFrame, keys, ts: str = "ts", gap_seconds: int = 600,
         bucket_seconds: int = 86400) -> DataFrame:
    """One row per silence longer than ``gap_seconds``: keys, gap_start, gap_end."""
    keys = list(keys)
    pieces = _merge_flags(session_pieces(df, keys, ts, gap_seconds, bucket_seconds), keys, gap_seconds)
    return pieces.where((F.col("_new") == 1) & F.col("prev_end").isNotNull()).select(
        *keys, F.col("prev_end").alias("gap_start"), F.col("start").alias("gap_end")
    )
