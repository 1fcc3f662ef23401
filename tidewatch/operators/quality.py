"""Feed quality: per-file fault counts of the raw report table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.timeutil import parse_report_time, utc_day


def file_quality_summary(raw: DataFrame) -> DataFrame:
    """Per source file: rows, unparseable times, missing identity, bad positions, late reports
    (parsed UTC date before the date in the file name) and exact repeats (all columns equal,
    nulls equal).

    Repeats are counted as rows minus distinct rows. Rows are told apart by a 128-bit fingerprint of
    all columns, so only that is shuffled; it is reduced first where a row is copied within a task.
    """
    ts = parse_report_time("ts_text")
    file_day = F.to_date(F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    lat, lon = F.col("latitude"), F.col("longitude")
    bad_position = (
        lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
        | (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)
    )
    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ts.isNull()).alias("bad_time"),
        F.count_if(F.col("mmsi").isNull()).alias("null_mmsi"),
        F.count_if(bad_position).alias("bad_position"),
        F.count_if(ts.isNotNull() & (utc_day(ts) < file_day)).alias("late_rows"),
    )
    # The hash passes over nulls, so where they are goes in as well.
    values = [F.concat_ws("", *[F.col(c).isNull().cast("int") for c in raw.columns]), *raw.columns]
    prints = raw.select("source_file", F.xxhash64(*values).alias("_h1"), F.xxhash64(F.lit("second"), *values).alias("_h2"))
    distinct_rows = prints.distinct().groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_distinct")
    )
    return per_file.join(distinct_rows, "source_file").select(
        "source_file", "rows", "bad_time", "null_mmsi", "bad_position", "late_rows",
        (F.col("rows") - F.col("_distinct")).alias("duplicate_rows"),
    )
