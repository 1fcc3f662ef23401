"""Named Parquet tables in a data folder, read with only the columns a job asks for."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The raw report columns the detection keeps, by their table names.
REPORT_COLUMNS = (
    "ts_text", "mobile_type", "mmsi", "latitude", "longitude", "nav_status", "sog", "name",
    "ship_type", "imo",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read one table; selecting columns here lets Parquet prune everything else at the scan."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def ais_messages(spark: SparkSession, data_dir: str, columns=REPORT_COLUMNS) -> DataFrame:
    return read_table(spark, data_dir, "ais_messages", columns)
