"""Batch jobs with input and output paths: detection, cleaning, ingest and the encounter table.

Outputs are overwritten, so re-running a job replaces what an earlier run wrote. Times are
parsed and written in UTC whatever the session zone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.config import DEFAULT, Settings
from tidewatch.operators import encounters as enc
from tidewatch.operators import filters as flt
from tidewatch.operators import proximity as prox
from tidewatch.operators import reports, tracks
from tidewatch.operators.vessels import vessel_names
from tidewatch.plans.encounters import DETECT_COLUMNS, approach_for, top_vessels, with_names
from tidewatch.plans.feed import positions_of_period, read_ingested, write_ingest
from tidewatch.plans.positions import count_row_filters, stage_counts_frame
from tidewatch.plans.reports import ranked_encounters, with_approach
from tidewatch.plans.session import checkpoint
from tidewatch.sources import sinks
from tidewatch.sources.feed import drop_malformed, read_feed_files
from tidewatch.sources.tables import REPORT_COLUMNS


# A cell-minute with more reports than this is joined by several tasks (salted).
HOT_CELL_ROWS = 20_000


def read_reports(spark: SparkSession, path: str, fmt: str = "csv", settings: Settings = DEFAULT) -> DataFrame:
    """Reports from daily CSV files (malformed lines dropped), a Parquet report table, or the typed
    position table that an ingest wrote (``positions``; only the days of the study period)."""
    if fmt == "csv":
        return drop_malformed(read_feed_files(spark, path))
    if fmt == "positions":
        return positions_of_period(read_ingested(spark, path), settings.area)
    return spark.read.parquet(path)


def positions_from(reports_table: DataFrame) -> DataFrame:
    """The columns that the detection uses, whether the reports are raw or typed already."""
    if "ts" in reports_table.columns:
        return reports_table.select(*flt.POSITION_COLUMNS)
    return flt.normalize_positions(reports_table.select(*REPORT_COLUMNS))


def detect(spark: SparkSession, raw: DataFrame, output_dir: str, k: int = 1,
           settings: Settings = DEFAULT) -> DataFrame:
    """The detection job: writes the result table and record, both tracks as CSV, the map data
    as GeoJSON lines and the stage counts under ``output_dir``; returns the result table.

    The reports are read once. With no qualifying encounter the outputs are written empty; nothing fails.
    """
    moving, counted = count_row_filters(positions_from(raw), settings)
    clean = checkpoint(tracks.drop_position_jumps(moving, settings.filters))
    close = checkpoint(prox.close_pairs(clean, settings.detection, settings.area, hot_cell_rows=HOT_CELL_ROWS))
    qualifying = enc.qualifying_encounters(enc.encounter_summary(enc.pair_minutes(close)), settings.detection)
    top = checkpoint(enc.closest_encounters(qualifying, k))
    vessels = top_vessels(top)
    names = checkpoint(vessel_names(moving.where(F.col("mmsi").isin(vessels))))
    joined = with_names(top.join(approach_for(close, top), list(enc.PAIR_KEY)), names)
    result = checkpoint(joined.select("rank", *DETECT_COLUMNS))
    tracks_of_top = clean.where(F.col("mmsi").isin(vessels))
    trajectory = reports.trajectory_window(result, tracks_of_top, settings.detection.trajectory_minutes)

    result.write.mode("overwrite").parquet(os.path.join(output_dir, "result_table"))
    sinks.write_report(result, os.path.join(output_dir, "result"))
    sinks.write_tracks(trajectory, os.path.join(output_dir, "tracks"), by_encounter=k > 1)
    sinks.write_geometry(
        reports.encounter_geometry(result, trajectory, names), os.path.join(output_dir, "map")
    )
    stage_counts_frame(counted, clean, close).write.mode("overwrite").parquet(
        os.path.join(output_dir, "stage_counts")
    )
    return result


def report(spark: SparkSession, raw: DataFrame, output_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Write every qualifying encounter, ranked by distance, as the Parquet table ``encounters``."""
    moving = checkpoint(flt.moving_vessel_reports(positions_from(raw), settings.area, settings.filters))
    clean = checkpoint(tracks.drop_position_jumps(moving, settings.filters))
    close = prox.close_pairs(clean, settings.detection, settings.area, hot_cell_rows=HOT_CELL_ROWS)
    path = os.path.join(output_dir, "encounters")
    ranked_encounters(with_approach(close, settings), moving).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clean(spark: SparkSession, raw: DataFrame, output_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Write the clean position table and the stage counts; return the counts."""
    moving, counted = count_row_filters(positions_from(raw), settings)
    cleaned = tracks.drop_position_jumps(moving, settings.filters)
    cleaned.write.mode("overwrite").parquet(os.path.join(output_dir, "clean_positions"))
    stored = spark.read.parquet(os.path.join(output_dir, "clean_positions"))
    close = prox.close_pairs(stored, settings.detection, settings.area)
    counts = stage_counts_frame(counted, stored, close)
    counts.write.mode("overwrite").parquet(os.path.join(output_dir, "stage_counts"))
    return spark.read.parquet(os.path.join(output_dir, "stage_counts"))


def ingest(spark: SparkSession, lines: DataFrame, output_dir: str) -> None:
    """Typed position table partitioned by day plus quarantined lines, under ``output_dir``."""
    write_ingest(lines, os.path.join(output_dir, "positions"), os.path.join(output_dir, "quarantine"))


def detect_from_daily_files(spark: SparkSession, input_dir: str, output_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """From a folder of daily CSV files to the ranked table of all qualifying encounters, in one flow.

    Writes ``positions`` and ``quarantine`` (see ``ingest``), then ``encounters``, detected from the typed
    positions of the days in the study period. Running it again replaces what the same files gave.
    """
    ingest(spark, read_feed_files(spark, input_dir), output_dir)
    return report(spark, read_reports(spark, os.path.join(output_dir, "positions"), "positions", settings), output_dir, settings)
