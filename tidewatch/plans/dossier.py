"""Case files: every encounter with all evidence of a real collision, the most suspicious first."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.config import DEFAULT, Settings
from tidewatch.functions.timeutil import parse_report_time
from tidewatch.operators import encounters as enc
from tidewatch.operators import filters as flt
from tidewatch.operators import hulls, reports, risk, situations, tracks
from tidewatch.operators import proximity as prox
from tidewatch.operators.cpa import interpolated_closest_approach
from tidewatch.operators.ranking import global_rank
from tidewatch.operators.vessels import vessel_names
from tidewatch.plans.encounters import with_names
from tidewatch.plans.session import checkpoint, store
from tidewatch.sources import sinks
from tidewatch.sources.tables import REPORT_COLUMNS, ais_messages, read_table

#: Besides the columns of the detection: course, heading and where the antenna stands on the ship.
EVIDENCE_COLUMNS = (*REPORT_COLUMNS, "cog", "heading", "length", "width", "a", "b", "c", "d")
CASE_COLUMNS = (
    "rank", "mmsi_a", "name_a", "mmsi_b", "name_b", "event_ts", "min_dist_m", "close_minutes", "cpa_m", "hull_gap_m", "one_sided_silence",
    "situation", "give_way", "port_name",
)


def moving_with_course(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Reports of moving vessels with their course over ground."""
    positions = flt.normalize_positions(raw, keep=("cog",)).select(*flt.POSITION_COLUMNS, "cog")
    return flt.moving_vessel_reports(positions, settings.area, settings.filters)


def case_files(raw: DataFrame, ports: DataFrame, settings: Settings = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """The ranked cases, and the clean positions that they were found in.

    Encounters after which one vessel fell silent come first, then those whose hulls came nearest. The
    detection runs once; each piece of evidence then looks only at reports around the encounters.
    """
    pair = list(enc.PAIR_KEY)
    moving = store(moving_with_course(raw, settings))
    clean = store(tracks.drop_position_jumps(moving, settings.filters).select(*prox.PAIR_SIDE_COLUMNS, "cog"))
    minutes = store(enc.pair_minutes(prox.close_pairs(clean, settings.detection, settings.area), nearest=True))
    found = checkpoint(enc.qualifying_with_approach(minutes, settings.detection))
    qualifying = found.select(*enc.SUMMARY_COLUMNS)

    vessels = found.select(F.explode(F.array(*pair)).alias("mmsi")).distinct()
    timed = raw.select("mmsi", parse_report_time("ts_text").alias("ts"), "heading", "length", "width", *"abcd").where("ts is not null")
    heard = store(timed.join(vessels, "mmsi", "left_semi"))
    evidence = [
        interpolated_closest_approach(qualifying, minutes, clean).select(*pair, "cpa_m"),
        hulls.hull_clearance(qualifying, minutes, clean, heard),
        reports.reports_after(found, heard).select(*pair, "one_sided_silence"),
        situations.encounter_situations(found, clean),
        risk.harbour_encounters(found, ports).select(*pair, "port_name"),
    ]
    cases = with_names(found, vessel_names(moving.join(vessels, "mmsi", "left_semi")))
    for piece in evidence:
        cases = cases.join(checkpoint(piece), pair, "left")
    order = [F.col("one_sided_silence").desc(), F.col("hull_gap_m").asc_nulls_last(), F.col("min_dist_m"), F.col("mmsi_a"), F.col("mmsi_b")]
    return global_rank(cases, order).select(*CASE_COLUMNS), clean


def collision_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    """One case file per encounter, ranked by the evidence of a collision."""
    return case_files(ais_messages(spark, data_dir, EVIDENCE_COLUMNS), read_table(spark, data_dir, "ports"))[0]


def write_dossier(spark: SparkSession, raw: DataFrame, ports: DataFrame, output_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Write the ranked ``cases`` as Parquet and both tracks around every encounter as CSV (``case_tracks``),
    in place of what an earlier run wrote."""
    cases, clean = case_files(raw, ports, settings)
    path = os.path.join(output_dir, "cases")
    cases.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    around = reports.trajectory_window(written, clean, settings.detection.trajectory_minutes)
    sinks.write_tracks(around, os.path.join(output_dir, "case_tracks"), by_encounter=True)
    return written
