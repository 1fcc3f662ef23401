"""Jobs end to end: outputs written and replaced, incremental merge equal to a full run, plans."""

import glob
import os

import pandas as pd
from tidewatch.operators import tracks
from tidewatch.plans import encounters, incremental, jobs
from tidewatch.plans.positions import load_clean_positions


def test_detect_writes_and_replaces_outputs(spark, sf0001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf0001, "ais_messages.parquet"))
    out = str(tmp_path / "out")
    for _ in range(2):
        result = jobs.detect(spark, raw, out).collect()
    assert len(result) == 1
    expected = encounters.detect_collision(spark, sf0001).collect()[0]
    assert (result[0].mmsi_a, result[0].mmsi_b) == (expected.mmsi_a, expected.mmsi_b)
    tracks = glob.glob(os.path.join(out, "tracks", "mmsi=*", "*.csv"))
    assert len(tracks) == 2
    for path in tracks:
        lines = open(path, encoding="utf-8").read().splitlines()
        assert lines[0] == "ts,lat,lon,sog"
        assert lines[1:] == sorted(lines[1:])
    record = "".join(open(p, encoding="utf-8").read() for p in glob.glob(os.path.join(out, "result", "*.txt")))
    assert record.count(" m apart, close for ") == 1
    assert len(spark.read.parquet(os.path.join(out, "result_table")).collect()) == 1


def test_detect_with_nothing_qualifying_is_empty(spark, sf0001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf0001, "ais_messages.parquet")).limit(0)
    assert jobs.detect(spark, raw, str(tmp_path / "out")).count() == 0


def test_several_encounters_have_tracks_of_their_own(spark, tmp_path):
    from pyspark.sql import functions as F

    from tidewatch.sources import sinks

    # Vessel 1 meets 2 and 3 within the same minutes.
    rows = spark.sql("""
        SELECT 1L AS mmsi_a, b AS mmsi_b, m AS mmsi, timestamp_seconds(60 * t) AS ts, 55D AS lat, 14D AS lon, 9D AS sog
        FROM (SELECT explode(array(2L, 3L)) AS b) LATERAL VIEW explode(array(1L, b)) AS m LATERAL VIEW explode(sequence(0, 4)) AS t""")
    sinks.write_tracks(rows, str(tmp_path / "tracks"), by_encounter=True)
    written = spark.read.option("header", True).csv(str(tmp_path / "tracks"))
    counts = written.groupBy("encounter", "mmsi").agg(F.count_distinct("ts").alias("times"), F.count("ts").alias("rows")).collect()
    assert {(r.encounter, r.mmsi): (r.times, r.rows) for r in counts} == {("1-2", 1): (5, 5), ("1-2", 2): (5, 5), ("1-3", 1): (5, 5), ("1-3", 3): (5, 5)}


def test_report_job_writes_all_ranked_encounters(spark, sf0001, tmp_path):
    from tidewatch.plans.reports import all_encounters_report

    raw = spark.read.parquet(os.path.join(sf0001, "ais_messages.parquet"))
    written = [tuple(r) for r in jobs.report(spark, raw, str(tmp_path)).orderBy("rank").collect()]
    assert written and written == [tuple(r) for r in all_encounters_report(spark, sf0001).orderBy("rank").collect()]


def test_detection_plan_has_no_cartesian_product_or_python(spark, sf0001):
    plan = encounters.load_qualifying(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Generate explode" in plan
    clean_plan = load_clean_positions(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude)" in clean_plan
    assert "ReadSchema: struct<ts_text:string,mobile_type:string,mmsi:bigint,latitude:double" in clean_plan


def test_time_text_does_not_depend_on_the_session_zone(spark):
    from tidewatch.functions.timeutil import utc_text

    # 02:30 does not exist in Copenhagen on this day.
    rows = spark.range(1).selectExpr("timestamp_seconds(1616898600) as ts")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Copenhagen")
    try:
        assert rows.select(utc_text("ts")).first()[0] == "2021-03-28 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
