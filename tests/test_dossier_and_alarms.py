"""Case files against the single queries they gather, and silence alarms with a stop between files."""

import glob
import os
from datetime import datetime, timedelta, timezone

from tests.compare import assert_same_rows, duck
from tidewatch.plans import dossier, evidence, reports
from tidewatch.streaming.silence_alarms import SILENCE_ALARMS_SQL, read_alarms, start_silence_alarms

PAIR = ["mmsi_a", "mmsi_b"]


def test_no_encounter_gives_no_case(spark, sf0001):
    raw = spark.read.parquet(os.path.join(sf0001, "ais_messages.parquet")).limit(0)
    assert dossier.case_files(raw, spark.read.parquet(os.path.join(sf0001, "ports.parquet")))[0].count() == 0


def test_alarms_are_raised_once_and_without_waiting(spark, tmp_path):
    # Made-up days: ship 1 falls silent over midnight, 2 for good, 3 for ten minutes exactly, 4 outside the area, 5 at anchor.
    day = datetime(2021, 12, 4, tzinfo=timezone.utc)
    ship, base = 200_000_000, 2_190_000
    heard = [(ship + 1, 23.0, 55.2, 9.0), (ship + 1, 23.0, 55.3, 9.0), (ship + 1, 23.0, 55.4, 0.1), (ship + 1, 24.5, 55.2, 9.0), (ship + 2, 10.0, 55.2, 9.0), (ship + 2, 10.2, 55.2, 9.0)]
    heard += [(ship + 3, 24.5, 55.2, 9.0), (ship + 3, 24.5 + 1 / 6, 55.2, 9.0), (ship + 4, 9.0, 57.2, 9.0), (ship + 5, 9.0, 55.2, 0.0), (base, 23.5, None, None), (base, 24.5 + 1 / 3, None, None)]
    schema = "ts_text string, mobile_type string, mmsi long, latitude double, longitude double, nav_status string, sog double, name string, ship_type string, imo string, source_file string"
    landing, log, ckpt = (str(tmp_path / p) for p in ("landing", "log", "ckpt"))
    raised = []
    for number in range(2):
        rows = []
        for mmsi, hour, lat, sog in heard:
            ts = day + timedelta(seconds=round(hour * 3600))
            if hour // 24 == number:
                rows.append((f"{ts:%d/%m/%Y %H:%M:%S}", "Class A", mmsi, lat, 14.2, None, sog, None, None, None, f"day-{ts:%Y-%m-%d}.csv"))
        # A report of the day before comes too late.
        rows += [(f"{day:%d/%m/%Y} 23:05:00", "Class A", ship + 1, 55.2, 14.2, None, 9.0, None, None, None, "day-2021-12-05.csv")] * number
        frame = spark.createDataFrame(rows * 2, schema)
        frame.coalesce(1).write.mode("append").parquet(landing)
        start_silence_alarms(spark, landing, frame.schema, log, ckpt).awaitTermination()
        raised.append(sorted((r.mmsi - ship, r.last_ts.timestamp() - day.timestamp(), r.lat, r.heard_again_ts is not None) for r in read_alarms(spark, log).collect()))
    first = [(1, 82800, 55.3, False), (2, 36000, 55.2, False), (2, 36720, 55.2, False)]
    assert raised[0] == [first[0], (*first[1][:3], True), first[2]]
    assert raised[1] == [(1, 82800, 55.3, True), (1, 88200, 55.2, False), (2, 36000, 55.2, True), first[2]]
    opened = spark.read.parquet(log).where("heard_again_ts is null")
    assert opened.count() == opened.distinct().count() == 4
    con = duck(str(tmp_path))
    con.execute(f"CREATE VIEW ais_messages AS SELECT * FROM read_parquet('{landing}/*.parquet')")
    assert_same_rows(read_alarms(spark, log), con, SILENCE_ALARMS_SQL)
