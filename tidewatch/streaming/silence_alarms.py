"""Streaming alarms for moving ships that fall silent, as daily report files arrive.

Between batches the job remembers when and where each ship was last heard, and the stream's own time: the
latest report of any station. A batch raises an alarm for every ship last heard more than ten minutes before
that time, so it does not wait for the ship to be heard again. Each batch writes its alarms and what it
remembers to folders of its own; a batch repeated after a stop replaces them, so no alarm is lost or
raised twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.config import DEFAULT, Settings
from tidewatch.functions.timeutil import utc_day
from tidewatch.operators import filters as flt
from tidewatch.plans import sql

_HEARD = "mmsi bigint, s bigint, spot struct<lat: double, lon: double>, again bigint, raised boolean"


def _last_heard(timely: DataFrame, known: DataFrame, silence_s: int, settings: Settings) -> DataFrame:
    """Where silences start: each ship's reports with none in the next ``silence_s`` seconds, its last one included.

    ``spot`` is the greatest position at that second of a moving ship in the area, null if there is none, and
    ``again`` the ship's next report. Stations other than ships count as one without a number, which only tells
    the time. Reports from before a ship's ``known`` last one come too late and are ignored.
    """
    ship = flt.is_ship_station(settings.filters)
    watched = ship & flt.is_moving(settings.filters) & flt.in_radius(settings.area)
    heard = timely.groupBy(F.when(ship, F.col("mmsi")).alias("mmsi"), F.unix_seconds("ts").alias("s")).agg(F.max(F.when(watched, F.struct("lat", "lon"))).alias("spot"))
    track = Window.partitionBy("mmsi")
    both = heard.withColumn("raised", F.lit(None).cast("boolean")).unionByName(known.select("mmsi", "s", "spot", "raised"))
    late = F.max(F.when(F.col("raised").isNotNull(), F.col("s"))).over(track)
    timed = both.withColumn("_known", late).where(F.col("raised").isNotNull() | F.col("_known").isNull() | (F.col("s") > F.col("_known")))
    again = timed.select("mmsi", "s", "spot", F.lead("s").over(track.orderBy("s")).alias("again"), F.coalesce("raised", F.lit(False)).alias("raised"))
    return again.where(F.col("again").isNull() | (F.col("again") - F.col("s") > silence_s))


def start_silence_alarms(
    spark: SparkSession, landing_dir: str, report_schema, log_path: str, checkpoint_location: str, silence_s: int = 600,
    settings: Settings = DEFAULT, files_per_trigger: int = 1, available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; ``read_alarms`` reads its log.

    Files must arrive in the order of their days. Reports from another day than their file's (whose name
    holds the date) come too late to raise an alarm and are ignored.
    """
    raw = spark.readStream.schema(report_schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)
    timely = flt.require_keys(flt.normalize_positions(raw, keep=("source_file",))).where(F.contains("source_file", utc_day("ts").cast("string")))

    def heard_after(batch_id: int) -> str:
        return os.path.join(checkpoint_location, "heard", f"batch={batch_id}")

    def silent_at(now: int | None):
        return F.coalesce("again", F.lit(now).cast("bigint")) - F.col("s") > silence_s

    def raise_alarms(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch_id:
            before = session.read.schema(_HEARD).parquet(heard_after(batch_id - 1))
            now = before.agg(F.max("s")).first()[0]
            known = before.where(F.col("again").isNull()).withColumn("raised", silent_at(now))
        else:
            known = session.createDataFrame([], _HEARD)
        _last_heard(batch, known, silence_s, settings).write.mode("overwrite").parquet(heard_after(batch_id))

        heard = session.read.schema(_HEARD).parquet(heard_after(batch_id))
        now = heard.agg(F.max("s")).first()[0]
        silent = heard.where(F.col("spot").isNotNull() & silent_at(now))
        # One row raises the alarm, another ends it.
        rows = F.filter(F.array(F.when(~F.col("raised"), F.struct(F.lit(None).cast("bigint").alias("s"))), F.when(F.col("again").isNotNull(), F.struct(F.col("again").alias("s")))), lambda row: row.isNotNull())
        log = silent.select("mmsi", F.timestamp_seconds("s").alias("last_ts"), "spot.lat", "spot.lon", F.explode(rows).alias("_row"))
        log.select("mmsi", "last_ts", "lat", "lon", F.timestamp_seconds("_row.s").alias("heard_again_ts")).write.mode("overwrite").parquet(os.path.join(log_path, f"batch={batch_id}"))

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return timely.writeStream.foreachBatch(raise_alarms).option("checkpointLocation", checkpoint_location).trigger(**trigger).start()


def read_alarms(spark: SparkSession, log_path: str) -> DataFrame:
    """One row per alarm. In the log, a row without heard_again_ts raises an alarm and one with it ends it."""
    log = spark.read.schema("mmsi bigint, last_ts timestamp, lat double, lon double, heard_again_ts timestamp").parquet(log_path)
    return log.groupBy("mmsi", "last_ts", "lat", "lon").agg(F.max("heard_again_ts").alias("heard_again_ts"))


# ---------------------------------------------------------------- the same result in SQL (DuckDB), for tests

_TESTS = dict(sql.filter_predicates())
SILENCE_ALARMS_SQL = f"""
WITH r AS (SELECT * FROM ({sql.KEYED_POSITIONS_SQL.replace("ship_type, imo", "ship_type, imo, source_file")}) WHERE contains(source_file, strftime(ts, '%Y-%m-%d'))),
s AS (SELECT mmsi, ts, lead(ts) OVER (PARTITION BY mmsi ORDER BY ts) AS heard_again_ts FROM (SELECT DISTINCT mmsi, ts FROM r WHERE {_TESTS["ship_stations"]}))
SELECT mmsi, ts AS last_ts, lat, lon, heard_again_ts FROM s JOIN r USING (mmsi, ts)
WHERE date_diff('second', ts, coalesce(heard_again_ts, (SELECT max(ts) FROM r))) > 600 AND {_TESTS["min_speed"]} AND {_TESTS["within_radius"]}
QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY lat DESC, lon DESC) = 1"""
