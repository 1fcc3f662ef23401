"""Exact incremental detection: merge one batch of reports (a daily file) at a time.

State lives in folders under one root, all written by Spark:

* ``reports/``  moving-vessel reports (after the ten row filters), partitioned by report day and
  batch, so redoing a batch replaces its rows, and a file that arrives in parts keeps them all;
* ``lasts/``    each vessel's last report per day, a small index used to find the report just
  before a day without scanning the history;
* ``minutes/``  pair minutes partitioned by day; every recomputed day is rewritten whole (a marker
  row per day makes even an emptied day replace its old rows);
* ``touched/v=<n>``  the pairs that had minutes on the recomputed days before batch n replaced them,
  so a redone batch still corrects pairs that have none left;
* ``encounters/v=<n>``  the encounter table, one immutable version per merged batch;
* ``log/``      processed files with the encounter version they produced; it is written last, so
  a batch interrupted before it is simply redone, and a file already in it is skipped.

A batch can hold reports that arrive days late. It may change the jump filter for any later
report of the same vessel, so every day from the earliest new report day to the newest stored
day is recomputed; with reports at most two days late that is about three days per file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.config import DEFAULT, Settings
from tidewatch.functions.timeutil import utc_day
from tidewatch.operators import encounters as enc
from tidewatch.operators import filters as flt
from tidewatch.operators import proximity as prox
from tidewatch.operators import tracks
from tidewatch.plans.session import store

DYNAMIC = {"partitionOverwriteMode": "dynamic"}


class IncrementalState:
    """Folders of one incremental detection (see the module docstring).

    The processed-file log and the newest stored day are read once and then kept in step in
    memory, so a merge does not re-read them.
    """

    def __init__(self, spark: SparkSession, root: str, settings: Settings = DEFAULT):
        self.spark = spark
        self.root = root
        self.settings = settings
        log = self._read("log")
        rows = log.collect() if log is not None else []
        self._done = {r["source_file"]: r["version"] for r in rows}
        reports = self._read("reports")
        self.newest_day = reports.agg(F.max("day")).first()[0] if reports is not None else None

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path(name))
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def is_processed(self, source_file: str) -> bool:
        return source_file in self._done

    def version(self) -> int:
        return max(self._done.values(), default=0)

    def record(self, source_file: str, version: int) -> None:
        self.spark.createDataFrame([(source_file, version)], "source_file string, version int").write.mode(
            "append"
        ).parquet(self.path("log"))
        self._done[source_file] = version

    def encounters(self) -> DataFrame:
        v = self.version()
        if v == 0:
            schema = "mmsi_a bigint, mmsi_b bigint, min_dist_m double, close_minutes bigint, mean_sog_a double, mean_sog_b double"
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self.path(f"encounters/v={v}"))

    def pairs_between(self, lo, hi) -> DataFrame:
        """Distinct pairs with minutes on days lo..hi, read from those day folders only."""
        minutes = self._read("minutes")
        if minutes is None:
            return self.spark.createDataFrame([], "mmsi_a bigint, mmsi_b bigint")
        return minutes.where(F.col("day").between(lo, hi) & F.col("mmsi_a").isNotNull()).select(
            "mmsi_a", "mmsi_b"
        ).distinct()

    def pair_minutes(self) -> DataFrame:
        minutes = self._read("minutes")
        if minutes is None:
            schema = "mmsi_a bigint, mmsi_b bigint, t_min bigint, min_dist_m double, mean_sog_a double, mean_sog_b double"
            return self.spark.createDataFrame([], schema)
        return minutes.where(F.col("mmsi_a").isNotNull()).select(
            "mmsi_a", "mmsi_b", "t_min", "min_dist_m", "mean_sog_a", "mean_sog_b"
        )


def _moving(raw: DataFrame, settings: Settings) -> DataFrame:
    positions = flt.normalize_positions(raw, keep=("source_file",))
    moving = flt.moving_vessel_reports(positions, settings.area, settings.filters)
    return moving.select("source_file", *prox.PAIR_SIDE_COLUMNS, utc_day("ts").alias("day"))


def _minute_day(bucket_seconds: int):
    return F.date_from_unix_date(F.floor(F.col("t_min") * F.lit(bucket_seconds) / F.lit(86400)).cast("int"))


def apply_batch(state: IncrementalState, raw: DataFrame, label: str) -> bool:
    """Merge one batch of raw report rows (table columns plus source_file), recorded in the log
    under ``label``. Returns False when the label was already processed (replay is a no-op)."""
    return _merge(state, _moving(raw, state.settings), label)


def _merge(state: IncrementalState, new: DataFrame, label: str) -> bool:
    """``apply_batch`` for reports that have passed the row filters."""
    spark, settings = state.spark, state.settings
    if state.is_processed(label):
        return False
    version = state.version() + 1
    # The batch is read and filtered once; its days are then known from the folders it was written to.
    new.drop("source_file").withColumn("batch", F.lit(label)).write.mode("overwrite").options(**DYNAMIC).partitionBy(
        "day", "batch"
    ).parquet(state.path("reports"))
    reports = state._read("reports")
    bounds = None
    if reports is not None:
        bounds = reports.where(F.col("batch") == label).agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if bounds is not None and bounds["lo"] is not None:
        lo = bounds["lo"]
        hi = max(d for d in (bounds["hi"], state.newest_day) if d is not None)
        state.newest_day = hi
        in_range = reports.where(F.col("day").between(lo, hi))

        # Index of each vessel's last report per day, for the recomputed days.
        last = in_range.groupBy("mmsi", "day").agg(F.max(F.struct("ts", "lat", "lon")).alias("_l"))
        last.select("mmsi", "day", "_l.ts", "_l.lat", "_l.lon").write.mode("overwrite").options(
            **DYNAMIC
        ).partitionBy("day").parquet(state.path("lasts"))

        # The report just before the range, per vessel, as context for the jump filter.
        lasts = spark.read.parquet(state.path("lasts"))
        before = lasts.where(F.col("day") < lo).groupBy("mmsi").agg(
            F.max(F.struct("ts", "lat", "lon")).alias("_l")
        )
        columns = list(prox.PAIR_SIDE_COLUMNS)
        context = before.select("mmsi", "_l.*", F.lit(None).cast("double").alias("sog"), F.lit(True).alias("_context"))
        rows = in_range.select(*columns).withColumn("_context", F.lit(False))
        judged = tracks.step_kinematics(rows.unionByName(context))
        keep = judged.where(
            ~F.col("_context")
            & (F.col("prev_ts").isNull() | (F.col("implied_knots") <= F.lit(settings.filters.max_plausible_knots)))
        ).select(*columns)
        close = prox.close_pairs(keep, settings.detection, settings.area)
        minute_day = _minute_day(settings.detection.bucket_seconds)
        days = spark.range(lo.toordinal(), hi.toordinal() + 1).select(
            F.date_add(F.lit(lo), (F.col("id") - F.lit(lo.toordinal())).cast("int")).alias("day")
        )
        markers = days.select(
            F.lit(None).cast("bigint").alias("mmsi_a"), F.lit(None).cast("bigint").alias("mmsi_b"),
            F.lit(None).cast("bigint").alias("t_min"), F.lit(None).cast("double").alias("min_dist_m"),
            F.lit(None).cast("double").alias("mean_sog_a"), F.lit(None).cast("double").alias("mean_sog_b"),
            "day",
        )
        fresh = enc.pair_minutes(close).withColumn("day", minute_day).unionByName(markers)

        # Pairs whose minutes may change: those in the old minutes of the recomputed days and those
        # in their new minutes. The old ones are stored before the days are replaced; a batch that
        # was interrupted in between finds them there and adds to them.
        in_days = F.col("day").between(lo, hi)
        state.pairs_between(lo, hi).write.mode("append").parquet(state.path(f"touched/v={version}"))
        old_pairs = spark.read.parquet(state.path(f"touched/v={version}"))
        fresh.where(in_days).write.mode("overwrite").options(**DYNAMIC).partitionBy("day").parquet(
            state.path("minutes")
        )
        new_pairs = state.pairs_between(lo, hi)
        touched = old_pairs.unionByName(new_pairs).distinct()
        summary = enc.encounter_summary(state.pair_minutes().join(touched, ["mmsi_a", "mmsi_b"], "left_semi"))
        merged = state.encounters().join(touched, ["mmsi_a", "mmsi_b"], "left_anti").unionByName(summary)
    else:
        merged = state.encounters()
    merged.write.mode("overwrite").parquet(state.path(f"encounters/v={version}"))
    state.record(label, version)
    return True


def upsert_encounters(spark: SparkSession, raw: DataFrame, state_root: str,
                      settings: Settings = DEFAULT) -> DataFrame:
    """Merge the report table into the encounter table one source file at a time, in file name
    order, and return the stored table. Files already merged are skipped, so a stopped run
    resumes where it left off and a replay changes nothing.

    The table is read and filtered once. What is left is stored in the order of the files, so that each
    merge reads little more than its own reports."""
    state = IncrementalState(spark, state_root, settings)
    files = [r[0] for r in raw.select("source_file").distinct().collect()]
    files = sorted(name for name in files if not state.is_processed(name))
    if files:
        moving = store(_moving(raw.where(F.col("source_file").isin(files)), settings).sortWithinPartitions("source_file"))
    for name in files:
        _merge(state, moving.where(F.col("source_file") == name), name)
    return state.encounters()


def encounter_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the encounter table file by file from the report table, in a fresh state folder
    under the session's checkpoint folder."""
    import uuid

    from tidewatch.plans.session import ensure_checkpoint_dir
    from tidewatch.sources.tables import ais_messages
    from tidewatch.sources.tables import REPORT_COLUMNS

    root = os.path.join(ensure_checkpoint_dir(spark), f"encounter-table-{uuid.uuid4().hex}")
    raw = ais_messages(spark, data_dir, (*REPORT_COLUMNS, "source_file"))
    return upsert_encounters(spark, raw, root)
