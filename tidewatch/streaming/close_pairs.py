"""Streaming detection of close pairs per minute as daily report files arrive.

Each micro-batch (one arriving file by default) is merged with the exact incremental update of
``tidewatch.plans.incremental``: reports that arrive days late still count, in their own time
order for the jump filter, and the affected days' pair minutes are recomputed and replaced.
The micro-batch id labels the merge, so a batch replayed after a restart is recognised and
skipped; progress lives in the stream checkpoint and the state folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewatch.config import DEFAULT, Settings
from tidewatch.plans.incremental import IncrementalState, apply_batch


def start_close_pairs(
    spark: SparkSession,
    landing_dir: str,
    report_schema,
    state_root: str,
    checkpoint_location: str,
    settings: Settings = DEFAULT,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; read the result with ``IncrementalState(...).pair_minutes()``."""
    state = IncrementalState(spark, state_root, settings)
    reports = (
        spark.readStream.schema(report_schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )

    def merge(batch, batch_id: int) -> None:
        apply_batch(state, batch, f"batch-{batch_id:09d}")

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        reports.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_location)
        .trigger(**trigger)
        .start()
    )
