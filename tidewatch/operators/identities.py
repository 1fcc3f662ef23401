"""Ships that share one identity number, told apart by where they can have been.

Two reports of a number belong to the same ship if it can have sailed from one to the other in the time
between them. Chains of such links are tracks; two tracks at the same time are two ships.

Most reports link to the one just before, so reports are first joined into runs in time order. Only
around jumps between runs are reports compared with one another; the links found there join runs
into tracks. Over a long silence no link is possible. Runs are numbered within each hour and then from hour
to hour, so no task has to sort a busy vessel's month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.config import NM_KM
from tidewatch.functions.geo import haversine_km
from tidewatch.operators.components import connected_components
from tidewatch.operators.tracks import with_previous
from tidewatch.plans.session import store


def _linked(silence_s: int, max_knots: float, before: str = "prev_") -> F.Column:
    """Whether one ship can have sent this report and an earlier one."""
    seconds = F.unix_seconds("ts") - F.unix_seconds(f"{before}ts")
    km = haversine_km(f"{before}lat", f"{before}lon", "lat", "lon")
    return F.coalesce((seconds <= silence_s) & (km <= (seconds + 1) * F.lit(max_knots * NM_KM / 3600)), F.lit(False))


def _runs(reports: DataFrame, silence_s: int, max_knots: float, bucket_s: int = 3600) -> DataFrame:
    """Distinct reports with their number of ``copies``, the ``breaks`` before them in their hour (``bucket``),
    and whether they are a ``jump``: not linked to the report before although it is recent."""
    points = reports.groupBy("mmsi", "ts", "lat", "lon").agg(F.count(F.lit(1)).alias("copies"))
    judged = with_previous(points).withColumn("linked", _linked(silence_s, max_knots)).withColumn("bucket", F.expr(f"unix_seconds(ts) div {bucket_s}"))
    order = Window.partitionBy("mmsi", "bucket").orderBy("ts", "lat", "lon")
    breaks = F.sum((~F.col("linked")).cast("int")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    recent = F.coalesce(F.unix_seconds("ts") - F.unix_seconds("prev_ts") <= silence_s, F.lit(False))
    return judged.select("mmsi", "ts", "lat", "lon", "copies", "bucket", breaks.alias("breaks"), (~F.col("linked") & recent).alias("jump"))


def _numbered(rows: DataFrame, hours: DataFrame) -> DataFrame:
    """``rows`` with their ``run``, which counts the breaks of all earlier hours as well."""
    return rows.join(hours, ["mmsi", "bucket"]).withColumn("run", F.format_string("%d-%d", "mmsi", F.col("earlier") + F.col("breaks"))).drop("bucket", "breaks", "earlier")


def _links_at_jumps(runs: DataFrame, hours: DataFrame, silence_s: int, max_knots: float) -> DataFrame:
    """Links between reports of different runs, at most ``silence_s`` apart with a jump between them."""
    span = F.expr(f"unix_seconds(ts) div {silence_s}")
    jumps = runs.where("jump").select("mmsi", F.explode(F.sequence(span - 1, span + 1)).alias("span")).distinct()
    near = store(_numbered(runs.withColumn("span", span).join(jumps, ["mmsi", "span"]), hours).select("mmsi", "span", "ts", "lat", "lon", "run"))
    earlier = near.select("mmsi", F.explode(F.array(F.col("span"), F.col("span") + 1)).alias("span"), *[F.col(c).alias(f"early_{c}") for c in ("ts", "lat", "lon", "run")])
    both = near.join(earlier, ["mmsi", "span"]).where("early_run != run and early_ts <= ts")
    return both.where(_linked(silence_s, max_knots, "early_")).select(F.col("run").alias("a"), F.col("early_run").alias("b")).distinct()


def shared_identities(reports: DataFrame, silence_s: int = 600, max_knots: float = 60.0, least_s: int = 600) -> DataFrame:
    """The tracks of every identity number, and whether another ship used the number at the same time.

    ``reports`` needs mmsi, ts, lat and lon, none null. Reports at most ``silence_s`` seconds apart are
    linked if ``max_knots`` suffice for the way, with a second to spare. Tracks shorter than ``least_s``
    seconds are position errors and left out. Returns mmsi, track_start, track_end, reports (repeats
    counted), lat_min, lat_max, lon_min, lon_max and shared.
    """
    runs = store(_runs(reports, silence_s, max_knots))
    so_far = Window.partitionBy("mmsi").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    hours = runs.groupBy("mmsi", "bucket").agg(F.max("breaks").alias("n")).select("mmsi", "bucket", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("earlier"))
    joined = connected_components(_links_at_jumps(runs, hours, silence_s, max_knots))
    pieces = _numbered(runs.groupBy("mmsi", "bucket", "breaks").agg(
        F.min("ts").alias("track_start"), F.max("ts").alias("track_end"), F.sum("copies").alias("reports"),
        F.min("lat").alias("lat_min"), F.max("lat").alias("lat_max"), F.min("lon").alias("lon_min"), F.max("lon").alias("lon_max"),
    ), hours)
    track = F.coalesce("component", "run").alias("track")
    whole = pieces.join(joined, F.col("run") == F.col("node"), "left").groupBy("mmsi", track).agg(
        *[f(c).alias(c) for f, c in ((F.min, "track_start"), (F.max, "track_end"), (F.sum, "reports"), (F.min, "lat_min"), (F.max, "lat_max"), (F.min, "lon_min"), (F.max, "lon_max"))]
    ).where(F.unix_seconds("track_end") - F.unix_seconds("track_start") >= least_s)
    # A vessel has few tracks, so these windows are small.
    order = Window.partitionBy("mmsi").orderBy("track_start", "track_end", "track")
    reached = F.max("track_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    shared = F.coalesce(reached >= F.col("track_start"), F.lit(False)) | F.coalesce(F.lead("track_start").over(order) <= F.col("track_end"), F.lit(False))
    return whole.select(*[c for c in whole.columns if c != "track"], shared.alias("shared"))
