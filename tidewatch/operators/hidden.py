"""Encounters that a single filter of the detection hides.

Leaving out one filter changes only the tracks of vessels that have reports which fail it and no other
one. A pair can therefore appear only if one of its vessels is such a vessel. So instead of a detection
for each filter, every report is marked once with the filter it fails; the tracks of the changed
vessels are judged again, and meet the unchanged ones where these are near.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.config import DEFAULT, Settings
from tidewatch.operators import encounters as enc
from tidewatch.operators import filters as flt
from tidewatch.operators import proximity as prox
from tidewatch.operators import tracks
from tidewatch.plans.session import checkpoint, store

ROW_FILTERS = ("ship_stations", "allowed_class", "exclude_stationary", "min_speed", "exclude_service_types", "exclude_service_names")


def marked_reports(positions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Reports that fail at most one of ROW_FILTERS and none of the other row filters, with the column
    ``fails``: the name of that filter, or null."""
    stages = dict(flt.row_filter_stages(settings.area, settings.filters))
    needed = F.lit(True)
    for name in (n for n in flt.COST_ORDER if n not in ROW_FILTERS):
        needed = needed & stages[name]
    failed = F.array_compact(F.array(*[F.when(~F.coalesce(stages[n], F.lit(False)), F.lit(n)) for n in ROW_FILTERS]))
    return positions.where(needed).withColumn("_failed", failed).where(F.size("_failed") <= 1).select(
        *positions.columns, F.get("_failed", F.lit(0)).alias("fails")
    )


def _near(changed: DataFrame, clean: DataFrame, settings: Settings) -> DataFrame:
    """For each filter, the clean reports in the same minute as a changed track and in its cell or the ones around."""
    area, d = settings.area, settings.detection
    reach = prox.neighbour_reach(d.close_m, d.cell_deg, max(abs(area.lat_min), abs(area.lat_max)))
    around = prox.lon_cells_around(d.cell_deg)

    def lon(cell: Column) -> Column:
        return F.pmod(cell, F.lit(around)) if around else cell

    cells = prox.spacetime_cells(changed, d, ["filter"]).select("filter", "t_min", "cell_lat", "cell_lon").distinct()
    cells = cells.withColumn("_o", F.explode(prox.neighbour_offsets(*reach))).select(
        "filter", "t_min", (F.col("cell_lat") + F.col("_o.dlat")).alias("cell_lat"), lon(F.col("cell_lon") + F.col("_o.dlon")).alias("cell_lon")
    ).distinct()
    placed = prox.spacetime_cells(clean, d).withColumn("cell_lon", lon(F.col("cell_lon")))
    return placed.join(cells, ["t_min", "cell_lat", "cell_lon"]).select("filter", *prox.PAIR_SIDE_COLUMNS)


def encounters_hidden_by_filter(positions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """For each filter, the pairs that qualify as an encounter without it but not with it.

    ``positions`` are normalized reports. Returns filter (one of ROW_FILTERS, drop_position_jumps,
    persistent_encounters, brief_encounters, underway_encounters) and the pair's summary without it. A
    pair that only leaving out two filters would show is in no row.
    """
    detection = settings.detection
    marked = store(marked_reports(positions, settings).select(*prox.PAIR_SIDE_COLUMNS, "fails"))
    judged = store(tracks.step_kinematics(marked.where("fails is null").drop("fails")).withColumn("jump", ~tracks.is_plausible(settings.filters)))
    clean = judged.where("not jump")
    summary = checkpoint(enc.encounter_summary(enc.pair_minutes(prox.close_pairs(clean, detection, settings.area))))

    changed = marked.where("fails is not null").select("mmsi", F.col("fails").alias("filter")).distinct()
    jumping = judged.where("jump").select("mmsi", F.lit("drop_position_jumps").alias("filter")).distinct()
    again = marked.join(changed, "mmsi").where("fails is null or fails = filter").drop("fails")
    again = tracks.drop_position_jumps(again, settings.filters, keys=("filter", "mmsi"))
    kept = judged.join(jumping, "mmsi")
    columns = ("filter", *prox.PAIR_SIDE_COLUMNS)
    new_tracks = store(again.select(*columns).unionByName(kept.select(*columns)))
    changed = checkpoint(changed.unionByName(jumping))
    others = _near(new_tracks, clean, settings).join(changed, ["filter", "mmsi"], "left_anti")
    close = prox.close_pairs(new_tracks.unionByName(others), detection, settings.area, by=["filter"])
    found = enc.qualifying_encounters(enc.encounter_summary(enc.pair_minutes(close, ["filter"]), ["filter"]), detection)
    # Two unchanged vessels met here only where a changed one was near, so their summary is not whole.
    ends = [changed.select("filter", F.col("mmsi").alias(f"mmsi_{side}"), F.lit(True).alias(f"new_{side}")) for side in "ab"]
    found = found.join(ends[0], ["filter", "mmsi_a"], "left").join(ends[1], ["filter", "mmsi_b"], "left").where("new_a or new_b")
    found = found.join(enc.qualifying_encounters(summary, detection), ["mmsi_a", "mmsi_b"], "left_anti")

    steps = (enc.persistent_encounters, enc.brief_encounters, enc.underway_encounters)
    out = found.select("filter", *enc.SUMMARY_COLUMNS)
    for left_out in steps:
        rest = summary
        for step in steps:
            rest = rest if step is left_out else step(rest, detection)
        hidden = rest.join(left_out(summary, detection), ["mmsi_a", "mmsi_b"], "left_anti")
        out = out.unionByName(hidden.select(F.lit(left_out.__name__).alias("filter"), *enc.SUMMARY_COLUMNS))
    return out
