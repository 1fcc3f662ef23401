"""Boundaries, null rules and tie rules of the operators, on small rows built here."""

import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tidewatch.config import Detection, StudyArea, VesselFilters
from tidewatch.functions.geo import haversine_km, neighbour_reach
from tidewatch.functions.timeutil import parse_report_time
from tidewatch.operators import filters as flt
from tidewatch.operators import proximity as prox
from tidewatch.operators import tracks
from tidewatch.operators.vessels import vessel_names

# All vessels, names and positions below are made up for the tests.
SCHEMA = ("ts timestamp, mmsi bigint, lat double, lon double, nav_status string, sog double, "
          "mobile_type string, name string, ship_type string, imo string")


def ts(text):
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


def row(t, mmsi, lat, lon, sog=10.0, status="Under way using engine", mobile="Class A", name=None,
        ship_type="Cargo"):
    return (ts(t), mmsi, lat, lon, status, sog, mobile, name, ship_type, None)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_haversine_matches_recorded_outputs(spark):
    # Two reports of the published closest encounter, 29 s apart, and one at the same second.
    df = spark.createDataFrame(
        [(55.223067, 14.24373, 55.223092, 14.243683), (55.223067, 14.24373, 55.223097, 14.244907)],
        "a double, b double, c double, d double",
    )
    got = [r[0] * 1000 for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(4.076, abs=1e-3)
    assert got[1] == pytest.approx(74.7, abs=0.05)


def test_report_time_parsing_is_strict_and_total(spark):
    texts = ["01/12/2021 00:00:00", "1/12/2021 00:00:00", "31/11/2021 10:00:00", "2021-12-01T00:00:00",
             "", None, "N/A", "32/12/2021 25:61:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.unix_seconds(parse_report_time("t"))).collect()]
    assert got == [1638316800] + [None] * 7


def test_box_period_and_radius_edges(spark):
    rows = [
        row("2021-12-01 00:00:00", 219000001, 54.0, 14.0),    # box edge, period start: kept
        row("2022-01-01 00:00:00", 219000002, 55.0, 14.0),    # period end: dropped
        row("2021-12-10 00:00:00", 219000003, None, 14.0),    # null coordinate: dropped
        row("2021-12-10 00:00:00", 199999999, 55.2, 14.2),    # not a ship station: dropped
        row("2021-12-10 00:00:00", 799999999, 55.2, 14.2),    # range end: kept
    ]
    df = frame(spark, rows)
    area = StudyArea()
    kept = flt.ship_stations(flt.within_period(flt.within_bbox(df, area), area))
    assert sorted(r.mmsi for r in kept.collect()) == [219000001, 799999999]


def test_vessel_filters_null_rules(spark):
    rows = [
        row("2021-12-10 00:00:00", 219000001, 55.2, 14.2, status=None, ship_type=None, name=None),
        row("2021-12-10 00:00:00", 219000002, 55.2, 14.2, mobile=None),
        row("2021-12-10 00:00:00", 219000003, 55.2, 14.2, sog=None),
        row("2021-12-10 00:00:00", 219000004, 55.2, 14.2, sog=0.5),
        row("2021-12-10 00:00:00", 219000005, 55.2, 14.2, sog=0.49),
        row("2021-12-10 00:00:00", 219000006, 55.2, 14.2, status="Moored"),
        row("2021-12-10 00:00:00", 219000007, 55.2, 14.2, status="moored"),
        row("2021-12-10 00:00:00", 219000008, 55.2, 14.2, sog=float("nan")),
    ]
    df = frame(spark, rows)
    f = VesselFilters()
    kept = flt.min_speed(flt.exclude_stationary(flt.allowed_class(df, f), f), f)
    assert sorted(r.mmsi for r in kept.collect()) == [219000001, 219000004, 219000007, 219000008]


def test_service_names_and_types_are_unanchored(spark):
    names = ["PORTUGAL STAR", "CAESAR II", "CAESAR", "KBV302", "kbv 123", None]
    rows = [row("2021-12-10 00:00:00", 219000000 + i, 55.2, 14.2, name=n) for i, n in enumerate(names)]
    rows.append(row("2021-12-10 00:00:00", 219000010, 55.2, 14.2, ship_type="Pilot Vessel"))
    rows.append(row("2021-12-10 00:00:00", 219000011, 55.2, 14.2, ship_type="Port Tender"))
    df = frame(spark, rows)
    kept = flt.exclude_service_types(flt.exclude_service_names(df))
    assert sorted(r.name for r in kept.collect() if r.name) == ["CAESAR", "KBV302"]
    assert {r.mmsi for r in kept.collect()} == {219000002, 219000003, 219000005}


def test_jump_filter_single_pass(spark):
    good = [row("2021-12-10 00:00:00", 219000001, 55.0, 14.0), row("2021-12-10 00:01:00", 219000001, 55.3, 14.0),
            row("2021-12-10 00:02:00", 219000001, 55.0033, 14.0), row("2021-12-10 00:03:00", 219000001, 55.0066, 14.0)]
    kept = tracks.drop_position_jumps(frame(spark, good)).orderBy("ts").collect()
    # The spike drops, and so does the good row after it (judged against the spike).
    assert [r.lat for r in kept] == [55.0, 55.0066]
    twice = [row("2021-12-10 00:00:00", 219000002, 55.0, 14.0), row("2021-12-10 00:01:00", 219000002, 55.3, 14.0),
             row("2021-12-10 00:01:00", 219000002, 55.3, 14.0)]
    kept = tracks.drop_position_jumps(frame(spark, twice)).orderBy("ts").collect()
    assert [r.lat for r in kept] == [55.0, 55.3]


def test_jump_filter_until_stable(spark):
    # Two spikes in a row: one pass keeps the second (judged against the first); repeating drops it.
    rows = [row("2021-12-10 00:00:00", 219000001, 55.0, 14.0), row("2021-12-10 00:01:00", 219000001, 55.3, 14.0),
            row("2021-12-10 00:02:00", 219000001, 55.3, 14.0), row("2021-12-10 00:03:00", 219000001, 55.0066, 14.0)]
    once = tracks.drop_position_jumps(frame(spark, rows)).orderBy("ts").collect()
    assert [r.lat for r in once] == [55.0, 55.3]
    kept = tracks.drop_jumps_until_stable(frame(spark, rows)).orderBy("ts").collect()
    assert [r.lat for r in kept] == [55.0]


def test_jump_to_a_far_position_that_lasts(spark):
    # 100 nautical miles away, a report every 5 seconds: 60 knots are plausible after 100 minutes.
    times = [f"2021-12-10 {s // 3600:02}:{s // 60 % 60:02}:{s % 60:02}" for s in range(0, 6100, 5)]
    rows = [row(t, 219000001, 55.0 if k == 0 else 55.0 + 100 / 60, 14.0) for k, t in enumerate(times)]
    kept = [str(r.ts)[11:] for r in tracks.drop_jumps_until_stable(frame(spark, rows)).orderBy("ts").collect()]
    assert kept[0] == "00:00:00" and "01:40:00" <= kept[1] <= "01:40:30" and len(kept) == 1 + len(times) - times.index(f"2021-12-10 {kept[1]}")


def test_pairs_across_cell_edges_and_minutes(spark):
    rows = [
        row("2021-12-10 00:00:00", 219000001, 55.00999, 14.00999),
        row("2021-12-10 00:00:59", 219000002, 55.01001, 14.01001),   # across a cell corner, same minute
        row("2021-12-10 00:01:00", 219000003, 55.01001, 14.01001),   # next minute: no pair with the first
    ]
    close = prox.proximity_join(prox.spacetime_cells(frame(spark, rows)))
    got = sorted((r.mmsi_a, r.mmsi_b) for r in close.collect())
    assert got == [(219000001, 219000002)]


def test_grid_reach_grows_toward_the_poles():
    assert neighbour_reach(500, 0.01, 56.5) == (1, 1)
    assert neighbour_reach(500, 0.01, 75.0)[1] >= 2


def test_high_latitude_pair_is_found_with_widened_area(spark):
    rows = [row("2021-12-10 00:00:00", 219000001, 75.0, 20.0), row("2021-12-10 00:00:10", 219000002, 75.0, 20.017)]
    area = StudyArea(center_lat=75.0, center_lon=20.0, lat_min=74.0, lat_max=76.0, lon_min=18.0, lon_max=22.0)
    close = prox.proximity_join(prox.spacetime_cells(frame(spark, rows)), Detection(), area)
    assert close.count() == 1


def _minutes(spark, spec):
    return spark.createDataFrame(spec, "mmsi_a bigint, mmsi_b bigint, t_min bigint, min_dist_m double, "
                                       "mean_sog_a double, mean_sog_b double")


def test_vessel_name_ties_take_the_smallest(spark):
    rows = [row("2021-12-10 00:00:00", 1, 55.0, 14.0, name="BETA"), row("2021-12-10 00:01:00", 1, 55.0, 14.0, name="ALPHA"),
            row("2021-12-10 00:02:00", 2, 55.0, 14.0, name=None)]
    got = {r.mmsi: (r.name, r.name_reports) for r in vessel_names(frame(spark, rows)).collect()}
    assert got == {1: ("ALPHA", 1)}


def test_time_tolerant_pairs_across_minute_edge(spark):
    rows = [row("2021-12-10 00:00:59", 219000001, 55.0, 14.0), row("2021-12-10 00:01:30", 219000002, 55.0, 14.001),
            row("2021-12-10 00:03:00", 219000003, 55.0, 14.0)]
    got = prox.time_tolerant_proximity(frame(spark, rows)).collect()
    assert [(r.mmsi_a, r.mmsi_b, r.dt_s) for r in got] == [(219000001, 219000002, 31)]
    assert math.isclose(got[0].dist_m, 63.8, rel_tol=0.01)


def test_pair_across_the_antimeridian_is_found(spark):
    rows = [row("2021-12-10 00:00:00", 219000001, -16.5, 179.9995), row("2021-12-10 00:00:20", 219000002, -16.5, -179.9995)]
    area = StudyArea(center_lat=-16.5, center_lon=180.0, lat_min=-17.0, lat_max=-16.0, lon_min=-180.0, lon_max=180.0)
    close = prox.proximity_join(prox.spacetime_cells(frame(spark, rows)), Detection(), area).collect()
    assert len(close) == 1 and close[0].dist_m == pytest.approx(106.6, abs=0.5)


def test_report_exactly_ten_minutes_from_the_event_is_in_the_track(spark):
    from tidewatch.operators.reports import trajectory_window

    event = spark.createDataFrame([(1, 2, ts("2021-12-10 00:10:00"))], "mmsi_a bigint, mmsi_b bigint, event_ts timestamp")
    rows = [row("2021-12-10 00:00:00", 1, 55.0, 14.0), row("2021-12-10 00:20:00", 2, 55.0, 14.0),
            row("2021-12-10 00:20:01", 2, 55.0, 14.0), row("2021-12-10 00:09:00", 3, 55.0, 14.0)]
    got = sorted((r.mmsi, r.ts) for r in trajectory_window(event, frame(spark, rows)).collect())
    assert got == [(1, datetime(2021, 12, 10, 0, 0)), (2, datetime(2021, 12, 10, 0, 20))]


def test_salted_hot_cells_give_the_same_pairs(spark):
    rng = __import__("random").Random(9)
    # West of Greenwich too, where cell numbers are negative and wrap.
    rows = [row("2021-12-10 00:00:%02d" % rng.randint(0, 59), 219000000 + rng.randint(0, 30),
                55.0 + rng.random() * 0.012, lon0 + rng.random() * 0.012) for _ in range(300) for lon0 in (14.0, -0.006)]
    cells = prox.weighted_cells(frame(spark, rows))
    plain = prox.proximity_join(cells)
    salted = prox.proximity_join(cells, hot_cell_rows=5)
    assert prox.hot_cells(cells, 5) is not None
    cols = plain.columns
    assert plain.count() > 0
    assert plain.exceptAll(salted.select(*cols)).count() == 0
    assert salted.select(*cols).exceptAll(plain).count() == 0
