"""Distributed rewrites against brute force: bounded windows, sessions, groups, ranking, CSV."""

import csv
import json
import random
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewatch.operators.groups import encounter_groups
from tidewatch.operators.ranking import global_rank
from tidewatch.operators.sessions import gaps, sessions
from tidewatch.operators.tracks import track_order, with_previous

BASE = datetime(2021, 12, 1, tzinfo=timezone.utc)


def _random_tracks(spark, seed, n=400):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        mmsi = rng.choice([1, 2, 3, 219009999])
        t = BASE + timedelta(seconds=rng.choice([0, 5, 5, 60, 3600, 7200, 86400]) * rng.randint(0, 40))
        lat = rng.choice([55.0, 55.1, None, float("nan")])
        rows.append((t, mmsi, lat, 14.0 + rng.random() / 10, rng.choice(["A", None, "B"]), rng.choice([1.0, 2.0])))
    # Exact repeats, as a report heard twice.
    rows += rows[:20]
    return spark.createDataFrame(rows, "ts timestamp, mmsi bigint, lat double, lon double, nav_status string, sog double")


def test_bounded_previous_row_equals_plain_lag(spark):
    for seed in range(3):
        df = _random_tracks(spark, seed)
        w = Window.partitionBy("mmsi").orderBy(*track_order(df.columns))
        plain = df.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in ("ts", "lat", "lon")])
        for bucket in (60, 3600):
            got = with_previous(df, ("ts", "lat", "lon"), bucket_seconds=bucket)
            assert got.exceptAll(plain).count() == 0
            assert plain.exceptAll(got).count() == 0


def test_sessions_and_gaps_equal_brute_force(spark):
    rng = random.Random(7)
    times = sorted(BASE + timedelta(minutes=rng.choice([1, 5, 20, 31, 45, 600, 1440]) * i) for i in range(60))
    rows = [(k, t) for k in (1, 2) for t in times] + [(1, times[3])]
    df = spark.createDataFrame(rows, "k bigint, ts timestamp")
    got = sorted((r.k, r.start, r.end, r.rows) for r in sessions(df, ["k"], "ts", 1800).collect())
    want = []
    for k in (1, 2):
        ts = sorted(t for kk, t in rows if kk == k)
        start, prev, n = ts[0], ts[0], 0
        for t in ts:
            if (t - prev).total_seconds() > 1800:
                want.append((k, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        want.append((k, start, prev, n))
    norm = [(k, a.replace(tzinfo=None), b.replace(tzinfo=None), n) for k, a, b, n in want]
    assert got == sorted(norm)
    silent = gaps(df, ["k"], "ts", 600).collect()
    distinct = sorted(set(times))
    want_gaps = sum(1 for a, b in zip(distinct, distinct[1:]) if (b - a).total_seconds() > 600)
    assert len(silent) == 2 * want_gaps


def test_groups_equal_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randint(1, 40), rng.randint(1, 40)) for _ in range(35)]
    edges = [(min(a, b), max(a, b)) for a, b in edges if a != b]
    df = spark.createDataFrame(edges, "mmsi_a bigint, mmsi_b bigint")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    vertices = {v for e in edges for v in e}
    comp = {v: min(u for u in vertices if find(u) == find(v)) for v in vertices}
    size = {v: sum(1 for u in vertices if comp[u] == comp[v]) for v in vertices}
    got = {r.mmsi: (r.group_id, r.group_size) for r in encounter_groups(df).collect()}
    assert got == {v: (comp[v], size[v]) for v in vertices}


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("v"))
    ranked = global_rank(df, [F.col("v")]).toPandas().sort_values("v")
    assert list(ranked["rank"]) == list(range(1, 501))


def test_interpolated_closest_approach_equals_dense_sampling(spark):
    import math

    from tidewatch.operators.cpa import interpolated_closest_approach

    # Two made-up crossing tracks reporting every 10-40 s, one with a silence longer than 120 s.
    rng = random.Random(11)
    rows = []
    t = 0
    while t < 900:
        rows.append((1, BASE + timedelta(seconds=t), 55.0, 14.0 + t * 0.00005))
        t += rng.choice([10, 20, 40])
    t = 0
    while t < 900:
        if not 300 < t < 500:
            rows.append((2, BASE + timedelta(seconds=t), 54.995 + t * 0.000012, 14.0225))
        t += rng.choice([10, 30])
    clean = spark.createDataFrame(rows, "mmsi bigint, ts timestamp, lat double, lon double").withColumn("sog", F.lit(10.0))
    t_min0 = int(BASE.timestamp()) // 60
    minutes = spark.createDataFrame([(1, 2, t_min0 + 3, 1.0, 1.0, 1.0), (1, 2, t_min0 + 10, 1.0, 1.0, 1.0)],
                                    "mmsi_a bigint, mmsi_b bigint, t_min bigint, min_dist_m double, mean_sog_a double, mean_sog_b double")
    pairs = minutes.select("mmsi_a", "mmsi_b").distinct()
    got = interpolated_closest_approach(pairs, minutes, clean).collect()[0]

    def track(m):
        pts = sorted((r[1].timestamp() - BASE.timestamp(), r[2], r[3]) for r in rows if r[0] == m)
        return pts

    def at(pts, s):
        for (t0, la0, lo0), (t1, la1, lo1) in zip(pts, pts[1:]):
            if t0 <= s < t1 and t1 - t0 <= 120:
                f = (s - t0) / (t1 - t0)
                return la0 + (la1 - la0) * f, lo0 + (lo1 - lo0) * f
        return None

    def hav(a, b):
        p1, p2 = math.radians(a[0]), math.radians(b[0])
        x = math.sin(math.radians(b[0] - a[0]) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
        return 2 * 6371.0088 * math.asin(math.sqrt(x)) * 1000

    ta, tb = track(1), track(2)
    w0 = (t_min0 + 3) * 60 - 60 - BASE.timestamp()
    w1 = (t_min0 + 11) * 60 + 60 - BASE.timestamp()
    best = min(
        hav(pa, pb)
        for k in range(int(w0 * 20), int(w1 * 20) + 1)
        if (pa := at(ta, k / 20)) is not None and (pb := at(tb, k / 20)) is not None
    )
    assert got.cpa_m <= best + 1e-6
    assert got.cpa_m == pytest.approx(best, abs=0.5)


def test_pruned_grid_join_equals_brute_force(spark):
    import math

    from tidewatch.config import Detection, StudyArea
    from tidewatch.operators.proximity import proximity_join, spacetime_cells

    rng = random.Random(5)
    for lat0 in (55.2, 74.9, -33.9):
        rows = []
        for i in range(300):
            rows.append((BASE + timedelta(seconds=rng.randint(0, 119)), 200000000 + rng.randint(0, 60),
                         lat0 + rng.random() * 0.03, 14.0 + rng.random() * 0.05, 5.0))
        df = spark.createDataFrame(rows, "ts timestamp, mmsi bigint, lat double, lon double, sog double")
        area = StudyArea(center_lat=lat0, center_lon=14.0, lat_min=lat0 - 1, lat_max=lat0 + 1, lon_min=13.0, lon_max=15.0)
        got = sorted((r.mmsi_a, r.ts_a, r.lat_a, r.mmsi_b, r.ts_b, r.lat_b)
                     for r in proximity_join(spacetime_cells(df), Detection(), area).collect())

        def hav(a, b):
            p1, p2 = math.radians(a[2]), math.radians(b[2])
            x = (math.sin(math.radians(b[2] - a[2]) / 2) ** 2
                 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[3] - a[3]) / 2) ** 2)
            return 2 * 6371008.8 * math.asin(math.sqrt(x))

        want = sorted(
            (a[1], a[0].replace(tzinfo=None), a[2], b[1], b[0].replace(tzinfo=None), b[2])
            for a in rows for b in rows
            if a[1] < b[1] and int(a[0].timestamp()) // 60 == int(b[0].timestamp()) // 60 and hav(a, b) < 500
        )
        assert len(want) > 0
        assert got == want


def test_jumps_until_stable_equals_brute_force(spark, sf0001):
    import math

    from tests.compare import duck
    from tidewatch.plans import positions
    from tidewatch.plans.sql import moving_reports_sql

    got = positions.drop_jumps_until_stable(spark, sf0001).toPandas()
    rows = duck(sf0001).execute(moving_reports_sql()).df()
    rows["_sog_key"] = rows["sog"].fillna(float("inf"))
    order = ["ts", "lat", "lon", "_sog_key", "nav_status", "mobile_type", "name", "ship_type", "imo"]
    rows = rows.sort_values(["mmsi", *order], na_position="first", kind="mergesort")

    def hav(a1, o1, a2, o2):
        x = (math.sin(math.radians(a2 - a1) / 2) ** 2
             + math.cos(math.radians(a1)) * math.cos(math.radians(a2)) * math.sin(math.radians(o2 - o1) / 2) ** 2)
        return 2 * 6371.0088 * math.asin(math.sqrt(x))

    kept = 0
    for _, track in rows.groupby("mmsi", sort=False):
        pts = list(zip(track["ts"], track["lat"], track["lon"]))
        while True:
            keep = [True]
            for (t0, a0, o0), (t1, a1, o1) in zip(pts, pts[1:]):
                dt = (t1 - t0).total_seconds() / 3600.0
                knots = hav(a0, o0, a1, o1) / dt / 1.852 if dt > 0 else 0.0
                keep.append(knots <= 60.0)
            if all(keep):
                break
            pts = [p for p, k in zip(pts, keep) if k]
        kept += len(pts)
    assert len(got) == kept


def test_a_long_chain_of_encounters_is_one_group(spark):
    chain = spark.range(10_000).selectExpr("id as mmsi_a", "id + 1 as mmsi_b")
    assert [tuple(r) for r in encounter_groups(chain).select("group_id", "group_size").distinct().collect()] == [(0, 10_001)]


def test_small_density_cells_are_counted_closely(spark):
    from tidewatch.operators.density import approx_traffic_density

    rows = spark.range(360_000).selectExpr("id div 6 as cell_lat", "0L as cell_lon", "xxhash64(id) as mmsi")
    off = approx_traffic_density(rows).where("abs(vessels_est - 6) > 0.3")
    assert off.count() == 0


def test_unseen_collisions_rank_above_routine_meetings(spark):
    from tidewatch.operators.classifier import encounter_classifier

    # Made-up encounters: one in 30 is a collision, after which one vessel falls silent.
    encounters = spark.range(600).selectExpr(
        "id as mmsi_a", "id + 1000 as mmsi_b", "id % 30 = 0 as hit", "pmod(xxhash64(id), 97) / 97 as x").selectExpr(
        "mmsi_a", "mmsi_b", "if(hit, 5 + 20 * x, 40 + 400 * x) as min_dist_m", "cast(3 + 20 * x as bigint) as close_minutes",
        "8 + x as mean_sog_a", "9 - x as mean_sog_b", "hit or x > 0.95 as one_sided_silence", "hit")
    labels = encounters.selectExpr("mmsi_a", "mmsi_b", "if(hit, 'collision', 'crossing') as label")
    scored = encounter_classifier(encounters, labels).collect()
    hits = [r.p_collision for r in scored if r.label == "collision"]
    others = [r.p_collision for r in scored if r.label != "collision"]
    assert len(hits) == 20 and len(others) == 580
    assert min(hits) > max(others) and min(hits) >= 0.5
    unlabelled = encounter_classifier(encounters, labels.limit(0)).collect()
    assert len(unlabelled) == 600 and {r.p_collision for r in unlabelled} == {0.0}


def test_map_data_of_an_encounter(spark):
    from tidewatch.operators.reports import encounter_geometry
    from tidewatch.sources.sinks import geometry_features

    report = spark.sql("SELECT 1L mmsi_a, 2L mmsi_b, timestamp_seconds(90) event_ts, 55D lat_a, 14D lon_a, 55.5D lat_b, 14.5D lon_b, 12.4D dist_m")
    track = spark.sql("SELECT 1L mmsi_a, 2L mmsi_b, 1L mmsi, timestamp_seconds(60 * t) ts, 55D + t lat, 14D - t lon, 9D sog FROM (SELECT explode(array(2, 0, 1)) t)")
    names = spark.sql("SELECT 1L mmsi, 'ASTRID' name")
    rows = encounter_geometry(report, track, names)
    found = {r.kind: (r.mmsi, r.label, r.coords) for r in rows.collect()}
    assert found == {
        "track": (1, "ASTRID (MMSI 1)", [[14.0, 55.0], [13.0, 56.0], [12.0, 57.0]]),
        "start": (1, "ASTRID (MMSI 1)", [[14.0, 55.0]]),
        "end": (1, "ASTRID (MMSI 1)", [[12.0, 57.0]]),
        "marker": (None, "Collision @ 1970-01-01 00:01:30 (12 m)", [[14.25, 55.25]]),
    }
    features = {f["properties"]["kind"]: f for f in (json.loads(r.value) for r in geometry_features(rows).collect())}
    assert features["track"]["geometry"] == {"type": "LineString", "coordinates": [[14.0, 55.0], [13.0, 56.0], [12.0, 57.0]]}
    assert features["marker"]["geometry"] == {"type": "Point", "coordinates": [14.25, 55.25]}
