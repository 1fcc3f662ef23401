"""Distances between hulls and warnings ahead of close encounters, against plain geometry and brute force."""

import math
import random
from datetime import datetime, timedelta, timezone

import pytest

from tests.compare import assert_same_rows, duck
from tidewatch.operators import forecast, hulls
from tidewatch.plans import evidence

BASE = datetime(2021, 12, 4, 10, tzinfo=timezone.utc)
METRES_PER_DEGREE = 6371008.8 * math.pi / 180


def corners(x, y, heading, a, b, c, d):
    s, k = math.sin(math.radians(heading)), math.cos(math.radians(heading))
    return [(x + f * s + t * k, y + f * k - t * s) for f, t in ((a, d), (a, -c), (-b, -c), (-b, d))]


def polygon_gap(p, q):
    def side(a, b, c):
        return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])

    def to_edge(c, a, b):
        dx, dy = b[0] - a[0], b[1] - a[1]
        u = max(0, min(1, ((c[0] - a[0]) * dx + (c[1] - a[1]) * dy) / (dx * dx + dy * dy)))
        return math.hypot(c[0] - a[0] - u * dx, c[1] - a[1] - u * dy)

    edges = [[(r[k], r[(k + 1) % 4]) for k in range(4)] for r in (p, q)]
    within = any(len({side(a, b, r[0]) > 0 for a, b in e}) == 1 for e, r in ((edges[0], q), (edges[1], p)))
    crossing = any(side(a, b, c) * side(a, b, d) < 0 and side(c, d, a) * side(c, d, b) < 0 for a, b in edges[0] for c, d in edges[1])
    return 0 if within or crossing else min(to_edge(c, a, b) for e, r in ((edges[0], q), (edges[1], p)) for a, b in e for c in r)


def test_hull_gap_equals_the_distance_of_polygons(spark):
    rng = random.Random(2)
    rows = [[rng.uniform(0.5, 60) for _ in range(8)] + [rng.uniform(0, 360) for _ in range(2)] + [rng.uniform(-150, 150) for _ in range(2)] for _ in range(500)]
    rows.append([50.0, 50.0, 5.0, 5.0, 50.0, 50.0, 5.0, 5.0, 0.0, 90.0, 0.0, 0.0])  # a cross: no corner lies inside the other hull
    columns = [f"{x}_{side}" for side in "ab" for x in "abcd"] + ["heading_a", "heading_b", "east", "north"]
    for r in hulls.with_hull_gap(spark.createDataFrame(rows, columns)).collect():
        want = polygon_gap(corners(0, 0, r.heading_a, r.a_a, r.b_a, r.c_a, r.d_a), corners(r.east, r.north, r.heading_b, r.a_b, r.b_b, r.c_b, r.d_b))
        assert r.gap_m == pytest.approx(want, abs=1e-6)


def test_hulls_are_measured_with_the_last_heading_and_the_usual_offsets(spark):
    # Made-up: both ships lie still, 100 m apart from west to east; the first turns its bow to the second.
    east = 100 / METRES_PER_DEGREE / math.cos(math.radians(55))
    clean = [(m, BASE + timedelta(seconds=s), 55.0, 14.0 + (m - 1) * east, 3.0) for m in (1, 2) for s in range(0, 300, 30)]
    facts = [(1, 40.0, None, 5.0, 5.0, 60.0, None), (1, 40.0, 20.0, 5.0, 5.0, None, None), (1, 90.0, 9.0, 5.0, 5.0, None, None), (2, 30.0, 30.0, 4.0, 6.0, None, None)]
    reports = [(m, BASE - timedelta(hours=30), h, *f) for m, h, *f in [(f[0], 0, *f[1:]) for f in facts]]
    reports += [(1, BASE + timedelta(seconds=100), h, *[None] * 6) for h in (90, 180)] + [(1, BASE, 511, *[None] * 6)]
    reports = spark.createDataFrame(reports, "mmsi long, ts timestamp, heading int, a double, b double, c double, d double, length double, width double")
    clean = spark.createDataFrame(clean, "mmsi long, ts timestamp, lat double, lon double, sog double")
    minute = int(BASE.timestamp()) // 60
    for last, want in ((1, 100 - 5 - 4), (3, 100 - 40 - 4)):
        minutes = spark.createDataFrame([(1, 2, minute), (1, 2, minute + last)], "mmsi_a long, mmsi_b long, t_min long")
        pairs = minutes.select("mmsi_a", "mmsi_b").distinct()
        (got,) = hulls.hull_clearance(pairs, minutes, clean, reports, margin_s=-30 if last == 1 else 60).collect()
        assert got.hull_gap_m == pytest.approx(want, abs=0.01)
    (got,) = hulls.hull_clearance(pairs, minutes, clean, reports.where("mmsi = 1")).collect()
    assert got.hull_gap_m is None


def test_warnings_equal_all_pairs(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        assert_same_rows(evidence.collision_warnings(spark, folder), duck(folder), evidence.COLLISION_WARNINGS_SQL)


def test_fast_vessels_far_apart_are_warned(spark):
    # Made-up: 60 km apart, heading for each other at 100 knots, and one that passes 600 m off.
    north = 60_000 / METRES_PER_DEGREE
    rows = [(1, BASE, 55.0, 14.0, 100.0, 0.0), (2, BASE, 55.0 + north, 14.0, 100.0, 180.0), (3, BASE, 55.0 + north, 14.0 + 600 / METRES_PER_DEGREE / math.cos(math.radians(55.3)), 100.0, 180.0)]
    rows += [(4, BASE, 55.0, 15.0, 102.3, 0.0), (5, BASE, 55.0, 15.01, 10.0, 360.0), (6, BASE, 55.0, 15.0, 10.0, None)]
    found = forecast.collision_warnings(spark.createDataFrame(rows, "mmsi long, ts timestamp, lat double, lon double, sog double, cog double")).collect()
    speed = 200 * 1852 / 3600
    assert [(r.mmsi_a, r.mmsi_b, r.warn_ts.timestamp()) for r in found] == [(1, 2, BASE.timestamp() + 60)]
    assert found[0].distance_m == pytest.approx(60_000 - 60 * speed) and found[0].seconds_to_closest == pytest.approx(60_000 / speed - 60)
    assert found[0].predicted_m == pytest.approx(0, abs=1e-3)
