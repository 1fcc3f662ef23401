"""The nearest vessels of each minute, against all pairs."""

import math
import random
from datetime import datetime, timedelta, timezone

from tests.compare import assert_same_rows, duck
from tidewatch.operators import neighbours
from tidewatch.plans import evidence

BASE = datetime(2021, 12, 4, 10, tzinfo=timezone.utc)


def metres(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    return 2 * 6371008.8 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))


def test_nearest_vessels_equal_all_pairs(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        assert_same_rows(evidence.nearest_vessels(spark, folder), duck(folder), evidence.NEAREST_VESSELS_SQL)


def test_neighbours_are_found_around_the_whole_globe(spark):
    # Made-up: a crowded harbour, ships either side of 180 degrees, near a pole and alone at sea; ties; a ship alone in its minute.
    rng = random.Random(5)
    places = [(55 + rng.gauss(0, 0.01), 14 + rng.gauss(0, 0.01)) for _ in range(60)] + [(rng.uniform(-3, 3), rng.choice([-1, 1]) * rng.uniform(179.9, 180)) for _ in range(20)]
    places += [(rng.uniform(89, 90), rng.uniform(-180, 180)) for _ in range(15)] + [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(30)] + [(10.0, 20.0)] * 5
    rows = [(BASE, i, *p) for i, p in enumerate(places)] + [(BASE + timedelta(minutes=1), 1, 55.0, 14.0)]
    got = {}
    for r in neighbours.nearest_vessels(spark.createDataFrame(rows, "minute_ts timestamp, mmsi long, lat double, lon double")).collect():
        got[r.mmsi, r.rank] = r.neighbour_mmsi
        assert r.minute_ts.timestamp() == BASE.timestamp()
    for i, p in enumerate(places):
        want = sorted((round(metres(p, q), 6), j) for j, q in enumerate(places) if j != i)[:3]
        assert [got[i, k] for k in (1, 2, 3)] == [j for _, j in want]
    assert len(got) == 3 * len(places)


def test_positions_at_full_minutes(spark):
    # Made-up: a report at a full minute, a gap that is too long, and two reports at one time.
    rows = [(1, s, lat, 14.0, 5.0) for s, lat in ((30, 1.0), (60, 2.0), (150, 5.0), (271, 9.0), (150, 4.0), (150, 5.0))]
    clean = spark.createDataFrame([(m, BASE + timedelta(seconds=s), *r) for m, s, *r in rows], "mmsi long, ts timestamp, lat double, lon double, sog double")
    found = {(r.minute_ts.timestamp() - BASE.timestamp(), r.lat) for r in neighbours.minute_positions(clean).collect()}
    assert found == {(60.0, 2.0), (120.0, 4.0)}
    assert neighbours.nearest_vessels(neighbours.minute_positions(clean.limit(0))).count() == 0
