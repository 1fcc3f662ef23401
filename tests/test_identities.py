"""Ships behind one identity number, against links between all pairs of reports."""

import math
import random

from tests.compare import assert_same_rows, duck
from tidewatch.operators.identities import shared_identities
from tidewatch.plans import evidence


def test_tracks_equal_chains_of_all_links(spark):
    # Made-up: up to three ships use a number in turns, with silences, repeats and stray positions.
    rng, rows = random.Random(4), []
    for mmsi in range(12):
        for ship in range(1 + mmsi % 3):
            second, lat = rng.randrange(3000), 55 + ship * 0.5
            while second < 16_000:
                rows.append((mmsi, second, lat + second * 1e-6, 14.0))
                if rng.random() < 0.05:
                    rows += [rows[-1], (mmsi, second, 54.0 + rng.random(), 15.0)]
                second += rng.choice([20, 60, 300, 590, 601, 900])
    table = spark.createDataFrame(rows, "mmsi long, s long, lat double, lon double").selectExpr("mmsi", "timestamp_seconds(s) AS ts", "lat", "lon")

    points = sorted(set(rows))
    root = list(range(len(points)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for j, (m, s, lat, lon) in enumerate(points):
        for k in range(j):
            m0, s0, lat0, lon0 = points[k]
            if m0 == m and s - s0 <= 600:
                x = math.sin(math.radians(lat0 - lat) / 2) ** 2 + math.cos(math.radians(lat)) * math.cos(math.radians(lat0)) * math.sin(math.radians(lon0 - lon) / 2) ** 2
                if 2 * 6371.0088 * math.asin(math.sqrt(x)) <= (s - s0 + 1) * 60 * 1.852 / 3600:
                    root[find(j)] = find(k)
    tracks = {}
    for k, p in enumerate(points):
        tracks.setdefault(find(k), []).append(p)
    tracks = [t for t in tracks.values() if t[-1][1] - t[0][1] >= 600]
    want = sorted(
        (t[0][0], t[0][1], t[-1][1], sum(map(rows.count, t)), min(p[2] for p in t), any(o is not t and o[0][0] == t[0][0] and o[0][1] <= t[-1][1] and o[-1][1] >= t[0][1] for o in tracks))
        for t in tracks
    )
    got = shared_identities(table).selectExpr("mmsi", "unix_seconds(track_start)", "unix_seconds(track_end)", "reports", "lat_min", "shared").collect()
    assert sorted(map(tuple, got)) == want and {w[-1] for w in want} == {True, False}


def test_identities_equal_the_statement(spark, sf0001):
    assert_same_rows(evidence.shared_identities(spark, sf0001), duck(sf0001), evidence.SHARED_IDENTITIES_SQL)


def test_only_jumps_are_compared_not_silences(spark):
    from tidewatch.operators.identities import _runs

    # Made-up track: a silence of an hour, then a jump of a degree within a minute.
    rows = spark.createDataFrame([(0, 55.0), (3600, 55.0), (3660, 56.0)], "s long, lat double").selectExpr("1L mmsi", "timestamp_seconds(s) ts", "lat", "14D lon")
    assert [r.jump for r in _runs(rows, 600, 60.0).orderBy("ts").collect()] == [False, False, True]
