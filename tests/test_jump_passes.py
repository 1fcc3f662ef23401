"""Repeated jump removal against its definition, pass by pass."""

import random

from tidewatch.operators import tracks


def test_one_walk_equals_repeated_passes(spark):
    # Made-up tracks: two vessels, each with a second ship on its number half the time.
    rng = random.Random(7)
    rows = [(v, 60 * t, 55 + 0.001 * t + rng.choice([0, 0, 0.3, 1]), 14.0, None if t % 9 else 5.0) for v in (1, 2) for t in range(120)]
    df = spark.createDataFrame(rows, "mmsi long, s long, lat double, lon double, sog double").selectExpr("mmsi", "timestamp_seconds(s) ts", "lat", "lon", "sog")
    spark.sparkContext.setJobGroup("stable", "jump removal")
    got = tracks.drop_jumps_until_stable(df)
    # The passes are not run as jobs one after another, whatever their number.
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("stable")) == []

    want = sorted(rows, key=lambda r: r[:2])
    while True:
        knots = [0.0] + [
            float(tracks._knots(b[1] - a[1], a[2], a[3], b[2], b[3])) if a[0] == b[0] else 0.0 for a, b in zip(want, want[1:])
        ]
        left = [r for r, k in zip(want, knots) if k <= 60]
        if len(left) == len(want):
            break
        want = left
    found = sorted((r.mmsi, r.s, r.lat, r.lon, r.sog) for r in got.selectExpr("mmsi", "unix_seconds(ts) s", "lat", "lon", "sog").collect())
    assert 2 < len(want) < len(rows) and [r[:4] for r in found] == [r[:4] for r in want]
    assert [r[4] for r in found] == [r[4] for r in want]
