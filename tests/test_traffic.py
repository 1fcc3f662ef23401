"""Voyages, travelling companions, simplified tracks and meeting situations, against brute force."""

import math
import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from tests.compare import assert_same_rows, duck
from tidewatch.operators import companions, simplify, situations, voyages
from tidewatch.plans import encounters, evidence, traffic

BASE = datetime(2021, 12, 4, 10, tzinfo=timezone.utc)


# ---------------------------------------------------------------- voyages


def test_voyages_equal_sql(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        assert_same_rows(traffic.port_voyages(spark, folder), duck(folder), traffic.PORT_VOYAGES_SQL)


def test_voyages_lead_from_the_last_stop_to_the_next_port(spark):
    ports = spark.createDataFrame([(1, 55.0, 14.0, 2.0), (2, 55.5, 14.0, 2.0), (3, 55.01, 14.0, 2.0)], "port_id long, center_lat double, center_lon double, radius_nm double")
    at = {1: 55.0, 2: 55.5, 3: 55.012, 0: 55.2}
    # Made-up: still in 1 twice, still at sea, on to 2, back to 2, a jump to 1 in a minute, and a report without a speed.
    way = [(0, 1, 0.0), (1, 1, 0.1), (2, 0, 0.0), (5, 2, 0.0), (5, 2, 0.0), (6, 0, 9.0), (7, 2, 0.4), (7.01, 1, 0.0), (12, 3, None), (13, 3, float("nan")), (14, 3, 0.5), (15, 3, 0.0)]
    rows = [(9, BASE + timedelta(hours=h), at[p], 14.0, sog) for h, p, sog in way]
    found = voyages.port_voyages(spark.createDataFrame(rows, "mmsi long, ts timestamp, lat double, lon double, sog double"), ports).collect()
    hours = sorted((r.from_port_id, r.to_port_id, (r.departed.timestamp() - BASE.timestamp()) / 3600, (r.arrived.timestamp() - BASE.timestamp()) / 3600) for r in found)
    assert hours == [(1, 2, 1, 5), (1, 3, 7.01, 15)]


# ---------------------------------------------------------------- companions


def brute_force_groups(parties, more_than):
    """Every intersection of parties of different minutes, with the minutes that hold it."""
    sets = set()
    for _, party in parties:
        sets |= {frozenset(party)} | {frozenset(party) & s for s in sets}
    together = {s: [t for t, party in parties if s <= set(party)] for s in sets if len(s) > 1}
    return sorted((sorted(s), len(t), min(t), max(t)) for s, t in together.items() if len(t) > more_than)


def test_companions_equal_all_intersections(spark):
    rng = random.Random(4)
    parties = []
    for t in range(40):
        vessels = rng.sample(range(200_000_001, 200_000_010), 9)
        cut = rng.randint(1, 8)
        parties += [(t * 700, sorted(part)) for part in (vessels[:cut], vessels[cut:]) if len(part) > 1]
    links = [(a, b, t) for t, party in parties for a, b in zip(party, party[1:])]
    found = companions.travelling_companions(spark.createDataFrame(links, "mmsi_a long, mmsi_b long, t_min long"), more_than=8).collect()
    want = brute_force_groups(parties, 8)
    assert len(want) > 40 and sorted((list(r.vessels), r.minutes, r.first_min, r.last_min) for r in found) == want


def test_companions_of_the_tables(spark, sf0001, odd_dir):
    for folder, more_than in ((sf0001, 30), (odd_dir, 3)):
        minutes = encounters.pair_minutes(spark, folder)
        parties = [(r.t_min, r.party) for r in companions.parties(minutes).collect()]
        found = companions.travelling_companions(minutes, more_than).collect()
        assert sorted((list(r.vessels), r.minutes, r.first_min, r.last_min) for r in found) == brute_force_groups(parties, more_than)


# ---------------------------------------------------------------- simplified tracks


def segment_gap(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    length = dx * dx + dy * dy
    u = 0 if length == 0 else np.clip(((px - ax) * dx + (py - ay) * dy) / length, 0, 1)
    return np.hypot(px - ax - u * dx, py - ay - u * dy)


def fewest_by_trying_all(x, y, limit):
    steps = [1]
    for j in range(1, len(x)):
        steps.append(1 + min(steps[i] for i in range(j) if (segment_gap(x[i + 1:j], y[i + 1:j], x[i], y[i], x[j], y[j]) <= limit).all()))
    return steps[-1]


def test_lines_have_the_fewest_points():
    rng = np.random.default_rng(3)
    for n in [1, 2, 3] + [60] * 40:
        heading = np.cumsum(rng.normal(0, rng.choice([0.1, 0.5, 2]), n))
        step = rng.choice([0, 5, 30, 200], n)
        x, y = np.cumsum(step * np.cos(heading)), np.cumsum(step * np.sin(heading))
        if n == 60 and rng.random() < 0.4:  # out and back on the same way
            x, y = np.concatenate([x[:30], x[:30][::-1]]), np.concatenate([y[:30], y[:30][::-1]])
        kept = simplify.fewest_points(x, y, 50.0)
        assert kept[0] == 0 and kept[-1] == n - 1 and len(kept) == fewest_by_trying_all(x, y, 50.0)
        for i, j in zip(kept, kept[1:]):
            assert (segment_gap(x[i:j + 1], y[i:j + 1], x[i], y[i], x[j], y[j]) <= 50 + 1e-6).all()


def test_long_tracks_are_compared_in_blocks(monkeypatch):
    # Made-up track of straight legs with a report every few metres.
    rng = np.random.default_rng(5)
    heading = np.repeat(rng.uniform(0, 2 * np.pi, 10), 300)
    x, y = (np.cumsum(5 * f(heading)) + rng.normal(0, 8, 3000) for f in (np.cos, np.sin))
    calls, arctan2 = [], np.arctan2
    monkeypatch.setattr(np, "arctan2", lambda *a: calls.append(1) or arctan2(*a))
    kept = simplify.fewest_points(x, y, 50.0)
    assert len(calls) < 3000 / 10
    monkeypatch.setattr(simplify, "BLOCK_CELLS", 1)
    assert simplify.fewest_points(x, y, 50.0) == kept


def test_tracks_are_simplified_by_vessel_and_day(spark, odd_dir):
    rows = [(1, BASE + timedelta(hours=h), 55.0 + h / 100, 14.0, 5.0) for h in range(20)] + [(1, BASE, 54.9, 14.5, 5.0), (2, BASE, 55.0, 14.0, 5.0)]
    found = simplify.simplified_tracks(spark.createDataFrame(rows * 2, "mmsi long, ts timestamp, lat double, lon double, sog double")).collect()
    got = {(r.mmsi, r.day.day): (r.reports, r.points, r.line[0], r.line[-1]) for r in found}
    assert got == {(1, 4): (14, 2, [14.0, 55.0], [14.0, 55.13]), (1, 5): (6, 2, [14.0, 55.14], [14.0, 55.19]), (2, 4): (1, 1, [14.0, 55.0], [14.0, 55.0])}
    days = duck(odd_dir).execute(f"SELECT count(DISTINCT (mmsi, CAST(ts AS DATE))) FROM ({traffic.sql.clean_positions_sql()})").fetchone()[0]
    assert traffic.simplified_tracks(spark, odd_dir).count() == days


# ---------------------------------------------------------------- situations


def test_situations_equal_sql(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        assert_same_rows(evidence.encounter_situations(spark, folder), duck(folder), evidence.ENCOUNTER_SITUATIONS_SQL)


@pytest.mark.parametrize("place, course_a, course_b, want", [
    ((1, 0), 0, 180, ("head_on", None)),
    ((1, 0), 355, 172, ("head_on", None)),
    ((1, 1), 0, 270, ("crossing", 1)),
    ((1, -1), 0, 90, ("crossing", 2)),
    ((1, 0), 0, 0, ("overtaking", 1)),
    ((-1, 0), 0, 0, ("overtaking", 2)),
    ((1, 0), 180, 0, (None, None)),
    ((1, 0), None, 0, (None, None)),
    ((1, 0), 0, 360, (None, None)),
])
def test_who_gives_way(spark, place, course_a, course_b, want):
    # Made-up: the second vessel lies a mile north or south and east or west of the first.
    event = BASE + timedelta(minutes=5, seconds=30)
    spots = {1: (0.0, 0.0, course_a), 2: (place[0] / 60, place[1] / 60 / math.cos(math.radians(55)), course_b)}
    rows = [(m, BASE + timedelta(seconds=s), 55.0 + lat, 14.0 + lon, 5.0, float(c) if s == 0 and c is not None else None) for m, (lat, lon, c) in spots.items() for s in (0, 60)]
    clean = spark.createDataFrame(rows, "mmsi long, ts timestamp, lat double, lon double, sog double, cog double")
    met = spark.createDataFrame([(1, 2, event)], "mmsi_a long, mmsi_b long, event_ts timestamp")
    (got,) = situations.encounter_situations(met, clean).collect()
    assert (got.situation, got.give_way) == want
