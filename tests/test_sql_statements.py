"""Each query against a brute-force DuckDB statement of its result, on the smallest tables and on
the small copy with nulls, repeated rows and repeated keys."""

import pytest

from tests.compare import duck
from tidewatch.plans import analytics, encounters, positions, reports


def test_approximate_density_within_five_percent(spark, sf0001):
    from tidewatch.plans import analytics

    got = analytics.approx_traffic_density(spark, sf0001).toPandas()
    exact = duck(sf0001).execute(f"""
        SELECT cell_lat, cell_lon, count(*) AS reports, count(DISTINCT mmsi) AS vessels
        FROM ({encounters.SPACETIME_CELLS_SQL}) GROUP BY ALL""").df()
    merged = got.merge(exact, on=["cell_lat", "cell_lon"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged["reports_x"] == merged["reports_y"]).all()
    assert ((merged["vessels_est"] - merged["vessels"]).abs() <= 0.05 * merged["vessels"]).all()


def test_approximate_speed_quantiles_rank_bound(spark, odd_dir):
    import math

    from tidewatch.plans import analytics

    got = analytics.approx_speed_quantiles(spark, odd_dir).toPandas()
    clean = duck(odd_dir).execute(f"SELECT ship_type, sog FROM ({positions.CLEAN_POSITIONS_SQL})").df()
    clean = clean[~clean["sog"].isna()]
    for _, r in got.iterrows():
        group = clean[clean["ship_type"].isna()] if r["ship_type"] is None else clean[clean["ship_type"] == r["ship_type"]]
        values = sorted(group["sog"])
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_cleaning_scans_the_reports_once(spark, sf0001):
    plan = positions.clean_positions(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
