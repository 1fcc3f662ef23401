"""From CSV files to encounters, and the encounters that one filter hides."""

import os

from tests.compare import assert_same_rows, duck
from tidewatch.plans import evidence, jobs


def report_line(time, mmsi, lat, sog="9.5"):
    return f"{time},Class A,{mmsi},{lat},14.2,Under way using engine,,{sog}" + "," * 18


def meeting(day, first):
    # Made-up vessels that pass each other for three minutes.
    return [report_line(f"{day} 10:0{k}:0{s}", first + s, 55.2 + s / 1000) for k in range(3) for s in (0, 1)]


def test_only_days_of_the_period_are_read(spark, tmp_path):
    lines = spark.createDataFrame([("a.csv", k, line) for k, line in enumerate(meeting("04/12/2021", 219000001) + meeting("04/01/2022", 219000011))], "source_file string, line_no long, line string")
    jobs.ingest(spark, lines, str(tmp_path))
    plan = jobs.read_reports(spark, str(tmp_path / "positions"), "positions")._jdf.queryExecution().executedPlan().toString()
    assert "day#" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]


def test_encounters_hidden_by_filter_equal_a_detection_for_each(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        assert_same_rows(evidence.encounters_hidden_by_filter(spark, folder), duck(folder), evidence.ENCOUNTERS_HIDDEN_BY_FILTER_SQL)


def test_every_filter_can_hide_an_encounter(spark):
    from tidewatch.operators.hidden import encounters_hidden_by_filter

    # Made-up pairs: the first vessel of each fails one filter in every report.
    faults = {
        "ship_stations": ("mmsi", "-100000000"), "allowed_class": ("mobile_type", "'Class B'"), "exclude_stationary": ("nav_status", "'Moored'"),
        "exclude_service_types": ("ship_type", "'Tug'"), "exclude_service_names": ("name", "'PILOT 1'"), "min_speed": ("sog", "0.2D"),
    }
    spark.range(24).createOrReplaceTempView("reports")
    value = dict(mmsi="219000000 + 2 * pair + side", lat="55.2D + pair / 20", sog="9D", mobile_type="'Class A'", nav_status="'Under way'", name="'X'", ship_type="'Cargo'")
    pairs = []
    for pair, (column, fault) in enumerate(faults.values()):
        made = value | {column: f"if(side = 0, {fault if column != 'mmsi' else value['mmsi'] + fault}, {value[column]})"}
        if column == "sog":
            made["sog"] = "if(side = 0, if(minute = 0, 9D, 0.2D), 9D)"
        pairs.append(f"SELECT {', '.join(f'{v} AS {k}' for k, v in made.items())}, timestamp_seconds(1638612000 + 60 * minute + side) AS ts, 14.2D AS lon, 'x' AS imo"
                     f" FROM (SELECT id DIV 2 AS minute, id % 2 AS side, {pair}L AS pair FROM reports WHERE id < 6)")
    found = encounters_hidden_by_filter(spark.sql(" UNION ALL ".join(pairs))).collect()
    # The slow vessel's one fast report leaves a single close minute.
    assert {(r["filter"], r.close_minutes) for r in found} == {(name, 3) for name in faults} | {("persistent_encounters", 1)}
