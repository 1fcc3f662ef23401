"""Repeats are counted exactly, without sending whole rows through a shuffle."""

from tidewatch.operators.quality import file_quality_summary


def test_rows_that_differ_in_where_a_null_is_are_no_repeats(spark, capsys):
    rows = [("f", None, 5.0, 1), ("f", 5.0, None, 1), ("f", 5.0, None, 1), ("f", None, None, 1)]
    raw = spark.createDataFrame(rows, "source_file string, latitude double, longitude double, mmsi long").selectExpr("*", "'GDANSK' destination", "'x' ts_text")
    found = file_quality_summary(raw)
    assert [(r["rows"], r.duplicate_rows) for r in found.collect()] == [(4, 1)]
    found.explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("latitude" in line for line in shuffles)
