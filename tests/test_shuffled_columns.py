"""Queries over many areas join their reports once and carry only the columns of a track."""
from tidewatch.plans import encounters


def test_areas_do_not_carry_unused_columns(spark, sf0001, capsys):
    encounters.encounters_by_area(spark, sf0001).explain("formatted")
    assert "imo" not in capsys.readouterr().out
