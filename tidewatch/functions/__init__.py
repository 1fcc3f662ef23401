"""Column expressions shared by the operators: distances, grid keys and UTC time handling."""

from tidewatch.functions.geo import grid_index, haversine_km
from tidewatch.functions.timeutil import (
    epoch_minute,
    midpoint_ts,
    parse_report_time,
    utc_day,
    utc_text,
)

__all__ = [
    "epoch_minute",
    "grid_index",
    "haversine_km",
    "midpoint_ts",
    "parse_report_time",
    "utc_day",
    "utc_text",
]
