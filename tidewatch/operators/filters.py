"""Row filters that turn raw reports into positions of moving commercial vessels.

All filters keep repeated rows and leave columns unchanged; they differ only in which rows pass.
Null handling is part of each filter's meaning and is stated in its docstring.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.config import StudyArea, VesselFilters
from tidewatch.functions.geo import haversine_km
from tidewatch.functions.timeutil import parse_report_time

POSITION_COLUMNS = (
    "ts", "mmsi", "lat", "lon", "nav_status", "sog", "mobile_type", "name", "ship_type", "imo",
)


def normalize_positions(raw: DataFrame, keep=()) -> DataFrame:
    """Keep the ten columns detection uses, renamed, with the report time parsed as UTC.

    ``keep`` names extra columns (such as a file name and line number) carried in front.
    """
    return raw.select(
        *keep,
        parse_report_time("ts_text").alias("ts"),
        F.col("mmsi").cast("bigint").alias("mmsi"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        "nav_status",
        "sog",
        "mobile_type",
        "name",
        "ship_type",
        "imo",
    )


def keys_present() -> Column:
    return F.col("ts").isNotNull() & F.col("mmsi").isNotNull()


def require_keys(df: DataFrame) -> DataFrame:
    """Drop reports without a parsed time or a station identity."""
    return df.where(keys_present())


def in_bbox(area: StudyArea) -> Column:
    return F.col("lat").between(area.lat_min, area.lat_max) & F.col("lon").between(
        area.lon_min, area.lon_max
    )


def within_bbox(df: DataFrame, area: StudyArea = StudyArea()) -> DataFrame:
    """Keep reports inside the area's box, edges included; null coordinates drop."""
    return df.where(in_bbox(area))


def is_ship_station(filters: VesselFilters) -> Column:
    return F.col("mmsi").between(filters.mmsi_min, filters.mmsi_max)


def ship_stations(df: DataFrame, filters: VesselFilters = VesselFilters()) -> DataFrame:
    """Keep ship station identities; aircraft, coast stations and aids to navigation drop."""
    return df.where(is_ship_station(filters))


def in_period(area: StudyArea) -> Column:
    return (F.col("ts") >= F.lit(area.period_start)) & (F.col("ts") < F.lit(area.period_end))


def within_period(df: DataFrame, area: StudyArea = StudyArea()) -> DataFrame:
    """Keep start <= ts < end, by the report's own time rather than the file it came in."""
    return df.where(in_period(area))


def in_radius(area: StudyArea) -> Column:
    return haversine_km("lat", "lon", area.center_lat, area.center_lon) <= F.lit(area.radius_km)


def within_radius(df: DataFrame, area: StudyArea = StudyArea()) -> DataFrame:
    """Keep reports within the area's radius of its centre by great-circle distance.

    Run after ``within_bbox``: Catalyst cannot derive a box from trigonometry, so the cheap
    box comparison goes first and the circle only refines it.
    """
    return df.where(in_radius(area))


def is_allowed_class(filters: VesselFilters) -> Column:
    return F.col("mobile_type").isin(*filters.allowed_classes)


def allowed_class(df: DataFrame, filters: VesselFilters = VesselFilters()) -> DataFrame:
    """Keep transponder classes in the allow-list, exact text; null class drops."""
    return df.where(is_allowed_class(filters))


def is_not_stationary(filters: VesselFilters) -> Column:
    return F.col("nav_status").isNull() | ~F.col("nav_status").isin(*filters.stationary_statuses)


def exclude_stationary(df: DataFrame, filters: VesselFilters = VesselFilters()) -> DataFrame:
    """Drop reports declaring a stationary status, exact text; null status stays."""
    return df.where(is_not_stationary(filters))


def is_moving(filters: VesselFilters) -> Column:
    return F.col("sog") >= F.lit(filters.min_sog_knots)


def min_speed(df: DataFrame, filters: VesselFilters = VesselFilters()) -> DataFrame:
    """Keep sog >= the minimum; null drops, NaN (ordered above every number) stays."""
    return df.where(is_moving(filters))


def _contains_any(text: Column, terms) -> Column:
    cond = F.lit(False)
    for term in terms:
        cond = cond | F.contains(text, F.lit(term))
    return cond


def is_not_service_type(filters: VesselFilters) -> Column:
    return F.col("ship_type").isNull() | ~_contains_any(
        F.lower("ship_type"), filters.service_type_terms
    )


def exclude_service_types(df: DataFrame, filters: VesselFilters = VesselFilters()) -> DataFrame:
    """Drop reports whose lower-cased ship type contains a service term anywhere; null stays."""
    return df.where(is_not_service_type(filters))


def is_not_service_name(filters: VesselFilters) -> Column:
    return F.col("name").isNull() | ~_contains_any(F.upper("name"), filters.service_name_terms)


def exclude_service_names(df: DataFrame, filters: VesselFilters = VesselFilters()) -> DataFrame:
    """Drop reports whose upper-cased name contains a service term anywhere; null stays.

    Matching is unanchored and per row, so 'PORTUGAL STAR' drops ('TUG') and 'KBV302' stays.
    """
    return df.where(is_not_service_name(filters))


@functools.lru_cache(maxsize=64)
def row_filter_stages(area: StudyArea = StudyArea(), filters: VesselFilters = VesselFilters()):
    """The ten row filters in job order, as (stage name, predicate) pairs.

    Columns are unresolved expressions, so one set serves every DataFrame; it is built once per
    parameter set because building Columns is a round trip to the JVM per operation.
    """
    return [
        ("require_keys", keys_present()),
        ("within_bbox", in_bbox(area)),
        ("ship_stations", is_ship_station(filters)),
        ("within_period", in_period(area)),
        ("within_radius", in_radius(area)),
        ("allowed_class", is_allowed_class(filters)),
        ("exclude_stationary", is_not_stationary(filters)),
        ("min_speed", is_moving(filters)),
        ("exclude_service_types", is_not_service_type(filters)),
        ("exclude_service_names", is_not_service_name(filters)),
    ]


# Evaluation order of the combined filter: bare-column tests first (Parquet can apply them at
# the scan, and they are cheap), then the great-circle radius, then the ones that parse the
# report time. The conjuncts are checked in this order with early exit, so the costly ones only
# run on rows that survived the cheap ones. The result is the same in any order.
COST_ORDER = (
    "within_bbox", "ship_stations", "allowed_class", "min_speed", "exclude_stationary",
    "exclude_service_types", "exclude_service_names", "within_radius", "require_keys", "within_period",
)


def moving_vessel_reports(
    positions: DataFrame, area: StudyArea = StudyArea(), filters: VesselFilters = VesselFilters()
) -> DataFrame:
    """All ten row filters on normalized positions, before the jump filter."""
    stages = dict(row_filter_stages(area, filters))
    cond = None
    for name in COST_ORDER:
        cond = stages[name] if cond is None else cond & stages[name]
    return positions.where(cond)
