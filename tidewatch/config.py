"""Parameters of the detection, with the study's defaults.

Every operator takes these as arguments, so another sea area, month or threshold is a new
dataclass instance, not a code change.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

NM_KM = 1.852
EARTH_RADIUS_KM = 6371.0088


@dataclass(frozen=True)
class StudyArea:
    """Where and when to look: a circle inside a bounding box, and a half-open period in UTC."""

    center_lat: float = 55.225
    center_lon: float = 14.245
    radius_nm: float = 50.0
    lat_min: float = 54.0
    lat_max: float = 56.5
    lon_min: float = 12.5
    lon_max: float = 16.0
    period_start: datetime = datetime(2021, 12, 1, tzinfo=timezone.utc)
    period_end: datetime = datetime(2022, 1, 1, tzinfo=timezone.utc)

    @property
    def radius_km(self) -> float:
        return self.radius_nm * NM_KM


@dataclass(frozen=True)
class VesselFilters:
    """Which reports count as a moving commercial vessel."""

    # Ship station identities (maritime identification digits 2xx to 7xx).
    mmsi_min: int = 200000000
    mmsi_max: int = 799999999
    # Transponder classes kept, exact text.
    allowed_classes: tuple[str, ...] = ("Class A",)
    # Navigational statuses that mean the vessel is not moving, exact text.
    stationary_statuses: tuple[str, ...] = ("Moored", "At anchor", "Aground")
    min_sog_knots: float = 0.5
    # Lower-case substrings of ship types doing routine close-quarters work.
    service_type_terms: tuple[str, ...] = (
        "pilot", "tug", "search and rescue", "dredg", "tender", "anti-pollution", "law enforcement",
    )
    # Upper-case substrings of names of pilot, tug, rescue and coast guard craft.
    service_name_terms: tuple[str, ...] = ("PILOT", "TUG", "RESCUE", "KBV ", "SAR ")
    # Implied speed between consecutive reports above which a report is a GPS jump.
    max_plausible_knots: float = 60.0


@dataclass(frozen=True)
class Detection:
    """How close, how long and how fast an encounter must be to qualify."""

    cell_deg: float = 0.01
    bucket_seconds: int = 60
    close_m: float = 500.0
    min_close_minutes: int = 2
    max_close_minutes: int = 30
    min_mean_sog_knots: float = 2.0
    collision_m: float = 100.0
    trajectory_minutes: int = 10


@dataclass(frozen=True)
class Settings:
    """All parameters of one detection run."""

    area: StudyArea = field(default_factory=StudyArea)
    filters: VesselFilters = field(default_factory=VesselFilters)
    detection: Detection = field(default_factory=Detection)


DEFAULT = Settings()
