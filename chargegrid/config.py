"""Feed constants and planning parameters, with their defaults."""

from __future__ import annotations

import math
from dataclasses import dataclass

# Canonical status values and their equivalents in the national feed.
AVAILABLE = "Disponible"
OCCUPIED = "Occupé (en charge)"
UNKNOWN = "Inconnu"
NATIONAL_AVAILABLE = "libre"
NATIONAL_OCCUPIED = "occupe"
NATIONAL_UNKNOWN = "inconnu"
STATUS_MAPPING = {
    NATIONAL_AVAILABLE: AVAILABLE,
    NATIONAL_OCCUPIED: OCCUPIED,
    NATIONAL_UNKNOWN: UNKNOWN,
}

# Power bands as (inclusive upper bound in kW, label). The first band starts above 0 kW.
POWER_BANDS = (
    (7.0, "Lente (≤7 kW)"),
    (22.0, "Normale (7-22 kW)"),
    (999.0, "Rapide (>22 kW)"),
)
# Default range of the map's power filter.
ANY_POWER_KW = (0.0, math.inf)

# Stress levels in increasing severity, and the EVs-per-charge-point thresholds for AMBER and RED.
GREEN, AMBER, RED = "VERT", "AMBRE", "ROUGE"
STRESS_THRESHOLDS = (15.0, 35.0)

# The UTC hours at which the feeds are collected each day.
COLLECTION_HOURS = (5, 14)

ENERGY_YEAR = 2022
# Number of records in a full page from the electricity API.
ENERGY_PAGE_SIZE = 993
PLANNING_SCENARIO = "central"
PLANNING_HORIZON = 3
EARTH_RADIUS_M = 6_371_000.0

# A district is the last two digits of a code. This limit keeps per-district tables small enough to broadcast and rank.
MAX_DISTRICTS = 99


@dataclass(frozen=True)
class Territory:
    """Planning area whose postcodes start with ``department`` and whose commune codes start with ``commune_prefix``."""

    department: str = "75"
    commune_prefix: str = "751"
    districts: int = 20

    def __post_init__(self) -> None:
        if not (self.department.isdigit() and self.commune_prefix.isdigit()):
            raise ValueError("department and commune_prefix must be digits")
        if not 1 <= self.districts <= MAX_DISTRICTS:
            raise ValueError(f"a territory has 1 to {MAX_DISTRICTS} districts")

    @property
    def commune_codes(self) -> list[str]:
        return [
            f"{self.commune_prefix}{district:02d}"
            for district in range(1, self.districts + 1)
        ]


@dataclass(frozen=True)
class Provider:
    """Key columns and format settings for a provider's charge-point registry and status feed."""

    feed: str
    source: str
    registry_key: str
    report_key: str
    status_column: str
    time_column: str
    longitude_first: bool
    slice_minutes: int

    @property
    def registry_table(self) -> str:
        return f"{self.feed}_registry"

    @property
    def status_table(self) -> str:
        return f"{self.feed}_status"


@dataclass(frozen=True)
class ProjectionConfig:
    """Demand projection settings: annual growth per scenario, horizons in years, and EVs and MWh per charge point."""

    growth_rates: tuple[tuple[str, float], ...] = (
        ("bas", 0.20),
        ("central", 0.40),
        ("haut", 0.60),
    )
    horizons: tuple[int, ...] = (1, 2, 3, 4, 5)
    target_pressure: float = 10.0
    mwh_per_point: float = 2.5
    pressure_without_points: float = 999.0

    def __post_init__(self) -> None:
        if not (self.growth_rates and self.horizons and self.target_pressure > 0):
            raise ValueError(
                "an outlook needs a scenario, a horizon and a positive target pressure"
            )

    @property
    def scenarios(self) -> list[str]:
        return [name for name, _ in self.growth_rates]


@dataclass(frozen=True)
class CandidateGrid:
    """Grid of candidate sites, in degrees. Node (row_no, col_no) is that many steps north and east of the origin."""

    latitude: float = 48.815
    longitude: float = 2.22
    step: float = 0.003

    def __post_init__(self) -> None:
        if not 0 < self.step < math.inf:
            raise ValueError("the lattice step must be positive and finite")


@dataclass(frozen=True)
class CoverageConfig:
    """A site is covered within ``radius_m`` of a charge point, and excluded at ``cutoff_m`` (if set) or beyond."""

    radius_m: float = 300.0
    cutoff_m: float | None = 500.0


@dataclass(frozen=True)
class DbscanConfig:
    """DBSCAN settings: a core point has at least ``min_samples`` points within ``eps_m`` metres, including itself."""

    name: str
    eps_m: float
    min_samples: int

    def __post_init__(self) -> None:
        if not 0 < self.eps_m < math.inf or self.min_samples < 1:
            raise ValueError(
                "eps_m must be positive and finite, and min_samples at least 1"
            )


MUNICIPAL = Provider(
    feed="municipal",
    source="belib",
    registry_key="id_pdc_local",
    report_key="id_pdc",
    status_column="statut_pdc",
    time_column="last_updated",
    longitude_first=False,
    slice_minutes=2,
)
NATIONAL = Provider(
    feed="national",
    source="gireve",
    registry_key="id_pdc_itinerance",
    report_key="id_pdc_itinerance",
    status_column="occupation_pdc",
    time_column="horodatage",
    longitude_first=True,
    slice_minutes=5,
)
# In order of precedence when both providers list the same charge point.
PROVIDERS = (MUNICIPAL, NATIONAL)

MAIN_MODEL = DbscanConfig("coverage_main", eps_m=300.0, min_samples=2)
COARSE_MODEL = DbscanConfig("coverage_coarse", eps_m=955.65, min_samples=5)
PRESET_MODELS = (MAIN_MODEL, COARSE_MODEL)
MIN_SAMPLES_CHOICES = (2, 3, 4, 5)

# Weight of demand in a site's priority score. Distance gets the remaining weight.
DEMAND_WEIGHT = 0.9
