"""Configurable parameters of the compensation scheme."""

import math
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Policy:
    """Settlement year, daily rate per square metre and daily compensation cap."""

    year: int = 2023
    rate_ils: float = 100.0
    cap_ils: float = 10_000.0

    def __post_init__(self) -> None:
        if not date.min.year <= self.year <= date.max.year:
            raise ValueError(f"year {self.year} is not a calendar year")
        if not (0 <= self.rate_ils < math.inf and 0 < self.cap_ils < math.inf):
            raise ValueError(
                "rate and cap must be finite, the rate at least 0, the cap above it"
            )

    def daily_amount(self, area_column: str = "shetach") -> str:
        """Return a SQL expression for daily compensation: floor area times rate, up to the cap."""
        return f"least(double({self.cap_ils}), coalesce({area_column}, 0) * double({self.rate_ils}))"


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for matching a business to a street segment, in the map's planar units.

    A segment within ``near_m`` is a regular match and one within ``fallback_m`` a fallback match.
    Among segments whose range contains the house number, those at least ``long_m`` long are
    preferred.
    """

    near_m: float = 400.0
    fallback_m: float = 1000.0
    long_m: float = 300.0

    def __post_init__(self) -> None:
        if min(self.near_m, self.fallback_m) <= 0:
            raise ValueError("the matching distances must be positive")

    @property
    def reach_m(self) -> float:
        """Maximum search radius; beyond it, a segment can only match by house number."""
        return max(self.near_m, self.fallback_m)


@dataclass(frozen=True)
class PayoutLimits:
    """Data quality thresholds above which a payout table triggers a warning."""

    total_ils: float = 10_000_000_000.0
    rows_per_business: int = 365
