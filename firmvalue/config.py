"""Configuration for the extract, the build and the leaderboards."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Ids of companies whose quotes are known to be faulty.
EXCLUDED_COMPANIES = (
    "123916",
    "033625",
    "181283",
    "313077",
    "290168",
    "015520",
    "034290",
    "201355",
    "170818",
    "250484",
    "024584",
)
# Headquarters countries whose quotes are distorted, mostly by hyperinflation.
EXCLUDED_COUNTRIES = ("ZWE", "BRA", "VEN", "ARG")

# Prices and factors have few decimal places, so ratios of values below this are mostly rounding noise.
PRECISION_FLOOR = 0.01
# Market cap, in billions of dollars, that a company must reach at least once to be included.
SIZE_FLOOR = 0.1
# A year passes the zero-sum check if its total is within either tolerance (the second is relative to gross value).
ABSOLUTE_TOLERANCE = 1e-10
RELATIVE_TOLERANCE = 1e-12

ALL = "All"
COMPANIES, COUNTRIES, SECTORS = VIEWS = ("Companies", "Countries", "Sectors")
DEFAULT_PERIOD_YEARS = 20


@dataclass(frozen=True)
class DateRange:
    """Inclusive range of quote dates to extract."""

    start: date = date(1998, 12, 1)
    end: date = date(2025, 1, 1)

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the range starts on {self.start}, after its end on {self.end}"
            )


@dataclass(frozen=True)
class BuildConfig:
    """Build settings: the companies and years in the market universe, and the base year for discounting."""

    years: tuple[int, int] = (1999, 2024)
    base_year: int = 2018
    size_floor: float = SIZE_FLOOR
    excluded_companies: tuple[str, ...] = EXCLUDED_COMPANIES
    excluded_countries: tuple[str, ...] = EXCLUDED_COUNTRIES
    precision_floor: float = PRECISION_FLOOR
    tolerance: float = ABSOLUTE_TOLERANCE

    def __post_init__(self) -> None:
        if self.years[0] > self.years[1]:
            raise ValueError(f"years must be given as (first, last), not {self.years}")
        if self.precision_floor <= 0:
            raise ValueError(
                "precision_floor must be positive, because returns divide by prices and factors"
            )

    @property
    def base_month(self) -> int:
        """December of the base year, as yyyymm."""
        return self.base_year * 100 + 12

    @property
    def dates(self) -> DateRange:
        """Date range covering ``years`` plus the preceding December, which is needed to compute the first return."""
        first_year, last_year = self.years
        return DateRange(date(first_year - 1, 12, 1), date(last_year, 12, 31))


@dataclass(frozen=True)
class BoardQuery:
    """Leaderboard query parameters. If ``years`` is not set, the query covers the latest twenty years."""

    view: str = COMPANIES
    years: tuple[int, int] | None = None
    country: str = ALL
    sector: str = ALL
    max_rows: int = 20
    search: str = ""
    active_in_first_year: bool = False
    active_in_last_year: bool = False

    def __post_init__(self) -> None:
        if self.view not in VIEWS:
            raise ValueError(f"view must be one of {VIEWS}, not {self.view!r}")
        if self.max_rows < 0:
            raise ValueError("max_rows must not be negative")
