"""Configuration for the scope of a study run."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Scope:
    """The two census years to compare and an optional state (name, abbreviation or FIPS code).

    ``weather_fallback`` uses adjacent years for counties with no weather data in either census year.
    ``weather_cohort`` restricts the study to counties with weather data for the base year.
    ``saved_in`` is the output directory of a previous full study run. Jobs reuse its fact and
    change tables if they were built from the same sources and scope.
    """

    base_year: int = 2012
    current_year: int = 2017
    state: str | None = None
    weather_fallback: bool = False
    weather_cohort: bool = False
    saved_in: str | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        if self.base_year >= self.current_year:
            raise ValueError(
                f"base year {self.base_year} must lie before {self.current_year}"
            )

    @property
    def years(self) -> list[int]:
        """The two census years."""
        return [self.base_year, self.current_year]

    @property
    def fallback_years(self) -> list[int]:
        """The fallback year for each of the two census years."""
        return [self.base_year + 1, self.current_year - 1]

    @property
    def span(self) -> list[int]:
        """All years from the base year to the current year, inclusive."""
        return list(range(self.base_year, self.current_year + 1))
