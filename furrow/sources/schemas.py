"""Declared schemas of the source tables."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

# Maps our column names to the source headers for the 21 fields of a census download.
CENSUS_HEADERS = {
    "program_name": "Program",
    "census_year": "Year",
    "period_name": "Period",
    "week_ending": "Week Ending",
    "geo_level": "Geo Level",
    "state_name": "State",
    "state_ansi": "State ANSI",
    "ag_district": "Ag District",
    "ag_district_code": "Ag District Code",
    "county_name": "County",
    "county_ansi": "County ANSI",
    "zip_code": "Zip Code",
    "region_name": "Region",
    "watershed_code": "watershed_code",
    "watershed": "Watershed",
    "commodity": "Commodity",
    "data_item": "Data Item",
    "domain_name": "Domain",
    "domain_category": "Domain Category",
    "value_text": "Value",
    "cv_text": "CV (%)",
}

CENSUS_FIELDS = ", ".join(
    f"{name} {'int' if name == 'census_year' else 'string'}" for name in CENSUS_HEADERS
)
_AREA_FIELDS = "line_no bigint, fips bigint, state_code string, area_name string"

SCHEMAS = {
    "census_raw": f"line_no bigint, {CENSUS_FIELDS}, loaded_at timestamp",
    "census_files": "file_id bigint, file_name string, received_at timestamp, csv_text string",
    "counties": (
        "fips bigint, county_name string, state_name string, state_fips string, "
        "cnty_fips string, sqmi double, centroid_x double, centroid_y double"
    ),
    "state_codes": "state_fips string, state_code string, state_name string",
    "population_wide": _AREA_FIELDS,
    "unemployment_wide": _AREA_FIELDS,
    "weather_responses": (
        "response_id bigint, fips bigint, fetched_at timestamp, http_status int, payload string"
    ),
    "station_readings": (
        "station string, fips bigint, obs_date string, datatype string, flags string, "
        "reading double, sent_at timestamp"
    ),
    "county_vertices": (
        "fips bigint, state_fips string, segment_no int, vertex_no int, lon double, lat double"
    ),
}


@dataclass(frozen=True)
class WideIndicator:
    """A wide-format table with one column per published year, plus its declared columns."""

    table: str
    prefix: str
    dtype: str

    def column(self, year: int) -> str:
        """Return the column name for a year."""
        return f"{self.prefix}_{year}"

    def schema(self, years: Iterable[int]) -> str:
        """Return the table's DDL schema string for the given years."""
        return ", ".join(
            [_AREA_FIELDS, *(f"{self.column(year)} {self.dtype}" for year in years)]
        )

    def years_in(self, columns: Iterable[str]) -> list[int]:
        """Extract the years from matching column names, in ascending order."""
        matches = (
            re.fullmatch(rf"{self.prefix}_([0-9]{{4}})", name.lower())
            for name in columns
        )
        return sorted(int(match[1]) for match in matches if match)


INDICATORS = {
    "population": WideIndicator("population_wide", "pop_estimate", "string"),
    "unemployment": WideIndicator("unemployment_wide", "unemployment_rate", "double"),
}


def get_declared_columns(table: str, years: Iterable[int] = ()) -> dict[str, str]:
    """Map a table's required columns to their types, including year columns for a wide table."""
    wide_schemas = {
        indicator.table: indicator.schema(years) for indicator in INDICATORS.values()
    }
    return dict(column.split() for column in (SCHEMAS | wide_schemas)[table].split(","))
