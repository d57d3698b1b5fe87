"""Unpivot the wide population and unemployment files into county-year rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by, nullif, regexp_replace, trim

from furrow.functions.numbers import parse_number, percent_change, safe_ratio
from furrow.functions.text import normalize_key, nth_token
from furrow.operators.columns import with_column_computed_once
from furrow.operators.filters import filter_by_value
from furrow.operators.joins import join_ignore_case
from furrow.operators.ordering import deduplicate_by_key, skip_first_rows, sort_rows
from furrow.operators.reshape import (
    cross_join_periods,
    union_with_source,
    unpivot_periods,
)
from furrow.runtime import run_concurrently
from furrow.scope import Scope
from furrow.sources.inputs import SourceTables
from furrow.sources.schemas import INDICATORS, WideIndicator
from furrow.sources.store import open_store

# Matches the suffix after the county name, e.g. " County, AV" in "Long Creek County, AV".
_AREA_SUFFIX_PATTERN = r"(?: County(?:, [A-Z]{2})?|, [A-Z]{2})\z"


def _as_number(col_name: str, indicator: WideIndicator) -> Column:
    return parse_number(col_name) if indicator.dtype == "string" else col(col_name)


def extract_county_estimates(
    wide_df: DataFrame, indicator: WideIndicator, years: Sequence[int]
) -> DataFrame:
    """Unpivot an indicator's county estimates for ``years``, skipping each state's leading total row."""
    counties = skip_first_rows(
        wide_df.dropna(subset=["state_code"]), 1, ["line_no"], ["state_code"]
    )
    county_name = nullif(
        regexp_replace(trim("area_name"), _AREA_SUFFIX_PATTERN, ""), lit("")
    )
    named_counties = with_column_computed_once(counties, "county_name", county_name)
    county_cols = ["fips", "state_code", "county_name"]
    year_cols = [indicator.column(year) for year in years]
    long_df = unpivot_periods(
        named_counties, ["line_no", *county_cols], year_cols, "cell", "census_year"
    )
    estimate = _as_number("cell", indicator).alias("estimate")
    return long_df.select("line_no", "census_year", *county_cols, estimate)


def load_indicators(inputs: SourceTables) -> dict[str, DataFrame]:
    """Load county estimates for both census years, keyed by indicator name."""

    def load_indicator(indicator: WideIndicator) -> DataFrame:
        return extract_county_estimates(
            inputs.table(indicator.table), indicator, inputs.scope.years
        )

    loaders = (partial(load_indicator, indicator) for indicator in INDICATORS.values())
    return dict(zip(INDICATORS, run_concurrently(inputs.spark, *loaders)))


def indicator_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    scope: Scope = Scope(),
) -> DataFrame:
    """Unpivot both indicators into county rows for the census years, excluding state totals.

    Saves ``population`` and ``unemployment``, latest year first.
    """
    indicators = load_indicators(SourceTables(spark, input_dir, scope))
    saved_tables = open_store(spark, output_dir).save_all(
        {
            name: sort_rows(df, ["-census_year", "line_no"])
            for name, df in indicators.items()
        }
    )
    return union_with_source(saved_tables, "indicator")


def indicator_year_series(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Build a yearly series of both indicators per county, with population density and growth.

    Years are inferred from the source columns. Counties are deduplicated, keeping the first row.
    """
    inputs = SourceTables(spark, input_dir, scope)
    counties = inputs.table("counties").select("fips", "sqmi")
    years = set()
    for name, indicator in INDICATORS.items():
        wide_df = deduplicate_by_key(
            inputs.table(indicator.table), ["fips"], ["line_no"]
        )
        published_years = indicator.years_in(wide_df.columns)
        map_args = ", ".join(
            f"{year}, {indicator.column(year)}" for year in published_years
        )
        series = wide_df.selectExpr("fips", f"map({map_args}) AS {name}")
        counties = counties.join(series, "fips", "left")
        years.update(published_years)

    county_years = cross_join_periods(counties, "obs_year", sorted(years)).withColumns(
        {name: expr(f"{name}[obs_year]") for name in INDICATORS}
        | {"previous": expr("population[obs_year - 1]")}
    )
    parsed = county_years.withColumns(
        {name: parse_number(name) for name in ("population", "previous")}
    )
    return parsed.select(
        "fips",
        "obs_year",
        *INDICATORS,
        safe_ratio("population", "sqmi").alias("pop_density"),
        percent_change("previous", "population").alias("population_growth"),
    )


def state_total_row_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that each state's first row, which the study drops, is the state total."""
    inputs = SourceTables(spark, input_dir)
    area_dfs = {
        name: inputs.table(indicator.table).select("line_no", "state_code", "area_name")
        for name, indicator in INDICATORS.items()
    }
    areas = union_with_source(area_dfs, "indicator").dropna(subset=["state_code"])
    states = inputs.table("state_codes").select("state_code", "state_name")
    state_total_rows = (
        join_ignore_case(
            areas, states.toDF("named_code", "name"), [("area_name", "name")]
        )
        .filter("named_code = state_code")
        .groupBy("indicator", "state_code")
        .agg(F.min("line_no").alias("total_line_no"))
    )
    first_rows = areas.groupBy("indicator", "state_code").agg(
        F.min("line_no").alias("first_line_no"),
        min_by("area_name", "line_no").alias("first_area_name"),
        expr("count(*) - 1 AS other_rows"),
    )
    return first_rows.join(
        state_total_rows, ["indicator", "state_code"], "left"
    ).selectExpr(
        "indicator",
        "state_code",
        "first_line_no",
        "first_area_name",
        "total_line_no",
        "first_line_no <=> total_line_no AS first_is_total",
        "other_rows",
    )


def first_word_match_audit(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """List indicator rows that are unmatched or mismatched when joined on a county's first word.

    That join key truncates ``Long Creek County`` to ``Long``. The row is then ``lost``, or
    ``misplaced`` if it matches another county in the state, given by ``matched_fips``. Rows that
    still match the correct county, as ``Darwin Parish`` matches ``Darwin``, are excluded.
    """
    inputs = SourceTables(spark, input_dir, scope)
    panel = union_with_source(load_indicators(inputs), "indicator")
    truncated = (
        filter_by_value(panel, "census_year", scope.base_year)
        .withColumn("first_word", nth_token("county_name", 1, " "))
        .filter("first_word != trim(county_name)")
        .withColumn("county_key", normalize_key("first_word"))
    )
    county_lookup = (
        inputs.table("counties")
        .join(inputs.table("state_codes"), "state_fips")
        .groupBy("state_code", normalize_key("county_name").alias("county_key"))
        .agg(F.min("fips").alias("matched_fips"))
    )
    joined = truncated.join(county_lookup, ["state_code", "county_key"], "left")
    return joined.filter("(matched_fips = fips) IS NOT true").selectExpr(
        "indicator",
        "line_no",
        "state_code",
        "county_name",
        "first_word",
        "matched_fips",
        "nvl2(matched_fips, 'misplaced', 'lost') AS outcome",
    )
