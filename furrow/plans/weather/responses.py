"""Parse the saved responses to per-county weather API requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, isnotnull, struct, substring_index, transform

from furrow.functions.numbers import finite_or_null
from furrow.functions.text import format_text, extract_year
from furrow.operators.ordering import deduplicate_by_key
from furrow.operators.reshape import pivot_mean
from furrow.plans.weather.measures import DATATYPES
from furrow.runtime import materialize, spread
from furrow.scope import Scope
from furrow.sources.inputs import SourceTables
from furrow.sources.payloads import flatten_json, split_keys_by_outcome, parse_payloads

# The parser skips fields that are not in the schema, so each job declares only those it reads.
VALUE_SCHEMA = "value double"
READING_SCHEMA = f"date string, datatype string, {VALUE_SCHEMA}"
RECORD_SCHEMA = f"station string, {READING_SCHEMA}"
# Maximum number of records returned per request.
PAGE_SIZE = 1000


def parse_census_year_records(responses: DataFrame, years: Sequence[int]) -> DataFrame:
    """Parse responses and filter ``results`` to finite readings of the study's measures in ``years``.

    Filtering within the array avoids shuffling raw payloads to find each county's latest response.
    """

    def get_year_string(record: Column) -> Column:
        return substring_index(record.date, "-", 1)

    def is_relevant(record: Column) -> Column:
        in_years = get_year_string(record).isin([f"{year:04d}" for year in years])
        return (
            record.datatype.isin(list(DATATYPES))
            & in_years
            & isnotnull(finite_or_null(record.value))
        )

    def to_reading(record: Column) -> Column:
        return struct(
            get_year_string(record).cast("int").alias("census_year"),
            record.datatype.alias("datatype"),
            record.value.alias("reading"),
        )

    parsed = parse_payloads(responses, "payload", READING_SCHEMA)
    return parsed.withColumn(
        "results", transform(F.filter("results", is_relevant), to_reading)
    )


def compute_station_means(
    responses: DataFrame, keys: Sequence[str] = ("fips",)
) -> DataFrame:
    """Average the filtered readings by ``keys`` and year, pivoting to one column per measure."""
    records = responses.select(*keys, inline("results"))
    return pivot_mean(records, [*keys, "census_year"], "datatype", "reading", DATATYPES)


def weather_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten every valid response into one typed row per station record.

    Responses are deduplicated by ``response_id``, and malformed responses produce no rows.
    Deduplication shuffles only the payloads of responses with duplicate IDs.
    """
    responses = SourceTables(spark, input_dir).table("weather_responses")
    duplicate_ids = materialize(
        responses.groupBy("response_id").count().filter("count > 1")
    )
    non_duplicates = spread(responses).join(duplicate_ids, "response_id", "left_anti")
    duplicates = responses.join(duplicate_ids, "response_id", "left_semi")
    deduplicated = non_duplicates.unionByName(
        deduplicate_by_key(duplicates, ["response_id"], ["fips"])
    )
    return flatten_json(
        deduplicated, ["response_id", "fips"], "payload", RECORD_SCHEMA
    ).select(
        "response_id",
        "record_no",
        "fips",
        extract_year("date").alias("obs_year"),
        "datatype",
        "station",
        finite_or_null("value").alias("reading"),
    )


def weather_fetch_failures(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """List the counties with no valid response, with the failure reason and the request to retry."""
    inputs = SourceTables(spark, input_dir, scope)
    responses = inputs.table("weather_responses", spread_out=True)
    parsed = parse_payloads(responses, "payload", VALUE_SCHEMA)
    _, failures = split_keys_by_outcome(
        inputs.table("counties"), parsed, "fips", "response_id"
    )
    date_params = (
        f"startdate={scope.base_year}-01-01&enddate={scope.current_year}-12-31"
    )
    request = format_text(f"locationid=FIPS:%d&limit={PAGE_SIZE}&{date_params}", "fips")
    return failures.withColumn("request", request)
