"""Streaming jobs that incrementally update county weather from responses and station readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, inline, struct, window

from furrow.functions.text import extract_year
from furrow.operators.filters import drop_incomplete_rows
from furrow.operators.summaries import group_mean
from furrow.plans.weather.measures import WEATHER_COLUMNS
from furrow.plans.weather.responses import (
    PAGE_SIZE,
    VALUE_SCHEMA,
    parse_census_year_records,
    compute_station_means,
)
from furrow.runtime import run_concurrently, materialize
from furrow.scope import Scope
from furrow.sources.inputs import SourceTables
from furrow.sources.payloads import get_latest_valid_responses, parse_payloads
from furrow.sources.store import open_store
from furrow.streaming.arrivals import catch_up, read_source_stream
from furrow.streaming.tables import StreamTable, build_latest_row_query

_YEAR_FIELDS = ", ".join(
    ["census_year: int", *(f"{name}: double" for name in WEATHER_COLUMNS)]
)
_COUNTY_WEATHER_SCHEMA = (
    f"fips bigint, response_id bigint, years array<struct<{_YEAR_FIELDS}>>"
)
_INVALID_RESPONSES_SCHEMA = "response_id bigint, fips bigint, fetched_at timestamp, failure string, payload string"
_READINGS_SCHEMA = "station string, obs_year int, datatype string, sent_at timestamp, reading double, fips bigint"
_HOURLY_STATS_SCHEMA = (
    "hour_start timestamp, responses bigint, failures bigint, "
    "record_count bigint, full_pages bigint"
)


def stream_weather_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    scope: Scope = Scope(),
) -> DataFrame:
    """Maintain weather means per county and census year as responses and retries arrive.

    ``county_weather`` stores all of a county's years in one row, so a newer response also removes
    any years it omits. Invalid responses go to ``response_quarantine`` and never overwrite data.
    """
    sources = SourceTables(spark, input_dir, scope)
    store = open_store(spark, output_dir)
    latest_row_query = build_latest_row_query(["fips"], "response_id")
    weather_table = StreamTable(
        store, "county_weather", _COUNTY_WEATHER_SCHEMA, latest_row_query
    )
    quarantine_table = StreamTable(
        store, "response_quarantine", _INVALID_RESPONSES_SCHEMA
    )
    key_cols = ["fips", "response_id"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(batch_df)
        latest_df = get_latest_valid_responses(parsed_df, *key_cols)
        years_expr = collect_list(struct("census_year", *WEATHER_COLUMNS)).alias(
            "years"
        )
        means_df = compute_station_means(latest_df).groupBy("fips").agg(years_expr)
        updates_df = latest_df.select(*key_cols).join(means_df, "fips", "left")
        run_concurrently(
            spark,
            lambda: weather_table.write(updates_df, batch_id),
            lambda: quarantine_table.write(
                parsed_df.filter("failure IS NOT NULL"), batch_id
            ),
        )

    responses_df = parse_census_year_records(
        read_source_stream(sources, "weather_responses", store), scope.years
    )
    pruned_df = responses_df.withColumn("payload", expr("nvl2(failure, payload, NULL)"))
    catch_up(pruned_df, store, weather_table.name, process_batch)
    quarantine_table.finish()
    panel_df = weather_table.finish().select(*key_cols, inline("years"))
    return panel_df.select("fips", "census_year", "response_id", *WEATHER_COLUMNS)


def stream_station_corrections(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain county means, handling duplicate, corrected, retracted and late station readings.

    ``current_readings`` holds the last row sent per station, year and datatype; ties go to the
    greater reading and then county. A row with a null reading or county acts as a tombstone.
    """
    sources = SourceTables(spark, input_dir)
    store = open_store(spark, output_dir)
    key_cols = ["station", "obs_year", "datatype"]
    readings_table = StreamTable(
        store, "current_readings", _READINGS_SCHEMA, build_latest_row_query(key_cols)
    )
    readings_df = read_source_stream(sources, "station_readings", store)
    latest_df = (
        drop_incomplete_rows(
            readings_df.withColumn("obs_year", extract_year("obs_date")), key_cols
        )
        .groupBy(*key_cols)
        .agg(expr("max(struct(sent_at, reading, fips)) AS latest"))
        .select(*key_cols, "latest.*")
    )
    catch_up(latest_df, store, readings_table.name, readings_table.write)
    active_df = drop_incomplete_rows(readings_table.finish(), ["fips", "reading"])
    group_cols = ["fips", "obs_year", "datatype"]
    return group_mean(active_df, group_cols, "reading", "mean_reading", "station_count")


def stream_fetch_health(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track hourly response, failure and record counts for weather downloads in ``fetch_health``.

    Hours are in UTC. Responses are deduplicated no matter how late a duplicate arrives, and
    ``full_pages`` counts those that hit the request limit and so may be truncated.
    """
    sources = SourceTables(spark, input_dir)
    store = open_store(spark, output_dir)
    health_table = StreamTable(
        store,
        "fetch_health",
        _HOURLY_STATS_SCHEMA,
        build_latest_row_query(["hour_start"]),
    )
    responses_df = read_source_stream(sources, "weather_responses", store)
    hourly_stats_df = (
        parse_payloads(responses_df, "payload", VALUE_SCHEMA)
        .selectExpr(
            "response_id", "fetched_at", "nvl(array_size(results), 0) AS records"
        )
        .dropDuplicates(["response_id"])
        .groupBy(window("fetched_at", "1 hour"))
        .agg(
            expr("count(*) AS responses"),
            expr("count_if(records = 0) AS failures"),
            expr("sum(records) AS record_count"),
            expr(f"count_if(records >= {PAGE_SIZE}) AS full_pages"),
        )
        .withColumn("hour_start", col("window.start"))
    )
    catch_up(hourly_stats_df, store, health_table.name, health_table.write)
    return health_table.finish()
