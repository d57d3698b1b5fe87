"""Parsing of saved API responses: JSON objects with their records in a ``results`` array."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    concat_ws,
    count_distinct,
    expr,
    from_json,
    get,
    lit,
    max_by,
    posexplode,
    sha2,
    transform,
    trim,
    when,
)

from furrow.operators.columns import with_column_computed_once
from furrow.operators.joins import filter_to_cohort
from furrow.operators.ordering import deduplicate_by_key

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_payloads(df: DataFrame, payload_col: str, record_schema: str) -> DataFrame:
    """Parse JSON payloads into typed ``results`` and a ``failure`` reason that is null if valid.

    The reason is ``no_payload`` for a blank payload, ``malformed`` if it is not exactly one complete
    JSON object, and ``no_results`` without a non-empty array. A type mismatch nulls only that field.
    """
    # Spark ignores anything after the first JSON value. To detect trailing content, parse the
    # payload as the middle of exactly three array elements. The other two are sentinels that hold
    # the payload's hash, so the payload cannot forge them.
    sentinel = concat(lit('{"_seal":"'), "_seal", lit('"}'))
    envelope = concat(
        lit('{"_body":['), concat_ws(",", sentinel, payload_col, sentinel), lit("]}")
    )
    envelope_schema = (
        f"_body array<struct<results: array<struct<{record_schema}>>, _seal: string>>"
    )
    # One non-object element nulls the whole typed array, so fall back to parsing each element.
    raw_records = from_json(payload_col, "results array<string>", _STRICT_JSON_OPTIONS)[
        "results"
    ]
    fallback_records = transform(
        raw_records, lambda x: from_json(x, record_schema, _STRICT_JSON_OPTIONS)
    )
    body = get("_json._body", 1)
    sentinels_match = (
        "get(_json._body, 0)._seal = _seal AND get(_json._body, 2)._seal = _seal"
    )
    is_object = (
        (array_size("_json._body") == 3) & expr(sentinels_match) & body.isNotNull()
    )
    failure_reason = (
        when(array_size("results") > 0, None)
        .when(is_object, "no_results")
        .when(trim(payload_col) != "", "malformed")
        .otherwise("no_payload")
    )
    hashed_df = df.withColumn("_seal", sha2(payload_col, 256))
    return (
        with_column_computed_once(
            hashed_df,
            "_json",
            from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS),
        )
        .withColumn(
            "results", when(is_object, coalesce(body["results"], fallback_records))
        )
        .withColumn("failure", failure_reason)
        .drop("_json", "_seal")
    )


def flatten_json(
    df: DataFrame, keys: Sequence[str], payload_col: str, record_schema: str
) -> DataFrame:
    """Explode valid payloads to one row per record: keys, 1-based ``record_no`` and its fields."""
    return (
        parse_payloads(df, payload_col, record_schema)
        .select(*keys, posexplode("results").alias("index", "record"))
        .selectExpr(*keys, "index + 1 AS record_no", "record.*")
    )


def get_latest_valid_responses(
    parsed_df: DataFrame, key_col: str, attempt_col: str
) -> DataFrame:
    """Return the latest valid response per key by ``attempt_col``, ignoring later failures."""
    return deduplicate_by_key(
        parsed_df.filter("failure IS NULL"), [key_col], [f"-{attempt_col}"]
    ).drop("failure")


def split_keys_by_outcome(
    keys: DataFrame, parsed_df: DataFrame, key_col: str, attempt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split the expected keys into ``(succeeded, failed)`` based on their parsed responses.

    A successful key has its latest valid response. A failed key has its number of ``attempts`` and
    the last failure ``reason``, which is ``not_requested`` if there were no attempts.
    """
    outcomes_df = parsed_df.groupBy(key_col).agg(
        count_distinct(attempt_col).alias("attempts"),
        max_by("failure", attempt_col).alias("reason"),
        expr("bool_or(failure IS NULL) AS answered"),
    )
    failed_df = (
        keys.select(key_col)
        .join(outcomes_df, key_col, "left")
        .filter("answered IS NOT true")
        .selectExpr(
            key_col,
            "nvl(attempts, 0) AS attempts",
            "nvl(reason, 'not_requested') AS reason",
        )
    )
    return (
        filter_to_cohort(
            get_latest_valid_responses(parsed_df, key_col, attempt_col), [key_col], keys
        ),
        failed_df,
    )
