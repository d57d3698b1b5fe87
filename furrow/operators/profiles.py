"""Column profiling and key uniqueness checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr, inline, lit, struct
from pyspark.sql.types import DoubleType, StringType, StructField

from furrow.errors import DataCheckError
from furrow.functions.text import quote_identifier
from furrow.operators.columns import get_columns_of_type
from furrow.operators.ordering import add_running_total


def require_unique(
    df: DataFrame, keys: Sequence[str], expected: int | None = None
) -> None:
    """Raise :class:`DataCheckError` on duplicate keys or an unexpected number of distinct keys."""
    counts = df.groupBy(*keys).count()
    distinct_count, duplicate_count = counts.selectExpr(
        "count(*)", "count_if(count > 1)"
    ).first()
    if duplicate_count:
        raise DataCheckError(
            f"{duplicate_count} values of {', '.join(keys)} are repeated"
        )
    if expected not in (None, distinct_count):
        raise DataCheckError(
            f"expected {expected} values of {', '.join(keys)}, found {distinct_count}"
        )


def column_catalog(
    df: DataFrame, first: int | None = None, last: int | None = None
) -> DataFrame:
    """Profile each column in one scan: position, kind, row and missing counts, and maximum length.

    Blank strings count as missing. If ``first`` or ``last`` is given (1-based, inclusive), only the
    columns in that range are listed and read.
    """

    def profile_column(position: int, field: StructField):
        name = quote_identifier(field.name)
        is_string = isinstance(field.dataType, StringType)
        non_missing_count = (
            f"count_if(trim({name}) != '')" if is_string else f"count({name})"
        )
        return struct(
            lit(field.name),
            lit(position),
            lit("char" if is_string else "num"),
            expr("count(*)"),
            expr(f"count(*) - {non_missing_count}"),
            expr(f"max(length({name}))" if is_string else "NULL"),
        ).cast(profile_schema)

    profile_schema = (
        "struct<column_name: string, column_no: int, kind: string, "
        "row_count: bigint, missing_count: bigint, max_length: int>"
    )
    positions = range(
        1 if first is None else first, 1 + (len(df.columns) if last is None else last)
    )
    profiles = [
        profile_column(i, field)
        for i, field in enumerate(df.schema, 1)
        if i in positions
    ]
    return df.agg(
        array(*profiles).cast(f"array<{profile_schema}>").alias("entries")
    ).select(inline("entries"))


def compute_column_checksums(df: DataFrame) -> DataFrame:
    """Compute per-column checksums to detect values lost or changed during a load.

    These are the row, missing and exact distinct counts, the sum of string lengths and the sum of
    doubles. An empty table still gives one row per column.
    """

    def build_value_struct(field: StructField):
        name = quote_identifier(field.name)
        length = (
            f"length({name})" if isinstance(field.dataType, StringType) else "int(NULL)"
        )
        number = (
            f"{name} + 0D" if isinstance(field.dataType, DoubleType) else "double(NULL)"
        )
        return struct(
            lit(field.name).alias("column_name"),
            expr(f"coalesce(string({number}), string({name})) AS entry"),
            expr(f"{length} AS length"),
            expr(f"{number} AS number"),
        )

    checksums = (
        df.select(inline(array(*map(build_value_struct, df.schema))))
        .groupBy("column_name")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(entry IS NULL) AS missing_count"),
            expr("count(DISTINCT entry) AS distinct_count"),
            expr("sum(length) AS length_sum"),
            expr("sum(number) AS number_sum"),
        )
    )
    column_names = df.sparkSession.tvf.explode(lit(df.columns)).toDF("column_name")
    return column_names.join(checksums, "column_name", "left").fillna(
        0, ["row_count", "missing_count", "distinct_count"]
    )


def unpivot_non_empty_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Unpivot to one ``(column_name, entry)`` row per non-empty value, as a trimmed string."""
    trimmed = df.selectExpr(
        *(
            f"trim(string({quote_identifier(name)})) AS {quote_identifier(name)}"
            for name in cols
        )
    )
    return trimmed.unpivot([], None, "column_name", "entry").filter("entry != ''")


def frequency_tables(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Build one-way frequency tables, by default for all string columns, ignoring missing values.

    Cumulative counts and percentages follow the entries in ascending string order.
    """
    cols = get_columns_of_type(df, StringType) if cols is None else cols
    grouped = unpivot_non_empty_values(df, cols).groupBy("column_name", "entry")
    counts = grouped.agg(count("*").alias("frequency"))
    return add_running_total(
        counts, "frequency", ["entry"], ["column_name"]
    ).selectExpr(
        "column_name",
        "entry",
        "frequency",
        "100 * frequency / group_total AS pct",
        "running_total AS cumulative_frequency",
        "100 * running_total / group_total AS cumulative_pct",
    )
