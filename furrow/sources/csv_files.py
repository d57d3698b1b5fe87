"""Read and write CSV files with a header row and RFC 4180 quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    raise_error,
    transform,
    when,
)
from pyspark.sql.types import StructType

from furrow.errors import SchemaError
from furrow.functions.text import quote_identifier
from furrow.operators.columns import sanitize_headers, normalize_headers
from furrow.sources.csv_dialect import CsvDialect
from furrow.sources.csv_records import CsvRecords, fields_of

# Spark's defaults would escape quotes with a backslash, trim fields and drop microseconds.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
}

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Candidate types for schema inference, narrowest first, with the regex their values must match.
_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN",
    "boolean": "(?i:true|false)",
    "date": _DATE_PATTERN,
    "timestamp": f"{_DATE_PATTERN}(?:[T ].+)?",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory. Reading them in filename order preserves any sort order."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read :func:`write_csv` output, one file per task, distinguishing empty strings from nulls."""
    # Spark also reads quoted empty fields as null unless nullValue is set to a distinct sentinel.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue="\uffff"
    )
    return reader.csv(path, schema=schema, enforceSchema=False)


def read_text_rows(
    spark: SparkSession, path: str, dialect: CsvDialect = CsvDialect()
) -> tuple[list[str], DataFrame]:
    """Return the header shared by all files and a DataFrame of their data records.

    Each record has a 1-based ``line_no``, its file's ``modified`` time, and a ``row`` struct of
    string fields with sanitized names. Empty fields are null. A record whose field count differs
    from the header's raises an error when it is read.
    """
    csv_records = CsvRecords.read(spark, path, dialect)
    fields = fields_of(col("text"), dialect.delimiter)
    file_headers = csv_records.first_records().select(fields.alias("names"))
    distinct_headers = (
        file_headers.groupBy(transform("names", lower)).agg(F.min("names")).take(2)
    )
    if len(distinct_headers) != 1:
        raise SchemaError(f"the files in {path} do not have one header")
    header = distinct_headers[0][1]

    field_exprs = (
        f"field_{i} AS {quote_identifier(name)}"
        for i, name in enumerate(sanitize_headers(header))
    )
    records = csv_records.rows(len(header))
    row_expr = f"struct({', '.join(field_exprs)}) AS row"
    return header, records.selectExpr(
        "record_no - file_no AS line_no", "modified", row_expr
    )


def _infer_schema(raw_df: DataFrame) -> StructType:
    """Infer the narrowest type that fits all values of each string column."""

    def infer_type(column: Column) -> Column:
        candidates = (
            when(
                count_if(is_match & column.try_cast(dtype).isNotNull())
                == count(column),
                dtype,
            )
            for dtype, pattern in _TYPE_PATTERNS.items()
            for is_match in [column.rlike(rf"^(?:{pattern})\z")]
        )
        return coalesce(when(count(column) == 0, "string"), *candidates, lit("string"))

    dtypes = raw_df.select(
        *(infer_type(col(name)).alias(name) for name in raw_df.columns)
    ).first()
    return StructType.fromDDL(
        ", ".join(f"{quote_identifier(n)} {t}" for n, t in zip(raw_df.columns, dtypes))
    )


def _cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    columns = []
    for raw_value, field in zip(map(col, raw_df.columns), schema):
        cast_error = raise_error(concat(lit(f"{field.name} cannot hold "), raw_value))
        value = coalesce(
            raw_value.try_cast(field.dataType), when(raw_value.isNotNull(), cast_error)
        )
        columns.append(value.alias(field.name))
    return raw_df.select(*columns)


def _read_single_line_csv(
    spark: SparkSession, path: str, schema: StructType | None, infer_types: bool
) -> DataFrame:
    reader = spark.read.options(**_CSV_OPTIONS, mode="FAILFAST")
    if schema is None:
        is_single_file = len(spark.read.text(path).inputFiles()) == 1
        return normalize_headers(
            reader.csv(path, inferSchema=infer_types, enforceSchema=is_single_file)
        )
    return reader.csv(path, schema=schema, enforceSchema=False)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = True,
    infer_types: bool = True,
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Read CSV files, failing on malformed records or inconsistent headers.

    With a schema, every file's header must match it. Without one, column names are sanitized and
    types are inferred from all rows unless ``infer_types`` is false. Large files are split across
    tasks regardless of field contents; see :mod:`furrow.sources.csv_records`. If no field can
    contain a line break, set ``multi_line=False`` to read the files in place without a scratch copy.
    That mode supports only the default ``dialect`` (comma-delimited UTF-8).
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not multi_line:
        if dialect != CsvDialect():
            raise ValueError(
                "files of another dialect cannot be read with multi_line off"
            )
        return _read_single_line_csv(spark, path, schema, infer_types)
    header, rows = read_text_rows(spark, path, dialect)
    raw_df = rows.select("row.*")
    if schema is None:
        return _cast_to_schema(raw_df, _infer_schema(raw_df)) if infer_types else raw_df
    if [name.lower() for name in header] != [name.lower() for name in schema.names]:
        raise SchemaError(f"the header of {path} is {header}, not {schema.names}")
    return _cast_to_schema(raw_df, schema)
