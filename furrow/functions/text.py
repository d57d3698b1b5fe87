"""Helpers for normalizing, matching and tokenizing strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    format_string,
    instr,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    try_element_at,
    when,
)

# The characters that separate words in an item description.
WORD_DELIMITERS = " !$%&()*+,-./;<^|"


def quote_identifier(name: str) -> str:
    """Quote a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def normalize_key(text: Column | str) -> Column:
    """Trim and lowercase a string for use as a join key. Blank values become null."""
    trimmed = trim(text)
    # The coalesce lets the null filter that Spark adds before a join skip evaluating lower().
    return when(trimmed != "", coalesce(lower(trimmed), lit("")))


def find_text(text: Column | str, substring: str) -> Column:
    """Return the 1-based position of ``substring``, or 0 if not found. Case-sensitive."""
    return instr(text, substring)


def format_text(template: str, *cols: Column | str) -> Column:
    """Fill a template's ``%s`` and ``%d`` placeholders with column values."""
    return format_string(template, *cols)


def character_set(characters: Iterable[str]) -> str:
    """Escape characters for use inside a regex character class (``[...]``)."""
    return "".join(c if c.isalnum() else f"\\{c}" for c in characters)


def nth_token(text: Column | str, n: int, delimiters: str = WORD_DELIMITERS) -> Column:
    """Return the nth non-empty token, or null if absent. A negative ``n`` counts from the end."""
    if n == 0:
        raise ValueError("tokens are counted from 1, or backwards from -1")
    pattern = character_set(delimiters)
    tokens = split(text, pattern if len(delimiters) == 1 else f"[{pattern}]")
    return try_element_at(array_remove(tokens, ""), lit(n))


def recode(
    text: Column, mapping: Mapping[str, str], missing: str | None = None
) -> Column:
    """Apply ``mapping``, keeping unmapped values. Null and empty strings become ``missing``."""
    recoded = when(coalesce(text, lit("")) == "", lit(missing))
    for old, new in mapping.items():
        recoded = recoded.when(text == old, new)
    return recoded.otherwise(text)


def cast_key(code: Column | str, dtype: str = "bigint") -> Column:
    """Cast a code of 1 to 18 ASCII digits to an integer, returning null for any other value."""
    return regexp_extract(code, r"^[0-9]{1,18}\z", 0).try_cast(dtype)


def extract_year(date_text: Column | str) -> Column:
    """Extract the year from an ISO date string, or null if the year is not four ASCII digits."""
    return regexp_extract(date_text, r"^([0-9]{4})(?:-|\z)", 1).try_cast("int")


def sanitize_column_names(headers: Column) -> Column:
    """Convert an array of CSV headers to valid column names: ``CV (%)`` becomes ``cv____``.

    Duplicate names are suffixed with their occurrence number, starting at 2.
    """

    def sanitize(header: Column) -> Column:
        cleaned = regexp_replace(trim(header), "[^A-Za-z0-9]", "_")
        return lower(regexp_replace(cleaned, r"^(?=[0-9]|\z)", "_"))

    def suffix_duplicates(names: Column) -> Column:
        def add_suffix(name: Column, index: Column) -> Column:
            occurrence = index + 1 - size(array_remove(F.slice(names, 1, index), name))
            return when(
                occurrence > 1, concat(name, occurrence.cast("string"))
            ).otherwise(name)

        return transform(names, add_suffix)

    # The single-element array makes Spark sanitize the headers once, not once per comparison.
    return transform(array(transform(headers, sanitize)), suffix_duplicates)[0]
