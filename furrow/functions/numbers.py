"""Column expressions for parsing, comparing, rounding and formatting numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    replace,
    rint,
    signum,
    translate,
    try_divide,
    try_subtract,
    when,
)

# Values within this distance of a rounding midpoint are treated as ties.
HALFWAY_TOLERANCE = 1e-9

# (magnitude, suffix) pairs for compact currency formatting.
MONEY_SUFFIXES = ((1e3, "K"), (1e6, "M"), (1e9, "B"))

_NUMERAL = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), _column(number))


def parse_number(text: Column | str) -> Column:
    """Parse formatted numbers such as ``1,234``, ``$5.50`` or ``(500)``, which is negative.

    Commas, spaces, ``$`` and ``%`` are ignored. The regex rejects values that a plain cast would
    accept, such as ``7D``, ``1e5`` and ``NaN``.
    """
    cleaned = text
    for char in ", $%":
        cleaned = replace(cleaned, lit(char))
    signed = when(cleaned.rlike(rf"^[+-]?{_NUMERAL}\z"), cleaned).when(
        cleaned.rlike(rf"^\({_NUMERAL}\)\z"), translate(cleaned, "()", "-")
    )
    return signed.try_cast("double") + 0.0


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null if the denominator is zero."""
    return try_divide(numerator, denominator)


def percent_change(old: Column | str, new: Column | str) -> Column:
    """Return ``(new - old) / old * 100`` with a signed denominator, or null if ``old`` is zero."""
    return safe_ratio(try_subtract(new, old), old) * 100


def round_to_unit(number: Column | str, unit: float) -> Column:
    """Round to the nearest multiple of ``unit``, with ties rounded away from zero.

    Dividing by ``1 / unit`` instead of multiplying by ``unit`` gives the double nearest to the
    decimal result, so bin edges such as -35 compare exactly.
    """
    scale = 1 / unit
    shifted = _column(number) * scale + signum(number) * (
        0.5 + HALFWAY_TOLERANCE * scale
    )
    return (shifted - shifted % 1) / scale


def round_measure(number: Column | str, digits: int = 2) -> Column:
    """Round to ``digits`` decimal places using half-even (banker's) rounding."""
    scale = 10.0**digits
    scaled = _column(number) * scale
    nearest_half = rint(scaled * 2) / 2
    snapped = when(
        F.abs(scaled - nearest_half) <= HALFWAY_TOLERANCE * scale, nearest_half
    )
    return rint(coalesce(snapped, scaled)) / scale + 0.0


def format_compact_money(amount: Column | str) -> Column:
    """Format dollar amounts as ``$12``, ``$1.2K``, ``$2.5M`` or ``$7.3B``.

    The magnitude is chosen before rounding. Negative amounts and amounts of a trillion or more are
    formatted as plain integers.
    """
    amount = _column(amount).cast("double")
    integer_str = format_string("%.0f", F.round(amount) + 0.0)
    label = when(amount < 0, integer_str).when(
        amount < 1000, concat(lit("$"), integer_str)
    )
    for magnitude, suffix in MONEY_SUFFIXES:
        tenths = F.round(amount / (magnitude / 10))
        formatted = format_string(f"$%.1f{suffix}", tenths / 10)
        label = label.when(amount < magnitude * 1000, formatted)
    return label.when(amount.isNotNull(), integer_str)
