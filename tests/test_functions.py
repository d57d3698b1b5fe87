"""Unit tests for the column expressions."""

import math
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct, when
from furrow.functions.descriptors import parse_descriptor, extract_unit
from furrow.functions.matrices import solve_sql
from furrow.functions.numbers import (
    format_compact_money,
    finite_or_null,
    parse_number,
    percent_change,
    round_measure,
    round_to_unit,
)
from furrow.functions.text import (
    cast_key,
    normalize_key,
    sanitize_column_names,
    nth_token,
    recode,
    extract_year,
)
from furrow.operators.changes import rounded_change


@pytest.fixture
def apply(frame):
    """Return a helper that evaluates a column function on each input value."""

    def evaluate(function, dtype, values):
        df = frame(f"v {dtype}", [(value,) for value in values])
        return [row[0] for row in df.select(function(col("v"))).collect()]

    return evaluate


@pytest.fixture
def check(apply):
    """Return a helper that asserts a column function maps each input to its expected output."""

    def assert_outputs(function, dtype, cases):
        assert dict(zip(cases, apply(function, dtype, cases))) == cases

    return assert_outputs


def test_parse_number(check):
    valid = {
        "1,234": 1234,
        "$1,234.50": 1234.5,
        "(500)": -500,
        " +5. %": 5,
        "-.5": -0.5,
    }
    invalid = ["(D)", "1D", "1e3", "NaN", "(-1)", "1.2.3", ".", "1\n", "", None]
    check(parse_number, "string", valid | dict.fromkeys(invalid))


def test_finite_or_null(check):
    check(
        finite_or_null,
        "double",
        {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None, None: None},
    )


def test_percent_change_uses_signed_denominator(check):
    check(
        lambda old: percent_change(old, lit(-5.0)),
        "double",
        {-10.0: -50, 5.0: -200, 0.0: None},
    )


def test_round_to_unit(check):
    cases = {
        12.34: 12.4,
        12.29: 12.2,
        -12.5: -12.6,
        0.3: 0.4,
        0.3 - 5e-10: 0.4,
        0.3 - 2e-9: 0.2,
    }
    check(lambda v: round_to_unit(v, 0.2), "double", cases | {1e30: 1e30, None: None})


def test_rounded_change_matches_decimal_arithmetic(frame):
    pairs = list(product([-80, 16, 40, 200, 1000, 2000], range(-300, 2500, 7)))
    changes = (
        frame("old long, new long", pairs)
        .select(rounded_change("old", "new"))
        .collect()
    )
    fifths = (Decimal(500 * (new - old)) / old for old, new in pairs)
    assert [row[0] for row in changes] == [
        int(f.quantize(1, ROUND_HALF_UP)) / 5 for f in fifths
    ]


def test_round_measure(check):
    cases = {
        0.125: 0.12,
        1.015: 1.02,
        0.545: 0.54,
        -0.135: -0.14,
        0.125 + 2e-9: 0.13,
        None: None,
    }
    check(round_measure, "double", cases)


def test_rounding_avoids_negative_zero(apply):
    for function in (round_measure, lambda v: round_to_unit(v, 0.2)):
        assert math.copysign(1, *apply(function, "double", [-0.001])) == 1


def test_format_compact_money(check):
    small = {
        0.0: "$0",
        12.5: "$13",
        999.5: "$1000",
        1150.0: "$1.2K",
        999999.0: "$1000.0K",
    }
    large = {2.5e6: "$2.5M", 7.25e9: "$7.3B", 1e12: "1000000000000"}
    check(
        format_compact_money,
        "double",
        small | large | {-2.5: "-3", -0.2: "0", None: None},
    )


def test_normalize_key_trims_spaces_only(check):
    check(
        normalize_key,
        "string",
        {" ÉAST Fork ": "éast fork", "\tA": "\ta", "  ": None, None: None},
    )


@pytest.mark.parametrize(
    ("n", "token"), [(1, "a"), (2, " b"), (-1, " b"), (-2, "a"), (3, None)]
)
def test_nth_token_skips_empty_tokens(check, n, token):
    check(
        lambda v: nth_token(v, n, "-"),
        "string",
        {"-a-- b": token, "--": None, None: None},
    )


def test_nth_token_splits_words_by_default(check):
    check(
        lambda v: nth_token(v, -1),
        "string",
        {"IN $": "IN", "A^B|C.": "C", "A:B": "A:B"},
    )


def test_recode(check):
    cases = {"$": "Dollar", "LB": "LB", "": "Missing", None: "Missing"}
    check(lambda v: recode(v, {"$": "Dollar"}, "Missing"), "string", cases)


def test_keys_and_years_require_ascii_digits(check):
    check(
        cast_key,
        "string",
        {"007": 7, " 7": None, "-7": None, "9" * 19: None, "٧": None},
    )
    check(
        extract_year,
        "string",
        {"2012-01-01": 2012, "2017": 2017, "20121-1": None, "1/1/2012": None},
    )


def test_sanitize_column_names(apply):
    headers = ["CV (%)", " cv [%] ", "2nd", "", "é🥛", "CV (%)"]
    expected = ["cv____", "cv____2", "_2nd", "_", "__", "cv____3"]
    assert apply(sanitize_column_names, "array<string>", [headers]) == [expected]


def test_parse_descriptor(check):
    def parse_to_struct(item):
        return struct(
            *(part.alias(name) for name, part in parse_descriptor(item).items())
        )

    cases = {
        "FEED - COST, MEASURED IN $": (
            "FEED",
            "COST, MEASURED IN $",
            "MEASURED IN $",
            "Dollar",
        ),
        "A - B - MEASURED IN $ / FARM": (
            "A",
            "MEASURED IN $ / FARM",
            "MEASURED IN $ / FARM",
            "FARM",
        ),
        " HOGS ": ("HOGS", "HOGS", "HOGS", "Missing"),
        None: (None, None, None, "Missing"),
    }
    check(parse_to_struct, "string", cases)


def test_extract_unit_matches_last_qualifier_token_on_random_input(frame):
    rng = np.random.default_rng(0)
    tokens = [
        "MEASURED IN",
        "MEASURED IN $",
        "IN",
        "LB",
        " ",
        " ",
        ",",
        "-",
        "$",
        "/",
        ".",
        "\n",
    ]
    items = [("".join(rng.choice(tokens, rng.integers(9))),) for _ in range(20_000)]
    parsed = frame("item string", items).withColumn(
        "q", parse_descriptor("item")["qualifier"]
    )
    last_token = when(col("q").contains("MEASURED IN"), nth_token("q", -1))
    assert parsed.filter(
        extract_unit("item") != recode(last_token, {"IN": "Dollar"}, "Missing")
    ).isEmpty()


def test_solve_sql(frame):
    systems = [
        ([[4.0, 1.0], [1.0, 3.0]], [6.0, 7.0]),
        ([[1.0, 1.0], [1.0, 1.0]], [1.0, 2.0]),
    ]
    df = frame("a array<array<double>>, b array<double>", systems)
    nonsingular, singular = (
        row[0] for row in df.selectExpr(solve_sql("a", "b")).collect()
    )
    assert nonsingular == pytest.approx([1, 2]) and singular == [None, None]
