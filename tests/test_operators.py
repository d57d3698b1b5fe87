"""Unit tests for the DataFrame operators."""

import math
import random
from itertools import accumulate
from statistics import median

import pytest

from furrow.errors import DataCheckError, SchemaError
from furrow.operators import (
    changes,
    columns,
    filters,
    joins,
    medians,
    ordering,
    profiles,
    reshape,
)
from furrow.operators.summaries import (
    bar_series,
    summarize_by_category,
    concat_distinct_values,
)
from tests.comparison import rows


def test_select_and_rename_columns(frame):
    df = frame("a int, b int, c int", [(1, 2, 3)])
    assert columns.select_columns(
        df, keep=["c", "a", "b"], drop=["B", "absent"]
    ).columns == ["c", "a"]
    assert columns.rename_columns(df, {"a": "b", "B": "a"}).first().asDict() == dict(
        b=1, a=2, c=3
    )
    with pytest.raises(SchemaError, match="absent"):
        columns.rename_columns(df, {"absent": "d"})


def test_normalize_headers_produces_unique_names(frame):
    df = frame("a int, b int, c int, d int, e int", []).toDF(
        "CV (%)", "a", "A", "a2", "2nd"
    )
    assert columns.normalize_headers(df).columns == ["cv____", "a", "a2", "a22", "_2nd"]


def test_fill_numeric_nulls_preserves_fractional_value_in_integer_columns(frame):
    df = frame("n int, x double, s string", [(None, None, None), (2, 0.5, "a")])
    assert rows(columns.fill_numeric_nulls(df, 0.1)) == [
        (0.1, 0.1, None),
        (2.0, 0.5, "a"),
    ]


def test_split_by_markers_preserves_all_rows(frame):
    df = frame("v string", [("(D)",), (" (Z)",), ("(d)",), ("",), (None,)])
    unmarked, marked = filters.split_by_markers(df, "v", ["(D)", "(Z)"])
    assert (rows(unmarked), rows(marked)) == (
        [(None,), ("",), ("(d)",)],
        [(" (Z)",), ("(D)",)],
    )
    assert rows(filters.filter_by_value(df, "v", None)) == [(None,)]


def test_select_periods_with_fallback(frame):
    df = frame(
        "k string, y int",
        [("a", 2012), ("a", 2016), ("b", 2013), ("b", 2016), ("c", 2014)],
    )
    result = filters.select_periods_with_fallback(
        df, ["k"], "y", [2012, 2017], [2013, 2016]
    )
    assert rows(result) == [("a", 2012, False), ("b", 2013, True), ("b", 2016, True)]


def test_join_on_keys_keeps_left_values_for_shared_columns(frame):
    left = frame("k int, v string", [(1, "left"), (None, "blank")])
    right = frame(
        "k int, v string, w int", [(1, "right", 7), (1, "right", 8), (None, "x", 9)]
    )
    matched = [(1, "left", 7), (1, "left", 8)]
    assert rows(joins.join_on_keys(left, right, ["k"])) == matched
    assert rows(joins.join_on_keys(left, right, ["k"], null_safe=True)) == [
        (None, "blank", 9),
        *matched,
    ]


def test_join_ignore_case(frame):
    left = frame("name string", [(" ÉAST ",), ("EAST",), ("",), (None,)])
    right = frame("label string, id int", [("éast", 1), (" ", 2), (None, 3)])
    assert rows(joins.join_ignore_case(left, right, [("name", "label")])) == [
        (" ÉAST ", "éast", 1)
    ]


def test_join_indicators_parses_string_periods(frame):
    fact = frame("k string, y int", [("a", 2012), ("b", 2012)])
    population = frame(
        "k string, y string, p int", [("a", "2012", 5), ("b", "2012", 6), ("a", "?", 0)]
    )
    unemployment = frame("k string, y int, u int", [("a", 2012, 3)])
    assert rows(
        joins.join_indicators(fact, [population, unemployment], ["k"], "y")
    ) == [("a", 2012, 5, 3)]


def test_full_outer_join_keeps_unmatched_rows_from_both_sides(frame):
    left = frame("k int, m int", [(1, 1), (1, 2), (2, 3)])
    right = frame("k int, o string", [(1, "a"), (3, "c")])
    expected = [(1, 1, "a"), (1, 2, "a"), (2, 3, None), (3, None, "c")]
    assert rows(joins.full_outer_join_many_to_one(left, right, ["k"])) == expected


def test_dedup_first_separates_first_rows_from_duplicates(frame):
    df = frame(
        "k string, line int", [("a", 2), ("a", 1), ("a", 3), (None, 5), (None, 4)]
    )
    deduped, duplicates = ordering.dedup_first(df, ["k"], ["line"])
    assert (
        rows(deduped)
        == rows(ordering.deduplicate_by_min(df, ["k"], "line"))
        == [(None, 4), ("a", 1)]
    )
    assert rows(deduped.union(duplicates)) == rows(df)
    assert rows(ordering.skip_first_rows(df, 2, ["-line"], ["k"])) == [("a", 1)]
    assert rows(ordering.skip_first_rows(df, 4, ["line"])) == [(None, 5)]


def test_row_numbers_and_running_totals_continue_across_partitions(
    frame, many_partitions
):
    rng = random.Random(1)
    data = [
        (rng.choice(["hot"] * 6 + ["a", "z", None]), v)
        for v in rng.sample(range(9000), 2000)
    ]
    df = frame("g string, v long", data)
    groups = {
        g: sorted((v for key, v in data if key == g), reverse=True) for g, _ in data
    }
    row_numbers = {
        (g, v, i, len(vs)) for g, vs in groups.items() for i, v in enumerate(vs, 1)
    }
    running_totals = {
        (g, v, cumsum, sum(vs))
        for g, vs in groups.items()
        for v, cumsum in zip(vs, accumulate(vs))
    }
    assert (
        set(rows(ordering.add_row_number(df, ["-v"], ["g"], size_name="n")))
        == row_numbers
    )
    assert (
        set(rows(ordering.add_running_total(df, "v", ["-v"], ["g"]))) == running_totals
    )
    keyed_rows = rows(ordering.add_sequence_key(df, ["v"]).drop("g"))
    assert [key for _, key in keyed_rows] == list(range(1, 4000, 2))


def test_enumerate_distinct_values_uses_code_point_order(frame):
    df = frame("v string", [("b",), ("B",), ("é",), ("b",), (None,)])
    assert rows(ordering.enumerate_distinct_values(df, "v")) == [
        ("B", 1, 3),
        ("b", 2, 3),
        ("é", 3, 3),
    ]


def test_unpivot_and_pivot_round_trip(frame):
    wide = frame(
        "k int, v_2012 double, v_2017 double", [(1, 1.0, None), (2, None, None)]
    )
    long = reshape.unpivot_periods(wide, ["k"], ["v_2012", "v_2017"], "v")
    restored = reshape.pivot_first(long, ["k"], "period", [2012, 2017], ["v"])
    assert long.count() == 4 and (restored.columns, rows(restored)) == (
        wide.columns,
        rows(wide),
    )
    with pytest.raises(SchemaError, match="v_2022"):
        reshape.unpivot_periods(wide, ["k"], ["v_2022"], "v")


def test_pad_panel(frame):
    panel = frame(
        "k string, y int, v int", [("a", 1, 5), ("a", 3, 6), ("unlisted", 1, 7)]
    )
    padded = reshape.pad_panel(
        panel, frame("k string", [("a",), ("b",)]), ["k"], "y", [1, 2]
    )
    assert rows(padded) == [("a", 1, 5), ("a", 2, None), ("b", 1, None), ("b", 2, None)]


def test_period_change_uses_first_row_even_if_null(frame):
    data = [("a", 1, 1, 100.0, "x"), ("a", 1, 2, 1.0, "y"), ("a", 2, 3, 112.34, "z")]
    data += [
        ("b", 1, 4, None, "x"),
        ("b", 1, 5, 1.0, "y"),
        ("b", 2, 6, 2.0, "z"),
        ("c", 2, 7, 1.0, ""),
    ]
    df = frame("k string, y int, line int, v double, note string", data)
    result = changes.period_change(
        df, ["k"], "y", 1, 2, {"v": "change"}, ["note"], order_by="line"
    )
    assert rows(result) == [("a", "x", 12.4), ("b", "x", None)]


def test_summaries(frame):
    df = frame(
        "c string, v double",
        [("a", 1.0), ("a", 3.0), ("b", None), ("c", 4.0), (None, 9.0)],
    )
    category_rows = [
        ("a", False, 2, 2, 2.0, 4.0),
        ("b", False, 1, 0, None, None),
        ("c", False, 1, 1, 4.0, 4.0),
    ]
    assert rows(summarize_by_category(df, "c", "v")) == category_rows
    assert rows(summarize_by_category(df, "c", "v", total=True)) == [
        (None, True, 4, 3, 8 / 3, 8.0),
        *category_rows,
    ]
    assert rows(bar_series(df, "c", "v")) == [("a", 4.0, 1), ("c", 4.0, 2)]
    assert rows(concat_distinct_values(df, "c", "|")) == [("a|b|c", 3)]


def test_column_catalog_filters_by_position_range(frame):
    df = frame("a int, b string, c string", [(1, " x ", None), (None, "  ", None)])
    assert rows(profiles.column_catalog(df, 2)) == [
        ("b", 2, "char", 2, 1, 3),
        ("c", 3, "char", 2, 2, None),
    ]
    assert rows(profiles.column_catalog(df, last=1)) == [("a", 1, "num", 2, 1, None)]
    assert rows(profiles.column_catalog(df, 4, 9)) == []


def test_require_unique(frame):
    df = frame("k int, v int", [(1, 1), (1, 2)])
    profiles.require_unique(df, ["k", "v"])
    with pytest.raises(DataCheckError, match="repeated"):
        profiles.require_unique(df, ["k"])
    with pytest.raises(DataCheckError, match="expected 3"):
        profiles.require_unique(df, ["v"], expected=3)


@pytest.mark.parametrize("in_task_values", [0, 10**6])
def test_single_task_and_distributed_medians_are_exact(
    frame, monkeypatch, in_task_values
):
    monkeypatch.setattr(medians, "IN_TASK_VALUES", in_task_values)
    rng = random.Random(4)
    groups = {
        "single": [3.0],
        "even": [1.0, 2.0, 3.0, 10.0],
        "split": [0.0] * 50 + [1.0] * 50,
        "tied": [0.2] * 70 + [rng.gauss(0, 1) for _ in range(99)],
        "wide": [-1.7e308, 1.7e308] + [rng.gauss(0, 1) for _ in range(500)],
        None: [1e9] + [1 + step * 2**-52 for step in range(300)],
    }
    data = [(g, v) for g, values in groups.items() for v in [*values, None, math.nan]]
    df = frame("g string, v double", [*data, ("empty", None)])
    expected = {g: median(values) for g, values in groups.items()}
    assert dict(rows(medians.exact_medians(df, ["v"], ["g"]))) == expected


@pytest.mark.parametrize("in_task_values", [0, 10**6])
def test_impute_median(frame, monkeypatch, in_task_values):
    monkeypatch.setattr(medians, "IN_TASK_VALUES", in_task_values)
    data = [(1, "a", 1.0), (2, "a", 2.0), (3, None, 3.0), (4, None, 10.0)]
    data += [(5, None, None), (6, "c", None)]
    df = frame("id int, g string, v double", data).selectExpr("*", "double(NULL) AS w")
    ungrouped, grouped = (
        medians.impute_median(df, ["v", "w"], by).filter("id > 4") for by in ([], ["g"])
    )
    assert rows(ungrouped) == [(5, None, 2.5, None), (6, "c", 2.5, None)]
    assert rows(grouped) == [(5, None, 6.5, None), (6, "c", None, None)]
