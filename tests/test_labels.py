"""Tests for dictionary encoding of string columns during shuffles."""

import re

import pytest

from furrow.operators import labels
from furrow.plans.census.cleaning import build_cleaning_tables
from furrow.sources.inputs import SourceTables
from tests.comparison import NO_BROADCASTS, get_physical_plan, rows


@pytest.mark.parametrize(("room", "is_coded"), [(1000, True), (10, False)])
def test_label_encoding_round_trip(frame, monkeypatch, room, is_coded):
    monkeypatch.setattr(labels, "CODEBOOK_BYTES", room)
    label_pairs = [("a", None), (None, "a"), (None, None), ("", "a"), ("a", None)]
    df = frame(
        "n int, x string, y string", [(n, *pair) for n, pair in enumerate(label_pairs)]
    )

    def transform(input_df):
        assert ("x" not in input_df.columns) == is_coded
        return input_df.repartition("n")

    assert rows(
        labels.apply_with_encoded_labels(df, ["x", "y"], transform).select(*df.columns)
    ) == rows(df)


def test_items_are_decoded_after_county_join(spark, awkward_dir, configure):
    configure(NO_BROADCASTS)
    inputs = SourceTables(spark, awkward_dir)
    clean_df = build_cleaning_tables(
        inputs.table("census_raw"), inputs.table("counties")
    )["census_clean"]
    assert re.search(
        r"(?s)BroadcastHashJoin \[_code.*SortMergeJoin", get_physical_plan(clean_df)
    )
