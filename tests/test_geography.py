"""Tests for connected components and neighbour imputation on adjacency graphs."""

import random
from itertools import count

import pytest

from furrow import jobs
from furrow.operators import graph
from furrow.operators.graph import connected_components, impute_from_neighbours
from tests.comparison import rows


def test_connected_components_merge_across_slices(
    frame, configure, many_partitions, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 200})
    monkeypatch.setattr(graph, "BATCHES_PER_SLICE", 1)
    path = random.Random(5).sample(range(3000), 3000)
    edges = [("path", a, b) for a, b in zip(path, path[1:])] + [
        ("loop", 7, 7),
        ("loop", 8, None),
    ]
    edges += [("stars", 2000 + leaf % 2, leaf) for leaf in range(1000)]
    expected = [("loop", 7, 7)] + [("path", node, 0) for node in range(3000)]
    expected += [("stars", node, node % 2) for node in [*range(1000), 2000, 2001]]
    df = frame("g string, u long, v long", edges)
    assert rows(connected_components(df, "u", "v", ["g"])) == expected


def test_imputation_propagates_from_both_ends_of_path(frame):
    nodes = frame(
        "id int, v double", enumerate([0.0, None, None, None, None, None, 6.0, None])
    )
    edges = frame(
        "id int, other int", [p for i in range(6) for p in ((i, i + 1), (i + 1, i))]
    )
    assert rows(impute_from_neighbours(nodes, edges, "id", "other", "v", [])) == [
        (1, 0.0, 1, 1),
        (2, 0.0, 2, 1),
        (3, 3.0, 3, 2),
        (4, 6.0, 2, 1),
        (5, 6.0, 1, 1),
        (7, None, None, 0),
    ]
