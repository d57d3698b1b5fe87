"""Graph operators: connected components, neighbour imputation and spatial autocorrelation."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import batched, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sort_array,
)

from furrow.operators.reshape import union_by_name
from furrow.runtime import (
    materialize,
    materialize_with_count,
    materialize_with_aggregate,
)

# Number of Arrow batches of edges a task processes at a time, which bounds its memory usage.
BATCHES_PER_SLICE = 100


def find_min_reachable_nodes(
    a: np.ndarray, b: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the minimum 0-based node ID reachable from each node over the edges ``a``-``b``."""
    root = np.arange(num_nodes)
    # Union-find: attach each edge's higher root to its lower root, compress paths, and repeat.
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _make_local_components_mapper(by: list[str], batches_per_slice: int) -> Callable:
    """Build a function mapping each node to its minimum reachable node within a slice of edges."""

    def find_local_components(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for edge_slice in batched(batches, batches_per_slice):
            endpoints = pd.concat(edge_slice).melt(by, ["a", "b"], value_name="node")[
                [*by, "node"]
            ]
            node_ids = endpoints.groupby([*by, "node"], sort=True).ngroup().to_numpy()
            nodes = endpoints.iloc[np.unique(node_ids, return_index=True)[1]]
            root = find_min_reachable_nodes(*node_ids.reshape(2, -1), len(nodes))
            yield nodes.assign(root=nodes["node"].to_numpy()[root])

    return find_local_components


def connected_components(
    edges: DataFrame, a: str, b: str, by: Sequence[str] = ()
) -> DataFrame:
    """Label every ``node`` that has an edge with the minimum node of its ``component``, per group.

    Each iteration splits the edges into bounded slices and contracts the components within each.
    Nodes that appear in several slices create edges between their roots, which form a much smaller
    graph for the next iteration. The iteration count therefore depends on how fast the graph
    shrinks rather than on its diameter, and no component has to fit in a single task.
    """
    keys = [*by, "node"]
    edges = edges.dropna(subset=[*by, a, b]).select(
        *by, greatest(a, b).alias("a"), least(a, b).alias("b")
    )
    mapper = _make_local_components_mapper(list(by), BATCHES_PER_SLICE)
    schema = edges.toDF(*keys, "root").schema
    levels = []
    while True:
        local_components = edges.orderBy(*by, "a", "b").mapInPandas(mapper, schema)
        roots, multi_root_count = materialize_with_aggregate(
            local_components.groupBy(*keys).agg(
                sort_array(collect_set("root")).alias("roots")
            ),
            expr("count_if(size(roots) > 1)"),
        )
        levels.append(roots.selectExpr(*keys, "roots[0] AS component"))
        if not multi_root_count:
            break
        higher_roots_sql = "explode(slice(roots, 2, size(roots))) AS a"
        edges = roots.selectExpr(*by, higher_roots_sql, "roots[0] AS b").distinct()

    components = levels.pop()
    for level in reversed(levels):
        merged = components.toDF(*by, "component", "merged")
        components = level.join(merged, [*by, "component"], "left").selectExpr(
            *keys, "coalesce(merged, component) AS component"
        )
    return components


def impute_from_neighbours(
    cells: DataFrame,
    edges: DataFrame,
    node: str,
    neighbour: str,
    value: str,
    by: Sequence[str],
) -> DataFrame:
    """Impute null cells breadth-first with the mean of their observed or imputed neighbours.

    ``cells`` should be materialized, and ``edges`` must list each pair in both directions. Returns
    one row per null cell, with its ``fill_value``, the ``step_no`` that filled it and its number
    of ``donors``, which is 0 if the cell is unreachable.

    A newly reached cell can only have donors from the previous step, so each step expands just that
    frontier, and only the last two frontiers need to be excluded as already visited.
    """
    keys = [*by, node]
    missing = cells.filter(isnull(value)).select(*keys)
    missing_cell_edges = materialize(missing.join(edges.select(node, neighbour), node))
    frontier = cells.dropna(subset=[value]).withColumnRenamed(value, "fill_value")
    frontiers: list[DataFrame] = []
    for step_no in count(1):
        donors = frontier.select(*by, col(node).alias(neighbour), "fill_value")
        candidates = missing_cell_edges.join(donors, [*by, neighbour])
        if frontiers:
            candidates = candidates.join(
                union_by_name(frontiers[-2:]), keys, "left_anti"
            )
        frontier, filled_count = materialize_with_count(
            candidates.groupBy(*keys).agg(
                avg("fill_value").alias("fill_value"),
                lit(step_no).alias("step_no"),
                expr("int(count(*)) AS donors"),
            )
        )
        frontiers.append(frontier)
        if not filled_count:
            break
    return missing.join(union_by_name(frontiers), keys, "left").fillna(0, ["donors"])


def morans_i(
    df: DataFrame,
    edges: DataFrame,
    node: str,
    neighbour: str,
    value: str,
    by: Sequence[str],
) -> DataFrame:
    """Compute Moran's I per group, with counts of values (``n``) and undirected edges (``links``).

    ``edges`` must list each pair in both directions. The ``z_score`` tests I against the null
    hypothesis of independent normal values; see Cliff and Ord, "Spatial Processes" (1981). Both
    statistics are null for a group with no edges or zero variance.
    """
    values = df.select(*by, node, col(value).alias("x")).dropna()
    agg_exprs = [
        "count(*) AS n",
        "avg(x) AS mean",
        "IF(min(x) < max(x), var_pop(x), NULL) AS variance",
    ]
    group_stats = materialize(values.groupBy(*by).agg(*map(expr, agg_exprs)))
    centred = values.join(group_stats, list(by)).selectExpr(*by, node, "x - mean AS z")
    sums = (
        centred.join(edges, node)
        .join(centred.toDF(*by, neighbour, "beside"), [*by, neighbour])
        .groupBy(*by, node)
        .agg(*map(expr, ["double(count(*)) AS degree", "sum(z * beside) AS product"]))
        .groupBy(*by)
        .agg(
            *map(
                expr,
                ["sum(degree) AS w", "sum(degree * degree) AS d", "sum(product) AS p"],
            )
        )
    )
    second_moment = (
        "try_divide(2 * w * n * n - 4 * d * n + 3 * w * w, w * w * (n - 1) * (n + 1))"
    )
    return (
        group_stats.join(sums, list(by), "left")
        .selectExpr(
            "*",
            "try_divide(p / w, variance) AS morans_i",
            "try_divide(-1, n - 1) AS expected",
            f"{second_moment} - expected * expected AS spread",
        )
        .selectExpr(
            *by,
            "n",
            "bigint(nvl(w, 0) / 2) AS links",
            "morans_i",
            "IF(spread > 1e-15, (morans_i - expected) / sqrt(spread), NULL) AS z_score",
        )
    )
