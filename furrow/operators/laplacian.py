"""Solvers for weighted graph Laplacian systems, determined up to a constant per component.

A system is a symmetric matrix in coordinate (COO) format: nodes ``a`` and ``b``, their ``entry``,
and the right-hand ``side``, stored on the diagonal and 0 elsewhere. Every matrix row sums to 0.

Low-degree nodes are eliminated exactly in batches, so paths and trees of any size take a
logarithmic number of iterations. A group's remaining system is solved in one task if it is small.
Otherwise it is well connected, so the conjugate gradient method converges quickly.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from furrow.operators.graph import connected_components, find_min_reachable_nodes
from furrow.operators.reshape import union_by_name
from furrow.runtime import iterate_until_done, materialize, materialize_with_aggregate

DIRECT_NODES = 1024
MAX_ELIMINATION_DEGREE = 8

_TOLERANCE = 1e-11


def sum_duplicate_entries(entries: DataFrame, by: list[str]) -> DataFrame:
    """Assemble a system by summing terms that share the same node pair."""
    sums = (F.sum(name).alias(name) for name in ("entry", "side"))
    return entries.groupBy(*by, "a", "b").agg(*sums)


def _solve_directly(entries: DataFrame, by: list[str]) -> DataFrame:
    def solve_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        a, nodes = pd.factorize(pdf["a"], sort=True)
        b = nodes.get_indexer(pdf["b"])
        component = find_min_reachable_nodes(a, b, len(nodes))
        # The solution is unique only up to a constant per component, so pin each first node to 0.
        matrix = np.diag((component == np.arange(len(nodes))).astype(float))
        matrix[a, b] += pdf["entry"].to_numpy()
        values = np.linalg.solve(matrix, np.bincount(a, pdf["side"]))
        solution = {"node": nodes, "component": nodes[component], "value": values}
        return pd.DataFrame(dict(zip(by, key)) | solution)

    schema = entries.selectExpr(
        *by, "a AS node", "a AS component", "0D AS value"
    ).schema
    return entries.groupBy(*by).applyInPandas(solve_group, schema)


def _solve_conjugate_gradient(entries: DataFrame, by: list[str]) -> DataFrame:
    """Run the Jacobi-preconditioned conjugate gradient method until it converges or stalls."""
    keys = [*by, "node"]
    matrix = entries.withColumnRenamed("b", "node")

    def add_group_aggregates(state: DataFrame, *agg_exprs: str) -> DataFrame:
        state = materialize(state)
        return state.join(state.groupBy(*by).agg(*map(expr, agg_exprs)), by)

    def run_iteration(state: DataFrame) -> DataFrame:
        products = (
            matrix.join(state, keys)
            .groupBy(*by, "a")
            .agg(expr("sum(entry * direction)"))
        )
        updated_state = add_group_aggregates(
            state.join(products.toDF(*keys, "image"), keys),
            "sum(residual * residual / scale) AS norm",
            "IF(sum(direction * image) > 0, norm / sum(direction * image), 0) AS length",
        ).selectExpr(
            *keys,
            "scale",
            "direction",
            "norm",
            "length",
            "value + length * direction AS value",
            "residual - length * image AS residual",
        )
        return add_group_aggregates(
            updated_state,
            "try_divide(sum(residual * residual / scale), max(norm)) AS keep",
            f"max(abs(residual / scale)) < {_TOLERANCE} OR nanvl(max(length), 0) = 0 AS done",
        ).selectExpr(
            *keys,
            "scale",
            "value",
            "residual",
            "done",
            "residual / scale + keep * direction AS direction",
        )

    initial_state = entries.filter("a = b").selectExpr(
        *by,
        "a AS node",
        "IF(entry > 1e-12, entry, 1D) AS scale",
        "0D AS value",
        "side AS residual",
        "side / scale AS direction",
    )
    components = connected_components(entries.filter("a <= b"), "a", "b", by)
    return components.join(
        iterate_until_done(materialize(initial_state), run_iteration).select(
            *keys, "value"
        ),
        keys,
    )


def _eliminate_sparse_nodes(
    entries: DataFrame, by: list[str], seed: int
) -> tuple[DataFrame, DataFrame]:
    """Eliminate non-adjacent low-degree nodes; return their equations and the reduced system."""
    keys = [*by, "a"]
    low_degree_nodes = materialize(
        entries.groupBy(*keys).count().filter(f"count <= {MAX_ELIMINATION_DEGREE + 1}")
    )
    neighbour_has_priority = (
        f"sparse AND (xxhash64(b, {seed}), b) < (xxhash64(a, {seed}), a)"
    )
    pivots = materialize(
        entries.join(low_degree_nodes, keys, "left_semi")
        .join(
            low_degree_nodes.selectExpr(*by, "a AS b", "true AS sparse"),
            [*by, "b"],
            "left",
        )
        .groupBy(*keys)
        .agg(
            expr("sum(side) AS side"),
            expr("-sum(IF(a = b, 0D, entry)) AS diagonal"),
            expr("collect_list(IF(a = b, NULL, (b, entry))) AS links"),
            expr(f"count_if({neighbour_has_priority}) = 0 AS chosen"),
        )
        .filter("chosen")
    )
    remaining = entries.join(pivots, keys, "left_anti").join(
        pivots.withColumnRenamed("a", "b"), [*by, "b"], "left_anti"
    )
    fill_in = (
        pivots.selectExpr("*", "explode(links) AS one")
        .selectExpr("*", "explode(links) AS other")
        .selectExpr(
            *by,
            "one.b AS a",
            "other.b AS b",
            "-one.entry * other.entry / diagonal AS entry",
            "IF(one.b = other.b, -one.entry * side / diagonal, 0D) AS side",
        )
    )
    return pivots, materialize(
        sum_duplicate_entries(remaining.unionByName(fill_in), by)
    )


def _back_substitute(
    pivots: DataFrame, solution: DataFrame, by: list[str]
) -> DataFrame:
    """Solve for eliminated nodes from their neighbours' values. Isolated nodes are set to 0."""
    edges = pivots.selectExpr(
        *by, "a", "side", "diagonal", "inline_outer(links) AS (node, entry)"
    )
    value_sql = (
        "nvl(try_divide(max(side) - sum(entry * value), max(diagonal)), 0D) AS value"
    )
    return (
        edges.join(solution, [*by, "node"], "left")
        .groupBy(*by, "a")
        .agg(expr("nvl(min(component), a) AS component"), expr(value_sql))
        .withColumnRenamed("a", "node")
    )


def solve_laplacian(entries: DataFrame, by: list[str]) -> DataFrame:
    """Solve for each ``node``'s ``value`` per group, comparable only within its ``component``."""
    method = expr(
        f"""CASE WHEN count(*) <= {DIRECT_NODES} THEN 'direct'
            WHEN min(count) <= {MAX_ELIMINATION_DEGREE + 1} THEN 'eliminate' ELSE 'gradients' END"""
    )
    solvers = {"direct": _solve_directly, "gradients": _solve_conjugate_gradient}
    entries, partial_solutions, pivot_levels = materialize(entries), [], []
    for seed in count():
        groups = (
            entries.groupBy(*by, "a").count().groupBy(*by).agg(method.alias("method"))
        )
        groups, methods = materialize_with_aggregate(groups, collect_set("method"))
        systems = {
            name: entries.join(groups.filter(col("method") == name), by, "left_semi")
            for name in methods or ["direct"]
        }
        partial_solutions += [
            solve(systems[name], by)
            for name, solve in solvers.items()
            if name in systems
        ]
        if "eliminate" not in systems:
            break
        pivots, entries = _eliminate_sparse_nodes(systems["eliminate"], by, seed)
        pivot_levels.append(pivots)

    solution = materialize(union_by_name(partial_solutions))
    for pivots in reversed(pivot_levels):
        solution = materialize(
            solution.unionByName(_back_substitute(pivots, solution, by))
        )
    return solution
