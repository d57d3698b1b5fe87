"""Least-squares imputation with two-way fixed effects: value = unit effect + item effect.

The normal equations form the Laplacian of a bipartite unit-item graph, which :mod:`.laplacian`
solves at any scale. Most groups have many units but few items, so for groups with at most
``DIRECT_ITEMS`` items, unit effects are eliminated in a single pass, leaving one equation per item.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from furrow.operators.laplacian import (
    DIRECT_NODES,
    solve_laplacian,
    sum_duplicate_entries,
)
from furrow.runtime import materialize_with_count

DIRECT_ITEMS = DIRECT_NODES

SHARD_ROWS = 500_000
_BLOCK_UNITS = 4096


def _build_item_equation_terms(
    observed: DataFrame, by: list[str], row_count: int
) -> DataFrame:
    """Shard by unit, demean within units, and return each shard's terms of the item equations."""

    def compute_shard_terms(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        unit_idx, (item_idx, items) = pd.factorize(pdf["unit"])[0], pd.factorize(
            pdf["node"]
        )
        unit_counts = np.bincount(unit_idx)
        values = pdf["value"].to_numpy()
        matrix = np.diag(np.bincount(item_idx).astype(float))
        for start in range(0, len(unit_counts), _BLOCK_UNITS):
            in_block = (unit_idx >= start) & (unit_idx < start + _BLOCK_UNITS)
            incidence = np.zeros((min(_BLOCK_UNITS, len(unit_counts)), len(items)))
            incidence[unit_idx[in_block] - start, item_idx[in_block]] = (
                unit_counts[unit_idx[in_block]] ** -0.5
            )
            matrix -= incidence.T @ incidence
        demeaned_sums = np.bincount(
            item_idx, values - (np.bincount(unit_idx, values) / unit_counts)[unit_idx]
        )
        a, b = np.nonzero((matrix != 0) | np.eye(len(items), dtype=bool))
        rhs = np.where(a == b, demeaned_sums[a], 0)
        entries = {"a": items[a], "b": items[b], "entry": matrix[a, b], "side": rhs}
        return pd.DataFrame(dict(zip(by, key)) | entries)

    schema = observed.selectExpr(
        *by, "node AS a", "node AS b", "0D AS entry", "0D AS side"
    ).schema
    parallelism = observed.sparkSession.sparkContext.defaultParallelism
    shard = pmod(
        xxhash64("unit"), lit(max(math.ceil(row_count / SHARD_ROWS), parallelism))
    )
    return observed.groupBy(*by, shard.alias("shard")).applyInPandas(
        compute_shard_terms, schema
    )


def _build_laplacian_terms(observed: DataFrame, by: list[str]) -> DataFrame:
    """Return each observation's terms in its item and unit equations, with unit effects negated."""
    terms_sql = """stack(4,
        node, node, 1D, value, other, other, 1D, -value, node, other, -1D, 0D, other, node, -1D, 0D
    ) AS (a, b, entry, side)"""
    return observed.selectExpr("*", "concat('unit ', unit) AS other").selectExpr(
        *by, terms_sql
    )


def estimate_two_way_fixed_effects(
    cells: DataFrame, unit: str, item: str, value: str, by: Sequence[str]
) -> DataFrame:
    """Return one row per null cell, with its ``estimate`` and its unit's ``known_cells`` count.

    Expects at most one row per group, unit and item. The estimate is null unless the unit and item
    are in the same connected component of the graph formed by the observed cells.
    """
    by = list(by)
    cells, row_count = materialize_with_count(
        cells.select(*by, unit, item, value).toDF(*by, "unit", "item", "value")
    )
    cells = cells.selectExpr("*", "concat('item ', item) AS node")
    observed = cells.filter("value IS NOT NULL").drop("item")
    missing = cells.filter("value IS NULL")
    items_per_group = observed.select(*by, "node").distinct().groupBy(*by).count()
    large_groups, large_group_count = materialize_with_count(
        items_per_group.filter(col("count") > DIRECT_ITEMS)
    )
    terms = _build_item_equation_terms(
        observed.join(large_groups, by, "left_anti"), by, row_count
    )
    if large_group_count:
        terms = terms.unionByName(
            _build_laplacian_terms(observed.join(large_groups, by, "left_semi"), by)
        )
    item_effects = solve_laplacian(
        sum_duplicate_entries(terms, by), by
    ).withColumnRenamed("value", "effect")
    unit_effects = (
        observed.join(item_effects, [*by, "node"])
        .groupBy(*by, "unit")
        .agg(
            expr("count(*) AS known_cells"),
            expr("avg(value - effect) AS unit_effect"),
            expr("min(component) AS unit_component"),
        )
    )
    return (
        missing.join(unit_effects, [*by, "unit"], "left")
        .join(item_effects, [*by, "node"], "left")
        .selectExpr(
            *by,
            f"unit AS {unit}",
            f"item AS {item}",
            "nvl(known_cells, 0) AS known_cells",
            "IF(component = unit_component, unit_effect + effect, NULL) AS estimate",
        )
    )
