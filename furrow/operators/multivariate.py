"""Forward feature selection and principal component analysis (PCA)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit

from furrow.functions.matrices import sweep_sql
from furrow.operators.regression import all_columns_vary, compute_moments

# Relative differences below this count as ties.
_TIE_TOLERANCE = 1e-9
# A predictor whose residual variance fraction is below this is collinear with those selected.
_RESIDUAL_TOLERANCE = 1e-12

_COMPONENT_SCHEMA = pa.schema(
    {
        "component_no": pa.int32(),
        "factor": pa.string(),
        "n": pa.int64(),
        "eigenvalue": pa.float64(),
        "variance_share": pa.float64(),
        "loading": pa.float64(),
    }
)


def _forward_selection_sql(k: int) -> str:
    """Build SQL for each accepted step's ``chosen`` index and ``sse``, given a row of moments.

    The accumulator ``s`` holds the steps so far and the cross-product matrix ``m`` swept on them.
    """
    sse, sst = f"s.m[{k}][{k}]", f"products[{k}][{k}]"
    initial_state = (
        f"named_struct('m', products, 'chosen', array(-1), 'sse', array({sst}))"
    )

    # SSE after adding each candidate; null if it is already selected, constant or collinear.
    is_ineligible = f"""array_contains(s.chosen, j) OR lows[j] = highs[j]
        OR s.m[j][j] <= {_RESIDUAL_TOLERANCE} * products[j][j]"""
    new_sse = f"greatest({sse} - pow(s.m[j][{k}], 2) / s.m[j][j], 0)"
    candidate_sses = (
        f"transform(sequence(0, {k - 1}), j -> IF({is_ineligible}, NULL, {new_sse}))"
    )

    # With those SSEs bound to t, pick the first minimum and check whether it lowers the AIC.
    best_index = f"int(array_position(transform(t, e -> e <= array_min(t) * (1 + {_TIE_TOLERANCE})), true)) - 1"
    improves_aic = f"{sse} >= {_TIE_TOLERANCE} * {sst} AND array_min(t) < {sse} * exp(-2 / rows_used)"
    next_state = f"""named_struct(
        'm', {sweep_sql("s.m", f"array({best_index})")},
        'chosen', array_append(s.chosen, {best_index}),
        'sse', array_append(s.sse, array_min(t)))"""

    return f"""aggregate(
        sequence(1, {k}),
        {initial_state},
        (s, step) -> transform(array({candidate_sses}), t -> IF({improves_aic}, {next_state}, s))[0],
        s -> zip_with(s.chosen, s.sse, (j, e) -> named_struct('chosen', j, 'sse', e)))"""


def forward_selection(
    df: DataFrame,
    target: str,
    candidates: Sequence[str],
    by: Sequence[str],
    min_rows: int,
) -> DataFrame:
    """Add predictors one at a time while the AIC decreases, returning one row per step.

    Step 0 is the intercept-only model. Each later step adds the candidate with the lowest ``sse``,
    with ties going to the earlier one. The input is scanned once, since a step only sweeps the
    group's cross products. Groups with a constant target or too few complete rows are skipped.
    """
    k = len(candidates)
    return (
        compute_moments(df, [*candidates, target], by)
        .filter(f"rows_used >= {min_rows} AND lows[{k}] < highs[{k}]")
        .selectExpr("*", f"posexplode({_forward_selection_sql(k)}) AS (step_no, step)")
        .select(
            *by,
            "step_no",
            get(lit(list(candidates)), "step.chosen").alias("factor"),
            col("rows_used").alias("n"),
            "step.sse",
            expr(f"1 - step.sse / products[{k}][{k}] AS r_squared"),
        )
    )


def principal_components(
    df: DataFrame, cols: Sequence[str], min_rows: int
) -> DataFrame:
    """Compute the eigenvectors of the correlation matrix, as one row per component and column.

    Spark aggregates the complete rows into one small matrix, which is decomposed on the driver.
    Each component's largest-magnitude loading is positive. The result is empty if there are too
    few rows or any column is constant.
    """
    summary = (
        compute_moments(df, cols)
        .filter((col("rows_used") >= min_rows) & all_columns_vary())
        .first()
    )
    loadings = []
    if summary is not None:
        products = np.array(summary.products)
        scale = np.sqrt(np.diag(products))
        eigenvalues, eigenvectors = np.linalg.eigh(products / np.outer(scale, scale))
        for component_no, (eigenvalue, vector) in enumerate(
            zip(eigenvalues[::-1], eigenvectors.T[::-1]), 1
        ):
            max_index = np.argmax(
                np.abs(vector) >= np.abs(vector).max() * (1 - _TIE_TOLERANCE)
            )
            for name, loading in zip(cols, vector * np.sign(vector[max_index])):
                row = (
                    component_no,
                    name,
                    summary.rows_used,
                    eigenvalue,
                    eigenvalue / len(cols),
                    loading,
                )
                loadings.append(dict(zip(_COMPONENT_SCHEMA.names, row)))
    return df.sparkSession.createDataFrame(
        pa.Table.from_pylist(loadings, _COMPONENT_SCHEMA)
    )
