"""SQL builders for small vectors and matrices stored in array columns, for per-row models."""

from __future__ import annotations

from collections.abc import Callable, Iterable


def vector_sql(entries: Iterable[str]) -> str:
    """Build SQL for an array of the given SQL expressions."""
    return f"array({', '.join(entries)})"


def symmetric_sql(size: int, entry_fn: Callable[[int, int], str]) -> str:
    """Build SQL for a symmetric matrix.

    Entries (i, j) and (j, i) use identical expressions, so Spark evaluates each pair once.
    """
    return vector_sql(
        vector_sql(entry_fn(min(i, j), max(i, j)) for j in range(size))
        for i in range(size)
    )


def dot_sql(left: str, right: str) -> str:
    """Build SQL for the dot product of two arrays of equal length."""
    return f"aggregate(zip_with({left}, {right}, (l, r) -> l * r), 0D, (total, p) -> total + p)"


def sweep_sql(matrix: str, pivots: str) -> str:
    """Build SQL that sweeps a symmetric matrix on an array of zero-based pivots.

    See Goodnight, "A Tutorial on the SWEEP Operator" (1979). Sweeping a cross-product matrix on a
    subset of variables inverts their block. Every other variable's column then holds its regression
    coefficients on that subset, with its residual sum of squares on the diagonal. A zero pivot
    produces nulls.
    """
    return f"""
        aggregate({pivots}, CAST({matrix} AS array<array<double>>), (m, p) ->
            transform(m, (entries, r) -> transform(entries, (entry, c) -> CASE
                WHEN r = p AND c = p THEN try_divide(1D, entry)
                WHEN r = p THEN try_divide(entry, m[p][p])
                WHEN c = p THEN try_divide(-entry, m[p][p])
                ELSE entry - entries[p] * try_divide(m[p][c], m[p][p])
            END)))"""


def solve_sql(matrix: str, rhs: str) -> str:
    """Build SQL that solves a positive definite linear system."""
    inverse = sweep_sql(matrix, f"sequence(0, size({rhs}) - 1)")
    return f"transform({inverse}, inverse_row -> {dot_sql('inverse_row', rhs)})"
