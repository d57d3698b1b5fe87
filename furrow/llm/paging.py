"""Paginate conversations by turn so that no row or task has to hold an entire conversation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from furrow.operators.joins import join_salted
from furrow.operators.ordering import add_row_number
from furrow.runtime import materialize_with_count

PAGE_COLUMNS = ("key", "page", "n_pages")


def split_into_pages(turns: DataFrame, size: int) -> tuple[DataFrame, DataFrame | None]:
    """Assign each ``turn`` a zero-based ``page`` within its ``key``, and add the key's ``n_pages``.

    ``key`` and ``turn`` are structs, and each page holds up to ``size`` turns, ordered by ``turn``.
    Returns the rows of single-page keys and the rows of multi-page keys (``None`` if there are
    none). Counting reads only the keys, and only the turns of multi-page conversations are sorted,
    using range partitioning.
    """
    if size < 1:
        raise ValueError("a page must hold at least one turn")
    single_page_exprs = ["key", "turn", "0L AS page", "1L AS n_pages"]
    counts = turns.groupBy("key").count()
    large_keys, n_large_keys = materialize_with_count(
        counts.filter(col("count") > size)
    )
    if not n_large_keys:
        return turns.selectExpr(*single_page_exprs), None
    with_counts = join_salted(turns, large_keys, "key", "count", "turn", "left")
    numbered = add_row_number(with_counts.filter(isnotnull("count")), ["turn"], ["key"])
    page_exprs = [
        f"(row_no - 1) div {size} AS page",
        f"(count - 1) div {size} + 1 AS n_pages",
    ]
    single_page_turns = with_counts.filter(isnull("count")).selectExpr(
        *single_page_exprs
    )
    return single_page_turns, numbered.selectExpr("key", "turn", *page_exprs)
