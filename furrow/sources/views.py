"""Named views that SQL can query."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame


@contextmanager
def projection_view(df: DataFrame, name: str, cols: Sequence[str]) -> Iterator[str]:
    """Offer some columns as a temporary view, replacing a leftover, and drop it afterwards.

    Frames made from the view inside the block stay usable after it.
    """
    df.select(*cols).createOrReplaceTempView(name)
    try:
        yield name
    finally:
        df.sparkSession.catalog.dropTempView(name)
