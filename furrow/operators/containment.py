"""A point-in-polygon spatial join implemented as two equi-joins.

The first join matches points to ring bounding boxes on a multi-level grid. Each ring is indexed at
the level whose cells are about half its size, so it spans at most nine cells regardless of scale.
The second join matches each candidate point to only the ring edges in the same horizontal band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    try_divide,
    zeroifnull,
)

from furrow.operators.rings import RING, point_to_ring, ring_shapes
from furrow.runtime import materialize_with_aggregate

# Target edges per band. A ring uses fewer bands if its edges would each span too many of them.
EDGES_PER_BAND = 8
_BANDS_PER_EDGE = 2


def _grid_cell_index(coordinate_col: str) -> Column:
    return floor(col(coordinate_col) / F.pow(2.0, "level"))


def _band_index(y: Column) -> Column:
    relative_y = try_divide(y - col("south"), col("north") - col("south"))
    return least(greatest(floor(relative_y * col("bands")), lit(0)), col("bands") - 1)


def _build_ring_index(edges: DataFrame, margin: float) -> DataFrame:
    """Return each ring's padded bounding box, grid ``level`` and number of ``bands``."""
    offsets = {"west": -margin, "south": -margin, "east": margin, "north": margin}
    boxes = ring_shapes(edges).withColumns(
        {side: col(side) + offsets[side] for side in offsets}
    )
    width = expr("east - west")
    height = expr("north - south")
    max_bands = try_divide(_BANDS_PER_EDGE * col("edges") * height, "climb")
    bands = greatest(floor(least(col("edges") / EDGES_PER_BAND, max_bands)), lit(1))
    level = zeroifnull(ceil(log2(greatest(width, height))) - 1)
    return boxes.select(*RING, *offsets, level.alias("level"), bands.alias("bands"))


def find_covering_outlines(
    points: DataFrame, edges: DataFrame, tolerance: float = 0.0
) -> DataFrame:
    """Match each distinct point ``x, y`` to every ``outline`` that covers it.

    A point is covered if it is inside any of the outline's rings by the even-odd rule, or within
    ``tolerance`` of a ring's boundary, even for a zero-area ring. Points are deduplicated first.
    """
    # Levels are bounded by the exponent range of a double, so they are safe to collect.
    rings, levels = materialize_with_aggregate(
        _build_ring_index(edges, 2 * tolerance), collect_set("level")
    )
    ring_cells = rings.withColumn(
        "column", explode(sequence(_grid_cell_index("west"), _grid_cell_index("east")))
    )
    ring_cells = ring_cells.withColumn(
        "row", explode(sequence(_grid_cell_index("south"), _grid_cell_index("north")))
    )
    candidates = (
        points.select("x", "y")
        .dropna()
        .distinct()
        .withColumn("level", explode(lit(levels).cast("array<long>")))
        .withColumns({"column": _grid_cell_index("x"), "row": _grid_cell_index("y")})
        .join(ring_cells, ["level", "column", "row"])
        .filter("x BETWEEN west AND east AND y BETWEEN south AND north")
        .select("x", "y", *RING, _band_index(col("y")).alias("band"))
    )
    y_min = least("y1", "y2") - 2 * tolerance
    y_max = greatest("y1", "y2") + 2 * tolerance
    band = explode(sequence(_band_index(y_min), _band_index(y_max))).alias("band")
    banded_edges = edges.join(rings, RING).select(*RING, "x1", "y1", "x2", "y2", band)
    containment = (
        candidates.join(banded_edges, [*RING, "band"])
        .groupBy("x", "y", *RING)
        .agg(*point_to_ring())
    )
    covered = containment.filter(col("inside") | (col("distance") <= tolerance))
    return covered.select("x", "y", "outline").distinct()
