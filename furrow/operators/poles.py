"""Find each outline's pole of inaccessibility, the interior point farthest from its boundary.

Spark first simplifies each ring to the requested precision, so task memory scales with the ring's
perimeter rather than its vertex count. A task then covers the ring with square cells and
repeatedly subdivides those that could contain a deeper point than the current best
(Garcia-Castellanos and Lombardo, 2007). Final depths are measured against all edges.

Within tasks, points are represented as complex numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least

from furrow.operators.ordering import deduplicate_by_key
from furrow.operators.rings import RING, point_to_ring, ring_shapes
from furrow.runtime import materialize, get_shuffle_partitions

# Approximate number of point-edge pairs a task evaluates at a time.
_MAX_POINT_EDGE_PAIRS = 1 << 16
_SUBCELL_OFFSETS = np.add.outer([-1, 0, 1], [-1j, 0, 1j]).ravel()


def _signed_distances(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each point's distance to the nearest edge, negative outside the ring."""
    edge_vectors = ends - starts
    chunk_size = _MAX_POINT_EDGE_PAIRS // len(starts) + 1
    results = []
    for chunk in (
        points[i : i + chunk_size, None] for i in range(0, len(points), chunk_size)
    ):
        # In these coordinates every edge runs from 0 to 1 on the real axis.
        local = (chunk - starts) / edge_vectors
        distance = (abs(local - local.real.clip(0, 1)) * abs(edge_vectors)).min(axis=1)
        straddles = (starts.imag > chunk.imag) != (ends.imag > chunk.imag)
        crossings = np.count_nonzero(
            straddles & (local.imag * edge_vectors.imag > 0), axis=1
        )
        results.append(np.where(crossings % 2, distance, -distance))
    return np.concatenate(results)


def _scanline_midpoints(starts: np.ndarray, ends: np.ndarray) -> Iterator[complex]:
    """Yield the midpoint of the widest interior interval on each scanline between vertices."""
    y_coords = np.unique(starts.imag)
    for y in ((y_coords[1:] + y_coords[:-1]) / 2)[np.argsort(-np.diff(y_coords))]:
        straddles = (starts.imag > y) != (ends.imag > y)
        start = starts[straddles]
        delta = (ends - starts)[straddles]
        intervals = np.sort(
            start.real + (y - start.imag) * delta.real / delta.imag
        ).reshape(-1, 2)
        if len(intervals):
            yield complex(intervals[np.diff(intervals).argmax()].mean(), y)


def find_pole_of_inaccessibility(
    ring: np.ndarray, tolerance: float
) -> tuple[complex, float]:
    """Return ``(point, depth)`` for a point whose depth is within ``tolerance`` of the maximum.

    The search is seeded with an interior point, so it also handles rings thinner than the tolerance.
    """
    has_length = ring != np.roll(ring, -1)
    starts, ends = ring[has_length], np.roll(ring, -1)[has_length]
    best_point, best_depth = ring[0], 0.0

    def evaluate_candidates(points: np.ndarray) -> np.ndarray:
        nonlocal best_point, best_depth
        depths = _signed_distances(points, starts, ends)
        if depths.max() > best_depth:
            best_point, best_depth = points[depths.argmax()], depths.max()
        return depths

    for points in batched(_scanline_midpoints(starts, ends), 4):
        if evaluate_candidates(np.array(points)).max() > tolerance / 1e6:
            break
    low, high = (
        complex(reducer(ring.real), reducer(ring.imag)) for reducer in (np.min, np.max)
    )
    centres, cell_size = np.array([(low + high) / 2]), max(
        (high - low).real, (high - low).imag
    )
    while len(centres):
        cell_size /= 3
        centres = np.add.outer(centres, cell_size * _SUBCELL_OFFSETS).ravel()
        upper_bounds = evaluate_candidates(centres) + cell_size / np.sqrt(2)
        centres = centres[upper_bounds > best_depth + tolerance]
    return best_point, best_depth


def _find_poles_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coordinates = (
            map(np.asarray, points.values.flatten()[1:]) for points in batch["points"]
        )
        rings = (x + 1j * y for x, y in coordinates)
        poles, depths = zip(
            *map(find_pole_of_inaccessibility, rings, batch["tolerance"].to_pylist())
        )
        pole_cols = {
            "x": np.real(poles),
            "y": np.imag(poles),
            "depth": np.array(depths),
        }
        yield pa.record_batch({name: batch[name] for name in RING} | pole_cols)


def find_outline_poles(edges: DataFrame, precision: float = 1e-3) -> DataFrame:
    """Return the approximate pole ``x, y`` of each ``outline`` with a ring of non-zero area.

    Its depth is below the maximum by at most ``precision`` times the diagonal of the outline's
    bounding box. This error budget is split evenly between the search and ring simplification.
    """
    error_budget = precision * expr("hypot(east - west, north - south)")
    grid_size = least(error_budget / 6, expr("abs(area) / perimeter / 64")).alias(
        "grain"
    )
    shapes = ring_shapes(edges).filter("area != 0")
    rings = materialize(
        shapes.select(*RING, grid_size, (error_budget / 2).alias("tolerance"))
    )
    crosses_grid_line = " OR ".join(
        f"floor({c}1 / grain) != floor({c}2 / grain)" for c in "xy"
    )
    simplified = (
        edges.join(rings, RING)
        .filter(f"{crosses_grid_line} OR hypot(x2 - x1, y2 - y1) > 2 * grain")
        .repartition(get_shuffle_partitions(edges.sparkSession), *RING)
        .groupBy(*RING, "tolerance")
        .agg(expr("sort_array(collect_list((vertex, x1, y1))) AS points"))
    )
    output_schema = simplified.selectExpr(
        *RING, "0D AS x", "0D AS y", "0D AS depth"
    ).schema
    poles = simplified.mapInArrow(_find_poles_in_batches, output_schema)
    return deduplicate_by_key(poles, ["outline"], ["-depth", "ring"]).select(
        "outline", "x", "y"
    )


def compute_point_depths(points: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the maximum ``depth`` and its ``ring`` for a few points ``x, y`` per ``outline``.

    A point's depth in a ring is its distance to the boundary if it lies inside, and 0 otherwise.
    """
    distances = (
        points.join(edges, "outline")
        .groupBy(*points.columns, "ring")
        .agg(*point_to_ring())
    )
    depths = distances.selectExpr(
        *points.columns, "ring", "IF(inside, distance, 0) AS depth"
    )
    return deduplicate_by_key(depths, points.columns, ["-depth", "ring"])
