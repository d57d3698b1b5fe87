"""K-means clustering that is deterministic regardless of row order or partitioning.

Each point is a sparse vector: a map from axis name to coordinate, where missing axes are 0. Points
are processed in long format, with one row per point and axis, and centroids are stored with one row
per axis, so the number of dimensions is not limited.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from furrow.functions.matrices import vector_sql
from furrow.operators.ordering import add_row_number
from furrow.runtime import materialize

# Point-to-centroid distances within this tolerance are treated as zero.
_ZERO_DISTANCE_TOLERANCE = 1e-12
# ``shape`` is a hash shared by identical points; ``pos`` is 0 in exactly one row per point.
_COORDINATE_COLUMNS = ["id", "shape", "pos", "axis", "x"]


def _initialize_clusters(points: DataFrame, num_points: int, k: int) -> DataFrame:
    """Return coordinate rows in ``k`` near-equal-size clusters along the highest-variance axis."""
    variance = expr(
        f"sum(value * value) / {num_points} - pow(sum(value) / {num_points}, 2) AS variance"
    )
    axis_variances = points.select(explode("point")).groupBy("key").agg(variance)
    split_axis = (
        axis_variances.orderBy(F.round("variance", 12).desc(), "key").first().key
    )
    ranked = add_row_number(
        points, [zeroifnull(col("point")[split_axis]), "id"], name="place"
    )
    base_size, remainder = divmod(num_points, k)
    cluster_sql = f"greatest((place - 1) DIV {base_size + 1}, (place - 1 - {remainder}) DIV {max(base_size, 1)})"
    return ranked.selectExpr(
        "id",
        "xxhash64(sort_array(map_entries(point))) AS shape",
        "posexplode(point) AS (pos, axis, x)",
        f"int({cluster_sql}) AS cluster",
    )


def _get_cluster_sizes(coordinates: DataFrame) -> dict[int, int]:
    return dict(coordinates.filter("pos = 0").groupBy("cluster").count().collect())


def _add_centroid_distances(
    coordinates: DataFrame, sizes: Mapping[int, int]
) -> DataFrame:
    """Add ``distance`` to the assigned centroid, plus the ``nearest`` one and the ``gap`` to it."""
    mean_exprs = (
        f"sum(IF(cluster = {c}, x, 0D)) / {size} AS mean_{c}"
        for c, size in sizes.items()
    )
    centroids = materialize(coordinates.groupBy("axis").agg(*map(expr, mean_exprs)))
    stats_sql = ", ".join(
        f"sum(pow(mean_{c}, 2)) AS square_{c}, count_if(mean_{c} != 0) AS axes_{c}"
        for c in sizes
    )
    centroid_stats = centroids.selectExpr(f"struct({stats_sql})").first()[0]
    window, distances = Window.partitionBy("id"), []
    for c in sizes:
        mean = col(f"mean_{c}")
        # Squared distance along the axes missing from the point; exactly 0 if there are none.
        missing_axes_term = when(
            count_if(mean != 0).over(window) < centroid_stats[f"axes_{c}"],
            centroid_stats[f"square_{c}"] - F.sum(mean * mean).over(window),
        )
        squared_distance = F.sum((col("x") - mean) ** 2).over(window) + greatest(
            missing_axes_term, lit(0.0)
        )
        distances.append(
            struct(sqrt(squared_distance).alias("gap"), lit(c).alias("cluster"))
        )
    with_distances = coordinates.join(centroids, "axis").withColumn(
        "gaps", array(*distances)
    )
    return materialize(
        with_distances.selectExpr(
            *_COORDINATE_COLUMNS,
            "cluster",
            "filter(gaps, g -> g.cluster = cluster)[0].gap AS distance",
            "array_min(gaps).cluster AS nearest",
            "array_min(gaps).gap AS gap",
        )
    )


def k_means(
    points: DataFrame, id_col: str, features_col: str, k: int, tolerance: float = 0.01
) -> DataFrame:
    """Add ``cluster_no``, numbered from 1 by minimum ID, and the ``distance`` to the centroid.

    Runs Lloyd's algorithm until the fraction of points to reassign is below ``tolerance``, or the
    sum of squared distances stops decreasing. An empty cluster is reseeded with the farthest point,
    so there are ``k`` clusters unless there are fewer distinct points. Materialize ``points`` first.
    """
    num_points = points.count()
    if not num_points:
        return points.selectExpr("*", "0 AS cluster_no", "0D AS distance")
    coordinates = _initialize_clusters(
        points.select(id_col, features_col).toDF("id", "point"), num_points, k
    )
    prev_cost = math.inf
    sizes = _get_cluster_sizes(coordinates)
    while True:
        with_distances = _add_centroid_distances(coordinates, sizes)
        assignments = with_distances.filter("pos = 0")
        reassigned_fraction, cost, (max_distance, farthest_hash), next_sizes = (
            assignments.selectExpr(
                "avg(double(nearest != cluster))",
                "sum(distance * distance)",
                "max((round(gap, 14), shape))",
                vector_sql(f"count_if(nearest = {c})" for c in range(k)),
            ).first()
        )
        has_all_clusters = len(sizes) == k or max_distance <= _ZERO_DISTANCE_TOLERANCE
        # The initial assignment may split identical points across clusters, so never return it.
        if cost >= prev_cost or (
            prev_cost < math.inf
            and reassigned_fraction < tolerance
            and has_all_clusters
        ):
            break
        coordinates = with_distances.selectExpr(
            *_COORDINATE_COLUMNS, "nearest AS cluster"
        )
        prev_cost = cost
        sizes = {c: size for c, size in enumerate(next_sizes) if size}
        if len(sizes) < k and max_distance > _ZERO_DISTANCE_TOLERANCE:
            reseeded_cluster = when(col("shape") == farthest_hash, next_sizes.index(0))
            coordinates = coordinates.withColumn(
                "cluster", coalesce(reseeded_cluster, "cluster")
            )
            sizes = _get_cluster_sizes(coordinates)

    min_ids = dict(assignments.groupBy("cluster").agg(F.min("id")).collect())
    cluster_no = array_position(
        lit(sorted(min_ids, key=min_ids.get)), col("cluster")
    ).cast("int")
    numbered = assignments.select(
        col("id").alias(id_col), cluster_no.alias("cluster_no"), "distance"
    )
    return points.join(numbered, id_col)
