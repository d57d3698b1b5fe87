"""Deterministic sampling and resampling based only on a seed and each row's ID.

Results are independent of row order, partitioning and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, percentile, stddev_samp, xxhash64

from furrow.operators.correlation import pairwise_correlations
from furrow.operators.ordering import top_k_per_group

_SUM_NAMES = ("w", "x", "y", "xx", "yy", "xy")
# Rows a task weights per block, and Arrow batches it reads before emitting partial sums.
_BLOCK_ROWS = 256
_BATCHES_PER_FLUSH = 50


def sample_per_group(
    df: DataFrame, size: int, id_cols: Sequence[str], by: Sequence[str], seed: int = 0
) -> DataFrame:
    """Draw a simple random sample of up to ``size`` rows per group.

    Adds ``n``, the group's row count, and ``weight``, the number of rows a sampled row represents.
    """
    sampled_df = top_k_per_group(
        df, size, [xxhash64(lit(seed), *by, *id_cols), *id_cols], by, "_draw"
    )
    group_sizes = df.groupBy(*by).agg(count("*").alias("n"))
    weights = group_sizes.selectExpr("*", f"n / least(n, {size}) AS weight")
    return sampled_df.drop("_draw").join(weights, list(by))


def _make_replicate_sum_mapper(
    by: list[str],
    factors: list[str],
    target: str,
    sum_names: list[str],
    replicates: int,
) -> Callable:
    """Build a ``mapInPandas`` function that computes weighted partial sums for every replicate.

    The closure is serialized with the task, so executors do not need to import this package.
    """
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    poisson_lookup = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)
    # Each 64-bit hash of a row yields four 16-bit draws.
    offsets = pd.util.hash_array(np.arange(math.ceil(replicates / 4), dtype=np.uint64))

    def compute_weighted_sums(
        row_hashes: np.ndarray, x: np.ndarray, y: np.ndarray
    ) -> np.ndarray:
        draws = pd.util.hash_array((row_hashes[:, None] + offsets).ravel()).view(
            np.uint16
        )
        weights = poisson_lookup.take(draws).reshape(len(row_hashes), -1)[
            :, :replicates
        ]
        not_null = ~np.isnan(x)
        x, y = np.where(not_null, x, 0), not_null * y
        terms = np.stack([not_null, x, y, x * x, y * y, x * y], axis=2)
        return weights.T.astype(float) @ terms.reshape(len(row_hashes), -1)

    def aggregate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in batched(batches, _BATCHES_PER_FLUSH):
            for key, rows in pd.concat(chunk).groupby(by):
                row_hashes = rows["_identity"].to_numpy().view(np.uint64)
                columns = (
                    row_hashes,
                    rows[factors].to_numpy(float),
                    rows[[target]].to_numpy(float),
                )
                blocks = (
                    np.array_split(c, math.ceil(len(rows) / _BLOCK_ROWS))
                    for c in columns
                )
                sums = sum(map(compute_weighted_sums, *blocks))
                key_columns = dict(
                    zip(by, key), replicate=np.arange(replicates, dtype=np.int32)
                )
                yield pd.DataFrame(key_columns | dict(zip(sum_names, sums.T)))

    return aggregate_batches


def bootstrap_correlations(
    df: DataFrame,
    target: str,
    factors: Sequence[str],
    id_cols: Sequence[str],
    by: Sequence[str],
    replicates: int = 1000,
    confidence: float = 0.95,
    seed: int = 0,
    min_rows: int = 10,
) -> DataFrame:
    """Compute each factor's correlation with the target, with a percentile bootstrap interval.

    Uses the Poisson bootstrap: a replicate weights each row by a Poisson(1) draw, so one scan
    covers all replicates and only partial sums are shuffled. The ``replicates`` output column
    counts the replicates with a defined correlation. The bootstrap is unreliable for small samples,
    so the interval and standard error are null below ``min_rows``. They are also null if the
    fraction of undefined replicates exceeds ``1 - confidence``.
    """
    sum_names = [
        f"{name}_{index}" for index in range(len(factors)) for name in _SUM_NAMES
    ]
    hashed_df = df.dropna(subset=[*by, target]).select(
        *by, target, *factors, xxhash64(lit(seed), *by, *id_cols).alias("_identity")
    )
    schema = hashed_df.selectExpr(
        *by, "0 AS replicate", *(f"0D AS {name}" for name in sum_names)
    ).schema
    sum_mapper = _make_replicate_sum_mapper(
        list(by), list(factors), target, sum_names, replicates
    )
    stack_args = ", ".join(
        f"'{factor}', {', '.join(names)}"
        for factor, names in zip(factors, batched(sum_names, len(_SUM_NAMES)))
    )
    tail_prob = (1 - confidence) / 2
    intervals = (
        hashed_df.mapInPandas(sum_mapper, schema)
        .groupBy(*by, "replicate")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in sum_names))
        .selectExpr(
            *by,
            f"stack({len(factors)}, {stack_args}) AS (factor, {', '.join(_SUM_NAMES)})",
        )
        .selectExpr("*", "w * xx - x * x AS spread_x", "w * yy - y * y AS spread_y")
        .filter("spread_x > 1e-12 * w * xx AND spread_y > 1e-12 * w * yy")
        .selectExpr("*", "(w * xy - x * y) / sqrt(spread_x * spread_y) AS unclipped")
        .selectExpr("*", "greatest(-1, least(1, unclipped)) AS r")
        .groupBy(*by, "factor")
        .agg(
            count("*").alias("replicates"),
            stddev_samp("r").alias("std_error"),
            percentile("r", [tail_prob, 1 - tail_prob]).alias("bounds"),
        )
    )
    is_reliable = f"n >= {min_rows} AND replicates >= {confidence * replicates}"
    stat_exprs = {
        "std_error": "std_error",
        "ci_low": "bounds[0]",
        "ci_high": "bounds[1]",
    }
    return (
        pairwise_correlations(df, [(target, factor) for factor in factors], by)
        .withColumnRenamed("var_y", "factor")
        .join(intervals, [*by, "factor"], "left")
        .selectExpr(
            *by,
            "factor",
            "n",
            "r",
            *(
                f"IF({is_reliable}, {expr}, NULL) AS {name}"
                for name, expr in stat_exprs.items()
            ),
            "nvl(replicates, 0) AS replicates",
        )
    )
