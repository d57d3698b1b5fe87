"""Dictionary encoding of long, low-cardinality strings to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    octet_length,
    struct,
    to_json,
)

from furrow.runtime import materialize_with_aggregate

# Maximum total size of the labels in a codebook, since it is broadcast.
CODEBOOK_BYTES = 8 << 20


def apply_with_encoded_labels(
    df: DataFrame, labels: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``transform`` that shuffles the ``labels`` columns but only passes them through.

    The labels are encoded as a single integer during the transform, unless the codebook is too
    large to broadcast. ``df`` is evaluated twice, the first time only to build the codebook.
    """
    label_struct = struct(*labels)
    distinct_labels = df.select(*labels).distinct()
    codebook, size_bytes = materialize_with_aggregate(
        distinct_labels.select(
            label_struct.alias("_labels"), monotonically_increasing_id().alias("_code")
        ),
        F.sum(octet_length(to_json("_labels"))),
    )
    if not size_bytes or size_bytes > CODEBOOK_BYTES:
        return transform(df)
    encoded = df.join(broadcast(codebook), label_struct == col("_labels")).drop(
        "_labels", *labels
    )
    label_lookup = broadcast(codebook.select("_code", "_labels.*"))
    return transform(encoded).join(label_lookup, "_code").drop("_code")
