"""Build choropleth map tables with a class, legend label and colour for every region."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    sequence,
    when,
)

from furrow.functions.classes import ClassScheme, bin_ranges, label_codes
from furrow.runtime import materialize_with_count, get_shuffle_partitions

NO_DATA = "No data"
OUT_OF_RANGE = "Out of range"
# Approximate maximum number of region outlines per hash bucket.
BLOCK_REGIONS = 1024


def build_map_layers(
    regions_df: DataFrame, values_df: DataFrame, join_key: str, layer_col: str
) -> DataFrame:
    """Return one row per layer and region that has an outline, values in that layer, or both.

    Regions are matched on ``join_key``, and ``has_outline`` indicates whether they can be drawn.
    Every layer must include every outline, so each layer is paired with each hash bucket of
    outlines to generate placeholder rows for regions without values. These rows, which may be most
    of the output, are never shuffled or joined.
    """
    outlines_df, n_outlines = materialize_with_count(
        regions_df.select(join_key).distinct()
    )
    joined_df = values_df.join(
        outlines_df.withColumn("has_outline", lit(True)), join_key, "left"
    )

    n_partitions = get_shuffle_partitions(regions_df.sparkSession)
    n_buckets = max(n_outlines // BLOCK_REGIONS, n_partitions)
    bucket = pmod(F.hash(join_key), lit(n_buckets)).alias("block")
    outline_keys_df = outlines_df.groupBy(bucket).agg(
        collect_list(join_key).alias("drawn")
    )
    value_keys_df = values_df.groupBy(layer_col, bucket).agg(
        collect_list(join_key).alias("filled")
    )
    placeholders_df = (
        values_df.select(layer_col)
        .distinct()
        .selectExpr(layer_col, f"explode(sequence(0, {n_buckets - 1})) AS block")
        .join(value_keys_df, [layer_col, "block"], "left")
        .repartition(n_partitions, "block")
        .join(outline_keys_df, "block")
        .selectExpr(
            layer_col,
            f"explode(array_except(drawn, nvl(filled, array()))) AS {join_key}",
        )
        .withColumn("has_outline", lit(True))
    )
    return placeholders_df.unionByName(
        joined_df.fillna(False, ["has_outline"]), allowMissingColumns=True
    )


def label_or_reason(label: Column, value: Column) -> Column:
    """Return the class label, falling back to ``NO_DATA`` for null values or ``OUT_OF_RANGE``."""
    return coalesce(label, when(value.isNull(), NO_DATA).otherwise(OUT_OF_RANGE))


def build_choropleth_table(
    regions_df: DataFrame,
    values_df: DataFrame,
    join_key: str,
    layer_col: str,
    measure_col: str,
    scheme: ClassScheme,
    colours: Sequence[str],
) -> DataFrame:
    """Run :func:`build_map_layers` on a measure; add ``class_code``, ``class_label``, ``colour``."""
    layers_df = build_map_layers(
        regions_df,
        values_df.select(layer_col, join_key, measure_col),
        join_key,
        layer_col,
    )
    value = col(measure_col)
    code = col("class_code")
    return layers_df.withColumn("class_code", bin_ranges(value, scheme)).withColumns(
        {
            "class_label": label_or_reason(label_codes(code, scheme.labels), value),
            "colour": label_codes(code, colours),
        }
    )


def build_legend_entries(
    scheme: ClassScheme, colours: Sequence[str], unclassed: bool = False
) -> Column:
    """Return an array of a scheme's labels, codes and colours, optionally with fallback labels."""
    labels = [*scheme.labels, *([NO_DATA, OUT_OF_RANGE] if unclassed else [])]
    return arrays_zip(
        lit(labels).alias("class_label"),
        sequence(lit(1), lit(len(scheme.labels))).alias("class_code"),
        lit(list(colours)).alias("colour"),
    )
