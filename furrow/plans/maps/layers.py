"""County choropleth layers for value and factor changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from furrow.functions.classes import bin_ranges, label_codes
from furrow.functions.text import cast_key
from furrow.operators.choropleth import (
    NO_DATA,
    build_choropleth_table,
    label_or_reason,
    build_legend_entries,
    build_map_layers,
)
from furrow.operators.columns import fill_numeric_nulls, null_count
from furrow.operators.joins import full_outer_join_many_to_one
from furrow.operators.ordering import add_sequence_key
from furrow.operators.sketches import approx_quantiles
from furrow.plans.facts.changes import CHANGES, FACTORS, TARGET, load_changes
from furrow.plans.maps.outlines import county_labels, projected_outlines
from furrow.plans.maps.schemes import COLOURS, SCHEMES
from furrow.runtime import run_concurrently, materialize
from furrow.scope import Scope
from furrow.sources.inputs import SourceTables
from furrow.sources.store import TableStore, publish_transaction

# A county's factors are the same for all commodities, so factor maps use one widely reported commodity.
MAPPED_COMMODITY = "FEED"


def build_value_layers(changes: DataFrame, vertices: DataFrame) -> DataFrame:
    """Build a value change map layer for each commodity from a stored change table."""
    return build_choropleth_table(
        vertices, changes, "fips", "commodity", TARGET, SCHEMES[TARGET], COLOURS
    )


def save_base_map(inputs: SourceTables, store: TableStore) -> None:
    """Save the projected outlines that the layers refer to, and their labels."""
    outlines = store.save(
        projected_outlines(inputs.table("county_vertices")), "county_outlines"
    )
    store.save(county_labels(outlines, inputs.table("counties")), "county_labels")


def save_value_maps(
    changes: DataFrame, vertices: DataFrame, store: TableStore
) -> DataFrame:
    """Save the output of :func:`build_value_layers`, partitioned by commodity."""
    layers = build_value_layers(changes, vertices)
    return store.split_by_value(layers, "commodity", "commodity_value_maps")


def build_factor_legends(spark: SparkSession) -> DataFrame:
    """Build the six-class legend for each factor's map."""
    legends = (
        struct(
            lit(factor).alias("factor"),
            build_legend_entries(SCHEMES[factor], COLOURS).alias("legend"),
        )
        for factor in FACTORS
    )
    return spark.tvf.inline(array(*legends)).select("factor", inline("legend"))


def build_factor_layers(changes: DataFrame, vertices: DataFrame) -> DataFrame:
    """Build a map layer for each factor from one commodity's stored changes."""

    def classify_factor(factor: str) -> Column:
        change = col(factor)
        class_code = bin_ranges(change, SCHEMES[factor]).alias("class_code")
        return struct(
            lit(factor).alias("factor"), change.alias("factor_change"), class_code
        )

    label = label_or_reason(col("class_label"), col("factor_change")).alias(
        "class_label"
    )
    return (
        build_map_layers(
            vertices, changes.select("commodity", "fips", *FACTORS), "fips", "commodity"
        )
        .select("fips", "has_outline", inline(array(*map(classify_factor, FACTORS))))
        .join(
            broadcast(build_factor_legends(changes.sparkSession)),
            ["factor", "class_code"],
            "left",
        )
        .select(
            "factor",
            "fips",
            "has_outline",
            "factor_change",
            "class_code",
            label,
            "colour",
        )
    )


def save_factor_maps(
    changes: DataFrame, vertices: DataFrame, store: TableStore
) -> DataFrame:
    """Save the factor legends, and the map layers partitioned by factor."""
    _, layers = run_concurrently(
        store.spark,
        lambda: store.save(build_factor_legends(store.spark), "factor_legends"),
        lambda: build_factor_layers(changes, vertices),
    )
    return store.split_by_value(layers, "factor", "factor_maps", few_values=True)


def load_value_changes(inputs: SourceTables) -> DataFrame:
    """Load only the value changes, which do not require weather data."""
    return load_changes(inputs, ["commodity", "fips", TARGET])


def commodity_value_maps(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    scope: Scope = Scope(),
) -> DataFrame:
    """Assign every county a class, legend label and colour on each commodity's value change map.

    Saves ``commodity_value_maps`` partitioned by commodity, ``county_outlines`` and ``county_labels``.
    """
    inputs = SourceTables(spark, input_dir, scope)
    with publish_transaction(spark, output_dir) as store:
        changes, _ = run_concurrently(
            spark,
            lambda: load_value_changes(inputs),
            lambda: save_base_map(inputs, store),
        )
        return save_value_maps(changes, inputs.table("county_vertices"), store)


def factor_maps(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    scope: Scope = Scope(),
    commodity: str = MAPPED_COMMODITY,
) -> DataFrame:
    """Map changes in unemployment, population density and weather, with per-factor class breaks.

    Saves ``factor_maps`` partitioned by factor, and ``factor_legends``.
    """
    inputs = SourceTables(spark, input_dir, scope)
    changes = load_changes(inputs, ["commodity", "fips", *FACTORS], commodity)
    with publish_transaction(spark, output_dir) as store:
        return save_factor_maps(changes, inputs.table("county_vertices"), store)


def map_legend_counts(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Return each commodity map's legend with the count and land area of mapped counties per class.

    To avoid building the maps, the no-data class is derived by subtracting the other classes from
    the totals for all counties with an outline.
    """
    inputs = SourceTables(spark, input_dir, scope)
    scheme = SCHEMES[TARGET]
    outline_keys = inputs.table("county_vertices").select("fips").distinct()
    # Sum areas as decimals to avoid floating-point error when subtracting them.
    county_areas = outline_keys.join(
        inputs.table("counties"), "fips", "left"
    ).selectExpr("fips", "nvl(try_cast(sqmi AS decimal(26, 12)), 0) AS sqmi")
    changes, county_areas = inputs.load_all(
        load_value_changes, lambda _: materialize(county_areas)
    )
    total_counties, total_sqmi = county_areas.selectExpr(
        "count(*)", "nvl(sum(sqmi), 0)"
    ).first()

    value = col(TARGET)
    label = label_or_reason(
        label_codes(bin_ranges(value, scheme), scheme.labels), value
    )
    class_totals = (
        changes.dropna(subset=[TARGET])
        .join(county_areas, "fips")
        .groupBy("commodity", label.alias("class_label"))
        .agg(count("*").alias("county_count"), F.sum("sqmi").alias("sqmi_sum"))
    )

    def fill_no_data_remainder(col_name: str, total: object) -> Column:
        remainder = lit(total) - F.sum(zeroifnull(col_name)).over(
            Window.partitionBy("commodity")
        )
        return when(col("class_label") == NO_DATA, remainder).otherwise(
            zeroifnull(col_name)
        )

    entries = inline(build_legend_entries(scheme, COLOURS, unclassed=True))
    legends = changes.select("commodity").distinct().select("commodity", entries)
    return legends.join(class_totals, ["commodity", "class_label"], "left").withColumns(
        {
            "county_count": fill_no_data_remainder("county_count", total_counties),
            "sqmi_sum": fill_no_data_remainder("sqmi_sum", total_sqmi).cast("double"),
        }
    )


def quantile_map_breaks(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Estimate quantile breaks that distribute each state's counties evenly over the map colours."""
    group_cols = ["state_fips", "commodity"]
    changes = load_changes(
        SourceTables(spark, input_dir, scope), [*group_cols, TARGET]
    ).dropna()
    probabilities = [i / len(COLOURS) for i in range(1, len(COLOURS))]
    breaks = approx_quantiles(
        changes, TARGET, probabilities, group_cols, rank_error=1e-3
    )
    return breaks.toDF(*group_cols, "edge_no", "n", "edge")


def map_vertex_merge(
    spark: SparkSession,
    input_dir: str,
    *,
    scope: Scope = Scope(),
    commodity: str = MAPPED_COMMODITY,
    fill: float = 0.1,
) -> DataFrame:
    """Join outline vertices to county changes for plotting, replacing null changes with ``fill``.

    This supports plotting tools that cannot handle nulls; ``filled_cells`` counts the replacements.
    """
    inputs = SourceTables(spark, input_dir, scope)
    changes, outlines = run_concurrently(
        spark,
        lambda: load_changes(inputs, ["fips", "county_name", *CHANGES], commodity),
        lambda: projected_outlines(inputs.table("county_vertices")),
    )
    joined = full_outer_join_many_to_one(outlines.drop("state_fips"), changes, ["fips"])
    return fill_numeric_nulls(
        joined.withColumn("filled_cells", null_count(CHANGES)), fill, CHANGES
    )


def positional_key_audit(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Flag counties that match the wrong outline if keyed by position (1, 3, 5) instead of by code.

    County codes are odd numbers, so a positional join key works only up to the first missing county.
    """
    inputs = SourceTables(spark, input_dir, scope)
    changes = load_changes(inputs, ["commodity", "fips", "state_fips"])
    county_codes = inputs.table("counties").withColumn("code", cast_key("cnty_fips"))
    fips_lookup = county_codes.groupBy("state_fips", "code").agg(
        F.min("fips").alias("drawn_on_fips")
    )
    return (
        add_sequence_key(changes, ["fips"], ["state_fips", "commodity"], name="code")
        .join(county_codes.selectExpr("fips", "code AS own_code"), "fips")
        .join(fips_lookup, ["state_fips", "code"], "left")
        .selectExpr(
            "commodity",
            "fips",
            "state_fips",
            "code AS position_code",
            "own_code",
            "drawn_on_fips",
            "NOT drawn_on_fips <=> fips AS misplaced",
        )
    )
