"""Cluster counties by commodity mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    map_from_entries,
    sort_array,
    struct,
)

from furrow.operators.clustering import k_means
from furrow.operators.filters import filter_by_value
from furrow.plans.facts.direct import load_facts
from furrow.runtime import materialize
from furrow.scope import Scope
from furrow.sources.inputs import SourceTables
from furrow.sources.store import open_store


def build_county_profiles(facts: DataFrame) -> DataFrame:
    """Build each county's ``profile``, a map from commodity to its share of one year's amounts."""
    amounts = map_from_entries(sort_array(collect_list(struct("commodity", "amount"))))
    return (
        facts.filter("commodity IS NOT NULL AND amount > 0")
        .groupBy("fips")
        .agg(amounts.alias("amounts"), F.sum("amount").alias("total"))
        .selectExpr(
            "fips",
            "transform_values(amounts, (_, amount) -> amount / total) AS profile",
        )
    )


def compute_cluster_profiles(clusters: DataFrame, num_clusters: int) -> DataFrame:
    """Compute each cluster's county count and mean share of every commodity."""
    share_sums = [
        expr(f"sum(IF(cluster_no = {i}, share, 0D))")
        for i in range(1, num_clusters + 1)
    ]
    totals = (
        clusters.select("cluster_no", explode("profile").alias("commodity", "share"))
        .groupBy("commodity")
        .agg(array(*share_sums).alias("sums"))
        .selectExpr("commodity", "posexplode(sums) AS (index, total)")
        .withColumn("cluster_no", col("index") + 1)
    )
    return totals.join(clusters.groupBy("cluster_no").count(), "cluster_no").selectExpr(
        "cluster_no",
        "count AS county_count",
        "commodity",
        "total / count AS mean_share",
    )


def county_profile_clusters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    scope: Scope = Scope(),
    num_clusters: int = 5,
) -> DataFrame:
    """Cluster counties into farm types using k-means on their latest commodity dollar shares.

    Saves each cluster's mean share of every commodity as ``cluster_profiles``.
    """
    inputs = SourceTables(spark, input_dir, scope)
    facts = load_facts(inputs, ["census_year", "fips", "commodity", "amount"])
    profiles = build_county_profiles(
        filter_by_value(facts, "census_year", scope.current_year)
    )
    clusters = k_means(materialize(profiles), "fips", "profile", num_clusters)
    open_store(spark, output_dir).save(
        compute_cluster_profiles(clusters, num_clusters), "cluster_profiles"
    )
    return clusters.selectExpr(
        "fips", "size(profile) AS commodity_count", "cluster_no", "distance"
    )
