"""Apply later census downloads to the study's saved tables and report the revisions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, floor, get, lit, pmod, struct

from furrow.functions.classes import bin_ranges
from furrow.functions.text import normalize_key
from furrow.operators.joins import filter_to_cohort
from furrow.operators.reshape import union_with_source
from furrow.plans.facts.changes import TARGET
from furrow.plans.facts.integration import COUNTY_COMMODITY_KEY
from furrow.plans.facts.reports import yearly_total_aggregates
from furrow.plans.maps.schemes import SCHEMES
from furrow.plans.releases import Release, save_quarterly_releases, refresh_study
from furrow.runtime import materialize
from furrow.scope import Scope
from furrow.sources.inputs import SourceTables


def compare_changes(
    old_df: DataFrame, new_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Diff two change tables by county and commodity, returning both values, classes and the effect."""
    join_keys = [*by, *COUNTY_COMMODITY_KEY]

    def select_with_prefix(changes: DataFrame, prefix: str) -> DataFrame:
        return changes.select(
            *join_keys,
            col(TARGET).alias(f"{prefix}_change"),
            bin_ranges(col(TARGET), SCHEMES[TARGET]).alias(f"{prefix}_class"),
            lit(True).alias(f"in_{prefix}"),
        )

    return (
        select_with_prefix(old_df, "old")
        .join(select_with_prefix(new_df, "new"), join_keys, "full")
        .selectExpr(
            *join_keys,
            "old_change",
            "new_change",
            "old_class",
            "new_class",
            """CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed'
            WHEN old_change <=> new_change THEN 'same' ELSE 'changed' END AS effect""",
        )
    )


def study_revision_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    scope: Scope = Scope(),
) -> DataFrame:
    """Apply the census downloads to the saved study, and report which county results changed.

    ``dollar_facts``, ``dollar_duplicates`` and ``county_changes`` are replaced atomically, and
    only the counties in new downloads are recomputed. The unrevised tables remain available as
    ``release_0_<name>``. Returns the old and new value change and map class per county and
    commodity, with the ``effect``: ``added``, ``removed``, ``changed`` or ``same``.
    """
    inputs = SourceTables(spark, input_dir, scope)
    store = inputs.study_store(output_dir)
    base_release = refresh_study(inputs, store)
    return compare_changes(
        base_release.load("county_changes"), store.load("county_changes")
    )


def _load_revised_rows(releases: Sequence[Release], table: str) -> list[DataFrame]:
    """Load the old and new rows of the counties each release revised, tagged with ``release_no``."""
    store = releases[0].store
    release_pairs = list(pairwise([releases[0], *releases]))
    counties_by_release = {
        release_no: new.counties_revised_since(old)
        for release_no, (old, new) in enumerate(release_pairs)
    }
    revised_counties = materialize(
        union_with_source(counties_by_release, "release_no"), compression="zstd"
    )
    unshared_pairs = (
        store.load_unshared(old.table(table), new.table(table))
        for old, new in release_pairs
    )
    versions = (
        union_with_source(dict(enumerate(dfs)), "release_no")
        for dfs in zip(*unshared_pairs)
    )
    keyed_versions = (
        df.withColumn("county_key", normalize_key("county_name")) for df in versions
    )
    return [
        filter_to_cohort(df, revised_counties.columns, revised_counties)
        for df in keyed_versions
    ]


def _summarize_release_changes(releases: Sequence[Release], scope: Scope) -> DataFrame:
    """Return row counts, totals and the number of revised changes per release and commodity.

    Includes commodities present in either the release or the previous one.
    """

    def union_releases(table: str) -> DataFrame:
        return union_with_source(
            {
                release_no: release.load(table)
                for release_no, release in enumerate(releases)
            },
            "release_no",
        )

    group_keys = ["release_no", "commodity"]
    grouped_facts = (
        union_releases("dollar_facts").dropna(subset=["commodity"]).groupBy(*group_keys)
    )
    totals = materialize(
        grouped_facts.agg(
            count("*").alias("fact_rows"), *yearly_total_aggregates(scope)
        )
    )
    previous_totals = totals.filter(col("release_no") < len(releases) - 1)
    summary = totals.join(
        previous_totals.selectExpr("release_no + 1", "commodity").toDF(*group_keys),
        group_keys,
        "full",
    )
    diff = compare_changes(
        *_load_revised_rows(releases, "county_changes"), ["release_no"]
    )
    revised_changes = diff.filter("effect != 'same'")
    rows_by_metric = {
        "change_rows": union_releases("county_changes"),
        "changes_moved": revised_changes,
    }
    for metric, df in rows_by_metric.items():
        summary = summary.join(
            df.groupBy(*group_keys).agg(count("*").alias(metric)), group_keys, "left"
        )
    return summary.fillna(0, ["fact_rows", *rows_by_metric])


def study_release_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    scope: Scope = Scope(),
) -> DataFrame:
    """Publish a release for each quarter with downloads, and summarize each release by commodity.

    Release 0 is built from the extract. Each later release builds on the previous one, adding the
    files received in one UTC calendar quarter. Its tables remain available as
    ``release_<number>_<name>``, and the last release becomes the current study. A rerun skips
    releases that already include the expected files. ``changes_moved`` counts the counties whose
    value change was added, removed or updated since the previous release.
    """
    inputs = SourceTables(spark, input_dir, scope)
    store = inputs.study_store(output_dir)
    releases, quarters = save_quarterly_releases(inputs, store)
    quarter_index = get(lit(quarters).cast("array<int>"), col("release_no") - 1)
    return _summarize_release_changes(releases, scope).select(
        "release_no",
        "commodity",
        floor(quarter_index / 4).cast("int").alias("release_year"),
        (pmod(quarter_index, 4) + 1).alias("release_quarter"),
        "fact_rows",
        "change_rows",
        *(f"total_{year}" for year in scope.years),
        "changes_moved",
    )


def fact_revision_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    scope: Scope = Scope(),
) -> DataFrame:
    """List every county fact that a quarterly release added, removed or changed.

    This details the revisions in :func:`study_release_history`, whose releases it reuses or
    publishes. A fact is ``replaced`` if another item now represents its commodity, e.g. when the
    first is suppressed, and ``revalued`` if only its amount differs. State partitions shared with
    the previous release are not read, and only revised counties are compared.
    """
    inputs = SourceTables(spark, input_dir, scope)
    store = inputs.study_store(output_dir)
    # A struct join key is null-safe, so rows with a null commodity still match.
    join_key = struct("release_no", "census_year", *COUNTY_COMMODITY_KEY).alias("key")
    old_df, new_df = _load_revised_rows(
        save_quarterly_releases(inputs, store)[0], "dollar_facts"
    )
    fact_value = struct("subject", "amount")
    old_df = old_df.select(join_key, fact_value.alias("old"))
    new_df = new_df.select(join_key, fact_value.alias("new"))
    return (
        old_df.join(new_df, "key", "full")
        .filter("NOT old <=> new")
        .selectExpr(
            "key.*",
            """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
            WHEN old.subject <=> new.subject THEN 'revalued' ELSE 'replaced' END AS effect""",
            *(
                f"{version}.{c} AS {version}_{c}"
                for c in ("subject", "amount")
                for version in ("old", "new")
            ),
        )
    )
