"""Incremental commodity model updates that read only the states rewritten by each release."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import collect_set, expr, lag

from furrow.operators.correlation import select_predictors
from furrow.operators.pooling import MomentPool, summarize
from furrow.operators.reshape import union_with_source
from furrow.plans.facts.changes import CHANGES, FACTORS, TARGET
from furrow.plans.models.two_factor import COMMODITY_KEY, PREDICTORS, build_model_report
from furrow.plans.releases import Release, save_quarterly_releases
from furrow.runtime import materialize
from furrow.scope import Scope
from furrow.sources.inputs import SourceTables

_STATE_COLUMN = "state_fips"
_CHANGES = "county_changes"
_MOMENTS = "change_moments"
_MODEL_KEY = ["release_no", *COMMODITY_KEY]


def _compute_state_moments(changes: DataFrame) -> DataFrame:
    return summarize(changes, CHANGES, [_STATE_COLUMN, *COMMODITY_KEY])


def change_moments(release: Release, earlier: Release | None = None) -> DataFrame:
    """Return a release's change moments by state and commodity, saving them if missing or stale.

    If ``earlier`` is given, its moments must already be saved. State partitions shared with that
    release are not read, and their moments are reused.
    """
    store = replace(release.store, notes={"downloads": release.note("downloads")})
    table_name = release.table(_MOMENTS)
    if store.notes_of(table_name) == store.notes:
        return store.load(table_name)
    if earlier is None:
        return store.split_by_value(
            _compute_state_moments(release.load(_CHANGES)), _STATE_COLUMN, table_name
        )
    old_df, new_df = store.load_unshared(
        earlier.table(_CHANGES), release.table(_CHANGES)
    )
    affected_states = (
        old_df.unionByName(new_df).agg(collect_set(_STATE_COLUMN)).first()[0]
    )
    return store.replace_splits(
        _compute_state_moments(new_df),
        _STATE_COLUMN,
        table_name,
        earlier.table(_MOMENTS),
        affected_states,
    )


def build_pooled_report(pool: MomentPool) -> DataFrame:
    """Select two predictors and report the fitted model per group, using only pooled moments."""
    correlations = pool.correlations([(TARGET, factor) for factor in FACTORS])
    selected_predictors = select_predictors(
        correlations, TARGET, FACTORS, len(PREDICTORS), pool.by
    )
    selected_predictors = materialize(selected_predictors)
    models = pool.fit(TARGET, selected_predictors, PREDICTORS)
    return build_model_report(models.join(selected_predictors, list(pool.by)), pool.by)


def _compare_with_previous_release(reports: DataFrame) -> DataFrame:
    """Classify how each model changed since the previous release, ignoring predictor order."""
    term_exprs = (
        f"struct(predictor_{n} AS factor, signum(slope_{n}) AS sign)" for n in (1, 2)
    )
    model_summary = expr(
        f"struct(release_no, status, sort_array(array({', '.join(term_exprs)})) AS terms)"
    )
    release_window = Window.partitionBy(*COMMODITY_KEY).orderBy("release_no")
    return reports.withColumns(
        {"now": model_summary, "was": lag(model_summary).over(release_window)}
    ).selectExpr(
        *reports.columns,
        """CASE WHEN NOT was.release_no <=> release_no - 1 THEN 'new'
            WHEN was.status != now.status THEN 'status'
            WHEN was.terms.factor != now.terms.factor THEN 'factors'
            WHEN was.terms.sign != now.terms.sign THEN 'signs' ELSE 'holds' END AS movement""",
    )


def release_model_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    scope: Scope = Scope(),
) -> DataFrame:
    """Return each commodity's model per quarterly release and how it changed between releases.

    Reuses or publishes the releases of ``study_release_history`` and saves a
    ``release_<number>_change_moments`` table for each, reading only the state partitions that the
    release rewrote. Predictor selection and model fitting use those moments.

    ``movement`` is ``new`` if the previous release had no such model. Otherwise it names the first
    difference found: ``status``, ``factors`` (the two predictors) or ``signs`` (of their slopes).
    If none of these differ, it is ``holds``.
    """
    inputs = SourceTables(spark, input_dir, scope)
    releases, _ = save_quarterly_releases(inputs, inputs.study_store(output_dir))
    moments_by_release = dict(
        enumerate(map(change_moments, releases, [None, *releases]))
    )
    return _compare_with_previous_release(
        build_pooled_report(
            MomentPool(union_with_source(moments_by_release, "release_no"), _MODEL_KEY)
        )
    )
