"""Studies and regression models computed independently for each state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators.correlation import correlation_matrix
from furrow.operators.regression import (
    coefficient_table,
    fit_linear,
    fit_summary,
    compute_term_anova,
)
from furrow.operators.reshape import union_by_name
from furrow.plans.facts.changes import CHANGE_COLUMNS, CHANGES, TARGET, load_changes
from furrow.plans.models.two_factor import (
    coefficients,
    fit_models,
    build_model_report,
    build_training_rows,
)
from furrow.plans.weather.panel import impute_weather_panel, load_observed_weather
from furrow.runtime import materialize
from furrow.scope import Scope
from furrow.sources.inputs import SourceTables
from furrow.sources.store import TableStore, publish_transaction

STATE_COMMODITY_KEY = ["state_fips", "commodity"]


def _save_state_studies(inputs: SourceTables, store: TableStore) -> DataFrame:
    def save_weather_panels(inputs: SourceTables) -> DataFrame:
        state_lookup = inputs.table("counties").select("fips", "state_fips")
        panel = impute_weather_panel(
            load_observed_weather(inputs).join(state_lookup, "fips"), ["state_fips"]
        )
        return store.split_by_value(panel, "state_fips", "state_weather_panels").drop(
            "state_fips"
        )

    changes = load_changes(inputs, CHANGE_COLUMNS, weather=save_weather_panels)
    changes = store.split_by_value(changes, "state_fips", "state_county_changes")
    correlations = store.save(
        correlation_matrix(changes, CHANGES, STATE_COMMODITY_KEY), "state_correlations"
    )
    models = materialize(
        fit_models(
            build_training_rows(changes, correlations, STATE_COMMODITY_KEY),
            STATE_COMMODITY_KEY,
        )
    )
    tables = {
        "state_models": coefficients(models, STATE_COMMODITY_KEY),
        "per_state_study": build_model_report(models, STATE_COMMODITY_KEY),
    }
    return store.save_all(tables)["per_state_study"]


def per_state_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    scope: Scope = Scope(),
) -> DataFrame:
    """Run the study for all states at once, with per-state weather medians, predictors and models.

    Saves ``state_weather_panels`` and ``state_county_changes`` partitioned by state, along with
    ``state_correlations``, ``state_models`` and the report.
    """
    with publish_transaction(spark, output_dir) as store:
        return _save_state_studies(SourceTables(spark, input_dir, scope), store)


def demographic_model_tables(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Return the full regression output for density and unemployment, per state and commodity.

    A fitted model has ten rows, in the sections ``anova``, ``type_1`` (sequential effects, density
    first), ``type_3`` (partial effects) and ``estimates``. The ``statistic`` is F or t.
    """
    predictors = ["pop_density_change", "unemployment_change"]
    changes = load_changes(
        SourceTables(spark, input_dir, scope),
        [*STATE_COMMODITY_KEY, TARGET, *predictors],
    )
    models = materialize(fit_linear(changes, TARGET, predictors, STATE_COMMODITY_KEY))
    anova = fit_summary(models, STATE_COMMODITY_KEY).selectExpr(
        *STATE_COMMODITY_KEY,
        "'anova' AS section",
        """stack(3,
            'model', 2L, ss_model, f_value, p_value,
            'error', df_error, ss_error, NULL, NULL,
            'total', rows_used - 1, ss_total, NULL, NULL
        ) AS (term, df, sum_squares, statistic, p_value)""",
    )
    effects = compute_term_anova(models, STATE_COMMODITY_KEY).selectExpr(
        "*", "concat('type_', ss_type) AS section", "1L AS df", "f_value AS statistic"
    )
    estimates = coefficient_table(
        models.selectExpr("*", "df_error df"), [*STATE_COMMODITY_KEY, "df"]
    )
    estimates = estimates.selectExpr(
        "*", "'estimates' AS section", "t_value AS statistic"
    )
    return union_by_name([anova, effects, estimates]).select(
        *STATE_COMMODITY_KEY,
        "section",
        "term",
        "df",
        "sum_squares",
        "estimate",
        "std_error",
        "statistic",
        "p_value",
    )
