"""End-to-end study pipeline, from the source tables to a directory of output tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from furrow.operators.columns import select_columns
from furrow.operators.filters import filter_by_allowed_values, filter_by_value
from furrow.operators.labels import apply_with_encoded_labels
from furrow.operators.ordering import sort_rows
from furrow.operators.reshape import union_with_source
from furrow.plans.census.cleaning import build_cleaning_tables
from furrow.plans.facts.changes import build_change_table
from furrow.plans.facts.integration import (
    COMBINED_COLUMNS,
    COUNTY_YEAR_KEY,
    enrich_census_lines,
    join_county_demographics,
    save_facts,
)
from furrow.plans.facts.reports import save_change_report
from furrow.plans.lookups.indicators import load_indicators
from furrow.plans.maps.layers import (
    MAPPED_COMMODITY,
    save_base_map,
    save_factor_maps,
    save_value_maps,
)
from furrow.plans.models.two_factor import save_model_report
from furrow.plans.releases import RESULT_TABLES as REVISED_TABLES
from furrow.plans.releases import get_current_downloads_digest
from furrow.plans.weather.panel import save_weather_panel
from furrow.runtime import run_concurrently
from furrow.scope import Scope
from furrow.sources.inputs import FACT_SOURCES, SourceTables
from furrow.sources.store import TableStore, open_store

log = logging.getLogger(__name__)

SOURCE_TABLES = [*FACT_SOURCES, "county_vertices"]
RESULTS = [
    "weather_panel",
    "indicator_panel",
    "census_clean",
    "census_combined",
    "dollar_facts",
    "commodity_change_report",
    "county_changes",
    "commodity_driver_report",
    "commodity_value_maps",
    "factor_maps",
]


@dataclass
class Stage:
    """A pipeline stage with its output tables and upstream table dependencies.

    In table names, ``{0}`` and ``{1}`` are placeholders for the census years.
    """

    save: Callable[[SourceTables, TableStore], object]
    tables: Sequence[str]
    reads: Sequence[str] = ()
    uses_outlines: bool = False

    def names(self, scope: Scope) -> list[str]:
        """Return the stage's output table names for the given scope."""
        return [name.format(*scope.years) for name in self.tables]


def _run_indicators_stage(inputs: SourceTables, store: TableStore) -> None:
    panel = union_with_source(load_indicators(inputs), "indicator")
    store.save(
        sort_rows(panel, ["indicator", "-census_year", "line_no"]), "indicator_panel"
    )


def _run_cleaning_stage(inputs: SourceTables, store: TableStore) -> None:
    store.save_all(
        build_cleaning_tables(inputs.table("census_raw"), inputs.table("counties"))
    )


def _run_combined_stage(inputs: SourceTables, store: TableStore) -> None:
    demographics = join_county_demographics(
        inputs.table("counties"),
        inputs.table("state_codes"),
        store.load("indicator_panel"),
        inputs.scope.years,
    )
    census_lines = store.load("census_clean")
    weather = store.load("weather_panel")
    combined = apply_with_encoded_labels(
        filter_by_allowed_values(census_lines, {"census_year": inputs.scope.years}),
        ["commodity", "subject", "unit"],
        lambda encoded: enrich_census_lines(
            encoded, demographics, weather, COUNTY_YEAR_KEY
        ),
    )
    store.save(select_columns(combined, COMBINED_COLUMNS), "census_combined")


def _run_facts_stage(inputs: SourceTables, store: TableStore) -> None:
    save_facts(store.load("census_combined"), store)


def _run_report_stage(inputs: SourceTables, store: TableStore) -> None:
    save_change_report(store.load("dollar_facts"), inputs.scope, store)


def _run_changes_stage(inputs: SourceTables, store: TableStore) -> None:
    store.save(
        build_change_table(store.load("dollar_facts"), inputs.scope), "county_changes"
    )


def _run_models_stage(inputs: SourceTables, store: TableStore) -> None:
    save_model_report(store.load("county_changes"), store)


def _run_value_maps_stage(inputs: SourceTables, store: TableStore) -> None:
    save_value_maps(
        store.load("county_changes"), inputs.table("county_vertices"), store
    )


def _run_factor_maps_stage(inputs: SourceTables, store: TableStore) -> None:
    changes = filter_by_value(
        store.load("county_changes"), "commodity", MAPPED_COMMODITY
    )
    save_factor_maps(changes, inputs.table("county_vertices"), store)


# Stages must be in topological order: each is listed after its dependencies.
STAGES = [
    Stage(save_weather_panel, ["weather_failures", "weather_panel"]),
    Stage(_run_indicators_stage, ["indicator_panel"]),
    Stage(_run_cleaning_stage, ["census_suppressed", "census_clean"]),
    Stage(save_base_map, ["county_outlines", "county_labels"], uses_outlines=True),
    Stage(
        _run_combined_stage,
        ["census_combined"],
        ["weather_panel", "indicator_panel", "census_clean"],
    ),
    Stage(_run_facts_stage, ["dollar_duplicates", "dollar_facts"], ["census_combined"]),
    Stage(_run_changes_stage, ["county_changes"], ["dollar_facts"]),
    Stage(
        _run_report_stage,
        ["commodity_totals_{0}", "commodity_totals_{1}", "commodity_change_report"],
        ["dollar_facts"],
    ),
    Stage(
        _run_models_stage,
        ["change_correlations", "commodity_models", "commodity_driver_report"],
        ["county_changes"],
    ),
    Stage(
        _run_value_maps_stage,
        ["commodity_value_maps"],
        ["county_changes"],
        uses_outlines=True,
    ),
    Stage(
        _run_factor_maps_stage,
        ["factor_legends", "factor_maps"],
        ["county_changes"],
        uses_outlines=True,
    ),
]


def run_stages(
    inputs: SourceTables, store: TableStore, target_tables: Sequence[str]
) -> None:
    """Build any missing or stale target tables, including upstream dependencies as needed.

    A table is up to date if it was completed for the same scope and source files. Facts revised by
    downloads are therefore preserved, and downstream tables are rebuilt to reflect the revision.
    Each stage starts as soon as its inputs are ready and publishes its outputs in one transaction.
    """

    @cache
    def get_tagged_store(uses_outlines: bool) -> TableStore:
        return replace(
            store,
            tag=inputs.fingerprint(SOURCE_TABLES if uses_outlines else FACT_SOURCES),
        )

    downloads_digest = get_current_downloads_digest(get_tagged_store(False)) or ""

    def get_stage_store(stage: Stage) -> TableStore:
        depends_on_facts = not set(stage.reads).isdisjoint(REVISED_TABLES)
        notes = {"downloads": downloads_digest} if depends_on_facts else {}
        return replace(get_tagged_store(stage.uses_outlines), notes=notes)

    def is_up_to_date(stage: Stage, name: str) -> bool:
        notes = get_stage_store(stage).notes_of(name)
        return (
            notes is not None and get_stage_store(stage).notes.items() <= notes.items()
        )

    required_tables = set(target_tables)
    pending_stages = []
    for stage in reversed(STAGES):
        required_outputs = required_tables.intersection(stage.names(inputs.scope))
        if not all(is_up_to_date(stage, name) for name in required_outputs):
            required_tables.update(stage.reads)
            pending_stages.insert(0, (stage, Future()))
    table_futures = {
        name: future for stage, future in pending_stages for name in stage.tables
    }

    def run_stage(stage: Stage, future: Future) -> None:
        try:
            for name in table_futures.keys() & stage.reads:
                table_futures[name].result()
            with get_stage_store(stage).transaction() as staging_store:
                stage.save(inputs, staging_store)
            future.set_result(None)
        except BaseException as exc:
            future.set_exception(exc)
            raise
        log.info("saved: %s", ", ".join(stage.names(inputs.scope)))

    run_concurrently(
        inputs.spark, *(partial(run_stage, *entry) for entry in pending_stages)
    )


def full_study_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    scope: Scope = Scope(),
) -> DataFrame:
    """Run or resume the full study and return the row count of each of its ten result tables.

    All sources are validated before anything is written. A stage is skipped if it already completed
    for the same scope and source files. Row and column counts are saved as ``study_stages``.
    """
    inputs = SourceTables(spark, input_dir, scope)
    inputs.validate(SOURCE_TABLES)
    store = open_store(spark, output_dir)
    run_stages(inputs, store, [name for stage in STAGES for name in stage.names(scope)])

    def compute_shape(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "count(*) AS row_count", f"{len(df.columns)} AS column_count"
        )

    shapes = union_with_source(
        {name: compute_shape(store.load(name)) for name in RESULTS}, "table_name"
    )
    return store.save(shapes, "study_stages").select("table_name", "row_count")
