"""Registry of all jobs. Each is called as ``job(spark, input_dir)``."""

from furrow.plans.census.bulk import import_bulk_csv
from furrow.plans.census.cleaning import (
    census_clean,
    census_value_parse,
    data_item_parse,
)
from furrow.plans.census.downloads import (
    census_csv_import,
    census_revision_upsert,
    csv_header_catalog,
)
from furrow.plans.census.export import census_sorted_export
from furrow.plans.census.items import (
    county_commodity_lists,
    item_interval_changes,
    withheld_amount_estimates,
)
from furrow.plans.census.profiling import (
    approx_distinct_counts,
    approx_frequent_values,
    approx_value_quantiles,
    census_frequency_tables,
    county_name_repair,
    suppression_rates,
)
from furrow.plans.facts.audits import (
    census_loss_audit,
    dollar_duplicates_audit,
    item_mismatch_audit,
)
from furrow.plans.facts.changes import (
    county_changes,
    facts_year_columns,
    top_county_movers,
)
from furrow.plans.facts.integration import census_combined, dollar_facts
from furrow.plans.facts.reports import (
    chart_bar_series,
    commodity_change_breakdown,
    commodity_change_report,
    commodity_class_summary,
    district_change_rollup,
    state_commodity_ranking,
)
from furrow.plans.facts.restatement import census_weather_restatement
from furrow.plans.facts.units import distinct_code_lists, unit_tables_split
from furrow.plans.lookups.catalog import column_catalog, import_lookups
from furrow.plans.lookups.indicators import (
    first_word_match_audit,
    indicator_panel,
    indicator_year_series,
    state_total_row_check,
)
from furrow.plans.maps.layers import (
    commodity_value_maps,
    factor_maps,
    map_legend_counts,
    map_vertex_merge,
    positional_key_audit,
    quantile_map_breaks,
)
from furrow.plans.models.all_factors import (
    all_factor_regression,
    factor_principal_components,
    forward_factor_selection,
    growth_classifier,
)
from furrow.plans.models.exploration import (
    change_correlations,
    change_scatter_points,
    change_summary_stats,
    correlation_bootstrap,
    imputation_sensitivity,
    missing_change_patterns,
    scatter_point_sample,
    top_correlates,
)
from furrow.plans.models.farm_types import county_profile_clusters
from furrow.plans.models.history import release_model_history
from furrow.plans.models.states import demographic_model_tables, per_state_study
from furrow.plans.models.two_factor import (
    commodity_driver_report,
    model_store_scoring,
    regression_anova,
    regression_coefficients,
    regression_term_effects,
    response_surface,
    robust_change_regression,
    state_demographic_models,
    state_holdout_validation,
)
from furrow.plans.revisions import (
    fact_revision_log,
    study_release_history,
    study_revision_refresh,
)
from furrow.plans.study import full_study_run
from furrow.plans.weather.panel import weather_panel
from furrow.plans.weather.responses import weather_fetch_failures, weather_records
from furrow.plans.weather.stations import (
    approx_weather_medians,
    station_weather_pivot,
    weather_base_cohort,
    weather_coverage_gaps,
    weather_fallback_years,
    weather_feed_agreement,
    weather_feeds_union,
    weather_state_median_fill,
)
from furrow.streaming.census import (
    stream_census_routing,
    stream_commodity_totals,
    stream_csv_landing,
    stream_value_changes,
)
from furrow.streaming.weather import (
    stream_fetch_health,
    stream_station_corrections,
    stream_weather_panel,
)

__all__ = [
    "all_factor_regression",
    "approx_distinct_counts",
    "approx_frequent_values",
    "approx_value_quantiles",
    "approx_weather_medians",
    "census_clean",
    "census_combined",
    "census_csv_import",
    "census_frequency_tables",
    "census_loss_audit",
    "census_revision_upsert",
    "census_sorted_export",
    "census_value_parse",
    "census_weather_restatement",
    "change_correlations",
    "change_scatter_points",
    "change_summary_stats",
    "chart_bar_series",
    "column_catalog",
    "commodity_change_breakdown",
    "commodity_change_report",
    "commodity_class_summary",
    "commodity_driver_report",
    "commodity_value_maps",
    "correlation_bootstrap",
    "county_changes",
    "county_commodity_lists",
    "county_name_repair",
    "county_profile_clusters",
    "csv_header_catalog",
    "data_item_parse",
    "demographic_model_tables",
    "distinct_code_lists",
    "district_change_rollup",
    "dollar_duplicates_audit",
    "dollar_facts",
    "fact_revision_log",
    "factor_maps",
    "factor_principal_components",
    "facts_year_columns",
    "first_word_match_audit",
    "forward_factor_selection",
    "full_study_run",
    "growth_classifier",
    "import_bulk_csv",
    "import_lookups",
    "imputation_sensitivity",
    "indicator_panel",
    "indicator_year_series",
    "item_interval_changes",
    "item_mismatch_audit",
    "map_legend_counts",
    "map_vertex_merge",
    "missing_change_patterns",
    "model_store_scoring",
    "per_state_study",
    "positional_key_audit",
    "quantile_map_breaks",
    "regression_anova",
    "regression_coefficients",
    "regression_term_effects",
    "release_model_history",
    "response_surface",
    "robust_change_regression",
    "scatter_point_sample",
    "state_commodity_ranking",
    "state_demographic_models",
    "state_holdout_validation",
    "state_total_row_check",
    "station_weather_pivot",
    "stream_census_routing",
    "stream_commodity_totals",
    "stream_csv_landing",
    "stream_fetch_health",
    "stream_station_corrections",
    "stream_value_changes",
    "stream_weather_panel",
    "study_release_history",
    "study_revision_refresh",
    "suppression_rates",
    "top_correlates",
    "top_county_movers",
    "unit_tables_split",
    "weather_base_cohort",
    "weather_coverage_gaps",
    "weather_fallback_years",
    "weather_feed_agreement",
    "weather_feeds_union",
    "weather_fetch_failures",
    "weather_panel",
    "weather_records",
    "weather_state_median_fill",
    "withheld_amount_estimates",
]
