"""Incremental releases of the study's fact, duplicate and change tables.

A download affects only the counties it contains, since a fact is the first dollar line of its
county, and weather and demographics do not depend on the census. Release 0 therefore also saves
the extract's dollar lines and the county conditions, so later releases never read those sources.

Every table is partitioned by state. A release recomputes the affected counties, rewrites their
state partitions and shares all others with the previous release. Its tables commit atomically.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    collect_set,
    count,
    expr,
    quarter,
    struct,
    xxhash64,
    year,
)

from furrow.functions.descriptors import DOLLAR
from furrow.functions.numbers import parse_number
from furrow.functions.text import normalize_key
from furrow.operators.columns import select_columns, trim_string_columns
from furrow.operators.filters import filter_by_allowed_values
from furrow.operators.joins import join_on_keys, filter_to_cohort, find_missing_entities
from furrow.operators.ordering import dedup_first, deduplicate_by_key, add_row_number
from furrow.operators.slices import SLICE_COLUMN, join_and_repartition_salted
from furrow.plans.census.cleaning import (
    NAME_KEY,
    build_county_lookup,
    parse_census_lines,
    drop_suppressed,
)
from furrow.plans.census.downloads import (
    CELL_KEY,
    parse_and_validate_lines,
    split_valid_and_quarantined,
)
from furrow.plans.facts.changes import build_change_table
from furrow.plans.facts.integration import (
    COMBINED_COLUMNS,
    COUNTY_YEAR_KEY,
    FACT_COLUMNS,
    FACT_KEY,
    NAME_YEAR_KEY,
    ROW_ORDER,
    select_dollar_rows,
    load_demographics,
)
from furrow.plans.weather.panel import load_weather
from furrow.runtime import (
    FILE_ROWS,
    run_concurrently,
    materialize,
    materialize_with_count,
    materialize_with_aggregate,
    scratch_scope,
)
from furrow.sources.inputs import SourceTables
from furrow.sources.store import TableStore

RESULT_TABLES = ("dollar_facts", "dollar_duplicates", "county_changes")
# Maximum number of file IDs or county hashes to broadcast. This has no effect on results.
BROADCAST_KEYS = 2_000_000

_STATE_COLUMN = "state_fips"
# Counties with the same state and name match the same facts, so they are recomputed together.
_COUNTY_KEY = [_STATE_COLUMN, "county_key"]
_STATE_CELL_KEY = [_STATE_COLUMN, *CELL_KEY]
_LINE_COLUMNS = [
    *_STATE_CELL_KEY,
    "commodity",
    "ag_district",
    "subject",
    "unit",
    "value_text",
    "cv_text",
]
_PROVENANCE_COLUMNS = ["received_at", "file_id", "file_line"]


@dataclass(frozen=True)
class Release:
    """A set of tables named ``<name>_<table>`` in a store tagged with their source extract.

    Besides :data:`RESULT_TABLES`, a release has ``files``, the downloads it includes, and
    ``cells``, the latest downloaded line for each dollar figure.
    """

    store: TableStore
    name: str

    @classmethod
    def numbered(cls, store: TableStore, number: int) -> Release:
        """Return a release by number: 0 is the base extract, and later numbers are quarterly."""
        return cls(store, f"release_{number}")

    def table(self, table: str) -> str:
        """Return the table name prefixed with the release name."""
        return f"{self.name}_{table}"

    def load(self, table: str) -> DataFrame:
        """Load a table from this release."""
        return self.store.load(self.table(table))

    def note(self, key: str):
        """Return a metadata value, or ``None`` if the release is not complete for this extract."""
        return (self.store.notes_of(self.table("files")) or {}).get(key)

    def counties_revised_since(self, earlier: Release) -> DataFrame:
        """Return the state and normalized name of counties with cells from files not in ``earlier``.

        If this release was derived from ``earlier``, all other counties' figures are unchanged.
        """
        revised_cells = self.load("cells").join(
            earlier.load("files"), "file_id", "left_anti"
        )
        return revised_cells.select(*_COUNTY_KEY).distinct()

    def make_current(self) -> None:
        """Atomically point the study's unprefixed table names at this release's result tables."""
        metadata = {"release": self.name, "downloads": self.note("downloads")}
        with replace(self.store, notes=metadata).transaction() as staged:
            for table in RESULT_TABLES:
                staged.share_splits(table, self.table(table))


def get_current_downloads_digest(store: TableStore) -> str | None:
    """Return the :func:`compute_listing_digest` value recorded for the current facts.

    Returns ``None`` if the facts were built from a different input.
    """
    metadata = store.notes_of("dollar_facts")
    return None if metadata is None else metadata.get("downloads", "")


def list_downloads(files: DataFrame) -> DataFrame:
    """Materialize a listing of downloads, each with a ``digest`` of all fields affecting results."""
    digest = xxhash64("file_id", "received_at", "csv_text").alias("digest")
    return materialize(files.select("file_id", "file_name", "received_at", digest))


def compute_listing_digest(listing: DataFrame) -> str:
    """Return an order-independent digest of the downloads, or an empty string if there are none."""
    file_count, combined_digest = listing.agg(count("*"), bit_xor("digest")).first()
    return f"{file_count}:{combined_digest}" if file_count else ""


def _select_candidate_dollar_lines(
    census: DataFrame,
    county_lookup: DataFrame,
    inputs: SourceTables,
    join_keys: Sequence[str] = NAME_KEY,
) -> DataFrame:
    """Return candidate dollar rows, including suppressed ones, with their state FIPS code."""
    lines = parse_census_lines(
        trim_string_columns(census, ["zip_code", "domain_category"])
    )
    candidates = filter_by_allowed_values(
        lines, {"census_year": inputs.scope.years, "unit": [DOLLAR]}
    )
    return candidates.join(
        materialize(county_lookup.select(*join_keys, _STATE_COLUMN).distinct()),
        list(join_keys),
    )


def _build_result_tables(
    lines: DataFrame, conditions: DataFrame, inputs: SourceTables
) -> dict[str, DataFrame]:
    """Build the fact, duplicate and change tables for the counties in materialized dollar lines."""
    unsuppressed = drop_suppressed(lines).withColumn(
        "amount", parse_number("value_text")
    )
    joined = join_and_repartition_salted(
        unsuppressed,
        conditions,
        [_STATE_COLUMN, *NAME_YEAR_KEY],
        _COUNTY_KEY,
        ["line_no"],
    )
    dollar_rows = select_dollar_rows(
        select_columns(joined, [*COMBINED_COLUMNS, SLICE_COLUMN])
    )
    deduplicated_rows, duplicate_rows = dedup_first(dollar_rows, FACT_KEY, ROW_ORDER)
    facts = select_columns(deduplicated_rows, FACT_COLUMNS)
    duplicates = select_columns(duplicate_rows, COMBINED_COLUMNS)
    # Repartition by county: its rows repeat the same conditions, which compress well when colocated.
    changes = build_change_table(facts.repartition("fips"), inputs.scope)
    return dict(zip(RESULT_TABLES, (facts, duplicates, changes)))


def _save_base_tables(inputs: SourceTables, store: TableStore) -> list[DataFrame]:
    """Save the source data needed to recompute any county: its dollar lines and conditions."""

    def save_dollar_lines(inputs: SourceTables) -> DataFrame:
        county_lookup = build_county_lookup(inputs.table("counties"))
        # The small state lookup joins without a shuffle. Unlisted counties match no conditions later.
        candidates = _select_candidate_dollar_lines(
            inputs.table("census_raw"), county_lookup, inputs, ["state_key"]
        )
        lines = candidates.select("line_no", *_LINE_COLUMNS)
        # A partitioned write sorts each task's entire input, and the extract's partitions are too large.
        lines = materialize(lines, compression="zstd", maxRecordsPerFile=FILE_ROWS)
        return store.split_by_value(
            lines, _STATE_COLUMN, "dollar_lines", few_values=True
        )

    def save_county_conditions(inputs: SourceTables) -> DataFrame:
        joined = join_on_keys(
            *inputs.load_all(load_demographics, load_weather), COUNTY_YEAR_KEY
        )
        return store.split_by_value(joined, _STATE_COLUMN, "county_conditions")

    return inputs.load_all(save_dollar_lines, save_county_conditions)


def ensure_base_release(inputs: SourceTables, store: TableStore) -> Release:
    """Return release 0, saving it if missing and reusing a saved study's unrevised tables.

    It becomes current only if the study has no tables for this extract.
    """
    release = Release.numbered(store, 0)
    has_results = all(map(store.has, RESULT_TABLES))
    if release.note("downloads") is None:
        with replace(store, file_rows=FILE_ROWS).transaction() as staged:
            lines, conditions = _save_base_tables(inputs, staged)
            can_reuse_results = has_results and not get_current_downloads_digest(store)
            tables = (
                store.load_all(RESULT_TABLES)
                if can_reuse_results
                else _build_result_tables(lines, conditions, inputs)
            )
            default_provenance = [
                "timestamp(NULL) AS received_at",
                "0L AS file_id",
                "0 AS file_line",
            ]
            tables["cells"] = lines.selectExpr(
                *_LINE_COLUMNS, *default_provenance
            ).limit(0)
            save_partitioned = partial(
                staged.split_by_value, col=_STATE_COLUMN, few_values=True
            )
            save_tasks = (
                partial(save_partitioned, tables[table], name=release.table(table))
                for table in tables
            )
            *_, max_line_row = run_concurrently(
                inputs.spark, *save_tasks, lines.agg(F.max("line_no")).first
            )
            store_with_metadata = replace(
                staged, notes={"downloads": "", "last_line": max_line_row[0] or 0}
            )
            empty_listing = list_downloads(inputs.table("census_files").limit(0))
            store_with_metadata.save(empty_listing, release.table("files"))
    if not has_results:
        release.make_current()
    return release


def _upsert_lines(
    lines: DataFrame, latest_cells: DataFrame, last_line: int
) -> DataFrame:
    """Update each line with its cell's latest value, and insert the latest lines of new cells."""
    cell_key = struct(*_STATE_CELL_KEY).alias("cell")
    non_key_columns = [name for name in _LINE_COLUMNS if name not in _STATE_CELL_KEY]
    revisions = latest_cells.select(cell_key, struct("value_text").alias("revision"))
    updated_value = expr("IF(revision IS NULL, value_text, revision.value_text)")
    joined = lines.select(cell_key, "line_no", *non_key_columns).join(
        revisions, "cell", "left"
    )
    updated = materialize(joined.withColumn("value_text", updated_value)).select(
        "*", "cell.*"
    )
    matched = updated.filter("revision IS NOT NULL")
    unmatched = find_missing_entities(
        latest_cells.select(cell_key, *non_key_columns, *_PROVENANCE_COLUMNS[1:]),
        matched,
        ["cell"],
    )
    unmatched = materialize(unmatched.select("*", "cell.*").drop("cell"))
    numbered = add_row_number(unmatched, [*_PROVENANCE_COLUMNS[1:], _STATE_COLUMN])
    inserted = numbered.selectExpr(f"row_no + {last_line} AS line_no", *_LINE_COLUMNS)
    return updated.select("line_no", *_LINE_COLUMNS).unionByName(inserted)


def _materialize_filter_keys(df: DataFrame, key: Column | str) -> DataFrame:
    """Materialize a numeric key's distinct values, with a broadcast hint if within the limit.

    Spark considers only the size of this key table, and would otherwise shuffle every table it filters.
    """
    keys, key_count = materialize_with_count(df.select(key).distinct())
    return broadcast(keys) if key_count <= BROADCAST_KEYS else keys


def apply_downloads(
    inputs: SourceTables,
    earlier: Release,
    later: Release,
    listing: DataFrame,
    as_current: bool = True,
) -> None:
    """Save ``later`` with all listed downloads, starting from ``earlier``, which has a subset.

    The releases may have the same name. New downloads may predate those already applied.
    """
    store = earlier.store
    new_downloads = listing.join(
        earlier.load("files"), ["file_id", "digest"], "left_anti"
    )
    file_ids = _materialize_filter_keys(new_downloads, "file_id")
    files = filter_to_cohort(inputs.table("census_files"), ["file_id"], file_ids)
    valid_records = inputs.in_scope(
        split_valid_and_quarantined(materialize(parse_and_validate_lines(files)))[0],
        "census_raw",
    )
    incoming_lines, affected_states = materialize_with_aggregate(
        _select_candidate_dollar_lines(
            valid_records, store.load("county_conditions"), inputs
        ).select(*_LINE_COLUMNS, *_PROVENANCE_COLUMNS),
        collect_set(_STATE_COLUMN),
    )
    # Hash collisions are harmless: the extra county is recomputed with identical results.
    county_hashes = _materialize_filter_keys(
        incoming_lines, xxhash64(*_COUNTY_KEY).alias("county_hash")
    )

    def load_county_rows(table_name: str, how: str = "left_semi") -> DataFrame:
        """Load the affected state partitions and semi- or anti-join them to the affected counties."""
        df = store.load_split(table_name, *affected_states)
        county_key = (
            col("county_key")
            if "county_key" in df.columns
            else normalize_key("county_name")
        )
        return df.join(
            county_hashes,
            xxhash64(_STATE_COLUMN, county_key) == col("county_hash"),
            how,
        )

    cell_versions = load_county_rows(earlier.table("cells")).unionByName(incoming_lines)
    latest_cells, cell_count = materialize_with_count(
        deduplicate_by_key(
            cell_versions, _STATE_CELL_KEY, [f"-{c}" for c in _PROVENANCE_COLUMNS]
        )
    )
    last_line = earlier.note("last_line")
    lines = _upsert_lines(load_county_rows("dollar_lines"), latest_cells, last_line)
    recomputed_tables = _build_result_tables(
        lines, load_county_rows("county_conditions"), inputs
    ) | {"cells": latest_cells}

    metadata = {
        "downloads": compute_listing_digest(listing),
        "last_line": last_line + cell_count,
    }
    with replace(store, notes=metadata, file_rows=FILE_ROWS).transaction() as staged:

        def rewrite_partitions(table: str) -> None:
            merged = load_county_rows(earlier.table(table), "left_anti").unionByName(
                recomputed_tables[table]
            )
            staged.replace_splits(
                merged,
                _STATE_COLUMN,
                later.table(table),
                earlier.table(table),
                affected_states,
            )

        save_listing = partial(staged.save, listing, later.table("files"))
        run_concurrently(
            inputs.spark,
            save_listing,
            *(partial(rewrite_partitions, table) for table in recomputed_tables),
        )
        if as_current:
            replace(later, store=staged).make_current()


def _load_base_and_downloads(
    inputs: SourceTables, store: TableStore
) -> tuple[Release, DataFrame]:
    load_listing = partial(list_downloads, inputs.table("census_files"))
    return tuple(
        run_concurrently(
            inputs.spark, partial(ensure_base_release, inputs, store), load_listing
        )
    )


def refresh_study(inputs: SourceTables, store: TableStore) -> Release:
    """Bring the current tables up to date with all downloads, and return release 0.

    Only downloads missing from the current release are applied. If an applied download was changed
    or deleted, all downloads are replayed on release 0 instead. If another job modifies the current
    tables concurrently, the refresh fails and leaves that job's changes intact.
    """
    base, listing = _load_base_and_downloads(inputs, store)
    with store.transaction() as staged:
        if get_current_downloads_digest(staged) != compute_listing_digest(listing):
            current = Release(
                staged, staged.notes_of("dollar_facts").get("release", base.name)
            )
            stale_files = current.load("files").join(
                listing, ["file_id", "digest"], "left_anti"
            )
            earlier = current if stale_files.isEmpty() else Release(staged, base.name)
            apply_downloads(inputs, earlier, Release(staged, "revised"), listing)
    return base


def save_quarterly_releases(
    inputs: SourceTables, store: TableStore
) -> tuple[list[Release], list[int]]:
    """Save release 0 and one release per UTC quarter with downloads, and make the last one current.

    Releases that already include the expected files are skipped. Returns the releases in order,
    and the quarter index (quarters since year 0) of each release after the first.
    """
    base, listing = _load_base_and_downloads(inputs, store)
    received_date = expr(
        "date_from_unix_date(int(floor(unix_seconds(received_at) / 86400)))"
    )
    quarter_index = 4 * year(received_date) + quarter(received_date) - 1
    quarters = sorted(listing.agg(collect_set(quarter_index)).first()[0])
    releases = [base]
    full_digest = compute_listing_digest(listing)
    # An up-to-date study must not revert to an older release while its history is backfilled.
    is_stale = get_current_downloads_digest(store) != full_digest
    for cutoff_quarter in quarters:
        release = Release.numbered(store, len(releases))
        release_listing = listing.filter(quarter_index <= cutoff_quarter)
        if release.note("downloads") != compute_listing_digest(release_listing):
            with scratch_scope(inputs.spark):
                apply_downloads(
                    inputs, releases[-1], release, release_listing, as_current=is_stale
                )
        releases.append(release)
    if store.notes_of("dollar_facts") != {
        "release": releases[-1].name,
        "downloads": full_digest,
    }:
        releases[-1].make_current()
    return releases, quarters
