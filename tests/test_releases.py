"""Incrementally built releases match a full recompute of the study.

The downloads in this module are synthetic test data.
"""

import shutil
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from furrow import jobs
from furrow.plans import releases, revisions
from furrow.plans.models import history as model_history
from furrow.sources.inputs import SourceTables
from furrow.sources.store import TableStore, open_store
from furrow.statements import build_query
from tests.awkward import make_edge_case_tables, write_tables
from tests.comparison import assert_same_rows, open_tables, rows

# Each release's exclusive cutoff date, followed by the year and quarter that identify it.
RELEASES = [
    ("2019-01-01", None, None),
    ("2020-04-01", 2020, 1),
    ("2020-07-01", 2020, 2),
    ("2022-01-01", 2021, 4),
]


def make_download(file_id: int, received: str, *lines: str) -> dict:
    text = "\n".join(["State,County,Year,Commodity,Data Item,Value,Zip Code", *lines])
    timestamp = datetime.fromisoformat(received).replace(tzinfo=UTC)
    return {
        "file_id": file_id,
        "file_name": "a.csv",
        "received_at": timestamp,
        "csv_text": text,
    }


def make_csv_line(
    county: dict, year: int, commodity: str, value: str, zip_code: str = ""
) -> str:
    item = f'"{commodity} - SALES, MEASURED IN $"'
    location = f"{county['state_name']},{county['county_name']}"
    return f"{location},{year},{commodity},{item},{value},{zip_code}"


def make_revision_tables() -> dict:
    """Build source tables where 2020 Q2 revises one state and the last quarter is a no-op."""
    tables = make_edge_case_tables()
    north = tables["counties"][1]
    east = tables["counties"][40]
    withheld = [
        make_csv_line(north, 2012, "ONLY 2012", "(D)", zip_code)
        for zip_code in ("", "001")
    ]
    tables["census_files"] += [
        make_download(
            9,
            "2020-03-31 23:59:59",
            *withheld,
            make_csv_line(east, 2012, "HOPS", "100"),
        ),
        make_download(
            8,
            "2020-04-01",
            make_csv_line(east, 2017, "HOPS", "5"),
            make_csv_line(east, 2017, "STEADY", "90"),
        ),
        make_download(7, "2020-05-01", make_csv_line(east, 2012, "HOPS", "4", "002")),
        make_download(6, "2021-12-31", "Nowhere,None,2012,FEED,FEED,1,"),
    ]
    return tables


def recompute_as_of(name: str, folder: str, cutoff: str = "2100-01-01") -> pa.Table:
    """Run a reference query on the extract with revisions received before `cutoff` applied."""
    sources = open_tables(folder)
    revised = open_tables(folder)
    files = sources.sql(
        f"FROM census_files WHERE received_at < '{cutoff}'"
    ).to_arrow_table()
    sources.register("census_files", files)
    revised.register(
        "census_raw", sources.sql(build_query("revised_extract")).to_arrow_table()
    )
    return revised.sql(build_query(name)).to_arrow_table()


def assert_matches_recomputed(store: TableStore, prefix: str, *query_args: str) -> None:
    facts, changes = (
        recompute_as_of(name, *query_args)
        for name in ("dollar_facts", "county_changes")
    )
    saved = store.load(f"{prefix}dollar_facts").toArrow()
    assert_same_rows(saved.drop("line_no"), facts.drop("line_no"))
    assert_same_rows(store.load(f"{prefix}county_changes").toArrow(), changes)
    duplicate_count = len(recompute_as_of("ranked_dollar_rows", *query_args)) - len(
        facts
    )
    assert store.load(f"{prefix}dollar_duplicates").count() == duplicate_count
    assert len(saved["line_no"].unique()) == len(facts["line_no"].unique())


@pytest.fixture(scope="module")
def sources(tmp_path_factory) -> str:
    return write_tables(make_revision_tables(), tmp_path_factory.mktemp("revisable"))


@pytest.fixture(scope="module")
def history(spark, sources, tmp_path_factory) -> tuple[TableStore, dict, list]:
    """Interrupt the history job during release 2, then rerun it.

    Return the store, each table's files at the time of the interruption, and the rerun's rows.
    """
    store = open_store(spark, tmp_path_factory.mktemp("history"))
    replace_splits = TableStore.replace_splits

    def fail_on_release_2_changes(self, df, col, name, *args):
        if name == "release_2_county_changes":
            raise InterruptedError
        return replace_splits(self, df, col, name, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "replace_splits", fail_on_release_2_changes)
        jobs.study_release_history(spark, sources, store.root)
    files_at_failure = {
        name: set(store.load(name).inputFiles()) for name in store.paths()
    }
    return (
        store,
        files_at_failure,
        rows(jobs.study_release_history(spark, sources, store.root)),
    )


def test_each_release_matches_full_recompute(history, sources):
    for release_no, (cutoff, *_) in enumerate(RELEASES):
        assert_matches_recomputed(history[0], f"release_{release_no}_", sources, cutoff)
    assert_matches_recomputed(history[0], "", sources)


def test_history_summarizes_each_commodity_per_release(history, sources):
    expected, prev_names, prev_values = [], set(), None
    for release_no, (cutoff, *quarter) in enumerate(RELEASES):
        facts = recompute_as_of("dollar_facts", sources, cutoff).to_pylist()
        changes = recompute_as_of("county_changes", sources, cutoff).to_pylist()
        values = {
            (row["commodity"], row["fips"]): row["value_change"] for row in changes
        }
        changed_keys = {
            key for key, _ in values.items() ^ (prev_values or values).items()
        }
        names = {fact["commodity"] for fact in facts} - {None}
        for name in sorted(names | prev_names):
            commodity_facts = [fact for fact in facts if fact["commodity"] == name]
            non_null = [
                (f["census_year"], f["amount"])
                for f in commodity_facts
                if f["amount"] is not None
            ]
            yearly_amounts = (
                [amount for year, amount in non_null if year == y] for y in (2012, 2017)
            )
            totals = [
                pytest.approx(sum(amounts)) if amounts else None
                for amounts in yearly_amounts
            ]
            counts = [
                sum(key[0] == name for key in keys) for keys in (values, changed_keys)
            ]
            expected.append(
                (
                    release_no,
                    name,
                    *quarter,
                    len(commodity_facts),
                    counts[0],
                    *totals,
                    counts[1],
                )
            )
        prev_names, prev_values = names, values
    assert history[2] == expected
    assert (1, "ONLY 2012", 2020, 1, 0, 0, None, None, 0) in history[2]


def test_replaying_revision_log_reproduces_each_release(spark, history, sources):
    def get_snapshot(cutoff: str) -> dict:
        facts = recompute_as_of("dollar_facts", sources, cutoff).to_pylist()
        return {tuple(f.values())[:3]: (f["subject"], f["amount"]) for f in facts}

    log = rows(jobs.fact_revision_log(spark, sources, history[0].root))
    state = None
    for release_no, (cutoff, *_) in enumerate(RELEASES):
        for _, *key, effect, old_subject, new_subject, old_amount, new_amount in (
            row for row in log if row[0] == release_no
        ):
            assert state.pop(tuple(key), None) == (
                None if effect == "added" else (old_subject, old_amount)
            )
            assert (effect == "revalued") == (
                old_subject == new_subject and old_amount != new_amount
            )
            if effect != "removed":
                state[tuple(key)] = new_subject, new_amount
        assert (state := state or get_snapshot(cutoff)) == get_snapshot(cutoff)
    assert {row[4] for row in log} >= {"added", "removed", "revalued"}


def test_interrupted_release_is_not_visible_and_rerun_keeps_committed_releases(history):
    store, files_at_failure, _ = history
    assert not any(name.startswith("release_2") for name in files_at_failure)
    for table in releases.RESULT_TABLES:
        committed_files = set(store.load(f"release_1_{table}").inputFiles())
        assert (
            files_at_failure[table]
            == files_at_failure[f"release_1_{table}"]
            == committed_files
        )


def test_unchanged_state_partitions_are_not_rewritten(history):
    for table in releases.RESULT_TABLES:
        files = [
            set(history[0].load(f"release_{n}_{table}").inputFiles()) for n in (1, 2, 3)
        ]
        assert {file.split("/")[-2] for file in files[0] ^ files[1]} == {
            "split_value=02"
        }
        assert files[0] & files[1] and files[1] == files[2]


def test_release_diff_only_includes_revised_counties(history):
    published = [releases.Release.numbered(history[0], n) for n in range(len(RELEASES))]
    east_fips = make_revision_tables()["counties"][40]["fips"]
    for df in revisions._load_revised_rows(published, "dollar_facts"):
        assert rows(df.filter("release_no > 1").select("fips").distinct()) == [
            (east_fips,)
        ]


def test_rerun_reads_only_downloads_and_writes_nothing(
    spark, history, sources, opened_sources, configure
):
    configure({"spark.sql.session.timeZone": "Pacific/Honolulu"})
    store, _, result = history
    committed_paths = store.paths()
    assert rows(jobs.study_release_history(spark, sources, store.root)) == result
    jobs.study_revision_refresh(spark, sources, store.root)
    assert store.paths() == committed_paths and opened_sources == {"census_files"}


def classify_change(previous: dict | None, current: dict) -> str:
    def get_slope_signs(model: dict) -> dict:
        slopes = {model[f"predictor_{n}"]: model[f"slope_{n}"] for n in (1, 2)}
        return {
            factor: slope and slope / abs(slope) for factor, slope in slopes.items()
        }

    if previous is None or previous["status"] != current["status"]:
        return "status" if previous else "new"
    if get_slope_signs(previous).keys() != get_slope_signs(current).keys():
        return "factors"
    return "holds" if get_slope_signs(previous) == get_slope_signs(current) else "signs"


def test_incrementally_updated_models_match_full_refit(
    spark, history, sources, tmp_path, monkeypatch
):
    store = open_store(spark, shutil.copytree(history[0].root, tmp_path / "study"))
    partitions_read = []
    summarize = model_history.summarize

    def spy_summarize(changes, *args):
        partitions_read.append({file.split("/")[-2] for file in changes.inputFiles()})
        return summarize(changes, *args)

    monkeypatch.setattr(model_history, "summarize", spy_summarize)
    models = jobs.release_model_history(spark, sources, store.root).toArrow()
    expected, prev_models = [], {}
    for release_no, (cutoff, *_) in enumerate(RELEASES):
        report = recompute_as_of("commodity_driver_report", sources, cutoff).to_pylist()
        for model in report:
            change_type = classify_change(prev_models.get(model["commodity"]), model)
            expected.append(
                {"release_no": release_no, **model, "movement": change_type}
            )
        prev_models = {model["commodity"]: model for model in report}
    assert models.column_names == list(expected[0])
    assert_same_rows(models, pa.Table.from_pylist(expected, models.schema))
    assert partitions_read[2:] == [{"split_value=02"}, set()]

    committed_paths = store.paths()
    jobs.release_model_history(spark, sources, store.root)
    assert store.paths() == committed_paths and len(partitions_read) == len(RELEASES)


def test_dollar_lines_are_partitioned_by_state_from_files_of_bounded_size(
    spark, sources, store, monkeypatch
):
    row_counts = []
    split_by_value = TableStore.split_by_value

    def spy_split_by_value(self, df, col, name, **options):
        if name == "dollar_lines":
            row_counts.extend(
                pq.read_metadata(file).num_rows for file in df.inputFiles()
            )
        return split_by_value(self, df, col, name, **options)

    monkeypatch.setattr(TableStore, "split_by_value", spy_split_by_value)
    monkeypatch.setattr(releases, "FILE_ROWS", 100)
    lines, _ = releases._save_base_tables(SourceTables(spark, sources), store)
    assert max(row_counts) == 100 and sum(row_counts) == lines.count()
