"""Tests that source mixing keeps every source within one block of its target share."""

import random
from collections import Counter

import numpy as np
import pytest

from furrow.llm.mixing import (
    LevellingRule,
    mix_sources,
    schedule_sources,
    to_integer_shares,
)
from furrow.llm.queries import read_table, source_schedule
from furrow.llm.timeline import Cohort, Timeline, assign_block_slots
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_document, make_edge_case_documents


def make_corpus(frame, sizes: dict):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return frame(
        DOCUMENTS_SCHEMA,
        [make_document(n, "text", source=name) for n, name in enumerate(sources)],
    )


def compute_max_lag(order: list, weights: dict) -> float:
    slots = np.arange(1, len(order) + 1)
    lags = (
        np.cumsum([s == source for s in order]) - w * slots
        for source, w in weights.items()
    )
    return max(np.abs(lag).max() for lag in lags)


def reference_slot_assignments(cohorts: dict) -> list[tuple]:
    period = sum(cohort.share * cohort.members for cohort in cohorts.values())
    pending = sorted(
        (
            -(-(block + 1) * period // share),
            cohort_id,
            member + 1,
            block,
            block * period // share,
        )
        for cohort_id, (share, n_blocks, members) in cohorts.items()
        for member in range(members)
        for block in range(n_blocks)
    )
    assignments, slot = [], 0
    while pending:
        if next_block := next((block for block in pending if block[-1] <= slot), None):
            pending.remove(next_block)
            assignments.append((*next_block[1:], next_block[0], slot))
        slot += 1
    return sorted(assignments)


def cap_sizes(sizes: dict) -> dict:
    """Apply the smallest size cap that is at least 25% of the total and removes at most 5%."""
    total = sum(sizes.values())
    counts = np.array(list(sizes.values()))
    candidate_caps = range(-(-total // 4), total + 1)
    cap = next(
        cap for cap in candidate_caps if 20 * (counts - cap).clip(0).sum() <= total
    )
    return {name: min(size, cap) for name, size in sizes.items()}


def assert_complete_and_proportional(frame, sizes: dict):
    shares = cap_sizes(sizes)
    period = sum(shares.values())
    weights = {name: share / period for name, share in shares.items()}
    schedule = schedule_sources(make_corpus(frame, sizes), block_docs=1).toPandas()
    mix = schedule[schedule.in_mix].sort_values("slot")
    source_counts = Counter(mix.source)
    assert all(source_counts[name] >= share for name, share in shares.items())
    assert dict(zip(schedule.source, schedule.weight)) == weights
    assert len(schedule) == sum(sizes.values()) and mix.slot.tolist() == list(
        range(len(mix))
    )
    share = mix.source.map(shares.get)
    block_index = mix.groupby("source", dropna=False).cumcount()
    assert (mix.slot * share < (block_index + 1) * period).all()
    assert ((mix.slot + 1) * share > block_index * period).all()


@pytest.mark.parametrize("seed", range(20))
def test_sources_stay_within_one_block_of_target_share(spark, seed):
    rng = random.Random(seed)
    shares = [rng.choice([0, 1, 1, 2, 7, 90]) for _ in range(rng.randint(0, 30))] + [3]
    timeline = Timeline(
        {n: Cohort(share, 2 * share) for n, share in enumerate(shares)}, 1
    )
    slots, order = zip(
        *sorted(assign_block_slots(spark, timeline).select("slot", "cohort").collect())
    )
    assert slots == tuple(range(2 * sum(shares)))
    assert (
        compute_max_lag(
            order, {s: share / sum(shares) for s, share in enumerate(shares)}
        )
        < 1
    )


@pytest.mark.parametrize("seed", range(5))
def test_range_partitioned_schedule_matches_sequential_reference(spark, seed):
    rng = random.Random(seed)
    cohorts = {
        n: Cohort(rng.choice([1, 2, 7, 90]), rng.randint(1, 80), rng.choice([1, 1, 9]))
        for n in range(6)
    }
    timeline = Timeline(cohorts, range_waves=1)
    assert timeline.n_ranges > 3
    assert sorted(
        map(tuple, assign_block_slots(spark, timeline).collect())
    ) == reference_slot_assignments(cohorts)


def test_long_period_preserves_exact_weights_and_small_sources(frame):
    assert_complete_and_proportional(
        frame, {"hot": 40_000} | {f"site{n}": 150 + n for n in range(300)}
    )


def test_long_tail_sources_are_individually_weighted_and_fully_retained(
    frame, many_partitions
):
    tail_sizes = {f"site{n}": 2 if n % 4 else 5 for n in range(2000)}
    assert_complete_and_proportional(frame, {"hot": 6000, "middling": 300} | tail_sizes)


def test_tiny_weight_is_scheduled_exactly(frame):
    docs_df = make_corpus(frame, {"common": 3, "rare": 3})
    schedule_df = schedule_sources(
        docs_df, {"common": 10**12 - 1, "rare": 1}, block_docs=1
    )
    rare_rows = schedule_df.filter("source = 'rare'").orderBy("block").collect()
    assert [row.release for row in rare_rows] == [0, 10**12, 2 * 10**12]
    assert all(row.release <= row.slot < row.deadline for row in rare_rows)


def test_converts_weights_to_integer_shares():
    assert to_integer_shares([0.5, 0.3, 0.2, 0]) == [5, 3, 2, 0]
    assert to_integer_shares([10**9 + 7, 10**9]) == [10**9 + 7, 10**9]
    assert to_integer_shares([1, 10**6]) == [1, 10**6]
    for weights in ([], [0], [2, -1]):
        with pytest.raises(ValueError):
            to_integer_shares(weights)


def test_blocks_fill_slots_between_release_and_deadline(frame, many_partitions):
    docs_df = make_corpus(
        frame, {"hot": 400, "b": 60, "c": 90, None: 30, "other": 20, "unwanted": 5}
    )
    weights = {"hot": 0.4, "b": 0.3, "c": 0.2, None: 0.1, "unwanted": 0}
    schedule = schedule_sources(docs_df, weights, block_docs=3).toPandas()
    assert (
        len(schedule) == 605
        and schedule[schedule.source == "unwanted"].slot.isna().all()
    )
    schedule = schedule.dropna(subset="slot").sort_values("position")
    assert schedule.position.is_unique
    assert (
        (schedule.release <= schedule.slot) & (schedule.slot < schedule.deadline)
    ).all()

    mix = schedule[schedule.in_mix]
    blocks = mix.drop_duplicates("slot")
    assert (
        blocks.slot.tolist() == list(range(len(blocks)))
        and (mix.source == "b").sum() == 60
    )
    assert (
        compute_max_lag([s if s in weights else None for s in blocks.source], weights)
        < 1
    )
    mixed_df = mix_sources(docs_df.repartition(5), weights, block_docs=3)
    assert [row.doc_id for row in mixed_df.collect()] == mix.doc_id.tolist()


def test_derived_weights_downsample_only_dominant_source(frame):
    # At most 5% of the 1,600 documents (80) can be dropped.
    docs_df = make_corpus(frame, {"hot": 1225, "b": 200, "c": 150, "tiny": 1, None: 24})
    source_counts = Counter(row.source for row in mix_sources(docs_df).collect())
    assert 1145 <= source_counts.pop("hot") <= 1145 + 1145 / 200
    assert source_counts == {"b": 200, "c": 150, "tiny": 1, None: 24}


def test_tiny_sources_get_exact_weights_without_downsampling_large_sources(frame):
    sizes = dict.fromkeys("abcd", 10_000) | {f"site{n}": 1 for n in range(2000)}
    schedule = schedule_sources(make_corpus(frame, sizes)).toPandas()
    assert schedule.in_mix.all() and sorted(schedule.position) == list(range(42_000))
    assert dict(zip(schedule.source, schedule.weight)) == {
        n: s / 42_000 for n, s in sizes.items()
    }


def test_size_cap_bounds_surplus_as_sources_are_added():
    rng, sizes = random.Random(0), {}
    for source in range(60):
        sizes[source] = rng.choice([1, 1, 1, 30, 700, 4000])
        cap = LevellingRule().level(Counter(sizes.values()))
        assert {n: min(size, cap) for n, size in sizes.items()} == cap_sizes(sizes)


def test_weighted_source_without_documents_raises(frame):
    with pytest.raises(ValueError, match="books"):
        mix_sources(
            make_corpus(frame, {"web": 9}), {"books": 0.3, "unused": 0, None: 0.7}
        )


def test_source_schedule_matches_sequential_reference(spark, sample_dir):
    sizes = Counter(row.source for row in read_table(spark, sample_dir).collect())
    sources = sorted(sizes, key=lambda name: (sizes[name], name))
    cohorts = {
        n: Cohort(cap_sizes(sizes)[name], sizes[name] + 1)
        for n, name in enumerate(sources)
    }
    blocks = [
        (sources[cohort], *assignment)
        for cohort, _, *assignment in reference_slot_assignments(cohorts)
    ]
    end_slot = min(block[-1] for block in blocks if block[1] == sizes[block[0]])
    expected = [
        (*block, block[-1] < end_slot) for block in blocks if block[1] < sizes[block[0]]
    ]
    schedule_df = source_schedule(spark, sample_dir)
    actual = schedule_df.select(
        "source", "block", "release", "deadline", "position", "in_mix"
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_mixing_preserves_edge_case_rows(odd_docs, no_docs):
    mixed_df = mix_sources(odd_docs, LevellingRule(max_surplus=0))
    assert Counter(mixed_df.collect()) == Counter(odd_docs.collect())
    assert schedule_sources(odd_docs).count() == len(set(make_edge_case_documents()))
    assert mix_sources(no_docs).collect() == []


def test_single_document_source_is_scheduled_in_multi_period_corpus(spark):
    source_expr = "CASE WHEN id > 0 THEN concat('site', id % 3) END AS source"
    docs_df = spark.range(3 * 2**16 + 2).selectExpr(
        "id AS doc_id", "'text' AS text", source_expr
    )
    schedule = schedule_sources(docs_df, block_docs=1).toPandas()
    assert len(schedule) == docs_df.count() and schedule.position.notna().all()
    assert schedule.position.is_unique and schedule.in_mix.mean() > 0.999
