"""Compare single-shuffle join and deduplication with plain joins and window functions."""

import random
from collections import Counter

from furrow import jobs
from furrow.operators import slices
from furrow.operators.ordering import dedup_first, deduplicate_by_key
from furrow.plans import releases
from tests.comparison import NO_BROADCASTS, rows


def test_salting_splits_hot_key_without_changing_results(
    frame, monkeypatch, written_plans
):
    monkeypatch.setattr(slices, "SLICE_ROWS", 50)
    rng = random.Random(0)
    names = ["hot"] * 20 + ["a", "b", None]
    lines = [(rng.choice(names), rng.choice([1, 2, None]), n) for n in range(600)]
    df = frame("name string, year int, line int", lines * 2)
    lookup_rows = [
        ("hot", 1, 1),
        ("hot", 1, 2),
        ("hot", None, 3),
        ("a", 2, 4),
        (None, 1, 5),
    ]
    lookup = frame("name string, year int, v int", lookup_rows)
    keys = ["name", "year"]
    joined = slices.join_and_repartition_salted(df, lookup, keys, ["name"], ["line"])
    deduped, duplicates = dedup_first(joined, keys, ["line", "v"])
    assert rows(deduped) == rows(
        deduplicate_by_key(df.join(lookup, keys), keys, ["line", "v"])
    )
    assert rows(deduped.union(duplicates)) == rows(df.join(lookup, keys))
    assert (
        max(Counter(row[slices.SLICE_COLUMN] for row in joined.collect()).values())
        < 100
    )
    assert "Exchange" not in written_plans()[0].partition("ShuffledHashJoin")[0]


def test_release_writes_facts_without_shuffle(spark, awkward_dir, written_plans):
    jobs.study_revision_refresh(spark, awkward_dir)
    for table in ("dollar_lines", "release_0_dollar_facts", "revised_dollar_facts"):
        (plan,) = written_plans(f"/{table}/")
        assert "Exchange hashpartitioning" not in plan


def test_unchanged_rows_are_not_shuffled_regardless_of_broadcast_threshold(
    spark, awkward_dir, configure, monkeypatch, written_plans
):
    configure(NO_BROADCASTS)
    diff_rows = rows(jobs.study_revision_refresh(spark, awkward_dir))
    for table in ("revised_dollar_facts", "revised_dollar_duplicates"):
        (plan,) = written_plans(f"/{table}/")
        assert "Exchange hashpartitioning" not in plan
    monkeypatch.setattr(releases, "BROADCAST_KEYS", 0)
    assert rows(jobs.study_revision_refresh(spark, awkward_dir)) == diff_rows
    assert "Broadcast" not in written_plans("/revised_dollar_facts/")[1]
