"""Exact earliest-deadline-first (EDF) scheduling of blocks, parallelised over slot ranges.

A slot range depends on earlier ranges only through its backlog: the blocks released but not yet
scheduled at its start. A block whose deadline is after the end of a range can only use slots left
spare by the blocks due within it. Tasks therefore first count the spare slots between the releases
of such blocks. A single task streams those counts to compute each range's backlog, and all ranges
are then scheduled independently.

Sources with equal weight and size are grouped into a cohort. Counts and backlogs have at most one
entry per cohort, and ``n`` blocks allow at most ``sqrt(2 n)`` distinct sizes. Each task streams the
blocks of its range, so the same bound applies to its memory use.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from itertools import batched, chain, starmap
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from furrow.runtime import materialize, get_shuffle_partitions

# Minimum number of waves that justifies a task. Neither constant affects the resulting order.
RANGE_WAVES = 1 << 15
_RUN_BLOCKS = 1 << 10

_WAVES = pa.list_(pa.list_(pa.int64()))


class Cohort(NamedTuple):
    """A group of ``members`` sources with the same ``share`` and number of ``blocks``."""

    share: int
    blocks: int
    members: int = 1


class _Wave(NamedTuple):
    """One block index for ``waiting`` cohort members starting at ``member``. Sorts by deadline."""

    deadline: int
    cohort: int
    block: int
    member: int
    waiting: int
    release: int


_RUN_COLUMNS = (*_Wave._fields, "slot")


def _schedule_range(
    backlog: list[_Wave], arrivals: Iterable[tuple[int, _Wave]], slot: int, stop: int
) -> Iterator[tuple[int, ...]]:
    """Yield a range's block runs with their first slots. Unscheduled blocks stay in ``backlog``."""
    for next_release, arrival in chain(arrivals, [(stop, None)]):
        while backlog and slot < next_release:
            wave = heapq.heappop(backlog)
            run_length = min(wave.waiting, next_release - slot, _RUN_BLOCKS)
            yield *wave._replace(waiting=run_length), slot
            slot += run_length
            if run_length < wave.waiting:
                remainder = wave._replace(
                    member=wave.member + run_length, waiting=wave.waiting - run_length
                )
                heapq.heappush(backlog, remainder)
        slot = next_release
        if arrival:
            heapq.heappush(backlog, arrival)


class Timeline:
    """The block schedule for cohorts keyed by id. Ties break on lowest cohort id, then member."""

    def __init__(
        self, cohorts: Mapping[int, Cohort], range_waves: int = RANGE_WAVES
    ) -> None:
        self.cohorts = {
            cohort_id: cohort for cohort_id, cohort in cohorts.items() if cohort.share
        }
        active = self.cohorts.values()
        self.period = sum(c.share * c.members for c in active)
        self.horizon = max(
            (-(-c.blocks * self.period // c.share) for c in active), default=0
        )
        n_waves = sum(c.blocks for c in active)
        # Size the ranges so that all backlogs combined are about as large as a single range.
        self.range_waves = max(range_waves, math.isqrt(n_waves * len(active)))
        self.n_ranges = n_waves // self.range_waves + 1

    def _released(self, cohort: Cohort, slot: int) -> int:
        return min(cohort.blocks, -(-slot * cohort.share // self.period))

    def _edge(self, range_id: int) -> int:
        def count_waves_before(slot: int) -> int:
            return sum(self._released(cohort, slot) for cohort in self.cohorts.values())

        return bisect_left(
            range(self.horizon), range_id * self.range_waves, key=count_waves_before
        )

    def _arrivals(self, start: int, stop: int) -> Iterator[tuple[int, _Wave]]:
        def iter_waves(cohort_id: int, cohort: Cohort) -> Iterator[tuple[int, _Wave]]:
            for block in range(
                self._released(cohort, start), self._released(cohort, stop)
            ):
                release = block * self.period // cohort.share
                deadline = -(-(block + 1) * self.period // cohort.share)
                yield release, _Wave(
                    deadline, cohort_id, block, 1, cohort.members, release
                )

        return heapq.merge(*starmap(iter_waves, self.cohorts.items()))

    def count_spare(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count each range's spare slots, in total and before each wave due after the range."""
        for range_id in (
            range_id for batch in batches for range_id in batch["id"].to_pylist()
        ):
            start = self._edge(range_id)
            stop = self._edge(range_id + 1)
            busy_until, spare, due_later = start, 0, []
            for release, wave in self._arrivals(start, stop):
                spare += max(release - busy_until, 0)
                busy_until = max(busy_until, release)
                if wave.deadline > stop:
                    due_later.append((spare, *wave))
                else:
                    busy_until += wave.waiting
            counts = {
                "spare": [spare + stop - busy_until],
                "lasting": pa.array([due_later], _WAVES),
            }
            yield pa.record_batch(
                {"part": [range_id], "start": [start], "stop": [stop]} | counts
            )

    def carry_over(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each consecutive range with its initial backlog, keeping one backlog in memory."""
        backlog = []
        for counts in (
            batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
        ):
            bounds = counts.drop_columns(["spare", "lasting"])
            yield bounds.append_column("backlog", pa.array([backlog], _WAVES))
            due_later = [
                (spare_before, _Wave(*wave))
                for spare_before, *wave in counts["lasting"][0].as_py()
            ]
            deque(
                _schedule_range(backlog, due_later, 0, counts["spare"][0].as_py()),
                maxlen=0,
            )

    def fill(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Schedule each range from its initial backlog and yield the resulting block runs."""
        for row in (row for batch in batches for row in batch.to_pylist()):
            start = row["start"]
            stop = row["stop"]
            backlog = [_Wave(*w) for w in row["backlog"]]
            scheduled = _schedule_range(
                backlog, self._arrivals(start, stop), start, stop
            )
            for runs in batched(scheduled, RANGE_WAVES):
                yield pa.record_batch(dict(zip(_RUN_COLUMNS, zip(*runs))))


def assign_block_slots(spark: SparkSession, timeline: Timeline) -> DataFrame:
    """Return the release, deadline and slot per ``cohort``, 1-based ``member`` and ``block``."""
    ranges_df = spark.range(timeline.n_ranges, numPartitions=timeline.n_ranges)
    range_schema = "part long, start long, stop long"
    waves_type = "array<array<long>>"
    backlogs_df = materialize(
        ranges_df.mapInArrow(
            timeline.count_spare, f"{range_schema}, spare long, lasting {waves_type}"
        )
        .repartition(1)
        .sortWithinPartitions("part")
        .mapInArrow(timeline.carry_over, f"{range_schema}, backlog {waves_type}")
    )
    runs_df = (
        backlogs_df.repartitionById(timeline.n_ranges, col("part").cast("int"))
        .mapInArrow(timeline.fill, ", ".join(f"{name} long" for name in _RUN_COLUMNS))
        .repartition(get_shuffle_partitions(spark), "slot")
    )
    return runs_df.withColumn(
        "step", expr("explode(sequence(0L, waiting - 1))")
    ).selectExpr(
        *("cohort", "member + step AS member", "block"),
        *("release", "deadline", "slot + step AS slot"),
    )
