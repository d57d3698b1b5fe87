"""Exact inner-product search in score windows, with an inverted multi-index.

Vectors are cut into two halves with a codebook each, and a pair of codes is a cell (Babenko and
Lempitsky, 2012). No half under a code scores more than the code's centre plus its radius times the
length of the query's half. A multi-sequence heap yields the cells by the sum of those two bounds.
A window is certified once that sum falls below its floor or its k-th best score, and a query stops
when all its windows are. It also passes over cells whose lower bound is above all its ceilings. So
the codebooks decide only how much is scored, never the result.

Rows are dealt by a hash of their id into pages, each with an index of its own, so neither a
dominant label nor a crowd of equal vectors loads one task. Blocks of queries meet the pages in a
join, and the pages' answers are merged by rank. Pages are searched in passes of growing size, and
each pass raises the floors for the next. So later pages are certified early and return few hits.
"""

from __future__ import annotations

import heapq
import io
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    pmod,
    size,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from furrow.operators.ordering import top_k_per_group
from furrow.runtime import materialize, materialize_with_count, get_shuffle_partitions

# About the rows in a page, and the queries that meet it in one task. Neither affects the result.
PAGE_ROWS = 16_384
BLOCK_QUERIES = 4_096
CODES = 16

_KMEANS_ITERATIONS = 8
# The first pass of a search covers this many pages, and each further one multiplies them by it.
_PASS_GROWTH = 8
# Queries walk the cells side by side in groups of this many, so cells are scored as matrices.
_WALKERS = 256
# Bounds are raised by this share of the largest possible score, which covers their rounding.
_BOUND_TOLERANCE = 1e-9
_WINDOWS_SCHEMA = "array<struct<id long, low long, high long>>"
_HITS_SCHEMA = "query_id long, window_id long, id long, score long"


class _Page(NamedTuple):
    """Whole-number vectors in cell order, where each cell ``starts``, and the two codebooks."""

    ids: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Lists as rows of a matrix, filled up with zeros or cut to the width."""
    cut = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(cut), width), np.int64)
    matrix[np.arange(width) < cut.value_lengths().to_numpy()[:, None]] = (
        cut.flatten().to_numpy()
    )
    return matrix


def _fit_codebook(
    half: np.ndarray, codes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's code by k-means, the centres, and how far each centre's rows lie from it."""
    centres = half[
        np.random.default_rng(0).choice(len(half), codes, replace=len(half) < codes)
    ]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = (np.square(centres).sum(axis=1) - 2 * half @ centres.T).argmin(axis=1)
        members = np.equal.outer(np.arange(codes), nearest)
        centres = members @ half / np.maximum(members.sum(axis=1), 1)[:, None]
    radii = np.zeros(codes)
    np.maximum.at(radii, nearest, np.linalg.norm(half - centres[nearest], axis=1))
    return nearest, centres, radii


def _index_page(rows: pa.Table, codes: int) -> pa.Table:
    rows = rows.sort_by("id")
    lists = rows["vector"].combine_chunks()
    vectors = _to_matrix(
        lists, 2 * max((pc.max(lists.value_lengths()).as_py() + 1) // 2, 1)
    )
    halves = np.hsplit(vectors.astype(float), 2)
    (first, second), centres, radii = zip(
        *(_fit_codebook(half, codes) for half in halves)
    )
    cells = first * codes + second
    order = np.argsort(cells, kind="stable")
    narrow = vectors[order].astype(np.min_scalar_type(-np.abs(vectors).max() - 1))
    starts = np.searchsorted(cells[order], np.arange(codes**2 + 1))
    page = _Page(
        rows["id"].to_numpy()[order], narrow, starts, np.stack(centres), np.stack(radii)
    )
    np.savez(packed := io.BytesIO(), **page._asdict())
    labels = rows["label"].take(order).to_pylist()
    return pa.table(
        {"page": rows["page"][:1], "labels": [labels], "index": [packed.getvalue()]}
    )


def multi_sequence(
    first: np.ndarray, second: np.ndarray
) -> Iterator[tuple[float, int]]:
    """Each sum of a bound from either half, highest first, with the number of its cell."""
    rows = np.argsort(-first).tolist()
    columns = np.argsort(-second).tolist()
    down = first[rows].tolist()
    across = second[columns].tolist()
    heap = [(-down[0] - across[0], 0, 0)]
    while heap:
        negated, i, j = heapq.heappop(heap)
        yield -negated, rows[i] * len(columns) + columns[j]
        if j + 1 < len(columns):
            heapq.heappush(heap, (-down[i] - across[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (-down[i + 1] - across[0], i + 1, 0))


class _TopKWindows:
    """The best ``k`` hits so far in each window of some queries, and the score that can enter.

    A window may name, as a fourth field, the last id that can enter with exactly its floor.
    """

    def __init__(self, windows: pa.ListArray, ids: np.ndarray, k: int) -> None:
        counts = windows.value_lengths().to_numpy()
        used = np.arange(counts.max()) < counts[:, None]
        limits = np.iinfo(np.int64)
        fields = [
            np.full(used.shape, unused)
            for unused in (0, limits.max, limits.min, limits.max)
        ]
        for field, given in zip(fields, windows.flatten().flatten()):
            field[used] = given
        self.names, self.bars, self.ceilings, self._last_ids = fields
        self.hits = np.empty((4, 0), np.int64)
        self._ids = ids
        self._k = k

    def offer(self, query: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        bars = self.bars[query] + (self._ids[row, None] > self._last_ids[query])
        at, window = np.nonzero(
            (bars <= score[:, None]) & (score[:, None] <= self.ceilings[query])
        )
        hits = np.hstack([self.hits, [query[at], window, row[at], score[at]]])
        slots = hits[0] * self.bars.shape[1] + hits[1]
        order = np.lexsort((self._ids[hits[2]], -hits[3], slots))
        hits, slots = hits[:, order], slots[order]
        ranks = np.arange(len(slots)) - np.searchsorted(slots, slots) + 1
        last = ranks == self._k
        self.bars.flat[slots[last]] = hits[3, last]
        self._last_ids.flat[slots[last]] = self._ids[hits[2, last]]
        self.hits = hits[:, ranks <= self._k]


def _iter_cell_probes(
    bounds: np.ndarray, windows: _TopKWindows
) -> Iterator[dict[int, list[int]]]:
    """Waves of cells, each with the queries that visit it, until every window is certified."""
    walks = {
        query: multi_sequence(*bounds[:, query]) for query in range(bounds.shape[1])
    }
    stride = 1
    while walks:
        wave, bars = defaultdict(list), windows.bars.min(axis=1).tolist()
        for query, walk in list(walks.items()):
            steps = list(
                takewhile(lambda step: step[0] >= bars[query], islice(walk, stride))
            )
            for _, cell in steps:
                wave[cell].append(query)
            if len(steps) < stride:
                del walks[query]
        yield wave
        stride *= 3


def search_page(
    page: _Page, labels: pa.Array, queries: pa.StructArray, k: int, same_label: bool
) -> tuple[list[np.ndarray], int]:
    """The columns of the best hits in one page, and how many scores it took to certify them."""
    vectors = _to_matrix(queries.field("vector"), page.vectors.shape[1])
    halves = np.stack(np.hsplit(vectors.astype(float), 2))
    lengths = np.linalg.norm(halves, axis=2, keepdims=True)
    largest = lengths * (np.linalg.norm(page.centres, axis=2) + page.radii).max()
    if (reach := largest.sum(axis=0).max()) >= 2**63:
        raise OverflowError("scores may not fit in 64 bits; use a smaller scale")
    middles = halves @ page.centres.mT
    margins = lengths * page.radii[:, None] + _BOUND_TOLERANCE * largest
    first, second = middles - margins
    least_in_cell = (first[:, :, None] + second[:, None, :]).reshape(len(queries), -1)
    # Doubles multiply much faster, and are exact on whole numbers of this size.
    vectors = vectors.astype(float if reach < 2**52 else np.int64)

    coded = labels.dictionary_encode()
    query_ids = queries.field("id").to_numpy()
    own_labels = (
        pc.index_in(queries.field("label"), coded.dictionary).fill_null(-1).to_numpy()
    )
    row_labels = coded.indices.to_numpy()
    windows = _TopKWindows(queries.field("windows"), page.ids, k)
    scored = 0
    ceilings = windows.ceilings.max(axis=1)
    for wave in _iter_cell_probes(middles + margins, windows):
        bars = windows.bars.min(axis=1)
        offers = [np.empty((3, 0), np.int64)]
        for cell, visitors in wave.items():
            visitors, (start, stop) = np.array(visitors), page.starts[cell : cell + 2]
            visitors = visitors[least_in_cell[visitors, cell] <= ceilings[visitors]]
            scores = vectors[visitors] @ page.vectors[start:stop].T.astype(
                vectors.dtype
            )
            inside = (bars[visitors, None] <= scores) & (
                scores <= ceilings[visitors, None]
            )
            who, row = np.nonzero(inside)
            offers.append(
                [visitors[who], start + row, scores[who, row].astype(np.int64)]
            )
            scored += scores.size
        query, row, _ = offers = np.hstack(offers)
        wanted = (own_labels[query] == row_labels[row]) == same_label
        windows.offer(*offers[:, wanted & (query_ids[query] != page.ids[row])])
    query, window, row, score = windows.hits
    return [
        query_ids[query],
        windows.names[query, window],
        page.ids[row],
        score,
    ], scored


def deserialize_page(index: bytes) -> _Page:
    """A page from its stored form."""
    return _Page(**np.load(io.BytesIO(index)))


def _search_task(
    batches: Iterator[pa.RecordBatch], k: int, same_label: bool
) -> Iterator:
    names = [column.split()[0] for column in _HITS_SCHEMA.split(",")]
    for batch in batches:
        for index, labels, block in zip(
            batch["index"], batch["labels"], batch["queries"]
        ):
            page = deserialize_page(index.as_py())
            for start in range(0, len(block), _WALKERS):
                queries = block.values.slice(start, _WALKERS)
                hits, _ = search_page(page, labels.values, queries, k, same_label)
                yield pa.record_batch(hits, names)


def _tighten_lower_bounds(queries: DataFrame, last_hits: DataFrame) -> DataFrame:
    """Start each full window at the score of its last hit, where a smaller id may still win."""

    def raised(window: Column) -> Column:
        last = try_element_at("last_hits", window["id"])
        narrowed = window.withField("low", coalesce(last["score"], window["low"]))
        return narrowed.withField("last_id", coalesce(last["id"], lit(2**63 - 1)))

    by_window = map_from_entries(
        collect_list(struct("window_id", struct("score", "id")))
    )
    joined = queries.join(
        last_hits.groupBy("query_id").agg(by_window).toDF("id", "last_hits"),
        "id",
        "left",
    )
    return joined.withColumn("windows", transform("windows", raised)).drop("last_hits")


@dataclass(frozen=True)
class MultiIndex:
    """A stored table of ``n_pages`` indexed pages."""

    pages: DataFrame
    n_pages: int

    @classmethod
    def build(
        cls, rows: DataFrame, page_rows: int = PAGE_ROWS, codes: int = CODES
    ) -> MultiIndex:
        """Index every row of a distinct ``id``, a text ``label`` and a whole-number ``vector``.

        A page's codebooks are fitted on all its rows, so nothing is sampled.
        """
        n_pages = rows.count() // page_rows + 1
        dealt = rows.withColumn("page", pmod(xxhash64("id"), lit(n_pages)))
        layout = "page long, labels array<string>, index binary"
        pages = dealt.groupBy("page").applyInArrow(
            lambda page: _index_page(page, codes), layout
        )
        return cls(materialize(pages), n_pages)

    def search(
        self,
        queries: DataFrame,
        k: int,
        same_label: bool,
        block_queries: int = BLOCK_QUERIES,
    ) -> DataFrame:
        """The first ``k`` other rows, of the query's label or of any other, in each of its windows.

        A query has an ``id``, ``label``, ``vector`` and ``windows``, each of them an id, a floor
        and a ceiling, which are inclusive. The result has ``query_id``, ``window_id``, the row's
        ``id``, its ``score`` and its ``rank``: higher scores first, and then smaller ids.
        """
        named = queries.withColumn("windows", col("windows").cast(_WINDOWS_SCHEMA))
        queries, n_queries = materialize_with_count(named.filter(size("windows") > 0))
        n_blocks = n_queries // block_queries + 1
        hits_in = partial(self._hits, n_blocks=n_blocks, k=k, same_label=same_label)

        def ranked(hits: DataFrame) -> DataFrame:
            return top_k_per_group(
                hits, k, ["-score", "id"], ["query_id", "window_id"], "rank"
            )

        pages = range(min(_PASS_GROWTH, self.n_pages))
        best = ranked(hits_in(queries, pages))
        while pages := range(pages.stop, min(pages.stop * _PASS_GROWTH, self.n_pages)):
            best = materialize(best)
            narrowed = _tighten_lower_bounds(queries, best.filter(col("rank") == k))
            best = ranked(best.drop("rank").unionByName(hits_in(narrowed, pages)))
        return best

    def _hits(
        self, queries: DataFrame, pages: range, n_blocks: int, k: int, same_label: bool
    ) -> DataFrame:
        """The first ``k`` rows in each window on each of some pages."""
        blocks = queries.groupBy(
            pmod(xxhash64("id"), lit(n_blocks)).alias("block")
        ).agg(collect_list(struct("id", "label", "vector", "windows")).alias("queries"))
        tasks = min(
            4 * len(pages) * n_blocks, 16 * get_shuffle_partitions(queries.sparkSession)
        )

        def once_per(side: DataFrame, other: str, numbers: range) -> DataFrame:
            number = expr(f"explode(sequence({numbers[0]}L, {numbers[-1]}))")
            return side.withColumn(other, number).repartition(tasks, "page", "block")

        searched = self.pages.filter(col("page").between(pages[0], pages[-1]))
        searched = once_per(searched, "block", range(n_blocks)).hint("merge")
        meetings = searched.join(once_per(blocks, "page", pages), ["page", "block"])
        return meetings.mapInArrow(
            partial(_search_task, k=k, same_label=same_label), _HITS_SCHEMA
        )
