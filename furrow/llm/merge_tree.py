"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` of a word's tree stores the rank of the pair starting at symbol ``i``, with ``i`` in the
low bits, and each internal node stores the minimum of its children. The root is therefore the
leftmost pair with the lowest rank. A merge updates three leaves, each in logarithmic time, so a
word of ``n`` symbols takes ``O(n log n)`` regardless of how often a pair repeats.

Words of similar length are batched as rows of one array, and each step applies one merge per row.
When too few rows remain to benefit from vectorization, as with a very long word, the remaining
rows fall back to a scalar loop.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

_NO_PAIR = np.iinfo(np.int64).max
_EMPTY_SYMBOL = -1
_LOW_BITS = (1 << 32) - 1
_MIN_ROWS = 16


class MergeTable:
    """Lookup table of BPE merges, built from (left, right, merged) id rows in rank order."""

    def __init__(self, merges: np.ndarray):
        left, right, merged = merges.astype(np.int64).reshape(-1, 3).T
        pairs = pd.Index(left << 32 | right)
        is_last = ~pairs.duplicated(keep="last")
        self._pairs = pairs[is_last]
        self.merged = merged[is_last]
        self._ranks = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def leaf(self, left: int, right: int, position: int) -> int:
        """Return the leaf value for the symbol pair starting at ``position``."""
        rank = self._ranks.get(left << 32 | right)
        return _NO_PAIR if rank is None else rank << 32 | position

    def leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Vectorized version of :meth:`leaf`."""
        ranks = self._pairs.get_indexer((left << 32 | right).ravel()).reshape(
            left.shape
        )
        return np.where(ranks < 0, _NO_PAIR, ranks << 32 | positions)


class MinSegmentTrees:
    """One min segment tree per row of ``leaves``. The row width must be a power of two."""

    def __init__(self, leaves: np.ndarray):
        levels = [leaves]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        # Node 1 is the root and node n has children 2n and 2n + 1; node 0 is unused.
        self._nodes = np.hstack([levels[0], *levels]).ravel()
        self._width = leaves.shape[1]
        self._heights = np.arange(len(levels))

    def roots(self, rows: np.ndarray) -> np.ndarray:
        """Return the minimum leaf value of each selected tree."""
        return self._nodes[rows * 2 * self._width + 1]

    def update(
        self, rows: np.ndarray, positions: np.ndarray, values: np.ndarray | int
    ) -> None:
        """Set one leaf in each selected tree and recompute the minima on its path to the root."""
        ancestors = (positions + self._width)[:, None] >> self._heights
        path = (rows * 2 * self._width)[:, None] + ancestors
        minima = np.empty_like(path)
        minima[:, 0], minima[:, 1:] = values, self._nodes[path[:, :-1] ^ 1]
        self._nodes[path] = np.minimum.accumulate(minima, axis=1)

    def nodes_of(self, row: int) -> memoryview:
        """Return a writable view of one tree's nodes for :func:`_update_leaf`."""
        return self._nodes[row * 2 * self._width : (row + 1) * 2 * self._width].data


def _update_leaf(nodes: memoryview, position: int, value: int) -> None:
    """Set a leaf of one tree and update its ancestors, stopping at the first unchanged node."""
    node = len(nodes) // 2 + position
    while node and nodes[node] != value:
        nodes[node] = value
        value = min(value, nodes[node ^ 1])
        node = node >> 1


def _merge_row(
    nodes: memoryview,
    symbols: memoryview,
    succ: memoryview,
    pred: memoryview,
    table: MergeTable,
) -> None:
    while (best := nodes[1]) != _NO_PAIR:
        pos = best & _LOW_BITS
        merged = table.merged.item(best >> 32)
        right_pos, prev_pos = succ[pos], pred[pos]
        next_pos = succ[right_pos]
        symbols[pos], symbols[right_pos] = merged, _EMPTY_SYMBOL
        succ[pos], pred[next_pos] = next_pos, pos
        _update_leaf(nodes, right_pos, _NO_PAIR)
        _update_leaf(nodes, prev_pos, table.leaf(symbols[prev_pos], merged, prev_pos))
        _update_leaf(nodes, pos, table.leaf(merged, symbols[next_pos], pos))


def _merge_rows(symbols: np.ndarray, table: MergeTable) -> None:
    """Apply merges in place to a batch with one word per row.

    Each row is treated as a circular linked list and must end with at least one padding symbol.
    """
    n_rows, width = symbols.shape
    positions = np.arange(width)
    succ, pred = (np.tile((positions + step) % width, (n_rows, 1)) for step in (1, -1))
    trees = MinSegmentTrees(
        table.leaves(symbols, np.roll(symbols, -1, axis=1), positions)
    )
    rows = np.arange(n_rows)
    while True:
        best = trees.roots(rows)
        rows = rows[best != _NO_PAIR]
        best = best[best != _NO_PAIR]
        if len(rows) < _MIN_ROWS:
            break
        pos = best & _LOW_BITS
        merged = table.merged[best >> 32]
        right_pos = succ[rows, pos]
        prev_pos = pred[rows, pos]
        next_pos = succ[rows, right_pos]
        symbols[rows, pos], symbols[rows, right_pos] = merged, _EMPTY_SYMBOL
        succ[rows, pos], pred[rows, next_pos] = next_pos, pos
        trees.update(rows, right_pos, _NO_PAIR)
        trees.update(
            rows, prev_pos, table.leaves(symbols[rows, prev_pos], merged, prev_pos)
        )
        trees.update(rows, pos, table.leaves(merged, symbols[rows, next_pos], pos))
    for row in rows:
        _merge_row(
            trees.nodes_of(row),
            symbols[row].data,
            succ[row].data,
            pred[row].data,
            table,
        )


def merge_words(
    symbols: np.ndarray, lengths: np.ndarray, table: MergeTable
) -> np.ndarray:
    """Apply BPE merges within each of the concatenated words until no mergeable pair remains.

    The result has the same length as ``symbols``. Each token is stored at the position of its first
    symbol, and the positions of its other symbols hold a negative value.
    """
    tokens = symbols.astype(np.int64)
    widths = 1 << np.frexp(lengths)[1].astype(np.int64)
    for width in np.unique(widths[lengths > 1]):
        batch_mask = np.repeat(widths == width, lengths)
        symbol_mask = np.arange(width) < lengths[widths == width, None]
        rows = np.full(symbol_mask.shape, _EMPTY_SYMBOL)
        rows[symbol_mask] = tokens[batch_mask]
        _merge_rows(rows, table)
        tokens[batch_mask] = rows[symbol_mask]
    return tokens
