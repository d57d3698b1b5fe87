"""Document fingerprints from closed syncmers (Edgar, 2021).

A k-mer (a substring of ``k`` characters) is a closed syncmer if its first or last s-mer has the
minimum hash of all its s-mers. Selection is context-independent, so a passage has the same anchors
in every document regardless of the surrounding text. About ``2 / (k - s + 1)`` of all positions are
anchors, and every shared passage of ``2k - s - 1`` characters contains at least one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from furrow.llm.batches import to_list_array, map_texts
from furrow.llm.columns import ID_COLUMNS, sanitize_text
from furrow.llm.hashing import SubstringHashes, code_points


class Anchors(NamedTuple):
    """A text's fingerprint: the hashes, start offsets and common width of its anchors."""

    hashes: np.ndarray
    offsets: np.ndarray
    width: int

    def digest(self) -> str:
        """Return a short hex digest of the fingerprint."""
        return hashlib.sha256(
            self.hashes.tobytes() + self.offsets.tobytes()
        ).hexdigest()[:32]

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted keys that distinguish repeated anchors, and each key's anchor index."""
        order = np.argsort(self.hashes, kind="stable")
        sorted_hashes = self.hashes[order]
        occurrence_index = np.arange(len(order)) - np.searchsorted(
            sorted_hashes, sorted_hashes
        )
        return sorted_hashes + occurrence_index.astype(np.uint64), order


@dataclass(frozen=True)
class Syncmers:
    """Syncmer parameters: the k-mer (anchor) and s-mer lengths, in code points."""

    k: int = 16
    s: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and less than k")

    def anchors(self, text: str) -> Anchors:
        """Return the text's closed syncmers, or the whole text as one anchor if it has none."""
        hashes = SubstringHashes(code_points(text))
        offsets = np.zeros(0, np.int64)
        if len(text) >= self.k:
            smer_hashes = hashes.windows(self.s)
            window_size = self.k - self.s + 1
            minima = smer_hashes
            covered = 1
            while covered < window_size:
                step = min(covered, window_size - covered)
                minima = np.minimum(minima[:-step], minima[step:])
                covered = covered + step
            offsets = np.flatnonzero(
                (smer_hashes[: len(minima)] == minima)
                | (smer_hashes[window_size - 1 :] == minima)
            )
        offsets, width = (
            (offsets, self.k) if len(offsets) else (np.zeros(1, np.int64), len(text))
        )
        return Anchors(hashes.between(offsets, offsets + width), offsets, width)


def match_anchors(
    left: Anchors, right: Anchors
) -> tuple[float, list[tuple[int, int, int]]]:
    """Return two fingerprints' similarity and shared passages as (left start, right start, length).

    The n-th occurrence of an anchor is paired with its n-th occurrence in the other text. To filter
    out chance matches, a pair is kept only if its offset shift is zero or equals that of an
    adjacent pair. Similarity is the Jaccard index, with the kept pairs as the intersection.
    """
    (left_keys, left_order), (right_keys, right_order) = (
        left.occurrences(),
        right.occurrences(),
    )
    positions = np.searchsorted(right_keys, left_keys).clip(max=len(right_keys) - 1)
    right_indices = np.empty(len(left_keys), np.int64)
    right_indices[left_order] = np.where(
        right_keys[positions] == left_keys, right_order[positions], -1
    )
    matched = np.flatnonzero(right_indices >= 0)
    shifts = right.offsets[right_indices[matched]] - left.offsets[matched]

    keep_mask = shifts == 0
    same_shift = shifts[1:] == shifts[:-1]
    keep_mask[1:] |= same_shift
    keep_mask[:-1] |= same_shift
    matched = matched[keep_mask]
    shifts = shifts[keep_mask]
    if not len(matched):
        return 0.0, []

    breaks = np.flatnonzero((np.diff(shifts) != 0) | (np.diff(matched) != 1))
    run_starts = np.append(0, breaks + 1)
    run_ends = np.append(breaks, len(matched) - 1)
    starts = left.offsets[matched[run_starts]]
    lengths = left.offsets[matched[run_ends]] + left.width - starts
    passages = list(
        zip(starts.tolist(), (starts + shifts[run_starts]).tolist(), lengths.tolist())
    )
    return len(matched) / (len(left_keys) + len(right_keys) - len(matched)), passages


def fingerprint_documents(
    docs: DataFrame, syncmers: Syncmers = Syncmers(), carry: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Compute the ``anchors`` of each row's full ``text`` and their digest, ``fingerprint``.

    Each anchor has a ``hash`` and an ``offset`` in code points. If several s-mers tie for the
    minimum hash, the k-mer is selected when any of them is first or last. Null and empty texts have
    the same single anchor, and duplicate rows are preserved. No shuffle is required.
    """

    def fingerprint_batch(texts: pa.Array) -> list:
        doc_anchors = [syncmers.anchors(text) for text in texts.to_pylist()]
        hashes = np.concatenate([anchors.hashes for anchors in doc_anchors]).view(
            np.int64
        )
        offsets = np.concatenate([anchors.offsets for anchors in doc_anchors])
        flat = pa.StructArray.from_arrays([hashes, offsets], ["hash", "offset"])
        return [
            [a.digest() for a in doc_anchors],
            to_list_array(flat, [len(a.offsets) for a in doc_anchors]),
        ]

    output_schema = "fingerprint string, anchors array<struct<hash long, offset int>>"
    return map_texts(docs, fingerprint_batch, output_schema, carry)


def compare_documents(
    docs: DataFrame,
    other_cols: Sequence[str],
    syncmers: Syncmers = Syncmers(),
    carry: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Compute the ``fingerprint`` of each row's ``text`` and compare it to each of ``other_cols``.

    Each comparison adds a ``<column>_match`` struct with that column's ``fingerprint``, a
    similarity from 0 to 1 (``likeness``) and the shared ``passages``; see :func:`match_anchors`.
    Identical texts have similarity 1, and null is treated as empty. Edge cases are handled as in
    :func:`fingerprint_documents`.
    """

    def compare_row(text: str, *other_texts: str) -> list:
        anchors = syncmers.anchors(text)
        other_anchors = map(syncmers.anchors, other_texts)
        return [
            anchors.digest(),
            *(
                (other.digest(), *match_anchors(anchors, other))
                for other in other_anchors
            ),
        ]

    def compare_batch(*columns: pa.Array) -> list:
        return list(zip(*map(compare_row, *(column.to_pylist() for column in columns))))

    passages_type = "array<struct<start int, other_start int, length int>>"
    match_type = (
        f"struct<fingerprint string, likeness double, passages {passages_type}>"
    )
    output_schema = ", ".join(
        ["fingerprint string", *(f"`{name}_match` {match_type}" for name in other_cols)]
    )
    return map_texts(
        docs,
        compare_batch,
        output_schema,
        carry,
        [sanitize_text(name) for name in ("text", *other_cols)],
    )
