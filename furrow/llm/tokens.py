"""Vectorised tokenisation of text batches into arrays of token offsets and feature hashes."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from furrow.llm.batches import to_list_array
from furrow.llm.hashing import SubstringHashes, code_points

# Stems are proper prefixes, so a whole word never matches the longer words that start with it.
STEM_LENGTHS = range(3, 8)
# Row labels for ``Tokens.features``. The word and stem features identify the token itself.
FEATURES = (
    "word",
    *(f"stem of {n}" for n in STEM_LENGTHS),
    "last three letters",
    "word before",
)
IDENTITY_FEATURES = slice(0, 1 + len(STEM_LENGTHS))


def _folded(characters: np.ndarray) -> np.ndarray:
    """Lowercase letters, marks and digits, and map every other code point to zero."""
    lookup = np.bincount(characters).astype(np.uint32)
    for code_point in np.flatnonzero(lookup):
        is_word_char = unicodedata.category(chr(code_point))[0] in "LMN"
        lookup[code_point] = ord(chr(code_point).lower()[0]) if is_word_char else 0
    return lookup[characters]


@dataclass(frozen=True)
class Tokens:
    """The concatenated tokens of a text batch. Offsets are in code points from the batch start."""

    origins: np.ndarray
    text_no: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenise texts into case-insensitive runs of letters and digits."""
        strings = texts.to_pylist()
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in strings)])
        normalized = _folded(code_points(" ".join(strings)))
        boundaries = np.flatnonzero(
            np.diff(normalized > 0, prepend=False, append=False)
        )
        starts, ends = boundaries.reshape(-1, 2).T.copy()
        text_idx = np.repeat(
            np.arange(len(strings)), np.diff(np.searchsorted(starts, text_offsets))
        )
        is_first = np.diff(text_idx, prepend=-1) > 0

        hashes = SubstringHashes(normalized)
        word_hashes = hashes.between(starts, ends)
        stem_ends = (
            np.where(starts + n < ends, starts + n, starts) for n in STEM_LENGTHS
        )
        features = np.stack(
            [
                word_hashes,
                *(hashes.between(starts, stem_end) for stem_end in stem_ends),
                hashes.between(np.maximum(ends - 3, starts), ends),
                np.where(is_first, 0, np.roll(word_hashes, 1)),
            ]
        ).view(np.int64)
        features += np.arange(len(FEATURES))[:, None]
        return cls(text_offsets[:-1], text_idx, starts, ends, is_first, features)

    def per_text(
        self, values: np.ndarray | pa.Array, token_idx: np.ndarray
    ) -> pa.ListArray:
        """Group token values into one list per text. ``token_idx`` must be in ascending order."""
        return to_list_array(
            values, np.bincount(self.text_no[token_idx], minlength=len(self.origins))
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last token index of each run of true values within a text."""
        continues_run = mask & np.roll(mask, 1) & ~self.first
        return np.flatnonzero(mask & ~continues_run), np.flatnonzero(
            mask & ~np.roll(continues_run, -1)
        )

    def spans(
        self, first_idx: np.ndarray, last_idx: np.ndarray, **fields: np.ndarray
    ) -> pa.ListArray:
        """Convert token runs to per-text spans: text-relative ``start``, ``end`` and ``fields``."""
        offsets = self.origins[self.text_no[first_idx]]
        columns = {
            "start": self.starts[first_idx] - offsets,
            "end": self.ends[last_idx] - offsets,
            **fields,
        }
        return self.per_text(
            pa.StructArray.from_arrays([*columns.values()], [*columns]), first_idx
        )

    def touched_by(self, spans: pa.ListArray) -> np.ndarray:
        """Return a boolean mask of the tokens that overlap any span in their text."""
        overlaps = np.zeros(len(self.starts), bool)
        for text_idx, (offset, text_spans) in enumerate(
            zip(self.origins, spans.to_pylist())
        ):
            for span in text_spans or ():
                low = np.searchsorted(self.ends, offset + span["start"], side="right")
                high = np.searchsorted(self.starts, offset + span["end"])
                overlaps[low:high] |= self.text_no[low:high] == text_idx
        return overlaps
