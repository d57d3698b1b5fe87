"""Detect and redact secrets: known patterns, and any long token that appears random.

Every long token in a machine encoding is run through the tests in :mod:`furrow.llm.randomness`, and
is treated as a secret unless they reject randomness. The false discovery rate is controlled by the
Benjamini-Hochberg procedure over the corpus's distinct tokens, stratified by encoding and
power-of-two length class because the tests are far more powerful on long tokens. Within each
stratum, about ``false_discovery_rate`` of the tokens classified as non-random are actually random.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, isnull, when
from xxhash import xxh64_digest

from furrow.llm.batches import map_texts
from furrow.llm.columns import ID_COLUMNS, pack_rows
from furrow.llm.randomness import (
    infer_encoding,
    count_letter_bigrams,
    randomness_p_value,
)

FALSE_DISCOVERY_RATE = 0.01

# Secret kind -> (regex whose only capture group is the secret, minimum secret length).
_KNOWN_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
KNOWN_KINDS = tuple(_KNOWN_PATTERNS)

# Character class transitions that cannot occur in a single-case word.
_MIXED_CLASS_PATTERN = "[A-Za-z][0-9+/_-]|[0-9+/_-][A-Za-z]|[a-z][A-Z]|[A-Z]{2}[a-z]"

# P-values are rounded up on a log2 scale with this many levels per bit, and floored at 2 ** -64.
_LEVELS_PER_BIT = 8

Cutoffs = Mapping[tuple[str, int], int]


@dataclass(frozen=True)
class TokenLengths:
    """Minimum lengths to test: ``mixed`` for any token, ``one_case`` for single-case letters only.

    The shorter the token, the harder it is to distinguish a key from a word. Lower these to detect
    shorter keys at the cost of more false positives.
    """

    mixed: int = 12
    one_case: int = 16

    def __post_init__(self) -> None:
        if not 2 <= self.mixed <= self.one_case:
            raise ValueError(
                "a token needs two characters, and one in a single case no fewer"
            )


class _Span(NamedTuple):
    kind: str
    start: int
    end: int


class _Candidate(NamedTuple):
    encoding: str
    length_class: int
    level: int
    start: int
    end: int


def _iter_candidates(text: str, lengths: TokenLengths) -> Iterator[_Candidate]:
    """Yield each long token and then its long segments, since a key may follow a prefix or path."""
    get_bigram_counts = cache(partial(count_letter_bigrams, text, lengths.one_case - 1))

    def score_token(token: str, start: int, end: int) -> Iterator[_Candidate]:
        is_single_case = token.isalpha() and (token.islower() or token.isupper())
        if len(token) >= lengths.one_case or not is_single_case:
            if encoding := infer_encoding(token, get_bigram_counts):
                bits = -math.log2(max(randomness_p_value(token, encoding), 2**-64))
                level = int(_LEVELS_PER_BIT * bits)
                yield _Candidate(
                    encoding.name, len(token).bit_length(), level, start, end
                )

    def build_token_pattern(extra_chars: str) -> str:
        return f"([A-Za-z0-9{extra_chars}]{{{lengths.mixed},}})"

    for token in re.finditer(build_token_pattern("+/_-") + "={0,2}", text):
        yield from score_token(token[1], *token.span())
        if not token[1].isalnum():
            # Match path segments and purely alphanumeric runs.
            patterns = (
                re.compile(build_token_pattern(extra_chars))
                for extra_chars in ("_-", "")
            )
            segments = (
                m.span()
                for pattern in patterns
                for m in pattern.finditer(text, *token.span())
            )
            for start, end in dict.fromkeys(segments):
                if (start, end) != token.span(1):
                    yield from score_token(text[start:end], start, end)


def _find_spans(
    text: str, lengths: TokenLengths, cutoffs: Cutoffs, group: int = 0
) -> list[_Span]:
    """Return the spans of random tokens and of capture ``group`` in each known-pattern match."""
    matches = [
        (kind, match)
        for kind, (pattern, min_length) in _KNOWN_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    spans = [_Span(kind, *match.span(group)) for kind, match in matches]
    covered = bytearray(len(text))
    for start, end in (match.span(1) for _, match in matches):
        covered[start:end] = b"\1" * (end - start)
    for encoding, length_class, level, start, end in _iter_candidates(text, lengths):
        if (
            level < cutoffs.get((encoding, length_class), math.inf)
            and 0 in covered[start:end]
        ):
            spans.append(_Span(f"random_{encoding}", start, end))
            covered[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: span.start)


def _redact_text(
    text: str, lengths: TokenLengths, cutoffs: Cutoffs, mask: str
) -> str | None:
    parts, cursor = [], 0
    for _, start, end in _find_spans(text, lengths, cutoffs, group=1):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None


def _with_prefilter(scan: Callable, lengths: TokenLengths, default: object) -> Callable:
    """Wrap ``scan`` in a single-pass regex prefilter; non-matching texts get ``default``."""
    known_patterns = (pattern for pattern, _ in _KNOWN_PATTERNS.values())
    prefilter = "|".join(
        [f"[A-Za-z]{{{lengths.one_case}}}", _MIXED_CLASS_PATTERN, *known_patterns]
    )

    def scan_batch(texts: pa.Array) -> list[list]:
        text_hits = zip(texts, pc.match_substring_regex(texts, prefilter).to_pylist())
        return [
            [scan(text.as_py(), lengths) if hit else default for text, hit in text_hits]
        ]

    return scan_batch


def fit_cutoffs(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    lengths: TokenLengths = TokenLengths(),
) -> Cutoffs:
    """Fit the minimum evidence level that rejects randomness, per encoding and length class.

    Duplicate tokens are counted once. There are at most 32 length classes.
    """

    def score_candidates(text: str, lengths: TokenLengths) -> list[tuple]:
        candidates = _iter_candidates(text, lengths)
        return [
            (*c[:3], xxh64_digest(text[c.start : c.end].encode())) for c in candidates
        ]

    output_schema = "tokens array<struct<encoding string, length_class int, level int, digest binary>>"
    tokens = map_texts(
        docs, _with_prefilter(score_candidates, lengths, []), output_schema, []
    )
    stratum_cols = ["encoding", "length_class"]
    level_counts = (
        tokens.select(inline("tokens"))
        .distinct()
        .groupBy(*stratum_cols, "level")
        .count()
    )
    window = Window.partitionBy(*stratum_cols)
    rank_fraction = F.sum("count").over(window.orderBy(desc("level"))) / F.sum(
        "count"
    ).over(window)
    p_value = F.pow(2.0, -col("level") / _LEVELS_PER_BIT)
    tested_levels = level_counts.withColumn(
        "passes", p_value <= false_discovery_rate * rank_fraction
    )
    cutoffs = tested_levels.filter("passes").groupBy(*stratum_cols).agg(F.min("level"))
    return {(encoding, length): level for encoding, length, level in cutoffs.collect()}


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    carry: Sequence[str] = ID_COLUMNS,
    lengths: TokenLengths = TokenLengths(),
) -> DataFrame:
    """Find the ``secrets`` in each row's full ``text``: ``kind``, ``start`` and exclusive ``end``.

    Offsets are in code points. Spans are sorted by start, with ties in :data:`KNOWN_KINDS` order.
    Known kinds are always reported and may overlap. Each spans its full match, so an ``assign``
    starts at its keyword. A random token is reported as ``random_<encoding>`` unless other secrets
    cover it. Null and empty texts have no secrets, and duplicate rows are reported separately. The
    texts are read twice and never shuffled.
    """
    scan = partial(
        _find_spans, cutoffs=fit_cutoffs(docs, false_discovery_rate, lengths)
    )
    output_schema = "secrets array<struct<kind string, start int, end int>>"
    return map_texts(docs, _with_prefilter(scan, lengths, []), output_schema, carry)


def redact_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    mask: str = "[SECRET]",
    length_col: str | None = None,
    lengths: TokenLengths = TokenLengths(),
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, preserving all rows and columns.

    Only the value of an assignment is redacted, and overlapping secrets share one mask. If
    ``length_col`` exists, it is updated to the length of each redacted text. Rows without secrets,
    including those with null text, are unchanged.
    """
    cutoffs = fit_cutoffs(docs, false_discovery_rate, lengths)
    redact = _with_prefilter(
        partial(_redact_text, cutoffs=cutoffs, mask=mask), lengths, None
    )
    rows = map_texts(pack_rows(docs, "text"), redact, "redacted string", ["row"])
    redacted_row = col("row").withField("text", col("redacted"))
    if length_col in docs.columns:
        length = F.length("redacted").cast(docs.schema[length_col].dataType)
        redacted_row = redacted_row.withField(length_col, length)
    row = when(isnull("redacted"), col("row")).otherwise(redacted_row)
    return rows.select(row.alias("row")).select("row.*")
