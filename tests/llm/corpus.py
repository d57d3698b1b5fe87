"""Small synthetic corpora for tests."""

from __future__ import annotations

import hashlib
import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that collide with those the operators create.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "counts",
    "kept",
    "fingerprint",
    "ids",
    "score",
    "secrets",
    "redacted",
    "slot",
    "shard",
    "position",
    "salt",
    "peers",
    "_part",
    "_rank",
    "column_0",
    "a.b",
]


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate random lowercase words of a few syllables each; phrases almost never repeat."""
    rng = random.Random(seed)
    syllables = [
        "ba",
        "re",
        "mi",
        "to",
        "lu",
        "san",
        "del",
        "ko",
        "fé",
        "nor",
        "a",
        "ish",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_document(
    doc_id: int | None, text: str | None, lang="en", source="web"
) -> tuple:
    """Build a row for the documents table."""
    return doc_id, text, lang, source, text and len(text) or None


def make_edge_case_documents() -> list[tuple]:
    """Return typical documents plus nulls, blanks, duplicate rows, duplicate IDs and long texts."""
    return [
        *(
            make_document(doc_id, generate_text(doc_id), source=f"site{doc_id % 3}")
            for doc_id in range(24)
        ),
        make_document(30, None),
        make_document(31, ""),
        make_document(32, " \t\n\x0b\x0c\r "),
        make_document(33, "one"),
        make_document(34, generate_text(34), None, None),
        make_document(None, generate_text(35)),
        (None, None, None, None, None),
        make_document(36, generate_text(36)),
        make_document(36, generate_text(36)),
        make_document(37, generate_text(37)),
        make_document(37, generate_text(38)),
        make_document(-5, generate_text(3).upper()),
        make_document(40, generate_text(40, 40_000)),
        make_document(41, "x" * 3_000),
        make_document(
            2**63 - 1, f"İstanbul ΟΔΟΣ é 😀 中文\x00\x1c\x85 {generate_text(42)}"
        ),
    ]


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of the UTF-8 encoded text."""
    return hashlib.sha256(text.encode()).hexdigest()
