"""Detect and redact personally identifiable information (PII).

For each kind of PII, a regex finds candidate spans, a validator such as the Luhn or mod-97 checksum
filters them, and nearby context words adjust their score. Ambiguous formats, such as nine digits,
have a base score below the threshold and are reported only with a supporting context word.

Only built-in DataFrame functions are used. The patterns avoid backtracking and match only from the
start of a run, so they take linear time and constant stack space on any input.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    flatten,
    forall,
    greatest,
    isnotnull,
    least,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    replace,
    reverse,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from furrow.llm.columns import (
    ID_COLUMNS,
    TextSlicer,
    let,
    pack_rows,
    running_totals,
    array_sum,
    passthrough_columns,
    sanitize_text,
    with_text_slicer,
)

_SPANS_SCHEMA = "array<struct<kind string, start long, end long, score double>>"
# Check letters for Spanish ID numbers, indexed by the number mod 23.
_SPANISH_CHECK_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")


def _has_digits(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: regexp_count(value, lit("[0-9]")).between(
        min_digits, max_digits
    )


def passes_luhn(value: Column) -> Column:
    """Validate the Luhn checksum: double every second digit from the right; sum mod 10 is 0."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = 2 * digit - when(digit > 4, 9).otherwise(0)
        return when(index % 2 == 1, doubled).otherwise(digit)

    return array_sum(transform(reverse(_extract_digits(value)), weight_digit)) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Validate the ISO 13616 checksum: an IBAN rotated left by four characters is 1 mod 97."""
    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    chars = regexp_extract_all(rotated, lit("[0-9A-Z]"), 0)
    numbers = transform(chars, lambda char: conv(char, 36, 10).cast("int"))

    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    return aggregate(numbers, lit(0), update_remainder) == 1


def passes_mod_11_10(value: Column) -> Column:
    """Validate the ISO 7064 MOD 11,10 checksum used by German tax IDs."""

    def update_product(product: Column, digit: Column) -> Column:
        return 2 * ((product + digit + 9) % 10 + 1) % 11

    return aggregate(_extract_digits(value), lit(10), update_product) == 2


def _passes_spanish_id_check(value: Column) -> Column:
    """Validate the mod-23 check letter of a DNI or NIE. A leading X, Y or Z maps to 0, 1 or 2."""
    number = left(translate(value, "XYZ-", "012"), lit(8)).cast("int")
    return substr(lit(_SPANISH_CHECK_LETTERS), number % 23 + 1, lit(1)) == right(
        value, lit(1)
    )


def _passes_french_nir_check(value: Column) -> Column:
    """Validate the mod-97 check digits of a French NIR. Corsica's 2A and 2B map to 19 and 18."""
    digits = replace(value, lit(" "))
    for department, number in ("2A", "19"), ("2B", "18"):
        digits = replace(digits, lit(department), lit(number))
    body = left(digits, lit(13)).cast("long")
    key = right(digits, lit(2)).cast("long")
    return key == 97 - body % 97


def _is_card_number(value: Column) -> Column:
    return _has_digits(13, 19)(value) & passes_luhn(value)


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_ipv6_address(value: Column) -> Column:
    """Require eight groups, or three to seven with one ``::``. Shorter matches are usually code."""
    groups, double_colons = (
        regexp_count(value, lit(pattern)) for pattern in ("[^:]+", "::")
    )
    is_complete = when(double_colons == 0, groups == 8).otherwise(
        (double_colons == 1) & groups.between(3, 7)
    )
    return is_complete & ~value.rlike("[^:]{5}")


def _is_routing_number(value: Column) -> Column:
    weighted = transform(
        _extract_digits(value), lambda digit, index: digit * lit([3, 7, 1])[index % 3]
    )
    return (array_sum(weighted) % 10 == 0) & (value != "0" * 9)


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike(r"^(?:000|666|9)|-00-|-0000\z")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII, with the base ``score`` of a validated match.

    ``pattern`` must not match the empty string, and runs only on texts that match the prefilter
    regex ``sign``. Context words in ``supports`` raise the score, and those in ``doubts`` lower it.
    """

    kind: str
    pattern: str
    score: float
    confirms: Callable[[Column], Column] | None = None
    supports: Sequence[str] = ()
    doubts: Sequence[str] = ()
    sign: str = "[0-9]"


# Country codes by IBAN length, per ISO 13616.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_LENGTHS.items()
)
# Card numbers with known issuer prefixes: 16 digits grouped 4-4-4-4, or 15 digits grouped 4-6-5.
_CARD_NUMBER_PATTERN = (
    "(?:(?:2[2-7]|35|[4-6][0-9])[0-9]{2}(?:[ -]?[0-9]{4}){3}"
    "|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})"
)
_CARD_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "karte",
    "mastercard",
    "tarjeta",
    "visa",
)
_HOST_WORDS = ("address", "client", "host", "ip", "login")
_PHONE_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)
_SERIAL_WORDS = ("invoice", "isbn", "order", "serial", "sku", "tracking")


def _with_boundaries(pattern: str) -> str:
    """Add lookarounds so the pattern cannot match inside a longer word, number or code."""
    return rf"(?<![0-9A-Za-z+])(?<![0-9][ .-])(?:{pattern})(?![0-9A-Za-z]|[.-][0-9])"


# These four base scores stay above the default threshold even after a context penalty.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        supports=("contact", "correo", "courriel", "email", "mail"),
        sign="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.75,
        _is_ipv4_address,
        supports=_HOST_WORDS,
        doubts=("build", "release", "section", "version"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        0.8,
        _is_card_number,
        _CARD_WORDS,
        _SERIAL_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        _has_digits(9, 15),
        _PHONE_WORDS,
        _SERIAL_WORDS,
    ),
)
RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    # Catch cards next to an expiry date or other number, where the full digit run fails validation.
    Recognizer(
        "embedded_card",
        f"(?=[2-6])(?<![0-9])(?:(?<=[0-9] ){_CARD_NUMBER_PATTERN}(?![0-9])|{_CARD_NUMBER_PATTERN}(?= [0-9]))",
        0.35,
        passes_luhn,
        supports=(*_CARD_WORDS, "cards", "cvc", "cvv", "expires", "expiry"),
        doubts=_SERIAL_WORDS,
    ),
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?<![0-9A-Za-z])(?:{_IBAN_PATTERN})(?![0-9A-Za-z])",
        0.9,
        passes_mod_97,
        supports=("account", "bank", "compte", "cuenta", "iban", "konto"),
    ),
    Recognizer(
        "ssn",
        _with_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        0.55,
        _is_valid_ssn,
        supports=("social security", "ssn", "taxpayer"),
        doubts=_SERIAL_WORDS,
    ),
    Recognizer(
        "routing",
        _with_boundaries("[0-9]{9}"),
        0.3,
        _is_routing_number,
        supports=("aba", "bank", "routing", "wire"),
        doubts=_SERIAL_WORDS,
    ),
    Recognizer(
        "local_phone",
        _with_boundaries(r"(?:\([0-9]{2,5}\) ?)?[0-9](?:[ .-]?[0-9]){6,}+"),
        0.3,
        _has_digits(7, 12),
        _PHONE_WORDS,
        _SERIAL_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<!\w|[0-9A-Fa-f:]:)[0-9A-Fa-f]++(?:::?[0-9A-Fa-f]++){2,}+(?!\w|::)",
        0.55,
        _is_ipv6_address,
        supports=_HOST_WORDS,
        doubts=("checksum", "fingerprint", "serial"),
        sign=":[0-9A-Fa-f]{0,4}:",
    ),
    Recognizer(
        "spanish_id",
        _with_boundaries("(?:[0-9]|[XYZ]-?)[0-9]{7}-?[A-Z]"),
        0.4,
        _passes_spanish_id_check,
        supports=("dni", "documento", "identidad", "nie", "nif"),
        doubts=_SERIAL_WORDS,
    ),
    Recognizer(
        "french_ssn",
        _with_boundaries(
            "[12](?: ?[0-9]{2}){2} ?(?:[0-9]{2}|2[AB])(?: ?[0-9]{3}){2} ?[0-9]{2}"
        ),
        0.55,
        _passes_french_nir_check,
        supports=("insee", "nir", "sécurité sociale", "vitale"),
        doubts=_SERIAL_WORDS,
    ),
    Recognizer(
        "german_tax_id",
        _with_boundaries("[1-9][0-9](?: ?[0-9]{3}){3}"),
        0.3,
        passes_mod_11_10,
        supports=(
            "identifikationsnummer",
            "idnr",
            "steuer",
            "steueridentifikationsnummer",
        ),
        doubts=_SERIAL_WORDS,
    ),
)


@dataclass(frozen=True)
class PiiRules:
    """PII settings: recognizers, context scoring within ``reach`` characters, and minimum score."""

    recognizers: Sequence[Recognizer] = RECOGNIZERS
    reach: int = 40
    support: float = 0.3
    doubt: float = 0.2
    threshold: float = 0.5


def _score_with_context(
    recognizer: Recognizer, rules: PiiRules, before: Column, after: Column
) -> Column:
    """Score a match using the ``rules.reach + 1`` characters of context on each side."""
    score = lit(recognizer.score)
    for words, adjustment in (recognizer.supports, rules.support), (
        recognizer.doubts,
        -rules.doubt,
    ):
        if words:
            pattern = (
                rf"(?iu)(?<=\P{{L}})(?:{'|'.join(map(re.escape, words))})(?=\P{{L}})"
            )
            score += when(
                concat(before, lit("\n"), after).rlike(pattern), adjustment
            ).otherwise(0)
    return F.round(greatest(least(score, lit(1.0)), lit(0.0)), 6)


def _recognize(text: Column, recognizer: Recognizer, rules: PiiRules) -> Column:
    """Find one recognizer's spans, deriving offsets from cumulative match and gap lengths."""
    validator = recognizer.confirms or isnotnull

    def score_matches(matches: Column, ends: Column, slicer: TextSlicer) -> Column:
        def build_span(match: Column, index: Column) -> Column:
            start = ends[index + 1] - F.length(match)
            end = ends[index + 1]
            context = slicer(start - rules.reach, start + 1), slicer(
                end + 1, end + rules.reach + 2
            )
            score = _score_with_context(recognizer, rules, *context)
            return when(
                validator(match), struct(lit(recognizer.kind), start, end, score)
            )

        spans = transform(matches, build_span).cast(_SPANS_SCHEMA)
        return F.filter(spans, lambda span: span["score"] >= rules.threshold)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, recognizer.pattern), 1, size(matches))
        ends = running_totals(
            zip_with(gaps, matches, lambda a, b: F.length(a) + F.length(b))
        )
        # Pad the text so context words at either end still match as whole words.
        padded = concat(lit(" "), text, lit(" "))
        spans = let(
            ends,
            lambda ends: with_text_slicer(
                padded, lambda slicer: score_matches(matches, ends, slicer)
            ),
        )
        return when(size(matches) > 0, spans)

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), locate_matches)


def pii_spans(text: Column, rules: PiiRules = PiiRules()) -> Column:
    """Return the PII spans in a text column, as described in :func:`find_pii`."""
    prefilters = list(
        dict.fromkeys(recognizer.sign for recognizer in rules.recognizers)
    )

    def run_recognizers(text: Column, prefilter_hits: Column) -> Column:
        spans_by_kind = (
            when(
                prefilter_hits[prefilters.index(recognizer.sign)],
                _recognize(text, recognizer, rules),
            )
            for recognizer in rules.recognizers
        )
        return flatten(F.filter(array(*spans_by_kind), isnotnull))

    def scan_text(text: Column) -> Column:
        return let(
            array(*map(text.rlike, prefilters)),
            lambda hits: run_recognizers(text, hits),
        )

    return let(sanitize_text(text), scan_text)


def find_pii(
    docs: DataFrame, rules: PiiRules = PiiRules(), carry: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Return the ``pii`` spans (``kind``, ``start``, ``end``, ``score``) in each row's ``text``.

    Offsets are in code points, and the end is exclusive. Spans are ordered by recognizer and then
    by start. Spans of one kind are leftmost matches and never overlap, but different kinds may. A
    match that fails validation is dropped without retrying its substrings. The score threshold is
    inclusive.

    Null and empty texts have no spans, long texts are not truncated, and rows are not deduplicated.
    Runs in a single pass with no shuffle.
    """
    return docs.select(
        *passthrough_columns(carry, ["pii"]), pii_spans(col("text"), rules).alias("pii")
    )


def _pseudonymize(value: Column, key: bytes) -> Column:
    """Return 64 bits of a value's HMAC-SHA256 (RFC 2104), ignoring case and digit grouping."""
    normalized = when(value.contains("@"), value).otherwise(
        translate(value, " ()-", "")
    )
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    digest = unhex(sha2(concat(inner_key, lower(normalized).cast("binary")), 256))
    return left(sha2(concat(outer_key, digest), 256), lit(16))


def _mask_spans(text: Column, spans: Column, key: bytes | None) -> Column:
    """Replace spans with masks. Overlapping spans share a mask named after the first one's kind."""

    def build_masked_text(
        sorted_spans: Column, ends: Column, slicer: TextSlicer
    ) -> Column:
        # With starts and ends sorted separately, a new mask begins once all earlier spans end.
        def build_segment(span: Column, index: Column) -> Column:
            suffix = (
                [lit(":"), _pseudonymize(slicer(span["start"], span["end"]), key)]
                if key
                else []
            )
            mask = concat(lit("["), upper(span["kind"]), *suffix, lit("]"))
            gap = ends[index], span["start"]
            return when(gap[0] <= gap[1], concat(slicer(*gap), mask))

        trailing_text = slicer(element_at(ends, -1), F.length(text))
        return concat_ws("", transform(sorted_spans, build_segment), trailing_text)

    def with_sort_key(span: Column, index: Column) -> Column:
        start, *other_fields = (
            span[name].alias(name) for name in ("start", "end", "kind")
        )
        return struct(start, index, *other_fields)

    sorted_spans = sort_array(transform(spans, with_sort_key))
    ends = sort_array(array_append(spans["end"], lit(0).cast("long")))
    return let(
        ends,
        lambda ends: with_text_slicer(
            text, lambda slicer: build_masked_text(sorted_spans, ends, slicer)
        ),
    )


def redact_pii(
    docs: DataFrame, rules: PiiRules = PiiRules(), key: bytes | None = None
) -> DataFrame:
    """Replace PII in ``text`` with masks like ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans share one mask. Rows without PII, including null texts, are unchanged.

    With a ``key``, each mask includes a pseudonym, as in ``[EMAIL:<16 hex digits>]``. Pseudonyms
    are deterministic across the corpus and need no lookup table. The key can be recovered from
    the query plan, so treat the application's logs as being as sensitive as the key.
    """
    if key == b"":
        raise ValueError(
            "without a secret key, anyone could test guesses against the pseudonyms"
        )

    def redact(spans: Column) -> Column:
        return when(
            size(spans) > 0, _mask_spans(sanitize_text(), spans, key)
        ).otherwise(col("text"))

    packed_df = pack_rows(
        docs, let(pii_spans(col("text"), rules), redact).alias("text")
    )
    return packed_df.select(
        *(c if c == "text" else col("row")[c].alias(c) for c in docs.columns)
    )
