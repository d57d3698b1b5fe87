"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic."""

import hmac
import ipaddress
import random
import re
import string

import pytest
from pyspark.sql.functions import lit, size

from furrow.llm.pii import PiiRules, find_pii, redact_pii
from furrow.llm.queries import pii_findings, read_table
from tests.comparison import rows
from tests.llm.corpus import sha256

TEXTS_SCHEMA = "doc_id long, text string"


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_card_number(text: str) -> bool:
    luhn_terms = (
        sum(divmod(n * (1 + i % 2), 10))
        for i, n in enumerate(extract_digits(text)[::-1])
    )
    return 13 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: max(map(float, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def detect_spans(
    frame, texts: list[str], rules: PiiRules = PiiRules()
) -> list[list[tuple]]:
    spans = dict(find_pii(frame(TEXTS_SCHEMA, enumerate(texts)), rules).collect())
    return [
        [(s.kind, t[s.start : s.end], s.score) for s in spans[n]]
        for n, t in enumerate(texts)
    ]


def test_findings_match_reference_regexes(spark, frame, sample_dir, tmp_path):
    fragments = [
        *"0123456789 .-+@()_a😀é\n\ufeff",
        "4111 1111 1111 1111",
        "10.0.0.255",
        "256.",
        "a@b.c",
        "+1 (555) 010-0199",
        "0" * 30,
        ".1",
        "order ",
        "version ",
        "x.y@",
        "e.org",
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += [None, *(row.text for row in read_table(spark, sample_dir).collect())]
    frame(TEXTS_SCHEMA, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    findings = pii_findings(spark, str(tmp_path)).collect()
    assert len(findings) == len(texts)
    for doc_id, *counts, digest, spans, _ in findings:
        text = texts[doc_id] or ""
        expected = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text)
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        serialized_spans = ",".join(sum(expected, []))
        assert (counts, digest) == (
            list(map(len, expected)),
            sha256(serialized_spans),
        ), text
        assert spans.startswith(serialized_spans)


def test_iban_requires_valid_check_digits(frame):
    ibans = [f"GB{check:02d} WEST 1234 5698 7654 32" for check in range(2, 99)]
    detected = detect_spans(frame, [f"to {iban} NOW" for iban in ibans])
    for iban, spans in zip(ibans, detected):
        rearranged = (iban[4:] + iban[:4]).replace(" ", "")
        is_valid = int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1
        assert [span[1] for span in spans if span[0] == "iban"] == [iban] * is_valid
    assert any(detected)


def test_national_ids_accept_exactly_one_checksum(frame):
    cases = [
        ("spanish_id", "DNI", "12345678", "Z", string.ascii_uppercase),
        ("spanish_id", "NIE", "Y-1234567-", "X", string.ascii_uppercase),
        ("german_tax_id", "Steuer-ID", "86 095 742 71", "9", string.digits),
        (
            "french_ssn",
            "",
            "2 69 05 49 588 157 ",
            97 - 2690549588157 % 97,
            range(10, 100),
        ),
        ("french_ssn", "", "180012B123456", 97 - 1800118123456 % 97, range(10, 100)),
    ]
    expected = {
        f"{keyword} {body}{checksum}.": [(kind, f"{body}{checksum}")]
        * (checksum == valid_checksum)
        for kind, keyword, body, valid_checksum, candidates in cases
        for checksum in [valid_checksum, *candidates]
    }
    expected |= dict.fromkeys(["12345678Z", "86095742719", "order 269054958815780"], [])
    for spans, expected_spans in zip(
        detect_spans(frame, list(expected)), expected.values()
    ):
        assert [span[:2] for span in spans if span[0] != "card"] == expected_spans


def test_ipv6_detection_matches_ipaddress_module(frame):
    def is_valid_ipv6(text: str) -> bool:
        try:
            ipaddress.IPv6Address(text)
        except ValueError:
            return False
        return True

    rng = random.Random(5)
    groups = [*[":0", ":db8", ":FE80"] * 4, ":12345", "::1", "::a", ":::2"]
    texts = [
        "2001" + "".join(rng.choices(groups, k=rng.randint(2, 9))) for _ in range(600)
    ]
    detected = detect_spans(frame, [f"from {text}: refused" for text in texts])
    assert detected == [
        [("ipv6", text, 0.55)] * is_valid_ipv6(text) for text in texts
    ] and any(detected)
    assert not any(
        detect_spans(
            frame, ["at 12:30:45", "a[1::2]", "std::bad::face", "a:" * 100_000]
        )
    )


def test_context_keywords_adjust_confidence_score(frame):
    cases = {
        "4111111111111111": [("card", "4111111111111111", 0.8)],
        "VISA 4111111111111111": [("card", "4111111111111111", 1.0)],
        "4111111111111111 is the order": [("card", "4111111111111111", 0.6)],
        "discard 4111111111111111 cardigans": [("card", "4111111111111111", 0.8)],
        "123-45-6789": [("ssn", "123-45-6789", 0.55)],
        "invoice 123-45-6789": [],
        "ssn 666-45-6789": [],
        "123456780": [],
        "routing 123456780": [("routing", "123456780", 0.6)],
        "routing 123456781": [],
        "TÉLÉPHONE: (030) 555-0199": [("local_phone", "(030) 555-0199", 0.6)],
        "tel" + " " * 37 + "555-0199": [("local_phone", "555-0199", 0.6)],
        "tel" + " " * 38 + "555-0199": [],
        "hotel" + " " * 37 + "555-0199": [],
    }
    assert detect_spans(frame, list(cases)) == list(cases.values())
    strict_spans = detect_spans(
        frame, ["version 1.2.3.4", "1.2.3.4"], PiiRules(threshold=0.75)
    )
    assert strict_spans == [[], [("ip", "1.2.3.4", 0.75)]]


def test_embedded_card_requires_luhn_checksum_and_context_keyword(frame):
    cases = {
        template.format(number): [number] * is_card_number(number)
        for template in ("card {} 12/27", "visa 2024 {}", "{} 0927 123 is the CVV")
        for body in ("4111 1111 1111 111", "5500-0000-0000-000", "3782 822463 1000")
        for number in (body + digit for digit in string.digits)
    }
    cases["cards 4111111111111111 5500000000000004"] = [
        "4111111111111111",
        "5500000000000004",
    ]
    cases |= dict.fromkeys(
        ["4111 1111 1111 1111 12", "card order 4111111111111111 12"], []
    )
    for spans, expected in zip(detect_spans(frame, list(cases)), cases.values()):
        assert [text for kind, text, _ in spans if kind == "embedded_card"] == expected


@pytest.mark.parametrize("key", [b"made-up key", b"long" * 40])
def test_pseudonyms_are_consistent_across_formatting_variants(frame, key):
    def pseudonymize(kind: str, value: str) -> str:
        return f"[{kind}:{hmac.digest(key, value.encode(), 'sha256').hex()[:16]}]"

    email = pseudonymize("EMAIL", "a-n@b.co")
    other_email = pseudonymize("EMAIL", "an@b.co")
    card = pseudonymize("CARD", "4111111111111111")
    cases = {
        "😀 A-N@b.co to an@b.co, a-n@B.CO": f"😀 {email} to {other_email}, {email}",
        "4111-1111-1111-1111 or 4111 1111 1111 1111 of a-n@b.co": f"{card} or {card} of {email}",
        "": "",
        None: None,
    }
    docs_df = frame(TEXTS_SCHEMA, enumerate(cases))
    assert rows(redact_pii(docs_df, key=key)) == list(enumerate(cases.values()))
    with pytest.raises(ValueError, match="secret key"):
        redact_pii(docs_df, key=b"")


def test_scales_to_long_inputs_and_many_matches(frame):
    texts = [
        "7" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
    ]
    detected = detect_spans(frame, [*texts, "é a@b.co " * 30_000])
    assert list(map(len, detected)) == [0, 0, 0, 1, 30_000]
    assert {text for _, text, _ in detected[-1]} == {"a@b.co"}


def test_redaction_merges_overlapping_spans(frame):
    cases = {
        "\ufeff😀 a@b.co\ufeff and 10.0.0.1.": "\ufeff😀 [EMAIL]\ufeff and [IP].",
        "x1.2.3.4y5.6.7.8z@b.co+1 555 010 0199!": "[EMAIL][PHONE]!",
        "nothing": "nothing",
        "": "",
        None: None,
    }
    assert rows(redact_pii(frame(TEXTS_SCHEMA, enumerate(cases)))) == list(
        enumerate(cases.values())
    )


def test_scans_edge_case_rows_without_python_udfs_or_shuffle(odd_docs, no_docs):
    findings_df = find_pii(odd_docs.withColumn("pii", lit(1)), carry=["doc_id", "pii"])
    assert rows(findings_df.select(size("pii"))) == [(0,)] * odd_docs.count()
    plan = findings_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
    assert rows(redact_pii(odd_docs)) == rows(odd_docs)
    assert find_pii(no_docs).count() == redact_pii(no_docs).count() == 0
