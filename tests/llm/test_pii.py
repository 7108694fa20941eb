"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from domuscope.llm.pii import find_personal_data, redact_personal_data, scan
from tests.llm.made_up import (
    collect_sorted_by_id,
    has_conflicting_columns,
    make_documents,
    make_edge_case_documents,
    text,
)


def extract_digits(value: str) -> list[int]:
    return list(map(int, re.findall("[0-9]", value)))


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit << i % 2, 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        % 10
        == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_pii_with_regex(content: str | None) -> list[tuple]:
    """Find email, IP, card and phone spans by running each regex over the full text."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, content or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


FUZZ_FRAGMENTS = [
    *"@.+- ()aZ0179é٣İ😀\n",
    "4111",
    "4111111111111111",
    "1.2",
    "255.",
    "256",
    "+1 555",
    "b.co",
    "0000000",
    "x@y.z",
]


@settings(max_examples=1_500, deadline=None)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=25))
def test_anchor_expansion_matches_regex_search(fragments):
    content = "".join(fragments)
    assert [
        span for span in scan(content) if span[0] in PATTERNS
    ] == find_pii_with_regex(content)


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (
            "😀 write to Jo.Doe+x@mail.example.com.",
            [("email", "Jo.Doe+x@mail.example.com")],
        ),
        ("10.0.0.1.20.0.0.2 and 300.1.2.3.4", [("ip", "10.0.0.1"), ("ip", "20.0.0.2")]),
        ("4111-1111-1111-1111, 4111 1111 1111 1112", [("card", "4111-1111-1111-1111")]),
        ("call +1 (202) 555-0100.", [("phone", "+1 (202) 555-0100")]),
        (
            "+1 (202) 555-0100 192.0.2.18",
            [("run_on_phone", "+1 (202) 555-0100"), ("ip", "192.0.2.18")],
        ),
        (
            "+12025550100 4111111111111111",
            [("run_on_phone", "+12025550100"), ("run_on_card", "4111111111111111")],
        ),
        ("card 4111 1111 1111 1111 12/29", [("run_on_card", "4111 1111 1111 1111")]),
        (
            "4111111111111112 12/29 in 1990 1991 1992 1993 1994, +12345678901234567890",
            [],
        ),
        (
            "ask jo [at] example [dot] org now",
            [("spelled_email", "jo [at] example [dot] org")],
        ),
        ("ask jo(at)example.org", [("spelled_email", "jo(at)example.org")]),
        ("from 2001:db8::8a2e:7334 at 12:30:45", [("ipv6", "2001:db8::8a2e:7334")]),
        ("ftp://jo:hunter2@host/a https://example.org/@jo", [("login", "jo:hunter2")]),
        ("Tel.: (030) 555 0100, hotel 1234567", [("local_phone", "(030) 555 0100")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 then",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("iban GB83WEST12345698765432", []),
        ("Account no. 12345678, account 2024", [("account", "12345678")]),
        ('API_KEY = "abcd1234efgh" but token: none', [("secret", "abcd1234efgh")]),
        ("Version 1.2.3 of 2024-01-15 costs 1,250.00 @ noon", []),
    ],
)
def test_detects_pii_with_exact_span_boundaries(content, expected):
    assert [
        (kind, content[start:end]) for kind, start, end in scan(content)
    ] == expected


@pytest.mark.parametrize(
    "unit",
    [
        "1",
        "1.",
        "1 ",
        "4111 ",
        "a@",
        "+1",
        "+1(",
        "a:",
        "://",
        "token=",
        "tel (",
        "a(at)",
    ],
)
def test_runs_in_linear_time_on_adversarial_input(unit):
    start_time = time.process_time()
    scan(unit * 100_000)
    assert time.process_time() - start_time < 10


def test_redaction_leaves_no_detectable_pii(spark):
    long_text = text(1, 50_000)
    texts = [
        "é jo@example.com, +12025550100@example.com or 10.0.0.1",
        f"{long_text} 10.0.0.1",
        None,
        "",
    ]
    redacted = redact_personal_data(make_documents(spark, texts))
    assert [row.text for row in collect_sorted_by_id(redacted)] == [
        "é <EMAIL>, <EMAIL> or <IP>",
        f"{long_text} <IP>",
        None,
        "",
    ]
    assert not any(row.personal_data for row in find_personal_data(redacted).collect())


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    rows = collect_sorted_by_id(
        find_personal_data(docs.withColumn("personal_data", docs.lang), ["email"])
    )
    assert [row.personal_data for row in rows] == [[]] * 9 and has_conflicting_columns(
        rows
    )
    assert find_personal_data(docs.limit(0)).count() == 0
