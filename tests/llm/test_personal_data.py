"""Test known PII formats against reference regular expressions, and check context-based identifier discovery.

All addresses, numbers and identifiers here are synthetic test data.
"""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwear.llm.mentions import find_mentions, find_known_spans
from fleetwear.llm.personal_data import find_personal_data
from fleetwear.sources.tables import create_local_dataframe
from tests.llm.corpus import to_multiset, documents, edge_case_rows

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + position % 2))
            for position, digit in enumerate(reversed(digits))
        )
        return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = (
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


def detect_identifiers(spark, texts: list[str], **options) -> set[str]:
    rows = find_personal_data(
        documents(spark, enumerate(texts)), **options
    ).documents.collect()
    return {
        texts[row.doc_id][start:end]
        for row in rows
        for kind, start, end in row.spans
        if kind == "identifier"
    }


TEXT_FRAGMENTS = [
    *"@.+- (é٣😀_a07",
    "a.b",
    "@c.d",
    "255.",
    "0255.",
    "256",
    "1.2.3.4",
    "4111 1111-1111 1111",
    "+1 (555) 010",
]


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_known_format_spans_match_reference_regexes(text):
    assert list(find_known_spans(text)) == reference_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "a@", "+1", "1."])
def test_long_run_of_partial_matches_is_scanned_in_linear_time(unit):
    assert (
        find_mentions(unit * 100_000 + " x@example.com")[0].instance == "x@example.com"
    )


def test_bootstrapping_from_seeds_discovers_new_identifiers_and_patterns(spark):
    accounts = [f"AC-{i}X77" for i in range(16)]
    texts = [f"😀 You can reach user{i}@example.com today." for i in range(60)]
    texts += [f"😀 You can reach {account} today." for account in accounts]
    texts += [f"Customer number: {account}" for account in [*accounts, "ZZ/9000/1"]]
    texts += ["Forwarded by AC-3X77.", "You can reach nobody today."]
    texts += [
        f"In the season {year}-{year + 1} we won." for year in range(1990, 2020)
    ] + ["the season 10.0.0.1 we won"]
    assert detect_identifiers(spark, texts, rounds=1) == set(accounts)
    assert detect_identifiers(spark, texts) == {*accounts, "ZZ/9000/1"}


def test_uses_provided_seeds_and_ignores_duplicate_seed_mentions(spark):
    texts = (
        [f"badge B-100{i}" for i in range(6)]
        + ["ticket a@example.com"] * 50
        + ["ticket T-12345"]
    )
    seeds = create_local_dataframe(
        spark, [(f"B-100{i}",) for i in range(5)] + [(None,)], "instance string"
    )
    assert detect_identifiers(spark, texts, seeds=seeds) == {
        f"B-100{i}" for i in range(6)
    }


def test_detects_known_format_spans_in_edge_case_rows(spark, as_if_large):
    text = "é +44 20 7946 0000, 4111-1111-1111-1111 or 4111-1111-1111-1112, 1.2.3.4@example.org, 1.2.3.999"
    rows = edge_case_rows() + [(1, text), (1, text), (None, text)]
    actual = find_personal_data(documents(spark, rows)).documents.collect()
    assert to_multiset(
        (row.doc_id, *map(tuple, row.spans)) for row in actual
    ) == to_multiset((n, *reference_spans(t)) for n, t in rows)


def test_spans_map_to_correct_documents_across_batch_slices(spark):
    rows = list(
        enumerate(
            [
                "a@example.com",
                "filler " * 400_000,
                "write to b@example.com",
                "none",
                "at 10.0.0.1",
            ]
        )
    )
    actual = find_personal_data(
        documents(spark, rows).repartition(1)
    ).documents.collect()
    assert {row.doc_id: row.spans for row in actual} == {
        doc_id: reference_spans(text) for doc_id, text in rows
    }


def test_empty_input_returns_no_findings(spark):
    findings = find_personal_data(documents(spark, []))
    assert findings.documents.collect() == findings.patterns.collect() == []
