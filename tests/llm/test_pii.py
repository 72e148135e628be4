"""Tests for PII detection and redaction. All addresses, numbers and accounts are synthetic."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from reviewmart.llm import pii
from reviewmart.llm.identifiers import find_mentions
from reviewmart.operators.frames import create_report_df
from tests.llm.support import CONFLICTING_COLUMN_NAMES, frame, random_text

TEXT_FRAGMENTS = [
    *"aZ._%+-@ ()\né٣",
    "0",
    "1",
    "25",
    "256",
    "007",
    "4111111111111111",
    "1.2.3.4",
    "+1 (555) 010",
    "b.co",
]


def reference_pii_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(match):
        weighted_digits = (
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(extract_digits(match)))
        )
        return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return sorted(
        (*m.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    )


@settings(deadline=None, database=None, max_examples=600)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_rules_match_reference_regexes(text):
    assert [
        mention for mention in find_mentions(text) if mention[2]
    ] == reference_pii_spans(text)


def test_scans_long_repetitive_input_in_linear_time():
    runs = (
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 100_000,
        "a." * 100_000,
        "0" * 9_000 + "1.2.3.4",
    )
    assert [kind for *_, kind in find_mentions(" @ ".join(runs)) if kind] == ["ip"]


def test_context_patterns_bootstrap_identifiers_in_two_steps_and_ignore_common_words(
    spark, monkeypatch
):
    monkeypatch.setattr(pii, "_PHRASES_PER_PASS", 8)
    texts = [f"Call me on +1 202 555 01{n:02}" for n in range(30)]
    texts += [f"Call me on 555-01{n:02}" for n in range(9)]
    texts += [f"Hotline: 555-01{n:02}" for n in range(9)] + [
        f"Hotline: +1 202 555 01{n:02}" for n in range(2)
    ]
    texts += [f"the 10.0.0.{n} {'the cat ' * 9}" for n in range(20)]
    texts += [f"member no AB{n}00000" for n in range(6)]
    expected_spans = {
        "😀 Hotline: 0800-123456": [(11, 22, "phone", False)],
        "we lost 555-0103 today": [(8, 16, "phone", False)],
        "the 999.1.1.1": [],
        "member no AB500000": [(10, 18, "account", False)],
        "+411111111117 a@b.co": [
            (0, 13, "phone", True),
            (1, 13, "card", True),
            (14, 20, "email", True),
        ],
        "1.2.3.4@b.co": [(0, 12, "email", True), (0, 7, "ip", True)],
    }
    seeds_df = create_report_df(
        spark,
        [("account", f"AB{n}00000") for n in range(5)],
        "kind string, value string",
    )
    result_rows = pii.find_personal_data(
        frame(spark, list(enumerate([*texts, *expected_spans]))), seeds_df
    ).collect()
    actual_spans = {
        row.text: [
            (span.start, span.end, span.kind, span.by_rule) for span in row.spans
        ]
        for row in result_rows
    }
    assert {text: actual_spans[text] for text in expected_spans} == expected_spans


def test_redaction_preserves_all_rows_and_columns(spark, as_on_a_cluster):
    long_text = random_text(60_000, 1)
    cases = [
        (1, "é a@b.co, +411111111117.", "é <EMAIL>, <PHONE>."),
        (1, "same id: 1.2.3.4", "same id: <IP>"),
        (None, f"{long_text} 4111 1111 1111 1111", f"{long_text} <CARD>"),
        (2, None, None),
        (3, "", ""),
        (4, "version 2.0 of 4111111111111112", "version 2.0 of 4111111111111112"),
    ] * 2
    docs_df = frame(spark, [case[:2] for case in cases])
    redacted_df = pii.redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert Counter(redacted_df.collect()) == Counter(
        (doc_id, text, *["extra"] * len(CONFLICTING_COLUMN_NAMES))
        for doc_id, _, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert pii.find_personal_data(frame(spark, [])).count() == 0
