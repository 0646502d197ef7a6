"""Tests for PII detection and masking. All addresses and numbers are synthetic or published examples."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.llm.frames import create_local_dataframe
from tallymart.llm.pii import detect_pii, mask_pii, find_pii_spans
from tests.llm.corpus import documents
from tests.support.frames import row_multiset

CARD_NUMBER = "4111 1111 1111 1111"


def reference_base_spans(text):
    def extract_digits(candidate):
        return [int(char) for char in candidate if char.isdigit()]

    def is_valid_card(candidate):
        luhn_terms = (
            digit * (1 + position % 2)
            for position, digit in enumerate(extract_digits(candidate)[::-1])
        )
        return (
            16 <= len(extract_digits(candidate)) <= 19
            and sum(t // 10 + t % 10 for t in luhn_terms) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.-+ (1😀", "b.c", "x@y.z", "1.2.3", "256", "0000", CARD_NUMBER]
        )
    )
)
def test_base_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    base_spans = [span[:3] for span in find_pii_spans(text, 0.5) if span.is_base]
    assert base_spans == reference_base_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "to DE89 3704 0044 0532 0130 00 now",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        ("to BE68 5390 0754 7034 ASAP", [("iban", "BE68 5390 0754 7034")]),
        ("to GB82WEST12345698765432.", [("iban", "GB82WEST12345698765432")]),
        ("to GB83WEST12345698765432.", []),
        ("my card 378282246310005", [("other_card", "378282246310005")]),
        ("my card 378282246310006", []),
        ("we counted 378282246310005", []),
        (f"visa {CARD_NUMBER} 1229", [("other_card", CARD_NUMBER)]),
        (f"visa {CARD_NUMBER}", [("card", CARD_NUMBER)]),
        (f"{CARD_NUMBER} 12/29", [("run_on_card", CARD_NUMBER)]),
        (f"10.0.0.1 {CARD_NUMBER}", [("ip", "10.0.0.1"), ("run_on_card", CARD_NUMBER)]),
        ("4111111111111112 4111111111111111", [("run_on_card", "4111111111111111")]),
        (f"invoice {CARD_NUMBER} 12/29", []),
        (f"(1999 {CARD_NUMBER} and {CARD_NUMBER} 2000.", []),
        (
            "+1 202 555-0143 192.0.2.1",
            [("ip", "192.0.2.1"), ("run_on_phone", "+1 202 555-0143")],
        ),
        ("+1 (202) 555-0143 20500", [("run_on_phone", "+1 (202) 555-0143")]),
        ("+12025550143202555", []),
        ("SSN: 078-05-1120", [("ssn", "078-05-1120")]),
        ("SSN: 000-05-1120", []),
        ("social club order 078-05-1120", []),
        ("insurance no. 046 454 286", [("sin", "046 454 286")]),
        ("call (202) 555-0143", [("local_phone", "(202) 555-0143")]),
        ("call +1 (202) 555-0143", [("phone", "+1 (202) 555-0143")]),
        ("from 2001:db8::8a2e:7334 at 12:30:45", [("ipv6", "2001:db8::8a2e:7334")]),
    ],
)
def test_filters_candidates_by_checksum_and_context(text, expected):
    assert [
        (span.kind, text[span.start : span.end]) for span in find_pii_spans(text, 0.5)
    ] == expected


def test_context_adjusts_score_without_dropping_base_spans():
    low, neutral, high = (
        find_pii_spans(f"{word} 10.0.0.1", 0.99)[0] for word in ("version", "a", "host")
    )
    assert low.score < neutral.score < high.score


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "+1(", "a@", "@a.", "ab:", "DE89 "]
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    assert find_pii_spans(unit * 100_000 + "\nann@example.org", 0.5)[-1].kind in (
        "email",
        "ip",
    )
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    texts = [
        None,
        "",
        "plain",
        "😀 ann@10.0.0.1 x",
        "😀 ann@10.0.0.1 x",
        "x " * 10**6 + CARD_NUMBER,
    ]
    docs_df = create_local_dataframe(
        spark, "doc_id long, text string, spans int", [(None, t, 1) for t in texts]
    )
    detected_spans = [
        [span[:3] for span in row.spans] for row in detect_pii(docs_df).collect()
    ]
    overlapping_spans = [("email", 2, 14), ("ip", 6, 14)]
    assert detected_spans == [
        [],
        [],
        [],
        overlapping_spans,
        overlapping_spans,
        [("card", 2_000_000, 2_000_019)],
    ]
    assert row_multiset(mask_pii(docs_df), "text", "spans") == {
        (None, 1): 1,
        ("", 1): 1,
        ("plain", 1): 1,
        ("😀 [EMAIL] x", 1): 2,
        ("x " * 10**6 + "[CARD]", 1): 1,
    }


def test_handles_empty_input(spark):
    assert detect_pii(mask_pii(documents(spark, []))).collect() == []
