"""Test personal data (PII) detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import numpy as np
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, read_column
from tests.support import sort_rows, rows
from tierhouse.llm import jobs
from tierhouse.llm.personal_data.boosting import fit_trees
from tierhouse.llm.personal_data.candidates import (
    PREFILTER_PATTERN,
    find_strict_spans,
    generate_candidates,
)
from tierhouse.llm.personal_data.detector import (
    Detector,
    Finding,
    find_personal_data,
    redact,
    train_detector,
)
from tierhouse.llm.personal_data.examples import generate_synthetic_examples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text: str) -> list[tuple[int, int, str]]:
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(digits[0::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return {
            "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }.get(kind, True)

    return [
        (*m.span(), kind)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
        if is_valid(kind, m[0])
    ]


@pytest.fixture(scope="module")
def detector():
    return train_detector()


TEXT_FRAGMENTS = [
    *"a_@.+- ()0é٣",
    "b.c",
    "x@y.z",
    "1.2",
    "255.",
    "256",
    "0001",
    "+49 ",
    "4111 1111 ",
    "11111111",
    " at ",
    " dot ",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
@settings(max_examples=2000, deadline=None)
def test_strict_spans_match_reference_patterns(text):
    assert find_strict_spans(text) == reference_spans(text)
    assert re.search(PREFILTER_PATTERN, text) or not list(generate_candidates(text))


@pytest.mark.parametrize(
    "text",
    ["a at b.c", "sam AT example [dot] org", "é at ü(dot)de", "a at b dot c", "a:b:c"],
)
def test_prefilter_matches_candidates_without_digits_or_at_signs(text):
    assert (
        list(generate_candidates(text))
        and pc.match_substring_regex(text, PREFILTER_PATTERN).as_py()
    )


def test_boosted_trees_learn_feature_interactions():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = features[:, 0] * features[:, 1] > 0
    trees = fit_trees(features[:2000], labels[:2000].astype(float), trees=30)
    assert np.mean((trees.margins(features[2000:]) > 0) == labels[2000:]) > 0.95


def test_detector_has_high_precision_and_beats_strict_rule_recall_on_held_out_examples(
    detector,
):
    expected, predicted, strict = set(), set(), set()
    for text, spans in generate_synthetic_examples(1000, seed=1):
        expected |= {(text, *span) for span in spans}
        predicted |= {
            (text, finding.start, finding.end, finding.kind)
            for finding in detector.find(text)
            if not finding.is_certain
        }
        strict |= {(text, *span) for span in find_strict_spans(text)}
    assert len(predicted & expected) > 0.95 * len(predicted)
    assert (
        len((predicted | strict) & expected)
        > 0.9 * len(expected)
        > 2 * len(strict & expected)
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Ring us on (415) 555-0132 after noon.", "Ring us on [PHONE] after noon."),
        ("Ask sam [at] example [dot] org or josé@example.es", "Ask [EMAIL] or [EMAIL]"),
        ("Their SSN is 219-09-9999.", "Their SSN is [SSN]."),
        ("Pay into GB82 WEST 1234 5698 7654 32 today", "Pay into [IBAN] today"),
        ("The host 2001:db8::8a2e:7334 answered", "The host [IP] answered"),
        ("card 4111 1111 1111 1111 12/29", "card [CARD] 12/29"),
        (
            "my visa card 4111111111111112 was refused",
            "my visa card [CARD] was refused",
        ),
        ("it reads 4111 1111 1111 1112 on the front", "it reads [CARD] on the front"),
        ("the counter stood at 4111111111111112 by then", None),
        ("write to 10.0.0.1@example.org", "write to [EMAIL]"),
        (
            "Order no. 402-881-2210 shipped at 2024-06-30 12:30:45; pi is 3.141592653589793, 3 apples @ 1.20",
            None,
        ),
    ],
)
def test_redacts_handwritten_examples(detector, text, expected):
    assert redact(text, detector.find(text)) == (expected or text)


def test_ignores_bare_long_numbers_that_fail_luhn_check(detector):
    numbers = map(str, np.random.default_rng(0).integers(10**15, 10**16, 300))
    texts = [
        f"{generate_text(n, 12)} {number} {generate_text(-n, 12)}"
        for n, number in enumerate(numbers)
    ]
    assert [
        text for text in texts if detector.find(text) and not reference_spans(text)
    ] == []


@pytest.mark.parametrize("unit", ["a", "1", "a.", "+1(", "@", ":"])
def test_runtime_is_linear_on_adversarial_input(detector, unit):
    start_time = time.process_time()
    detector.find(unit * 200_000 + "@ 1.2.3")
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows_and_empty_input(spark, no_docs, detector):
    pii_row = (20, "😀 " + "x " * 100_000 + "a@b.org")
    actual_df = find_personal_data(
        documents(spark, [*EDGE_CASE_ROWS, pii_row]), detector
    )
    expected = [
        (
            20,
            [("email", 200_002, 200_009, 1, True)],
            pii_row[1].replace("a@b.org", "[EMAIL]"),
        )
    ]
    assert rows(actual_df) == sort_rows(
        expected + [(doc_id, [], text or "") for doc_id, text in EDGE_CASE_ROWS]
    )
    assert rows(find_personal_data(no_docs, detector)) == []


def test_training_rejects_too_few_examples():
    with pytest.raises(ValueError, match="too few"):
        train_detector([("nothing to see", [])])


def test_job_counts_and_hashes_strict_spans(spark, medium_dir):
    texts = read_column(medium_dir, "documents", "text")
    actual = jobs.personal_data_spans(spark, medium_dir).collect()
    assert len(actual) == len(texts)
    for row in actual:
        spans = sorted(reference_spans(texts[row.doc_id]), key=lambda span: span[0])
        serialized_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert row[1:5] == tuple(
            sum(span[2] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_overlapping_candidates_prefer_highest_score_then_earliest_then_longest(
    monkeypatch,
):
    spans = [
        (4, 8, 1.0),
        (10, 14, 0.6),
        (13, 16, 0.9),
        (22, 29, 0.7),
        (20, 23, 0.7),
        (30, 32, 0.8),
        (30, 35, 0.8),
    ]
    monkeypatch.setattr(
        Detector,
        "_accepted",
        lambda *_: [Finding("phone", *span, False) for span in spans],
    )
    findings = Detector(None, 1, 0, {}).find("a@b.cd".ljust(40))
    assert [finding[:3] for finding in findings] == [
        ("email", 0, 6),
        ("phone", 13, 16),
        ("phone", 20, 23),
        ("phone", 30, 35),
    ]
