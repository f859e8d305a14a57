"""Tests for PII detection: rule-based base spans and the extra spans found by weak supervision.

All names, numbers, addresses and keys in this file are synthetic.
"""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.llm.pii.detection import find_personal_data, redact_spans
from daybook.llm.pii.label_model import estimate_reliabilities
from daybook.sources.datasets import read_dataset
from tests.llm.builders import (
    make_documents,
    preserves_conflicting_columns,
    uses_python_execution,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_base_spans(row):
    return [tuple(span)[:3] for span in row.spans if span.is_base]


def test_base_spans_match_reference_regexes(spark, sample_dir):
    rng = random.Random(0)
    parts = "a@b.c _ @ . . - + ( ) é 😀 0 7 25 255 256 0001 1.2.3.4 5550100".split()
    parts += ["4111111111111111"]
    parts += [
        " ",
        " ",
        "\n",
        "+1 (555) 555-0100",
        "4111 1111-1111 1111",
        "+30569309025904",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1_500)]
    texts += [
        row.text for row in read_dataset(spark, sample_dir, "documents").collect()
    ]
    rows = [*enumerate(texts), (None, None), (None, "a@b.c"), *[(1, "a@b.c_d@e.f")] * 2]
    pii_df = find_personal_data(make_documents(spark, rows))
    results = pii_df.collect()
    assert (
        len(results) == len(rows)
        and preserves_conflicting_columns(results)
        and not uses_python_execution(pii_df)
    )
    for row in results:
        assert get_base_spans(row) == reference_base_spans(row.text), row.text


def test_long_repeated_runs_do_not_overflow_or_hide_later_matches(spark):
    runs = [unit * 100_000 for unit in ("1", "1 ", "a", "1.", "+1", "Ab ")]
    runs += ["a@b" + ".c" * 50_000]
    texts = [f"{run}; x@y.org" for run in runs] + ["x@y.org " * 20_000]
    rows = find_personal_data(make_documents(spark, enumerate(texts))).collect()
    for row in rows:
        kind, start, end = get_base_spans(row)[-1]
        assert (kind, row.text[start:end]) == ("email", "x@y.org")
    assert [len(get_base_spans(row)) for row in sorted(rows)] == [
        1,
        1,
        1,
        25_001,
        1,
        1,
        2,
        20_000,
    ]


def test_weak_supervision_adds_spans_without_false_positives(spark):
    redacted = {
        "Write to ana.ruiz@example.com or Dr. Maria Garcia.": "Write to [EMAIL] or Dr. [NAME].",
        "call me at (555) 555-0123 today": "call me at [PHONE] today",
        'token = "0a1b2c3d4e5f6a7b8c9d0e1f2a3b4c5d"': 'token = "[SECRET]"',
        "she lives at 12 Maple Street, then": "she lives at [ADDRESS], then",
        "ssn: 219-09-9999": "ssn: [NATIONAL_ID]",
        "😀 ana [at] example [dot] org": "😀 [EMAIL]",
        "phone +30569309025904.": "phone [PHONE].",
    }
    clean = [
        "the General Public License",
        "order 4111111111111112",
        "version 300.1.2.3",
        None,
    ]
    expected = {**redacted, **{text: text for text in clean}}
    pii_df = find_personal_data(make_documents(spark, enumerate(expected)))
    assert (
        dict(
            pii_df.select("text", redact_spans(F.col("text"), F.col("spans"))).collect()
        )
        == expected
    )


def test_label_model_recovers_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(
        rng.random((40_000, 4)) < true_reliabilities, true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < 0.7
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(vote_patterns, counts) == pytest.approx(
        true_reliabilities, abs=0.02
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_documents(spark, [])).collect() == []
