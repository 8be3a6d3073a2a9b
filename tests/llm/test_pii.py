"""All names, addresses and numbers in these tests are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablepulse.llm.pii import (
    estimate_reliabilities,
    find_personal_data,
    redact_personal_data,
)
from tablepulse.sources.datasets import read_table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_undetected_cards(spans, text):
    """Return spans for card numbers without separators that no existing span covers."""
    card_spans = [
        match.span()
        for match in re.finditer("[0-9]{13,}", text or "")
        if RULES["card"][1](match[0])
    ]
    return [
        ("bankcard", *card)
        for card in card_spans
        if not any(start <= card[0] and card[1] <= end for _, start, end in spans)
    ]


def test_base_spans_match_reference_regexes_on_random_text(spark):
    rng = random.Random(1)
    parts = [
        *"@@..--+_ (😀é\x01\n",
        "a",
        "b.c",
        "x@y.z",
        "1",
        "25",
        "256",
        "00000000007",
        "1.2.3",
    ]
    parts += ["4111 1111 1111 1111", "+49 30"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(1500)]
    actual = collect_sorted_rows(find_personal_data(documents(spark, enumerate(texts))))
    expected = [*map(base_spans, texts)]
    assert {span[0] for spans in expected for span in spans} == set(RULES)
    assert [
        [span[:3] for span in spans if span.base] for _, spans in actual
    ] == expected


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(2)
    true_reliabilities = np.array([0.97, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random((60_000, 1)) < 0.35, 1, -1)
    votes = np.where(
        rng.random((60_000, 4)) < true_reliabilities, true_labels, -true_labels
    ) * (rng.random((60_000, 4)) < 0.7)
    patterns, pattern_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    reliabilities, probabilities = estimate_reliabilities(patterns, counts)
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.02)
    assert (
        (probabilities[pattern_indices] > 0.5) == (true_labels[:, 0] > 0)
    ).mean() > ((votes.sum(axis=1) > 0) == (true_labels[:, 0] > 0)).mean()


def test_redacts_classifier_spans_and_preserves_non_pii_text(spark):
    redactions = {
        "😀 Dear Maria Example, call (555) 010-0199.": "😀 Dear [NAME], call [TELEPHONE].",
        "SSN: 078-05-1120, IBAN DE89 3704 0044 0532 0130 00 end": "SSN: [SSN], IBAN [IBAN] end",
        "She lives at 12 Sample Street. Mail jo [at] example [dot] org": "She lives at [ADDRESS]. Mail [MAILBOX]",
        "a@example.com 203.0.113.9, +1 (555) 010-0199": "[EMAIL] [IP], [PHONE]",
        "x 4111111111111111@example.com y": "x [EMAIL] y",
    }
    non_pii_texts = [
        "The General Public License, Version 2.0.",
        "order 4111 1111 1111 1112",
        "ISBN 978-3161-484",
        "",
        None,
    ]
    texts = [*redactions, *non_pii_texts]
    source_df = documents(spark, enumerate(texts)).withColumn(
        "n_chars", F.lit(-1).cast("bigint")
    )
    redacted_df = redact_personal_data(source_df, length_col="n_chars")
    assert redacted_df.dtypes == source_df.dtypes
    assert [
        row[1:]
        for row in collect_sorted_rows(
            redacted_df, "doc_id", "text", "n_chars", "masked"
        )
    ] == [
        *((text, len(text), "own masked") for text in redactions.values()),
        *((text, -1, "own masked") for text in non_pii_texts),
    ]


def test_redacts_adjacent_numbers_separately(spark):
    redactions = {
        "a 4111111111111111 5500000000000004 b": "a [BANKCARD] [BANKCARD] b",
        "4111 1111 1111 1111 5500-0000-0000-0004": "[BANKCARD] [BANKCARD]",
        "3782 822463 10005 12 2031": "[BANKCARD] 12 2031",
        "203.0.113.9 9999999999999995": "[IP] [BANKCARD]",
        "+1 (555) 010-0199 203.0.113.9": "[TELEPHONE] [IP]",
        "+15550100199. 4111111111111111": "[TELEPHONE]. [CARD]",
    }
    years = " ".join(map(str, range(1900, 2100)))
    redacted_df = redact_personal_data(
        documents(spark, enumerate([*redactions, years]))
    )
    assert [text for _, text in collect_sorted_rows(redacted_df, "doc_id", "text")] == [
        *redactions.values(),
        years,
    ]


def test_base_span_is_not_duplicated_under_another_kind(spark):
    [(_, spans)] = find_personal_data(
        documents(spark, [(1, "4111111111111111 or +1 (555) 010-0199")])
    ).collect()
    assert [span[:3] for span in spans] == [("card", 0, 16), ("phone", 20, 37)]


def test_redacts_all_sample_pii_and_preserves_clean_documents(spark, largest_data_dir):
    def contains_pii(text):
        cards = [
            number for number in re.findall("[0-9]+", text) if RULES["card"][1](number)
        ]
        return bool(
            cards or re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}|@\w+\.\w|\d(\.\d+){3}", text)
        )

    source_df = (
        read_table(spark, largest_data_dir, "documents")
        .select("text", F.col("text").alias("original"))
        .dropna()
    )
    for text, original in redact_personal_data(source_df).collect():
        assert not contains_pii(text)
        assert (text != original) == contains_pii(original)


def test_handles_nulls_duplicates_and_very_long_texts(spark):
    long_texts = [
        "a" * 300_000 + " @",
        "1 " * 150_000,
        "+1" + "." * 300_000,
        "a@b" + ".c" * 150_000,
        "1.2.3.4, " * 20_000,
    ]
    rows = [
        *enumerate(long_texts),
        (5, None),
        (6, ""),
        (None, "a@b.c"),
        (None, "a@b.c"),
    ]
    span_counts_df = find_personal_data(documents(spark, rows)).select(
        "doc_id", F.size("spans")
    )
    assert collect_sorted_rows(span_counts_df) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 20_000),
        (5, 0),
        (6, 0),
        (None, 1),
        (None, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
