"""Test PII detection: strict formats against reference regexes, and the model on held-out examples.

All addresses and numbers in this file are synthetic.
"""

import hashlib
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricetide.llm import boosting, pii, queries
from pricetide.llm.pii_candidates import (
    KINDS,
    PREFILTER_PATTERN,
    find_candidate_spans,
    certain_spans,
)
from pricetide.llm.pii_examples import LABELLED_SCHEMA, generate_synthetic_examples
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)
FRAGMENTS = [
    *"@@..--++  ()_%:a07é😀\n٣",
    *(
        "b.c",
        "255",
        "256",
        "0001",
        "1.2.",
        "4111 1111 ",
        "11111111",
        "+49 30 ",
        " at ",
        " dot ",
    ),
]


def find_reference_spans(text):
    def is_valid(kind, value):
        digits = [int(character) for character in value if character.isdigit()]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        luhn_digits = [
            digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
            for i, digit in enumerate(digits[::-1])
        ]
        if kind == "card":
            return 12 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in enumerate(PATTERNS)
        for match in re.finditer(pattern, text)
    )
    return sorted(
        (match.start(), kind, match.end())
        for kind, match in matches
        if is_valid(KINDS[kind], match[0])
    )


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark,
        [(doc_id, generate_text(doc_id, 40)) for doc_id in range(200)]
        + make_edge_case_rows(),
    )


@pytest.fixture(scope="module")
def detector(docs):
    return pii.train_detector(generate_synthetic_examples(docs))


@settings(max_examples=3000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_certain_spans_match_reference_regexes(text):
    assert certain_spans(text) == find_reference_spans(text)
    assert re.search(PREFILTER_PATTERN, text) or not [*find_candidate_spans(text)]


@pytest.mark.parametrize("text", ["::", ":a:", "see :BEEF: here"])
def test_prefilter_accepts_hex_letters_between_colons(text):
    assert [*find_candidate_spans(text)] and re.search(PREFILTER_PATTERN, text)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "+1(", "a.", ":", " at a"])
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    text = unit * 50_000 + "@"
    certain_spans(text), sum(1 for _ in find_candidate_spans(text))
    assert time.process_time() - start_time < 5


def test_model_redacts_loose_formats_and_ignores_lookalikes(spark, detector):
    redactions = {
        "😀 mail a.b@example.com or +49 30 1234 5678.": "😀 mail [EMAIL] or [PHONE].",
        "write to jane [at] example [dot] org today": "write to [EMAIL] today",
        "ask rené.dupont@example.fr about it": "ask [EMAIL] about it",
        "please call (415) 555-0132 after six": "please call [PHONE] after six",
        "my phone is 4155550132 now": "my phone is [PHONE] now",
        "card 4111 1111 1111 1111 09/27 was used": "card [CARD] 09/27 was used",
        "login from 2001:db8:85a3::7334 and 192[.]0[.]2[.]17 failed": "login from [IP] and [IP] failed",
        "version 10.2.3.4 has a strict form": "version [IP] has a strict form",
        "to 4111111111111111@example.com": "to [EMAIL]",
    }
    non_pii = [
        "my order is 4155550132 now",
        "on 2024-03-11 10:05:07 or 11.03.2024",
        "ten units @ 3.10 each",
    ]
    non_pii += [
        "the number 4111111111111112 fails its check",
        "ISBN 978-3-16-148410-0",
        "it costs 1.250.000 euros",
    ]
    redactions |= dict(zip(non_pii, non_pii))
    redacted_df = pii.redact(documents(spark, enumerate(redactions)), detector).select(
        "doc_id", "redacted"
    )
    assert_same_rows(redacted_df, enumerate(redactions.values()))


def test_precision_and_recall_on_unseen_examples(docs, detector):
    def collect_spans(df, condition):
        return {
            row[:4]
            for row in df.select("doc_id", F.inline("spans"))
            .filter(condition)
            .collect()
        }

    examples_df = generate_synthetic_examples(docs, 3000, seed=1).withColumn(
        "doc_id", F.xxhash64("text")
    )
    redacted_df = pii.redact(examples_df, detector)
    labelled = collect_spans(examples_df, "true")
    predicted = collect_spans(redacted_df, "NOT certain")
    certain = collect_spans(redacted_df, "certain")
    assert len(predicted & labelled) >= 0.95 * len(predicted)
    assert len(predicted & labelled) >= 0.9 * len(labelled - certain) > 500


def test_redact_preserves_edge_case_rows_and_scans_long_text_fully(spark, detector):
    long_text = generate_text("long", 400_000)
    redacted_df = pii.redact(
        documents(spark, [(1, f"{long_text} a@example.com"), *make_edge_case_rows()]),
        detector,
    )
    expected = [
        (1, [len(long_text) + 1], f"{long_text} [EMAIL]"),
        *((row[0], [], row[1] or "") for row in make_edge_case_rows()),
    ]
    assert_same_rows(redacted_df.select("doc_id", "spans.start", "redacted"), expected)
    assert pii.redact(documents(spark, []), detector).isEmpty()


def test_untrained_detector_redacts_only_strict_formats(spark):
    untrained = pii.train_detector(
        spark.createDataFrame([(None, None)], LABELLED_SCHEMA)
    )
    redacted_df = pii.redact(
        documents(spark, [(1, "a@example.com, (415) 555-0132")]), untrained
    )
    assert_same_rows(redacted_df.select("redacted"), [("[EMAIL], (415) 555-0132",)])


def test_trees_learn_feature_interaction_and_calibration_recovers_rates():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 10, (12_000, 3), np.uint8)
    is_likely = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    labels = rng.random(len(features)) < np.where(is_likely, 0.9, 0.2)
    scores = boosting.fit_trees(
        features[:8000], labels[:8000], n_trees=10, depth=3
    ).scores(features[8000:])
    probs = boosting.calibrate(scores, labels[8000:]).probabilities(scores)
    assert [
        probs[mask].mean() for mask in (is_likely[8000:], ~is_likely[8000:])
    ] == pytest.approx([0.9, 0.2], abs=0.03)
    assert boosting.find_precision_threshold(probs, labels[8000:], 0.85) == 0.5


def test_sample_corpus_spans_match_reference(spark, shop_dir, corpus):
    results_by_id = {
        row["doc_id"]: row
        for row in queries.personal_data(spark, shop_dir).toArrow().to_pylist()
    }
    assert len(results_by_id) == len(corpus)
    for row in corpus:
        spans, result = find_reference_spans(row["text"]), results_by_id[row["doc_id"]]
        serialized = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
        assert [result[f"n_{name}"] for name in KINDS] == [
            sum(span[1] == kind for span in spans) for kind in range(4)
        ]
        assert (
            result["base_sha256"]
            == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert {*serialized} <= {*result["spans"].split(",")} and bool(spans) == bool(
            result["spans"]
        )
