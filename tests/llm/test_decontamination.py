"""Tests for decontamination: retrieval against exhaustive scoring, and leak detection on injected synthetic items."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pricetide.llm import bm25, decontamination, queries
from pricetide.llm.batches import sizes_to_offsets
from pricetide.llm.decontamination import ENTRY_WORDS, DecontaminationConfig
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    to_document_tuples,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_dataset_rows, make_dataframe

ITEMS_SCHEMA = {"item_id": "bigint", "question": "string", "answer": "string"}


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6])
def test_pruned_retrieval_matches_exhaustive_scoring(monkeypatch, threshold):
    monkeypatch.setattr(bm25, "_BOUNDS_AT_ONCE", 1000)
    rng = np.random.default_rng(1)
    term_probs = 3 / np.arange(3, 403)
    impacts = rng.random((300, 400)) * (rng.random((300, 400)) < term_probs) / 6
    impacts[-1] += 0.001
    query_mask = rng.random((100, 400)) < 3 * term_probs
    entries, terms = np.nonzero(impacts)
    index = bm25.build_index(terms.astype(np.uint64), entries, impacts[entries, terms])
    hits = bm25.retrieve(
        index,
        np.nonzero(query_mask)[1],
        sizes_to_offsets(query_mask.sum(axis=1)),
        threshold,
    )
    scores = query_mask @ impacts.T
    expected = {
        (*pair,): scores[*pair] for pair in np.argwhere(scores >= threshold).tolist()
    }
    assert expected and {
        (query, entry): score for query, entry, score in hits
    } == pytest.approx(expected)


@pytest.mark.parametrize("index_words", [150, 10**6])
def test_score_is_normalized_bm25_of_best_passage_for_any_index_size(
    spark, index_words
):
    items = [generate_text(item_id, 8 + item_id).split() for item_id in range(20)]
    near_duplicates = (
        replace_random_words(" ".join(items[i % 20]), i, i % 8) for i in range(40)
    )
    texts = [
        f"{generate_text(-i, i * 5)} {text} {generate_text(i + 99, i)}"
        for i, text in enumerate(near_duplicates)
    ]
    doc_freq = Counter(word for item in items for word in {*item})
    avg_length = sum(map(len, items)) / len(items)
    expected = {}
    for item_id, item in enumerate(items):
        length_norm = 1.2 * (0.25 + 0.75 * len(item) / avg_length)
        weights = {
            word: math.log(1 + (20 - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5))
            * count
            * 2.2
            / (count + length_norm)
            for word, count in Counter(item).items()
        }
        for doc_id, words in enumerate(map(str.split, texts)):
            passages = (
                {*words[start : start + 2 * ENTRY_WORDS]}
                for start in range(0, len(words), ENTRY_WORDS)
            )
            best_score = max(
                sum(weights.get(word, 0) for word in passage) for passage in passages
            ) / sum(weights.values())
            expected |= {(doc_id, item_id): best_score} if best_score >= 0.3 else {}
    benchmark_df = make_dataframe(
        spark,
        [(item_id, " ".join(item), None) for item_id, item in enumerate(items)],
        ITEMS_SCHEMA,
    )
    config = DecontaminationConfig(threshold=0.3, index_words=index_words)
    matches_df = decontamination.find_matches(
        documents(spark, enumerate(texts)), benchmark_df, config
    )
    assert {
        (row.doc_id, row.item_id): row.score for row in matches_df.collect()
    } == pytest.approx(expected, abs=1e-6)


def test_flags_leaks_without_false_positives(spark, either_join):
    question = generate_text("q", 22)
    answer = generate_text("a", 9)
    essay = generate_text("essay", 500)
    null_id_text = generate_text("item without id", 20)
    items = [(1, question, answer)] * 2 + [
        (2, essay, "yes"),
        (3, None, None),
        (4, "th", "er"),
        (None, None, null_id_text),
    ]
    items += [
        (10 + i, generate_text(i, 20), generate_text(-i - 1, 10)) for i in range(50)
    ]
    full_item = f"{question} {answer}"
    cases = [
        (full_item, [1]),
        (f"{generate_text('before', 300_000)} {full_item}", [1]),
        (f"“{question.upper().replace(' ', ',\n')}”—{answer}!", [1]),
        (
            f"{generate_text('x', 17)} {replace_random_words(full_item, 1, 2)} {generate_text('y', 50)} {essay} yes {full_item}",
            [1, 2],
        ),
        (f"{generate_text('x', 45)} {question}", [1]),
        (null_id_text, []),
        (answer, None),
        (" ".join(random.Random(1).sample(full_item.split(), 31)), None),
        (" ".join(essay.split()[:64]), [2]),
    ]
    rows = [
        (doc_id, text, "en", "a") for doc_id, (text, _) in enumerate(cases)
    ] + make_edge_case_rows()
    leaks = [item_ids for _, item_ids in cases] + [None] * len(make_edge_case_rows())
    rows, leaks = [*rows, rows[0], (None, full_item, None, None)], [*leaks, [1], [1]]
    docs_df = documents(spark, rows)
    benchmark_df = with_conflicting_columns(make_dataframe(spark, items, ITEMS_SCHEMA))
    flags_df = decontamination.flag_contaminated(docs_df, benchmark_df).select(
        "doc_id", "contaminated", "item_ids"
    )
    assert_same_rows(
        flags_df,
        [
            (row[0], item_ids is not None, item_ids or [])
            for row, item_ids in zip(rows, leaks)
        ],
    )
    clean_rows = [row for row, item_ids in zip(rows, leaks) if item_ids is None]
    assert_same_rows(
        decontamination.drop_contaminated(docs_df, benchmark_df),
        to_document_tuples(clean_rows),
    )


def test_flags_long_partial_overlaps_as_leaks(spark):
    long_item = generate_text("long item", 50).split()
    short_item = generate_text("short item", 18).split()
    answer = generate_text("a", 24).split()
    items = [
        (1, long_item[:25], long_item[25:]),
        (2, short_item[:9], short_item[9:]),
        (3, generate_text("q", 6).split(), answer),
    ]
    items += [
        (10 + i, generate_text(i, 20).split(), generate_text(-i - 1, 10).split())
        for i in range(50)
    ]
    cases = [
        (long_item[15:], 1, True),
        (short_item[5:], 2, True),
        (short_item[6:], 2, False),
    ]
    cases += [
        ([*answer[:12], "changed", *answer[13:]], 3, True),
        ([*answer[:9], "changed", *answer[15:]], 3, False),
    ]
    benchmark_df = make_dataframe(
        spark,
        [(item_id, *map(" ".join, parts)) for item_id, *parts in items],
        ITEMS_SCHEMA,
    )
    docs_df = documents(
        spark,
        [
            (doc_id, f"before {' '.join(words)} after")
            for doc_id, (words, _, _) in enumerate(cases)
        ],
    )
    matches_df = decontamination.find_matches(docs_df, benchmark_df).select(
        "doc_id", "item_id", "leaked"
    )
    assert_same_rows(
        matches_df,
        [
            (doc_id, item_id, leaked)
            for doc_id, (_, item_id, leaked) in enumerate(cases)
        ],
    )


def test_handles_empty_inputs(spark):
    items_df = make_dataframe(spark, [(1, generate_text("q", 20), "yes")], ITEMS_SCHEMA)
    docs_df = documents(spark, [(1, "text")])
    assert decontamination.flag_contaminated(docs_df.limit(0), items_df).isEmpty()
    assert_same_rows(
        decontamination.flag_contaminated(docs_df, items_df.limit(0)),
        [(1, False, [], None, None, None)],
    )


def test_splits_items_at_question_mark_or_midpoint(spark):
    qa_pairs = [
        ("Why? How?", " Like so?"),
        ("one two three", " four"),
        ("word", ""),
        ("", ""),
        (None, None),
    ]
    rows = [
        (item_id, question and question + answer)
        for item_id, (question, answer) in enumerate(qa_pairs)
    ]
    split_df = decontamination.split_items(
        make_dataframe(spark, rows, {"item_id": "bigint", "text": "string"})
    )
    assert_same_rows(
        split_df, [(item_id, *pair) for item_id, pair in enumerate(qa_pairs)]
    )


def test_sample_corpus_leaks_match_ngram_overlap(spark, shop_dir, corpus):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {(*words[i : i + 8],) for i in range(len(words) - 7)}

    item_ngrams = {
        row["item_id"]: extract_ngrams(row["text"])
        for row in read_dataset_rows(shop_dir, "benchmark")
    }
    doc_ngrams = [(row["doc_id"], extract_ngrams(row["text"])) for row in corpus]
    expected = [
        (
            doc_id,
            [
                item_id
                for item_id in item_ngrams
                if 2 * len(ngrams & item_ngrams[item_id]) > len(item_ngrams[item_id])
            ],
        )
        for doc_id, ngrams in doc_ngrams
    ]
    assert_same_rows(
        queries.benchmark_leaks(spark, shop_dir).select("doc_id", "item_ids"), expected
    )
