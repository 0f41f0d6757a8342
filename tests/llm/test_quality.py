"""Test quality rules: counts and perplexities against a Python reference, and verdicts against labels."""

import math
import random
import string
from collections import Counter, defaultdict
from unittest.mock import Mock

import pytest

from pricetide.llm import kneser_ney, quality, queries
from pricetide.llm.documents import sanitize_text
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    to_document_tuples,
    split_words,
)
from tests.support import assert_same_rows, read_dataset_rows


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [*zip(words, words[1:], words[2:])]
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len({*lines}),
        n_repeated,
        failed,
    )


def build_reference_ngram_model(texts, order):
    def extract_ngrams(text):
        padded = b"\xff" * (order - 1) + text.encode()
        return [padded[i : i + order] for i in range(len(padded) - order + 1)]

    counts, counts_by_context, discounts = (
        Counter(ngram for text in texts for ngram in extract_ngrams(text)),
        defaultdict(dict),
        {},
    )
    for n in range(order, 0, -1):
        count_freqs, discounts[n] = Counter(counts.values()), [
            0,
            *kneser_ney.FALLBACK_DISCOUNTS,
        ]
        for k in (1, 2, 3):
            if count_freqs[k] and count_freqs[1] + count_freqs[2]:
                estimate = (
                    k
                    - (k + 1)
                    * count_freqs[1]
                    / (count_freqs[1] + 2 * count_freqs[2])
                    * count_freqs[k + 1]
                    / count_freqs[k]
                )
                discounts[n][k] = estimate if 0 < estimate < k else discounts[n][k]
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count
        counts = Counter(ngram[1:] for ngram in counts)

    def probability(ngram):
        if not ngram:
            return 1 / 256
        if not (byte_counts := counts_by_context.get(ngram[:-1])):
            return probability(ngram[1:])
        byte_discounts = {
            byte: discounts[len(ngram)][min(count, 3)]
            for byte, count in byte_counts.items()
        }
        discounted_count = byte_counts.get(ngram[-1], 0) - byte_discounts.get(
            ngram[-1], 0
        )
        return (
            discounted_count + sum(byte_discounts.values()) * probability(ngram[1:])
        ) / sum(byte_counts.values())

    assert sum(
        probability(b"ther"[: order - 1] + bytes([byte])) for byte in range(256)
    ) == pytest.approx(1)
    return lambda text: -sum(
        math.log2(probability(ngram)) for ngram in extract_ngrams(text)
    )


@pytest.mark.parametrize(
    ("order", "broadcast_entries"), [(5, 1_000_000), (5, 2000), (5, 0), (2, 1_000_000)]
)
def test_bits_match_reference_kneser_ney_model(
    spark, monkeypatch, order, broadcast_entries
):
    def make_texts_df(rows):
        return documents(spark, rows).select(
            "doc_id", kneser_ney.language_key("lang"), "text"
        )

    monkeypatch.setattr(kneser_ney, "_STEP", 1000)
    monkeypatch.setattr(kneser_ney, "BROADCAST_ENTRIES", broadcast_entries)
    train_rows = [
        (doc_id, generate_text(doc_id, 10 * doc_id, lang), lang)
        for doc_id, lang in enumerate(["en", "de"] * 15)
    ]
    test_rows = [
        (50, generate_text("new", 40), "en"),
        (51, generate_text("other", 40, "fr") + "😀", "de"),
        (52, "no model", None),
    ]
    scored_df = kneser_ney.score(
        make_texts_df(train_rows + test_rows),
        kneser_ney.train(make_texts_df(train_rows), order),
    )
    scorers = {
        lang: build_reference_ngram_model(
            [row[1] for row in train_rows if row[2] == lang], order
        )
        for lang in ("en", "de", None)
    }
    expected = {
        doc_id: scorers[lang](text) for doc_id, text, lang in train_rows + test_rows
    }
    assert dict(scored_df.select("doc_id", "bits").collect()) == pytest.approx(
        expected, rel=1e-5
    )


def test_partial_broadcast_matches_full_broadcast_on_edge_case_rows(spark, monkeypatch):
    texts_df = documents(spark, make_edge_case_rows()).select(
        "doc_id", kneser_ney.language_key("lang"), sanitize_text()
    )
    model = kneser_ney.train(texts_df)
    expected_df = kneser_ney.score(texts_df, model)
    monkeypatch.setattr(kneser_ney, "BROADCAST_ENTRIES", 1500)
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        broadcast_spy := Mock(wraps=spark.sparkContext.broadcast),
    )
    assert_same_rows(kneser_ney.score(texts_df, model), expected_df)
    hashes, _ = broadcast_spy.call_args_list[0].args[0]
    assert (
        0
        < len(hashes)
        <= 1500
        < model.shards.selectExpr("sum(size(hashes))").first()[0]
    )


def test_counts_match_reference_for_edge_cases_and_thresholds(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [
        *map(
            " ".join,
            (words[:49], words[:50], words[:75] + words[:25], words[:74] + words[:25]),
        )
    ]
    texts += [
        "a a a a",
        "a a a",
        "x\n\nx\nx\r\n \n \n#*$%&|<>\n#*$%&|<>",
        "a b",
        "c a b c",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert [compute_reference_counts(text)[-1] for text in texts[:4]] == [
        True,
        False,
        False,
        True,
    ]
    assessed_df = quality.assess_quality(documents(spark, rows))
    expected = [(row[0], *compute_reference_counts(row[1])) for row in rows]
    assert_same_rows(
        assessed_df.select("doc_id", *quality.COUNT_COLUMNS, "base_failed"), expected
    )
    assert assessed_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_both_bands_reject_outliers_and_duplicates_do_not_affect_verdicts(
    spark, either_join
):
    rng = random.Random(1)
    clean_rows = [
        (doc_id, generate_text(doc_id, 150, lang), lang, "a")
        for doc_id, lang in enumerate(["en", "de"] * 150)
    ]
    clean_rows += [(1000 + i, *clean_rows[0][1:]) for i in range(300)] + [
        clean_rows[1],
        (None, generate_text("no id", 150), "en", None),
    ]
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_letters, k=6)) for _ in range(80)
    )
    predictable = " ".join("la" * size for size in range(1, 70))
    symbol_heavy = " ".join(
        word + rng.choice(["###", "$$$", "%%%"])
        for word in generate_text("junk", 100).split()
    )
    low_quality_rows = [
        (doc_id, text, "en", "a")
        for doc_id, text in enumerate(
            [gibberish, predictable, symbol_heavy, "- " * 60, None], 2000
        )
    ]
    assert_same_rows(
        quality.drop_low_quality(documents(spark, clean_rows + low_quality_rows)),
        to_document_tuples(clean_rows),
    )


def test_large_near_duplicate_cluster_preserves_verdicts_and_keeps_original(spark):
    clean_rows = [
        (doc_id, generate_text(doc_id, 150, lang), lang)
        for doc_id, lang in enumerate(["de", "en", "en"] * 100)
    ]
    # These synthetic near-duplicates make up a third of all rows and most of the German ones.
    near_duplicates = [
        (1000 + i, replace_random_words(clean_rows[0][1], i, 1), "de")
        for i in range(150)
    ]
    baseline, with_duplicates = (
        {
            row.doc_id: row
            for row in quality.assess_quality(documents(spark, rows)).collect()
        }
        for rows in (clean_rows, clean_rows + near_duplicates)
    )
    assert {doc_id: with_duplicates[doc_id].kept for doc_id in baseline} == {
        doc_id: row.kept for doc_id, row in baseline.items()
    }
    assert with_duplicates[0].kept
    for metric in ("perplexity", "lower_perplexity", "upper_perplexity"):
        assert with_duplicates[0][metric] == pytest.approx(
            baseline[0][metric], rel=1e-3
        )
    assert all(
        with_duplicates[doc_id].perplexity > with_duplicates[0].perplexity
        for doc_id, _, _ in near_duplicates
    )


def test_empty_corpus_returns_no_rows(spark):
    assert quality.assess_quality(documents(spark, [])).isEmpty()


def test_verdicts_match_sample_corpus_labels(spark, shop_dir, corpus):
    verdicts = queries.quality_verdicts(spark, shop_dir).toArrow()
    expected = [
        (row["doc_id"], *compute_reference_counts(row["text"])) for row in corpus
    ]
    assert_same_rows(
        verdicts.select(["doc_id", *quality.COUNT_COLUMNS, "base_failed"]), expected
    )
    labels = {
        row["doc_id"]: row["quality"] for row in read_dataset_rows(shop_dir, "labels")
    }
    base_passed_rows = (row for row in verdicts.to_pylist() if not row["base_failed"])
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["kept"]) for row in base_passed_rows
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
