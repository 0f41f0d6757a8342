"""Tests for language identification: held-out accuracy, low-confidence rejection and edge cases."""

import pytest

from pricetide.llm import language, queries
from tests.llm.corpora import SYLLABLES, documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (doc_id, generate_text(doc_id, 100, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 60)
    ]
    return language.learn_dictionaries(documents(spark, rows + make_edge_case_rows()))


def test_prediction_uses_full_text_and_ignores_label(spark, dictionaries):
    cases = [
        (generate_text("short", 8, "de"), "de"),
        (generate_text("loud", 30, "fr").upper(), "fr"),
        (
            f"{generate_text('opening', 3000, 'en')} {generate_text('rest', 30_000, 'fr')}",
            "fr",
        ),
        *((text, "und") for text in (None, "", "12 + 3 …😀")),
    ]
    predictions_df = language.identify_language(
        documents(spark, [(i, text, "en") for i, (text, _) in enumerate(cases)]),
        dictionaries,
    )
    assert_same_rows(
        predictions_df.drop("margin"),
        [(i, lang, lang) for i, (_, lang) in enumerate(cases)],
    )


def test_low_margin_is_rejected_but_reports_nearest_language(spark, dictionaries):
    predictions_df = language.identify_language(
        documents(spark, [(1, "совсемдругойязык"), (2, "文")]), dictionaries
    )
    assert_same_rows(predictions_df, [(1, "de", 0.0, "und"), (2, "de", 0.0, "und")])


def test_returns_prediction_for_every_edge_case_row(spark, dictionaries):
    predictions_df = language.identify_language(
        documents(spark, make_edge_case_rows()), dictionaries
    )
    assert {*dictionaries} == {*SYLLABLES}
    assert_same_rows(
        predictions_df.filter("margin BETWEEN 0 AND 1").select("doc_id"),
        [row[:1] for row in make_edge_case_rows()],
    )
    assert language.identify_language(documents(spark, []), dictionaries).isEmpty()


def test_handles_zero_or_one_language(spark, dictionaries):
    docs_df = documents(spark, [(1, generate_text("text", 50))])
    assert_same_rows(
        language.identify_language(docs_df, {"en": dictionaries["en"]}).drop("margin"),
        [(1, "en", "en")],
    )
    assert_same_rows(
        language.identify_language(docs_df, language.learn_dictionaries(docs_df)),
        [(1, "und", 0.0, "und")],
    )


def test_raises_on_too_many_labels(spark):
    with pytest.raises(ValueError, match="language labels"):
        language.learn_dictionaries(
            documents(spark, [(i, "text", f"l{i}") for i in range(500)]), 1
        )


def test_accuracy_on_held_out_documents(spark, shop_dir, corpus):
    labels = {row["doc_id"]: row["lang"] for row in corpus}
    held_out = queries.predicted_languages(spark, shop_dir).filter("held_out").collect()
    assert len(held_out) > len(corpus) / 4
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )
