"""Tests for data mixing: budgets against hand-computed values, and selections against a per-leaf sort."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pricetide.llm import queries
from pricetide.llm.mixing import Mixture, MixtureConfig
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    to_document_tuples,
    split_words,
)
from tests.support import assert_same_rows, to_sorted_tuples

DOMAINS = {"a": "web", "b": "web", "c": "books"}
AVAILABLE_TOKENS = {
    ("en", "a"): 1000,
    ("en", "b"): 50,
    ("de", "a"): 400,
    ("en", "c"): 2000,
}


@pytest.mark.parametrize(
    ("recipe", "budgets"),
    [
        # Source b's shortfall is reallocated only to its sibling.
        ({"total_tokens": 800}, [150, 50, 200, 400]),
        # German is exhausted, so its shortfall is reallocated to English web text but not to books.
        ({"total_tokens": 2000}, [550, 50, 400, 1000]),
        # Books receive extra budget only after all web text is exhausted.
        ({"total_tokens": 3200}, [1000, 50, 400, 1750]),
        ({"total_tokens": 10**15, "max_epochs": 2}, [2000, 100, 800, 4000]),
        (
            {
                "total_tokens": 1000,
                "domain_weights": {"books": 3},
                "source_weights": {"a": 0},
            },
            [0, 50, 0, 950],
        ),
        ({"total_tokens": 7}, [1, 1, 1, 4]),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, recipe, budgets):
    docs_df = documents(
        spark,
        [
            (doc_id, "w " * n_tokens, *leaf)
            for doc_id, (leaf, n_tokens) in enumerate(AVAILABLE_TOKENS.items())
        ],
    )
    actual_df = (
        Mixture(docs_df, MixtureConfig(DOMAINS, **recipe))
        .budgets()
        .select("lang", "source", "budget")
    )
    assert_same_rows(
        actual_df, [(*leaf, budget) for leaf, budget in zip(AVAILABLE_TOKENS, budgets)]
    )


def test_fills_each_leaf_budget_in_seeded_epoch_order(spark, either_join):
    rng = random.Random(1)
    leaves = ((rng.choice(["en", "de"]), rng.choice("aaaaaabc")) for _ in range(600))
    rows = [
        (doc_id, generate_text(doc_id, rng.randint(1, 30)), *leaf)
        for doc_id, leaf in enumerate(leaves)
    ]
    rows += make_edge_case_rows()
    docs_df = documents(spark, rows)
    mixture = Mixture(
        docs_df, MixtureConfig(DOMAINS, total_tokens=9000, max_epochs=3, seed=5)
    )
    sort_key_cols = [
        F.xxhash64(F.lit(5).cast("bigint"), F.lit(epoch), F.xxhash64("doc_id", "text"))
        for epoch in range(3)
    ]
    candidates_by_leaf, expected = defaultdict(lambda: defaultdict(list)), []
    for *row, sort_keys in docs_df.select(
        "doc_id", "text", "lang", "source", F.array(*sort_key_cols)
    ).collect():
        for epoch, sort_key in enumerate(sort_keys if split_words(row[1]) else ()):
            candidates_by_leaf[*row[2:]][epoch, sort_key].append(row)
    budgets = mixture.budgets().collect()
    for leaf in budgets:
        cumulative_tokens = 0
        for (epoch, _), tied_rows in sorted(
            candidates_by_leaf[leaf.lang, leaf.source].items()
        ):
            expected += [
                (epoch, row) for row in tied_rows if cumulative_tokens < leaf.budget
            ]
            cumulative_tokens += sum(len(split_words(row[1])) for row in tied_rows)
    assert sum(leaf.budget for leaf in budgets) == 9000 and {
        epoch for epoch, _ in expected
    } == {0, 1, 2}
    assert_same_rows(
        mixture.selection().select("doc_id", "epoch"),
        [(row[0], epoch) for epoch, row in expected],
    )
    assert_same_rows(
        mixture.documents(), to_document_tuples(row for _, row in expected)
    )


def test_selection_depends_on_seed_but_not_partitioning(spark):
    def collect_selection(docs_df, seed):
        return to_sorted_tuples(
            Mixture(
                docs_df, MixtureConfig(corpus_share=0.5, seed=seed), tokens=F.lit(10)
            ).selection()
        )

    docs_df = documents(spark, [(doc_id, "text", "en", "a") for doc_id in range(200)])
    baseline = collect_selection(docs_df, 1)
    assert len(baseline) == 100 and baseline == collect_selection(
        docs_df.repartition(7), 1
    ) != collect_selection(docs_df, 2)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert Mixture(documents(spark, []), MixtureConfig()).documents().isEmpty()
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig(language_weights={"en": -1})


def test_sample_corpus_mix_matches_weights_without_python_udfs_or_text_shuffle(
    spark, shop_dir, capsys
):
    totals = dict(
        queries.source_mix(spark, shop_dir).groupBy("domain").sum("n_tokens").collect()
    )
    weights = {domain: queries.TRAINING_MIX.domain_weights[domain] for domain in totals}
    for domain, weight in weights.items():
        assert totals[domain] / sum(totals.values()) == pytest.approx(
            weight / sum(weights.values()), abs=0.03
        )
    Mixture(
        queries.read_table(spark, shop_dir, "documents"), queries.TRAINING_MIX
    ).documents().explain()
    assert not re.search(
        "Python|Pandas|Arrow|Exchange hash|Exchange range", capsys.readouterr().out
    )
