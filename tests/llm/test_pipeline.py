"""End-to-end tests for the corpus pipeline, from documents to token shards."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pricetide.llm import queries
from pricetide.llm.token_shards import TokenShards
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import make_arrow_table, assert_same_rows

ITEM_TEXT = generate_text("item", 30)


@pytest.fixture
def landed(spark, tmp_path):
    def write_inputs(rows):
        documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
        items = [
            (0, ITEM_TEXT),
            *((item_id, generate_text(-item_id, 30)) for item_id in range(1, 30)),
        ]
        pq.write_table(
            make_arrow_table(items, {"item_id": "bigint", "text": "string"}),
            tmp_path / "benchmark.parquet",
        )
        return str(tmp_path)

    return write_inputs


def test_each_stage_processes_previous_stage_output(spark, landed, monkeypatch):
    def spy_on(stage):
        def wrapper(spark, docs, data_dir):
            stage_inputs.append(
                (docs.dtypes, [doc_id for (doc_id,) in docs.select("doc_id").collect()])
            )
            return stage(spark, docs, data_dir)

        return wrapper

    texts = [generate_text(seed, 200) for seed in range(200)]
    texts += [
        "too short",
        texts[0],
        replace_random_words(texts[1], 1, 1),
        f"{generate_text('host', 150)} {ITEM_TEXT}",
    ]
    rows = [
        (doc_id, text, "en", f"src{doc_id % 20}") for doc_id, text in enumerate(texts)
    ]
    stage_inputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    result = corpus_pipeline.run(spark, landed(rows + make_edge_case_rows())).collect()
    dropped_ids = [{*range(len(texts))} - {*doc_ids} for _, doc_ids in stage_inputs]
    assert dropped_ids[:4] == [set(), {200}, {200, 201, 202}, {200, 201, 202, 203}]
    assert all(dtypes == stage_inputs[0][0] for dtypes, _ in stage_inputs)
    assert {*stage_inputs[4][1]} <= {*stage_inputs[3][1]} and Counter(
        stage_inputs[4][1]
    ) != Counter(stage_inputs[3][1])
    assert Counter(row.doc_id for row in result) == Counter(stage_inputs[4][1])
    assert TokenShards(spark, result[0].folder).count([2]).first().occurrences == len(
        result
    )


def test_empty_corpus_produces_no_shards(spark, landed, tmp_path):
    assert corpus_pipeline.run(spark, landed([]), to=str(tmp_path / "shards")).isEmpty()
    assert TokenShards(spark, str(tmp_path / "shards")).manifest.isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        queries.personal_data,
        queries.near_duplicate_groups,
        queries.predicted_languages,
        queries.quality_verdicts,
        queries.document_tokens,
        queries.benchmark_leaks,
        queries.stored_tokens,
    ],
)
def test_returns_one_row_per_document_when_all_text_is_null_or_empty(
    spark, landed, query
):
    data_dir = landed([(1, None), (1, None), (2, "", "en"), (None, "")])
    assert_same_rows(
        query(spark, data_dir).toArrow().select(["doc_id"]), [(1,), (1,), (2,), (None,)]
    )
