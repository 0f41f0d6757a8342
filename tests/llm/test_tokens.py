"""Test token counts and token shards against full-text encoding by the tokenizer library."""

import json
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pricetide.llm import queries, wavelet
from pricetide.llm.token_counts import count_tokens
from pricetide.llm.token_shards import TokenShards, write_shards
from pricetide.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r.,!'-\")*&|<>09aZßÉÿ×÷İΣςЖёЙ中😀\xa0\x85\u2003\u3000\u0301\u0338\x00\x1c",
    *(
        "  ",
        "\n\n",
        " the",
        "Word",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


def encode_texts(tokenizer_name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    encoder = Encoder(spark, resolve_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))

    @settings(max_examples=1500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


def test_unrecognized_tokenizer_encodes_full_text_without_truncation(spark, tmp_path):
    config = json.loads(Path(resolve_tokenizer_path(BYTE_LEVEL)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "One, two.\nThree four"
    expected = Tokenizer.from_str(json.dumps(config)).encode(text).ids
    config["truncation"] = {
        "direction": "Right",
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    assert (
        Encoder(spark, str(tmp_path / "other.json"))
        .encode(pa.array([text]))[0]
        .tolist()
        == expected
    )


def test_counts_tokens_in_edge_case_rows(spark, tmp_path, either_join):
    rows = make_edge_case_rows()
    token_counts = map(len, encode_texts(BYTE_LEVEL, [row[1] for row in rows]))
    expected = [
        (row[0], len((row[1] or "").encode()), n_tokens)
        for row, n_tokens in zip(rows, token_counts)
    ]
    counts_df = count_tokens(
        documents(spark, rows),
        resolve_tokenizer_path(BYTE_LEVEL),
        str(tmp_path / "cache"),
    )
    assert_same_rows(counts_df, expected)


def test_counts_and_stores_edge_case_rows_with_sentencepiece(spark, tmp_path):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    rows = make_edge_case_rows()
    model = SentencePieceProcessor(model_file=path)
    docs = documents(spark, rows)
    encoded = [(row[0], model.encode(row[1] or "")) for row in rows]
    counts_df = count_tokens(docs, path, str(tmp_path / "cache")).drop("n_bytes")
    assert_same_rows(counts_df, [(doc_id, len(ids)) for doc_id, ids in encoded])
    stored_df = (
        write_shards(docs, str(tmp_path / "shards"), path, model.eos_id())
        .documents()
        .drop("start")
    )
    assert_same_rows(
        stored_df, [(doc_id, [*ids, model.eos_id()]) for doc_id, ids in encoded]
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def run_and_get_cache_size(name, *texts):
        counts_df = count_tokens(
            documents(spark, enumerate(texts)),
            resolve_tokenizer_path(name),
            str(tmp_path / "cache"),
        )
        assert_same_rows(
            counts_df.drop("n_bytes"), enumerate(map(len, encode_texts(name, texts)))
        )
        return spark.read.parquet(str(tmp_path / "cache")).count()

    assert run_and_get_cache_size(BYTE_LEVEL, "a b", "a b", "A  b", None, "") == 3
    assert run_and_get_cache_size(BYTE_LEVEL, "a b", "new", "new") == 4
    assert run_and_get_cache_size(BYTE_LEVEL, "new", "") == 4
    # This tokenizer normalizes case and whitespace, except inside its special tokens.
    assert (
        run_and_get_cache_size(
            WORD_LEVEL, "a b", "A  b", "<|endoftext|>", "<|ENDOFTEXT|>"
        )
        == 7
    )


def test_cache_hit_returns_cached_count(spark, tmp_path):
    docs = documents(spark, [(1, "a b")])
    path = resolve_tokenizer_path(BYTE_LEVEL)
    count_tokens(docs, path, str(tmp_path / "true"))
    fake_cache_df = spark.read.parquet(str(tmp_path / "true")).withColumn(
        "n_tokens", F.lit(77).cast("bigint")
    )
    fake_cache_df.union(fake_cache_df).write.partitionBy("tokenizer_version").parquet(
        str(tmp_path / "forged")
    )
    assert_same_rows(count_tokens(docs, path, str(tmp_path / "forged")), [(1, 3, 77)])


@pytest.mark.parametrize(
    ("length", "highest"),
    [(1, 0), (7, 1), (1 << 16, 300), (150_001, 49_407), (5_000, 200_000)],
)
def test_wavelet_matrix_queries_match_source_array(length, highest):
    rng = np.random.default_rng(length)
    values = (rng.random(length) ** 4 * (highest + 1)).astype(np.uint32)
    matrix = wavelet.WaveletMatrix(
        pa.BufferReader(b"".join([b"pad", *wavelet.serialize(values)])), 3
    )
    positions = np.append(rng.integers(0, length, 200), [0, length - 1])
    assert matrix.decode().tolist() == values.tolist()
    assert matrix.access(positions).tolist() == values[positions].tolist()
    for value in [*values[:5].tolist(), 0, highest, highest + 1, -1, 1 << 30]:
        assert matrix.count(value) == (values == value).sum()
        assert matrix.locate(value).tolist() == np.flatnonzero(values == value).tolist()


def test_shards_store_edge_case_rows_in_order_and_support_lookups(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (i * 7 % 300, generate_text(i, i)) for i in range(300)
    ] + make_edge_case_rows()
    write_shards(
        documents(spark, rows),
        str(tmp_path / "a b"),
        resolve_tokenizer_path(WORD_LEVEL),
        2,
        shard_tokens=5_000,
    )
    shards = TokenShards(spark, str(tmp_path / "a b"))
    stored = shards.documents().toArrow().sort_by("start").to_pydict()
    expected = [
        (row[0], [*ids, 2])
        for row, ids in zip(rows, encode_texts(WORD_LEVEL, [row[1] for row in rows]))
    ]
    assert_same_rows(pa.table(stored).drop_columns("start"), expected)
    assert stored["doc_id"] == sorted(
        stored["doc_id"], key=lambda doc_id: (doc_id is not None, doc_id)
    )
    assert stored["start"] == [*accumulate(map(len, stored["ids"]), initial=0)][:-1]
    assert shards.manifest.count() > 15

    token_rows = [
        (start + offset, doc_id, offset, token)
        for doc_id, start, ids in zip(*stored.values())
        for offset, token in enumerate(ids)
    ]
    token = token_rows[1000][3]
    assert_same_rows(
        shards.tokens(990, 21_000), [(row[0], row[3]) for row in token_rows[990:21_000]]
    )
    assert_same_rows(
        shards.locate(token),
        occurrences := [row[:3] for row in token_rows if row[3] == token],
    )
    assert_same_rows(
        shards.count([token, 2, 49_000]),
        [(token, len(occurrences)), (2, len(rows)), (49_000, 0)],
    )
    with pytest.raises(FileExistsError):
        write_shards(
            documents(spark, rows),
            str(tmp_path / "a b"),
            resolve_tokenizer_path(WORD_LEVEL),
            2,
        )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    empty_df = documents(spark, [])
    path = resolve_tokenizer_path(WORD_LEVEL)
    assert count_tokens(empty_df, path, str(tmp_path / "cache")).isEmpty()
    assert (
        write_shards(empty_df, str(tmp_path / "shards"), path, 2).checksums().isEmpty()
    )


def test_counts_and_stores_sample_corpus_tokens(spark, shop_dir, corpus):
    sorted_docs = sorted((row["doc_id"], row["text"]) for row in corpus)
    texts = [text for _, text in sorted_docs]
    token_counts = [*map(len, encode_texts(BYTE_LEVEL, texts))]
    expected = [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 1024)
        for (doc_id, text), n_tokens in zip(sorted_docs, token_counts)
    ]
    assert_same_rows(queries.document_tokens(spark, shop_dir), expected)
    ids_with_eos = [
        np.array([*ids, 2], "<u4") for ids in encode_texts(WORD_LEVEL, texts)
    ]
    starts = accumulate(map(len, ids_with_eos), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), start, ids in zip(sorted_docs, starts, ids_with_eos)
    ]
    assert_same_rows(queries.stored_tokens(spark, shop_dir), expected)
