"""Count tokens with a cache keyed by content digest, so no content is tokenized twice within or across runs."""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.batches import map_texts, small_batches
from pricetide.llm.documents import doc_id, deduplicate_by_key, sanitize_text
from pricetide.llm.tokenizing import (
    ENCODE_BYTES,
    Encoder,
    SentencePieceEncoder,
    load_encoder,
)
from pricetide.operators.skew import Lookup, salted_join
from pricetide.session import materialized
from pricetide.sources import files

CACHE_SCHEMA = "content_digest binary, n_tokens bigint, tokenizer_version string"


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes` (UTF-8) and `n_tokens`.

    The cache is a Parquet table keyed by the SHA-256 of the normalised content and a digest of the tokenizer's file
    and library version. Cache misses are tokenized once each and appended. Normalisation never changes a count, as it
    uses the JSON tokenizer's own normaliser, if any. Duplicate entries appended by concurrent runs are harmless.

    Returns one row per input row, including null and duplicate ids. Null text is treated as empty and has no tokens.
    Long texts are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    encoder = load_encoder(spark, tokenizer_path)
    contents = docs.select(doc_id(), sanitize_text()).withColumn(
        "content_digest", _content_digest(encoder)
    )
    digests = materialized(
        contents.withColumn("n_bytes", F.octet_length("text").cast("bigint")).drop(
            "text"
        )
    )
    cached_counts = _read_cached_counts(spark, cache_path, encoder.version)
    cache_misses = Lookup.of(
        digests.select("content_digest")
        .distinct()
        .join(cached_counts, "content_digest", "left_anti")
    )
    if cache_misses.size:
        new_counts = map_texts(
            _distinct_cache_misses(contents.drop("doc_id"), digests, cache_misses),
            "n_tokens bigint",
            lambda batch: [np.diff(encoder.encode(batch["text"])[1])],
            ENCODE_BYTES,
        )
        entries = new_counts.withColumn("tokenizer_version", F.lit(encoder.version))
        with small_batches(spark):
            entries.write.mode("append").partitionBy("tokenizer_version").parquet(
                cache_path
            )
    doc_counts = salted_join(
        digests,
        _read_cached_counts(spark, cache_path, encoder.version),
        ["content_digest"],
        "left",
    )
    return doc_counts.select("doc_id", "n_bytes", "n_tokens")


def _content_digest(encoder: Encoder | SentencePieceEncoder) -> Column:
    if not encoder.normalizes:
        return F.unhex(F.sha2("text", 256))

    @F.arrow_udf("binary")
    def normalized_digest(texts: pa.Array) -> pa.Array:
        normalized_texts = (encoder.normalized(text.as_py()) for text in texts)
        return pa.array(
            [hashlib.sha256(text.encode()).digest() for text in normalized_texts],
            pa.binary(),
        )

    return normalized_digest("text")


def _read_cached_counts(spark: SparkSession, path: str, version: str) -> DataFrame:
    cache = (
        spark.read.schema(CACHE_SCHEMA).parquet(path)
        if files.exists(spark, path)
        else spark.createDataFrame([], CACHE_SCHEMA)
    )
    entries = cache.filter(F.col("tokenizer_version") == version)
    return entries.groupBy("content_digest").agg(F.min("n_tokens").alias("n_tokens"))


def _distinct_cache_misses(
    contents: DataFrame, digests: DataFrame, cache_misses: Lookup
) -> DataFrame:
    """Return one text per uncached digest. Small miss sets are filtered at the scan; large ones shuffle texts once."""
    if not cache_misses.is_small():
        return contents.dropDuplicates(["content_digest"]).join(
            cache_misses.rows, "content_digest", "left_semi"
        )
    texts, keys = (
        cache_misses.join(df, ["content_digest"], "left_semi")
        for df in (contents, digests)
    )
    return deduplicate_by_key(texts, "content_digest", keys)
