"""Predefined corpus jobs. Each takes `(spark, data_dir)`, where `data_dir` holds one `<name>.parquet` per table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm import (
    decontamination,
    language,
    near_duplicates,
    pii,
    quality,
    token_counts,
    token_shards,
    warc,
)
from pricetide.llm.mixing import Mixture, MixtureConfig
from pricetide.llm.pii_candidates import KINDS
from pricetide.llm.pii_examples import generate_synthetic_examples
from pricetide.llm.tokenizing import resolve_tokenizer_path
from pricetide.session import new_scratch_path
from pricetide.sources.datasets import dataset_path

CONTEXT_TOKENS = 1024
EOS_TOKEN_ID = 2

_SOURCES_BY_DOMAIN = {
    "web": range(10),
    "news": range(10, 15),
    "books": range(15, 18),
    "manuals": range(18, 20),
}
TRAINING_MIX = MixtureConfig(
    domains={
        f"src{source_id}": domain
        for domain, source_ids in _SOURCES_BY_DOMAIN.items()
        for source_id in source_ids
    },
    domain_weights={
        "web": 0.4,
        "news": 0.2,
        "books": 0.2,
        "manuals": 0.15,
        "other": 0.05,
    },
    language_weights={"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0},
    corpus_share=0.7,
    max_epochs=2,
    seed=42,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages`, `benchmark` or `conversations` table."""
    return spark.read.parquet(dataset_path(data_dir, name))


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark and split its items into questions and answers."""
    return decontamination.split_items(read_table(spark, data_dir, "benchmark"))


def write_training_shards(
    docs: DataFrame, output_dir: str | None = None
) -> token_shards.TokenShards:
    """Write documents as shards of word-level token ids to a new directory, by default under the shared scratch path."""
    output_dir = output_dir or new_scratch_path(docs.sparkSession)
    return token_shards.write_shards(
        docs, output_dir, resolve_tokenizer_path("word_bpe_49k.json"), EOS_TOKEN_ID
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: strict-match counts by kind, all spans, and digests of strict matches and redacted text."""

    def serialize_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents")
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return pii.redact(
        docs, pii.train_detector(generate_synthetic_examples(docs))
    ).select(
        "doc_id",
        *map(count_certain_spans, KINDS),
        F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
        F.sha2("redacted", 256).alias("redacted_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 85% Jaccard similarity over 5-word shingles."""
    return near_duplicates.find_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        near_duplicates.NearDuplicateConfig(percent=85),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the two thirds that are not `held_out`.

    `score` is the prediction margin, and `rejected` flags low-confidence predictions.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return language.identify_language(
        docs, language.learn_dictionaries(docs.filter(~held_out))
    ).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        F.col("margin").alias("score"),
        (F.col("language") == language.UNDETERMINED).alias("rejected"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each time `TRAINING_MIX` samples a document."""
    return Mixture(read_table(spark, data_dir, "documents"), TRAINING_MIX).selection()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and perplexity, and whether it passes the quality filter."""
    return quality.assess_quality(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and byte-level tokens per document with a cold cache, and flag documents over the context length."""
    docs = read_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), new_scratch_path(spark)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and resolve revisit records."""
    archive_dir = new_scratch_path(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.resolve_revisits(warc.read_records(spark, archive_dir))


ARCHIVED_PAGES_SQL = f"""
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), referred AS (
    SELECT *, nullif(min(page_id) FILTER (payload_bytes >= {warc.MIN_REVISIT_BYTES}) OVER same, page_id) AS refers_to
    FROM payloads WINDOW same AS (PARTITION BY payload_digest)
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referred"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and report which benchmark items they contain."""
    return decontamination.flag_contaminated(
        read_table(spark, data_dir, "documents"), read_benchmark_items(spark, data_dir)
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token shards, then read back each document's location, length and checksum."""
    return write_training_shards(read_table(spark, data_dir, "documents")).checksums()
