"""Pipeline from raw documents to token shards: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes `(spark, docs, sf_dir)` and returns the input for the next stage, with the schema unchanged. The final
stage returns each written document's location, length and checksum, read back from the shards, plus the shard `folder`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm import decontamination, near_duplicates, quality, queries
from pricetide.llm.mixing import Mixture
from pricetide.session import materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outside their language's perplexity range."""
    return quality.drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (at least 80% similarity on 5-word shingles)."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, queries.read_benchmark_items(spark, sf_dir)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target weights. A document used in two epochs appears twice."""
    return Mixture(docs, queries.TRAINING_MIX).documents()


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, to: str | None = None
) -> DataFrame:
    """Write the documents as token shards and verify them by reading them back."""
    shards = queries.write_training_shards(docs, to)
    return shards.checksums().withColumn("folder", F.lit(shards.folder))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, to: str | None = None) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet in the shared directory.

    Shards are written to the new directory `to` if given, otherwise to the shared directory.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = {"to": to} if to and name == "token_shards" else {}
        docs = materialized(stage(spark, docs, sf_dir, **stage_kwargs))
    return docs
