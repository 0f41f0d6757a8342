"""Batch and streaming readers that apply the declared schemas to the input datasets."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.schemas import DATASET_SCHEMAS, to_ddl
from pricetide.sources import files

SPLIT_BYTES = 128 << 20
MICRO_BATCH_BYTES = 256 << 30

# Unique key of each dataset that contains unparsed JSON or CSV.
_RAW_DATASET_KEYS = {
    "api_responses": "response_id",
    "product_records": "record_id",
    "csv_files": "file_id",
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet data from `path` using the named dataset's schema."""
    return _repartition_for_parsing(
        spark.read.schema(to_ddl(DATASET_SCHEMAS[name])).parquet(path), path, name
    )


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows of a dataset."""
    return read_path(spark, dataset_path(data_dir, name), name)


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Read a dataset as a stream that processes each file once, in micro-batches of bounded size."""
    reader = spark.readStream.schema(to_ddl(DATASET_SCHEMAS[name])).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default, the file source skips files that are moved in a week or more after they were written.
    reader = reader.option("maxFileAge", "36500d")
    # The file source requires a directory or glob; the braces form a glob that also matches a single file.
    return reader.parquet(dataset_path(data_dir, f"{{{name}}}"))


def _repartition_for_parsing(df: DataFrame, path: str, name: str) -> DataFrame:
    """Repartition raw input to parallelize parsing when there is less than one full split per core.

    Parsing costs far more than the shuffle. Larger inputs already have enough parallelism and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        name in _RAW_DATASET_KEYS
        and 0 < files.total_bytes(df.sparkSession, path) < parallelism * SPLIT_BYTES
    ):
        return df.repartition(parallelism, _RAW_DATASET_KEYS[name])
    return df
