"""Read raw landed files into the schemas expected by validation. A missing path raises an error.

Files are identified by path and modification time, so an overwritten file is treated as a new delivery.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _read_text(spark: SparkSession, path: str, whole_files: bool) -> DataFrame:
    modified_at = F.col("_metadata.file_modification_time")
    return spark.read.text(
        path, wholetext=whole_files, recursiveFileLookup=True
    ).select(
        "value",
        "_metadata.file_name",
        F.concat_ws("@", "_metadata.file_path", F.unix_millis(modified_at)).alias(
            "identity"
        ),
        modified_at.cast("timestamp_ntz").alias("modified"),
    )


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV handover file as one row. For bulk exports, use `handover.read_csv` to read row by row."""
    return _read_text(spark, path, whole_files=True).select(
        F.col("identity").alias("file_id"),
        F.col("modified").alias("arrived_at"),
        F.col("value").alias("content"),
    )


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one row containing the body of a successful API response."""
    return _read_text(spark, path, whole_files=True).select(
        F.concat_ws("-", "file_name", F.md5("identity")).alias("response_id"),
        F.col("modified").alias("fetched_at"),
        F.lit(200).alias("status_code"),
        F.col("value").alias("body"),
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as one row per line. Files of any size are splittable, and each file is one batch."""
    return _read_text(spark, path, whole_files=False).select(
        F.monotonically_increasing_id().alias("record_id"),
        F.xxhash64("identity").alias("batch_id"),
        F.col("modified").alias("fetched_at"),
        F.col("value").alias("payload"),
    )
