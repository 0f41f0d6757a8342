"""The CSV handover format: a header, the batch columns in order, quotes escaped by doubling and literal backslashes."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.csv_text import cast_text
from pricetide.schemas import BATCH, Columns, to_ddl
from pricetide.sources import files
from pricetide.sources.table import Partitioning, Table

_EXPORTS_DIR = "_exports"
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # Without this option, a NUL character next to a quote is dropped.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    # Multiline CSV files are not splittable, so keep them small.
    "maxRecordsPerFile": "100000",
}
# The fastest gzip level compresses history data about 10x. The files are already unsplittable, so no parallelism is lost.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(
    df: DataFrame,
    path: str,
    schema: Columns = BATCH,
    partitioning: Partitioning | None = None,
    gzip: bool = False,
) -> str:
    """Export a DataFrame as CSV and return the export directory.

    Each export gets a new directory and supersedes earlier exports under `path`. Exports are hidden from file listings,
    so readers must go through `get_latest_export_path` and never pick up stale files.
    """
    options = _CSV_OPTIONS | (_GZIP_OPTIONS if gzip else {})
    Table(
        df.sparkSession, f"{path}/{_EXPORTS_DIR}", schema, partitioning, "csv", options
    ).replace(df)
    return get_latest_export_path(df.sparkSession, path)


def has_exports(spark: SparkSession, path: str) -> bool:
    """Return whether anything has been exported to `path`."""
    return files.exists(spark, f"{path}/{_EXPORTS_DIR}")


def get_latest_export_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest committed export under `path`."""
    export_dirs = Table(spark, f"{path}/{_EXPORTS_DIR}", BATCH).folders()
    if not export_dirs:
        raise FileNotFoundError(f"Nothing was exported to {path}")
    return export_dirs[0]


def read_text(
    spark: SparkSession, export_dir: str, schema: Columns = BATCH
) -> DataFrame:
    """Read an export with all columns as strings. Only unquoted empty fields are null; malformed rows fail the read."""
    # Spark also reads `""` as null unless `nullValue` is a sentinel that never occurs in the data.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        mode="FAILFAST",
        recursiveFileLookup="true",
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv(export_dir, schema=to_ddl(dict.fromkeys(schema, "string")))


def read_csv(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export with the batch schema. Empty fields are null; malformed rows or invalid values fail the read."""
    return read_text(spark, export_dir).select(
        *(_cast_or_raise(name, dtype) for name, dtype in BATCH.items())
    )


def _cast_or_raise(name: str, dtype: str) -> Column:
    text = F.col(name)
    error = F.raise_error(F.concat(F.lit(f"Cannot read {name} as {dtype}: "), text))
    return F.when(
        text != "",
        text if dtype == "string" else F.coalesce(cast_text(text, dtype), error),
    ).alias(name)
