"""Jobs that validate raw JSON, write the valid records and quarantine the invalid ones."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.times import to_year_month
from pricetide.operators import records
from pricetide.operators.skew import Lookup
from pricetide.schemas import BATCH, DATASET_SCHEMAS
from pricetide.session import cached, materialized, run_concurrently
from pricetide.sources import handover
from pricetide.sources.table import Partitioning, Table
from pricetide.sources.warehouse import Warehouse, quarantine_table

logger = logging.getLogger(__name__)

_RESPONSE_POSITION_SCHEMA = {"response_id": "string", "record_index": "int"}
EXPORTED_RECORDS_SCHEMA = records.RAW_BATCH_SCHEMA | _RESPONSE_POSITION_SCHEMA
INVALID_RESPONSE_RECORDS_SCHEMA = _RESPONSE_POSITION_SCHEMA | {
    "fetched_at": "timestamp_ntz",
    "payload": "string",
    "errors": "string",
}
FLAT_RECORDS_SCHEMA = (
    {"record_id": "bigint", "batch_id": "bigint"} | BATCH | {"loadable": "boolean"}
)


class FetchReport(NamedTuple):
    """Fetch and validation counts for the API responses processed in one call."""

    failed_fetches: int
    records_fetched: int
    invalid_records: int


def invalid_reply_records(warehouse: Warehouse) -> Table:
    """Return the quarantine table for raw records that fail schema validation, from loaded or rejected responses."""
    return warehouse.quarantine(
        "invalid_reply_records", INVALID_RESPONSE_RECORDS_SCHEMA
    )


def invalid_lines(warehouse: Warehouse) -> Table:
    """Return the quarantine table for raw JSON lines that fail schema validation, with their errors."""
    return warehouse.quarantine(
        "invalid_lines", DATASET_SCHEMAS["product_records"] | {"errors": "string"}
    )


def duplicate_ids_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table for valid raw JSON lines whose id is duplicated within their batch."""
    return warehouse.quarantine(
        "repeated_ids",
        DATASET_SCHEMAS["product_records"] | {"id": "bigint", "copies": "bigint"},
    )


def unique_records_table(warehouse: Warehouse) -> Table:
    """Return the table of valid records whose id is unique within their batch."""
    return warehouse.table("unique_records", FLAT_RECORDS_SCHEMA)


def export_responses(
    responses: DataFrame, valid_dir: str, invalid_dir: str
) -> FetchReport:
    """Export the valid records of API responses to CSV and quarantine the invalid ones unchanged.

    To avoid many small files, responses share output files and each row carries its response id after the batch
    columns. Numbers are written unrounded; ingestion checks whether they fit the target types.
    """
    columns = (
        "outcome",
        *INVALID_RESPONSE_RECORDS_SCHEMA,
        records.flat_columns(records.RAW_BATCH_SCHEMA),
    )
    counts = (
        F.count_if(F.col("outcome") != "ok"),
        F.count("errors"),
        F.count_if(~records.is_valid()),
    )
    validated = materialized(
        records.validate_responses(responses, with_payload=True).select(*columns)
    )
    report = FetchReport(*validated.agg(*counts).first())
    by_month = Partitioning("fetch_month", to_year_month("loaded_at"))
    # With no valid records this writes no file, but it still supersedes the previous export.
    writes = [
        lambda: handover.write_csv(
            validated.filter(records.is_valid()),
            valid_dir,
            EXPORTED_RECORDS_SCHEMA,
            by_month,
        )
    ]
    if report.invalid_records:
        writes.append(
            lambda: _quarantine_new_records(
                records.invalid_records(validated), invalid_dir
            )
        )
    run_concurrently(responses.sparkSession, *writes)
    logger.log(logging.WARNING if report.failed_fetches else logging.INFO, "%s", report)
    return report


def _quarantine_new_records(invalid: DataFrame, invalid_dir: str) -> None:
    """Append records not yet quarantined for their fetch date, keyed on response id and record index."""
    quarantine = quarantine_table(
        invalid.sparkSession, invalid_dir, INVALID_RESPONSE_RECORDS_SCHEMA
    )
    if quarantine.last_label() is not None:
        incoming = invalid.withColumn(
            "response_id", F.col("response_id").cast("string")
        )
        invalid = incoming.join(
            quarantine.read_partitions(incoming),
            [*_RESPONSE_POSITION_SCHEMA],
            "left_anti",
        )
        if invalid.isEmpty():
            return
    quarantine.append(invalid)


def read_exported_records(spark: SparkSession, valid_dir: str) -> DataFrame:
    """Read the latest export of API responses as string columns."""
    return handover.read_text(
        spark,
        handover.get_latest_export_path(spark, valid_dir),
        EXPORTED_RECORDS_SCHEMA,
    )


def quarantine_invalid(
    warehouse: Warehouse, validated: DataFrame, label: str | None = None
) -> DataFrame:
    """Append the lines that failed validation to `invalid_lines` and return them."""
    return invalid_lines(warehouse).append(records.invalid_records(validated), label)


def split_duplicate_ids(
    warehouse: Warehouse, validated: DataFrame, label: str | None = None
) -> DataFrame:
    """Route each valid line to `duplicate_ids_table` or `unique_records_table` and return the duplicates."""
    key_columns = ["batch_id", "id"]
    with cached(
        records.select_valid_records(validated, *DATASET_SCHEMAS["product_records"])
    ) as valid:
        with cached(
            valid.groupBy(*key_columns)
            .agg(F.count("id").alias("copies"))
            .filter(F.col("copies") > 1)
        ) as duplicate_keys:
            joined = Lookup(duplicate_keys, duplicate_keys.count()).join(
                valid, key_columns
            )
            unique_records_table(warehouse).append(
                joined.filter(F.col("copies").isNull()), label
            )
            return duplicate_ids_table(warehouse).append(
                joined.filter(F.col("copies").isNotNull()), label
            )
