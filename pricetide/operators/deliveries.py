"""All-or-nothing validation of deliveries. A delivery is one API response, one batch of JSON lines or one CSV file.

All sources are normalized to a common schema with at least one row per delivery: `delivery_id`, `arrived_at`, the
batch columns, `valid` (false for a quarantined record, null when there is no record) and `fault`. A non-null `fault`
rejects the entire delivery.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.operators import csv_files, records
from pricetide.operators.skew import Lookup
from pricetide.schemas import BATCH

LOADED, REFUSED = "loaded", "refused"


def reply_rows(replies: DataFrame) -> DataFrame:
    """Convert API responses to delivery rows. Failed or unparseable responses are rejected."""
    response_error = F.nullif("outcome", F.lit("ok"))
    return _to_delivery_rows(
        records.validate_responses(replies, with_payload=True),
        "response_id",
        "record_index",
        response_error,
    )


def line_rows(lines: DataFrame) -> DataFrame:
    """Convert JSON lines to delivery rows, with one delivery per `batch_id`."""
    return _to_delivery_rows(
        records.validate_lines(lines), "batch_id", "record_id", unusable=F.lit(None)
    )


def _to_delivery_rows(
    validated: DataFrame, delivery_key: str, record_key: str, unusable: Column
) -> DataFrame:
    """Normalize validated records to the delivery schema.

    An invalid record does not reject its delivery. It keeps its position, `payload` and `errors` for quarantine.
    """
    is_valid = records.is_valid()
    return validated.select("*", records.flat_columns()).select(
        F.col(delivery_key).cast("string").alias("delivery_id"),
        F.col("fetched_at").alias("arrived_at"),
        *(
            F.nullif(name, F.lit("")).alias(name) if dtype == "string" else name
            for name, dtype in BATCH.items()
        ),
        is_valid.alias("valid"),
        F.coalesce(unusable, F.when(is_valid, records.load_error())).alias("fault"),
        delivery_key,
        record_key,
        "fetched_at",
        F.when(~is_valid, F.col("payload")).alias("payload"),
        "errors",
    )


def file_rows(files: DataFrame) -> DataFrame:
    """Convert CSV files to delivery rows. An error in any row rejects the entire file."""
    return csv_files.parse_typed_rows(files).select(
        F.col("file_id").cast("string").alias("delivery_id"),
        "arrived_at",
        *BATCH,
        F.when(F.col("row_index").isNotNull(), True).alias("valid"),
        F.coalesce(
            *(f"errors.{location}" for location in csv_files.ERROR_LOCATIONS)
        ).alias("fault"),
    )


def exported_rows(texts: DataFrame) -> DataFrame:
    """Convert raw CSV export rows to one delivery per `response_id`. An error in any row rejects that response."""
    return csv_files.cast_batch_columns(
        texts.withColumns({name: F.nullif(name, F.lit("")) for name in BATCH})
    ).select(
        F.col("response_id").alias("delivery_id"),
        F.col("loaded_at").alias("arrived_at"),
        *BATCH,
        F.lit(True).alias("valid"),
        F.coalesce(*map(csv_files.column_error, BATCH)).alias("fault"),
    )


def mark_stored(
    lines: DataFrame, loaded: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """In batches that have been appended to, flag lines already loaded or quarantined by an earlier run as `stored`.

    A line with the same id as a loaded row but different values gets a `repeated_id` fault.
    """
    loaded_hashes = Lookup.of(
        loaded.select("delivery_id", "id", F.xxhash64(*BATCH).alias("loaded_as"))
    )
    quarantined_keys = Lookup.of(
        quarantined.select(
            "delivery_id", "record_id", F.lit(True).alias("set_aside")
        ).distinct()
    )
    hash_matches = F.when(F.col("valid"), F.col("loaded_as") == F.xxhash64(*BATCH))
    status_columns = {
        "stored": F.coalesce(hash_matches, "set_aside", F.lit(False)),
        "fault": F.coalesce("fault", F.when(~hash_matches, "repeated_id")),
    }
    flagged = quarantined_keys.join(
        loaded_hashes.join(lines, ["delivery_id", "id"]), ["delivery_id", "record_id"]
    ).withColumns(status_columns)
    return flagged.drop("loaded_as", "set_aside")


def validate_deliveries(rows: DataFrame, is_stored: Column | None = None) -> DataFrame:
    """Return each delivery's `outcome`, one rejection `reason` if any, and its record and loaded row counts.

    Rows matching `is_stored` are validated but excluded from the counts.
    """
    valid_if_new = (
        F.col("valid") if is_stored is None else F.when(~is_stored, F.col("valid"))
    )
    has_duplicate_ids = F.count_distinct(
        F.when(F.col("valid"), F.col("id"))
    ) < F.count_if("valid")
    totals = rows.groupBy("delivery_id").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.coalesce(F.min("fault"), F.when(has_duplicate_ids, "repeated_id")).alias(
            "reason"
        ),
        F.count(valid_if_new).alias("records"),
        F.count_if(valid_if_new).alias("valid_records"),
    )
    is_accepted = F.col("reason").isNull()
    return totals.select(
        "delivery_id",
        "arrived_at",
        F.when(is_accepted, LOADED).otherwise(REFUSED).alias("outcome"),
        "reason",
        "records",
        (F.col("records") - F.col("valid_records")).alias("invalid_records"),
        F.when(is_accepted, F.col("valid_records")).otherwise(0).alias("rows_loaded"),
    )


def filter_accepted_rows(
    rows: DataFrame, validation_results: DataFrame, n_rejected: int
) -> DataFrame:
    """Return the valid rows of accepted deliveries. `n_rejected` is the number of rejected deliveries."""
    rejected = validation_results.filter(F.col("outcome") == REFUSED).select(
        "delivery_id", "reason"
    )
    flagged = Lookup(rejected, n_rejected).join(rows.filter("valid"), ["delivery_id"])
    return flagged.filter(F.col("reason").isNull()).select("delivery_id", *BATCH)


def to_validated_batch(rows: DataFrame) -> DataFrame:
    """Return the valid rows as one typed batch, for jobs without a load log. Any `fault` fails the job."""
    failure = F.raise_error(F.concat(F.lit("The batch is refused: "), "fault"))
    return rows.filter(
        F.when(F.col("fault").isNotNull(), failure).otherwise(F.col("valid"))
    ).select(*BATCH)
