"""Job that recovers quarantined JSON lines whose only errors are quoted numbers and null optional fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators import records
from pricetide.operators.skew import Lookup
from pricetide.plans import fetch
from pricetide.plans.append import with_load_metadata
from pricetide.schemas import BATCH, DATASET_SCHEMAS
from pricetide.session import materialized
from pricetide.sources.warehouse import Origin, Warehouse

RECOVERED = "recovered"


def replay_quarantine(warehouse: Warehouse, valid_keys: DataFrame) -> DataFrame:
    """Repair and revalidate quarantined lines, append those that pass to the history, and return each line's outcome.

    `valid_keys` holds the `batch_id` and `id` of the originally valid records. The `outcome` is "still_invalid",
    "unloadable", "repeated_id" or `RECOVERED`; the batch columns are populated only for recovered lines. The
    quarantine is not modified, and records loaded by a previous replay are not loaded again.
    """
    key_columns = ["batch_id", "id"]
    lines = (
        fetch.invalid_lines(warehouse)
        .read()
        .select(*DATASET_SCHEMAS["product_records"])
        .distinct()
    )
    flattened = records.repair_and_validate_lines(lines).select(
        "*", records.flat_columns()
    )
    failure_reason = F.when(~records.is_valid(), "still_invalid").when(
        records.load_error().isNotNull(), "unloadable"
    )
    repaired = materialized(
        flattened.select(
            "record_id", "batch_id", "errors", failure_reason.alias("fault"), *BATCH
        )
    )
    key_counts = (
        valid_keys.select(*key_columns)
        .union(repaired.filter(records.is_valid()).select(*key_columns))
        .groupBy(*key_columns)
        .count()
    )
    outcome = F.coalesce(
        "fault", F.when(F.col("count") > 1, "repeated_id").otherwise(RECOVERED)
    )
    normalized_columns = {
        name: F.nullif(name, F.lit("")) if dtype == "string" else F.col(name)
        for name, dtype in BATCH.items()
    }
    batch_columns = (
        F.when(outcome == RECOVERED, column).alias(name)
        for name, column in normalized_columns.items()
    )
    duplicate_keys = Lookup.of(key_counts.filter(F.col("count") > 1))
    results = duplicate_keys.join(repaired, key_columns).select(
        "record_id", "batch_id", outcome.alias("outcome"), *batch_columns
    )

    already_replayed = warehouse.history.read().filter(
        F.col("_origin") == Origin.REPLAY
    )
    new_rows = materialized(
        results.filter(F.col("outcome") == RECOVERED)
        .withColumn("delivery_id", F.col("batch_id").cast("string"))
        .join(
            already_replayed.select(F.col("_delivery_id").alias("delivery_id"), "id"),
            ["delivery_id", "id"],
            "left_anti",
        )
    )
    if not new_rows.isEmpty():
        warehouse.history.append(with_load_metadata(new_rows, Origin.REPLAY))
    return results
