"""Jobs that incrementally merge new loads into stored models instead of rebuilding them from the full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.times import to_epoch_day
from pricetide.operators import models, sketches
from pricetide.operators.quality import validate_batch
from pricetide.schemas import DETAILS_SCHEMA
from pricetide.sources.table import Table
from pricetide.sources.warehouse import LATEST_PRODUCTS_SCHEMA, Warehouse

DAILY_TOTALS_SCHEMA = {
    "product_id": "bigint",
    "ds": "date",
    "cents": "double",
    "n_rows": "bigint",
    "first_synched": "timestamp_ntz",
    "last_synched": "timestamp_ntz",
}


def upsert_latest(
    warehouse: Warehouse, batch: DataFrame, today: models.Day
) -> DataFrame:
    """Upsert a batch into the latest-product table and return the table with the `action` taken on each product.

    A batch row replaces the entire stored row unless the batch row is older. All statuses are recomputed as of `today`.
    """
    validate_batch(batch)
    stored = warehouse.latest_products.read().withColumnRenamed(
        "last_seen_date", "loaded_at"
    )
    old, new = (
        df.select("product_id", F.struct("loaded_at", *DETAILS_SCHEMA).alias(side))
        for side, df in (("old", stored), ("new", models.rename_product_key(batch)))
    )
    is_not_older = F.col("old.loaded_at").isNull() | (
        F.col("new.loaded_at") >= F.col("old.loaded_at")
    )
    should_update = F.col("new").isNotNull() & is_not_older
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(should_update, "updated")
        .otherwise("kept")
    )
    merged = (
        old.join(new, "product_id", "full")
        .withColumn("action", action)
        .withColumn(
            "row",
            F.when(F.col("action") == "kept", F.col("old")).otherwise(F.col("new")),
        )
        .select("product_id", "row.*", "action")
    )
    table = warehouse.table(
        "latest_products",
        LATEST_PRODUCTS_SCHEMA | {"action": "string"},
        order=["product_id"],
    )
    return table.replace(models.with_status(merged, today, [*DETAILS_SCHEMA, "action"]))


def daily_totals_table(warehouse: Warehouse, name: str = "daily_prices") -> Table:
    """Return the daily totals table, sliced by day so that a merge rewrites only the affected days."""
    return warehouse.table(name, DAILY_TOTALS_SCHEMA, slicing=to_epoch_day("ds"))


def merge_daily_totals(table: Table, loads: DataFrame, label: str) -> DataFrame:
    """Merge history rows into the stored daily totals and return the rewritten slices. Idempotent per label."""

    def combine_totals(totals: DataFrame) -> DataFrame:
        return totals.groupBy("product_id", "ds").agg(
            F.sum("cents").alias("cents"),
            F.sum("n_rows").alias("n_rows"),
            F.min("first_synched").alias("first_synched"),
            F.max("last_synched").alias("last_synched"),
        )

    return table.merge(models.compute_daily_totals(loads), combine_totals, label)


def refresh_daily_prices(warehouse: Warehouse) -> Table:
    """Incrementally refresh the daily price table from the history writes made since the last call.

    Each merge is labelled with the last history write it covers, so the high-water mark and the rows are committed
    atomically. If the history was overwritten in the meantime, the table is fully rebuilt.
    """
    history = warehouse.history
    table = daily_totals_table(warehouse)
    history_labels = history.labels()
    last_merged_label = table.last_label()
    n_merged = (
        history_labels.index(last_merged_label) + 1
        if last_merged_label in history_labels
        else 0
    )
    if new_labels := history_labels[n_merged:]:
        new_rows = models.priced(history.read_writes(new_labels))
        if n_merged:
            merge_daily_totals(table, new_rows, new_labels[-1])
        else:
            table.replace(models.compute_daily_totals(new_rows), new_labels[-1])
    return table


def merge_product_sketches(warehouse: Warehouse, loads: DataFrame) -> Table:
    """Merge history rows into the stored HyperLogLog sketch for each category and day. The merge is idempotent."""

    def union_sketches(df: DataFrame) -> DataFrame:
        return df.groupBy("category", "ds").agg(
            F.hll_union_agg("sketch").alias("sketch")
        )

    table = warehouse.table(
        "daily_product_sketches",
        {"category": "string", "ds": "date", "sketch": "binary"},
    )
    table.merge(sketches.build_daily_product_sketches(loads), union_sketches)
    return table
