"""Load-level operations on the history: row counts, freshness, deduplication and comparison with a new batch."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.times import date_of, to_year_month
from pricetide.operators.lifecycle import compute_daily_presence
from pricetide.operators.models import rename_product_key, newest_rows
from pricetide.operators.skew import estimate_partition_count, with_running_aggregate
from pricetide.schemas import BATCH

COMPARED_COLUMNS = ("title", "price", "category", "description", "image")


def load_counts(history: DataFrame) -> DataFrame:
    """Return the row and product counts of each load, and the cumulative row count after it."""
    loads = history.groupBy(F.col("_synched").alias("synched_at")).agg(
        F.count("*").alias("rows_loaded"), F.count_distinct("id").alias("products")
    )
    return with_running_aggregate(
        loads, "rows_in_table", F.sum, "rows_loaded", ["synched_at"]
    )


def load_freshness(
    history: DataFrame, late_after: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count rows, products missing since the previous day and late-arriving rows for each calendar day of the history."""
    lag = F.col("_synched") - F.col("loaded_at")
    dated = history.filter(F.col("loaded_at").isNotNull()).withColumn(
        "ds", date_of("loaded_at")
    )
    calendar = dated.agg(F.sequence(F.min("ds"), F.max("ds")).alias("days")).select(
        F.explode("days").alias("ds")
    )
    daily_stats = dated.groupBy("ds").agg(
        F.count("*").alias("n_rows"),
        F.count_if(lag > F.lit(late_after)).alias("late_rows"),
        F.floor(F.max(lag).cast("decimal(20,6)"))
        .cast("bigint")
        .alias("max_lag_seconds"),
    )
    count_cols = ["n_rows", "products", "missed_products", "late_rows"]
    freshness = calendar.join(daily_stats, "ds", "left").join(
        compute_daily_presence(history), "ds", "left"
    )
    return freshness.fillna(0, count_cols).select("ds", *count_cols, "max_lag_seconds")


def deduplicate_rows(history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate the history on all batch columns.

    Each output row has its group's earliest `_synched`, its row count as `copies` and any `extra_aggs`.
    Rows are evenly range-partitioned by month and product, so they can be written by month without another shuffle.
    """
    # Rows that include all text columns are wide, so use half the usual number of rows per partition.
    n_partitions = 2 * estimate_partition_count(history)
    return (
        history.withColumn("_month", to_year_month("loaded_at"))
        .repartitionByRange(n_partitions, "_month", "id", "loaded_at", "price")
        .groupBy("_month", *BATCH)
        .agg(
            F.min("_synched").alias("_synched"),
            F.count("*").alias("copies"),
            *extra_aggs,
        )
        .drop("_month")
    )


def match_batch(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Add to each batch row the count of history rows matching on `id` and `loaded_at`, and the resulting `action`."""
    # A batch has few distinct dates (bounded by the calendar), so broadcast them to prune most history before any shuffle.
    batch_dates = F.broadcast(
        batch.select(date_of("loaded_at").alias("batch_date")).distinct()
    )
    existing = (
        history.join(
            batch_dates,
            date_of("loaded_at").eqNullSafe(F.col("batch_date")),
            "left_semi",
        )
        .groupBy(
            *(
                F.col(name).alias(f"known_{name}")
                for name in ("id", "loaded_at", "price")
            )
        )
        .agg(F.count("*").alias("copies"))
    )
    join_condition = (F.col("id") == F.col("known_id")) & F.col("loaded_at").eqNullSafe(
        F.col("known_loaded_at")
    )
    matches = (
        existing.join(batch, join_condition)
        .groupBy("id")
        .agg(
            F.sum("copies").alias("matches"),
            F.bool_or(F.col("known_price") == F.col("price")).alias("same_price"),
        )
    )
    action = (
        F.when(F.col("same_price"), "already_loaded")
        .when(~F.col("same_price"), "conflict")
        .otherwise("inserted")
    )
    return batch.join(matches, "id", "left").select(
        *batch.columns,
        F.coalesce("matches", F.lit(0)).alias("matches"),
        action.alias("action"),
    )


def batch_changes(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Classify each product as new, missing, changed or unchanged in the batch, and list the changed columns."""
    old = newest_rows(history, through=COMPARED_COLUMNS[-1]).select(
        "product_id", F.struct(*COMPARED_COLUMNS).alias("old")
    )
    new = rename_product_key(batch).select(
        "product_id", F.struct(*COMPARED_COLUMNS).alias("new")
    )
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c)
            for c in COMPARED_COLUMNS
        ),
    )
    change_type = (
        F.when(F.col("old").isNull(), "new")
        .when(F.col("new").isNull(), "missing")
        .when(changed_columns != "", "changed")
        .otherwise("unchanged")
    )
    return old.join(new, "product_id", "full").select(
        "product_id",
        change_type.alias("change"),
        F.when(change_type == "changed", changed_columns).alias("changed_columns"),
        F.col("old.price").alias("old_price"),
        F.col("new.price").alias("new_price"),
    )
