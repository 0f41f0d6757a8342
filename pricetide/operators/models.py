"""Core models over the price history: staging, status, latest details and the daily series.

Models take `today` as an argument instead of reading the system clock, so runs are reproducible. Rows are
aggregated to one per product, or per product and day, before any window function is applied. Window partition
size is therefore bounded by the number of days, however often a product is polled.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.money import to_cents
from pricetide.functions.times import date_of
from pricetide.operators.skew import (
    estimate_aggregate_partition_count,
    greatest_row,
    prefilter_max_rows,
)
from pricetide.schemas import DETAILS_SCHEMA

ACTIVE, OUT_OF_SALE = "active", "out_of_sale"
ACTIVE_DAYS = 30
MIN_ROWS = 30
MIN_SERIES_DAYS = 2

# A product's latest row is the maximum in this sort order. The detail columns are only deterministic tie-breakers.
NEWEST = (
    "loaded_at",
    "_synched",
    "price",
    "title",
    "category",
    "description",
    "image",
    "rating_rate",
    "rating_count",
)

Day = date | Column


def latest_order_prefix(column: str) -> Sequence[str]:
    """Return the prefix of `NEWEST` up to and including `column`, so that later columns can be pruned."""
    return NEWEST[: NEWEST.index(column) + 1]


def is_active(last_seen: Column, today: Day) -> Column:
    """Return whether the date of `last_seen` is on or after `today` minus `ACTIVE_DAYS`; null for null input."""
    return last_seen.cast("date") >= F.date_sub(F.lit(today), ACTIVE_DAYS)


def sale_status(last_seen: Column, today: Day) -> Column:
    """Derive `product_status` from the time a product was last seen."""
    return (
        F.when(is_active(last_seen, today), ACTIVE)
        .otherwise(OUT_OF_SALE)
        .alias("product_status")
    )


def is_forecast_eligible(
    positive_rows: Column, last_seen: Column, today: Day, min_rows: int = MIN_ROWS
) -> Column:
    """Return whether a product is active and has enough positive prices to be included in the forecast input."""
    return (positive_rows >= min_rows) & is_active(last_seen, today)


def rename_product_key(rows: DataFrame) -> DataFrame:
    """Rename the `id` column of history or batch rows to `product_id`, the key used by the models."""
    return rows.withColumnRenamed("id", "product_id")


def priced(rows: DataFrame) -> DataFrame:
    """Filter to rows with a positive price and a non-null `loaded_at`."""
    return rows.filter((F.col("price") > 0) & F.col("loaded_at").isNotNull())


def stage_history(history: DataFrame) -> DataFrame:
    """Return the full history with model column names and without load metadata."""
    return rename_product_key(history).select(
        "product_id", *DETAILS_SCHEMA, "loaded_at"
    )


def product_status(history: DataFrame, today: Day) -> DataFrame:
    """Return each product's last seen time, its title at that time and its sale status."""
    return with_status(
        _get_latest_rows(history, ["loaded_at", "title"]), today, ["title"]
    )


def newest_rows(history: DataFrame, through: str = NEWEST[-1]) -> DataFrame:
    """Return the latest row per product, with the `NEWEST` columns up to and including `through`."""
    return _get_latest_rows(history, latest_order_prefix(through))


def _get_latest_rows(history: DataFrame, order: Sequence[str]) -> DataFrame:
    return greatest_row(
        prefilter_max_rows(rename_product_key(history), ["product_id"], order[0]),
        ["product_id"],
        order,
    )


def with_status(
    latest: DataFrame, today: Day, columns: Sequence[str] = tuple(DETAILS_SCHEMA)
) -> DataFrame:
    """Select `columns` from each product's latest row and add `last_seen_date` and `product_status`."""
    last_seen = F.col("loaded_at")
    return latest.select(
        "product_id",
        *columns,
        last_seen.alias("last_seen_date"),
        sale_status(last_seen, today)
    )


def latest_products(history: DataFrame, today: Day) -> DataFrame:
    """Return each product's latest details, all taken from the same row, with its status."""
    return with_status(newest_rows(history), today)


def compute_daily_totals(history: DataFrame) -> DataFrame:
    """Compute the count and the sum in cents of positive prices per product and `ds` (null for undated rows).

    Totals are additive across loads. Whole cents sum exactly in a double and cannot overflow it.

    Most days have one row, so rows are repartitioned to a bounded size before aggregation. Partitioning by product and
    week still distributes skewed products, while letting later per-product aggregates benefit from partial aggregation.
    """
    positive_cents = F.when(F.col("price") > 0, to_cents("price").cast("double"))
    rows = rename_product_key(history).withColumns(
        {"ds": date_of("loaded_at"), "cents": positive_cents}
    )
    return (
        rows.withColumn("week", F.trunc("ds", "week"))
        .repartition(estimate_aggregate_partition_count(history), "product_id", "week")
        .groupBy("product_id", "week", "ds")
        .agg(
            F.sum("cents").alias("cents"),
            F.count("cents").alias("n_rows"),
            F.min("_synched").alias("first_synched"),
            F.max("_synched").alias("last_synched"),
        )
        .drop("week")
    )


def mean_price() -> Column:
    """Compute the mean price `y` from daily totals; null for a day without a positive price."""
    return F.try_divide("cents", F.col("n_rows") * 100).alias("y")


def compute_daily_means(history: DataFrame) -> DataFrame:
    """Compute the mean positive price `y` per product and date `ds`, omitting days without one."""
    return compute_daily_totals(priced(history)).select(
        "product_id", "ds", mean_price()
    )


def forecast_input(
    history: DataFrame, today: Day, min_rows: int = MIN_ROWS, ordered: bool = False
) -> DataFrame:
    """Return the daily mean prices of active products with at least `min_rows` positive prices.

    Rows are counted before daily aggregation. Undated rows also count and are grouped into one row with a null `ds`.
    See `filter_eligible_days` for `ordered`.
    """
    return filter_eligible_days(
        compute_daily_totals(history).select("*", mean_price()),
        today,
        min_rows=min_rows,
        ordered=ordered,
    )


def filter_eligible_days(
    days: DataFrame,
    today: Day,
    last_seen_col: str = "ds",
    min_rows: int = MIN_ROWS,
    ordered: bool = False,
) -> DataFrame:
    """Filter daily rows to the priced days of forecast-eligible products.

    `days` must have one row per product and `ds`, with `y`, `n_rows` and the column named by `last_seen_col`.

    If `ordered`, the result is range-partitioned by product and sorted by product and `ds`. The window below reuses that
    shuffle and sort, whereas sorting its output would evaluate it twice and add another shuffle.
    """
    if ordered:
        days = days.repartitionByRange("product_id").sortWithinPartitions(
            "product_id", "ds"
        )
    product_window = Window.partitionBy("product_id")
    is_eligible = is_forecast_eligible(
        F.sum("n_rows").over(product_window),
        F.max(last_seen_col).over(product_window),
        today,
        min_rows,
    )
    days = days.select("product_id", "ds", "y", is_eligible.alias("wanted"))
    return days.filter(F.col("wanted") & F.col("y").isNotNull()).drop("wanted")


def reconcile_daily_prices(observed: DataFrame, estimated: DataFrame) -> DataFrame:
    """Return one row per product and `ds`, with `y` as the mean positive observed price, falling back to the estimate.

    An estimate counts toward `n_rows` only when it is used as the fallback, and never affects the `seen` timestamp.
    """
    positive_price = F.when(F.col("price") > 0, F.col("price")).alias("price")
    day = date_of("loaded_at").alias("ds")
    observations = rename_product_key(observed).select(
        "product_id", day, positive_price, F.col("loaded_at").alias("seen")
    )
    estimates = rename_product_key(priced(estimated)).select(
        "product_id", day, F.col("price").alias("estimated_price")
    )
    observed_mean = F.try_divide(
        F.sum(to_cents("price").cast("double")), F.count("price") * 100
    )
    return (
        observations.unionByName(estimates, allowMissingColumns=True)
        .groupBy("product_id", "ds")
        .agg(
            F.coalesce(observed_mean, F.max("estimated_price").cast("double")).alias(
                "y"
            ),
            F.count("price").alias("n_observed"),
            F.max("estimated_price").alias("estimated_price"),
            F.max("seen").alias("seen"),
        )
        .withColumn(
            "n_rows", F.greatest("n_observed", F.col("y").isNotNull().cast("bigint"))
        )
    )


def check_forecast_eligibility(
    history: DataFrame, today: Day, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Label each product as eligible for forecasting or with the first eligibility rule it fails."""
    products = (
        compute_daily_totals(history)
        .groupBy("product_id")
        .agg(
            F.sum("n_rows").alias("positive_rows"),
            F.count(F.when(F.col("n_rows") > 0, F.col("ds"))).alias("series_days"),
            sale_status(F.max("ds"), today),
        )
    )
    eligibility = (
        F.when(F.col("positive_rows") < min_rows, "too_few_rows")
        .when(F.col("product_status") == OUT_OF_SALE, OUT_OF_SALE)
        .when(F.col("series_days") < MIN_SERIES_DAYS, "too_few_days")
        .otherwise("eligible")
    )
    return products.withColumn("verdict", eligibility)
