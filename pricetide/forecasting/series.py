"""Daily price series, the input to every forecast: at most one `y` per `product_id` and date `ds`.

A series is either in long format or packed into one row, with arrays of ascending epoch `days` and their `prices`.
Its length is bounded by the date range, so a series fits in one task regardless of how often its product was loaded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.operators.models import (
    MIN_SERIES_DAYS,
    Day,
    compute_daily_totals,
    forecast_input,
    mean_price,
    is_forecast_eligible,
)
from pricetide.operators.skew import estimate_partition_count

HORIZON_DAYS = 30


def drop_undated_rows(forecast_input_df: DataFrame) -> DataFrame:
    """Drop forecast-input rows with a null `ds`, which aggregate the undated prices."""
    return forecast_input_df.filter(F.col("ds").isNotNull())


def build_price_series(history_df: DataFrame, today: Day) -> DataFrame:
    """Build daily price series for forecast-eligible products."""
    return drop_undated_rows(forecast_input(history_df, today))


def pack_series(series_df: DataFrame) -> DataFrame:
    """Pack long-format series into one row per product."""
    return _pack_and_filter(series_df, F.lit(True), estimate_partition_count(series_df))


def build_packed_series(history_df: DataFrame, today: Day) -> DataFrame:
    """Build the packed equivalent of `build_price_series`, checking eligibility and packing in one aggregation."""
    daily_df = compute_daily_totals(history_df).select(
        "product_id", "ds", "n_rows", mean_price()
    )
    return _pack_and_filter(
        daily_df,
        is_forecast_eligible(F.sum("n_rows"), F.max("ds"), today),
        estimate_partition_count(history_df),
    )


def _pack_and_filter(
    daily_df: DataFrame, is_eligible: Column, num_partitions: int
) -> DataFrame:
    """Pack eligible series. Partition size bounds fit memory, as an Arrow batch holds thousands of series of any length."""
    point = F.when(
        F.col("ds").isNotNull() & F.col("y").isNotNull(),
        F.struct(F.unix_date("ds").alias("day"), "y"),
    )
    return (
        daily_df.repartition(num_partitions, "product_id")
        .groupBy("product_id")
        .agg(
            F.sort_array(F.collect_list(point)).alias("points"),
            is_eligible.alias("wanted"),
        )
        .filter(F.col("wanted") & (F.size("points") > 0))
        .select(
            "product_id",
            F.col("points.day").alias("days"),
            F.col("points.y").alias("prices"),
        )
    )


def filter_by_min_days(
    packed_df: DataFrame, min_days: int = MIN_SERIES_DAYS
) -> DataFrame:
    """Keep packed series with at least `min_days` days."""
    return packed_df.filter(F.size("days") >= min_days)


def first_day() -> Column:
    """Return the first day of a packed series."""
    return F.try_element_at("days", F.lit(1))


def last_day() -> Column:
    """Return the last day of a packed series."""
    return F.try_element_at("days", F.lit(-1))


def future_days(days: int = HORIZON_DAYS) -> Column:
    """Return an array of the next `days` epoch days after the end of a packed series."""
    return F.sequence(last_day() + 1, last_day() + days)


def with_future_dates(products_df: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Explode each row into the `days` dates after its `last_ds`, adding `date` and a 1-based `horizon`."""
    horizons_df = products_df.withColumn(
        "horizon", F.explode(F.sequence(F.lit(1), F.lit(days)))
    )
    return horizons_df.withColumn("date", F.date_add("last_ds", F.col("horizon")))


def forecast_calendar(series_df: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Return each series' observed days at `horizon` 0, followed by `days` future dates with a null `y`."""
    is_last = F.col("ds") == F.max("ds").over(Window.partitionBy("product_id"))
    horizon = F.col("horizon")
    return (
        series_df.withColumn("reach", F.when(is_last, days).otherwise(0))
        .withColumn("horizon", F.explode(F.sequence(F.lit(0), "reach")))
        .withColumns(
            {"ds": F.date_add("ds", horizon), "y": F.when(horizon == 0, F.col("y"))}
        )
        .drop("reach")
    )


def too_short(series_df: DataFrame) -> DataFrame:
    """Return the products whose series have too few days to fit a model."""
    return (
        series_df.groupBy("product_id")
        .agg(F.count("*").alias("n_days"))
        .filter(F.col("n_days") < MIN_SERIES_DAYS)
    )
