"""Estimate yearly price change rates by category from the history, and use them for forecasting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.forecasting.lines import ABSOLUTE_TOLERANCE
from pricetide.forecasting.series import HORIZON_DAYS, with_future_dates
from pricetide.functions.money import zero_below
from pricetide.functions.times import date_of
from pricetide.operators.categories import DAYS_PER_YEAR, with_yearly_rate
from pricetide.operators.models import (
    MIN_ROWS,
    Day,
    rename_product_key,
    is_active,
    latest_order_prefix,
    priced,
)
from pricetide.operators.skew import (
    greatest_row,
    bloom_prefilter,
    compute_exact_medians,
)
from pricetide.session import materialized


def estimate_rates(
    trends_df: DataFrame,
    categories_df: DataFrame,
    rates_df: DataFrame,
    min_days: int = 30,
) -> DataFrame:
    """Return each category's median yearly price change, estimated from product trends, alongside its assumed rate."""
    # Materialize the rates before shuffling by value, because a retried task could round them differently.
    product_rates_df = materialized(
        trends_df.filter((F.col("n_days") >= min_days) & (F.col("level") > 0))
        .join(categories_df, "product_id")
        .select(
            "category",
            (DAYS_PER_YEAR * F.col("slope_per_day") / F.col("level")).alias("rate"),
        )
    )
    # Buckets are narrowest around zero, where most rates fall.
    medians_df = compute_exact_medians(
        product_rates_df,
        "category",
        "rate",
        band=F.floor(F.asinh(F.col("rate") * 1e3) * 1e3),
    )
    median_rate = zero_below((F.col("lower") + F.col("upper")) / 2, ABSOLUTE_TOLERANCE)
    estimates_df = medians_df.select(
        "category",
        F.col("total").alias("products"),
        median_rate.alias("estimated_rate"),
    )
    return with_yearly_rate(estimates_df, rates_df).withColumnRenamed(
        "yearly_rate", "assumed_rate"
    )


def rate_forecast(
    history_df: DataFrame, rates_df: DataFrame, today: Day, days: int = HORIZON_DAYS
) -> DataFrame:
    """Extrapolate the latest price at the category's rate, as a fallback for active products with too few rows to fit."""
    records_df = rename_product_key(history_df)
    has_positive_price = F.col("price") > 0
    # Select products without their string columns, which would force a sort-based aggregation of the whole history.
    fallback_products_df = (
        records_df.groupBy("product_id")
        .agg(
            F.count_if(has_positive_price).alias("n_rows"),
            F.max("loaded_at").alias("last_seen"),
            F.max(F.when(has_positive_price, F.col("loaded_at"))).alias("loaded_at"),
        )
        .filter((F.col("n_rows") < MIN_ROWS) & is_active(F.col("last_seen"), today))
    )
    candidates_df = bloom_prefilter(
        priced(records_df), fallback_products_df, ["product_id", "loaded_at"]
    )
    latest_prices_df = (
        greatest_row(candidates_df, ["product_id"], latest_order_prefix("category"))
        .join(
            fallback_products_df.selectExpr("product_id AS chosen"),
            F.col("product_id").eqNullSafe(F.col("chosen")),
            "left_semi",
        )
        .select(
            "product_id", "category", "price", date_of("loaded_at").alias("last_ds")
        )
    )
    price = (
        F.col("price") * (DAYS_PER_YEAR + F.col("yearly_rate") * F.col("horizon"))
    ).cast("double") / DAYS_PER_YEAR
    future_df = with_future_dates(with_yearly_rate(latest_prices_df, rates_df), days)
    return future_df.select(
        "product_id", "date", "horizon", price.alias("forecasted_price")
    )
