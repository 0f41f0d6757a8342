"""Product price analytics: daily aggregates, price changes, rolling statistics and outlier detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.money import to_cents, from_cents, percent_change
from pricetide.functions.times import date_of
from pricetide.operators.models import (
    rename_product_key,
    mean_price,
    newest_rows,
    latest_order_prefix,
    priced,
)
from pricetide.operators.skew import (
    HEAVY_ROWS,
    Lookup,
    greatest_row,
    compute_exact_medians,
    salted_join,
    split_heavy_keys,
    estimate_partition_count,
)


def _partition_priced_rows(history: DataFrame) -> DataFrame:
    """Add the date `ds` to priced rows and repartition them by product and day into partitions of bounded size."""
    priced_df = rename_product_key(priced(history)).withColumn(
        "ds", date_of("loaded_at")
    )
    return priced_df.repartition(estimate_partition_count(history), "product_id", "ds")


def daily_prices(history: DataFrame) -> DataFrame:
    """Compute the mean, min and max price, row count and distinct price count per product and day."""
    return (
        _partition_priced_rows(history)
        .groupBy("product_id", "ds", "price")
        .agg(F.count("*").alias("copies"))
        .groupBy("product_id", "ds")
        .agg(
            F.sum(to_cents("price").cast("double") * F.col("copies")).alias("cents"),
            F.sum("copies").alias("n_rows"),
            F.count("*").alias("n_prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .select(
            "product_id",
            "ds",
            mean_price(),
            "n_rows",
            "n_prices",
            "min_price",
            "max_price",
        )
    )


def price_changes(history: DataFrame) -> DataFrame:
    """Return the days on which a product's closing price differs from its previous closing price."""
    product_window = Window.partitionBy("product_id").orderBy("ds")
    return (
        greatest_row(
            _partition_priced_rows(history),
            ["product_id", "ds"],
            latest_order_prefix("price"),
        )
        .select(
            "product_id",
            "ds",
            F.lag("ds").over(product_window).alias("previous_ds"),
            F.lag("price").over(product_window).alias("old_price"),
            F.col("price").alias("new_price"),
        )
        .filter(F.col("new_price") != F.col("old_price"))
        .withColumn("change_pct", percent_change("old_price", "new_price"))
    )


def forward_fill(series: DataFrame) -> DataFrame:
    """Forward-fill `y` over missing days between observations, recording each value's age in `days_stale`."""
    gap = F.datediff(
        F.lead("ds").over(Window.partitionBy("product_id").orderBy("ds")), "ds"
    )
    return (
        series.withColumn("gap", F.coalesce(gap, F.lit(1)))
        .withColumn("days_stale", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
        .select(
            "product_id",
            F.date_add("ds", F.col("days_stale")).alias("ds"),
            "y",
            "days_stale",
        )
    )


def compute_rolling_stats(series: DataFrame, days: int = 30) -> DataFrame:
    """Compute the count, mean, min and max of each product's `y` over the `days` calendar days ending on each `ds`."""
    rolling_window = (
        Window.partitionBy("product_id").orderBy("day").rangeBetween(1 - days, 0)
    )
    return series.withColumn("day", F.unix_date("ds")).select(
        "product_id",
        "ds",
        "y",
        F.count("*").over(rolling_window).alias("n_days"),
        F.avg("y").over(rolling_window).alias(f"mean_{days}d"),
        F.min("y").over(rolling_window).alias(f"min_{days}d"),
        F.max("y").over(rolling_window).alias(f"max_{days}d"),
    )


def price_outliers(
    history: DataFrame, factor: int = 3, heavy_rows: int = HEAVY_ROWS
) -> DataFrame:
    """Return positive prices that are more than `factor` times above or below their product's exact lower median."""
    price, median = F.col("cents"), F.col("median")
    return (
        _flag_outliers(history.filter(F.col("price") > 0), factor, heavy_rows)
        .filter("is_outlier")
        .select(
            "product_id",
            "loaded_at",
            from_cents(price).alias("price"),
            from_cents(median).alias("median_price"),
            F.when(price > median, "high").otherwise("low").alias("direction"),
        )
    )


def compute_daily_totals_without_outliers(
    history: DataFrame, factor: int = 3, heavy_rows: int = HEAVY_ROWS
) -> DataFrame:
    """Count and average positive non-outlier prices per product and day, and count outliers in `rows_dropped`."""
    inlier_cents = F.when(~F.col("is_outlier"), F.col("cents").cast("double"))
    return (
        _flag_outliers(history, factor, heavy_rows)
        .groupBy("product_id", date_of("loaded_at").alias("ds"))
        .agg(
            F.sum(inlier_cents).alias("cents"),
            F.count(inlier_cents).alias("n_rows"),
            F.count_if("is_outlier").alias("rows_dropped"),
        )
        .select("product_id", "ds", "n_rows", mean_price(), "rows_dropped")
    )


def _flag_outliers(history: DataFrame, factor: int, heavy_rows: int) -> DataFrame:
    """Return each row's price in `cents` (null unless positive), its product's `median` and an `is_outlier` flag.

    Medians of non-skewed products use a window function. Medians of heavy keys are computed from histograms and
    joined back to their rows.
    """
    price, median = F.col("cents"), F.col("median")
    positive_cents = F.when(F.col("price") > 0, to_cents("price")).alias("cents")
    prices_df = rename_product_key(history).select(
        "product_id", "loaded_at", positive_cents
    )
    light_df, heavy_df = split_heavy_keys(prices_df, "product_id", heavy_rows)
    lower_median = F.expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY cents) OVER (PARTITION BY product_id)"
    )
    # The price type allows at most 100,000 buckets of 100,000 distinct prices each, which bounds both sorts.
    medians_df = compute_exact_medians(
        heavy_df.filter(price.isNotNull()),
        "product_id",
        "cents",
        band=F.floor(price / 100_000),
    )
    heavy_medians = Lookup.of(
        medians_df.select("product_id", F.col("lower").alias("median"))
    )
    return (
        light_df.withColumn("median", lower_median.cast("bigint"))
        .unionByName(heavy_medians.join(heavy_df, ["product_id"]))
        .withColumn("is_outlier", (price > factor * median) | (factor * price < median))
    )


def get_last_known_prices(history: DataFrame) -> DataFrame:
    """Return each product's latest positive price as `known_price`."""
    latest_df = newest_rows(history.filter(F.col("price") > 0), through="price")
    return latest_df.select("product_id", F.col("price").alias("known_price"))


def detect_price_jumps(
    df: DataFrame, known_prices: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return rows whose price, renamed `new_price`, differs from `known_price` by more than `threshold_pct` percent."""
    new_prices = rename_product_key(df).withColumnRenamed("price", "new_price")
    change = F.col("new_price") - F.col("known_price")
    return (
        salted_join(new_prices, known_prices, ["product_id"])
        .filter(F.abs(change) * 100 > F.col("known_price") * threshold_pct)
        .withColumn("direction", F.when(change > 0, "up").otherwise("down"))
    )
