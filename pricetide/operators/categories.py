"""Category-level aggregates and assumed yearly price rates. Null is treated as its own category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.money import percent_change
from pricetide.operators.models import (
    ACTIVE,
    Day,
    rename_product_key,
    compute_daily_means,
    newest_rows,
    latest_order_prefix,
    priced,
)
from pricetide.operators.skew import prefilter_max_rows

DAYS_PER_YEAR = 365


def _rate_or_zero() -> Column:
    return F.coalesce("yearly_rate", F.lit(0).cast("decimal(4,3)"))


def with_yearly_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `yearly_rate` by exact category match, defaulting to 0. Spark broadcasts `rates` if it is small enough."""
    return df.join(rates, "category", "left").select(
        *df.columns, _rate_or_zero().alias("yearly_rate")
    )


def get_current_categories(history: DataFrame) -> DataFrame:
    """Return the category from each product's latest row."""
    return newest_rows(history, through="category").select("product_id", "category")


def compute_rate_coverage(batch: DataFrame, rates: DataFrame) -> DataFrame:
    """Report categories with a rate, categories that default to zero, unused rates and likely misspellings."""
    normalized_category = F.lower(F.trim("category")).alias("folded")
    spellings = rates.groupBy(normalized_category).agg(
        F.min("category").alias("spelling")
    )
    no_rate = F.col("yearly_rate").isNull()
    coverage = (
        F.when(no_rate, "no_rate")
        .when(F.col("products").isNull(), "unused")
        .otherwise("matched")
    )
    return (
        batch.groupBy("category")
        .agg(F.count("*").alias("products"))
        .join(rates, "category", "full")
        .select("*", normalized_category)
        .join(spellings, "folded", "left")
        .select(
            "category",
            F.coalesce("products", F.lit(0)).alias("products"),
            coverage.alias("coverage"),
            _rate_or_zero().alias("applied_rate"),
            F.when(no_rate, F.col("spelling")).alias("near_match"),
        )
    )


def category_summary(latest: DataFrame) -> DataFrame:
    """Aggregate the latest products by category: counts, plus price statistics and mean rating of active products."""
    is_active = F.col("product_status") == ACTIVE
    price = F.when(is_active & (F.col("price") > 0), F.col("price"))
    rating_weight = F.when(
        is_active & F.col("rating_rate").isNotNull() & (F.col("rating_count") > 0),
        F.col("rating_count"),
    )
    return latest.groupBy("category").agg(
        F.count("*").alias("products"),
        F.count_if(is_active).alias("active_products"),
        F.min(price).alias("min_price"),
        F.try_divide(F.sum(price).cast("double"), F.count(price)).alias("mean_price"),
        F.max(price).alias("max_price"),
        (
            F.sum(rating_weight * F.col("rating_rate")).cast("double")
            / F.sum(rating_weight)
        ).alias("mean_rating"),
    )


def price_index(history: DataFrame) -> DataFrame:
    """Compute a chained monthly price index per category. Each link uses only products priced in both months."""
    product_window = Window.partitionBy("product_id").orderBy("month")
    is_consecutive = F.lag("month").over(product_window) == F.add_months("month", -1)
    category_window = Window.partitionBy("category").orderBy("month")
    return (
        compute_daily_means(history)
        .groupBy("product_id", F.trunc("ds", "month").alias("month"))
        .agg(F.avg("y").alias("price"))
        .withColumn(
            "log_ratio",
            F.when(
                is_consecutive,
                F.log(F.col("price") / F.lag("price").over(product_window)),
            ),
        )
        .join(get_current_categories(history), "product_id")
        .groupBy("category", "month")
        .agg(
            F.count("log_ratio").alias("matched_products"),
            F.coalesce(F.avg("log_ratio"), F.lit(0.0)).alias("log"),
        )
        .withColumns(
            {
                "link": F.exp("log"),
                "price_index": 100 * F.exp(F.sum("log").over(category_window)),
            }
        )
        .drop("log")
    )


def find_top_movers(
    history: DataFrame, today: Day, days: int = 30, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products per category by absolute percent price change over the last `days` days."""
    row = F.struct(*latest_order_prefix("category"))
    is_recent = F.col("loaded_at").cast("date") >= F.date_sub(F.lit(today), days)
    rank_window = Window.partitionBy("category").orderBy(
        F.abs("change_pct").desc(), "product_id"
    )
    return (
        prefilter_max_rows(
            rename_product_key(priced(history)).withColumn("recent", is_recent),
            ["product_id", "recent"],
            "loaded_at",
        )
        .groupBy("product_id")
        .agg(
            F.max(F.when(~F.col("recent"), row)).alias("old"),
            F.max(F.when(F.col("recent"), row)).alias("new"),
        )
        .selectExpr(
            "new.category",
            "product_id",
            "old.price AS old_price",
            "new.price AS new_price",
        )
        .filter(F.col("old_price").isNotNull() & F.col("new_price").isNotNull())
        .withColumn("change_pct", percent_change("old_price", "new_price"))
        # Spark applies this limit per task before the shuffle, so no single task receives all of a large category.
        .withColumn("mover_rank", F.row_number().over(rank_window))
        .filter(F.col("mover_rank") <= top_n)
        .select(
            "category",
            "mover_rank",
            "product_id",
            "old_price",
            "new_price",
            "change_pct",
        )
    )
