"""Estimate historical prices from a product's current price and the yearly rate of its category.

`expand_to_daily_rows` and `find_missing_days` add a `days_ago` array of day offsets to the batch rows.
`estimate_historical_rows` then explodes that array into one row per day.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.money import to_cents, divide_rounded, from_cents
from pricetide.functions.times import date_of, subtract_days
from pricetide.operators.categories import DAYS_PER_YEAR, with_yearly_rate
from pricetide.operators.models import MIN_ROWS
from pricetide.operators.skew import repartition_for_explode
from pricetide.schemas import BATCH, ESTIMATED_PRICE_TYPE

DAILY_NOISE = 0.005

# Yearly price change per category, used when no rates table is provided.
DEFAULT_RATES = {
    "electronics": -0.1,
    "men's clothing": 0.1,
    "women's clothing": 0.1,
    "jewelry": 0.2,
}


def default_rates(spark: SparkSession) -> DataFrame:
    """Return `DEFAULT_RATES` as a DataFrame of category rates."""
    rates = spark.createDataFrame(
        [*DEFAULT_RATES.items()], "category string, yearly_rate double"
    )
    return rates.withColumn("yearly_rate", F.col("yearly_rate").cast("decimal(4,3)"))


def expand_to_daily_rows(batch: DataFrame) -> DataFrame:
    """Set `loaded_at` to the batch maximum and add `days_ago` offsets for the year ending on that day."""
    day_offsets = F.sequence(F.lit(0), F.lit(DAYS_PER_YEAR - 1))
    return batch.withColumns(
        {"loaded_at": batch.agg(F.max("loaded_at")).scalar(), "days_ago": day_offsets}
    )


def find_missing_days(
    batch: DataFrame, history: DataFrame, is_estimate: Column
) -> DataFrame:
    """Return products with too few observations to forecast, with the preceding year's unpriced days in `days_ago`.

    History rows matching `is_estimate` mark their day as filled but do not count as observations.
    """
    history_stats = (
        history.filter((F.col("price") > 0) | is_estimate)
        .groupBy("id")
        .agg(
            F.count_if(~is_estimate).alias("observed_rows"),
            F.collect_set(date_of("loaded_at")).alias("filled_days"),
        )
    )
    filled_offsets = F.transform(
        "filled_days", lambda day: F.datediff(date_of("loaded_at"), day)
    )
    missing_offsets = F.array_except(
        F.sequence(F.lit(1), F.lit(DAYS_PER_YEAR - 1)),
        F.coalesce(filled_offsets, F.array()),
    )
    return (
        batch.filter((F.col("price") > 0) & F.col("loaded_at").isNotNull())
        .join(history_stats, "id", "left")
        .filter(F.coalesce("observed_rows", F.lit(0)) < MIN_ROWS)
        .select(*BATCH, missing_offsets.alias("days_ago"))
    )


def estimate_historical_rows(
    products: DataFrame, rates: DataFrame, noise: float = 0.0, seed: int = 0
) -> DataFrame:
    """Return one estimated row per product and `days_ago` offset, with the batch columns and `base_price`.

    The price is base_price * (1 - rate * days_ago / 365), exact to the cent. Rows with `days_ago` > 0 also get
    uniform noise of at most `noise` times the base price in either direction.
    """
    if not 0 <= noise <= 1:
        raise ValueError(f"The noise must be a share from 0 to 1, not {noise}")
    scale = DAYS_PER_YEAR * 1000
    scaled_factor = scale - F.col("rate_per_mille") * F.col("days_ago")
    if noise:
        # Use a hash instead of rand() so the noise per product and day is stable across row orders and task retries.
        uniform_sample = F.xxhash64("id", "days_ago", F.lit(seed)) / float(2**63)
        jitter = F.when(F.col("days_ago") > 0, uniform_sample * noise).otherwise(0.0)
        estimated_cents = F.rint(
            F.col("base_cents") * (scaled_factor / scale + jitter)
        ).cast("bigint")
    else:
        estimated_cents = divide_rounded(
            F.col("base_cents") * scaled_factor, F.lit(scale)
        )
    product_columns = {
        "base_price": F.col("price"),
        "base_cents": to_cents("price"),
        "rate_per_mille": (F.col("yearly_rate") * 1000).cast("bigint"),
    }
    return (
        repartition_for_explode(
            with_yearly_rate(products, rates).withColumns(product_columns), "id"
        )
        .withColumn("days_ago", F.explode("days_ago"))
        .withColumn("price", from_cents(estimated_cents, ESTIMATED_PRICE_TYPE))
        .withColumn("loaded_at", subtract_days("loaded_at", "days_ago"))
        .select(*BATCH, "days_ago", "base_price")
    )
