"""Queries that estimate historical prices from the incoming batch and yearly category rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.functions.times import date_of
from pricetide.operators import backcast, categories
from pricetide.operators.models import rename_product_key, reconcile_daily_prices
from pricetide.plans import estimate
from pricetide.queries.inputs import (
    read_batch_and_rates,
    split_history_at_cutoff,
    create_warehouse_with_history,
)
from pricetide.queries.sql_parts import EARLY_CTE, rounded_ratio_sql
from pricetide.sources.warehouse import Warehouse

_PAST_PRICE = f"{rounded_ratio_sql('price * (365 - coalesce(yearly_rate, 0) * days_ago)', '365', 2)}::DECIMAL(12, 2)"


def price_backcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backcast a year of daily prices per product, load them as a separate target's history, and return them."""
    estimates = estimate.load_backcast(
        Warehouse.scratch(spark, target="estimated"),
        *read_batch_and_rates(spark, data_dir),
    )
    return estimates.select("id", "days_ago", "loaded_at", "title", "category", "price")


PRICE_BACKCAST_SQL = f"""
SELECT id, days_ago, (SELECT max(loaded_at) FROM product_batch) - to_days(days_ago) AS loaded_at, title, category,
       {_PAST_PRICE} AS price
FROM (SELECT *, unnest(range(365))::INTEGER AS days_ago FROM product_batch)
LEFT JOIN category_rates USING (category)"""


def price_backcast_noisy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backcast a year of daily prices per product with a small amount of deterministic daily noise."""
    batch, rates = read_batch_and_rates(spark, data_dir)
    estimates = backcast.estimate_historical_rows(
        backcast.expand_to_daily_rows(batch), rates, backcast.DAILY_NOISE
    )
    return estimates.select("id", "days_ago", "base_price", "price")


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return price estimates for the missing days of products with too little history to forecast."""
    backfilled = estimate.backfill(
        create_warehouse_with_history(spark, data_dir),
        *read_batch_and_rates(spark, data_dir),
    )
    return rename_product_key(backfilled).select(
        "product_id", date_of("loaded_at").alias("ds"), "days_ago", "price"
    )


HISTORY_BACKFILL_SQL = f"""
WITH observed AS (SELECT id, loaded_at::DATE AS ds FROM raw_products WHERE price > 0), days AS (
    SELECT *, loaded_at::DATE - days_ago AS ds
    FROM (SELECT *, unnest(range(1, 365))::INTEGER AS days_ago FROM product_batch)
    WHERE price > 0 AND loaded_at IS NOT NULL AND id NOT IN (SELECT id FROM observed GROUP BY id HAVING count(*) >= 30)
)
SELECT id AS product_id, ds, days_ago, {_PAST_PRICE} AS price
FROM days ANTI JOIN observed USING (id, ds) LEFT JOIN category_rates USING (category)"""


def reconcile_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history as of 30 days ago, load the later rows, and report the source of each daily price.

    An observed price overrides that day's estimate, and estimates never affect a product's `last_seen_date`.
    """
    warehouse, (before_cutoff, after_cutoff) = Warehouse.scratch(
        spark
    ), split_history_at_cutoff(spark, data_dir)
    warehouse.history.append(before_cutoff, "early")
    estimate.backfill(warehouse, *read_batch_and_rates(spark, data_dir))
    warehouse.history.append(after_cutoff, "late")
    has_no_estimate = F.col("estimated_price").isNull()
    was_observed = F.col("n_observed") > 0
    source = (
        F.when(has_no_estimate, "observed")
        .when(was_observed, "displaced")
        .otherwise("estimated")
    )
    return (
        reconcile_daily_prices(warehouse.observed(), warehouse.estimated())
        .withColumn(
            "last_seen_date", F.max("seen").over(Window.partitionBy("product_id"))
        )
        .filter(F.col("ds").isNotNull() & F.col("y").isNotNull())
        .select(
            "product_id",
            "ds",
            "y",
            source.alias("source"),
            "n_observed",
            "estimated_price",
            "last_seen_date",
        )
    )


RECONCILE_ESTIMATES_SQL = f"""
WITH {EARLY_CTE}, estimates AS ({HISTORY_BACKFILL_SQL.replace("raw_products", "early")}), seen AS (
    SELECT id AS product_id, loaded_at::DATE AS ds, avg(price) AS y, count(*) AS n
    FROM raw_products WHERE price > 0 AND loaded_at IS NOT NULL GROUP BY ALL
)
SELECT product_id, ds, coalesce(y, price) AS y,
       CASE WHEN price IS NULL THEN 'observed' WHEN n > 0 THEN 'displaced' ELSE 'estimated' END AS source,
       coalesce(n, 0) AS n_observed, price AS estimated_price, last_seen_date
FROM seen FULL JOIN (FROM estimates WHERE price > 0) USING (product_id, ds)
LEFT JOIN (SELECT id AS product_id, max(loaded_at) AS last_seen_date FROM raw_products GROUP BY id)
USING (product_id)"""


def category_rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which categories have a yearly rate, which silently default to zero, and which rates are unused."""
    return categories.compute_rate_coverage(*read_batch_and_rates(spark, data_dir))


CATEGORY_RATE_COVERAGE_SQL = """
SELECT * EXCLUDE (yearly_rate),
       CASE WHEN yearly_rate IS NULL THEN 'no_rate' WHEN products = 0 THEN 'unused' ELSE 'matched' END AS coverage,
       coalesce(yearly_rate, 0)::DECIMAL(4, 3) AS applied_rate,
       (SELECT min(r.category) FROM category_rates r
        WHERE c.yearly_rate IS NULL AND lower(trim(r.category, ' ')) = lower(trim(c.category, ' '))) AS near_match
FROM (
    SELECT category, count(id) AS products, yearly_rate
    FROM product_batch FULL JOIN category_rates USING (category) GROUP BY ALL
) c"""
