"""Approximate aggregations over the full history."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import sketches
from pricetide.plans import incremental
from pricetide.queries.inputs import read_history_and_today, read_history
from pricetide.sources.warehouse import Warehouse


def approx_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the active product count per category and day from stored, mergeable daily sketches."""
    history, today = read_history_and_today(spark, data_dir)
    sketch_table = incremental.merge_product_sketches(Warehouse.scratch(spark), history)
    return sketches.estimate_active_products(sketch_table.read(), today)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per category and month."""
    return sketches.estimate_price_quantiles(read_history(spark, data_dir))


def approx_overloaded_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: all products with at least 0.1% of history rows, and none with less than 0.05%."""
    return sketches.find_heavy_hitters(read_history(spark, data_dir))


def approx_history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each history column's missing values and approximate distinct count."""
    return sketches.profile_columns(read_history(spark, data_dir))
