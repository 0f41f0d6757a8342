"""Input helpers shared by the queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.forecasting.series import build_packed_series, build_price_series
from pricetide.sources.datasets import dataset_path, read_dataset
from pricetide.sources.warehouse import Warehouse


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the price history."""
    return read_dataset(spark, data_dir, "raw_products")


def read_history_and_today(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Column]:
    """Return the price history and a scalar subquery for its latest load date, used as the current date."""
    history = read_history(spark, data_dir)
    return history, get_max_date(history).scalar()


def get_max_date(df: DataFrame, timestamp_col: str = "_synched") -> DataFrame:
    """Return one row with the latest date in `timestamp_col` as `day`. Multi-step jobs collect it once and reuse it."""
    return df.agg(F.max(timestamp_col).cast("date").alias("day"))


def split_history_at_cutoff(
    spark: SparkSession, data_dir: str, days: int = 30
) -> tuple[DataFrame, DataFrame]:
    """Split the history at midnight `days` days before its latest load date, with null metadata columns for storage."""
    history = read_history(spark, data_dir).withColumns(
        dict.fromkeys(("_origin", "_delivery_id"), F.lit(None))
    )
    is_before_cutoff = F.col("_synched").cast("date") < F.date_sub(
        F.lit(get_max_date(history).first().day), days
    )
    return history.filter(is_before_cutoff), history.filter(~is_before_cutoff)


def read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily price series of the products eligible for forecasting."""
    return build_price_series(*read_history_and_today(spark, data_dir))


def read_packed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same series as `read_series`, packed into one row per product."""
    return build_packed_series(*read_history_and_today(spark, data_dir))


def read_batch_and_rates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the incoming product batch and the assumed yearly rates per category."""
    return read_dataset(spark, data_dir, "product_batch"), read_dataset(
        spark, data_dir, "category_rates"
    )


def create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with the price history, without copying the data."""
    warehouse = Warehouse.scratch(spark)
    warehouse.history.adopt(dataset_path(data_dir, "raw_products"))
    return warehouse
