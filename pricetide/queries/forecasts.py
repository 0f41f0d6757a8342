"""Additive forecast queries: a piecewise trend plus weekly and yearly seasonality, for all products in one run."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.forecasting import additive, evaluation
from pricetide.operators import models
from pricetide.plans import build, forecast
from pricetide.queries.inputs import (
    read_history_and_today,
    get_max_date,
    read_history,
    read_packed_series,
    create_warehouse_with_history,
)
from pricetide.session import run_concurrently
from pricetide.sources.datasets import read_dataset
from pricetide.sources.warehouse import Warehouse


def forecast_all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecast input, fit every series, and return in-sample predictions and a 30-day forecast."""
    warehouse = Warehouse.scratch(spark)
    warehouse.forecast_input.replace(
        models.forecast_input(*read_history_and_today(spark, data_dir))
    )
    return forecast.forecast_all(warehouse)


def outlier_resistant_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product after dropping prices that differ from its median by more than a factor of 3."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    dropped_counts = build.build_cleaned_input(
        warehouse, get_max_date(warehouse.history.read()).first().day
    )
    forecasts = forecast.forecast_all(
        warehouse, build.CLEANED_INPUT, parts=["y", "forecasted_price"]
    )
    return forecasts.join(dropped_counts, "product_id").select(
        "product_id", "date", "y", "rows_dropped", "forecasted_price"
    )


def forecast_requested_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and return each request's product details and 30-day forecast, or the reason it has none."""
    history = read_history(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    today = get_max_date(history).first().day
    run_concurrently(
        spark,
        lambda: warehouse.forecast_input.replace(models.forecast_input(history, today)),
        lambda: warehouse.latest_products.replace(
            models.latest_products(history, today)
        ),
    )
    return forecast.forecast_requests(
        warehouse, read_dataset(spark, data_dir, "forecast_requests")
    )


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's forecast into trend, weekly and yearly components."""
    return additive.forecast(
        read_packed_series(spark, data_dir), additive.FORECAST_COMPONENTS
    ).drop("is_future")


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's fitted and forecast prices with an 80% prediction interval."""
    return additive.forecast_intervals(read_packed_series(spark, data_dir))


def trend_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changepoints in each product's price trend, using a sparsity penalty."""
    return additive.trend_changepoints(read_packed_series(spark, data_dir))


def forecast_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast and actual prices on a holdout of each product's last 30 days."""
    return evaluation.holdout_forecast(read_packed_series(spark, data_dir))


def forecast_settings_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days with trend flexibility and seasonality strength tuned per product on validation data."""
    return evaluation.tuned_forecast(read_packed_series(spark, data_dir))


def batch_scored_by_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a model per product, then use the stored models to predict prices for the incoming batch."""
    warehouse = Warehouse.scratch(spark)
    forecast.store_models(warehouse, read_packed_series(spark, data_dir))
    return forecast.score_batch(
        warehouse, read_dataset(spark, data_dir, "product_batch")
    )
