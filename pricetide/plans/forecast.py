"""Jobs that forecast from a target's built models and persist fitted models and published forecasts."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.forecasting import additive, lines
from pricetide.forecasting.series import drop_undated_rows, pack_series, too_short
from pricetide.functions.times import date_of, to_epoch_day
from pricetide.sources.table import Table
from pricetide.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DEFAULT_INPUT = "forecast_input"
FORECAST_SCHEMA = {
    "product_id": "bigint",
    "date": "date",
    "is_future": "boolean",
    "forecasted_price": "double",
}
PUBLISHED_FORECAST_SCHEMA = {
    "product_id": "bigint",
    "date": "date",
    "run_date": "date",
    "forecasted_price": "double",
}


def skipped_series_table(warehouse: Warehouse) -> Table:
    """Return the table of products skipped by the latest `forecast_all` run."""
    return warehouse.table(
        "skipped_series", {"product_id": "bigint", "n_days": "bigint"}
    )


def read_input_series(warehouse: Warehouse, model_name: str) -> DataFrame:
    """Read the time series of an input model, raising `FileNotFoundError` if it has not been built."""
    table = warehouse.input_model(model_name)
    if table.last_label() is None:
        raise FileNotFoundError(
            f"The model {model_name!r} has not been built in target {warehouse.target!r}."
        )
    return drop_undated_rows(table.read())


def forecast_all(
    warehouse: Warehouse,
    model_name: str = DEFAULT_INPUT,
    parts: Sequence[str] = ("forecasted_price",),
) -> DataFrame:
    """Fit and forecast every series of an input model, recording those too short to fit in `skipped_series_table`."""
    series = read_input_series(warehouse, model_name)
    if n_skipped := skipped_series_table(warehouse).replace(too_short(series)).count():
        logger.warning("%d series have only one day and get no forecast", n_skipped)
    return additive.forecast(pack_series(series), parts)


def store_forecasts(warehouse: Warehouse, model_name: str = DEFAULT_INPUT) -> DataFrame:
    """Overwrite the `forecasts` table with forecasts for all products and return them."""
    return warehouse.table("forecasts", FORECAST_SCHEMA).replace(
        forecast_all(warehouse, model_name)
    )


def forecast_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Forecast the requested products from the built forecast-input and latest-product models."""
    return additive.forecast_requested_products(
        drop_undated_rows(warehouse.forecast_input.read()),
        warehouse.latest_products.read(),
        requests,
    )


def get_product_details(warehouse: Warehouse, product_ids: Sequence[int]) -> DataFrame:
    """Return the latest details for a short list of products. Predicate pushdown on the ids keeps the scan small."""
    return warehouse.latest_products.read().filter(
        F.col("product_id").isin([*product_ids])
    )


def forecast_products(
    warehouse: Warehouse, product_ids: Sequence[int], model_name: str = DEFAULT_INPUT
) -> DataFrame:
    """Forecast a short list of products, assigning request ids starting at 1."""
    requests = warehouse.spark.createDataFrame(
        [*enumerate(product_ids, 1)], "request_id bigint, product_id bigint"
    )
    series = read_input_series(warehouse, model_name).filter(
        F.col("product_id").isin([*product_ids])
    )
    return additive.forecast_requested_products(
        series, get_product_details(warehouse, product_ids), requests
    )


def fitted_models_table(warehouse: Warehouse) -> Table:
    """Return the table of fitted models, one row per product."""
    return warehouse.table("forecast_models", additive.MODEL_SCHEMA)


def store_models(warehouse: Warehouse, packed_series: DataFrame) -> None:
    """Fit every packed series and overwrite the stored models."""
    fitted_models_table(warehouse).replace(additive.fit_models(packed_series))


def score_batch(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Predict the price of each batch row from the stored models, without refitting."""
    return additive.score_batch(batch, fitted_models_table(warehouse).read())


def published_forecasts_table(warehouse: Warehouse) -> Table:
    """Return the table holding the most recent forecast for each product and date."""
    return warehouse.table(
        "published_forecasts", PUBLISHED_FORECAST_SCHEMA, slicing=to_epoch_day("date")
    )


def publish_run(warehouse: Warehouse, history: DataFrame, run_date: date) -> None:
    """Upsert the linear trend forecast as of `run_date`. Runs can be repeated or applied out of order."""

    def select_latest_forecasts(df: DataFrame) -> DataFrame:
        latest_price = F.max_by("forecasted_price", "run_date").alias(
            "forecasted_price"
        )
        return df.groupBy("product_id", "date").agg(
            F.max("run_date").alias("run_date"), latest_price
        )

    history_as_of = history.filter(date_of("_synched") <= run_date)
    forecasts = lines.extrapolate_trends(
        lines.fit_trends_from_history(history_as_of, run_date)
    ).withColumn("run_date", F.lit(run_date))
    published_forecasts_table(warehouse).merge(
        forecasts, select_latest_forecasts, f"run-{run_date}"
    )
