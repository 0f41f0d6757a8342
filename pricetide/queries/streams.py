"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators.models import mean_price
from pricetide.queries.inputs import create_warehouse_with_history
from pricetide.queries.loading import FETCH_AND_INGEST_SQL, delivered_rows
from pricetide.queries.models import LATEST_PRODUCTS_SQL
from pricetide.queries.sql_parts import PRICED_CTE, SERIES_CTE, latest_first_sql
from pricetide.queries.sql_records import CHECKED_LINES_CTE
from pricetide.queries.trends import linear_forecast_sql
from pricetide.sources.datasets import stream_dataset
from pricetide.sources.warehouse import Warehouse
from pricetide.streaming import loads, records


def stream_response_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streamed API responses exactly once and return the resulting history."""
    warehouse = Warehouse.scratch(spark)
    records.load_replies(
        warehouse, stream_dataset(spark, data_dir, "api_responses")
    ).awaitTermination()
    return delivered_rows(warehouse, "response_id")


STREAM_RESPONSE_LOAD_SQL = FETCH_AND_INGEST_SQL


def stream_dedup_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed price observations, regardless of how often or how late duplicates arrive."""
    warehouse = Warehouse.scratch(spark)
    loads.drop_repeats(
        warehouse, stream_dataset(spark, data_dir, "raw_products")
    ).awaitTermination()
    return loads.observations_table(warehouse).read()


STREAM_DEDUP_LOADS_SQL = """
SELECT DISTINCT id AS product_id, loaded_at, price FROM raw_products WHERE loaded_at IS NOT NULL"""


def stream_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each product's daily mean price from a stream of loads, including late-arriving data."""
    warehouse = Warehouse.scratch(spark)
    loads.keep_daily_prices(
        warehouse, stream_dataset(spark, data_dir, "raw_products")
    ).awaitTermination()
    return (
        loads.daily_prices(warehouse)
        .read()
        .select("product_id", "ds", mean_price(), "n_rows")
    )


STREAM_DAILY_PRICES_SQL = f"""
WITH {PRICED_CTE} SELECT product_id, ds, avg(price) AS y, count(*) AS n_rows FROM priced GROUP BY ALL"""


def stream_latest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each product's latest details and status from a stream of loads."""
    warehouse = Warehouse.scratch(spark)
    loads.keep_latest_products(
        warehouse, stream_dataset(spark, data_dir, "raw_products")
    ).awaitTermination()
    return loads.latest_products(warehouse)


STREAM_LATEST_PRODUCTS_SQL = LATEST_PRODUCTS_SQL


def stream_validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streamed JSON records, quarantine invalid ones, and return the hourly share of invalid records."""
    warehouse = Warehouse.scratch(spark)
    records.validate_records(
        warehouse, stream_dataset(spark, data_dir, "product_records")
    ).awaitTermination()
    return records.hourly_metrics_table(warehouse).read()


STREAM_VALIDATION_METRICS_SQL = f"""
WITH {CHECKED_LINES_CTE}
SELECT date_trunc('hour', docs.fetched_at) AS hour_start, count(valid.doc_id) AS n_valid,
       count(*) - n_valid AS n_invalid, n_invalid / count(*) AS invalid_share
FROM docs LEFT JOIN valid ON valid.doc_id = docs.doc_id
GROUP BY hour_start"""


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each streamed price deviating more than 20% from the product's latest historical price."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    records.watch_prices(
        warehouse, stream_dataset(spark, data_dir, "product_records")
    ).awaitTermination()
    return records.price_alerts_table(warehouse).read()


STREAM_PRICE_ALERTS_SQL = f"""
WITH {CHECKED_LINES_CTE}, known AS (
    SELECT id, first(price ORDER BY {latest_first_sql("price")}) AS known_price
    FROM raw_products WHERE price > 0 GROUP BY id
)
SELECT record_id, id AS product_id, fetched_at, known_price, price AS new_price,
       if(price > known_price, 'up', 'down') AS direction
FROM valid JOIN known USING (id)
WHERE abs(price - known_price) > 0.2 * known_price"""


def stream_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the 30-day trend forecast for each eligible product from a stream of loads."""
    warehouse = Warehouse.scratch(spark)
    loads.keep_trend_forecasts(
        warehouse, stream_dataset(spark, data_dir, "raw_products")
    ).awaitTermination()
    return loads.trend_forecasts(warehouse)


STREAM_FORECAST_REFRESH_SQL = f"WITH {SERIES_CTE} {linear_forecast_sql('series')}"
