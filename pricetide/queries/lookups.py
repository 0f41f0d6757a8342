"""Lookup queries for users' product requests."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import lookups
from pricetide.queries.inputs import read_history_and_today, read_history
from pricetide.queries.sql_parts import (
    LATEST_CTE,
    SERIES_CTE,
    latest_first_sql,
    status_case_sql,
)
from pricetide.sources.datasets import read_dataset


def price_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily price series of the requested products, with days numbered in date order."""
    requests = read_dataset(spark, data_dir, "forecast_requests")
    return lookups.get_price_history(*read_history_and_today(spark, data_dir), requests)


PRICE_HISTORY_LOOKUP_SQL = f"""
WITH {SERIES_CTE}
SELECT *, (row_number() OVER (PARTITION BY product_id ORDER BY ds))::INTEGER AS day_number
FROM series SEMI JOIN forecast_requests USING (product_id)"""


def product_info_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its product's latest details and status, flagging unmatched requests."""
    requests = read_dataset(spark, data_dir, "forecast_requests")
    return lookups.get_product_info(*read_history_and_today(spark, data_dir), requests)


PRODUCT_INFO_LOOKUP_SQL = f"""
WITH {LATEST_CTE}
SELECT request_id, r.product_id, l.product_id IS NOT NULL AS found, l.* EXCLUDE (product_id)
FROM forecast_requests r LEFT JOIN latest l ON l.product_id = r.product_id"""


def price_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product's point-in-time price and status as of each request."""
    return lookups.get_price_as_of(
        read_history(spark, data_dir),
        read_dataset(spark, data_dir, "forecast_requests"),
    )


PRICE_AS_OF_REQUEST_SQL = f"""
SELECT request_id, product_id, price, loaded_at AS last_seen_date,
       if(id IS NULL, NULL, {status_case_sql("loaded_at", "requested_at::DATE")}) AS product_status
FROM forecast_requests
LEFT JOIN raw_products ON id = product_id AND loaded_at <= requested_at AND _synched <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY {latest_first_sql("price")}) = 1"""
