"""Bulk product lookups. Each request has a `request_id`, a `product_id` and a `requested_at`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.times import date_of
from pricetide.operators.models import (
    Day,
    rename_product_key,
    forecast_input,
    latest_products,
    latest_order_prefix,
    sale_status,
)
from pricetide.operators.skew import (
    HEAVY_ROWS,
    Lookup,
    find_heavy_keys,
    bloom_prefilter,
    salted_join,
    split_heavy_keys,
    with_running_aggregate,
)


class RequestedProducts:
    """Requested products and their request counts, computed once and reused across the lookup joins."""

    def __init__(self, requests: DataFrame):
        self._requests = requests.select("request_id", "product_id")
        self._weights = Lookup.of(
            find_heavy_keys(requests, ["product_id"], heavy_rows=0)
        )

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the requested products. Apply this first to avoid aggregating unrequested products."""
        products = Lookup(self._weights.rows.select("product_id"), self._weights.size)
        return products.join(rename_product_key(df), ["product_id"], "left_semi")

    def likely_rows_of(self, df: DataFrame) -> DataFrame:
        """Approximate `rows_of` without a shuffle. Large key sets use a Bloom filter; `answered` drops false positives."""
        if self._weights.is_small():
            return self.rows_of(df)
        return bloom_prefilter(
            rename_product_key(df), self._weights.rows, ["product_id"]
        )

    def answered(self, results: DataFrame) -> DataFrame:
        """Left join the requests to `results` (one row per product), salting frequently requested products."""
        return salted_join(
            self._requests, results, ["product_id"], "left", self._weights.rows
        )


def get_price_history(history: DataFrame, today: Day, requests: DataFrame) -> DataFrame:
    """Return one daily price series per distinct requested product, with days numbered in date order."""
    day_number = F.row_number().over(Window.partitionBy("product_id").orderBy("ds"))
    series = forecast_input(RequestedProducts(requests).rows_of(history), today)
    return series.filter(F.col("ds").isNotNull()).withColumn("day_number", day_number)


def get_product_info(history: DataFrame, today: Day, requests: DataFrame) -> DataFrame:
    """Return the latest product details for each request, with `found` set to false if there are none."""
    requested = RequestedProducts(requests)
    latest = latest_products(requested.likely_rows_of(history), today)
    found = F.col("product_status").isNotNull().alias("found")
    return requested.answered(latest).select(
        "request_id", "product_id", found, *latest.drop("product_id").columns
    )


def get_price_as_of(
    history: DataFrame, requests: DataFrame, heavy_rows: int = HEAVY_ROWS
) -> DataFrame:
    """Return the product's price and status as of each request's `requested_at`.

    A row becomes visible once it has been both fetched and appended. Rows and requests are unioned into one timeline
    per product and the latest row is forward-filled, which avoids joining each request to all earlier rows.
    """
    rows = (
        RequestedProducts(requests)
        .rows_of(history)
        .filter(F.col("loaded_at").isNotNull())
    )
    price_events = rows.select(
        "product_id",
        F.greatest("loaded_at", "_synched").alias("at"),
        F.struct(*latest_order_prefix("price")).alias("row"),
    )
    request_events = requests.select(
        "request_id", "product_id", F.col("requested_at").alias("at")
    )
    has_product = F.col("product_id").isNotNull()
    events = price_events.unionByName(
        request_events.filter(has_product), allowMissingColumns=True
    )
    unskewed, skewed = split_heavy_keys(events, "product_id", heavy_rows)
    last_seen = F.col("row.loaded_at")
    return (
        unskewed.withColumn(
            "row", F.max("row").over(Window.partitionBy("product_id").orderBy("at"))
        )
        .filter(F.col("request_id").isNotNull())
        .unionByName(_range_partitioned_as_of_join(skewed))
        .unionByName(request_events.filter(~has_product), allowMissingColumns=True)
        .select(
            "request_id",
            "product_id",
            "row.price",
            last_seen.alias("last_seen_date"),
            F.when(last_seen.isNotNull(), sale_status(last_seen, date_of("at"))).alias(
                "product_status"
            ),
        )
    )


def _range_partitioned_as_of_join(events: DataFrame) -> DataFrame:
    """Join each request to the latest visible `row`, for products with too many events for a single task."""
    join_keys = ["product_id", "at"]
    is_request = F.col("request_id").isNotNull()
    timeline = events.groupBy(*join_keys).agg(
        F.max("row").alias("row"), F.bool_or(is_request).alias("asked")
    )
    as_of_rows = (
        with_running_aggregate(
            timeline, "row", F.max, "row", order=["at"], keys=["product_id"]
        )
        .filter("asked")
        .drop("asked")
    )
    return salted_join(
        events.filter(is_request).drop("row"), as_of_rows, join_keys, "left"
    )
