"""Incrementally update tables from a stream of history rows.

Loads can arrive arbitrarily late and must still be processed, so a watermark could never evict state. State is
therefore kept in the output tables rather than in an unbounded state store. Each micro-batch reads and rewrites
only the affected days or product buckets. The last load date is stored separately and applied at read time, so a
product can become inactive without its row being rewritten.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricetide.forecasting import lines
from pricetide.functions.times import date_of, to_epoch_day, to_year_month
from pricetide.operators import models
from pricetide.operators.skew import greatest_row
from pricetide.plans.incremental import (
    DAILY_TOTALS_SCHEMA,
    daily_totals_table,
    merge_daily_totals,
)
from pricetide.schemas import HISTORY_SCHEMA
from pricetide.sources.table import Table
from pricetide.sources.warehouse import Warehouse
from pricetide.streaming.runner import start

OBSERVATION_SCHEMA = {
    "product_id": "bigint",
    "loaded_at": "timestamp_ntz",
    "price": "decimal(10,2)",
}
PRODUCT_BUCKETS = 4096
# Forecasts need fewer buckets because the underlying daily totals are also sliced by month.
SERIES_BUCKETS = 128


def observations_table(warehouse: Warehouse) -> Table:
    """Return the table of deduplicated price observations."""
    return warehouse.table(
        "live_observations", OBSERVATION_SCHEMA, slicing=to_epoch_day("loaded_at")
    )


def drop_repeats(
    warehouse: Warehouse, loads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge loads into `observations_table`, deduplicating on product, `loaded_at` and price."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        observations_table(warehouse).merge(
            batch_df.distinct(), DataFrame.distinct, label
        )

    observations_df = (
        models.rename_product_key(loads)
        .filter(F.col("loaded_at").isNotNull())
        .select(*OBSERVATION_SCHEMA)
    )
    return start(warehouse, "observations", observations_df, process_batch, every)


def daily_prices(warehouse: Warehouse) -> Table:
    """Return the table of daily totals of positive prices. Use `models.mean_price` to derive `y`."""
    return daily_totals_table(warehouse, "live_daily_prices")


def keep_daily_prices(
    warehouse: Warehouse, loads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge each load into `daily_prices`. Late-arriving rows update the totals for their event date."""
    process_batch = partial(merge_daily_totals, daily_prices(warehouse))
    return start(
        warehouse,
        "daily_prices",
        models.priced(_select_price_columns(loads)),
        process_batch,
        every,
    )


def latest_products(warehouse: Warehouse) -> DataFrame:
    """Return the latest record for each product, with its status as of the last load date."""
    return models.with_status(
        _latest_products_table(warehouse).read(),
        _last_load_date_table(warehouse, "latest").read().scalar(),
    )


def keep_latest_products(
    warehouse: Warehouse, loads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest record for each product into the table read by `latest_products`."""
    get_latest_records = partial(greatest_row, keys=["product_id"], order=models.NEWEST)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        _advance_last_load_date(
            _last_load_date_table(warehouse, "latest"), batch_df, "_synched", label
        )
        _latest_products_table(warehouse).merge(
            models.newest_rows(batch_df), get_latest_records, label
        )

    return start(warehouse, "latest_products", loads, process_batch, every)


def trend_forecasts(warehouse: Warehouse) -> DataFrame:
    """Return the current 30-day linear trend forecast for each eligible product."""
    is_active = models.is_active(
        F.col("last_seen"), _last_load_date_table(warehouse, "forecast").read().scalar()
    )
    return _forecasts_table(warehouse).read().filter(is_active).drop("last_seen")


def keep_trend_forecasts(
    warehouse: Warehouse, loads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update `trend_forecasts` by fitting trends from monthly moments, re-aggregating only the affected months."""
    bucket = _product_bucket(SERIES_BUCKETS)
    daily_table = warehouse.table(
        "live_forecast_days",
        DAILY_TOTALS_SCHEMA,
        slicing=to_year_month("ds") * SERIES_BUCKETS + bucket,
    )
    monthly_table = warehouse.table(
        "live_forecast_months", lines.MONTHLY_MOMENTS_SCHEMA, slicing=bucket
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        totals_df = merge_daily_totals(daily_table, batch_df, label)
        _advance_last_load_date(
            _last_load_date_table(warehouse, "forecast"),
            totals_df,
            "last_synched",
            label,
        )
        updates_df = lines.compute_monthly_moments(totals_df).withColumn(
            "is_new", F.lit(True)
        )
        combined_df = updates_df.unionByName(
            monthly_table.read_near(totals_df), allowMissingColumns=True
        )
        is_latest = (
            F.row_number().over(
                Window.partitionBy("product_id", "month").orderBy(F.desc("is_new"))
            )
            == 1
        )
        moments_df = monthly_table.replace_slices(
            combined_df.withColumn("newer", is_latest).filter("newer"), label
        )
        forecasts_df = lines.extrapolate_trends(
            lines.fit_trends_from_moments(moments_df), kept=["last_seen"]
        )
        _forecasts_table(warehouse).replace_slices(forecasts_df, label)

    return start(
        warehouse, "forecasts", _select_price_columns(loads), process_batch, every
    )


def _select_price_columns(loads: DataFrame) -> DataFrame:
    """Prune columns up front, since Spark does not push projections from a micro-batch handler down to the source."""
    return loads.select("id", "price", "loaded_at", "_synched")


def _product_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("product_id"), num_buckets)


def _latest_products_table(warehouse: Warehouse) -> Table:
    schema = {"product_id": "bigint"} | {
        name: HISTORY_SCHEMA[name] for name in models.NEWEST
    }
    return warehouse.table(
        "live_latest_products", schema, slicing=_product_bucket(PRODUCT_BUCKETS)
    )


def _forecasts_table(warehouse: Warehouse) -> Table:
    schema = {
        "product_id": "bigint",
        "date": "date",
        "forecasted_price": "double",
        "last_seen": "date",
    }
    return warehouse.table(
        "live_forecasts", schema, slicing=_product_bucket(SERIES_BUCKETS)
    )


def _last_load_date_table(warehouse: Warehouse, job_name: str) -> Table:
    """Return the single-row table holding the latest load date processed by a job."""
    return warehouse.table(f"live_{job_name}_today", {"today": "date"})


def _advance_last_load_date(
    date_table: Table, df: DataFrame, timestamp_column: str, label: str
) -> None:
    dates_df = date_table.read().union(df.select(date_of(timestamp_column)))
    date_table.replace(dates_df.agg(F.max("today").alias("today")), label)
