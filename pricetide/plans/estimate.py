"""Jobs that store estimated prices so that products with a short history can be forecast.

Estimated rows have `_origin` set to "estimate". Each day is treated as one delivery, so `_delivery_id` holds the
number of days by which the estimate precedes its product's batch row.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators import backcast
from pricetide.operators.quality import validate_batch
from pricetide.plans.append import with_load_metadata
from pricetide.session import cached
from pricetide.sources.warehouse import Origin, Warehouse, is_estimate


def load_backcast(
    warehouse: Warehouse,
    batch: DataFrame,
    rates: DataFrame,
    noise: float = 0.0,
    seed: int = 0,
) -> DataFrame:
    """Overwrite a separate target's history with a year of prices backcast from one batch, and return that history.

    Raises `ValueError` if the target contains observed rows.
    """
    validate_batch(batch)
    if not warehouse.observed().isEmpty():
        raise ValueError(
            f"The history of target {warehouse.target!r} holds observed prices; choose another target."
        )
    warehouse.allow_estimated_history()
    return _store_estimates(
        warehouse.history.replace,
        backcast.estimate_historical_rows(
            backcast.expand_to_daily_rows(batch), rates, noise, seed
        ),
    )


def backfill(warehouse: Warehouse, batch: DataFrame, rates: DataFrame) -> DataFrame:
    """Backfill missing days with estimates for batch products with a short history, and return the added rows.

    Estimates go to a separate table that only the forecast input reads. Days already estimated are skipped.
    """
    validate_batch(batch)
    existing_df = warehouse.history.read().unionByName(warehouse.backfilled.read())
    with cached(
        backcast.find_missing_days(batch, existing_df, is_estimate())
    ) as missing_days:
        return _store_estimates(
            warehouse.backfilled.append,
            backcast.estimate_historical_rows(missing_days, rates),
        )


def _store_estimates(
    write: Callable[[DataFrame], DataFrame], estimates: DataFrame
) -> DataFrame:
    """Write estimates and return the stored rows with a `days_ago` column."""
    stored_df = write(
        with_load_metadata(
            estimates.withColumnRenamed("days_ago", "delivery_id"), Origin.ESTIMATE
        )
    )
    return stored_df.withColumn("days_ago", F.col("_delivery_id").cast("int"))
