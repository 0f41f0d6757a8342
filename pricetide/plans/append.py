"""Jobs that append typed batches to the history table and compact it."""

import logging
from dataclasses import replace
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.times import timestamp_ntz_literal
from pricetide.operators import loads
from pricetide.operators.quality import validate_batch
from pricetide.schemas import BATCH
from pricetide.session import cached, materialized
from pricetide.sources.warehouse import Origin, Warehouse, is_estimate

logger = logging.getLogger(__name__)


class AppendReport(NamedTuple):
    """The number of rows appended and the resulting row count of the history table."""

    rows_loaded: int
    rows_in_table: int


def with_load_metadata(
    df: DataFrame, origin: Origin, synched_at: datetime | None = None
) -> DataFrame:
    """Add the history metadata columns. All rows share one `_synched` timestamp, by default the current UTC time."""
    delivery_id = F.col("delivery_id") if "delivery_id" in df.columns else F.lit(None)
    metadata = {
        "_synched": timestamp_ntz_literal(synched_at or datetime.now(UTC)),
        "_origin": F.lit(origin),
        "_delivery_id": delivery_id,
    }
    return df.withColumns(metadata)


def append_batch(
    warehouse: Warehouse, batch: DataFrame, synched_at: datetime | None = None
) -> AppendReport:
    """Append a whole batch, preserving earlier loads. If validation fails, raise without writing any rows."""
    with cached(batch.select(*BATCH)) as df:
        validate_batch(df)
        return _append(warehouse, df, synched_at)


def insert_missing(
    warehouse: Warehouse, batch: DataFrame, synched_at: datetime | None = None
) -> DataFrame:
    """Append only rows whose (`id`, `loaded_at`) key is not in the history, and return each row's `action`.

    Reads of the compacted history are pruned to the month partitions present in the batch.
    """
    validate_batch(batch)
    observed_df = warehouse.history_by_month.read_partitions(batch).filter(
        ~is_estimate()
    )
    matched_df = materialized(loads.match_batch(observed_df, batch))
    missing_df = matched_df.filter(F.col("action") == "inserted")
    if not missing_df.isEmpty():
        _append(warehouse, missing_df, synched_at)
    return matched_df


def _append(
    warehouse: Warehouse, df: DataFrame, synched_at: datetime | None
) -> AppendReport:
    history = warehouse.history
    loaded_df = history.append(with_load_metadata(df, Origin.BATCH, synched_at))
    report = AppendReport(loaded_df.count(), history.read().count())
    logger.info("Loaded %d rows; the history has %d", *report)
    return report


def compact(warehouse: Warehouse) -> DataFrame:
    """Rewrite the history without exact duplicates and return it with each row's original count in `copies`.

    Compaction clears `_delivery_id`. A row stays marked as an estimate only if all its duplicates were. Files are
    partitioned by the month of `loaded_at`, and large months are split across multiple tasks.
    """
    origin = (
        F.when(F.bool_and(is_estimate()), Origin.ESTIMATE)
        .otherwise(Origin.COMPACTION)
        .alias("_origin")
    )
    deduplicated_df = loads.deduplicate_rows(
        warehouse.history.read(), origin
    ).withColumn("_delivery_id", F.lit(None))
    monthly_table = warehouse.history_by_month
    table_with_counts = replace(
        monthly_table, columns=monthly_table.columns | {"copies": "bigint"}
    )
    return table_with_counts.replace(deduplicated_df)
