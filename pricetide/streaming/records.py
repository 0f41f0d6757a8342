"""Streaming jobs that validate, load and monitor API responses and JSON records as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricetide.operators import prices, records
from pricetide.plans import fetch, ingest
from pricetide.session import cached, materialized
from pricetide.sources.table import Table
from pricetide.sources.warehouse import Warehouse
from pricetide.streaming.runner import start

HOURLY_METRICS_SCHEMA = {
    "hour_start": "timestamp_ntz",
    "n_valid": "bigint",
    "n_invalid": "bigint",
    "invalid_share": "double",
}
PRICE_ALERTS_SCHEMA = {
    "record_id": "bigint",
    "product_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "known_price": "decimal(10,2)",
    "new_price": "decimal(10,2)",
    "direction": "string",
}


def load_replies(
    warehouse: Warehouse, replies: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load each API response once across streaming and batch, sharing the batch validation, quarantine and load log."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        ingest.load_new_deliveries(
            warehouse,
            ingest.REPLIES,
            _repartition_for_parsing(batch_df, "response_id"),
            same_day_only=True,
        )

    return start(
        warehouse, f"{warehouse.history_name}_replies", replies, process_batch, every
    )


def flat_records(warehouse: Warehouse) -> Table:
    """Return the table of valid records, flattened to the history table's columns."""
    return warehouse.table("live_records", fetch.FLAT_RECORDS_SCHEMA)


def hourly_metrics_table(warehouse: Warehouse) -> Table:
    """Return the table of valid and invalid record counts per hour of `fetched_at`."""
    return warehouse.table("live_validation_metrics", HOURLY_METRICS_SCHEMA)


def validate_records(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Route each record to `flat_records` or quarantine and count it in `hourly_metrics_table`, including late data."""

    def sum_hourly_counts(counts_df: DataFrame) -> DataFrame:
        return _with_invalid_share(
            counts_df.groupBy("hour_start").agg(
                *(F.sum(name).alias(name) for name in ("n_valid", "n_invalid"))
            )
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(
            records.validate_lines(
                _repartition_for_parsing(batch_df, "record_id")
            ).drop("problems")
        ) as validated_df:
            flat_records(warehouse).append(
                records.select_valid_records(validated_df, "record_id", "batch_id"),
                label,
            )
            fetch.quarantine_invalid(warehouse, validated_df, label)
            hourly_metrics_table(warehouse).merge(
                _with_invalid_share(records.compute_hourly_counts(validated_df)),
                sum_hourly_counts,
                label,
            )

    return start(warehouse, "validation", lines, process_batch, every)


def _with_invalid_share(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn(
        "invalid_share", F.col("n_invalid") / (F.col("n_valid") + F.col("n_invalid"))
    )


def price_alerts_table(warehouse: Warehouse) -> Table:
    """Return the table of alerts for large deviations from the last known price."""
    return warehouse.table("live_price_alerts", PRICE_ALERTS_SCHEMA)


def watch_prices(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None, percent: int = 20
) -> StreamingQuery:
    """Append an alert for each valid record that deviates from its product's last known price by more than `percent`.

    Last known prices are computed from the history table once, when the stream starts.
    """
    known_prices_df = materialized(
        prices.get_last_known_prices(warehouse.history.read())
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        valid_df = records.select_valid_records(
            records.validate_lines(_repartition_for_parsing(batch_df, "record_id")),
            "record_id",
            "fetched_at",
        )
        with cached(
            valid_df.select("record_id", "id", "fetched_at", "price")
        ) as new_prices_df:
            price_alerts_table(warehouse).append(
                prices.detect_price_jumps(new_prices_df, known_prices_df, percent),
                label,
            )

    return start(warehouse, "price_alerts", lines, process_batch, every)


def _repartition_for_parsing(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a micro-batch to parallelize parsing, only if it has fewer partitions than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
