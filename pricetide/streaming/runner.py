"""Run a streaming query with labelled, idempotent table writes for exactly-once processing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricetide.sources.warehouse import Warehouse


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], object],
    interval: str | None,
) -> StreamingQuery:
    """Call `handler(batch_df, label)` per micro-batch, every `interval` or, if unset, until available data is processed.

    On restart, Spark replays the unfinished micro-batch from its checkpoint with the same rows. The label is
    also the same, so writes that were already committed are skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids reset with a new checkpoint, so include the query id to avoid colliding with earlier labels.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{name}-{query_id}-{batch_id}")

    checkpoint = warehouse.path(f"checkpoints/{name}")
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
