"""Jobs that ingest API responses, JSON lines and CSV into the history, atomically and exactly once per delivery.

A run first records the deliveries it claims, then writes the quarantine, history and load log, all under the run's
label. A run interrupted before writing its log is resumed with the same deliveries and skips its completed writes.
A claimed delivery is never reprocessed, unless it is a batch of JSON lines that has since received more lines.
A backlog is loaded oldest first in runs of about `RUN_ROWS` raw rows, so a failure loses at most one run's work.
"""

import logging
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pricetide.functions.times import to_epoch_day, timestamp_ntz_literal
from pricetide.operators import deliveries
from pricetide.operators.skew import Lookup, with_running_aggregate
from pricetide.plans import fetch
from pricetide.plans.append import with_load_metadata
from pricetide.session import cached, materialized, run_concurrently
from pricetide.sources.table import Table
from pricetide.sources.warehouse import Origin, Warehouse

logger = logging.getLogger(__name__)

RUN_ROWS = 100_000_000
LOAD_LOG = {
    "delivery_id": "string",
    "arrived_at": "timestamp_ntz",
    "outcome": "string",
    "reason": "string",
    "records": "bigint",
    "invalid_records": "bigint",
    "rows_loaded": "bigint",
}
# `version` fingerprints the content of a delivery that can receive late rows; it is empty for other deliveries.
TAKEN = {
    "run": "string",
    "delivery_id": "string",
    "version": "string",
    "arrived_at": "timestamp_ntz",
    "grown": "boolean",
}


class Source(NamedTuple):
    """An input source: its delivery id and timestamp columns, validation function and quarantine table.

    If its deliveries can receive late rows, `content` names the payload column used for change detection.
    """

    origin: Origin
    key: str
    time: str
    check: Callable[[DataFrame], DataFrame]
    quarantine: Callable[[Warehouse], Table] | None = None
    content: str | None = None


REPLIES = Source(
    Origin.REPLY,
    "response_id",
    "fetched_at",
    deliveries.reply_rows,
    fetch.invalid_reply_records,
)
EXPORTED_REPLIES = Source(
    Origin.REPLY, "response_id", "loaded_at", deliveries.exported_rows
)
LINES = Source(
    Origin.LINES,
    "batch_id",
    "fetched_at",
    deliveries.line_rows,
    fetch.invalid_lines,
    "payload",
)
FILES = Source(Origin.FILE, "file_id", "arrived_at", deliveries.file_rows)


class IngestReport(NamedTuple):
    """Totals for one ingest call. `refused` counts rejected deliveries by reason; the load log lists each one."""

    loaded: int
    refused: dict[str, int]
    records_fetched: int
    invalid_records: int
    rows_loaded: int
    rows_in_table: int


def load_log_table(warehouse: Warehouse, origin: Origin) -> Table:
    """Return an origin's load log, with one row per loaded or rejected version of a delivery."""
    return warehouse.table(f"{warehouse.history_name}_{origin}_log", LOAD_LOG)


def ingest_responses(warehouse: Warehouse, replies: DataFrame) -> IngestReport:
    """Ingest new API responses into the history, applying record validation, quarantine and batch checks."""
    return _ingest(warehouse, REPLIES, replies)


def ingest_export(warehouse: Warehouse, valid_dir: str) -> IngestReport:
    """Type-check the new responses in the fetch job's latest CSV export and append the valid ones."""
    return _ingest(
        warehouse,
        EXPORTED_REPLIES,
        fetch.read_exported_records(warehouse.spark, valid_dir),
    )


def ingest_lines(warehouse: Warehouse, lines: DataFrame) -> IngestReport:
    """Ingest new batches of JSON lines like API responses. Lines are validated in parallel, so a batch can be any size.

    Late-arriving lines are loaded if the updated batch passes validation, and reported as rejected otherwise.
    """
    return _ingest(warehouse, LINES, lines)


def ingest_files(
    warehouse: Warehouse, files: DataFrame, until: datetime | None = None
) -> IngestReport:
    """Type-check new CSV files and append the valid ones. Files arriving after `until` are deferred to a later run."""
    return _ingest(
        warehouse,
        FILES,
        files,
        None if until is None else F.col("arrived_at") <= timestamp_ntz_literal(until),
    )


def load_new_deliveries(
    warehouse: Warehouse,
    source: Source,
    raw_rows: DataFrame,
    predicate: Column | None = None,
    same_day_only: bool = False,
) -> list[Row]:
    """Resume any interrupted run, then load all unclaimed deliveries that match `predicate`.

    Returns totals grouped by rejection `reason`, which is null for loaded deliveries. With `same_day_only`, a delivery
    is deduplicated only against those from the same arrival day, so the cost does not grow with the age of the log.
    """
    raw_rows = raw_rows.withColumn("delivery_id", F.col(source.key).cast("string"))
    prefix = f"{warehouse.history_name}_{source.origin}"
    totals = []
    runs = warehouse.table(f"{prefix}_runs", TAKEN, slicing=to_epoch_day("arrived_at"))

    def claim_deliveries(run_deliveries: DataFrame, label: str) -> DataFrame:
        return runs.merge(
            run_deliveries.withColumn("run", F.lit(label)), lambda df: df, label
        ).filter(F.col("run") == label)

    if (last_label := runs.last_label()) and not load_log_table(
        warehouse, source.origin
    ).has(last_label):
        claimed = runs.read_writes([last_label]).filter(F.col("run") == last_label)
        if not claimed.join(
            raw_rows.select("delivery_id").distinct(), "delivery_id", "left_anti"
        ).isEmpty():
            raise RuntimeError(
                f"Run {last_label} stopped partway and needs all of its input again to be finished."
            )
        totals += _run(
            warehouse,
            source,
            _filter_to_deliveries(raw_rows, claimed),
            claimed,
            last_label,
        )

    eligible_rows = raw_rows if predicate is None else raw_rows.filter(predicate)
    candidates = _get_delivery_versions(source, eligible_rows)
    # Skip the lookup and joins when this is the first run and the entire input fits in it.
    if last_label is None and eligible_rows.count() <= RUN_ROWS:
        return _run(
            warehouse,
            source,
            eligible_rows,
            claim_deliveries(candidates.withColumn("grown", F.lit(False)), prefix),
            prefix,
        )
    previous_claims = runs.read_near(candidates) if same_day_only else runs.read()
    known_versions = previous_claims.groupBy("delivery_id").agg(
        F.collect_set("version").alias("versions")
    )
    is_new_version = ~F.coalesce(
        F.array_contains("versions", F.col("version")), F.lit(False)
    )
    joined = candidates.join(known_versions, "delivery_id", "left").withColumn(
        "grown", F.col("versions").isNotNull()
    )
    with cached(joined.filter(is_new_version)) as new_deliveries:
        for run_deliveries, run_rows in _split_into_runs(new_deliveries, eligible_rows):
            label = f"{prefix}-{uuid.uuid4().hex}"
            totals += _run(
                warehouse,
                source,
                run_rows,
                claim_deliveries(run_deliveries, label),
                label,
            )
    return totals


def _ingest(
    warehouse: Warehouse,
    source: Source,
    raw_rows: DataFrame,
    predicate: Column | None = None,
) -> IngestReport:
    return _build_report(
        warehouse, load_new_deliveries(warehouse, source, raw_rows, predicate)
    )


def _get_delivery_versions(source: Source, raw_rows: DataFrame) -> DataFrame:
    fingerprint_exprs = (
        (F.count("*"), F.sum(F.hash(source.content))) if source.content else ()
    )
    arrived_at = F.min(F.col(source.time).try_cast("timestamp_ntz")).alias("arrived_at")
    version = F.concat_ws(":", *fingerprint_exprs).alias("version")
    return raw_rows.groupBy("delivery_id").agg(
        version, arrived_at, F.count("*").alias("landed_rows")
    )


def _split_into_runs(
    new: DataFrame, raw_rows: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the deliveries and raw rows for each run. A delivery is never split across runs, regardless of size."""
    n_deliveries, n_rows = new.agg(F.count("*"), F.sum("landed_rows")).first()
    if not n_deliveries:
        return
    if n_rows <= RUN_ROWS:
        yield new, Lookup(new.select("delivery_id"), n_deliveries).join(
            raw_rows, ["delivery_id"], "left_semi"
        )
        return
    running_totals = with_running_aggregate(
        new, "through", F.sum, "landed_rows", ["arrived_at", "delivery_id"]
    )
    assignments = materialized(
        running_totals.withColumn(
            "_run", F.expr(f"(through - landed_rows) div {RUN_ROWS}")
        )
    )
    # Partition the backlog by run once, so that each run avoids a full scan.
    run_lookup = Lookup(assignments.select("delivery_id", "_run"), n_deliveries)
    staged = materialized(
        run_lookup.join(raw_rows, ["delivery_id"], "inner"), partition_by="_run"
    )
    for (run_number,) in sorted(assignments.select("_run").distinct().collect()):
        yield assignments.filter(F.col("_run") == run_number), staged.filter(
            F.col("_run") == run_number
        ).drop("_run")


def _filter_to_deliveries(df: DataFrame, claimed: DataFrame) -> DataFrame:
    return Lookup(claimed.select("delivery_id"), claimed.count()).join(
        df, ["delivery_id"], "left_semi"
    )


def _run(
    warehouse: Warehouse,
    source: Source,
    raw_rows: DataFrame,
    claimed: DataFrame,
    label: str,
) -> list[Row]:
    """Validate and load the claimed deliveries. A retry with the same label performs only the remaining writes."""
    validated = source.check(raw_rows).withColumn("stored", F.lit(False))
    if source.content and not (updated_deliveries := claimed.filter("grown")).isEmpty():
        history = warehouse.history.read(before=label).filter(
            F.col("_origin") == source.origin
        )
        quarantined = source.quarantine(warehouse).read(before=label)
        validated = deliveries.mark_stored(
            validated,
            _filter_to_deliveries(
                history.withColumnRenamed("_delivery_id", "delivery_id"),
                updated_deliveries,
            ),
            _filter_to_deliveries(
                quarantined.withColumn("delivery_id", F.col(source.key).cast("string")),
                updated_deliveries,
            ),
        )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("records", "invalid_records", "rows_loaded")
    )
    rows = materialized(validated)
    with cached(
        deliveries.validate_deliveries(rows, F.col("stored"))
    ) as validation_results:
        totals = (
            validation_results.groupBy("reason")
            .agg(F.count("*").alias("deliveries"), *sum_exprs)
            .collect()
        )
        rejection_counts = _count_rejections(totals)
        new_rows = rows.filter(~F.col("stored"))
        accepted = deliveries.filter_accepted_rows(
            new_rows, validation_results, sum(rejection_counts.values())
        )
        writes = [
            lambda: warehouse.history.append(
                with_load_metadata(accepted, source.origin), label
            )
        ]
        if any(total.invalid_records for total in totals):
            writes.append(
                lambda: source.quarantine(warehouse).append(
                    new_rows.filter(~F.col("valid")), label
                )
            )
        run_concurrently(warehouse.spark, *writes)
        load_log_table(warehouse, source.origin).append(validation_results, label)
    if rejection_counts:
        logger.warning("Run %s refused deliveries: %s", label, rejection_counts)
    return totals


def _count_rejections(totals: list[Row]) -> dict[str, int]:
    counts = Counter()
    for total in totals:
        counts[total.reason] += total.deliveries
    return {reason: count for reason, count in counts.items() if reason}


def _build_report(warehouse: Warehouse, totals: list[Row]) -> IngestReport:
    report = IngestReport(
        loaded=sum(total.deliveries for total in totals if not total.reason),
        refused=_count_rejections(totals),
        records_fetched=sum(total.records for total in totals),
        invalid_records=sum(total.invalid_records for total in totals),
        rows_loaded=sum(total.rows_loaded for total in totals),
        rows_in_table=warehouse.history.read().count(),
    )
    logger.info("%s", report)
    return report
