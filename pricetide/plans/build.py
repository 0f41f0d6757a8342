"""Jobs that build and test a target's models from its history."""

import logging
import uuid
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pricetide.operators import models, prices, quality
from pricetide.plans.ingest import IngestReport, ingest_responses
from pricetide.schemas import DETAILS_SCHEMA, to_ddl
from pricetide.session import materialized, run_concurrently
from pricetide.sources import files
from pricetide.sources.table import Table
from pricetide.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

CLEANED_INPUT = "cleaned_forecast_input"
_SYNCHED_SCHEMA = {"_synched": "timestamp_ntz"}


class RefreshReport(NamedTuple):
    """The ingestion report and data quality test results of a daily refresh."""

    load: IngestReport
    tests: list[Row]


def build_models(
    warehouse: Warehouse, today: models.Day, incrementally: bool = False
) -> dict[str, DataFrame]:
    """Rebuild the model tables, then publish and return all models.

    A product's status depends only on its latest row, so the status table is derived from the stored latest products
    to avoid another history scan. With `incrementally`, the latest products are built by merging their previous build
    with subsequent loads, without rereading the history's text columns.

    Estimates only fill days in the forecast input that have no observed price. They are treated as observations only
    when the history consists entirely of a backcast.
    """
    observations = warehouse.history.read()
    load_labels = warehouse.history.labels()
    series = models.forecast_input(observations, today, ordered=True)
    if warehouse.has_estimates() and not warehouse.observed().isEmpty():
        observations = warehouse.observed()
        daily_prices = models.reconcile_daily_prices(
            observations, warehouse.estimated()
        )
        series = models.filter_eligible_days(daily_prices, today, "seen", ordered=True)

    # Store `_synched` to break ties with later loads. The build's label records the last load it includes.
    latest_table = replace(
        warehouse.latest_products,
        columns=warehouse.latest_products.columns | _SYNCHED_SCHEMA,
    )
    last_processed_load = (latest_table.last_label() or "").partition("-through-")[2]
    if (
        incrementally
        and last_processed_load in load_labels
        and not warehouse.history_is_estimated()
    ):
        previous_df = latest_table.read().withColumnsRenamed(
            {"product_id": "id", "last_seen_date": "loaded_at"}
        )
        new_df = warehouse.history.read_writes(
            load_labels[load_labels.index(last_processed_load) + 1 :]
        )
        observations = previous_df.unionByName(new_df, allowMissingColumns=True)
    latest_df = models.with_status(
        models.newest_rows(observations), today, [*DETAILS_SCHEMA, *_SYNCHED_SCHEMA]
    )
    label = "-through-".join([uuid.uuid4().hex, *load_labels[-1:]])
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.product_status.replace(
            latest_table.replace(latest_df, label)
        ),
        # The series is already range-partitioned and sorted in table order, so skip the sort on write.
        lambda: replace(warehouse.forecast_input, order=()).replace(series),
    )
    publish_tables(
        warehouse,
        warehouse.latest_products,
        warehouse.product_status,
        warehouse.forecast_input,
    )
    return publish_views(warehouse)


def build_cleaned_input(warehouse: Warehouse, today: models.Day) -> DataFrame:
    """Publish `CLEANED_INPUT`, a forecast input without price outliers, and return each product's `rows_dropped`."""
    daily_totals = materialized(
        prices.compute_daily_totals_without_outliers(warehouse.observed())
    )
    series_table = warehouse.input_model(CLEANED_INPUT)
    report_table = warehouse.table(
        "dropped_prices", {"product_id": "bigint", "rows_dropped": "bigint"}
    )
    series_table.replace(models.filter_eligible_days(daily_totals, today))
    report_table.replace(
        daily_totals.groupBy("product_id").agg(
            F.sum("rows_dropped").alias("rows_dropped")
        )
    )
    publish_tables(warehouse, series_table, report_table)
    return report_table.read()


def publish_tables(warehouse: Warehouse, *tables: Table) -> None:
    """Point each model's catalog table `<target>.<model>` at its current build.

    Each build is a separate plain Parquet directory, so readers of the previous build are unaffected.
    """

    def format_location(path: str) -> str:
        return f"LOCATION {files.qualify_path(spark, path)!r}"

    spark = warehouse.spark
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{warehouse.target}` {format_location(warehouse.path(''))}"
    )
    for table in tables:
        name, (folder,) = (
            f"`{warehouse.target}`.`{table.path.rpartition('/')[2]}`",
            table.folders(),
        )
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET {format_location(folder)}")
            spark.catalog.refreshTable(name)
        else:
            spark.sql(
                f"CREATE TABLE {name} ({to_ddl(table.columns)}) USING parquet {format_location(folder)}"
            )


def publish_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register the history and its models as temporary views named `<target>_<name>`, and return them by name."""
    history = warehouse.history.read()
    relations = {
        warehouse.history_name: history,
        "staged_products": models.stage_history(history),
        "product_status": warehouse.product_status.read(),
        "latest_products": warehouse.latest_products.read(),
        "forecast_input": warehouse.forecast_input.read(),
    }
    for name, df in relations.items():
        df.createOrReplaceTempView(f"`{warehouse.target}_{name}`")
    return relations


def run_declared_tests(warehouse: Warehouse) -> DataFrame:
    """Run the declared data quality tests on the history and product status tables."""
    relations = {
        "raw_products": warehouse.history,
        "product_status": warehouse.product_status,
    }
    return quality.evaluate({name: table.read() for name, table in relations.items()})


def daily_refresh(
    warehouse: Warehouse, responses: DataFrame, today: models.Day
) -> RefreshReport:
    """Run the full pipeline: ingest new API responses, rebuild the models incrementally, and test them."""
    ingest_report = ingest_responses(warehouse, responses)
    build_models(warehouse, today, incrementally=True)
    test_results = run_declared_tests(warehouse).collect()
    for result in test_results:
        if not result.passed:
            logger.warning(
                "%s.%s fails %s in %d rows",
                result.relation,
                result.column_name,
                result.test_name,
                result.failures,
            )
    return RefreshReport(ingest_report, test_results)
