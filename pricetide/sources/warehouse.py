"""Table schemas and storage layouts for a target environment."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.times import date_of, to_year_month
from pricetide.schemas import (
    DETAILS_SCHEMA,
    ESTIMATED_PRICE_TYPE,
    HISTORY_SCHEMA,
    Columns,
)
from pricetide.session import new_scratch_path
from pricetide.sources import files
from pricetide.sources.table import Partitioning, Table

# Lineage columns: `_origin` identifies the job that added a row and `_delivery_id` its source delivery.
STORED_HISTORY_SCHEMA = HISTORY_SCHEMA | {"_origin": "string", "_delivery_id": "string"}
STORED_ESTIMATES_SCHEMA = STORED_HISTORY_SCHEMA | {"price": ESTIMATED_PRICE_TYPE}

_STATUS_SCHEMA = {"last_seen_date": "timestamp_ntz", "product_status": "string"}
PRODUCT_STATUS_SCHEMA = {"product_id": "bigint", "title": "string"} | _STATUS_SCHEMA
LATEST_PRODUCTS_SCHEMA = {"product_id": "bigint"} | DETAILS_SCHEMA | _STATUS_SCHEMA
FORECAST_INPUT_SCHEMA = {"product_id": "bigint", "ds": "date", "y": "double"}


class Origin(StrEnum):
    """Values of the `_origin` column, which is null for history rows registered from external files."""

    REPLY = "reply"
    LINES = "lines"
    FILE = "file"
    BATCH = "batch"
    REPLAY = "replay"
    ESTIMATE = "estimate"
    COMPACTION = "compaction"


def is_estimate() -> Column:
    """Return a predicate matching history rows whose price is estimated rather than observed."""
    return F.col("_origin").eqNullSafe(Origin.ESTIMATE)


def quarantine_table(spark: SparkSession, path: str, schema: Columns) -> Table:
    """Return a JSON Lines table of quarantined records, partitioned by the date of `fetched_at`."""
    options = {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "ignoreNullFields": "false",
    }
    return Table(
        spark,
        path,
        schema,
        Partitioning("fetch_date", date_of("fetched_at"), sparse=True),
        "json",
        options,
    )


@dataclass(frozen=True)
class Warehouse:
    """Tables under `<root>/<target>`. Targets, such as one for observed and one for estimated prices, are isolated."""

    spark: SparkSession
    root: str
    target: str = "dev"
    history_name: str = "raw_products"

    @classmethod
    def scratch(cls, spark: SparkSession, target: str = "scratch") -> "Warehouse":
        """Create an empty warehouse under the session's checkpoint directory."""
        return cls(spark, new_scratch_path(spark), target)

    def path(self, name: str) -> str:
        """Return the directory of a table or streaming checkpoint."""
        return f"{self.root}/{self.target}/{name}"

    def table(
        self,
        name: str,
        schema: Columns,
        slicing: Column | None = None,
        order: Sequence[str] = (),
    ) -> Table:
        """Return a Parquet table, optionally sliced for merges or range-partitioned and sorted for lookups."""
        return Table(self.spark, self.path(name), schema, slicing=slicing, order=order)

    def quarantine(self, name: str, schema: Columns) -> Table:
        """Return a JSON table of quarantined records."""
        return quarantine_table(self.spark, self.path(f"quarantine/{name}"), schema)

    @property
    def history(self) -> Table:
        """The full history of loaded rows, with one directory per run."""
        return self.table(
            self.history_name,
            (
                STORED_ESTIMATES_SCHEMA
                if self.history_is_estimated()
                else STORED_HISTORY_SCHEMA
            ),
        )

    @property
    def history_by_month(self) -> Table:
        """The history table with writes partitioned by the month of `loaded_at`, as used for compaction."""
        # Sorting by product groups the strings that repeat from day to day, so they compress well.
        monthly_partitioning = Partitioning(
            "loaded_yyyymm", to_year_month("loaded_at"), order=["id", "loaded_at"]
        )
        return replace(self.history, partitioning=monthly_partitioning)

    @property
    def backfilled(self) -> Table:
        """Backfilled estimates for days with no price in the history table."""
        return self.table(f"{self.history_name}_estimates", STORED_ESTIMATES_SCHEMA)

    def allow_estimated_history(self) -> None:
        """Mark the history table as allowing estimates, which widens its price type."""
        if not self.history_is_estimated():
            files.write_note(
                self.spark, self.path(f"{self.history_name}/_estimated"), ""
            )

    def history_is_estimated(self) -> bool:
        """Return whether the history table may contain estimates."""
        return files.exists(self.spark, self.path(f"{self.history_name}/_estimated"))

    def has_estimates(self) -> bool:
        """Return whether a backcast or backfill has run in this warehouse."""
        return self.history_is_estimated() or self.backfilled.last_label() is not None

    def observed(self) -> DataFrame:
        """Return the observed history rows, excluding estimates."""
        return self.history.read().filter(~is_estimate())

    def estimated(self) -> DataFrame:
        """Return all estimated rows from backcasts and backfills."""
        backfilled_df = self.backfilled.read()
        return (
            backfilled_df.union(self.history.read().filter(is_estimate()))
            if self.history_is_estimated()
            else backfilled_df
        )

    @property
    def product_status(self) -> Table:
        """The last-seen date and availability status of each product."""
        return self.table("product_status", PRODUCT_STATUS_SCHEMA, order=["product_id"])

    @property
    def latest_products(self) -> Table:
        """The latest details and status of each product."""
        schema = LATEST_PRODUCTS_SCHEMA | {"price": self.history.columns["price"]}
        return self.table("latest_products", schema, order=["product_id"])

    @property
    def forecast_input(self) -> Table:
        """The daily price series used to train forecasts when no other input model is specified."""
        return self.input_model("forecast_input")

    def input_model(self, name: str) -> Table:
        """Return the named table of daily price series."""
        return self.table(name, FORECAST_INPUT_SCHEMA, order=["product_id", "ds"])
