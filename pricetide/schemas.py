"""Input dataset schemas, declared as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# Schema of a single catalogue fetch. Also defines the column order of CSV handover files.
BATCH = {
    "id": "bigint",
    "title": "string",
    "price": "decimal(10,2)",
    "category": "string",
    "description": "string",
    "image": "string",
    "rating_rate": "decimal(5,2)",
    "rating_count": "int",
    "loaded_at": "timestamp_ntz",
}
REQUIRED_COLUMNS = ("id", "title", "price")
DETAILS_SCHEMA = {
    name: dtype for name, dtype in BATCH.items() if name not in ("id", "loaded_at")
}

# `loaded_at` is when a row was fetched; `_synched` is when its load was appended.
HISTORY_SCHEMA = BATCH | {"_synched": "timestamp_ntz"}
# Estimates need higher precision because they may exceed the range of the observed price type.
ESTIMATED_PRICE_TYPE = "decimal(12,2)"

DATASET_SCHEMAS: Mapping[str, Columns] = {
    "raw_products": HISTORY_SCHEMA,
    "product_batch": BATCH,
    "api_responses": {
        "response_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "status_code": "int",
        "body": "string",
    },
    "product_records": {
        "record_id": "bigint",
        "batch_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "payload": "string",
    },
    "csv_files": {
        "file_id": "bigint",
        "arrived_at": "timestamp_ntz",
        "content": "string",
    },
    "forecast_requests": {
        "request_id": "bigint",
        "product_id": "bigint",
        "requested_at": "timestamp_ntz",
    },
    "category_rates": {"category": "string", "yearly_rate": "decimal(4,3)"},
}


def to_ddl(schema: Columns) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
