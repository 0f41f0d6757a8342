"""End-to-end ingestion and export jobs for the product history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.csv_text import cast_text
from pricetide.operators import deliveries
from pricetide.operators.skew import with_running_aggregate
from pricetide.plans import append, build, fetch, ingest
from pricetide.queries.inputs import (
    get_max_date,
    read_history,
    create_warehouse_with_history,
)
from pricetide.queries.sql_parts import DETAIL_COLUMNS_SQL, forecast_input_sql
from pricetide.queries.sql_records import CHECKED_LINES_CTE, CHECKED_REPLIES_CTE
from pricetide.schemas import BATCH
from pricetide.session import new_scratch_path
from pricetide.sources import handover
from pricetide.sources.datasets import read_dataset
from pricetide.sources.warehouse import Origin, Warehouse


def delivered_rows(warehouse: Warehouse, key: str) -> DataFrame:
    """Return the history table with each row's delivery ID aliased as `key`."""
    return warehouse.history.read().select(
        F.col("_delivery_id").cast("bigint").alias(key), *BATCH
    )


def _accepted_records_sql(delivery_key: str) -> str:
    """Build a SQL query for the valid records of deliveries that pass batch validation."""
    return f"""
    SELECT {delivery_key}, id, title, price, nullif(category, '') AS category, nullif(description, '') AS description,
           nullif(image, '') AS image, rating_rate, rating_count, loaded_at
    FROM valid
    WHERE {delivery_key} IN (
        SELECT {delivery_key} FROM valid GROUP BY ALL HAVING bool_and(loadable) AND count(DISTINCT id) = count(*)
    )"""


def fetch_validate_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export valid API response records to CSV, quarantine invalid ones, and return the export without rounding."""
    output_dir = new_scratch_path(spark)
    fetch.export_responses(
        read_dataset(spark, data_dir, "api_responses"),
        f"{output_dir}/valid",
        f"{output_dir}/invalid",
    )
    return fetch.read_exported_records(spark, f"{output_dir}/valid").select(
        F.col("response_id").cast("bigint"),
        F.col("record_index").cast("int"),
        cast_text(F.col("id"), "bigint").alias("id"),
        "title",
        F.col("price").cast("double"),
        "category",
        "description",
        "image",
        F.col("rating_rate").cast("double"),
        cast_text(F.col("rating_count"), "bigint").alias("rating_count"),
        F.col("loaded_at").cast("timestamp_ntz"),
    )


FETCH_VALIDATE_EXPORT_SQL = f"""
WITH {CHECKED_REPLIES_CTE}
SELECT response_id, record_index, id, title, f['price']::DOUBLE AS price, category, description, image,
       f['rating.rate']::DOUBLE AS rating_rate, try_cast(f['rating.count'] AS BIGINT) AS rating_count, loaded_at
FROM valid"""


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landed CSV file atomically into a new history table and return the table."""
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_files(warehouse, read_dataset(spark, data_dir, "csv_files"))
    return delivered_rows(warehouse, "file_id")


def ingest_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the older half of the CSV backlog, restart on the full backlog, and return the load log."""
    files = read_dataset(spark, data_dir, "csv_files")
    median_arrived_at = files.agg(F.percentile_approx("arrived_at", 0.5)).first()[0]
    root = new_scratch_path(spark)
    ingest.ingest_files(Warehouse(spark, root), files, until=median_arrived_at)
    warehouse = Warehouse(spark, root)
    ingest.ingest_files(warehouse, files)
    load_log = (
        ingest.load_log_table(warehouse, Origin.FILE)
        .read()
        .withColumn("file_id", F.col("delivery_id").cast("bigint"))
    )
    totals = with_running_aggregate(
        load_log, "rows_in_table", F.sum, "rows_loaded", ["arrived_at", "file_id"]
    )
    return totals.select("file_id", "outcome", "rows_loaded", "rows_in_table")


def fetch_and_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest API responses into a new history table with record and batch validation, and return the table."""
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_responses(warehouse, read_dataset(spark, data_dir, "api_responses"))
    return delivered_rows(warehouse, "response_id")


FETCH_AND_INGEST_SQL = (
    f"WITH {CHECKED_REPLIES_CTE} {_accepted_records_sql('response_id')}"
)


def ingest_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate JSON Lines batches like API responses, ingest them into a new history table, and return the table."""
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_lines(warehouse, read_dataset(spark, data_dir, "product_records"))
    return delivered_rows(warehouse, "batch_id")


INGEST_JSON_LINES_SQL = f"WITH {CHECKED_LINES_CTE} {_accepted_records_sql('batch_id')}"


def export_and_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the same history as `fetch_and_ingest` using two separate jobs with an intermediate CSV export."""
    warehouse = Warehouse.scratch(spark)
    valid_dir = warehouse.path("handover")
    invalid_dir = warehouse.path("quarantine/fetched")
    fetch.export_responses(
        read_dataset(spark, data_dir, "api_responses"), valid_dir, invalid_dir
    )
    ingest.ingest_export(warehouse, valid_dir)
    return delivered_rows(warehouse, "response_id")


EXPORT_AND_INGEST_SQL = FETCH_AND_INGEST_SQL


def response_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each API response's validation outcome and any rejection reason, without writing data."""
    results = deliveries.validate_deliveries(
        deliveries.reply_rows(read_dataset(spark, data_dir, "api_responses"))
    )
    response_id = F.col("delivery_id").cast("bigint").alias("response_id")
    return results.select(
        response_id, "outcome", "reason", "records", "invalid_records", "rows_loaded"
    )


RESPONSE_VERDICTS_SQL = f"""
WITH {CHECKED_REPLIES_CTE}, counted AS (
    SELECT r.response_id, count(docs.doc_id) AS records, count(valid.doc_id) AS n_valid, CASE
        WHEN outcome <> 'ok' THEN outcome WHEN NOT bool_and(fits) THEN 'out_of_range'
        WHEN bool_or(title = '') THEN 'required' WHEN count(DISTINCT id) < n_valid THEN 'repeated_id' END AS reason
    FROM replies r
    LEFT JOIN docs ON docs.response_id = r.response_id
    LEFT JOIN valid ON valid.doc_id = docs.doc_id
    GROUP BY r.response_id, outcome
)
SELECT response_id, if(reason IS NULL, 'loaded', 'refused') AS outcome, reason, records,
       records - n_valid AS invalid_records, if(reason IS NULL, n_valid, 0) AS rows_loaded
FROM counted"""


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the API responses to the history, rebuild and test the models, and return the forecast input."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    responses = read_dataset(spark, data_dir, "api_responses")
    build.daily_refresh(
        warehouse, responses, today=get_max_date(responses, "fetched_at").first().day
    )
    return warehouse.forecast_input.read()


DAILY_REFRESH_SQL = f"""
WITH refreshed AS (
    SELECT id, price, loaded_at FROM raw_products UNION ALL SELECT id, price, loaded_at FROM ({FETCH_AND_INGEST_SQL})
){forecast_input_sql("refreshed", "(SELECT max(fetched_at)::DATE FROM api_responses)")}"""


def append_product_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending batch to the history table and return per-product aggregates of the table."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    append.append_batch(warehouse, read_dataset(spark, data_dir, "product_batch"))
    return (
        warehouse.history.read()
        .groupBy("id")
        .agg(
            F.count("*").alias("row_count"),
            F.count("_origin").alias("rows_added"),
            F.sum("price").alias("price_sum"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


APPEND_PRODUCT_BATCH_SQL = """
SELECT id, count(*) AS row_count, count(*) - count(_synched) AS rows_added, sum(price)::DECIMAL(20, 2) AS price_sum,
       max(loaded_at) AS last_loaded_at
FROM (SELECT * FROM raw_products UNION ALL BY NAME SELECT * FROM product_batch)
GROUP BY id"""


def history_insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending batch idempotently and return the action taken for each row."""
    batch = read_dataset(spark, data_dir, "product_batch")
    result = append.insert_missing(
        create_warehouse_with_history(spark, data_dir), batch
    )
    return result.select("id", "loaded_at", "price", "matches", "action")


HISTORY_INSERT_MISSING_SQL = """
SELECT b.id, b.loaded_at, b.price, count(h.id) AS matches,
       CASE WHEN count(h.id) = 0 THEN 'inserted' WHEN bool_or(h.price = b.price) THEN 'already_loaded'
            ELSE 'conflict' END AS action
FROM product_batch b
LEFT JOIN raw_products h ON h.id = b.id AND h.loaded_at IS NOT DISTINCT FROM b.loaded_at
GROUP BY b.id, b.loaded_at, b.price"""


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history table to remove duplicates from repeated loads and return the result."""
    compacted = append.compact(create_warehouse_with_history(spark, data_dir))
    return compacted.select(*BATCH, F.col("_synched").alias("first_synched"), "copies")


HISTORY_COMPACTION_SQL = f"""
SELECT id, {DETAIL_COLUMNS_SQL}, loaded_at, min(_synched) AS first_synched, count(*) AS copies
FROM raw_products
GROUP BY ALL"""


def history_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history in the CSV interchange format and read it back with typed columns."""
    export_dir = handover.write_csv(
        read_history(spark, data_dir), new_scratch_path(spark), gzip=True
    )
    return handover.read_csv(spark, export_dir)


HISTORY_CSV_ROUNDTRIP_SQL = """
SELECT id, nullif(title, '') AS title, price, nullif(category, '') AS category, nullif(description, '') AS description,
       nullif(image, '') AS image, rating_rate, rating_count, date_trunc('second', loaded_at) AS loaded_at
FROM raw_products"""
