"""Validation queries for landed JSON records, API responses and CSV files."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import csv_files, records
from pricetide.plans import fetch, replay
from pricetide.queries.sql_parts import DETAIL_COLUMNS_SQL
from pricetide.queries.sql_records import CHECKED_LINES_CTE, CHECKED_REPLIES_CTE
from pricetide.session import materialized
from pricetide.sources.datasets import read_dataset
from pricetide.sources.warehouse import Warehouse


def _read_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.validate_lines(read_dataset(spark, data_dir, "product_records"))


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and the valid and invalid record counts for each API response."""
    return records.summarize_responses(
        records.validate_responses(read_dataset(spark, data_dir, "api_responses"))
    )


RESPONSE_OUTCOMES_SQL = f"""
WITH {CHECKED_REPLIES_CTE}
SELECT r.response_id, outcome, count(docs.doc_id) AS n_records, count(valid.doc_id) AS n_valid,
       n_records - n_valid AS n_invalid
FROM replies r
LEFT JOIN docs ON docs.response_id = r.response_id
LEFT JOIN valid ON valid.doc_id = docs.doc_id
GROUP BY r.response_id, outcome"""


def records_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid JSON lines, flattened to the history table's columns and types."""
    return records.select_valid_records(
        _read_validated_lines(spark, data_dir), "record_id"
    )


RECORDS_VALID_SQL = f"WITH {CHECKED_LINES_CTE} SELECT record_id, id, {DETAIL_COLUMNS_SQL}, loaded_at, loadable FROM valid"


def records_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid JSON lines with all their validation errors and return the stored rows."""
    quarantined_df = fetch.quarantine_invalid(
        Warehouse.scratch(spark), _read_validated_lines(spark, data_dir)
    )
    return quarantined_df.select("record_id", "batch_id", "payload", "errors")


RECORDS_QUARANTINED_SQL = f"""
WITH {CHECKED_LINES_CTE}
SELECT record_id, batch_id, payload, string_agg(if(place = 0, problem, field), ',' ORDER BY place) AS errors
FROM docs JOIN problems USING (doc_id)
GROUP BY record_id, batch_id, payload"""


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid JSON lines, repair and load the recoverable ones, and return each record's outcome."""
    warehouse = Warehouse.scratch(spark)
    validated_df = materialized(_read_validated_lines(spark, data_dir).drop("problems"))
    fetch.quarantine_invalid(warehouse, validated_df)
    return replay.replay_quarantine(
        warehouse, records.select_valid_records(validated_df, "batch_id")
    )


def record_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors by date, field and error type to expose data quality issues in the source."""
    return records.compute_error_counts(_read_validated_lines(spark, data_dir))


RECORD_ERROR_COUNTS_SQL = f"""
WITH {CHECKED_LINES_CTE}
SELECT fetched_at::DATE AS fetch_date, field, problem, count(*) AS n_records, min(record_id) AS first_record_id
FROM docs JOIN problems USING (doc_id)
GROUP BY ALL"""


def duplicate_ids_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return valid records with duplicate IDs within a batch, so the rest can be loaded."""
    duplicates_df = fetch.split_duplicate_ids(
        Warehouse.scratch(spark), _read_validated_lines(spark, data_dir)
    )
    return duplicates_df.select("record_id", "batch_id", "id", "copies")


DUPLICATE_IDS_QUARANTINED_SQL = f"""
WITH {CHECKED_LINES_CTE}
SELECT record_id, batch_id, id, count(id) OVER (PARTITION BY batch_id, id) AS copies FROM valid QUALIFY copies > 1"""


def record_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the source's observed fields and types, including undeclared fields dropped on load."""
    return records.detect_schema_drift(read_dataset(spark, data_dir, "product_records"))


RECORD_FIELD_DRIFT_SQL = f"""
WITH {CHECKED_LINES_CTE}
SELECT field,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind = 'NULL' THEN 'json_null'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS json_type,
       field IN ('id', 'title', 'price', 'description', 'image', 'category', 'rating') AS declared,
       count(*) AS n_records, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM docs JOIN top_fields USING (doc_id)
GROUP BY ALL"""


def csv_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed CSV rows as strings mapped by header name, including rows from rejected files."""
    return csv_files.parse_raw_rows(read_dataset(spark, data_dir, "csv_files"))


def csv_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every error that prevents a landed CSV file from loading, by row and column."""
    return csv_files.find_load_errors(read_dataset(spark, data_dir, "csv_files"))
