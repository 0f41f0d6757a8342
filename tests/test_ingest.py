"""Tests for the fetch, ingest and append jobs. All responses and files are synthetic, and some are intentionally malformed."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from pricetide.operators import records
from pricetide.operators.quality import BatchValidationError
from pricetide.plans import append, build, fetch, ingest
from pricetide.schemas import BATCH, DATASET_SCHEMAS
from pricetide.sources import landed
from pricetide.sources.warehouse import STORED_HISTORY_SCHEMA, Origin
from tests.awkward import HEADER
from tests.support import (
    assert_same_rows,
    make_daily_rows,
    make_dataframe,
    make_api_response,
    make_row,
)

INVALID_RECORD = {"id": 9, "title": None, "price": "cheap"}
API_RESPONSES = [
    make_api_response(1, 1, 2, INVALID_RECORD),
    make_api_response(2, 3, 3),
    make_api_response(3, 4, status=503),
    make_api_response(4, 1),
]


def make_responses_df(spark, rows=API_RESPONSES):
    return make_dataframe(spark, rows, DATASET_SCHEMAS["api_responses"])


def read_loaded_ids(warehouse):
    return warehouse.history.read().select("_delivery_id", "id")


def test_ingest_reports_loaded_and_rejected_responses(spark, warehouse):
    report = ingest.ingest_responses(warehouse, make_responses_df(spark))
    assert report == ingest.IngestReport(2, {"repeated_id": 1, "failed": 1}, 6, 1, 3, 3)
    assert_same_rows(read_loaded_ids(warehouse), [("1", 1), ("1", 2), ("4", 1)])
    assert warehouse.history.read().select("_synched").distinct().count() == 1
    quarantined_df = fetch.invalid_reply_records(warehouse).read().drop("fetched_at")
    assert_same_rows(
        quarantined_df, [("1", 2, json.dumps(INVALID_RECORD), "title,price")]
    )


def test_ingest_is_incremental_and_writes_nothing_without_new_responses(
    spark, warehouse, tmp_path
):
    ingest.ingest_responses(warehouse, make_responses_df(spark, API_RESPONSES[:2]))
    assert ingest.ingest_responses(
        warehouse, make_responses_df(spark)
    ) == ingest.IngestReport(1, {"failed": 1}, 1, 0, 1, 3)
    paths_before = set(tmp_path.rglob("*"))
    assert ingest.ingest_responses(
        warehouse, make_responses_df(spark)
    ) == ingest.IngestReport(0, {}, 0, 0, 0, 3)
    assert set(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize(
    "table",
    [
        "raw_products_reply_runs",
        "invalid_reply_records",
        "raw_products",
        "raw_products_reply_log",
    ],
)
def test_responses_load_exactly_once_after_failure_at_any_write(
    spark, warehouse, stopping_at, table
):
    with stopping_at(table):
        ingest.ingest_responses(warehouse, make_responses_df(spark, API_RESPONSES[:2]))
    ingest.ingest_responses(warehouse, make_responses_df(spark))
    assert_same_rows(read_loaded_ids(warehouse), [("1", 1), ("1", 2), ("4", 1)])
    assert fetch.invalid_reply_records(warehouse).read().count() == 1
    assert ingest.load_log_table(warehouse, Origin.REPLY).read().count() == 4


def test_backlog_is_loaded_oldest_first_in_bounded_runs(
    spark, warehouse, stopping_at, monkeypatch
):
    monkeypatch.setattr(ingest, "RUN_ROWS", 2)
    backlog_df = make_responses_df(
        spark, [*API_RESPONSES, make_api_response(5, 7, fetched_at="2025-03-01")]
    )
    with stopping_at("raw_products_reply_log"):
        ingest.ingest_responses(warehouse, backlog_df)
    assert_same_rows(read_loaded_ids(warehouse), [("5", 7), ("1", 1), ("1", 2)])
    report = ingest.ingest_responses(warehouse, backlog_df)
    assert report == ingest.IngestReport(3, {"repeated_id": 1, "failed": 1}, 7, 1, 4, 4)
    assert [
        warehouse.history.read_writes([label]).count()
        for label in warehouse.history.labels()
    ] == [3, 0, 1]
    assert fetch.invalid_reply_records(warehouse).read().count() == 1


def test_batch_exceeding_run_size_is_validated_as_a_whole(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(ingest, "RUN_ROWS", 2)
    batch_product_pairs = [(7, 1), (7, 2), (7, 3), (7, 1), (8, 1)]
    lines = [
        (
            line_number,
            batch_id,
            datetime(2025, 4, 1),
            json.dumps({"id": product_id, "title": "a", "price": 1}),
        )
        for line_number, (batch_id, product_id) in enumerate(batch_product_pairs)
    ]
    report = ingest.ingest_lines(
        warehouse, make_dataframe(spark, lines, DATASET_SCHEMAS["product_records"])
    )
    assert report.refused == {"repeated_id": 1}
    assert_same_rows(read_loaded_ids(warehouse), [("8", 1)])


def test_resuming_interrupted_run_raises_on_missing_input(
    spark, warehouse, stopping_at
):
    with stopping_at("raw_products"):
        ingest.ingest_responses(warehouse, make_responses_df(spark, API_RESPONSES[:2]))
    with pytest.raises(RuntimeError, match="needs all of its input"):
        ingest.ingest_responses(warehouse, make_responses_df(spark, API_RESPONSES[1:]))


def test_late_arriving_lines_of_ingested_batch_are_loaded_or_rejected(
    spark, warehouse, stopping_at
):
    def load_lines(*line_numbers):
        rows = [
            (line_number, 7, datetime(2025, 4, 1), json.dumps(payloads[line_number]))
            for line_number in line_numbers
        ]
        report = ingest.ingest_lines(
            warehouse, make_dataframe(spark, rows, DATASET_SCHEMAS["product_records"])
        )
        return report.records_fetched, report.refused, report.rows_in_table

    payloads = [
        INVALID_RECORD,
        *(
            {"id": product_id, "title": "a", "price": i}
            for i, product_id in enumerate([1, 2, 3, 4, 1])
        ),
    ]
    assert load_lines(0, 1) == (2, {}, 1)
    with stopping_at("raw_products_lines_log"):
        load_lines(0, 1, 2, 3)
    assert load_lines(0, 1, 2, 3) == (2, {}, 3)
    assert load_lines(0, 1, 2, 3) == (0, {}, 3)
    assert load_lines(4) == (1, {}, 4)
    assert load_lines(5) == (1, {"repeated_id": 1}, 4)
    assert fetch.invalid_lines(warehouse).read().count() == 1


def test_csv_files_load_exactly_once_after_failure_before_log_write(
    spark, warehouse, stopping_at, tmp_path
):
    (tmp_path / "sound.csv").write_text(f"{HEADER}\n1,lamp,9.995,,,,,120.0,\n")
    (tmp_path / "broken.csv").write_text(
        f"{HEADER}\n2,lamp,1,,,,,,\n3,lamp,cheap,,,,,,\n"
    )
    with stopping_at("raw_products_file_log"):
        ingest.ingest_files(
            warehouse, landed.read_csv_files(spark, f"{tmp_path}/*.csv")
        )
    report = ingest.ingest_files(
        warehouse, landed.read_csv_files(spark, f"{tmp_path}/*.csv")
    )
    assert (report.loaded, report.refused) == (1, {"unreadable": 1})
    assert_same_rows(
        warehouse.history.read().select("id", "price", "rating_count"),
        [(1, Decimal("10.00"), 120)],
    )


def test_history_table_is_created_when_all_files_are_rejected(spark, warehouse):
    report = ingest.ingest_files(
        warehouse,
        make_dataframe(
            spark, [(1, datetime(2025, 4, 1), None)], DATASET_SCHEMAS["csv_files"]
        ),
    )
    assert (report.refused, report.rows_in_table) == ({"missing_file": 1}, 0)
    assert (
        dict(spark.read.parquet(*warehouse.history.folders()).dtypes)
        == STORED_HISTORY_SCHEMA
    )


def test_read_csv_files_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        landed.read_csv_files(spark, str(tmp_path / "absent.csv"))


def test_export_writes_header_and_leaves_no_stale_records_or_empty_files(
    spark, tmp_path
):
    valid_dir = tmp_path / "valid"
    invalid_dir = tmp_path / "invalid"
    assert fetch.export_responses(
        make_responses_df(spark, API_RESPONSES[:1]), str(valid_dir), str(invalid_dir)
    ) == fetch.FetchReport(0, 3, 1)
    [export_file], [quarantine_file] = valid_dir.rglob("*.csv"), invalid_dir.rglob(
        "*.json"
    )
    expected_lines = [
        f"{HEADER},response_id,record_index",
        "1,lamp,9.99,,,,,,2025-04-01 06:00:00,1,0",
    ]
    assert export_file.read_text().splitlines()[:2] == expected_lines
    assert (
        json.loads(json.loads(quarantine_file.read_text())["payload"]) == INVALID_RECORD
    )
    assert quarantine_file.parent.name == "fetch_date=2025-04-01"

    assert fetch.export_responses(
        make_responses_df(spark, API_RESPONSES[2:3]), str(valid_dir), str(invalid_dir)
    ) == fetch.FetchReport(1, 0, 0)
    assert fetch.read_exported_records(spark, str(valid_dir)).isEmpty()
    assert [*valid_dir.rglob("*.csv"), *invalid_dir.rglob("*.json")] == [
        export_file,
        quarantine_file,
    ]


def test_repeated_fetch_prunes_quarantine_partitions_by_fetch_date(spark, tmp_path):
    def export(*rows):
        fetch.export_responses(
            make_responses_df(spark, rows),
            str(tmp_path / "valid"),
            str(tmp_path / "invalid"),
        )
        return sorted((tmp_path / "invalid").rglob("*.json"))

    march_file, april_file = export(
        make_api_response(1, INVALID_RECORD, fetched_at="2025-03-01"),
        make_api_response(2, INVALID_RECORD),
    )
    march_file.with_suffix(".json.gz").write_bytes(
        b"Broken on purpose: a job that opens this fails."
    )
    assert export(make_api_response(2, INVALID_RECORD)) == [march_file, april_file]


def test_json_lines_split_into_unique_duplicate_and_invalid_and_quarantine_appends(
    spark, warehouse, tmp_path
):
    lines = [
        f'{{"id":{product_id},"title":"lamp","price":1}}'
        for product_id in ("1", "2", "2.0", "1e30", "1e30")
    ] + ["{"]
    (tmp_path / "lines.jsonl").write_text("\n".join(lines))
    validated_df = records.validate_lines(
        landed.read_json_lines(spark, str(tmp_path / "lines.jsonl"))
    )
    duplicates_df = fetch.split_duplicate_ids(warehouse, validated_df)
    assert_same_rows(
        duplicates_df.select("payload", "copies"), [(lines[1], 2), (lines[2], 2)]
    )
    unique_df = fetch.unique_records_table(warehouse).read()
    assert_same_rows(
        unique_df.select("id", "loadable"), [(1, True), (None, False), (None, False)]
    )
    for _ in range(2):
        fetch.quarantine_invalid(warehouse, validated_df)
    assert_same_rows(
        fetch.invalid_lines(warehouse).read().select("payload", "errors"),
        [("{", "unparseable")] * 2,
    )


@pytest.mark.parametrize(
    "fault", [{"id": 1}, {"id": None}, {"price": None}, {"title": None}]
)
def test_append_rejects_batch_with_duplicate_key_or_null_required_column(
    spark, warehouse, fault
):
    with pytest.raises(BatchValidationError):
        append.append_batch(
            warehouse,
            make_dataframe(
                spark, [make_row(1, 1, None), make_row(2, 1, None) | fault], BATCH
            ),
        )
    assert warehouse.history.labels() == []


def test_append_keeps_duplicates_and_insert_missing_skips_existing_rows(
    spark, warehouse
):
    batch_df = make_dataframe(
        spark, [make_row(1, 5, "2025-04-01"), make_row(2, 0, None)], BATCH
    )
    assert [append.append_batch(warehouse, batch_df) for _ in range(2)] == [
        (2, 2),
        (2, 4),
    ]
    overlapping_df = make_dataframe(
        spark,
        [make_row(1, 5, "2025-04-01"), make_row(2, 7, None), make_row(3, 5, None)],
        BATCH,
    )
    expected_existing = [(1, 2, "already_loaded"), (2, 2, "conflict")]
    for expected_new in ((3, 0, "inserted"), (3, 1, "already_loaded")):
        assert_same_rows(
            append.insert_missing(warehouse, overlapping_df).select(
                "id", "matches", "action"
            ),
            [*expected_existing, expected_new],
        )
    assert warehouse.history.read().count() == 5


def test_compaction_deduplicates_idempotently(spark, warehouse):
    rows = [
        make_row(1, 5, "2025-04-01"),
        make_row(1, 5, "2025-04-01", _synched="2025-04-03"),
        make_row(1, 6, "2025-04-01"),
    ]
    warehouse.history.append(make_dataframe(spark, rows, STORED_HISTORY_SCHEMA))
    first_synced_at = datetime(2025, 4, 1)
    for copies in (2, 1):
        compacted_df = append.compact(warehouse).select("price", "_synched", "copies")
        assert_same_rows(
            compacted_df, [(5, first_synced_at, copies), (6, first_synced_at, 1)]
        )


def test_insert_missing_prunes_month_partitions_of_compacted_history(
    spark, warehouse, tmp_path
):
    existing_rows = [
        make_row(1, 5, "2025-01-31 23:59:59"),
        make_row(2, 5, "2025-02-01"),
        make_row(3, 5, None),
    ]
    warehouse.history.append(
        make_dataframe(spark, existing_rows, STORED_HISTORY_SCHEMA)
    )
    append.compact(warehouse)
    warehouse.history.append(
        make_dataframe(spark, [make_row(4, 5, "2025-02-02")], STORED_HISTORY_SCHEMA)
    )
    # Corrupt the January partition so that any attempt to read it fails.
    (january_file,) = tmp_path.rglob("*=202501/*.parquet")
    january_file.write_bytes(b"not Parquet")
    batch_df = make_dataframe(
        spark,
        [
            make_row(2, 5, "2025-02-01"),
            make_row(3, 6, None),
            make_row(4, 5, "2025-02-02"),
        ],
        BATCH,
    )
    result_df = append.insert_missing(warehouse, batch_df).select("id", "action")
    assert_same_rows(
        result_df, [(2, "already_loaded"), (3, "conflict"), (4, "already_loaded")]
    )


def test_daily_refresh_interrupted_after_ingest_does_not_reload_on_retry(
    spark, warehouse, stopping_at
):
    warehouse.history.append(
        make_dataframe(spark, make_daily_rows(1, [0] + [5] * 28), STORED_HISTORY_SCHEMA)
    )
    with stopping_at("forecast_input"):
        build.daily_refresh(warehouse, make_responses_df(spark), date(2025, 4, 1))
    report, test_results = build.daily_refresh(
        warehouse, make_responses_df(spark), date(2025, 4, 1)
    )
    assert (
        report.rows_loaded,
        report.rows_in_table,
        warehouse.forecast_input.read().count(),
    ) == (0, 32, 29)
    assert [
        (result.column_name, result.test_name)
        for result in test_results
        if not result.passed
    ] == [("price", "positive")]
