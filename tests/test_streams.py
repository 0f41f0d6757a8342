"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import shutil
from pathlib import Path

import pytest

from pricetide.cli import STREAMS
from pricetide.plans import fetch, ingest
from pricetide.queries.catalog import QUERIES
from pricetide.sources.datasets import dataset_path, read_dataset, stream_dataset
from pricetide.sources.warehouse import Warehouse
from pricetide.streaming import loads, records
from tests.support import (
    assert_same_rows,
    make_daily_rows,
    read_dataset_rows,
    write_dataset_file,
    make_api_response,
    make_row,
    run_sql,
)

# (job name, last table written in each micro-batch, catalog query that runs the job)
JOBS = [
    ("replies", "raw_products_reply_log", "stream_response_load"),
    ("validation", "live_validation_metrics", "stream_validation_metrics"),
    ("alerts", "live_price_alerts", "stream_price_alerts"),
    ("observations", "live_observations", "stream_dedup_loads"),
    ("daily-prices", "live_daily_prices", "stream_daily_prices"),
    ("latest-products", "live_latest_products", "stream_latest_products"),
    ("forecasts", "live_forecasts", "stream_forecast_refresh"),
]


@pytest.mark.parametrize(("job", "last_table", "query"), JOBS)
def test_stream_matches_batch_result_across_micro_batches_and_restarts(
    spark,
    warehouse,
    awkward_dir,
    tmp_path,
    stopping_at,
    monkeypatch,
    job,
    last_table,
    query,
):
    start_stream, dataset = STREAMS[job]
    landing_dir = Path(dataset_path(tmp_path, dataset))
    landing_dir.mkdir()
    if job == "alerts":
        shutil.copytree(
            dataset_path(awkward_dir, "raw_products"),
            dataset_path(tmp_path, "raw_products"),
        )
        warehouse.history.adopt(dataset_path(tmp_path, "raw_products"))

    def copy_and_process(file):
        shutil.copy(file, landing_dir)
        start_stream(
            warehouse, stream_dataset(spark, str(tmp_path), dataset)
        ).awaitTermination()

    first_file, second_file, third_file = sorted(
        Path(dataset_path(awkward_dir, dataset)).iterdir()
    )
    copy_and_process(third_file)
    with stopping_at(last_table, after_writing=True):
        copy_and_process(first_file)
    shutil.copy(second_file, landing_dir)
    monkeypatch.setattr(Warehouse, "scratch", lambda spark: warehouse)
    assert_same_rows(
        QUERIES[query].run(spark, str(tmp_path)),
        run_sql(awkward_dir, QUERIES[query].sql),
    )

    output_dirs = set(Path(warehouse.path(last_table)).glob("[0-9]*"))
    QUERIES[query].run(spark, str(tmp_path))
    assert (
        len(output_dirs) == 3
        and set(Path(warehouse.path(last_table)).glob("[0-9]*")) == output_dirs
    )


def test_restart_between_sink_writes_outputs_each_record_exactly_once(
    spark, warehouse, awkward_dir, stopping_at
):
    def run_stream():
        lines_df = stream_dataset(spark, awkward_dir, "product_records", batch_bytes=1)
        records.validate_records(warehouse, lines_df).awaitTermination()

    with stopping_at("invalid_lines"):
        run_stream()
    run_stream()
    outputs = (
        get_table(warehouse).read().select("record_id")
        for get_table in (records.flat_records, fetch.invalid_lines)
    )
    expected = [
        (line["record_id"],)
        for line in read_dataset_rows(awkward_dir, "product_records")
    ]
    assert_same_rows(next(outputs).union(next(outputs)), expected)


def test_stream_and_batch_jobs_ingest_each_response_exactly_once(
    spark, warehouse, tmp_path
):
    write_dataset_file(tmp_path, "api_responses", [make_api_response(1, 1, 2)])
    ingest.ingest_responses(
        warehouse, read_dataset(spark, str(tmp_path), "api_responses")
    )
    write_dataset_file(tmp_path, "api_responses", [make_api_response(2, 3)])
    records.load_replies(
        warehouse, stream_dataset(spark, str(tmp_path), "api_responses")
    ).awaitTermination()
    ingest.ingest_responses(
        warehouse, read_dataset(spark, str(tmp_path), "api_responses")
    )
    assert_same_rows(warehouse.history.read().select("id"), [(1,), (2,), (3,)])


@pytest.mark.parametrize(
    ("job", "table", "result", "rewritten"),
    [
        ("latest-products", "live_latest_products", loads.latest_products, 1),
        ("forecasts", "live_forecasts", loads.trend_forecasts, 30),
    ],
)
def test_new_row_rewrites_only_its_product_while_others_still_expire(
    spark, warehouse, tmp_path, job, table, result, rewritten
):
    for rows in (
        [
            row
            for product_id in range(8)
            for row in make_daily_rows(product_id, [5] * 30)
        ],
        [make_row(1, 6, "2025-06-01")],
    ):
        write_dataset_file(tmp_path, "raw_products", rows)
        STREAMS[job][0](
            warehouse, stream_dataset(spark, str(tmp_path), "raw_products")
        ).awaitTermination()
    assert (
        spark.read.parquet(f"{warehouse.path(table)}/00000002-*").count() == rewritten
    )
    active_df = result(warehouse).filter(
        "product_status = 'active'" if job == "latest-products" else "true"
    )
    assert_same_rows(active_df.select("product_id").distinct(), [(1,)])


def test_stream_source_is_not_repartitioned(spark, awkward_dir, capsys):
    stream_dataset(spark, awkward_dir, "api_responses").explain(extended=True)
    assert "Repartition" not in capsys.readouterr().out
