"""Tests for model boundary conditions on handcrafted rows, and for the jobs that persist the models."""

import re
from datetime import date
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from pricetide.operators import lifecycle, loads, models, quality, skew
from pricetide.plans import append, build, incremental
from pricetide.queries.models import publish_model_tables
from pricetide.schemas import BATCH
from pricetide.sources.warehouse import (
    PRODUCT_STATUS_SCHEMA,
    STORED_HISTORY_SCHEMA,
    Warehouse,
)
from tests.support import (
    assert_same_rows,
    make_daily_rows,
    make_dataframe,
    write_dataset_file,
    make_row,
)

TODAY = date(2025, 3, 31)


def test_active_window_starts_at_midnight_30_days_ago(spark):
    timestamps = [
        "2025-03-01 00:00:00",
        "2025-02-28 23:59:59.999999",
        None,
        "2026-01-01",
    ]
    status_df = models.product_status(
        make_dataframe(spark, [make_row(n, 1, ts) for n, ts in enumerate(timestamps)]),
        TODAY,
    )
    expected = ["active", "out_of_sale", "out_of_sale", "active"]
    assert_same_rows(
        status_df.select("product_id", "product_status"), enumerate(expected)
    )


def test_latest_products_selects_entire_row_and_ignores_late_arriving_older_row(spark):
    rows = [
        make_row(1, 9, "2025-03-01", _synched="2025-03-31", category="tea"),
        make_row(1, 8, "2025-03-20", category="tea"),
        make_row(1, 0, "2025-03-20", _synched="2025-03-21"),
    ]
    assert_same_rows(
        models.latest_products(make_dataframe(spark, rows), TODAY).select(
            "price", "category"
        ),
        [(0, None)],
    )


def test_forecast_input_accepts_30_positive_prices_on_a_single_day(spark):
    rows = make_daily_rows(1, [5] * 29 + [0, -1]) + make_daily_rows(
        2, [5] * 30, last_day="2025-02-28"
    )
    rows += [
        make_row(3, price, "2025-03-31") for price in ["0.01", "0.01", "0.02"] * 10
    ]
    assert_same_rows(
        models.forecast_input(make_dataframe(spark, rows), TODAY),
        [(3, TODAY, 0.04 / 3)],
    )
    eligibility_df = models.check_forecast_eligibility(
        make_dataframe(spark, rows), TODAY
    ).select("product_id", "verdict")
    assert_same_rows(
        eligibility_df, [(1, "too_few_rows"), (2, "out_of_sale"), (3, "too_few_days")]
    )


def test_listing_period_ends_only_after_gap_exceeds_31_days(spark):
    rows = [
        make_row(1, 1, day)
        for day in (
            "1969-12-01",
            "1970-01-01",
            "1970-02-02",
            "1970-02-03",
            "1970-02-03",
        )
    ]
    first = (date(1969, 12, 1), date(1970, 1, 1))
    second = (date(1970, 2, 2), date(1970, 2, 3))
    assert_same_rows(
        lifecycle.compute_listing_periods(make_dataframe(spark, rows)),
        [(1, 1, *first, 2, None), (1, 2, *second, 2, 32)],
    )


def test_product_counts_as_missed_only_on_day_after_last_seen(spark):
    rows = make_daily_rows(1, [1] * 100) + make_daily_rows(
        2, [1] * 70, last_day="2025-03-20"
    )
    missed_df = loads.load_freshness(make_dataframe(spark, rows)).filter(
        "missed_products > 0"
    )
    assert_same_rows(
        missed_df.select("ds", "products", "missed_products"),
        [(date(2025, 3, 21), 1, 1)],
    )


def test_null_fails_only_not_null_check(spark):
    status_df = make_dataframe(
        spark,
        [(1, "", None, "active"), (2, None, None, "Active"), (3, "a", None, None)],
        PRODUCT_STATUS_SCHEMA,
    )
    report_df = quality.evaluate(
        {"status": status_df}, {"status": quality.DECLARED_TESTS["product_status"]}
    )
    failures = [
        ("title", "not_null", 1),
        ("product_status", "not_null", 1),
        ("product_status", "accepted_values", 1),
    ]
    assert_same_rows(
        report_df.select("column_name", "test_name", "failures"),
        [("product_id", "not_null", 0), *failures],
    )


def test_rebuild_overwrites_only_its_own_target(spark, warehouse):
    trial_warehouse = Warehouse(spark, warehouse.root, "trial")
    for target, product_id in ((warehouse, 1), (trial_warehouse, 2)):
        target.history.append(
            make_dataframe(
                spark, make_daily_rows(product_id, [5] * 30), STORED_HISTORY_SCHEMA
            )
        )
        build.build_models(target, TODAY)
    build.build_models(warehouse, date(2025, 6, 1))
    assert_same_rows(
        spark.sql("SELECT product_id, product_status FROM dev_product_status"),
        [(1, "out_of_sale")],
    )
    assert_same_rows(
        spark.sql("SELECT product_id, product_status FROM trial_latest_products"),
        [(2, "active")],
    )
    assert spark.table("dev_staged_products").count() == 30
    assert (
        warehouse.forecast_input.read().count(),
        trial_warehouse.forecast_input.read().count(),
    ) == (0, 30)


def test_sql_and_parquet_readers_see_current_build_range_partitioned_and_sorted(
    spark, warehouse, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    for price in (5, 7):
        rows = [
            row
            for product_id in range(60)
            for row in make_daily_rows(product_id * 37 % 60, [price] * 30)
        ]
        warehouse.history.append(
            make_dataframe(spark, rows[::-1], STORED_HISTORY_SCHEMA)
        )
        build.build_models(warehouse, TODAY)
        latest_df = spark.newSession().sql(
            "SELECT product_id, price FROM dev.latest_products"
        )
        assert_same_rows(latest_df, [(product_id, price) for product_id in range(60)])
    for name, n_rows in (
        ("latest_products", 60),
        ("product_status", 60),
        ("forecast_input", 1800),
    ):
        location = (
            spark.sql(f"DESCRIBE EXTENDED dev.{name}")
            .filter("col_name = 'Location'")
            .first()
            .data_type
        )
        files = [
            pq.read_table(path).to_pylist()
            for path in sorted(Path(urlparse(location).path).glob("*.parquet"))
        ]
        keys = [(row["product_id"], row.get("ds")) for file in files for row in file]
        assert len(files) > 1 and len(keys) == n_rows and keys == sorted(keys)
        assert sum(len({row["product_id"] for row in file}) for file in files) == 60


def test_incremental_build_reads_only_new_loads_and_matches_full_build(
    spark, warehouse, monkeypatch
):
    def spy_newest_rows(df):
        row_counts.append(df.count())
        return original_newest_rows(df)

    first_load = make_daily_rows(1, [5] * 30) + [
        make_row(product_id, 5, "2025-03-01", _synched="2025-03-05")
        for product_id in (2, 3)
    ]
    second_load = [
        make_row(2, 4, "2025-03-01", _synched="2025-03-06"),
        make_row(3, 9, "2025-03-01"),
        make_row(4, 1, None),
    ]
    row_counts = []
    original_newest_rows = models.newest_rows
    monkeypatch.setattr(models, "newest_rows", spy_newest_rows)
    for rows, today in ((first_load, TODAY), (second_load, date(2025, 4, 1))):
        warehouse.history.append(make_dataframe(spark, rows, STORED_HISTORY_SCHEMA))
        built_models = build.build_models(warehouse, today, incrementally=True)
    assert row_counts == [32, 3 + 3]
    assert_same_rows(
        built_models["latest_products"],
        models.latest_products(make_dataframe(spark, first_load + second_load), today),
    )


def test_republish_merges_late_loads_incrementally_and_matches_full_build(
    spark, tmp_path, monkeypatch
):
    early_rows = [
        row
        for product_id in (1, 2, None)
        for row in make_daily_rows(product_id, [5] * 30, last_day="2025-02-20")
    ] * 2
    early_rows += [
        make_row(3, 9, "2025-02-01"),
        make_row(4, 9, None),
        make_row(5, 9, None, title=None),
    ]
    late_rows = [
        make_row(1, 6, "2025-03-31"),
        make_row(None, 7, "2025-03-30", title=None),
        make_row(6, None, "2025-03-30"),
    ] * 2
    late_rows += [
        make_row(product_id, 1, day, _synched="2025-03-31")
        for product_id, day in enumerate(["2025-02-01"] * 2 + [None], 2)
    ]
    write_dataset_file(tmp_path, "raw_products", early_rows + late_rows)
    monkeypatch.setattr(
        models, "newest_rows", spy_newest_rows := Mock(wraps=models.newest_rows)
    )
    published_df = publish_model_tables(spark, str(tmp_path))
    assert [call.args[0].count() for call in spy_newest_rows.call_args_list] == [
        len(early_rows),
        6 + len(late_rows),
    ]
    expected = [(1, 6, 31), (2, 5, 0), (3, 1, 0), (4, 1, 0), (5, 9, 0), (6, None, 0)]
    assert_same_rows(
        published_df.filter("build = 2").select("product_id", "price", "input_rows"),
        expected,
    )
    for model in (models.latest_products, models.product_status, models.forecast_input):
        assert_same_rows(
            spark.table(f"scratch.{model.__name__}"),
            model(make_dataframe(spark, early_rows + late_rows), TODAY),
        )


@pytest.mark.parametrize("with_estimates", [False, True])
def test_forecast_input_sorted_write_reuses_window_shuffle_and_sort(
    spark, warehouse, configure, monkeypatch, with_estimates
):
    def capture_plan_and_save(writer, path):
        plans[Path(path).parent.name] = (
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_save(writer, path)

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(skew, "TASK_ROWS", 500)
    days = [None, *(f"2025-03-{day:02d}" for day in range(1, 32))]
    rows = [
        make_row(product_id, 5, day)
        for product_id in (None, *range(20))
        for day in days
    ]
    warehouse.history.append(
        make_dataframe(spark, rows[::-1] * 2, STORED_HISTORY_SCHEMA)
    )
    if with_estimates:
        warehouse.backfilled.append(
            make_dataframe(spark, [make_row(1, 9, "2025-03-31")], STORED_HISTORY_SCHEMA)
        )
    plans, original_save = {}, DataFrameWriter.save
    monkeypatch.setattr(DataFrameWriter, "save", capture_plan_and_save)
    build.build_models(warehouse, TODAY)
    plan_nodes = re.findall(r"- (Window|Sort|Exchange \w+)\b", plans["forecast_input"])
    assert plan_nodes == [
        "Window",
        "Sort",
        "Exchange rangepartitioning",
        "Exchange hashpartitioning",
    ]
    (folder,) = warehouse.forecast_input.folders()
    files = [
        pq.read_table(path).to_pylist()
        for path in sorted(Path(folder).glob("*.parquet"))
    ]
    expected = [
        (row["id"], row["loaded_at"] and row["loaded_at"].date(), 5.0) for row in rows
    ]
    assert [tuple(row.values()) for file in files for row in file] == expected
    assert (
        len(files) > 1
        and sum(len({row["product_id"] for row in file}) for file in files) == 21
    )


def test_upsert_latest_is_idempotent(spark, warehouse):
    history_df = make_dataframe(
        spark,
        [
            make_row(1, 5, "2025-03-01"),
            make_row(2, 5, "2025-03-30"),
            make_row(3, 5, "2025-03-30"),
        ],
    )
    warehouse.latest_products.replace(models.latest_products(history_df, TODAY))
    batch_df = make_dataframe(
        spark,
        [
            make_row(2, 6, "2025-03-30"),
            make_row(3, 6, "2025-03-29"),
            make_row(4, 6, None),
        ],
        BATCH,
    )
    for _ in range(2):
        incremental.upsert_latest(warehouse, batch_df, date(2025, 4, 1))
        stored_df = warehouse.latest_products.read().select(
            "product_id", "price", "product_status"
        )
        assert_same_rows(
            stored_df,
            [
                (1, 5, "out_of_sale"),
                (2, 6, "active"),
                (3, 5, "active"),
                (4, 6, "out_of_sale"),
            ],
        )


def test_daily_price_refresh_counts_each_row_once_and_reflects_compaction(
    spark, warehouse, stopping_at
):
    def refresh_and_read():
        return (
            incremental.refresh_daily_prices(warehouse)
            .read()
            .select("ds", models.mean_price(), "n_rows")
        )

    day = date(2025, 1, 5)
    warehouse.history.append(
        make_dataframe(
            spark, [make_row(1, 10, "2025-01-05")] * 2, STORED_HISTORY_SCHEMA
        )
    )
    assert_same_rows(refresh_and_read(), [(day, 10.0, 2)])
    warehouse.history.append(
        make_dataframe(
            spark,
            [make_row(1, 13, "2025-01-05", _synched="2025-03-01")],
            STORED_HISTORY_SCHEMA,
        )
    )
    for after_writing in (False, True):
        with stopping_at("daily_prices", after_writing):
            refresh_and_read()
    assert_same_rows(refresh_and_read(), [(day, 11.0, 3)])
    append.compact(warehouse)
    assert_same_rows(refresh_and_read(), [(day, 11.5, 2)])
