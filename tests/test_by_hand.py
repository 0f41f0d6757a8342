"""Test report boundary conditions on small datasets with hand-computed expected results."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from pricetide.queries.catalog import QUERIES
from pricetide.schemas import DATASET_SCHEMAS
from tests.support import (
    assert_same_rows,
    make_daily_rows,
    write_dataset_file,
    make_api_response,
    make_row,
)

FETCHED_AT = datetime(2025, 4, 1, 6)


def march_date(day: int) -> date:
    return date(2025, 3, day)


def march_midnight(day: int) -> datetime:
    return datetime(2025, 3, day)


def make_record_lines(*records: object) -> list[tuple]:
    return [
        (record_id, 1, FETCHED_AT, json.dumps(record))
        for record_id, record in enumerate(records)
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a factory that writes the input datasets and returns a function to run a named query on them."""

    def make_query_runner(history=(), **datasets):
        for name in DATASET_SCHEMAS:
            write_dataset_file(
                tmp_path,
                name,
                history if name == "raw_products" else datasets.get(name, ()),
            )
        return lambda name: QUERIES[name].run(spark, str(tmp_path))

    return make_query_runner


def test_price_at_exactly_three_times_median_is_not_an_outlier(run):
    query = run(make_daily_rows(1, ["2.99", 3, 9, 9, 12, 27, "27.01", 0, -5]))
    expected = [(Decimal("2.99"), 9, "low"), (Decimal("27.01"), 9, "high")]
    assert_same_rows(
        query("price_outliers").select("price", "median_price", "direction"), expected
    )


def test_change_of_exactly_twenty_percent_does_not_trigger_alert(run):
    records = [
        {"id": 1, "title": "a", "price": price} for price in (12, 12.005, 8, 7.994, 0)
    ]
    query = run(
        make_daily_rows(1, [50, 10, 0]),
        product_records=make_record_lines(*records, records[1] | {"id": 2}),
    )
    expected = [
        (1, 10, Decimal("12.01"), "up"),
        (3, 10, Decimal("7.99"), "down"),
        (4, 10, 0, "down"),
    ]
    assert_same_rows(
        query("stream_price_alerts").drop("product_id", "fetched_at"), expected
    )


def test_weekday_seasonality_requires_14_day_span(run):
    prices_13_day_span = [24, *[10] * 12, 24]
    prices_14_day_span = [15, *[10] * 6, 15, *[10] * 6, 15]
    forecast_df = run(
        make_daily_rows(1, prices_13_day_span) * 3
        + make_daily_rows(2, prices_14_day_span) * 2
    )("trend_weekday_forecast")
    expected = [(1, 6, 12.0), (1, 7, 12.0), (2, 6, 10.0), (2, 7, 15.0)]
    assert_same_rows(forecast_df.filter("horizon IN (6, 7)").drop("date"), expected)


def test_load_is_visible_to_requests_from_its_sync_timestamp(run):
    history = [
        make_row(1, 5, "2025-01-29"),
        make_row(1, 6, "2025-03-01", _synched="2025-03-02"),
        *make_daily_rows(2, [7, 9]) * 15,
    ]
    requests = [
        (1, datetime(2025, 2, 28, 23)),
        (1, datetime(2025, 3, 1, 23, 59, 59, 999999)),
        (1, march_midnight(2)),
    ]
    requests += [
        (2, march_midnight(1)),
        (2, march_midnight(30)),
        (None, march_midnight(31)),
    ]
    query = run(
        history + make_daily_rows(3, [1] * 30),
        forecast_requests=[
            (request_id, *request) for request_id, request in enumerate(requests)
        ],
    )
    expected = [
        (5, "active"),
        (5, "out_of_sale"),
        (6, "active"),
        (None, None),
        (7, "active"),
        (None, None),
    ]
    as_of_df = query("price_as_of_request").select(
        "request_id", "price", "product_status"
    )
    assert_same_rows(
        as_of_df, [(request_id, *row) for request_id, row in enumerate(expected)]
    )
    assert_same_rows(
        query("price_history_lookup"),
        [(2, march_date(30), 7.0, 1), (2, march_date(31), 9.0, 2)],
    )
    latest_df = query("product_info_lookup").select("found", "price")
    assert_same_rows(latest_df, [(True, 6)] * 3 + [(True, 9)] * 2 + [(False, None)])


def test_tie_at_rank_10_is_broken_by_lowest_product_id(run):
    new_prices = {
        **{product_id: 200 + product_id for product_id in range(1, 10)},
        20: 50,
        21: 150,
    }
    history = [
        make_row(product_id, 100, "2025-02-28 23:59:59") for product_id in new_prices
    ]
    history += [
        make_row(product_id, price, "2025-03-01", _synched="2025-03-31")
        for product_id, price in new_prices.items()
    ]
    movers_df = (
        run(history)("top_price_movers")
        .filter("mover_rank >= 9")
        .select("mover_rank", "product_id", "change_pct")
    )
    assert_same_rows(movers_df, [(9, 1, 101), (10, 20, -50)])


def test_daily_aggregates_gap_filling_and_rolling_windows(run):
    first_day_rows = [make_row(1, 10, "2025-03-01 06:00")] * 27 + [
        make_row(1, 38, "2025-03-01 18:00")
    ]
    query = run(
        [
            *first_day_rows,
            make_row(1, 19, "2025-03-30"),
            make_row(1, 19, "2025-03-31"),
            make_row(1, 0, "2025-03-31"),
        ]
    )
    expected_daily = [
        (1, march_date(1), 11.0, 28, 2, 10, 38),
        *((1, march_date(day), 19.0, 1, 1, 19, 19) for day in (30, 31)),
    ]
    assert_same_rows(query("daily_prices"), expected_daily)
    assert_same_rows(query("stream_daily_prices"), [row[:4] for row in expected_daily])
    assert_same_rows(
        query("stream_dedup_loads").select("price"), [(10,), (38,), (19,), (19,), (0,)]
    )
    assert_same_rows(
        query("price_changes"), [(1, march_date(30), march_date(1), 38, 19, -50)]
    )
    expected_filled = [(11.0, days_stale) for days_stale in range(29)] + [(19.0, 0)] * 2
    assert_same_rows(
        query("daily_prices_filled").select("y", "days_stale"), expected_filled
    )
    expected_rolling = [
        (1, 11.0, 11.0, 11.0),
        (2, 15.0, 11.0, 19.0),
        (2, 19.0, 19.0, 19.0),
    ]
    assert_same_rows(
        query("rolling_price_stats").drop("product_id", "ds", "y"), expected_rolling
    )
    expected_calendar = [(row[1], 0) for row in expected_daily] + [
        (date(2025, 4, horizon), horizon) for horizon in range(1, 31)
    ]
    assert_same_rows(
        query("forecast_calendar").select("ds", "horizon"), expected_calendar
    )
    assert_same_rows(
        query("load_counts").drop("synched_at"),
        [(27, 1, 27), (1, 1, 28), (1, 1, 29), (2, 1, 31)],
    )
    assert_same_rows(
        query("failing_history_rows"),
        [("positive_price", 1, 0, march_midnight(31), march_midnight(31))],
    )


def test_category_summary_monthly_index_and_product_statuses(run):
    def make_tea_row(product_id, price, day, **ratings):
        return make_row(product_id, price, day, category="tea", **ratings)

    history = [
        make_tea_row(1, 10, "2025-02-01"),
        make_tea_row(2, 10, "2025-02-01"),
        make_tea_row(3, 99, "2025-02-28"),
    ]
    history += [
        make_tea_row(1, 20, "2025-03-31", rating_rate=Decimal(5), rating_count=3)
    ]
    query = run(
        [
            *history,
            make_tea_row(2, 80, "2025-03-01", rating_rate=Decimal(1), rating_count=1),
        ]
    )
    assert_same_rows(query("category_summary"), [("tea", 3, 2, 20, 50.0, 80, 4.0)])
    expected_index = [
        ("tea", date(2025, 2, 1), 0, 1.0, 100.0),
        ("tea", march_date(1), 2, 4.0, 400.0),
    ]
    assert_same_rows(query("category_price_index"), expected_index)
    status_counts_df = query("status_counts_by_day").filter("ds >= '2025-03-30'")
    assert_same_rows(
        status_counts_df, [(march_date(30), 2, 1, 0, 0), (march_date(31), 2, 1, 0, 1)]
    )
    statuses_df = query("stream_latest_products").select("price", "product_status")
    assert_same_rows(statuses_df, [(20, "active"), (80, "active"), (99, "out_of_sale")])


def test_product_versions_and_batch_changes(run):
    history = [
        make_row(1, day, march_midnight(day), title=title)
        for day, title in enumerate("aaba", 1)
    ]
    history += [make_row(2, 1, march_midnight(1)), make_row(3, 1, march_midnight(1))]
    query = run(
        history,
        product_batch=[
            make_row(1, 5, None, title="a", image="x"),
            make_row(2, 1, None),
            make_row(4, 2, None),
        ],
    )
    versions_df = (
        query("product_versions")
        .filter("product_id = 1")
        .select("version", "title", "valid_from", "valid_to")
    )
    expected_versions = [
        (1, "a", march_midnight(1), march_midnight(3)),
        (2, "b", march_midnight(3), march_midnight(4)),
        (3, "a", march_midnight(4), None),
    ]
    assert_same_rows(versions_df, expected_versions)
    expected_changes = [
        (1, "changed", "price,image"),
        (2, "unchanged", None),
        (3, "missing", None),
        (4, "new", None),
    ]
    assert_same_rows(
        query("batch_changes").drop("old_price", "new_price"), expected_changes
    )


def test_forecasts_for_linearly_increasing_price(run):
    history = make_daily_rows(1, range(322, 366), category="tea") + make_daily_rows(
        2, [365] * 29, category="tea"
    )
    query = run(history, category_rates=[("tea", Decimal("0.5"))])
    assert_same_rows(query("trend_fit"), [(1, 44, march_date(31), 1.0, 365.0, 0.0)])
    assert_same_rows(query("rolling_backtest"), [(1, march_date(1), 14, 30, 0.0, 15.5)])
    assert_same_rows(
        query("category_rate_estimates"), [("tea", 1, 1.0, Decimal("0.5"))]
    )
    forecast_dates = [(horizon, date(2025, 4, horizon)) for horizon in range(1, 31)]
    assert_same_rows(
        query("stream_forecast_refresh"),
        [(1, ds, 365.0 + horizon) for horizon, ds in forecast_dates],
    )
    assert_same_rows(
        query("short_history_forecast"),
        [(2, ds, horizon, 365 + horizon / 2) for horizon, ds in forecast_dates],
    )
    run_counts_df = query("forecast_runs_upsert").groupBy("run_date").count()
    assert_same_rows(
        run_counts_df, [(march_date(17), 7), (march_date(24), 7), (march_date(31), 30)]
    )


def test_reports_invalid_records_and_responses(run):
    # The records are synthetic, and the errors in them are intentional.
    valid = {"id": 1, "title": "a", "price": 1}
    invalid = {"id": "1", "price": None, "new": []}
    responses = [
        make_api_response(1, 1, invalid),
        make_api_response(2, 1, 1),
        make_api_response(3, 1, status=500),
        (4, FETCHED_AT, 200, "[1,"),
    ]
    query = run(
        product_records=make_record_lines(valid, invalid, invalid, [1]),
        api_responses=responses,
    )
    expected_outcomes = [
        (1, "ok", 2, 1, 1),
        (2, "ok", 2, 2, 0),
        (3, "failed", 0, 0, 0),
        (4, "unreadable", 0, 0, 0),
    ]
    assert_same_rows(query("response_outcomes"), expected_outcomes)
    expected_verdicts = [
        (1, None, 1),
        (2, "repeated_id", 0),
        (3, "failed", 0),
        (4, "unreadable", 0),
    ]
    assert_same_rows(
        query("response_verdicts").select("response_id", "reason", "rows_loaded"),
        expected_verdicts,
    )
    expected_errors = [
        ("id", "wrong_type", 2, 1),
        ("title", "missing", 2, 1),
        ("price", "is_null", 2, 1),
    ]
    assert_same_rows(
        query("record_error_counts").drop("fetch_date"),
        [*expected_errors, ("record", "not_object", 1, 3)],
    )
    drift_df = (
        query("record_field_drift")
        .filter("field IN ('id', 'new')")
        .drop("first_seen", "last_seen")
    )
    assert_same_rows(
        drift_df,
        [
            ("id", "number", True, 1),
            ("id", "string", True, 2),
            ("new", "array", False, 2),
        ],
    )
    assert_same_rows(query("stream_validation_metrics"), [(FETCHED_AT, 1, 3, 0.75)])
