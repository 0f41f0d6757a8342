"""Tests for backcasting historical prices from category rates, and the jobs that store the estimates."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from pricetide.operators import backcast
from pricetide.plans import append, build, estimate
from pricetide.queries import estimates
from pricetide.schemas import BATCH
from pricetide.sources.warehouse import STORED_HISTORY_SCHEMA, Warehouse, is_estimate
from tests.support import (
    assert_same_rows,
    make_daily_rows,
    make_dataframe,
    make_row,
    run_sql,
)

FETCHED_AT = "2025-04-01 06:00"


@pytest.fixture
def rates(spark):
    return backcast.default_rates(spark)


def test_backcast_applies_category_rates_and_keeps_unmatched_prices_constant(
    spark, rates
):
    categories = [
        "electronics",
        "men's clothing",
        "women's clothing",
        "jewelry",
        "Jewelry",
        None,
    ]
    batch_df = make_dataframe(
        spark,
        [
            make_row(n, 100, FETCHED_AT, category=category)
            for n, category in enumerate(categories)
        ],
        BATCH,
    )
    fifth_of_year_ago_df = backcast.estimate_historical_rows(
        backcast.expand_to_daily_rows(batch_df), rates
    ).where("days_ago = 73")
    assert_same_rows(
        fifth_of_year_ago_df.select("id", "price"),
        enumerate([102, 98, 98, 96, 100, 100]),
    )


def test_noise_is_bounded_uniform_and_uncorrelated(spark, shop_dir):
    noisy_pdf = estimates.price_backcast_noisy(spark, shop_dir).toArrow().to_pandas()
    baseline_pdf = run_sql(
        shop_dir,
        f"SELECT id, days_ago, price AS plain FROM ({estimates.PRICE_BACKCAST_SQL})",
    ).to_pandas()
    pdf = noisy_pdf.merge(baseline_pdf, validate="1:1").astype(
        {"price": float, "plain": float, "base_price": float}
    )
    assert len(pdf) == len(noisy_pdf) == len(baseline_pdf)
    assert (abs(pdf.price - pdf.plain) <= 0.005 * abs(pdf.base_price) + 0.0100001).all()
    assert (pdf.price == pdf.base_price)[pdf.days_ago == 0].all()
    pdf = pdf[(pdf.days_ago > 0) & (pdf.base_price >= 20)].sort_values(
        ["id", "days_ago"]
    )
    noise = (pdf.price - pdf.plain) / pdf.base_price
    assert abs(noise.mean()) <= 0.0003 and 0.0026 <= noise.std() <= 0.0032
    day_autocorr = noise.autocorr(1)
    product_autocorr = noise.autocorr(364)
    assert abs(day_autocorr) < 0.02 and abs(product_autocorr) < 0.02


def test_noise_depends_on_seed_not_row_order(spark, rates):
    def collect_estimates(product_ids, seed):
        batch_df = make_dataframe(
            spark,
            [make_row(product_id, 500, FETCHED_AT) for product_id in product_ids],
            BATCH,
        )
        return sorted(
            backcast.estimate_historical_rows(
                backcast.expand_to_daily_rows(batch_df),
                rates,
                backcast.DAILY_NOISE,
                seed,
            ).collect()
        )

    assert (
        collect_estimates([1, 2, 3], seed=1)
        == collect_estimates([3, 1, 2], seed=1)
        != collect_estimates([1, 2, 3], seed=2)
    )


def test_backcast_overwrites_previous_backcast(spark, warehouse, rates):
    for product_id in (1, 2):
        estimate.load_backcast(
            warehouse,
            make_dataframe(
                spark, [make_row(product_id, 5, FETCHED_AT, image="a.png")], BATCH
            ),
            rates,
        )
    assert_same_rows(
        warehouse.history.read().groupBy("id", "image").count(), [(2, "a.png", 365)]
    )


def test_backcast_generates_full_year_when_timestamps_are_null(spark, warehouse, rates):
    stored_df = estimate.load_backcast(
        warehouse, make_dataframe(spark, [make_row(1, 5, None)], BATCH), rates
    )
    assert_same_rows(
        stored_df.select("days_ago", "loaded_at"),
        [(days_ago, None) for days_ago in range(365)],
    )


def test_backcast_does_not_overwrite_observed_prices(spark, warehouse, rates):
    batch_df = make_dataframe(spark, [make_row(1, 5, FETCHED_AT)], BATCH)
    append.append_batch(warehouse, batch_df)
    with pytest.raises(ValueError, match="observed prices"):
        estimate.load_backcast(warehouse, batch_df, rates)
    assert warehouse.history.read().count() == 1


def test_backfill_extends_short_series_idempotently_and_preserves_observed_rows(
    spark, warehouse, rates
):
    observed_df = make_dataframe(
        spark,
        make_daily_rows(1, [5] * 3) + make_daily_rows(2, [5] * 30),
        STORED_HISTORY_SCHEMA,
    )
    warehouse.history.append(observed_df)
    batch_rows = [
        make_row(1, 5, FETCHED_AT),
        make_row(2, 5, FETCHED_AT),
        make_row(3, "99999999.99", FETCHED_AT, category="electronics"),
    ]
    batch_df = make_dataframe(spark, batch_rows, BATCH)
    assert_same_rows(
        estimate.backfill(warehouse, batch_df, rates).groupBy("id").count(),
        [(1, 361), (3, 364)],
    )
    assert_same_rows(
        warehouse.estimated().where(is_estimate()).groupBy("id").count(),
        [(1, 361), (3, 364)],
    )
    assert_same_rows(warehouse.history.read(), observed_df)
    assert estimate.backfill(warehouse, batch_df, rates).isEmpty()
    append.append_batch(warehouse, batch_df)
    series_df = build.build_models(warehouse, date(2025, 4, 1))["forecast_input"]
    assert_same_rows(
        series_df.groupBy("product_id").count(), [(1, 365), (2, 31), (3, 365)]
    )


def test_backcast_of_max_price_is_stored_without_overflow(spark, warehouse, rates):
    batch_df = make_dataframe(
        spark, [make_row(1, "99999999.99", FETCHED_AT, category="electronics")], BATCH
    )
    estimate.load_backcast(warehouse, batch_df, rates)
    reopened = Warehouse(spark, warehouse.root)
    for stored_df in (reopened.history.read(), append.compact(reopened)):
        assert_same_rows(
            stored_df.selectExpr("count(price)", "max(price)"),
            [(365, Decimal("109972602.73"))],
        )
    assert (
        build.build_models(reopened, date(2025, 4, 1))["forecast_input"].count() == 365
    )


def test_late_observation_overrides_estimate_and_latest_products_excludes_estimates(
    spark, warehouse, rates
):
    estimate.backfill(
        warehouse, make_dataframe(spark, [make_row(1, 100, FETCHED_AT)], BATCH), rates
    )
    result_df = append.insert_missing(
        warehouse, make_dataframe(spark, [make_row(1, 50, "2025-03-20 06:00")], BATCH)
    )
    assert result_df.first().action == "inserted"
    models = build.build_models(warehouse, date(2025, 4, 1))
    assert_same_rows(
        models["forecast_input"].where("y <> 100"), [(1, date(2025, 3, 20), 50.0)]
    )
    assert_same_rows(
        models["latest_products"].select("price", "last_seen_date"),
        [(50, datetime(2025, 3, 20, 6))],
    )
