"""Tests for the forecasting models: synthetic series, optimality bounds and holdout accuracy."""

from collections import defaultdict
from datetime import date, timedelta
from functools import cache
from itertools import combinations
from statistics import median_low

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from pricetide.forecasting import additive, evaluation, lines
from pricetide.forecasting.series import pack_series
from pricetide.plans import build, forecast
from pricetide.queries import forecasts, trends
from pricetide.queries.lookups import PRODUCT_INFO_LOOKUP_SQL
from pricetide.schemas import BATCH
from pricetide.sources.warehouse import FORECAST_INPUT_SCHEMA, STORED_HISTORY_SCHEMA
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_daily_rows,
    read_dataset_rows,
    make_dataframe,
    write_dataset_file,
    make_row,
    run_sql,
)

FIRST_DAY = date(2023, 1, 2)
TODAY = date(2025, 3, 31)
WEEKLY_SEASONALITY = np.array([3, -1, -2, 0, 1, 4, -5])
SERIES_SHAPES = {
    "constant": (28, lambda x: 19.99 + 0 * x),
    "line": (28, lambda x: 50 + 0.7 * x),
    "line and weekdays": (28, lambda x: 80 - 0.3 * x + WEEKLY_SEASONALITY[x % 7]),
    "slow line in whole cents": (30, lambda x: np.round(2.5 + 0.0011 * x, 2)),
    "bend": (200, lambda x: 100 + 0.2 * x - 0.5 * np.maximum(x - 95, 0)),
    "years": (
        800,
        lambda x: 100
        + 0.02 * x
        + 9 * np.sin(2 * np.pi * x / 365.25)
        + WEEKLY_SEASONALITY[x % 7],
    ),
}


def make_packed_series(spark, *all_prices) -> DataFrame:
    """Pack each price sequence into a daily series, with product IDs numbered from 0."""
    points = (
        (product_id, *point)
        for product_id, prices in enumerate(all_prices)
        for point in enumerate(prices)
    )
    return pack_series(
        make_dataframe(
            spark,
            [(p, FIRST_DAY + timedelta(x), float(y)) for p, x, y in points],
            FORECAST_INPUT_SCHEMA,
        )
    )


def group_by_product(df: DataFrame, order: str = "date") -> dict[int, pd.DataFrame]:
    return dict(list(df.toArrow().to_pandas().sort_values(order).groupby("product_id")))


@cache
def series_of(data_dir: str, min_days: int = 2) -> dict[int, pd.Series]:
    prices_by_product = brute_force.price_series(
        read_dataset_rows(data_dir, "raw_products")
    )
    return {
        product_id: pd.Series(prices)
        for product_id, prices in prices_by_product.items()
        if len(prices) >= min_days
    }


def to_day_offsets(dates) -> np.ndarray:
    return np.array([(day - TODAY).days for day in dates])


def next_30_days(y: pd.Series) -> list[date]:
    return [y.index[-1] + timedelta(horizon) for horizon in range(1, 31)]


def predict_linear_trend(y: pd.Series, dates) -> np.ndarray:
    return np.polyval(np.polyfit(to_day_offsets(y.index), y, 1), to_day_offsets(dates))


def rmse(fitted, y: pd.Series) -> float:
    return np.sqrt(np.mean((np.asarray(fitted)[: len(y)] - y.to_numpy()) ** 2))


@pytest.fixture(scope="session")
def all_forecasts(spark, data_dir):
    return group_by_product(forecasts.forecast_all_products(spark, data_dir))


@pytest.mark.parametrize("shape", SERIES_SHAPES)
def test_forecast_extrapolates_synthetic_series(spark, shape):
    n_days, price_fn = SERIES_SHAPES[shape]
    expected = price_fn(np.arange(n_days + 30))
    result = group_by_product(
        additive.forecast(make_packed_series(spark, expected[:n_days]))
    )[0]
    np.testing.assert_allclose(
        result.forecasted_price, expected, atol=0.01 * expected[:n_days].mean()
    )


def test_forecast_covers_all_series_and_fits_no_worse_than_linear_baseline(
    data_dir, all_forecasts
):
    assert all_forecasts.keys() == series_of(data_dir).keys()
    for product_id, y in series_of(data_dir).items():
        result = all_forecasts[product_id]
        assert [*result.date] == [*y.index, *next_30_days(y)]
        assert [*result.is_future] == [False] * len(y) + [True] * 30
        assert np.isfinite(result.forecasted_price).all()
        assert (
            rmse(result.forecasted_price, y)
            <= rmse(predict_linear_trend(y, y.index), y) + 1e-6 * y.mean()
        )


def test_forecast_is_independent_of_other_series_in_batch(spark, configure):
    rng = np.random.default_rng(5)
    packed_df = make_packed_series(
        spark,
        *(
            50 + rng.normal(size=n_days).cumsum()
            for n_days in (2, 3, 15, 40, 41, 60, 300)
        ),
    )
    batched_result = additive.forecast(packed_df).toArrow()
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    assert_same_rows(additive.forecast(packed_df), batched_result)


def test_components_sum_to_forecast_and_satisfy_model_constraints(
    spark, data_dir, all_forecasts
):
    results = group_by_product(forecasts.forecast_components(spark, data_dir))
    assert results.keys() == series_of(data_dir).keys()
    for product_id, y in series_of(data_dir).items():
        components = results[product_id]
        span_days = (y.index[-1] - y.index[0]).days
        tolerance = 1e-6 * y.mean()
        for total in (
            components.forecasted_price,
            all_forecasts[product_id].forecasted_price,
        ):
            np.testing.assert_allclose(
                components.trend + components.weekly + components.yearly,
                total,
                atol=tolerance,
            )
        trend_tail = components.set_index("date").trend.iloc[4 * len(y) // 5 - 1 :]
        np.testing.assert_allclose(
            trend_tail,
            predict_linear_trend(trend_tail, trend_tail.index),
            atol=tolerance,
        )
        by_weekday = components.weekly.groupby(to_day_offsets(components.date) % 7)
        assert (by_weekday.max() - by_weekday.min()).max() <= tolerance and abs(
            by_weekday.first().sum()
        ) <= tolerance
        assert span_days >= 14 or not components.weekly.any()
        assert span_days >= 730 or not components.yearly.any()


def test_prediction_intervals_cover_most_prices_with_bounded_width(
    spark, data_dir, all_forecasts
):
    results = group_by_product(forecasts.forecast_intervals(spark, data_dir))
    assert results.keys() == series_of(data_dir).keys()
    for product_id, y in series_of(data_dir).items():
        intervals = results[product_id]
        np.testing.assert_allclose(intervals.y, [*y, *[np.nan] * 30])
        np.testing.assert_allclose(
            intervals.forecasted_price,
            all_forecasts[product_id].forecasted_price,
            atol=1e-6 * y.mean(),
        )
        assert intervals.forecasted_price.between(
            intervals.lower_price, intervals.upper_price
        ).all()
        past_widths, future_widths = np.split(
            (intervals.upper_price - intervals.lower_price).to_numpy(), [len(y)]
        )
        assert past_widths.mean() <= 4 * rmse(intervals.forecasted_price, y) + 0.01
        assert (
            np.isfinite(future_widths).all()
            and future_widths.mean() >= 0.9 * past_widths.mean()
        )
    observed = pd.concat(results.values()).dropna()
    assert (
        observed.y.between(
            observed.lower_price - 0.01, observed.upper_price + 0.01
        ).mean()
        >= 0.7
    )


def test_interval_coverage_is_near_nominal_on_synthetic_holdout(spark):
    actuals = (
        100 + 0.1 * np.arange(230) + np.random.default_rng(2).normal(size=(60, 230))
    )
    intervals = pd.concat(
        group_by_product(
            additive.forecast_intervals(make_packed_series(spark, *actuals[:, :200]))
        ).values()
    )
    is_covered = (intervals.lower_price <= actuals.ravel()) & (
        actuals.ravel() <= intervals.upper_price
    )
    assert 0.72 <= is_covered[intervals.y.isna()].mean() <= 0.88


def test_interval_coverage_is_near_nominal_on_shop_holdout(spark, shop_dir):
    train_rows, holdout_prices = [], {}
    for product_id, y in series_of(shop_dir).items():
        is_train = y.index <= y.index[-1] - timedelta(30)
        if is_train.sum() >= evaluation.MIN_TRAINING_DAYS:
            train_rows += [(product_id, *point) for point in y[is_train].items()]
            holdout_prices |= {
                (product_id, day): price for day, price in y[~is_train].items()
            }
    intervals = (
        additive.forecast_intervals(
            pack_series(make_dataframe(spark, train_rows, FORECAST_INPUT_SCHEMA))
        )
        .where("y IS NULL")
        .collect()
    )
    is_covered = [
        row.lower_price <= holdout_prices[row[:2]] <= row.upper_price
        for row in intervals
        if row[:2] in holdout_prices
    ]
    assert len(is_covered) > 1000 and 0.75 <= np.mean(is_covered) <= 0.88


def objective_lower_bound(
    t: np.ndarray,
    y: np.ndarray,
    knots: np.ndarray,
    residual: np.ndarray,
    penalty: float,
):
    """Return a lower bound on the optimal objective, using weak duality.

    The residual is made dual feasible by removing its linear trend and scaling it so that its
    absolute inner product with each changepoint basis function is at most the penalty.
    """
    dual = residual - np.polyval(np.polyfit(t, residual, 1), t)
    max_correlation = np.abs(dual @ np.maximum(t[:, None] - knots, 0)).max()
    dual *= penalty / max_correlation if max_correlation > penalty else 1
    return dual @ y - dual @ dual / 2


def test_changepoints_are_restricted_to_candidates_and_near_optimal(spark, data_dir):
    results = group_by_product(forecasts.trend_changepoints(spark, data_dir), "ds")
    assert results.keys() == series_of(data_dir, 30).keys()
    for product_id, y in series_of(data_dir, 30).items():
        trend = results[product_id].trend.to_numpy()
        slope_changes = results[product_id].slope_change.to_numpy()
        x = to_day_offsets(y.index)
        candidate_indices = sorted(
            {j * (4 * len(y) // 5 - 1) // 25 for j in range(1, 26)} - {0}
        )
        assert [
            *np.flatnonzero(results[product_id].is_candidate)
        ] == candidate_indices and not np.delete(slope_changes, candidate_indices).any()
        np.testing.assert_allclose(
            np.diff(np.diff(trend) / np.diff(x)),
            slope_changes[1:-1],
            atol=1e-9 * y.max(),
        )
        t = (x - x[0]) / np.ptp(x)
        y_scaled = y.to_numpy() / y.max()
        residual = y_scaled - trend / y.max()
        penalty = (rmse(predict_linear_trend(y, y.index), y) / y.max()) ** 2 / 0.05
        objective = (
            residual @ residual / 2
            + penalty * np.abs(slope_changes).sum() * np.ptp(x) / y.max()
        )
        assert (
            objective
            <= 1.01
            * objective_lower_bound(
                t, y_scaled, t[candidate_indices], residual, penalty
            )
            + 1e-9
        )


def test_holdout_error_is_near_or_below_linear_baseline(spark, data_dir):
    results = group_by_product(forecasts.forecast_holdout(spark, data_dir), "ds")
    errors = []
    baseline_errors = []
    for product_id, y in series_of(data_dir).items():
        cutoff = y.index[-1] - timedelta(30)
        train, holdout = y[y.index <= cutoff], y[y.index > cutoff]
        if len(train) >= 14:
            rows = results.pop(product_id)
            assert [*zip(rows.ds, rows.horizon)] == [
                (day, (day - cutoff).days) for day in holdout.index
            ]
            np.testing.assert_allclose(rows.y, holdout)
            errors.extend(abs(rows.forecasted_price / rows.y - 1))
            baseline_errors.extend(
                abs(predict_linear_trend(train, holdout.index) / holdout - 1)
            )
    assert not results and len(errors) >= 200
    assert np.median(errors) <= 0.001 + 1.1 * np.median(baseline_errors)


def test_holdout_prices_do_not_leak_into_training(spark):
    train = 50 + np.random.default_rng(1).normal(size=60)
    results = group_by_product(
        evaluation.holdout_forecast(
            make_packed_series(spark, [*train, *[50] * 30], [*train, *[900] * 30])
        ),
        "ds",
    )
    assert [*results[0].forecasted_price] == [*results[1].forecasted_price]


def test_grid_search_selects_prior_scales_with_lowest_validation_mae(spark):
    rng, x = np.random.default_rng(4), np.arange(150)
    all_prices = [
        signal + rng.normal(size=150)
        for signal in (90 + 0 * x, 90 + abs(x - 40) + WEEKLY_SEASONALITY[x % 7])
    ]
    folds_df = make_packed_series(
        spark, *(prices[:n_days] for prices in all_prices for n_days in (150, 120, 90))
    )
    mae_by_scales = {}
    for scales in evaluation.PRIOR_SCALE_GRID:
        rows = evaluation.holdout_forecast(folds_df, scales).toPandas()
        mae_by_scales[scales] = (
            abs(rows.forecasted_price - rows.y).groupby(rows.product_id // 3).mean()
        )
    tuned = group_by_product(
        evaluation.tuned_forecast(make_packed_series(spark, *all_prices))
    )
    for product_id, prices in enumerate(all_prices):
        best_scales = min(
            mae_by_scales,
            key=lambda scales: round(mae_by_scales[scales][product_id], 6),
        )
        actual = tuned[product_id].iloc[0]
        assert (actual.bend_scale, actual.season_scale, actual.validation_days) == (
            *best_scales,
            90,
        )
        assert actual.validation_mae == pytest.approx(
            mae_by_scales[best_scales][product_id], abs=1e-6
        )
        refitted = group_by_product(
            additive.forecast(make_packed_series(spark, prices), setting=best_scales)
        )[0]
        np.testing.assert_allclose(
            tuned[product_id].forecasted_price, refitted.forecasted_price[-30:]
        )


def test_grid_search_uses_default_prior_scales_when_too_short_to_validate(spark):
    tuned_df = evaluation.tuned_forecast(make_packed_series(spark, [5] * 20, [5])).drop(
        "date"
    )
    assert_same_rows(tuned_df, [(0, 5.0, *additive.DEFAULT_PRIOR_SCALES, None, 0)] * 30)


def test_grid_search_forecasts_all_series(spark, data_dir):
    tuned = group_by_product(forecasts.forecast_settings_search(spark, data_dir))
    expected = {
        product_id: next_30_days(y) for product_id, y in series_of(data_dir).items()
    }
    assert {product_id: [*rows.date] for product_id, rows in tuned.items()} == expected
    assert all(np.isfinite(rows.forecasted_price).all() for rows in tuned.values())


def test_batch_scores_from_stored_models_match_fresh_fits(
    spark, data_dir, all_forecasts
):
    forecast_prices = (
        pd.concat(all_forecasts.values())
        .set_index(["product_id", "date"])
        .forecasted_price.to_dict()
    )
    scores = {
        score.product_id: score
        for score in forecasts.batch_scored_by_stored_models(spark, data_dir).collect()
    }
    for offer in read_dataset_rows(data_dir, "product_batch"):
        score, day = (
            scores.pop(offer["id"]),
            offer["loaded_at"] and offer["loaded_at"].date(),
        )
        expected = forecast_prices.get((offer["id"], day))
        assert (score.ds, score.price, score.scored) == (
            day,
            offer["price"],
            expected is not None,
        )
        assert score.expected_price == (
            pytest.approx(expected, rel=1e-5) if score.scored else None
        )
        assert score.deviation == (
            float(offer["price"]) - score.expected_price if score.scored else None
        )
    assert not scores


def test_stored_model_preserves_yearly_seasonality(spark):
    n_days, price_fn = SERIES_SHAPES["years"]
    models_df = additive.fit_models(
        make_packed_series(spark, price_fn(np.arange(n_days)))
    )
    batch_df = make_dataframe(
        spark, [make_row(0, 1, str(FIRST_DAY + timedelta(n_days + 20)))], BATCH
    )
    assert additive.score_batch(
        batch_df, models_df
    ).first().expected_price == pytest.approx(price_fn(n_days + 20), abs=0.01)


def test_each_request_returns_forecast_or_skip_reason(spark, data_dir, all_forecasts):
    expected = []
    for request in run_sql(data_dir, PRODUCT_INFO_LOOKUP_SQL).to_pylist():
        product_id, details = request["product_id"], (
            request["title"],
            request["price"],
        )
        outcome, future_rows = (
            "too_short" if product_id in series_of(data_dir, 1) else "no_history"
        ), [(None, None)]
        if product_id in all_forecasts:
            outcome, future_rows = (
                "forecast",
                all_forecasts[product_id][["date", "forecasted_price"]].to_numpy()[
                    -30:
                ],
            )
        expected += [
            (request["request_id"], day, product_id, outcome, *details, price)
            for day, price in future_rows
        ]
    assert_same_rows(forecasts.forecast_requested_products(spark, data_dir), expected)


def test_skipped_products_are_reported_without_failing_the_run(
    spark, warehouse, caplog
):
    warehouse.history.append(
        make_dataframe(
            spark,
            make_daily_rows(1, [4] * 30) + make_daily_rows(2, [4]) * 30,
            STORED_HISTORY_SCHEMA,
        )
    )
    build.build_models(warehouse, TODAY)
    assert_same_rows(
        forecast.store_forecasts(warehouse).groupBy("product_id").count(), [(1, 60)]
    )
    assert "1 series have only one day" in caplog.text
    assert_same_rows(forecast.skipped_series_table(warehouse).read(), [(2, 1)])
    outcome_counts_df = (
        forecast.forecast_products(warehouse, [1, 2, 3])
        .groupBy("product_id", "outcome")
        .count()
    )
    assert_same_rows(
        outcome_counts_df,
        [(1, "forecast", 30), (2, "too_short", 1), (3, "no_history", 1)],
    )
    assert_same_rows(
        forecast.forecast_products(warehouse, [2]).select("outcome"), [("too_short",)]
    )


def min_mean_absolute_error(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum mean absolute error of any linear fit.

    At least one optimal line passes through two data points, so checking all pairs finds the minimum.
    """
    i, j = np.array([*combinations(range(len(x)), 2)]).T[..., None]
    return np.abs(y - y[i] - (y[j] - y[i]) / (x[j] - x[i]) * (x - x[i])).mean(1).min()


def test_robust_trend_mae_matches_brute_force_optimum(spark, data_dir):
    fits = {
        fit.product_id: fit
        for fit in trends.robust_trend_fit(spark, data_dir).collect()
    }
    assert fits.keys() == series_of(data_dir).keys()
    for product_id, y in series_of(data_dir).items():
        fit, x, tolerance = fits[product_id], to_day_offsets(y.index), 1e-7 * y.max()
        mae = np.abs(y - fit.level - fit.slope_per_day * (x - x[-1])).mean()
        assert (fit.n_days, fit.last_ds) == (len(y), y.index[-1])
        assert fit.mean_abs_error == pytest.approx(mae if mae >= tolerance else 0)
        if len(y) <= 200:
            assert mae <= max(
                1.001 * min_mean_absolute_error(x, y.to_numpy()), tolerance
            )


def test_robust_trend_is_unaffected_by_single_outlier(spark):
    fit = lines.robust_trend_fit(
        make_packed_series(spark, [*range(10, 48), 99999999.99, 49])
    ).first()
    assert (fit.slope_per_day, fit.level) == pytest.approx((1, 49))


def test_publish_run_is_idempotent_and_order_independent(spark, warehouse, awkward_dir):
    history_df = make_dataframe(spark, read_dataset_rows(awkward_dir, "raw_products"))
    for days_ago in (0, 14, 7, 14):
        forecast.publish_run(warehouse, history_df, TODAY - timedelta(days_ago))
    expected = run_sql(awkward_dir, trends.FORECAST_RUNS_UPSERT_SQL)
    assert_same_rows(forecast.published_forecasts_table(warehouse).read(), expected)


def test_forecast_from_cleaned_input_is_robust_to_single_outlier(spark, tmp_path):
    rising_prices = [100 + day for day in range(40)]
    history = make_daily_rows(
        1, [*rising_prices[:20], "99999999.99", *rising_prices[21:]]
    ) + make_daily_rows(2, [5] * 29 + [500])
    history += make_daily_rows(3, [10] * 30, last_day="2025-01-31") + [
        make_row(3, 1000, "2025-03-31"),
        make_row(3, 1, None),
    ]
    write_dataset_file(tmp_path, "raw_products", history)
    results = group_by_product(
        forecasts.outlier_resistant_forecast(spark, str(tmp_path))
    )
    assert {
        product_id: {*rows.rows_dropped} for product_id, rows in results.items()
    } == {1: {1}, 3: {2}}
    np.testing.assert_allclose(
        results[1].y, [*rising_prices[:20], *rising_prices[21:], *[np.nan] * 30]
    )
    np.testing.assert_allclose(
        results[1].forecasted_price[-30:], range(140, 170), rtol=0.01
    )


def test_cleaned_input_matches_forecast_input_with_outliers_removed(
    spark, warehouse, data_dir
):
    history = read_dataset_rows(data_dir, "raw_products")
    prices_by_product = defaultdict(list)
    for row in history:
        prices_by_product[row["id"]] += [row["price"]] * (row["price"] > 0)
    medians = {
        product_id: median_low(prices or [0])
        for product_id, prices in prices_by_product.items()
    }
    outlier_counts = dict.fromkeys(prices_by_product, 0)
    for row in history:
        if (
            row["price"] > 0
            and not medians[row["id"]] <= 3 * row["price"] <= 9 * medians[row["id"]]
        ):
            row["price"], outlier_counts[row["id"]] = 0, outlier_counts[row["id"]] + 1
    warehouse.history.adopt(f"{data_dir}/raw_products.parquet")
    today = max(row["_synched"] for row in history).date()
    assert_same_rows(
        build.build_cleaned_input(warehouse, today), outlier_counts.items()
    )
    expected = [
        (product_id, *point)
        for product_id, daily_prices in brute_force.price_series(history).items()
        for point in daily_prices.items()
    ]
    assert_same_rows(
        forecast.read_input_series(warehouse, build.CLEANED_INPUT), expected
    )
