"""Additive forecast model: a piecewise-linear trend plus weekly and yearly seasonality, fitted per packed series.

The model follows Taylor and Letham, "Forecasting at Scale" (2018). A fit is a column expression that returns a
model's predictions for given days, or its coefficients. Stored coefficients can score new rows without a Python UDF.
"""

import math
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.forecasting import solvers
from pricetide.forecasting.series import (
    HORIZON_DAYS,
    filter_by_min_days,
    first_day,
    future_days,
    last_day,
    pack_series,
)
from pricetide.functions.times import date_of
from pricetide.operators.lookups import RequestedProducts
from pricetide.operators.models import rename_product_key
from pricetide.schemas import to_ddl


class PriorScales(NamedTuple):
    """Prior scales. Larger values allow a more flexible trend or stronger seasonality; 0 disables seasonality."""

    bend_scale: float = 0.05
    season_scale: float = 10.0


DEFAULT_PRIOR_SCALES = PriorScales()

# `level` is the trend on a series' first day. The daily `slope` changes by `bends` at the changepoints `bend_days`.
# Seasonal terms are Fourier coefficients, sines then cosines, and are omitted if the series is too short for them.
COEFFICIENT_SCHEMA = {
    "level": "double",
    "slope": "double",
    "bend_days": "array<int>",
    "bends": "array<double>",
    "weekly_terms": "array<double>",
    "yearly_terms": "array<double>",
    "rmse": "double",
}
FORECAST_COMPONENTS = ("trend", "weekly", "yearly", "forecasted_price")
MODEL_SCHEMA = {"product_id": "bigint", "days": "array<int>"} | COEFFICIENT_SCHEMA
_FIT_FIELD_TYPES = COEFFICIENT_SCHEMA | dict.fromkeys(
    FORECAST_COMPONENTS, "array<double>"
)


def prior_scales_column(settings: Sequence[PriorScales]) -> Column:
    """Convert prior scale settings to the nested array literal that `fit_series_grid` expects."""
    return F.lit([[float(scale) for scale in setting] for setting in settings])


def fit_series_grid(
    fields: Sequence[str],
    prediction_days: Column,
    settings: Column,
    n_train: Column | None = None,
    refit: bool = True,
) -> Column:
    """Return an array with one fit of the row's packed series per setting, or null if it has fewer than two days.

    Each fit is a struct of `fields`: any field of `COEFFICIENT_SCHEMA`, and any of the `FORECAST_COMPONENTS` as an
    array of its values on `prediction_days`. If `n_train` is given, only the first `n_train` days are used for
    training. If `refit` is false, the noise level is estimated from the residuals of a linear fit.
    """
    output_schema = {name: _FIT_FIELD_TYPES[name] for name in fields}

    @F.arrow_udf(f"array<struct<{to_ddl(output_schema)}>>")
    def fit_series(
        days: pa.Array, prices: pa.Array, prediction_days: pa.Array, settings: pa.Array
    ) -> pa.Array:
        return solvers.fit_additive_batch(
            days, prices, prediction_days, settings, [*output_schema], refit
        )

    series_cols = (
        name if n_train is None else F.slice(name, 1, n_train)
        for name in ("days", "prices")
    )
    return fit_series(*series_cols, prediction_days, settings)


def fit(
    fields: Sequence[str],
    prediction_days: Column,
    setting: PriorScales,
    n_train: Column | None = None,
    refit: bool = True,
) -> Column:
    """Fit the row's packed series with a single prior scale setting."""
    return fit_series_grid(
        fields, prediction_days, prior_scales_column([setting]), n_train, refit
    )[0]


def by_day(rows: DataFrame, days: Column, **array_cols: str) -> DataFrame:
    """Explode `days` into rows with a `date` and the matching element of each array. Short arrays are null-padded."""
    points = F.arrays_zip(
        days.alias("day"),
        *(F.col(array_col).alias(name) for name, array_col in array_cols.items()),
    )
    return rows.select("*", F.inline_outer(points)).withColumn(
        "date", F.date_from_unix_date("day")
    )


def forecast(
    packed_df: DataFrame,
    components: Sequence[str] = ("forecasted_price",),
    setting: PriorScales = DEFAULT_PRIOR_SCALES,
    days: int = HORIZON_DAYS,
    include_history: bool = True,
) -> DataFrame:
    """Return each series' `components` for the next `days` days (flagged `is_future`) and, by default, its history.

    When history is included, the "y" component is the observed price used for training.
    """
    prediction_days = (
        F.concat("days", future_days(days)) if include_history else future_days(days)
    )
    fit_fields = [name for name in components if name != "y"]
    fitted_df = filter_by_min_days(packed_df).withColumns(
        {"fit": fit(fit_fields, prediction_days, setting), "last": last_day()}
    )
    daily_df = by_day(
        fitted_df,
        prediction_days,
        **{
            name: f"fit.{name}" if name in fit_fields else "prices"
            for name in components
        },
    )
    return daily_df.select(
        "product_id",
        "date",
        (F.col("day") > F.col("last")).alias("is_future"),
        *components,
    )


def forecast_intervals(
    packed_df: DataFrame,
    coverage: float = 0.8,
    setting: PriorScales = DEFAULT_PRIOR_SCALES,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return observed prices `y` and the forecast, with prediction intervals at the nominal `coverage`.

    The intervals account for residual variance and, on future days, for changepoints continuing at their historical
    rate and magnitude: slope changes of mean size b at a daily rate r add variance 2 r b^2 h^3 / 3 after h days.

    This ignores estimation error in the level and slope, so each series is also fitted with its last 30 days (or last
    third, if shorter) held out, and the interval is widened to achieve `coverage` on that holdout. The extra variance
    grows with the horizon, doubling after 30 days.
    """
    prediction_days = F.concat("days", future_days(days))
    z = NormalDist().inv_cdf((1 + coverage) / 2)
    total_slope_change = F.aggregate(
        "fit.bends", F.lit(0.0), lambda acc, delta: acc + F.abs(delta)
    )
    drift = F.try_divide(
        2 / 3 * total_slope_change**2, F.size("fit.bends") * (last_day() - first_day())
    )
    n_holdout = F.least((F.size("days") / 3).cast("int"), F.lit(HORIZON_DAYS))
    n_train = F.size("days") - n_holdout
    holdout_fit = fit(
        ["forecasted_price"],
        F.slice("days", n_train + 1, n_holdout),
        setting,
        F.when(n_holdout > 0, n_train),
    )
    abs_errors = F.zip_with(
        "trial.forecasted_price",
        F.slice("prices", n_train + 1, n_holdout),
        lambda yhat, y: F.abs(yhat - y),
    )
    error_quantile = F.get(
        F.sort_array(abs_errors), F.ceil(coverage * n_holdout).cast("int") - 1
    )
    residual_variance = F.col("fit.rmse") ** 2
    variances = {
        "scatter": residual_variance,
        "drift": drift,
        "misfit": (error_quantile / z) ** 2 - residual_variance,
    }
    fitted_df = (
        filter_by_min_days(packed_df)
        .withColumns(
            {
                "fit": fit(
                    ["bends", "rmse", "forecasted_price"], prediction_days, setting
                ),
                "trial": holdout_fit,
            }
        )
        .withColumns(
            {
                name: F.greatest(variance, F.lit(0.0))
                for name, variance in variances.items()
            }
        )
        .withColumn("last", last_day())
    )
    horizon = F.col("day") - F.col("last")
    horizon_variance = F.when(
        horizon > 0,
        F.col("drift") * horizon**3 + F.col("misfit") * (1 + horizon / HORIZON_DAYS),
    ).otherwise(0)
    half_width = z * F.sqrt(F.col("scatter") + horizon_variance)
    price = F.col("forecasted_price")
    return by_day(
        fitted_df, prediction_days, y="prices", forecasted_price="fit.forecasted_price"
    ).select(
        "product_id",
        "date",
        "y",
        price,
        (price - half_width).alias("lower_price"),
        (price + half_width).alias("upper_price"),
    )


def trend_changepoints(
    packed_df: DataFrame,
    changepoint_prior_scale: float = DEFAULT_PRIOR_SCALES.bend_scale,
    min_days: int = 30,
) -> DataFrame:
    """Return each series with a trend-only fit, its candidate changepoints and their slope changes in price per day.

    With time and prices scaled to 1, the trend minimises half its squared error plus an L1 penalty on the slope
    changes, weighted by the linear fit's mean squared error divided by `changepoint_prior_scale`.
    """
    trend_only_scales = PriorScales(changepoint_prior_scale, season_scale=0.0)
    fitted_df = (
        filter_by_min_days(packed_df, min_days)
        .withColumn(
            "fit",
            fit(
                ["bend_days", "bends", "trend"],
                F.col("days"),
                trend_only_scales,
                refit=False,
            ),
        )
        .withColumn("bend_on", F.map_from_arrays("fit.bend_days", "fit.bends"))
    )
    slope_change = F.try_element_at("bend_on", "day")
    return by_day(fitted_df, F.col("days"), y="prices", trend="fit.trend").select(
        "product_id",
        F.col("date").alias("ds"),
        "y",
        slope_change.isNotNull().alias("is_candidate"),
        "trend",
        F.coalesce(slope_change, F.lit(0.0)).alias("slope_change"),
    )


def fit_models(
    packed_df: DataFrame, setting: PriorScales = DEFAULT_PRIOR_SCALES
) -> DataFrame:
    """Fit every series with at least two days and return one `MODEL_SCHEMA` row for each."""
    model = fit([*COEFFICIENT_SCHEMA], F.array(last_day()), setting)
    return (
        filter_by_min_days(packed_df)
        .withColumn("model", model)
        .select("product_id", "days", "model.*")
    )


def predict_price(day: Column) -> Column:
    """Predict the price on `day` from the row's `MODEL_SCHEMA` columns."""
    trend = F.aggregate(
        F.arrays_zip("bend_days", "bends"),
        F.col("level") + F.col("slope") * (day - first_day()),
        lambda acc, changepoint: acc
        + changepoint["bends"] * F.greatest(day - changepoint["bend_days"], F.lit(0)),
    )
    return (
        trend
        + _seasonal_component("weekly_terms", solvers.WEEKLY, day)
        + _seasonal_component("yearly_terms", solvers.YEARLY, day)
    )


def _seasonal_component(
    terms_col: str, seasonality: solvers.Seasonality, day: Column
) -> Column:
    def fourier_term(coefficient: Column, index: Column) -> Column:
        angle = (
            day * (2 * math.pi / seasonality.period) * (index % seasonality.order + 1)
        )
        return coefficient * F.when(index < seasonality.order, F.sin(angle)).otherwise(
            F.cos(angle)
        )

    return F.aggregate(
        F.transform(terms_col, fourier_term), F.lit(0.0), lambda acc, term: acc + term
    )


def score_batch(
    batch_df: DataFrame, models_df: DataFrame, days: int = HORIZON_DAYS
) -> DataFrame:
    """Compare each price in the batch with its product's predicted price, if the model covers that date."""
    day = F.unix_date("ds")
    expected_price = F.col("expected_price")
    is_covered = F.array_contains("days", day) | day.between(
        last_day() + 1, last_day() + days
    )
    prices_df = rename_product_key(batch_df).select(
        "product_id", date_of("loaded_at").alias("ds"), "price"
    )
    deviation = (F.col("price").cast("double") - expected_price).alias("deviation")
    return (
        prices_df.join(models_df, "product_id", "left")
        .withColumn("expected_price", F.when(is_covered, predict_price(day)))
        .select(
            *prices_df.columns,
            expected_price.isNotNull().alias("scored"),
            expected_price,
            deviation,
        )
    )


def forecast_requested_products(
    series_df: DataFrame,
    latest_df: DataFrame,
    requests_df: DataFrame,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return product details and a forecast for each request, or one row whose `outcome` explains why there is none.

    Only requested products are fitted, and each is fitted once even if it is requested multiple times.
    """
    requested = RequestedProducts(requests_df)
    has_fit = F.col("fit").isNotNull()
    forecasts_df = (
        pack_series(requested.rows_of(series_df))
        .withColumn(
            "fit", fit(["forecasted_price"], future_days(days), DEFAULT_PRIOR_SCALES)
        )
        .select(
            "product_id",
            "fit",
            F.when(has_fit, "forecast").otherwise("too_short").alias("outcome"),
            F.when(has_fit, future_days(days)).alias("future"),
        )
    )
    products_df = requested.rows_of(
        latest_df.select("product_id", "title", "price")
    ).join(forecasts_df, "product_id", "left")
    results_df = requested.answered(products_df).fillna("no_history", "outcome")
    return by_day(
        results_df, F.col("future"), forecasted_price="fit.forecasted_price"
    ).select(
        "request_id",
        "date",
        "product_id",
        "outcome",
        "title",
        "price",
        "forecasted_price",
    )
