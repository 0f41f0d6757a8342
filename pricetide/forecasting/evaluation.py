"""Evaluate forecasts on held-out days and tune hyperparameters on the results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.forecasting.additive import (
    DEFAULT_PRIOR_SCALES,
    PriorScales,
    by_day,
    fit,
    fit_series_grid,
    prior_scales_column,
)
from pricetide.forecasting.lines import RELATIVE_TOLERANCE
from pricetide.forecasting.series import (
    HORIZON_DAYS,
    filter_by_min_days,
    future_days,
    last_day,
)
from pricetide.functions.money import zero_below
from pricetide.functions.once import evaluate_once
from pricetide.operators.models import Day

MIN_TRAINING_DAYS = 14

# The first setting is the default and wins ties.
PRIOR_SCALE_GRID = tuple(
    PriorScales(changepoint, seasonality)
    for changepoint in (0.05, 0.005, 0.5)
    for seasonality in (10.0, 0.001)
)


def rolling_backtest(
    series_df: DataFrame, today: Day, days_back: Sequence[int] = (90, 60, 30)
) -> DataFrame:
    """Compute the 30-day MAE of a linear trend and a last-value baseline from each origin `days_back` before today."""
    x, y = F.col("x"), F.col("y")
    training_x = F.when(x <= 0, x)
    training_y = F.when(x <= 0, y)
    slope = F.regr_slope(training_y, x)

    def compute_mae(level: Column, slope: Column | int) -> Column:
        total_error = F.aggregate(
            "test",
            F.lit(0.0),
            lambda acc, point: acc + F.abs(point["y"] - level - slope * point["x"]),
        )
        return zero_below(
            total_error / F.size("test"), RELATIVE_TOLERANCE * F.col("top")
        )

    return (
        series_df.withColumn("back", F.explode(F.lit([*days_back])))
        .withColumn("origin", F.date_sub(F.lit(today), F.col("back")))
        .withColumn("x", F.datediff("ds", "origin"))
        .groupBy("product_id", "origin")
        .agg(
            F.count(training_y).alias("n_train"),
            slope.alias("slope"),
            (F.avg(training_y) - slope * F.avg(training_x)).alias("level"),
            F.max_by(y, training_x).alias("last_y"),
            F.collect_list(F.when(x.between(1, HORIZON_DAYS), F.struct(x, y))).alias(
                "test"
            ),
            F.max(y).alias("top"),
        )
        .filter((F.col("n_train") >= MIN_TRAINING_DAYS) & (F.size("test") > 0))
        .select(
            "product_id",
            "origin",
            "n_train",
            F.size("test").cast("bigint").alias("n_test"),
            compute_mae(F.col("level"), F.col("slope")).alias("trend_mae"),
            compute_mae(F.col("last_y"), 0).alias("last_value_mae"),
        )
    )


def _with_train_test_split(packed_df: DataFrame, days_back: int) -> DataFrame:
    """Split each packed series into train and test sets at `cutoff`, `days_back` days before its last day.

    Adds `known`, the number of days up to and including the cutoff, and `test_days` and `test_prices` for the next
    30 days. All three are null if either set has too few days.
    """
    n_train, n_test = F.col("known"), F.col("tested")
    has_enough_days = (n_train >= MIN_TRAINING_DAYS) & (n_test > 0)
    split_sizes = {
        "known": F.size(F.filter("days", lambda day: day <= F.col("cutoff"))),
        "tested": F.size(
            F.filter(
                "days", lambda day: (day - F.col("cutoff")).between(1, HORIZON_DAYS)
            )
        ),
    }
    return (
        packed_df.withColumn("cutoff", evaluate_once(last_day() - days_back))
        .withColumns(split_sizes)
        .withColumn("known", F.when(has_enough_days, n_train))
        .withColumns(
            {
                f"test_{name}": F.slice(name, n_train + 1, n_test)
                for name in ("days", "prices")
            }
        )
    )


def holdout_forecast(
    packed_df: DataFrame, setting: PriorScales = DEFAULT_PRIOR_SCALES
) -> DataFrame:
    """Forecast each series' last 30 days with an additive model trained on the preceding days."""
    fitted_df = (
        _with_train_test_split(packed_df, HORIZON_DAYS)
        .filter(F.col("known").isNotNull())
        .withColumn(
            "fit",
            fit(["forecasted_price"], F.col("test_days"), setting, F.col("known")),
        )
    )
    horizon = (F.col("day") - F.col("cutoff")).alias("horizon")
    daily_df = by_day(
        fitted_df,
        F.col("test_days"),
        y="test_prices",
        forecasted_price="fit.forecasted_price",
    )
    return daily_df.select(
        "product_id", F.col("date").alias("ds"), horizon, "y", "forecasted_price"
    )


def tuned_forecast(
    packed_df: DataFrame,
    settings: Sequence[PriorScales] = PRIOR_SCALE_GRID,
    n_folds: int = 3,
) -> DataFrame:
    """Forecast 30 days per product with the best setting from cross-validation on its last `n_folds` 30-day periods.

    The output includes the selected prior scales and their MAE over `validation_days`. A series too short to
    validate uses the first setting and has a null MAE. Each product stays in one row throughout, avoiding a shuffle.
    """

    def accumulate_errors(total_error: Column, fold_fit: Column) -> Column:
        abs_errors = F.zip_with(
            fold_fit["forecasted_price"], "test_prices", lambda yhat, y: F.abs(yhat - y)
        )
        return F.coalesce(
            F.aggregate(abs_errors, total_error, lambda acc, error: acc + error),
            total_error,
        )

    grid = prior_scales_column(settings)
    products_df = filter_by_min_days(packed_df).withColumns(
        {"errors": F.lit([0.0] * len(settings)), "validation_days": F.lit(0)}
    )
    for fold in range(1, n_folds + 1):
        products_df = (
            _with_train_test_split(products_df, fold * HORIZON_DAYS)
            .withColumn(
                "trials",
                fit_series_grid(
                    ["forecasted_price"], F.col("test_days"), grid, F.col("known")
                ),
            )
            .withColumn(
                "errors",
                F.zip_with(
                    "errors", F.coalesce("trials", F.array()), accumulate_errors
                ),
            )
            .withColumn(
                "validation_days",
                F.col("validation_days")
                + F.coalesce(F.array_size("test_days"), F.lit(0)),
            )
        )
    # Round so that floating-point error does not break ties between equally good settings.
    maes = F.transform(
        "errors",
        lambda total_error: F.round(F.try_divide(total_error, "validation_days"), 6),
    )
    best_index = F.coalesce(
        F.array_position("maes", F.array_min("maes")).cast("int"), F.lit(1)
    )
    tuned_df = (
        products_df.withColumn("maes", maes)
        .withColumns(
            {
                "setting": F.element_at(grid, best_index),
                "validation_mae": F.array_min("maes"),
            }
        )
        .withColumn(
            "fit",
            fit_series_grid(["forecasted_price"], future_days(), F.array("setting"))[0],
        )
    )
    scale_cols = (
        F.col("setting")[index].alias(name)
        for index, name in enumerate(PriorScales._fields)
    )
    daily_df = by_day(tuned_df, future_days(), forecasted_price="fit.forecasted_price")
    return daily_df.select(
        "product_id",
        "date",
        "forecasted_price",
        *scale_cols,
        "validation_mae",
        "validation_days",
    )
