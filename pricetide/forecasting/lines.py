"""Linear price trends, each defined by its `slope_per_day` and its `level` on the series' `last_ds`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.forecasting import solvers
from pricetide.forecasting.series import (
    HORIZON_DAYS,
    filter_by_min_days,
    last_day,
    with_future_dates,
)
from pricetide.functions.money import zero_below
from pricetide.operators.models import (
    MIN_ROWS,
    MIN_SERIES_DAYS,
    Day,
    compute_daily_totals,
    mean_price,
    is_forecast_eligible,
)

# Results below these tolerances (in price units, or relative to the series' maximum price) are set to 0.
ABSOLUTE_TOLERANCE = 1e-9
RELATIVE_TOLERANCE = 1e-7

MONTHLY_MOMENTS_SCHEMA = {
    "product_id": "bigint",
    "month": "date",
    "n_rows": "bigint",
    "last_seen": "date",
    "last_synched": "timestamp_ntz",
    "n_days": "bigint",
    "last_ds": "date",
    "mean_x": "double",
    "mean_y": "double",
    "sxx": "double",
    "sxy": "double",
}


def fit_linear_trends(series_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Fit a least-squares trend to every series with at least two days, also computing any `extra_aggs`.

    Rows with a null `ds` or `y` are excluded from the fit.
    """
    x, y = F.unix_date("ds"), F.col("y")
    slope = F.regr_slope(y, x)
    last_ds = F.max(F.when(y.isNotNull(), F.col("ds")))
    level = F.regr_avgy(y, x) + slope * (F.unix_date(last_ds) - F.regr_avgx(y, x))
    trend_aggs = (
        last_ds.alias("last_ds"),
        slope.alias("slope_per_day"),
        level.alias("level"),
    )
    trends_df = series_df.groupBy("product_id").agg(
        F.regr_count(y, x).alias("n_days"), *trend_aggs, *extra_aggs
    )
    return trends_df.filter(F.col("n_days") >= MIN_SERIES_DAYS)


def fit_trends_from_history(history_df: DataFrame, today: Day) -> DataFrame:
    """Fit linear trends for forecast-eligible products, computing eligibility and the fit in one aggregation."""
    is_eligible = is_forecast_eligible(F.sum("n_rows"), F.max("ds"), today).alias(
        "wanted"
    )
    return (
        fit_linear_trends(
            compute_daily_totals(history_df).select("*", mean_price()), is_eligible
        )
        .filter("wanted")
        .drop("wanted")
    )


def _predict_trend(days_after_last: Column) -> Column:
    return F.col("level") + F.col("slope_per_day") * days_after_last


def trend_fit(series_df: DataFrame) -> DataFrame:
    """Fit a least-squares trend to each series and compute its RMSE."""
    # Sum the residuals explicitly: the variance-based shortcut loses precision when the fit is nearly exact.
    product_window = Window.partitionBy("product_id")
    x = F.unix_date("ds")
    y = F.col("y")
    residual = (
        y
        - F.avg(y).over(product_window)
        - F.regr_slope(y, x).over(product_window) * (x - F.avg(x).over(product_window))
    )
    rmse = F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse")
    trends_df = fit_linear_trends(
        series_df.withColumn("residual", residual),
        rmse,
        (RELATIVE_TOLERANCE * F.max(y)).alias("dust"),
    )
    thresholded_cols = (
        zero_below(F.col(name), F.col("dust")).alias(name)
        for name in ("slope_per_day", "level", "rmse")
    )
    return trends_df.select("product_id", "n_days", "last_ds", *thresholded_cols)


def robust_trend_fit(packed_df: DataFrame) -> DataFrame:
    """Fit a trend to each packed series by least absolute deviations, which is robust to price outliers."""
    fit_udf = F.arrow_udf(
        solvers.robust_lines,
        "slope_per_day double, level double, mean_abs_error double",
    )
    fitted_df = filter_by_min_days(packed_df).withColumn(
        "line", fit_udf("days", "prices")
    )
    return fitted_df.select(
        "product_id",
        F.size("days").cast("bigint").alias("n_days"),
        F.date_from_unix_date(last_day()).alias("last_ds"),
        "line.slope_per_day",
        "line.level",
        zero_below(
            F.col("line.mean_abs_error"), RELATIVE_TOLERANCE * F.array_max("prices")
        ).alias("mean_abs_error"),
    )


def compute_monthly_moments(daily_totals_df: DataFrame) -> DataFrame:
    """Aggregate daily totals by product and month into the sufficient statistics for `fit_trends_from_moments`."""
    x, y = F.unix_date("ds"), F.col("y")
    return (
        daily_totals_df.select("*", mean_price())
        .groupBy("product_id", F.trunc("ds", "month").alias("month"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.max("ds").alias("last_seen"),
            F.max("last_synched").alias("last_synched"),
            F.regr_count(y, x).alias("n_days"),
            F.max(F.when(y.isNotNull(), F.col("ds"))).alias("last_ds"),
            F.regr_avgx(y, x).alias("mean_x"),
            F.regr_avgy(y, x).alias("mean_y"),
            F.regr_sxx(y, x).alias("sxx"),
            F.regr_sxy(y, x).alias("sxy"),
        )
    )


def fit_trends_from_moments(moments_df: DataFrame) -> DataFrame:
    """Compute the linear trend and `last_seen` date of each product with enough prices, using only monthly moments."""
    product_window = Window.partitionBy("product_id")
    n = F.col("n_days")
    total_days = F.sum(n).over(product_window)
    means = {
        axis: F.try_divide(
            F.sum(n * F.col(f"mean_{axis}")).over(product_window), total_days
        )
        for axis in "xy"
    }
    dx, dy = (F.col(f"mean_{axis}") - F.col(axis) for axis in "xy")
    slope = F.try_divide(
        F.sum(F.col("sxy") + n * dx * dy), F.sum(F.col("sxx") + n * dx * dx)
    )
    return (
        moments_df.withColumns(means)
        .groupBy("product_id", "x", "y")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.max("last_seen").alias("last_seen"),
            F.sum(n).alias("n_days"),
            F.max("last_ds").alias("last_ds"),
            slope.alias("slope_per_day"),
        )
        .filter((F.col("n_rows") >= MIN_ROWS) & (n >= MIN_SERIES_DAYS))
        .withColumn(
            "level",
            F.col("y") + F.col("slope_per_day") * (F.unix_date("last_ds") - F.col("x")),
        )
        .select(
            "product_id", "n_days", "last_ds", "slope_per_day", "level", "last_seen"
        )
    )


def extrapolate_trends(
    trends_df: DataFrame, days: int = HORIZON_DAYS, kept: Sequence[str] = ()
) -> DataFrame:
    """Extrapolate each trend for `days` days after its last date, passing through the `kept` columns."""
    price = zero_below(_predict_trend(F.col("horizon")), ABSOLUTE_TOLERANCE)
    return with_future_dates(trends_df, days).select(
        "product_id", "date", price.alias("forecasted_price"), *kept
    )


def weekday_forecast(series_df: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Forecast with a linear trend, adding each weekday's mean residual for series that span at least two weeks.

    A weekday's mean residual is its mean price minus the trend at its mean date, so a single aggregation suffices.
    """
    x = F.unix_date("ds")
    weekday_masks = [F.weekday("ds") == weekday for weekday in range(7)]
    centroids = (
        F.struct(
            F.avg(F.when(mask, x)).alias("x"),
            F.avg(F.when(mask, F.col("y"))).alias("y"),
        )
        for mask in weekday_masks
    )
    trends_df = fit_linear_trends(
        series_df,
        (F.max(x) - F.min(x)).alias("span"),
        F.array(*centroids).alias("centres"),
    )
    centroid = F.col("centres")[F.weekday("date")]
    mean_residual = centroid["y"] - _predict_trend(
        centroid["x"] - F.unix_date("last_ds")
    )
    weekday_effect = F.coalesce(
        F.when(F.col("span") >= solvers.WEEKLY.min_span, mean_residual), F.lit(0.0)
    )
    price = zero_below(
        _predict_trend(F.col("horizon")) + weekday_effect, ABSOLUTE_TOLERANCE
    )
    return with_future_dates(trends_df, days).select(
        "product_id", "date", "horizon", price.alias("forecasted_price")
    )
