"""Linear price trends and the interpretable forecasts derived from them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from pricetide.forecasting import evaluation, lines, rates, series
from pricetide.operators.categories import get_current_categories
from pricetide.plans import forecast
from pricetide.queries.inputs import (
    read_history_and_today,
    get_max_date,
    read_history,
    read_packed_series,
    read_series,
)
from pricetide.queries.sql_parts import (
    LATEST_CTE,
    PRICED_CTE,
    SERIES_CTE,
    TODAY,
    forecast_input_sql,
    latest_first_sql,
)
from pricetide.sources.datasets import read_dataset
from pricetide.sources.warehouse import Warehouse


def _linear_fit_sql(days: str) -> str:
    """Build a SQL query that fits a least-squares line to each series with at least two days."""
    return f"""
    SELECT product_id, count(*) AS n_days, last_ds, regr_slope(y, ds - last_ds) AS slope,
           regr_intercept(y, ds - last_ds) AS level, max(y) AS top, last_ds - min(ds) AS span
    FROM (SELECT *, max(ds) OVER (PARTITION BY product_id) AS last_ds FROM {days} WHERE ds IS NOT NULL)
    GROUP BY product_id, last_ds HAVING count(*) >= 2"""


def _zero_below_sql(value: str, tolerance: str = "1e-9") -> str:
    return f"if(abs({value}) < {tolerance}, 0, {value})::DOUBLE"


def _with_horizon_sql(rows: str) -> str:
    return f"(SELECT *, unnest(range(1, 31))::INTEGER AS horizon FROM {rows})"


def linear_forecast_sql(days: str) -> str:
    """Build a SQL query that extrapolates each series' linear trend over the 30 days after its last date."""
    return f"""
    SELECT product_id, last_ds + horizon AS date, {_zero_below_sql("level + slope * horizon")} AS forecasted_price
    FROM {_with_horizon_sql(f"({_linear_fit_sql(days)})")}"""


_LINES_CTE = f"""{SERIES_CTE}, lines AS ({_linear_fit_sql("series")}), residuals AS (
    SELECT product_id, ds, y - level - slope * (ds - last_ds) AS residual FROM series JOIN lines USING (product_id)
)"""


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' observed dates plus its 30-day forecast horizon."""
    return series.forecast_calendar(read_series(spark, data_dir))


FORECAST_CALENDAR_SQL = f"""
WITH {SERIES_CTE}, ends AS (SELECT product_id, max(ds) AS last_ds FROM series GROUP BY product_id)
SELECT *, 0 AS horizon FROM series
UNION ALL
SELECT product_id, last_ds + horizon, NULL, horizon FROM {_with_horizon_sql("ends")}"""


def trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each forecast input series and return its slope, current level and RMSE."""
    return lines.trend_fit(read_series(spark, data_dir))


TREND_FIT_SQL = f"""
WITH {_LINES_CTE}
SELECT product_id, n_days, last_ds, {_zero_below_sql("slope", "1e-7 * top")} AS slope_per_day,
       {_zero_below_sql("level", "1e-7 * top")} AS level, {_zero_below_sql("scatter", "1e-7 * top")} AS rmse
FROM lines
JOIN (SELECT product_id, sqrt(avg(residual ** 2)) AS scatter FROM residuals GROUP BY product_id) USING (product_id)"""


def robust_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust linear trend to each forecast input series."""
    return lines.robust_trend_fit(read_packed_series(spark, data_dir))


def trend_weekday_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-day forecast per product from a linear trend plus a day-of-week effect."""
    return lines.weekday_forecast(read_series(spark, data_dir))


TREND_WEEKDAY_FORECAST_SQL = f"""
WITH {_LINES_CTE}, effects AS (
    SELECT product_id, isodow(ds) AS weekday, avg(residual) AS effect FROM residuals GROUP BY ALL
)
SELECT f.product_id, last_ds + horizon AS date, horizon,
       {_zero_below_sql("level + slope * horizon + coalesce(effect, 0)")} AS forecasted_price
FROM {_with_horizon_sql("lines")} f
LEFT JOIN effects e ON e.product_id = f.product_id AND weekday = isodow(last_ds + horizon) AND span >= 14"""


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear trend forecast against a last-value baseline at three rolling origins."""
    history, today = read_history_and_today(spark, data_dir)
    return evaluation.rolling_backtest(series.build_price_series(history, today), today)


ROLLING_BACKTEST_SQL = f"""
WITH {SERIES_CTE}, folds AS (SELECT *, {TODAY} - unnest([90, 60, 30]) AS origin FROM series), trained AS (
    SELECT product_id, origin, count(*) AS n_train, regr_slope(y, ds - origin) AS slope,
           regr_intercept(y, ds - origin) AS level, arg_max(y, ds) AS last_y
    FROM folds WHERE ds <= origin GROUP BY ALL HAVING count(*) >= 14
), tested AS (
    SELECT product_id, origin, n_train, count(*) AS n_test, avg(abs(y - level - slope * (ds - origin))) AS of_trend,
           avg(abs(y - last_y)) AS of_last
    FROM folds JOIN trained USING (product_id, origin) WHERE ds - origin BETWEEN 1 AND 30 GROUP BY ALL
)
SELECT product_id, origin, n_train, n_test, {_zero_below_sql("of_trend", "1e-7 * top")} AS trend_mae,
       {_zero_below_sql("of_last", "1e-7 * top")} AS last_value_mae
FROM tested JOIN (SELECT product_id, max(y) AS top FROM series GROUP BY product_id) USING (product_id)"""


def category_rate_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's annual price change rate from the history and return it with the assumed rate."""
    history, today = read_history_and_today(spark, data_dir)
    assumed_rates = read_dataset(spark, data_dir, "category_rates")
    return rates.estimate_rates(
        lines.fit_trends_from_history(history, today),
        get_current_categories(history),
        assumed_rates,
    )


CATEGORY_RATE_ESTIMATES_SQL = f"""
WITH {_LINES_CTE}, {LATEST_CTE}
SELECT category, count(*) AS products, {_zero_below_sql("median(365 * slope / level)")} AS estimated_rate,
       coalesce(max(yearly_rate), 0)::DECIMAL(4, 3) AS assumed_rate
FROM lines JOIN latest USING (product_id) LEFT JOIN category_rates USING (category)
WHERE n_days >= 30 AND level > 0
GROUP BY category"""


def short_history_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fallback 30-day forecast from category rates for active products with too few rows to fit a model."""
    history, today = read_history_and_today(spark, data_dir)
    return rates.rate_forecast(
        history, read_dataset(spark, data_dir, "category_rates"), today
    )


SHORT_HISTORY_FORECAST_SQL = f"""
WITH {PRICED_CTE}, base AS (
    SELECT * FROM priced
    WHERE id IN (
        SELECT id FROM raw_products GROUP BY id
        HAVING count(*) FILTER (price > 0) < 30 AND max(loaded_at) >= {TODAY} - 30
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {latest_first_sql("price", "title", "category")}) = 1
)
SELECT product_id, ds + horizon AS date, horizon,
       price::DOUBLE * (1 + coalesce(yearly_rate, 0)::DOUBLE * horizon / 365) AS forecasted_price
FROM {_with_horizon_sql("base")} LEFT JOIN category_rates USING (category)"""

_RUNS_DAYS_AGO = (14, 7, 0)


def forecast_runs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last three weekly forecast runs into one table in chronological order and return the table."""
    history = read_history(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    if today := get_max_date(history).first().day:
        for days_ago in _RUNS_DAYS_AGO:
            forecast.publish_run(warehouse, history, today - timedelta(days_ago))
    return forecast.published_forecasts_table(warehouse).read()


def _forecast_run_sql(day: str) -> str:
    input_sql = forecast_input_sql(
        f"(SELECT * FROM raw_products WHERE _synched::DATE <= {day})", day
    )
    return f"SELECT product_id, date, {day} AS run_date, forecasted_price FROM ({linear_forecast_sql(f'({input_sql})')})"


FORECAST_RUNS_UPSERT_SQL = f"""
SELECT * FROM ({" UNION ALL ".join(_forecast_run_sql(f"({TODAY} - {days_ago})") for days_ago in _RUNS_DAYS_AGO)})
QUALIFY run_date = max(run_date) OVER (PARTITION BY product_id, date)"""
