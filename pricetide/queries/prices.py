"""Price analytics by product and by category."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import categories, models, prices
from pricetide.queries.inputs import read_history_and_today, read_history, read_series
from pricetide.queries.sql_parts import (
    DAILY_CTE,
    LATEST_CTE,
    PRICED_CTE,
    SERIES_CTE,
    TODAY,
    latest_first_sql,
    rounded_ratio_sql,
)

_CHANGE_PCT = f"{rounded_ratio_sql('100 * (new_price - old_price)', 'old_price', 4)}::DECIMAL(18, 4)"


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per product and day, with statistics that expose conflicting same-day prices."""
    return prices.daily_prices(read_history(spark, data_dir))


DAILY_PRICES_SQL = f"""
WITH {PRICED_CTE}
SELECT product_id, ds, avg(price) AS y, count(*) AS n_rows, count(DISTINCT price) AS n_prices,
       min(price) AS min_price, max(price) AS max_price
FROM priced
GROUP BY ALL"""


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day on which a product's closing price changed, with the old and new prices."""
    return prices.price_changes(read_history(spark, data_dir))


PRICE_CHANGES_SQL = f"""
WITH {PRICED_CTE}, closing AS (
    SELECT product_id, ds, first(price ORDER BY {latest_first_sql("price")}) AS price FROM priced GROUP BY product_id, ds
), paired AS (
    SELECT product_id, ds, lag(ds) OVER w AS previous_ds, lag(price) OVER w AS old_price, price AS new_price
    FROM closing WINDOW w AS (PARTITION BY product_id ORDER BY ds)
)
SELECT *, {_CHANGE_PCT} AS change_pct FROM paired WHERE new_price <> old_price"""


def daily_prices_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing days in the forecast input series with the last known price."""
    return prices.forward_fill(read_series(spark, data_dir))


DAILY_PRICES_FILLED_SQL = f"""
WITH {SERIES_CTE}, calendar AS (
    SELECT product_id, unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds
    FROM series GROUP BY product_id
)
SELECT c.product_id, c.ds, y, (c.ds - s.ds)::INTEGER AS days_stale
FROM calendar c ASOF JOIN series s ON c.product_id = s.product_id AND c.ds >= s.ds"""


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's trailing 30-day mean, min and max price for every day with a price."""
    return prices.compute_rolling_stats(
        models.compute_daily_means(read_history(spark, data_dir))
    )


ROLLING_PRICE_STATS_SQL = f"""
WITH {DAILY_CTE}
SELECT *, count(*) OVER w AS n_days, avg(y) OVER w AS mean_30d, min(y) OVER w AS min_30d, max(y) OVER w AS max_30d
FROM daily
WINDOW w AS (PARTITION BY product_id ORDER BY ds RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outliers that pass the models' positive-price filter and would distort a forecast."""
    return prices.price_outliers(read_history(spark, data_dir))


PRICE_OUTLIERS_SQL = """
SELECT id AS product_id, loaded_at, price, median_price, if(price > median_price, 'high', 'low') AS direction
FROM raw_products
JOIN (
    SELECT id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM raw_products WHERE price > 0 GROUP BY id
) USING (id)
WHERE price > 0 AND (price > 3 * median_price OR 3 * price < median_price)"""


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the current product catalog by category: active products, price range and ratings."""
    return categories.category_summary(
        models.latest_products(*read_history_and_today(spark, data_dir))
    )


CATEGORY_SUMMARY_SQL = f"""
WITH {LATEST_CTE}, marked AS (
    SELECT *, product_status = 'active' AS active, active AND price > 0 AS priced,
           active AND rating_rate IS NOT NULL AND rating_count > 0 AS rated
    FROM latest
)
SELECT category, count(*) AS products, count(*) FILTER (active) AS active_products,
       min(price) FILTER (priced) AS min_price, avg(price) FILTER (priced) AS mean_price,
       max(price) FILTER (priced) AS max_price,
       sum(rating_rate::DOUBLE * rating_count) FILTER (rated) / sum(rating_count) FILTER (rated) AS mean_rating
FROM marked
GROUP BY category"""


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a chained monthly price index per category, using matched products so churn does not distort it."""
    return categories.price_index(read_history(spark, data_dir))


CATEGORY_PRICE_INDEX_SQL = f"""
WITH {DAILY_CTE}, {LATEST_CTE}, monthly AS (
    SELECT product_id, date_trunc('month', ds)::DATE AS month, avg(y) AS level FROM daily GROUP BY ALL
), links AS (
    SELECT category, m.month, count(p.level) AS matched_products, coalesce(geomean(m.level / p.level), 1) AS link
    FROM monthly m
    JOIN latest USING (product_id)
    LEFT JOIN monthly p ON p.product_id = m.product_id AND p.month + INTERVAL 1 MONTH = m.month
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY category ORDER BY month) AS price_index FROM links"""


def top_price_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per category by absolute percentage price change over the last 30 days."""
    return categories.find_top_movers(*read_history_and_today(spark, data_dir))


TOP_PRICE_MOVERS_SQL = f"""
WITH {PRICED_CTE}, sides AS (
    SELECT * FROM (SELECT *, ds >= {TODAY} - 30 AS recent FROM priced)
    QUALIFY row_number() OVER (PARTITION BY id, recent ORDER BY {latest_first_sql("price", "title", "category")}) = 1
), moves AS (
    SELECT n.category, product_id, o.price AS old_price, n.price AS new_price, {_CHANGE_PCT} AS change_pct
    FROM sides o JOIN sides n USING (product_id)
    WHERE n.recent AND NOT o.recent
)
SELECT category, (row_number() OVER w)::INTEGER AS mover_rank, product_id, old_price, new_price, change_pct
FROM moves
WINDOW w AS (PARTITION BY category ORDER BY abs(change_pct) DESC, product_id)
QUALIFY mover_rank <= 10"""
