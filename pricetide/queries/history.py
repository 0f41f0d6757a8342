"""Queries on the price history: load metrics, product lifecycle and product versions."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import lifecycle, loads
from pricetide.queries.inputs import read_history_and_today, read_history
from pricetide.queries.sql_parts import LATEST_CTE, TODAY, latest_first_sql
from pricetide.sources.datasets import read_dataset

_SEEN_CTE = "seen AS (SELECT DISTINCT id, loaded_at::DATE AS day FROM raw_products WHERE loaded_at IS NOT NULL)"


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each load and the cumulative row count of the history."""
    return loads.load_counts(read_history(spark, data_dir))


LOAD_COUNTS_SQL = """
SELECT _synched AS synched_at, count(*) AS rows_loaded, count(DISTINCT id) AS products,
       (sum(count(*)) OVER (ORDER BY _synched))::BIGINT AS rows_in_table
FROM raw_products
GROUP BY _synched"""


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily load freshness: days without data, products missing since the previous day, and late rows."""
    return loads.load_freshness(read_history(spark, data_dir))


LOAD_FRESHNESS_SQL = f"""
WITH {_SEEN_CTE}, calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS ds FROM seen
), missed AS (
    SELECT ds, count(*) AS n FROM (SELECT id, day + 1 AS ds FROM seen EXCEPT SELECT * FROM seen) GROUP BY ds
), lags AS (
    SELECT id, loaded_at::DATE AS ds, epoch_us(_synched) - epoch_us(loaded_at) AS micros FROM raw_products
)
SELECT ds, count(id) AS n_rows, count(DISTINCT id) AS products, coalesce(max(n), 0) AS missed_products,
       count(*) FILTER (micros > 86400000000) AS late_rows, floor(max(micros) / 1e6)::BIGINT AS max_lag_seconds
FROM calendar LEFT JOIN missed USING (ds) LEFT JOIN lags USING (ds)
GROUP BY ds"""


def batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the incoming batch against the latest catalogue, marking products as new, missing, changed or unchanged."""
    return loads.batch_changes(
        read_history(spark, data_dir), read_dataset(spark, data_dir, "product_batch")
    )


BATCH_CHANGES_SQL = f"""
WITH {LATEST_CTE}, compared AS (
    SELECT coalesce(product_id, id) AS product_id, o.price AS old_price, n.price AS new_price, concat_ws(',',
        if(o.title IS DISTINCT FROM n.title, 'title', NULL), if(o.price IS DISTINCT FROM n.price, 'price', NULL),
        if(o.category IS DISTINCT FROM n.category, 'category', NULL),
        if(o.description IS DISTINCT FROM n.description, 'description', NULL),
        if(o.image IS DISTINCT FROM n.image, 'image', NULL)) AS differing
    FROM latest o FULL JOIN product_batch n ON product_id = id
)
SELECT product_id, CASE WHEN old_price IS NULL THEN 'new' WHEN new_price IS NULL THEN 'missing'
                        WHEN differing = '' THEN 'unchanged' ELSE 'changed' END AS change,
       if(change = 'changed', differing, NULL) AS changed_columns, old_price, new_price
FROM compared"""


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's continuous listing periods, showing which products were delisted and relisted."""
    return lifecycle.compute_listing_periods(read_history(spark, data_dir))


LISTING_SPELLS_SQL = f"""
WITH {_SEEN_CTE}, numbered AS (
    SELECT id, day, (1 + count(*) FILTER (gap > 31) OVER (PARTITION BY id ORDER BY day))::INTEGER AS spell
    FROM (SELECT *, day - lag(day) OVER (PARTITION BY id ORDER BY day) AS gap FROM seen)
)
SELECT id AS product_id, spell, min(day) AS first_day, max(day) AS last_day, count(*) AS days_seen,
       (min(day) - lag(max(day)) OVER (PARTITION BY id ORDER BY spell))::INTEGER AS days_since_previous
FROM numbered
GROUP BY id, spell"""


def status_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, out-of-sale, new and newly lapsed products as of each historical day."""
    return lifecycle.status_counts_by_day(*read_history_and_today(spark, data_dir))


STATUS_COUNTS_BY_DAY_SQL = f"""
WITH {_SEEN_CTE}, known AS (
    SELECT id, min(day) AS first_day, unnest(generate_series(min(day), {TODAY}, INTERVAL 1 DAY))::DATE AS ds
    FROM seen GROUP BY id
)
SELECT ds, count(*) FILTER (ds - day <= 30) AS active, count(*) FILTER (ds - day > 30) AS out_of_sale,
       count(*) FILTER (ds = first_day) AS new_products, count(*) FILTER (ds - day = 31) AS lapsed
FROM known ASOF JOIN seen ON known.id = seen.id AND ds >= day
GROUP BY ds"""


def product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert daily snapshots into SCD Type 2 versions of each product's descriptive fields, with validity periods."""
    return lifecycle.product_versions(read_history(spark, data_dir))


PRODUCT_VERSIONS_SQL = f"""
WITH instants AS (
    SELECT * FROM raw_products WHERE loaded_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, loaded_at ORDER BY {latest_first_sql("price", "title", "category", "description", "image")}
    ) = 1
), starts AS (
    SELECT *, [title, category, description, image] AS texts FROM instants
    QUALIFY texts IS DISTINCT FROM lag(texts) OVER (PARTITION BY id ORDER BY loaded_at)
)
SELECT id AS product_id, (row_number() OVER w)::INTEGER AS version, title, category, description, image,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM starts
WINDOW w AS (PARTITION BY id ORDER BY loaded_at)"""
