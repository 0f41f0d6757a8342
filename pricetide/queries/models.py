"""Core models, their data quality tests, and their build and incremental update jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.times import date_of
from pricetide.operators import models, quality
from pricetide.plans import build, incremental
from pricetide.queries.inputs import (
    split_history_at_cutoff,
    read_history_and_today,
    get_max_date,
    read_history,
    create_warehouse_with_history,
)
from pricetide.queries.sql_parts import (
    DETAIL_COLUMNS_SQL,
    EARLY_CTE,
    LATEST_CTE,
    PRICED_CTE,
    TODAY,
    forecast_input_sql,
    status_case_sql,
)
from pricetide.session import materialized
from pricetide.sources.datasets import read_dataset
from pricetide.sources.warehouse import Warehouse


def products_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all history rows with the column names used by downstream models."""
    return models.stage_history(read_history(spark, data_dir))


PRODUCTS_STAGED_SQL = (
    f"SELECT id AS product_id, {DETAIL_COLUMNS_SQL}, loaded_at FROM raw_products"
)


def product_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's last seen date and whether it is still active."""
    return models.product_status(*read_history_and_today(spark, data_dir))


PRODUCT_STATUS_SQL = f"""
SELECT id AS product_id, first(title ORDER BY loaded_at DESC NULLS LAST, title DESC) AS title,
       max(loaded_at) AS last_seen_date, {status_case_sql("max(loaded_at)", TODAY)} AS product_status
FROM raw_products
GROUP BY id"""


def latest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest details and status."""
    return models.latest_products(*read_history_and_today(spark, data_dir))


LATEST_PRODUCTS_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"


def forecast_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cleaned daily price series for each active product with enough history."""
    return models.forecast_input(*read_history_and_today(spark, data_dir))


FORECAST_INPUT_SQL = forecast_input_sql("raw_products", TODAY)


def forecast_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each product is eligible for a forecast or which rule excludes it."""
    return models.check_forecast_eligibility(*read_history_and_today(spark, data_dir))


FORECAST_ELIGIBILITY_SQL = f"""
SELECT *, CASE WHEN positive_rows < 30 THEN 'too_few_rows' WHEN product_status <> 'active' THEN 'out_of_sale'
               WHEN series_days < 2 THEN 'too_few_days' ELSE 'eligible' END AS verdict
FROM (
    SELECT id AS product_id, count(*) FILTER (price > 0) AS positive_rows,
           count(DISTINCT loaded_at::DATE) FILTER (price > 0) AS series_days,
           {status_case_sql("max(loaded_at)", TODAY)} AS product_status
    FROM raw_products
    GROUP BY id
)"""


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store all models, then summarize their contents per product."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    model_dfs = build.build_models(
        warehouse, get_max_date(warehouse.history.read()).first().day
    )
    staged_counts = (
        model_dfs["staged_products"]
        .groupBy("product_id")
        .agg(F.count("*").alias("staged_rows"))
    )
    input_stats = (
        model_dfs["forecast_input"]
        .groupBy("product_id")
        .agg(F.count("*").alias("n"), F.avg("y").alias("mean_y"))
    )
    return (
        staged_counts.join(model_dfs["product_status"], "product_id")
        .join(model_dfs["latest_products"].select("product_id", "price"), "product_id")
        .join(input_stats, "product_id", "left")
        .select(
            "product_id",
            "staged_rows",
            "last_seen_date",
            "product_status",
            "price",
            F.coalesce("n", F.lit(0)).alias("input_rows"),
            F.col("mean_y").alias("input_mean_y"),
        )
    )


BUILD_MODELS_SQL = f"""
WITH {LATEST_CTE}, input AS (
    SELECT product_id, count(*) AS n, avg(y) AS mean_y FROM ({FORECAST_INPUT_SQL}) GROUP BY ALL
)
SELECT product_id, staged_rows, last_seen_date, product_status, price, coalesce(n, 0) AS input_rows,
       mean_y AS input_mean_y
FROM latest
JOIN (SELECT id AS product_id, count(*) AS staged_rows FROM raw_products GROUP BY ALL) USING (product_id)
LEFT JOIN input USING (product_id)"""


def publish_model_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the models as of 30 days ago and as of today, summarizing the catalog tables after each build."""
    warehouse = Warehouse.scratch(spark)
    snapshots = []
    table_names = "latest_products", "product_status", "forecast_input"
    for build_number, batch in enumerate(split_history_at_cutoff(spark, data_dir), 1):
        warehouse.history.append(batch)
        build.build_models(
            warehouse,
            get_max_date(warehouse.history.read()).first().day,
            incrementally=True,
        )
        latest, status, series = (
            spark.table(f"{warehouse.target}.{name}") for name in table_names
        )
        input_stats = series.groupBy("product_id").agg(
            F.count("*").alias("input_rows"), F.avg("y").alias("input_mean_y")
        )
        snapshots.append(
            latest.select(
                F.lit(build_number).alias("build"), "product_id", "title", "price"
            )
            .join(status.drop("title"), "product_id")
            .join(input_stats, "product_id", "left")
            .fillna(0, "input_rows")
            .transform(materialized)
        )
    return DataFrame.union(*snapshots).select(
        "build", *snapshots[0].drop("build").columns
    )


def _published_summary_sql(number: int, rows: str) -> str:
    return f"""
    WITH {LATEST_CTE.replace("raw_products", rows)}, sizes AS (
        SELECT product_id, count(*) AS n, avg(y) AS input_mean_y
        FROM ({FORECAST_INPUT_SQL.replace("raw_products", rows)}) GROUP BY ALL
    )
    SELECT {number} AS build, product_id, title, price, last_seen_date, product_status, coalesce(n, 0) AS input_rows,
           input_mean_y
    FROM latest LEFT JOIN sizes USING (product_id)"""


PUBLISH_MODEL_TABLES_SQL = f"""
WITH {EARLY_CTE} FROM ({_published_summary_sql(1, "early")}) UNION ALL FROM ({_published_summary_sql(2, "raw_products")})"""


def run_declared_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status model and return the results of all declared column tests on it and on the history."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    warehouse.product_status.replace(product_status(spark, data_dir))
    return build.run_declared_tests(warehouse)


_DECLARED = (
    *(
        ("raw_products", name, "not_null", "IS NULL")
        for name in ("id", "title", "price", "loaded_at")
    ),
    ("raw_products", "price", "positive", "<= 0"),
    *(
        ("product_status", name, "not_null", "IS NULL")
        for name in ("product_id", "title", "product_status")
    ),
    (
        "product_status",
        "product_status",
        "accepted_values",
        "NOT IN ('active', 'out_of_sale')",
    ),
)
RUN_DECLARED_TESTS_SQL = f"WITH product_status AS ({PRODUCT_STATUS_SQL})" + " UNION ALL ".join(
    f"""
    SELECT '{relation}' AS relation, '{column}' AS column_name, '{test}' AS test_name, count(*) AS rows_checked,
           count(*) FILTER (t.{column} {fail_condition}) AS failures, count(*) FILTER (t.{column} {fail_condition}) = 0 AS passed
    FROM {relation} t""" for relation, column, test, fail_condition in _DECLARED
)


def failing_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows that fail column tests, each with the sync timestamp of its load."""
    failures = quality.find_failing_rows(
        read_history(spark, data_dir), quality.DECLARED_TESTS["raw_products"]
    )
    return failures.select(
        "test_name", "id", "price", "loaded_at", F.col("_synched").alias("synched_at")
    )


FAILING_HISTORY_ROWS_SQL = """
SELECT 'not_null_loaded_at' AS test_name, id, price, loaded_at, _synched AS synched_at
FROM raw_products WHERE loaded_at IS NULL
UNION ALL
SELECT 'positive_price', id, price, loaded_at, _synched FROM raw_products WHERE price <= 0"""


def latest_products_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest products table, then upsert the pending batch into it as of the next day."""
    history = read_history(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    today = F.lit(get_max_date(history).first().day)
    warehouse.latest_products.replace(models.latest_products(history, today))
    return incremental.upsert_latest(
        warehouse, read_dataset(spark, data_dir, "product_batch"), F.date_add(today, 1)
    )


LATEST_PRODUCTS_UPSERT_SQL = f"""
WITH {LATEST_CTE}, candidates AS (
    SELECT product_id, {DETAIL_COLUMNS_SQL}, last_seen_date, 'kept' AS action FROM latest
    UNION ALL
    SELECT id, {DETAIL_COLUMNS_SQL}, loaded_at, if(id IN (SELECT id FROM raw_products), 'updated', 'inserted')
    FROM product_batch
)
SELECT * EXCLUDE (action), {status_case_sql("last_seen_date", f"{TODAY} + 1")} AS product_status, action
FROM candidates
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY last_seen_date DESC NULLS LAST, action = 'kept') = 1"""


def daily_prices_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily prices as of 30 days ago, merge later loads, and return each row with its merge action."""
    history = read_history(spark, data_dir)
    cutoff = F.date_sub(F.lit(get_max_date(history).first().day), 30)
    table = incremental.daily_totals_table(Warehouse.scratch(spark))
    before_cutoff = date_of("_synched") < cutoff
    incremental.merge_daily_totals(
        table, models.priced(history).filter(before_cutoff), "before-cutoff"
    )
    incremental.merge_daily_totals(
        table, models.priced(history).filter(~before_cutoff), "since-cutoff"
    )
    action = (
        F.when(date_of("last_synched") < cutoff, "kept")
        .when(date_of("first_synched") < cutoff, "updated")
        .otherwise("inserted")
    )
    return table.read().select(
        "product_id", "ds", models.mean_price(), "n_rows", action.alias("action")
    )


DAILY_PRICES_INCREMENTAL_SQL = f"""
WITH {PRICED_CTE}
SELECT product_id, ds, avg(price) AS y, count(*) AS n_rows,
       CASE WHEN bool_and(early) THEN 'kept' WHEN bool_or(early) THEN 'updated' ELSE 'inserted' END AS action
FROM (SELECT *, _synched < {TODAY} - 30 AS early FROM priced)
GROUP BY product_id, ds"""
