"""DuckDB SQL fragments shared by the queries' `_SQL` statements."""


def latest_first_sql(*columns: str) -> str:
    """Build an ORDER BY list on `loaded_at`, `_synched` and then `columns`, all descending with nulls last."""
    return ", ".join(
        f"{name} DESC NULLS LAST" for name in ("loaded_at", "_synched", *columns)
    )


def status_case_sql(last_seen: str, today: str) -> str:
    """Build the SQL CASE expression for product status."""
    return f"CASE WHEN {last_seen} >= {today} - 30 THEN 'active' ELSE 'out_of_sale' END"


def rounded_ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL that divides a decimal by a positive decimal, rounding half away from zero without floating point."""
    num, denom = (
        f"(({operand})::DECIMAL(24, 5) * 100000)::HUGEINT"
        for operand in (numerator, denominator)
    )
    unscaled_ratio = (
        f"sign({num}) * ((2 * abs({num}) * {10**scale} + {denom}) // (2 * {denom}))"
    )
    return f"(({unscaled_ratio})::DECIMAL(24, 0) * {10**-scale:.{scale}f})"


def forecast_input_sql(history: str, today: str) -> str:
    """Build the SQL query for the forecast input model over the `history` relation."""
    return f"""
    SELECT id AS product_id, loaded_at::DATE AS ds, avg(price) AS y
    FROM {history}
    WHERE price > 0 AND id IN (
        SELECT id FROM {history} GROUP BY id HAVING count(*) FILTER (price > 0) >= 30 AND max(loaded_at) >= {today} - 30
    )
    GROUP BY ALL"""


TODAY = "(SELECT max(_synched)::DATE FROM raw_products)"
DETAIL_COLUMNS_SQL = (
    "title, price, category, description, image, rating_rate, rating_count"
)
_TIEBREAK_COLUMNS = (
    "price",
    "title",
    "category",
    "description",
    "image",
    "rating_rate",
    "rating_count",
)

LATEST_CTE = f"""latest AS (
    SELECT id AS product_id, {DETAIL_COLUMNS_SQL}, loaded_at AS last_seen_date,
           {status_case_sql("loaded_at", TODAY)} AS product_status
    FROM raw_products
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {latest_first_sql(*_TIEBREAK_COLUMNS)}) = 1
)"""

PRICED_CTE = """priced AS (
    SELECT *, id AS product_id, loaded_at::DATE AS ds FROM raw_products WHERE price > 0 AND loaded_at IS NOT NULL
)"""

DAILY_CTE = f"{PRICED_CTE}, daily AS (SELECT product_id, ds, avg(price) AS y FROM priced GROUP BY ALL)"

SERIES_CTE = f"series AS (SELECT * FROM ({forecast_input_sql('raw_products', TODAY)}) WHERE ds IS NOT NULL)"

EARLY_CTE = f"early AS (FROM raw_products WHERE _synched < {TODAY} - 30)"
