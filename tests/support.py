"""Helpers for building small datasets and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pricetide.schemas import DATASET_SCHEMAS, HISTORY_SCHEMA, Columns, to_ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(4,3)": pa.decimal128(4, 3),
}


def make_row(
    product_id: int | None,
    price: object,
    loaded_at: datetime | str | None,
    **fields: object,
) -> dict:
    """Build a history or batch row. `_synched` defaults to `loaded_at`."""
    fields = {
        "id": product_id,
        "title": f"product {product_id}",
        "loaded_at": loaded_at,
        "_synched": loaded_at,
    } | fields
    fields["price"] = None if price is None else round(Decimal(str(price)), 2)
    fields["_synched"] = fields["_synched"] or "2025-01-01"
    for name in ("loaded_at", "_synched"):
        if isinstance(fields[name], str):
            fields[name] = datetime.fromisoformat(fields[name])
    return fields


def make_daily_rows(
    product_id: int,
    prices: Iterable[object],
    last_day: str = "2025-03-31",
    **fields: object,
) -> list[dict]:
    """Build one history row per price, on consecutive days ending on `last_day`."""
    end = datetime.fromisoformat(last_day)
    return [
        make_row(product_id, price, end - timedelta(days_ago), **fields)
        for days_ago, price in enumerate(reversed([*prices]))
    ]


def make_api_response(
    response_id: int,
    *records: object,
    status: int | None = 200,
    fetched_at: str = "2025-04-01 06:00",
) -> tuple:
    """Build an API response row. An integer in `records` is expanded to a valid record with that ID."""
    body = [
        {"id": item, "title": "lamp", "price": 9.99} if isinstance(item, int) else item
        for item in records
    ]
    return response_id, datetime.fromisoformat(fetched_at), status, json.dumps(body)


def make_arrow_table(rows: Iterable[Mapping | Sequence], schema: Columns) -> pa.Table:
    """Build an Arrow table with the given schema from mappings or positional rows."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_dataframe(
    spark: SparkSession,
    rows: Iterable[Mapping | Sequence],
    schema: Columns = HISTORY_SCHEMA,
) -> DataFrame:
    """Build a DataFrame with the given schema from mappings or positional rows."""
    return spark.createDataFrame(make_arrow_table(rows, schema), to_ddl(schema))


def write_dataset_file(
    data_dir: Path, name: str, rows: Iterable[Mapping | Sequence]
) -> None:
    """Append the rows to a dataset as a new Parquet part file."""
    dataset_dir = data_dir / f"{name}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, DATASET_SCHEMAS[name]),
        dataset_dir / f"part-{len(list(dataset_dir.iterdir()))}.parquet",
    )


def read_dataset_rows(data_dir: str, name: str) -> list[dict]:
    """Read a dataset's rows without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the datasets in `data_dir`."""
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert a result to tuples, sorted by non-float columns first so rows with nearly equal floats line up."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        float_indices = {
            i
            for i, dtype in enumerate(result.schema.types)
            if pa.types.is_floating(dtype)
        }
        rows = list(zip(*(column.to_pylist() for column in result.columns)))
    else:
        rows = [tuple(row) for row in result]
        float_indices = {
            i for row in rows for i, value in enumerate(row) if isinstance(value, float)
        }
    sort_indices = (
        sorted(range(len(rows[0])), key=float_indices.__contains__) if rows else []
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got!r:.900} is not {want!r:.900}"
    assert len(actual_rows) == len(expected_rows)


def _values_equal(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-8, abs_tol=1e-10)
    return got == want
