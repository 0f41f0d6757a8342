"""Row-by-row reference implementation of the ingestion rules and daily price series, using json, csv and decimal."""

import csv
import io
import json
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pricetide.schemas import BATCH

# (rounding step, minimum, maximum) for each numeric column.
_NUMERIC_LIMITS = {
    "id": ("1", -(2**63), 2**63 - 1),
    "price": ("0.01", Decimal("-99999999.99"), Decimal("99999999.99")),
    "rating_rate": ("0.01", Decimal("-999.99"), Decimal("999.99")),
    "rating_count": ("1", -(2**31), 2**31 - 1),
}
UNPARSEABLE = object()


def cast_to_column_type(column: str, value: Decimal) -> Decimal | None:
    """Round a value to the column's scale, returning None on overflow."""
    step, min_value, max_value = _NUMERIC_LIMITS[column]
    if value.copy_abs() > 10**20:
        return None
    rounded = value.quantize(Decimal(step), ROUND_HALF_UP)
    return rounded if min_value <= rounded <= max_value else None


def price_series(history: list[dict]) -> dict[int, dict[date, float]]:
    """Return the daily mean of positive prices for each forecast-eligible product, in date order."""
    cutoff = max(row["_synched"] for row in history).date() - timedelta(30)
    active_ids = {
        row["id"]
        for row in history
        if row["loaded_at"] and row["loaded_at"].date() >= cutoff
    }
    positive_price_rows = [
        row for row in history if row["price"] > 0 and row["id"] in active_ids
    ]
    row_counts = Counter(row["id"] for row in positive_price_rows)
    prices = defaultdict(lambda: defaultdict(list))
    for row in positive_price_rows:
        if row_counts[row["id"]] >= 30 and row["loaded_at"]:
            prices[row["id"]][row["loaded_at"].date()].append(row["price"])
    return {
        product_id: {
            day: float(sum(prices_by_day[day]) / len(prices_by_day[day]))
            for day in sorted(prices_by_day)
        }
        for product_id, prices_by_day in prices.items()
    }


def parse_json(text: str | None) -> object:
    """Parse strict JSON with numbers as Decimal, returning `UNPARSEABLE` on failure."""
    try:
        return json.loads(
            text, parse_float=Decimal, parse_int=Decimal, parse_constant=int
        )
    except (TypeError, ValueError):
        return UNPARSEABLE


def record_errors(record: object) -> list[str]:
    """Return the validation errors for a parsed record."""
    if not isinstance(record, dict):
        return ["unparseable" if record is UNPARSEABLE else "not_object"]

    def is_integer(value):
        return isinstance(value, Decimal) and value == value.to_integral_value()

    rating = record.get("rating", {})
    checks = {
        "id": is_integer(record.get("id")),
        "title": isinstance(record.get("title"), str),
        "price": isinstance(record.get("price"), Decimal),
        **{
            name: isinstance(record.get(name, ""), str)
            for name in ("description", "image", "category")
        },
        "rating": isinstance(rating, dict),
    }
    if checks["rating"]:
        checks["rating.rate"] = isinstance(rating.get("rate", Decimal()), Decimal)
        checks["rating.count"] = is_integer(rating.get("count", Decimal()))
    return [name for name, is_valid in checks.items() if not is_valid]


def flatten(record: dict, fetched_at: datetime) -> tuple[dict, bool]:
    """Flatten a valid record and return the batch row and whether it can be stored in the history table."""
    fields = record | {
        f"rating_{name}": record.get("rating", {}).get(name)
        for name in ("rate", "count")
    }
    row = {name: fields.get(name) for name in BATCH} | {
        "loaded_at": fetched_at.replace(microsecond=0)
    }
    numeric_values = {
        name: cast_to_column_type(name, row[name])
        for name in _NUMERIC_LIMITS
        if row[name] is not None
    }
    return (
        row | numeric_values,
        None not in numeric_values.values() and row["title"] != "",
    )


def parse_csv_rows(content: str | None) -> list[list[str]]:
    """Parse CSV content into rows of fields, including the header and skipping empty lines."""
    return [
        fields
        for fields in csv.reader(io.StringIO(content or "", newline=""))
        if fields
    ]


def validate_file(content: str | None) -> tuple[list[dict], list[tuple]]:
    """Return a CSV file's typed rows and its errors as (row number, column, error type) tuples."""
    rows = {}
    errors = [(0, "file", "missing_file")] if content is None else []
    for row_number, fields in enumerate(parse_csv_rows(content)[1:], 1):
        if len(fields) != len(BATCH):
            errors.append((row_number, "row", "field_count"))
            continue
        parsed = {name: _parse_field(name, text) for name, text in zip(BATCH, fields)}
        rows[row_number] = {name: value for name, (value, _) in parsed.items()}
        errors += [
            (row_number, name, error) for name, (_, error) in parsed.items() if error
        ]
    id_counts = Counter(row["id"] for row in rows.values() if row["id"] is not None)
    errors += [
        (row_number, "id", "repeated_id")
        for row_number, row in rows.items()
        if id_counts[row["id"]] > 1
    ]
    return list(rows.values()), errors


def _parse_field(name: str, text: str) -> tuple[object, str | None]:
    if not text:
        return None, "required" if name in ("id", "title", "price") else None
    if name in _NUMERIC_LIMITS:
        if not re.fullmatch(
            r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text
        ):
            return None, "unreadable"
        number = cast_to_column_type(name, Decimal(text))
        return number, "out_of_range" if number is None else None
    if name == "loaded_at":
        try:
            timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None, "unreadable"
        return (timestamp, None) if str(timestamp) == text else (None, "unreadable")
    return text, None
