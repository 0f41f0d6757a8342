"""Validate JSON product records against the record schema and flatten them. Invalid records never fail the batch.

`validate_lines` and `validate_responses` return validated records: rows with `errors` (empty for a valid record),
the underlying `problems` and the raw `values`. The downstream operators in this module take these as input.
"""

from collections.abc import Callable
from functools import cache, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions import json_values
from pricetide.functions.json_values import (
    cast_value,
    is_integer,
    is_number,
    is_object,
    is_string,
)
from pricetide.functions.once import evaluate_once, evaluate_each_once
from pricetide.functions.times import date_of, truncate_to_hour, truncate_to_second
from pricetide.schemas import BATCH, Columns


class Field(NamedTuple):
    """One field of the record schema. An optional field may be absent, but not JSON null."""

    path: str
    has_type: Callable[[Column], Column]
    required: bool = False

    @property
    def parent(self) -> str:
        """The parent object's path, or "record" for a top-level field."""
        return self.path.rpartition(".")[0] or "record"

    @property
    def key(self) -> str:
        """The field's key in its parent object."""
        return self.path.rpartition(".")[2]

    @property
    def column(self) -> str:
        """The field's column name after flattening."""
        return self.path.replace(".", "_")


# Errors are reported in this field order. Undeclared fields are allowed and dropped.
RECORD_SCHEMA = (
    Field("id", is_integer, required=True),
    Field("title", is_string, required=True),
    Field("price", is_number, required=True),
    Field("description", is_string),
    Field("image", is_string),
    Field("category", is_string),
    Field("rating", is_object),
    Field("rating.rate", is_number),
    Field("rating.count", is_integer),
)

NUMERIC_COLUMNS = ("id", "price", "rating_rate", "rating_count")
# The batch schema with numeric columns as strings, to avoid rounding and overflow.
RAW_BATCH_SCHEMA = BATCH | dict.fromkeys(NUMERIC_COLUMNS, "string")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate the JSON record in each row's `payload`."""
    return _with_validation_errors(_with_parsed_values(lines))


def repair_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Validate lines after unquoting numbers and treating null optional fields as absent."""

    def repair_field(field: Field) -> Column:
        value = F.col(f"values.{field.column}")
        normalized = (
            json_values.unquote_number(value)
            if field.column in NUMERIC_COLUMNS
            else value
        )
        return (
            normalized if field.required else F.when(value != "null", normalized)
        ).alias(field.column)

    return _with_validation_errors(
        _with_parsed_values(lines).withColumn(
            "values", evaluate_once(F.struct(*map(repair_field, RECORD_SCHEMA)))
        )
    )


def validate_responses(responses: DataFrame, with_payload: bool = False) -> DataFrame:
    """Explode API responses into validated records, adding `record_index` and each response's `outcome`.

    A response without elements produces one row with null `record_index` and `errors`. Set `with_payload` to
    include the raw JSON of each invalid element.
    """
    body = F.when(F.col("status_code") == 200, F.col("body"))
    outcome = (
        F.when(F.col("elements").isNotNull(), "ok")
        .when(F.col("status_code") == 200, "unreadable")
        .otherwise("failed")
    )
    elements = (
        responses.withColumn(
            "elements", evaluate_once(json_values.split_array_elements(body))
        )
        .withColumn("outcome", outcome)
        .select(
            "response_id",
            "fetched_at",
            "outcome",
            F.posexplode_outer("elements").alias("record_index", "payload"),
        )
    )
    validated_df = validate_lines(elements).withColumn(
        "errors", F.when(F.col("record_index").isNotNull(), F.col("errors"))
    )
    if not with_payload:
        return validated_df.drop("payload")
    return validated_df.withColumn("payload", F.when(~is_valid(), F.col("payload")))


def _with_parsed_values(lines: DataFrame) -> DataFrame:
    """Parse declared fields into `values`, and set `_whole` to the record-level error for non-object payloads."""
    record, details, values = _build_parse_expressions()
    return (
        lines.select("*", record)
        .select("*", details)
        .select(*lines.columns, "_whole", values)
    )


@cache
def _build_parse_expressions() -> tuple[Column, Column, Column]:
    """Build the payload parsing expressions. They are cached because they are large and never change."""
    payload = F.col("payload")
    is_json = (
        json_values.is_scalar(payload)
        | json_values.split_array_elements(payload).isNotNull()
    )
    record_error = F.when(
        F.col("_record").isNull(),
        F.when(is_json, "not_object").otherwise("unparseable"),
    )
    values = F.struct(
        *(
            _get_field_value(field.parent, field.key).alias(field.column)
            for field in RECORD_SCHEMA
        )
    )
    rating = json_values.members(
        _get_field_value("record", "rating"), _get_field_keys("rating")
    )
    record = evaluate_once(
        json_values.members(payload, _get_field_keys("record"))
    ).alias("_record")
    return (
        record,
        evaluate_each_once({"_rating": rating, "_whole": record_error}),
        evaluate_once(values).alias("values"),
    )


def _get_field_keys(parent: str) -> list[str]:
    return [field.key for field in RECORD_SCHEMA if field.parent == parent]


def _get_field_value(parent: str, key: str) -> Column:
    value = F.get(f"_{parent}", _get_field_keys(parent).index(key))
    return F.when(value != "", value)


def _with_validation_errors(records: DataFrame) -> DataFrame:
    record_error = F.col("_whole").alias("record")
    problems = F.struct(
        record_error,
        *(_field_error(field).alias(field.column) for field in RECORD_SCHEMA),
    )
    invalid_paths = (
        F.when(F.col(f"problems.{field.column}").isNotNull(), field.path)
        for field in RECORD_SCHEMA
    )
    return (
        records.withColumn("problems", evaluate_once(problems))
        .withColumn(
            "errors",
            evaluate_once(
                F.coalesce("problems.record", F.concat_ws(",", *invalid_paths))
            ),
        )
        .drop("_whole")
    )


def _field_error(field: Field) -> Column:
    value = F.col(f"values.{field.column}")
    return (
        F.when(value.isNull(), "missing" if field.required else None)
        .when(value == "null", "is_null")
        .when(~field.has_type(value), "wrong_type")
    )


def is_valid() -> Column:
    """Return a predicate for validated records that match the schema."""
    return F.col("errors") == ""


def flat_columns(columns: Columns = BATCH) -> Column:
    """Flatten a valid record into batch columns for a `select`. Numbers that overflow their type become null."""
    typed_values = {
        name: cast_value(F.col(f"values.{name}"), dtype)
        for name, dtype in columns.items()
    }
    return evaluate_each_once(
        typed_values | {"loaded_at": truncate_to_second("fetched_at")}
    )


def load_error() -> Column:
    """Return the reason a valid record cannot be loaded into the history, or null. Requires `flat_columns`."""
    out_of_range = reduce(
        or_,
        (
            F.col(name).isNull() & F.col(f"values.{name}").isNotNull()
            for name in NUMERIC_COLUMNS
        ),
    )
    return F.when(out_of_range, "out_of_range").when(F.col("title") == "", "required")


def select_valid_records(validated_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast valid records to the history schema and flag those without a load error as `loadable`."""
    flat_df = validated_df.filter(is_valid()).select(
        *extra_columns, "values", flat_columns()
    )
    return flat_df.withColumn("loadable", load_error().isNull()).drop("values")


def invalid_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that failed schema validation."""
    return validated_df.filter(~is_valid())


def _validity_counts() -> list[Column]:
    return [
        F.count_if(is_valid()).alias("n_valid"),
        F.count_if(~is_valid()).alias("n_invalid"),
    ]


def summarize_responses(validated_df: DataFrame) -> DataFrame:
    """Return each response's outcome and its total, valid and invalid record counts."""
    return validated_df.groupBy("response_id", "outcome").agg(
        F.count("errors").alias("n_records"), *_validity_counts()
    )


def compute_hourly_counts(validated_df: DataFrame) -> DataFrame:
    """Count valid and invalid records by fetch hour. Hours without fetches are omitted."""
    return validated_df.groupBy(truncate_to_hour("fetched_at").alias("hour_start")).agg(
        *_validity_counts()
    )


def compute_error_counts(validated_df: DataFrame) -> DataFrame:
    """Count invalid records by fetch date, field and error type, with the first record id of each group."""
    record_error = F.col("problems.record")
    errors_by_path = {"record": record_error} | {
        f.path: F.when(record_error.isNull(), F.col(f"problems.{f.column}"))
        for f in RECORD_SCHEMA
    }
    field_errors = F.array(
        *(
            F.struct(F.lit(path).alias("field"), error.alias("problem"))
            for path, error in errors_by_path.items()
        )
    )
    return (
        invalid_records(validated_df)
        .select(
            "record_id",
            date_of("fetched_at").alias("fetch_date"),
            F.inline(field_errors),
        )
        .filter(F.col("problem").isNotNull())
        .groupBy("fetch_date", "field", "problem")
        .agg(
            F.count("*").alias("n_records"), F.min("record_id").alias("first_record_id")
        )
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Report every top-level key and JSON type found in raw lines, and whether the schema declares the key."""
    return (
        lines.select(
            "fetched_at", F.inline_outer(json_values.member_types(F.col("payload")))
        )
        .filter(F.col("field").isNotNull())
        .groupBy(
            "field",
            "json_type",
            F.col("field").isin(_get_field_keys("record")).alias("declared"),
        )
        .agg(
            F.count("*").alias("n_records"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
