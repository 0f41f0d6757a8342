"""Parse and validate landed CSV files, given as rows of `file_id`, `arrived_at` and `content`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.csv_text import (
    cast_text,
    is_parseable,
    split_fields,
    split_rows,
    unquote,
)
from pricetide.functions.once import evaluate_once, evaluate_each_once
from pricetide.schemas import BATCH, REQUIRED_COLUMNS

# An error applies to the file, an entire row or a single column.
ERROR_LOCATIONS = ("file", "row", *BATCH)


def _explode_data_rows(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the `lines` after the header into rows of `fields`. A file with no data rows yields one row of nulls."""
    data_lines = F.slice("lines", 2, F.greatest(F.size("lines"), F.lit(0)))
    rows = files.select(
        *passthrough_cols, F.posexplode_outer(data_lines).alias("position", "line")
    )
    fields = evaluate_once(split_fields(F.col("line")))
    return rows.select(
        *passthrough_cols,
        (F.col("position") + 1).alias("row_index"),
        fields.alias("fields"),
    )


def parse_raw_rows(files: DataFrame) -> DataFrame:
    """Parse data rows as strings, mapping columns by header name, so that even rejected files can be inspected."""
    reversed_header = F.reverse(F.transform(split_fields(F.get("lines", 0)), unquote))
    # Search the reversed header to use the last occurrence of a duplicate name; array_position returns 0 if missing.
    column_indices = F.array(
        *(
            F.size("names") - F.nullif(F.array_position("names", name), F.lit(0))
            for name in BATCH
        )
    )
    indexed_files = (
        files.withColumn("lines", evaluate_once(split_rows(F.col("content"))))
        .withColumn("names", reversed_header)
        .withColumn("places", column_indices.cast("array<int>"))
    )
    batch_columns = (
        F.get("fields", F.col("places")[index]).alias(name)
        for index, name in enumerate(BATCH)
    )
    return (
        _explode_data_rows(indexed_files, "file_id", "places")
        .filter(F.col("row_index").isNotNull())
        .select("file_id", "row_index", *batch_columns)
        .withColumns({name: unquote(F.col(name)) for name in BATCH})
    )


def parse_typed_rows(files: DataFrame) -> DataFrame:
    """Parse data rows into typed batch columns by position, adding an `errors` struct with one field per error location.

    A file with no data rows yields one row with a null `row_index`. Duplicate ids are not checked at this stage.
    """
    lines = files.withColumns(
        {"missing": F.col("content").isNull(), "lines": split_rows(F.col("content"))}
    )
    passthrough_cols = ("file_id", "arrived_at", "missing")
    is_complete = F.col("complete")
    raw_rows = (
        _explode_data_rows(lines, *passthrough_cols)
        .withColumn("complete", F.size("fields") == len(BATCH))
        .withColumns(
            {
                name: F.when(is_complete, F.get("fields", index))
                for index, name in enumerate(BATCH)
            }
        )
        .select(
            *passthrough_cols,
            "row_index",
            "complete",
            evaluate_each_once({name: unquote(F.col(name)) for name in BATCH}),
        )
    )
    errors = F.struct(
        F.when(F.col("missing"), "missing_file").alias("file"),
        F.when(F.col("row_index").isNotNull() & ~is_complete, "field_count").alias(
            "row"
        ),
        *(F.when(is_complete, column_error(name)).alias(name) for name in BATCH),
    )
    return cast_batch_columns(raw_rows).select(
        "file_id",
        "arrived_at",
        "row_index",
        *BATCH,
        evaluate_once(errors).alias("errors"),
    )


def cast_batch_columns(raw_rows: DataFrame) -> DataFrame:
    """Cast string columns to the batch schema, keeping each raw value as `<name>_text` for `column_error`."""
    renamed = raw_rows.withColumnsRenamed({name: f"{name}_text" for name in BATCH})
    return renamed.select(
        "*",
        evaluate_each_once(
            {
                name: cast_text(F.col(f"{name}_text"), dtype)
                for name, dtype in BATCH.items()
            }
        ),
    )


def column_error(name: str) -> Column:
    """Return the error code for a column produced by `cast_batch_columns`, or null if the value is valid."""
    text = F.col(f"{name}_text")
    error = F.when(
        text.isNull(),
        F.lit("required" if name in REQUIRED_COLUMNS else None).cast("string"),
    )
    if BATCH[name] == "string":
        return error
    cast_error = F.when(is_parseable(text, BATCH[name]), "out_of_range").otherwise(
        "unreadable"
    )
    return error.when(F.col(name).isNull(), cast_error)


def find_load_errors(files: DataFrame) -> DataFrame:
    """Return every error that prevents a file from loading, by row and column. Valid files produce no rows."""
    # A window partition holds at most one file's rows, and each file was already read as a single value.
    is_duplicate = F.count("id").over(Window.partitionBy("file_id", "id")) > 1
    errors = {location: F.col(f"errors.{location}") for location in ERROR_LOCATIONS}
    errors["id"] = F.coalesce(errors["id"], F.when(F.col("repeated"), "repeated_id"))
    error_structs = (
        F.struct(F.lit(location).alias("column_name"), error.alias("error"))
        for location, error in errors.items()
    )
    return (
        parse_typed_rows(files)
        .withColumn("repeated", is_duplicate)
        .filter(F.coalesce(*errors.values()).isNotNull())
        .select(
            "file_id",
            F.coalesce("row_index", F.lit(0)).alias("row_index"),
            F.inline(F.array(*error_structs)),
        )
        .filter(F.col("error").isNotNull())
    )
