"""Shared helpers for operators on document tables, where ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.operators.skew import Lookup
from pricetide.session import materialized


def doc_id() -> Column:
    """Return the `doc_id` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitize_text(col_name: str = "text") -> Column:
    """Return a column aliased as `text`, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(
        F.make_valid_utf8(F.col(col_name).cast("string")), F.lit("")
    ).alias("text")


def row_key(*extra_cols: str) -> Column:
    """Build a compact, non-null key shared only by rows with the same id, text and `extra_cols`."""
    return F.concat_ws(
        ":", doc_id(), *(F.xxhash64(name) for name in ("text", *extra_cols))
    ).alias("row_key")


def top_k_prefilter(
    hash_col: Column | str, approx_k: int, total: Column | int
) -> Column:
    """Check whether a 64-bit hash is likely to be among the `approx_k` smallest of `total` hashes.

    Use this to filter rows before a top-k, where each of a large number of tasks would otherwise emit k rows.
    """
    return (F.try_divide(hash_col, F.lit(2.0**64)) + 0.5) * total <= approx_k


def wrap_rows_with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Wrap each row in a `row` struct alongside `key`, so internal columns cannot collide with the caller's."""
    return docs.select(F.struct("*").alias("row"), key)


def exclude_by_key(docs: DataFrame, key: Column, exclusions: DataFrame) -> DataFrame:
    """Anti-join `docs` on `key` against the `row_key` column of `exclusions`, leaving the remaining rows unchanged."""
    excluded_keys = Lookup.of(exclusions.select("row_key").distinct())
    return excluded_keys.join(
        wrap_rows_with_key(docs, key), ["row_key"], "left_anti"
    ).select("row.*")


def deduplicate_by_key(
    df: DataFrame, key: str, keys: DataFrame | None = None
) -> DataFrame:
    """Deduplicate wide rows on a non-null key. When few keys are duplicated, only their rows are shuffled.

    `keys` is an optional, cheaper DataFrame with the same row count per key as `df`.
    """
    key_counts = (df if keys is None else keys).groupBy(key).count()
    duplicate_keys = Lookup.of(key_counts.filter(F.col("count") > 1).select(key))
    if not duplicate_keys.is_small():
        return df.dropDuplicates([key])
    deduplicated_df = duplicate_keys.join(df, [key], "left_semi").dropDuplicates([key])
    return duplicate_keys.join(df, [key], "left_anti").unionByName(deduplicated_df)


def deduplicate_by_key_ordered(df: DataFrame, key: str, order: str) -> DataFrame:
    """Like `deduplicate_by_key`, for duplicates that mostly differ in a numeric `order` column, such as an id.

    When few keys are duplicated, rows without their key's minimum `order` are dropped map-side; only ties are shuffled.
    """
    keys = materialized(df.select(key, order))
    key_counts = keys.groupBy(key).agg(
        F.count("*").alias("count"), F.min(order).alias("_first")
    )
    duplicate_keys = Lookup.of(key_counts.filter(F.col("count") > 1).drop("count"))
    if not duplicate_keys.is_small():
        return df.dropDuplicates([key])
    is_candidate = F.col("_first").isNull() | (F.col(order) == F.col("_first"))
    candidates = duplicate_keys.join(df, [key]).filter(is_candidate).drop("_first")
    return deduplicate_by_key(
        candidates, key, duplicate_keys.join(keys, [key], "inner").filter(is_candidate)
    )
