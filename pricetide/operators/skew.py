"""Partitioning, join and aggregation helpers that handle data skew while keeping results exact."""

from collections.abc import Callable, Sequence
from functools import reduce
from math import ceil
from operator import and_
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.session import materialized

HEAVY_ROWS = 2_000
SALTED_KEYS = 100_000
MAX_SALTS = 4_096
BROADCAST_ROWS = 250_000
BROADCAST_BYTES = 64 << 20
TASK_ROWS = 500_000
FILTER_WORDS = 250_000
# One hash aggregation group uses about as much memory as this many rows in the shuffle buffer.
_GROUP_COST = 3
_OF_ANY_LENGTH = ("string", "binary", "array", "map", "struct")

# A function like `sum` or `max`, which gives the same result when it is applied to its own partial results.
Aggregate = Callable[[str], Column]


def repartition_for_explode(rows: DataFrame, *key: str | Column) -> DataFrame:
    """Repartition by a unique key before an explode. Based on input size alone, Spark would use too few tasks."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def estimate_partition_count(rows: DataFrame) -> int:
    """Count rows and return the number of partitions needed for at most about `TASK_ROWS` rows each.

    Spark sizes partitions by compressed bytes, which can put millions of rows in one. Small inputs get up to ten times
    as many partitions to use the available cores.
    """
    min_partitions = rows.count() / TASK_ROWS
    return max(
        1,
        ceil(min_partitions),
        min(
            ceil(10 * min_partitions), rows.sparkSession.sparkContext.defaultParallelism
        ),
    )


def estimate_aggregate_partition_count(rows: DataFrame) -> int:
    """Choose a partition count for aggregating narrow rows that limits both map-side and reduce-side memory.

    Up to the bypass merge threshold (200 partitions by default), a shuffle streams rows. Above it, each input split is
    buffered in memory. The count is therefore capped at the threshold, even if partitions exceed `TASK_ROWS`, until a
    reduce task would need as much memory as the largest split.
    """
    n_partitions = estimate_partition_count(rows)
    bypass_threshold = int(
        rows.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if n_partitions <= bypass_threshold:
        return n_partitions
    split_sizes = rows.groupBy(F.spark_partition_id()).count()
    (bypass_uses_less_memory,) = split_sizes.agg(
        _GROUP_COST * F.sum("count") < bypass_threshold * F.max("count")
    ).first()
    return bypass_threshold if bypass_uses_less_memory else n_partitions


def greatest_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the maximum tuple of `order` columns per key (nulls sort first, strings by code point).

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    return (
        rows.groupBy(*keys)
        .agg(F.max(F.struct(*order)).alias("_row"))
        .select(*keys, "_row.*")
    )


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys appear in `keys_df` (null-safe). False positives remain, so an exact match must follow.

    `keys_df` is broadcast as a Bloom filter of at most `FILTER_WORDS` words, so `rows` are neither sorted nor shuffled.
    Each key sets three bits of one word; with two million keys, the false positive rate is about 4%.
    """
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    word_index = F.pmod(F.shiftright(key_hash, 18), FILTER_WORDS)
    # Cast keys to matching types, because equal values of different types hash differently.
    typed_keys_df = keys_df.select(
        *(F.col(key).try_cast(rows.schema[key].dataType).alias(key) for key in keys)
    )
    bloom_filter = F.broadcast(
        typed_keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
    )
    return rows.join(
        bloom_filter,
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask),
        "left_semi",
    )


def prefilter_max_rows(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Keep rows with their key's maximum of a numeric or temporal column, plus false positives. Scans `rows` twice.

    Spark computes the maximum of a struct by sorting each task's entire input. Prefiltering keeps that sort small.
    """
    return bloom_prefilter(
        rows, rows.groupBy(*keys).agg(F.max(column).alias(column)), [*keys, column]
    )


def _keys_not_null(keys: Sequence[str]) -> Column:
    return reduce(and_, (F.col(key).isNotNull() for key in keys))


class Lookup(NamedTuple):
    """A narrow lookup table with few rows per key, its row count `size`, and the `n_bytes` of variable-length data.

    `of` computes both statistics. The row count alone is enough for inherently small rows, such as ids and codes.
    """

    rows: DataFrame
    size: int
    n_bytes: int = 0

    @classmethod
    def of(cls, rows: DataFrame) -> Self:
        """Materialize rows to shared storage and compute their size statistics."""
        materialized_df = materialized(rows)
        var_length_cols = (
            materialized_df[name].cast("string")
            for name, dtype in materialized_df.dtypes
            if dtype.startswith(_OF_ANY_LENGTH)
        )
        size, *byte_counts = materialized_df.agg(
            F.count("*"), *(F.sum(F.octet_length(col)) for col in var_length_cols)
        ).first()
        return cls(materialized_df, size, sum(filter(None, byte_counts)))

    def is_small(self) -> bool:
        """Return whether the table is small enough to broadcast."""
        return self.size <= BROADCAST_ROWS and self.n_bytes <= BROADCAST_BYTES

    def join(
        self, rows: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join `rows` to this table, broadcasting it if within the row and byte limits and salting otherwise."""
        if self.is_small():
            return rows.join(F.broadcast(self.rows), [*keys], how)
        return salted_join(rows, self.rows, keys, how)


def find_heavy_keys(
    rows: DataFrame, keys: Sequence[str], heavy_rows: int = HEAVY_ROWS
) -> DataFrame:
    """Return non-null keys whose row count, `_weight`, exceeds the absolute threshold `heavy_rows`."""
    weights = (
        rows.filter(_keys_not_null(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("_weight"))
    )
    return weights.filter(F.col("_weight") > heavy_rows)


def split_heavy_keys(
    rows: DataFrame, key: str, heavy_rows: int = HEAVY_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Split rows into `(light, heavy)` by key frequency. Each light key is small enough for a single task."""
    heavy_keys = Lookup.of(find_heavy_keys(rows, [key], heavy_rows).select(key))
    return heavy_keys.join(rows, [key], "left_anti"), heavy_keys.join(
        rows, [key], "left_semi"
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    weights: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup with few rows per key, salting heavy keys. Supports inner, left, semi and anti joins.

    The salt comes from the input partition id. Unlike a row hash it spreads duplicate rows, and unlike a random
    number it is stable across task retries. Only the `SALTED_KEYS` heaviest keys are salted, which bounds the
    broadcast; the rest are too rare to overload a task. Pass `weights` to reuse a precomputed `_weight` per key.
    """
    heavy_keys = (
        find_heavy_keys(rows, keys)
        if weights is None
        else weights.filter(F.col("_weight") > HEAVY_ROWS)
    )
    heavy_keys = F.broadcast(
        heavy_keys.orderBy(F.desc("_weight"), *keys).limit(SALTED_KEYS)
    )
    n_salts = F.least(
        F.ceil(F.coalesce("_weight", F.lit(1)) / HEAVY_ROWS), F.lit(MAX_SALTS)
    ).cast("int")
    # Null join keys never match, so those rows can take any salt.
    salt = F.spark_partition_id() % F.when(_keys_not_null(keys), n_salts).otherwise(
        MAX_SALTS
    )
    salted_df = rows.join(heavy_keys, [*keys], "left").withColumn("_salt", salt)
    replicated_lookup = lookup.join(heavy_keys, [*keys], "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_weight")
        .join(replicated_lookup.drop("_weight"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def with_range_partition_id(
    rows: DataFrame, name: str, order: Sequence[str]
) -> DataFrame:
    """Range-partition rows roughly evenly by a unique `order` and add the ascending partition id as `name`.

    Range boundaries are sampled and may differ between evaluations, so materialize the result before reusing it.
    """
    return rows.repartitionByRange(*order).withColumn(name, F.spark_partition_id())


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    aggregate: Aggregate,
    value: str,
    order: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the running `aggregate` of `value` per key, current row included, without moving a whole key to one task.

    `order` must be unique within a key. Rows are range-partitioned, and each partition is seeded with an offset row
    that holds the aggregate of the preceding partitions.
    """
    partitioned_df = materialized(
        with_range_partition_id(rows, "_range", [*keys, *order])
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(aggregate(value).alias(value))
        .withColumns(
            {value: aggregate(value).over(preceding_window), "_carried": F.lit(True)}
        )
    )
    range_window = Window.partitionBy(*keys, "_range").orderBy(
        F.desc("_carried"), *order
    )
    return (
        partitioned_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumn(
            name,
            aggregate(value).over(
                range_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(F.col("_carried").isNull())
        .drop("_range", "_carried")
    )


def compute_exact_medians(
    rows: DataFrame, key: str, value: str, band: Column
) -> DataFrame:
    """Compute the row count `total` and exact `lower` and `upper` medians of `value` per key, including the null key.

    `value` must be non-null, and `band` must be non-decreasing in `value` and split its range into narrow buckets.
    A histogram locates the buckets that contain the medians, so only their distinct values are sorted.
    """
    value_counts = (
        rows.groupBy(key, value).agg(F.count("*").alias("n")).withColumn("band", band)
    )
    key_window = Window.partitionBy(key)
    histogram = (
        value_counts.groupBy(key, "band")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "total": F.sum("n").over(key_window),
                "through": F.sum("n").over(key_window.orderBy("band")),
            }
        )
    )
    preceding_count = F.col("through") - F.col("n")
    contains_lower, contains_upper = (
        F.shiftright(F.col("total") + offset, 1).between(
            preceding_count + 1, F.col("through")
        )
        for offset in (1, 2)
    )
    median_buckets = histogram.filter(contains_lower | contains_upper).select(
        F.col(key).alias("_key"),
        F.col("band").alias("_band"),
        "total",
        preceding_count.alias("earlier"),
    )
    bucket_window = Window.partitionBy(key, "band").orderBy(value)
    return (
        value_counts.join(
            median_buckets,
            F.col(key).eqNullSafe(F.col("_key"))
            & F.col("band").eqNullSafe(F.col("_band")),
        )
        .withColumn("through", F.col("earlier") + F.sum("n").over(bucket_window))
        .groupBy(key, "total")
        .agg(
            F.max(F.when(contains_lower, F.col(value))).alias("lower"),
            F.max(F.when(contains_upper, F.col(value))).alias("upper"),
        )
    )
