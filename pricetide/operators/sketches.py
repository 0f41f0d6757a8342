"""Approximate aggregations over the full history, using mergeable sketches built per partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.times import date_of, date_range
from pricetide.operators.models import ACTIVE_DAYS, Day, priced

# 2^14 registers give a standard error of 0.8% in at most 16 kB.
HLL_BITS = 14
# A frequent-items sketch of this size has an error below 0.025% of the row count, even for untracked items.
TRACKED_ITEMS = 20_000
MERGE_GROUPS = 256


def _merge_group() -> Column:
    """Return a grouping key for two-stage aggregation, so no single task merges every partition's sketch."""
    return (F.spark_partition_id() % MERGE_GROUPS).alias("_merge_group")


def build_daily_product_sketches(history: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of product ids per category and day."""
    dated_df = history.filter(F.col("loaded_at").isNotNull())
    sketch = F.hll_sketch_agg("id", HLL_BITS).alias("sketch")
    return dated_df.groupBy("category", date_of("loaded_at").alias("ds")).agg(sketch)


def estimate_active_products(sketches: DataFrame, today: Day) -> DataFrame:
    """Estimate active products per category and day. Each daily sketch counts toward its day and the next 30."""
    active_dates = date_range(
        F.col("ds"), F.least(F.date_add("ds", ACTIVE_DAYS), F.lit(today))
    )
    return (
        # Co-locate each month's sketches so that most merging happens before the next shuffle.
        sketches.repartition("category", F.trunc("ds", "month"))
        .select("category", F.explode(active_dates).alias("ds"), "sketch")
        .groupBy("category", "ds")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_estimate"))
    )


def estimate_price_quantiles(history: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per category and month, within 1/`accuracy` rank error."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return (
        priced(history)
        .groupBy("category", F.trunc(date_of("loaded_at"), "month").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("price", [*quantiles.values()], accuracy).alias(
                "found"
            ),
        )
        .select(
            "category",
            "month",
            "n_rows",
            *(F.col("found")[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def find_heavy_hitters(history: DataFrame, min_fraction: float = 0.00075) -> DataFrame:
    """Find products estimated to have at least `min_fraction` of all rows, shuffling only sketches and their items."""
    return (
        history.select("id", _merge_group())
        .groupBy("_merge_group")
        .agg(
            F.expr(f"approx_top_k(id, {TRACKED_ITEMS}, {TRACKED_ITEMS})").alias(
                "frequent"
            )
        )
        .select(F.inline("frequent").alias("product_id", "n"))
        .groupBy("product_id")
        .agg(F.sum("n").alias("rows_estimate"))
        .withColumn("total_rows", history.agg(F.count("*")).scalar())
        .filter(F.col("rows_estimate") >= min_fraction * F.col("total_rows"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the exact null count and approximate distinct count of every column in a single pass."""
    partial_aggs, final_aggs = [], []
    for index, name in enumerate(df.columns):
        # Hash values so the sketch accepts any data type and counts empty strings, which it would otherwise skip.
        sketch = F.hll_sketch_agg(
            F.when(df[name].isNotNull(), F.xxhash64(df[name])), HLL_BITS
        )
        partial_aggs += [
            F.count_if(df[name].isNull()).alias(f"nulls_{index}"),
            sketch.alias(f"sketch_{index}"),
        ]
        final_aggs.append(
            F.struct(
                F.lit(name.lower()).alias("column_name"),
                F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
                F.coalesce(F.sum(f"nulls_{index}"), F.lit(0)).alias("n_null"),
                F.hll_sketch_estimate(F.hll_union_agg(f"sketch_{index}")).alias(
                    "distinct_estimate"
                ),
            )
        )
    partial_df = (
        df.select("*", _merge_group())
        .groupBy("_merge_group")
        .agg(F.count("*").alias("n"), *partial_aggs)
    )
    return partial_df.agg(F.array(*final_aggs).alias("profile")).select(
        F.inline("profile")
    )
