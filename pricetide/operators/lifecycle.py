"""Product lifecycle: listing periods and the change history of descriptive attributes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.times import date_of, date_range
from pricetide.operators.models import (
    ACTIVE_DAYS,
    Day,
    rename_product_key,
    latest_order_prefix,
)
from pricetide.operators.skew import (
    HEAVY_ROWS,
    greatest_row,
    split_heavy_keys,
    with_range_partition_id,
)
from pricetide.session import materialized

DESCRIPTIVE_COLUMNS = ("title", "category", "description", "image")

# Maximum gap between observations for a product to stay continuously active.
_MAX_GAP_DAYS = ACTIVE_DAYS + 1
# Sized so that no gap within a block exceeds _MAX_GAP_DAYS and the bitmaps of two blocks fit in one 64-bit integer.
_BLOCK_DAYS = _MAX_GAP_DAYS + 1


def _build_presence_bitmaps(history: DataFrame) -> DataFrame:
    """Return the first day, last day and a bitmap of all days seen, per product and block beginning at `start`."""
    return (
        rename_product_key(history)
        .filter(F.col("loaded_at").isNotNull())
        .withColumn("ds", date_of("loaded_at"))
        .withColumn("place", F.pmod(F.unix_date("ds"), F.lit(_BLOCK_DAYS)))
        .groupBy("product_id", F.date_sub("ds", F.col("place")).alias("start"))
        .agg(
            F.min("ds").alias("first_day"),
            F.max("ds").alias("last_day"),
            F.bit_or(F.expr("shiftleft(1L, place)")).alias("seen"),
        )
    )


def compute_daily_presence(history: DataFrame) -> DataFrame:
    """Count the `products` seen on each `ds` and the `missed_products` seen the previous day but not on `ds`.

    Days with neither may be omitted.
    """
    product_window = Window.partitionBy("product_id").orderBy("start")
    next_is_adjacent = (
        F.datediff(F.lead("start").over(product_window), "start") == _BLOCK_DAYS
    )
    next_bitmap = F.when(
        next_is_adjacent, F.shiftleft(F.lead("seen").over(product_window), _BLOCK_DAYS)
    ).otherwise(0)
    missed_bitmap = F.shiftleft("seen", 1).bitwiseAND(
        F.bitwise_not(F.col("seen").bitwiseOR(next_bitmap))
    )
    bit_index = F.datediff("ds", "start")
    return (
        _build_presence_bitmaps(history)
        .withColumn("missed", missed_bitmap)
        .withColumn("ds", F.explode(F.sequence("first_day", F.date_add("last_day", 1))))
        .groupBy("ds")
        .agg(
            F.sum(F.bit_get("seen", bit_index)).alias("products"),
            F.sum(F.bit_get("missed", bit_index)).alias("missed_products"),
        )
    )


def compute_listing_periods(history: DataFrame) -> DataFrame:
    """Return each product's continuous listing periods. A gap long enough to make it inactive starts a new period."""
    product_window = Window.partitionBy("product_id").orderBy("start")
    exceeds_max_gap = F.col("gap") > _MAX_GAP_DAYS
    return (
        _build_presence_bitmaps(history)
        .withColumn(
            "gap", F.datediff("first_day", F.lag("last_day").over(product_window))
        )
        .withColumn(
            "spell", (F.count_if(exceeds_max_gap).over(product_window) + 1).cast("int")
        )
        .groupBy("product_id", "spell")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum(F.bit_count("seen")).alias("days_seen"),
            F.max(F.when(exceeds_max_gap, F.col("gap"))).alias("days_since_previous"),
        )
    )


def status_counts_by_day(history: DataFrame, today: Day) -> DataFrame:
    """Count active, out-of-sale, new and lapsed products for each day up to `today`.

    A listing period changes the counts on only two days, so they are running sums over one row per calendar day.
    """
    start_event = F.struct(
        F.col("first_day").alias("ds"),
        F.lit(1).alias("step"),
        (F.col("spell") == 1).alias("is_new"),
    )
    lapse_day = F.date_add("last_day", ACTIVE_DAYS + 1)
    lapse_event = F.struct(
        lapse_day.alias("ds"), F.lit(-1).alias("step"), F.lit(False).alias("is_new")
    )
    daily_deltas = (
        compute_listing_periods(history)
        .select(F.inline(F.array(start_event, lapse_event)))
        .groupBy(F.col("ds").alias("changed_on"))
        .agg(
            F.sum("step").alias("step"),
            F.count_if("is_new").alias("new"),
            F.count_if(F.col("step") < 0).alias("gone"),
        )
    )
    date_window = Window.orderBy("changed_on")
    running_totals = daily_deltas.withColumns(
        {
            "active": F.sum("step").over(date_window),
            "known": F.sum("new").over(date_window),
            "until": F.date_sub(F.lead("changed_on").over(date_window), 1),
        }
    )
    is_change_day = F.col("ds") == F.col("changed_on")
    days = date_range(F.col("changed_on"), F.least("until", F.lit(today)))
    return running_totals.withColumn("ds", F.explode(days)).select(
        "ds",
        "active",
        (F.col("known") - F.col("active")).alias("out_of_sale"),
        F.when(is_change_day, F.col("new")).otherwise(0).alias("new_products"),
        F.when(is_change_day, F.col("gone")).otherwise(0).alias("lapsed"),
    )


def product_versions(history: DataFrame, heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """Build SCD Type 2 versions of each product's descriptive fields, with `valid_from` and `valid_to`.

    Skewed products are range-partitioned into evenly sized time slices, and changes are detected within each slice.
    One summary row per slice is then enough to number the versions across slices.
    """
    slice_window = Window.partitionBy("product_id", "slice").orderBy("loaded_at")
    candidates = materialized(
        _deduplicate_by_timestamp(history, heavy_rows)
        .withColumn("before", F.lag("fields").over(slice_window))
        .filter(~F.col("fields").eqNullSafe(F.col("before")))
        .select(
            "product_id",
            "slice",
            "loaded_at",
            "fields",
            F.col("before").isNull().alias("opens_slice"),
        )
    )
    return (
        candidates.join(_compute_slice_boundaries(candidates), ["product_id", "slice"])
        .filter(~(F.col("opens_slice") & F.col("continues")))
        .select(
            "product_id",
            (F.col("earlier_versions") + F.row_number().over(slice_window))
            .cast("int")
            .alias("version"),
            "fields.*",
            F.col("loaded_at").alias("valid_from"),
            F.coalesce(F.lead("loaded_at").over(slice_window), "next_start").alias(
                "valid_to"
            ),
        )
    )


def _deduplicate_by_timestamp(history: DataFrame, heavy_rows: int) -> DataFrame:
    """Keep the latest row per product and `loaded_at`. Only skewed products incur an extra deduplication shuffle."""
    order = latest_order_prefix(DESCRIPTIVE_COLUMNS[-1])
    rows = (
        rename_product_key(history)
        .filter(F.col("loaded_at").isNotNull())
        .select("product_id", *order)
    )
    unskewed, skewed = split_heavy_keys(rows, "product_id", heavy_rows)
    deduplicated_skewed = greatest_row(skewed, ["product_id", "loaded_at"], order[1:])
    next_time = F.lead("loaded_at").over(
        Window.partitionBy("product_id", "slice").orderBy(*order)
    )
    return (
        unskewed.withColumn("slice", F.lit(0))
        .unionByName(
            with_range_partition_id(
                deduplicated_skewed, "slice", ["product_id", "loaded_at"]
            )
        )
        .withColumn("next_time", next_time)
        .filter(~F.col("loaded_at").eqNullSafe(F.col("next_time")))
        .select(
            "product_id",
            "slice",
            "loaded_at",
            F.struct(*DESCRIPTIVE_COLUMNS).alias("fields"),
        )
    )


def _compute_slice_boundaries(candidates: DataFrame) -> DataFrame:
    """Return whether each slice `continues` a version, the earlier version count and the next version start after it."""
    product_window = Window.partitionBy("product_id").orderBy("slice")
    later_slices_window = (
        Window.partitionBy("product_id")
        .orderBy(F.desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_versions = F.col("candidates") - F.col("continues").cast("int")
    first_start = F.when(F.col("continues"), F.col("first_change")).otherwise(
        F.col("opened_at")
    )
    return (
        candidates.groupBy("product_id", "slice")
        .agg(
            F.min_by("fields", "loaded_at").alias("opening"),
            F.max_by("fields", "loaded_at").alias("closing"),
            F.count("*").alias("candidates"),
            F.min("loaded_at").alias("opened_at"),
            F.min(F.when(~F.col("opens_slice"), F.col("loaded_at"))).alias(
                "first_change"
            ),
        )
        .withColumn(
            "continues",
            F.col("opening").eqNullSafe(F.lag("closing").over(product_window)),
        )
        .select(
            "product_id",
            "slice",
            "continues",
            (F.sum(n_new_versions).over(product_window) - n_new_versions).alias(
                "earlier_versions"
            ),
            F.min(first_start).over(later_slices_window).alias("next_start"),
        )
    )
