"""Tests that compare sketch estimates with exact results."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from pricetide.operators import sketches
from pricetide.plans.incremental import merge_product_sketches
from pricetide.queries import sketches as queries
from pricetide.schemas import HISTORY_SCHEMA
from tests.support import assert_same_rows, read_dataset_rows, make_dataframe, make_row


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_active_product_estimates_are_within_tolerance(spark, data_dir):
    history = read_dataset_rows(data_dir, "raw_products")
    active_ids = defaultdict(set)
    today = max(row["_synched"] for row in history).date()
    for row in filter(lambda row: row["loaded_at"], history):
        load_date = row["loaded_at"].date()
        for day_offset in range(min(30, (today - load_date).days) + 1):
            active_ids[row["category"], load_date + timedelta(day_offset)].add(
                row["id"]
            )
    actual = {
        (category, ds): n
        for category, ds, n in queries.approx_active_products(spark, data_dir).collect()
    }
    assert actual == {
        key: approx_count(len(product_ids)) for key, product_ids in active_ids.items()
    }


def test_merge_product_sketches_is_idempotent(spark, warehouse):
    for product_ids in (range(0, 60), range(40, 100), range(40, 100)):
        table = merge_product_sketches(
            warehouse,
            make_dataframe(spark, [make_row(n, 1, "2025-03-31") for n in product_ids]),
        )
    assert_same_rows(
        sketches.estimate_active_products(table.read(), date(2025, 3, 31)),
        [(None, date(2025, 3, 31), 100)],
    )


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in read_dataset_rows(data_dir, "raw_products"):
        if row["price"] > 0 and row["loaded_at"]:
            groups[row["category"], row["loaded_at"].date().replace(day=1)].append(
                row["price"]
            )
    for category, month, n_rows, *estimates in queries.approx_price_quantiles(
        spark, data_dir
    ).collect():
        prices = groups.pop((category, month))
        assert n_rows == len(prices) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            assert estimate in prices
            assert (
                sum(price < estimate for price in prices)
                <= (quantile + 0.01) * n_rows + 1
            )
            assert (
                sum(price <= estimate for price in prices)
                >= (quantile - 0.01) * n_rows - 1
            )
    assert not groups


def assert_heavy_hitters(actual, exact_counts: Counter):
    total = exact_counts.total()
    assert {
        product_id for product_id, n in exact_counts.items() if n >= 0.001 * total
    } <= {product_id for product_id, *_ in actual}
    for product_id, estimate, total_rows in actual:
        assert total_rows == total and exact_counts[product_id] >= 0.0005 * total
        assert abs(estimate - exact_counts[product_id]) <= 0.0005 * total


def test_heavy_hitter_estimates_are_within_tolerance(spark, data_dir):
    exact_counts = Counter(
        row["id"] for row in read_dataset_rows(data_dir, "raw_products")
    )
    assert_heavy_hitters(
        queries.approx_overloaded_products(spark, data_dir).collect(), exact_counts
    )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    id_expr = "CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 2100 = 1 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END AS id"
    history_df = spark.range(600_000, numPartitions=3).selectExpr(id_expr)
    assert_heavy_hitters(
        sketches.find_heavy_hitters(history_df).collect(),
        Counter(history_df.toArrow()["id"].to_pylist()),
    )


def test_profile_has_exact_null_counts_and_approximate_distinct_counts(spark, data_dir):
    history = read_dataset_rows(data_dir, "raw_products")
    expected = {}
    for name in HISTORY_SCHEMA:
        column = [row[name] for row in history]
        expected[name] = [
            len(column),
            column.count(None),
            approx_count(len(set(column) - {None})),
        ]
    assert {
        name: stats
        for name, *stats in queries.approx_history_profile(spark, data_dir).collect()
    } == expected


def test_all_null_column_has_zero_distinct_values(spark):
    df = spark.range(5).select(
        F.lit(None).cast("string").alias("Note"), F.lit("").alias("empty")
    )
    assert_same_rows(
        sketches.profile_columns(df), [("note", 5, 5, 0), ("empty", 5, 0, 1)]
    )
