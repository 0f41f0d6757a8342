"""Tests for skew handling: exact results at any heavy-key threshold, and balanced partitions when one key dominates."""

import random
from collections import defaultdict
from itertools import accumulate
from statistics import median_high, median_low

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators import lifecycle, lookups, prices, skew
from pricetide.queries.catalog import QUERIES
from pricetide.sources.datasets import read_dataset
from tests.support import assert_same_rows, make_dataframe, run_sql

KEY_VALUE_COLUMNS = {"key": "int", "value": "int"}


@pytest.fixture(autouse=True)
def as_if_everything_were_large(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def skewed(spark):
    return spark.range(60_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 1000, 1)) AS key"
    )


def max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("how", "large_key"), [("inner", 0), ("left", 0), ("left", None)]
)
def test_salted_join_matches_unsalted_join_and_reduces_skew(
    spark, skewed, how, large_key
):
    skewed = skewed.replace(0, large_key, "key")
    lookup_df = spark.range(900).selectExpr("id AS key", "id * 2 AS value")
    unsalted_df = skewed.join(lookup_df, "key", how)
    salted_df = skew.salted_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(salted_df, unsalted_df)
    assert (
        max_partition_fraction(salted_df) < 0.25 < max_partition_fraction(unsalted_df)
    )


@pytest.mark.parametrize("name", ["ingest_json_lines", "duplicate_ids_quarantined"])
def test_jobs_match_sql_when_lookups_are_too_large_to_broadcast(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    assert_same_rows(
        QUERIES[name].run(spark, awkward_dir), run_sql(awkward_dir, QUERIES[name].sql)
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_split_heavy_keys_preserves_all_rows_with_or_without_broadcast(
    skewed, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    light_df, heavy_df = skew.split_heavy_keys(skewed, "key")
    assert_same_rows(heavy_df.select("key").distinct(), [(0,)])
    assert_same_rows(light_df.union(heavy_df).select("id", "key"), skewed)


def test_heavy_key_detection_uses_absolute_row_count(spark):
    df = spark.range(30_000_000).selectExpr("if(id < 2500, -1, id div 1000) AS key")
    assert_same_rows(
        skew.split_heavy_keys(df, "key")[1].groupBy("key").count(), [(-1, 2500)]
    )


def test_running_totals_accumulate_across_partitions_and_tied_keys(spark):
    pairs = sorted(
        (value % 3, value) for value in random.Random(1).sample(range(-500, 5000), 2000)
    )
    totals_df = skew.with_running_aggregate(
        make_dataframe(spark, pairs[::-1], KEY_VALUE_COLUMNS),
        "total",
        F.sum,
        "value",
        ["key", "value"],
    )
    assert_same_rows(
        totals_df,
        [
            (*pair, total)
            for pair, total in zip(pairs, accumulate(value for _, value in pairs))
        ],
    )


def test_medians_are_exact_across_buckets(spark):
    rng, groups = random.Random(2), defaultdict(list)
    for key in [None, *range(40)]:
        groups[key] = [
            rng.randint(-30, 30) for _ in range(rng.choice([1, 2, 3, 10, 101]))
        ]
    df = make_dataframe(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        KEY_VALUE_COLUMNS,
    )
    expected = [
        (key, len(values), median_low(values), median_high(values))
        for key, values in groups.items()
    ]
    assert_same_rows(
        skew.compute_exact_medians(df, "key", "value", F.floor(F.col("value") / 7)),
        expected,
    )


@pytest.mark.parametrize("heavy_rows", [0, 40, 10**9])
def test_results_do_not_depend_on_heavy_key_threshold(spark, awkward_dir, heavy_rows):
    history_df, requests_df = (
        read_dataset(spark, awkward_dir, name)
        for name in ("raw_products", "forecast_requests")
    )
    results = {
        "product_versions": lifecycle.product_versions(history_df, heavy_rows),
        "price_outliers": prices.price_outliers(history_df, heavy_rows=heavy_rows),
        "price_as_of_request": lookups.get_price_as_of(
            history_df, requests_df, heavy_rows
        ),
    }
    for name, result_df in results.items():
        assert_same_rows(result_df, run_sql(awkward_dir, QUERIES[name].sql))


@pytest.mark.parametrize(
    "value",
    ["text", "CAST(text AS binary)", "array(text)", "struct(text)", "map(1, text)"],
)
def test_lookup_with_few_rows_is_not_broadcast_over_byte_limit(
    spark, monkeypatch, value
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1000)
    for text, is_small in ((None, True), ("é" * 200, True), ("é" * 300, False)):
        df = make_dataframe(
            spark, [(1, text), (2, text)], {"key": "int", "text": "string"}
        )
        assert (
            skew.Lookup.of(df.selectExpr("key", f"{value} AS value")).is_small()
            == is_small
        )


def test_lookup_over_byte_limit_falls_back_to_equivalent_salted_join(
    spark, skewed, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10)
    notes_df = spark.range(3).selectExpr("id AS key", "repeat(id, 5) AS note")
    joined_df = skew.Lookup.of(notes_df).join(skewed, ["key"], "inner")
    joined_df.explain()
    assert "_salt" in capsys.readouterr().out
    assert_same_rows(joined_df, skewed.join(notes_df, "key"))
