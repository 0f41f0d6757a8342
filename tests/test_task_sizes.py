"""Rows per task stay bounded, even when the full history is a single input split with one shuffle partition."""

from collections.abc import Iterator
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.forecasting import additive, lines, rates, series
from pricetide.operators import categories, lookups, models, prices, skew
from pricetide.plans import append
from pricetide.schemas import BATCH, DATASET_SCHEMAS
from tests.support import assert_same_rows, make_daily_rows, make_dataframe

TODAY = date(2025, 3, 31)
PRODUCTS, DAYS, TASK_ROWS = 100, 100, 1_000


@pytest.fixture(autouse=True)
def small_tasks(configure, monkeypatch):
    configure(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"}
    )
    monkeypatch.setattr(skew, "TASK_ROWS", TASK_ROWS)


@pytest.fixture
def history(spark) -> DataFrame:
    """Single-partition history in which each product's price rises by one per day, from 1 to `DAYS`."""
    rows = [
        row
        for product in range(PRODUCTS)
        for row in make_daily_rows(product, range(1, DAYS + 1), category="lamps")
    ]
    return make_dataframe(
        spark, sorted(rows, key=lambda row: row["loaded_at"])
    ).coalesce(1)


def walk_plan(node) -> Iterator:
    yield node
    for i in range(node.children().size()):
        yield from walk_plan(node.children().apply(i))


def get_output_row_count(plan) -> int:
    metrics = (
        node.metrics().get(name)
        for node in walk_plan(plan)
        for name in ("numOutputRows", "recordsRead")
    )
    return next(metric.get().value() for metric in metrics if metric.isDefined())


def rows_held_per_task(result: DataFrame) -> float:
    """Run the query and return the highest mean rows per task across its Sort and HashAggregate nodes."""
    result.collect()
    nodes = walk_plan(result._jdf.queryExecution().executedPlan())
    blocking_nodes = [
        node for node in nodes if node.nodeName() in ("Sort", "HashAggregate")
    ]
    return max(
        get_output_row_count(node) / node.execute().getNumPartitions()
        for node in blocking_nodes
    )


def rows_buffered_per_task(result: DataFrame) -> float:
    """Run the query and return the highest mean rows per map task across its buffered (non-bypass) shuffles."""
    result.collect()
    shuffles = [
        node
        for node in walk_plan(result._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange"
    ]
    buffered_shuffles = [
        node
        for node in shuffles
        if "Bypass" not in node.shuffleDependency().shuffleHandle().toString()
    ]
    return max(
        (get_output_row_count(node) / node.numMappers() for node in buffered_shuffles),
        default=0,
    )


@pytest.mark.parametrize("from_history", [True, False])
def test_additive_forecast_bounds_days_per_task(history, from_history):
    packed_df = (
        series.build_packed_series(history, TODAY)
        if from_history
        else series.pack_series(series.build_price_series(history, TODAY))
    )
    partition_sizes = [
        size
        for _, size in additive.forecast(packed_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == PRODUCTS * (DAYS + 30)
        and max(partition_sizes) <= 3 * TASK_ROWS
    )


def test_compaction_writes_bounded_sorted_files_per_month_partition(
    history, warehouse, tmp_path
):
    history.union(history).write.parquet(str(tmp_path / "twice"))
    warehouse.history.adopt(str(tmp_path / "twice"))
    assert_same_rows(
        append.compact(warehouse).select(*BATCH, "copies"),
        history.select(*BATCH, F.lit(2)),
    )
    partition_dirs = [*tmp_path.rglob("loaded_yyyymm=*")]
    assert len(partition_dirs) == 4
    for partition_dir in partition_dirs:
        rows_by_file = [
            pq.read_table(path).to_pylist()
            for path in sorted(partition_dir.glob("*.parquet"))
        ]
        sort_keys = [
            (row["id"], row["loaded_at"])
            for file_rows in rows_by_file
            for row in file_rows
        ]
        assert (
            sort_keys == sorted(sort_keys) and max(map(len, rows_by_file)) <= TASK_ROWS
        )


@pytest.mark.parametrize(("words", "most_rows"), [(1, 10_000), (1_000, 1_100)])
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_rows
):
    monkeypatch.setattr(skew, "FILTER_WORDS", words)
    probe_df = spark.range(10_000).selectExpr("nullif(id, 0) AS key")
    build_df = spark.range(1_000).selectExpr("int(nullif(id, 0)) AS key")
    candidate_keys = [
        key for (key,) in skew.bloom_prefilter(probe_df, build_df, ["key"]).collect()
    ]
    assert {None, *range(1, 1_000)} <= {*candidate_keys} and len(
        {*candidate_keys}
    ) == len(candidate_keys) <= most_rows


def test_fallback_forecast_avoids_full_history_sort(spark, history):
    short_history_df = make_dataframe(
        spark, make_daily_rows(-1, [4, 5, 0]) + make_daily_rows(None, [7])
    )
    forecast_df = rates.rate_forecast(
        history.union(short_history_df),
        make_dataframe(spark, [], DATASET_SCHEMAS["category_rates"]),
        TODAY,
        days=1,
    )
    assert rows_held_per_task(forecast_df) <= 2 * PRODUCTS
    assert_same_rows(
        forecast_df, [(-1, TODAY, 1, 5.0), (None, date(2025, 4, 1), 1, 7.0)]
    )


def test_top_movers_avoid_full_history_sort(history):
    movers_df = categories.find_top_movers(history, TODAY).select(
        "mover_rank", "product_id", "old_price", "new_price"
    )
    assert rows_held_per_task(movers_df) <= 3 * PRODUCTS
    assert_same_rows(
        movers_df, [(product + 1, product, DAYS - 31, DAYS) for product in range(10)]
    )


def test_price_index_bounds_rows_per_task(history):
    index_df = categories.price_index(history).select("month", "price_index")
    assert rows_held_per_task(index_df) <= TASK_ROWS
    monthly_means = {
        date(2024, 12, 1): 5.5,
        date(2025, 1, 1): 26,
        date(2025, 2, 1): 55.5,
        date(2025, 3, 1): 85,
    }
    assert_same_rows(
        index_df, [(month, 100 * mean / 5.5) for month, mean in monthly_means.items()]
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_product_info_avoids_full_history_sort_regardless_of_request_count(
    spark, history, configure, monkeypatch, broadcast_rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    requests_df = make_dataframe(
        spark, enumerate([None, -1, *range(50)]), DATASET_SCHEMAS["forecast_requests"]
    )
    info_df = lookups.get_product_info(history, TODAY, requests_df).select(
        "product_id", "found", "price"
    )
    assert rows_held_per_task(info_df) <= PRODUCTS
    assert_same_rows(
        info_df,
        [
            (None, False, None),
            (-1, False, None),
            *((product, True, DAYS) for product in range(50)),
        ],
    )


def test_rate_estimates_bound_rows_per_task(spark, history):
    input_dfs = lines.fit_trends_from_history(
        history, TODAY
    ), categories.get_current_categories(history)
    assert max(map(rows_held_per_task, input_dfs)) <= TASK_ROWS
    estimates_df = rates.estimate_rates(
        *input_dfs, make_dataframe(spark, [], DATASET_SCHEMAS["category_rates"])
    )
    assert_same_rows(estimates_df, [("lamps", PRODUCTS, 365 / DAYS, 0)])


def test_rate_estimates_avoid_shuffle_buffering_for_large_history(
    spark, history, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_ROWS", PRODUCTS * DAYS // 250)
    trends_df = lines.fit_trends_from_history(history, TODAY)
    assert rows_buffered_per_task(trends_df) == 0
    assumed_rates_df = make_dataframe(spark, [], DATASET_SCHEMAS["category_rates"])
    estimates_df = rates.estimate_rates(
        trends_df, categories.get_current_categories(history), assumed_rates_df
    )
    assert_same_rows(estimates_df, [("lamps", PRODUCTS, 365 / DAYS, 0)])


def test_daily_totals_bound_rows_per_task_with_many_input_splits(history, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", PRODUCTS * DAYS // 250)
    totals_df = models.compute_daily_totals(history.repartition(80)).select(
        "product_id", "cents", "n_rows"
    )
    assert rows_held_per_task(totals_df) <= skew.TASK_ROWS
    assert_same_rows(
        totals_df,
        [
            (product, 100.0 * (day + 1), 1)
            for product in range(PRODUCTS)
            for day in range(DAYS)
        ],
    )


def test_daily_prices_bound_rows_per_task(history):
    daily_prices_df = prices.daily_prices(history).select(
        "product_id", "y", "n_rows", "n_prices"
    )
    assert rows_held_per_task(daily_prices_df) <= TASK_ROWS
    assert_same_rows(
        daily_prices_df,
        [
            (product, day + 1.0, 1, 1)
            for product in range(PRODUCTS)
            for day in range(DAYS)
        ],
    )
