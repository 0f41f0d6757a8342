"""Tests for catalog queries: parity with the reference SQL, empty input and physical plans."""

import re

import pytest
from pyspark.sql import DataFrame

from pricetide.queries.catalog import QUERIES
from tests.support import assert_same_rows, run_sql

WITH_SQL = [name for name, query in QUERIES.items() if query.sql]


def get_query_plan(df: DataFrame, capsys, mode: str = "formatted") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def assert_matches_sql(spark, data_dir, name):
    query, sql = QUERIES[name]
    result_df = query(spark, data_dir)
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
    return result_df


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_without_python_udfs_or_cross_joins(
    spark, data_dir, name, capsys
):
    plan = get_query_plan(assert_matches_sql(spark, data_dir, name), capsys)
    assert not any(
        node in plan for node in ("EvalPython", "CartesianProduct", "NestedLoopJoin")
    )


@pytest.mark.parametrize(
    "name",
    [
        "records_valid",
        "stream_validation_metrics",
        "load_freshness",
        "price_backcast",
        "history_csv_roundtrip",
    ],
)
def test_results_do_not_depend_on_session_time_zone(
    spark, awkward_dir, configure, name
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    assert_matches_sql(spark, awkward_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_datasets(spark, empty_dir, name):
    one_row_per_check = {"run_declared_tests": 9, "approx_history_profile": 10}
    assert len(QUERIES[name].run(spark, empty_dir).collect()) == one_row_per_check.get(
        name, 0
    )


@pytest.mark.parametrize(
    "name",
    ["forecast_input", "price_changes", "price_as_of_request", "forecast_components"],
)
def test_price_queries_prune_string_columns(spark, shop_dir, name, capsys):
    scans = [
        line
        for line in get_query_plan(
            QUERIES[name].run(spark, shop_dir), capsys
        ).splitlines()
        if "ReadSchema" in line
    ]
    assert scans and not any("string" in scan for scan in scans)


def test_price_filter_is_pushed_down_to_scan(spark, shop_dir, capsys):
    assert "GreaterThan(price,0.00)" in get_query_plan(
        QUERIES["daily_prices"].run(spark, shop_dir), capsys
    )


@pytest.mark.parametrize(
    "name", ["records_valid", "record_error_counts", "response_outcomes"]
)
def test_json_is_parsed_once(spark, shop_dir, name, capsys):
    # Only the record regex contains the key "price". It appears once for each of the two parsing passes.
    assert (
        get_query_plan(QUERIES[name].run(spark, shop_dir), capsys).count(
            r"(?:p|\\u(?i:0070))(?:r|"
        )
        == 2
    )


@pytest.mark.parametrize(
    "name", ["price_history_lookup", "product_info_lookup", "price_as_of_request"]
)
def test_unrequested_products_are_filtered_before_any_shuffle(
    spark, shop_dir, configure, name, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan_nodes = get_query_plan(
        QUERIES[name].run(spark, shop_dir), capsys, "simple"
    ).splitlines()
    scan_index = next(
        index
        for index, node in enumerate(plan_nodes)
        if re.search(r"FileScan parquet \[id#\d+L,", node)
    )
    nodes_above_scan = [
        node
        for node in plan_nodes[:scan_index]
        if not re.search("- (Project|Filter) ", node)
    ]
    assert (
        "BroadcastHashJoin" in nodes_above_scan[-1]
        and "LeftSemi" in nodes_above_scan[-1]
    )


@pytest.mark.parametrize(
    "name",
    [
        "forecast_components",
        "forecast_intervals",
        "forecast_holdout",
        "robust_trend_fit",
    ],
)
def test_series_is_sorted_and_fitted_once(spark, shop_dir, name, capsys):
    plan = get_query_plan(QUERIES[name].run(spark, shop_dir), capsys)
    assert plan.count("sort_array(collect_list") == plan.count(") ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "name", ["records_valid", "response_verdicts", "csv_text_scan", "csv_load_errors"]
)
def test_parsing_codegen_stays_within_jit_method_size_limit(
    spark, shop_dir, configure, name, capsys
):
    configure({"spark.sql.adaptive.enabled": "false"})
    generated_code = get_query_plan(
        QUERIES[name].run(spark, shop_dir), capsys, "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) <= 8000
