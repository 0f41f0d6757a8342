"""End-to-end CLI tests, from a saved API response to a printed forecast. The catalogue is synthetic."""

import json
import shlex

import pytest

from pricetide.cli import main
from tests.support import write_dataset_file, make_api_response

CATALOGUE = [
    {
        "id": 1,
        "title": "ring",
        "price": 365,
        "category": "jewelry",
        "rating": {"rate": 4.5, "count": 12},
    },
    {"id": 2, "title": "radio", "price": 20.5, "category": "electronics"},
    {"id": 3, "title": "lamp", "price": "unknown"},
]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command with `@` replaced by `tmp_path` and returns its stdout."""
    (tmp_path / "reply.json").write_text(json.dumps(CATALOGUE))

    def run_command(command: str, status: int = 0) -> str:
        assert (
            main([arg.replace("@", str(tmp_path)) for arg in shlex.split(command)])
            == status
        )
        return capsys.readouterr().out

    return run_command


def test_fetch_ingest_build_and_test(run):
    assert "Read 3 records and quarantined 1" in run(
        "fetch @/reply.json --valid @/valid --invalid @/invalid"
    )
    assert "Loaded 2 rows of 1 deliveries; the history has 2" in run(
        "ingest @/valid --root @"
    )
    assert "Loaded 0 rows of 0 deliveries; the history has 2" in run(
        "load @/reply.json --root @"
    )
    run("models --root @")
    assert run("test --root @").count("pass ") == 9
    assert "|radio| 20.50|" in run(
        "sql 'SELECT title, price FROM dev_latest_products' --root @"
    )
    assert "has 2 rows" in run("daily-prices --root @")
    assert "no_history" in run("forecast 1 --root @")
    assert "Added 728 estimated rows" in run(
        "backfill @/valid --format export --root @"
    )


def test_ingest_loads_only_latest_export_and_is_idempotent(spark, run, tmp_path):
    (tmp_path / "old.json").write_text(json.dumps([CATALOGUE[0] | {"id": 9}]))
    for name in ("old", "reply", "reply"):
        run(f"fetch @/{name}.json --valid @/valid --invalid @/invalid")
    assert "Loaded 2 rows of 1 deliveries; the history has 2" in run(
        "ingest @/valid --root @"
    )
    assert "Loaded 0 rows of 0 deliveries; the history has 2" in run(
        "ingest @/valid --root @"
    )
    assert spark.read.text(f"{tmp_path}/valid", recursiveFileLookup=True).isEmpty()
    assert spark.read.text(f"{tmp_path}/invalid", recursiveFileLookup=True).count() == 1


def test_json_lines_load_is_idempotent(run, tmp_path):
    (tmp_path / "lines.jsonl").write_text("\n".join(map(json.dumps, CATALOGUE)))
    assert "Read 3 records and quarantined 1" in run(
        "load @/lines.jsonl --format lines --root @"
    )
    assert "Loaded 0 rows of 0 deliveries; the history has 2" in run(
        "load @/lines.jsonl --format lines --root @"
    )
    assert "1 still_invalid" in run("replay @/lines.jsonl --root @")


def test_forecasts_from_backcast_target(run):
    run("fetch @/reply.json --valid @/valid --invalid @/invalid")
    run("backcast @/valid --format export --noise 0 --root @ --target estimated")
    run("models --root @ --target estimated")
    output = run("forecast 1 --root @ --target estimated")
    prices = [
        float(line.split("|")[-2])
        for line in output.splitlines()
        if "|forecast|" in line
    ]
    assert "jewelry" in output and prices == pytest.approx(
        [365 + 0.2 * horizon for horizon in range(1, 31)]
    )
    assert "Stored 790 forecast rows" in run("forecast --root @ --target estimated")


def test_backfill_applies_ingest_rules_to_csv_batch(run, tmp_path):
    (tmp_path / "batch.csv").write_bytes(
        b"any header\r\n1.0,lamp,5,,,,,,2025-04-01 06:00:00\r\n"
    )
    assert "Added 364 estimated rows" in run("backfill @/batch.csv --root @")
    (tmp_path / "batch.csv").write_bytes(
        b"any header\n2,lamp,5,,,,good,,2025-04-01 06:00:00\n"
    )
    with pytest.raises(Exception, match="The batch is refused: unreadable"):
        run("backfill @/batch.csv --root @")


def test_refresh_exits_with_1_on_failed_fetch(run, tmp_path):
    write_dataset_file(
        tmp_path,
        "api_responses",
        [make_api_response(1, *CATALOGUE), make_api_response(2, status=None)],
    )
    output = run("refresh @/api_responses.parquet --format parquet --root @", status=1)
    assert "Loaded 2 rows" in output and "REFUSED 1 deliveries: failed" in output
    run("stream replies @ --root @ --target live")
    assert "The history now has 2 rows" in run("compact --root @ --target live")
    assert "/live/raw_products/00000001-append-" in run(
        "retired raw_products --root @ --target live"
    )


def test_validates_adopted_history_and_writes_query_results(
    spark, run, awkward_dir, tmp_path
):
    run(f"adopt {awkward_dir}/raw_products.parquet --root @")
    assert "FAIL raw_products.price positive" in run("test --root @", status=1)
    assert "Dropped 0 " not in run("clean --root @ --today 2025-03-31")
    assert "Stored 0 " not in run("forecast --root @ --model cleaned_forecast_input")
    run(f"query category_rate_coverage {awkward_dir} --to @/coverage")
    assert (
        spark.read.parquet(f"{tmp_path}/coverage")
        .filter("category = 'sails'")
        .first()
        .coverage
        == "unused"
    )
