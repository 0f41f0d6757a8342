"""Command-line interface: `python -m pricetide <command> --help`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, Row, SparkSession

from pricetide.forecasting.series import HORIZON_DAYS
from pricetide.operators import deliveries
from pricetide.operators.backcast import DAILY_NOISE, default_rates
from pricetide.operators.records import validate_lines, select_valid_records
from pricetide.plans import (
    append,
    build,
    estimate,
    fetch,
    forecast,
    incremental,
    ingest,
    replay,
)
from pricetide.queries.catalog import QUERIES
from pricetide.session import build_session
from pricetide.sources import handover, landed
from pricetide.sources.datasets import read_path, stream_dataset
from pricetide.sources.table import Table
from pricetide.sources.warehouse import Warehouse
from pricetide.streaming import loads, records

Command = Callable[[SparkSession, argparse.Namespace], int | None]

# Maps each streaming job name to its function and source dataset.
STREAMS = {
    "replies": (records.load_replies, "api_responses"),
    "validation": (records.validate_records, "product_records"),
    "alerts": (records.watch_prices, "product_records"),
    "observations": (loads.drop_repeats, "raw_products"),
    "daily-prices": (loads.keep_daily_prices, "raw_products"),
    "latest-products": (loads.keep_latest_products, "raw_products"),
    "forecasts": (loads.keep_trend_forecasts, "raw_products"),
}


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.root, args.target, args.table)


def _read_responses(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.format == "parquet":
        return read_path(spark, args.input, "api_responses")
    return landed.read_response_files(spark, args.input)


def _is_export(spark: SparkSession, args: argparse.Namespace) -> bool:
    return args.format == "export" or handover.has_exports(spark, args.input)


def _read_batch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.format == "parquet":
        return read_path(spark, args.input, "product_batch")
    if _is_export(spark, args):
        return deliveries.to_validated_batch(
            deliveries.exported_rows(fetch.read_exported_records(spark, args.input))
        )
    return deliveries.to_validated_batch(
        deliveries.file_rows(landed.read_csv_files(spark, args.input))
    )


def _read_rates(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        read_path(spark, args.rates, "category_rates")
        if args.rates
        else default_rates(spark)
    )


def _print_load_report(report: ingest.IngestReport) -> int:
    print(
        f"Loaded {report.rows_loaded} rows of {report.loaded} deliveries; the history has {report.rows_in_table}"
    )
    print(
        f"Read {report.records_fetched} records and quarantined {report.invalid_records}"
    )
    for reason, count in sorted(report.refused.items()):
        print(f"REFUSED {count} deliveries: {reason}")
    return int(bool(report.refused))


def _print_test_results(results: Sequence[Row]) -> int:
    for relation, column, test_name, rows_checked, failures, passed in results:
        print(
            f"{'pass' if passed else 'FAIL'} {relation}.{column} {test_name}: {failures} of {rows_checked} rows"
        )
    return int(not all(result.passed for result in results))


def _show_or_write(df: DataFrame, args: argparse.Namespace) -> None:
    if args.to:
        df.write.parquet(args.to)
    else:
        df.show()


def _fetch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate landed API responses, export valid records as CSV and quarantine the rest. Exits with 1 if a fetch failed."""
    failed_fetches, records_fetched, invalid_records = fetch.export_responses(
        _read_responses(spark, args), args.valid, args.invalid
    )
    print(
        f"Read {records_fetched} records and quarantined {invalid_records}; {failed_fetches} fetches failed"
    )
    return int(bool(failed_fetches))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Append each new, valid CSV file or exported API response to the history. Exits with 1 if any is rejected."""
    warehouse = _create_warehouse(spark, args)
    if _is_export(spark, args):
        return _print_load_report(ingest.ingest_export(warehouse, args.input))
    if args.format == "parquet":
        return _print_load_report(
            ingest.ingest_files(warehouse, read_path(spark, args.input, "csv_files"))
        )
    return _print_load_report(
        ingest.ingest_files(warehouse, landed.read_csv_files(spark, args.input))
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Fetch and ingest in one step, without intermediate CSV files. Exits with 1 if a delivery is rejected."""
    if args.format == "lines":
        return _print_load_report(
            ingest.ingest_lines(
                _create_warehouse(spark, args),
                landed.read_json_lines(spark, args.input),
            )
        )
    return _print_load_report(
        ingest.ingest_responses(
            _create_warehouse(spark, args), _read_responses(spark, args)
        )
    )


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register existing Parquet files in the history table without copying them."""
    _create_warehouse(spark, args).history.adopt(args.path)


def _models(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the status, latest-product and forecast-input models from the history."""
    build.build_models(_create_warehouse(spark, args), args.today)


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the model cleaned_forecast_input, which leaves out wildly wrong prices."""
    outlier_counts_df = build.build_cleaned_input(
        _create_warehouse(spark, args), args.today
    )
    print(
        f"Dropped {outlier_counts_df.groupBy().sum('rows_dropped').first()[0] or 0} prices"
    )


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair quarantined records from landed JSON Lines files and load those that then pass validation."""
    valid_df = select_valid_records(
        validate_lines(landed.read_json_lines(spark, args.input)), "batch_id"
    )
    outcome_counts_df = (
        replay.replay_quarantine(_create_warehouse(spark, args), valid_df)
        .groupBy("outcome")
        .count()
    )
    for outcome, count in outcome_counts_df.orderBy("outcome").collect():
        print(f"{count} {outcome}")


def _retired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a table's directories that no longer contain current rows, for a retention job to delete."""
    for folder in Table(
        spark, _create_warehouse(spark, args).path(args.name), {}
    ).retired_folders():
        print(folder)


def _test(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the declared column tests. Exits with 1 if any test fails."""
    return _print_test_results(
        build.run_declared_tests(_create_warehouse(spark, args)).collect()
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load new API responses, then rebuild and test the models. Exits with 1 on a rejected delivery or failed test."""
    load_report, test_results = build.daily_refresh(
        _create_warehouse(spark, args), _read_responses(spark, args), args.today
    )
    return max(_print_load_report(load_report), _print_test_results(test_results))


def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print details and a 30-day forecast for the given products, or store forecasts for all if none are given."""
    warehouse = _create_warehouse(spark, args)
    if args.ids:
        forecast.get_product_details(warehouse, args.ids).show(
            len(args.ids), truncate=False, vertical=True
        )
        forecasts_df = forecast.forecast_products(
            warehouse, args.ids, args.model
        ).orderBy("request_id", "date")
        forecasts_df.drop("request_id").show(
            len(args.ids) * HORIZON_DAYS, truncate=False
        )
    else:
        print(
            f"Stored {forecast.store_forecasts(warehouse, args.model).count()} forecast rows"
        )


def _backcast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a separate target's history with a year of prices derived from one batch."""
    estimate.load_backcast(
        _create_warehouse(spark, args),
        _read_batch(spark, args),
        _read_rates(spark, args),
        args.noise,
        args.seed,
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill missing days with estimated prices for products in a batch that have too little history to forecast."""
    backfilled_df = estimate.backfill(
        _create_warehouse(spark, args),
        _read_batch(spark, args),
        _read_rates(spark, args),
    )
    print(f"Added {backfilled_df.count()} estimated rows")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the history into a single directory, dropping exact duplicates."""
    print(
        f"The history now has {append.compact(_create_warehouse(spark, args)).count()} rows"
    )


def _daily_prices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the loads since the last run into the daily prices table."""
    print(
        f"The table now has {incremental.refresh_daily_prices(_create_warehouse(spark, args)).read().count()} rows"
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL against a target's history and models, exposed as views such as `dev_latest_products`."""
    build.publish_views(_create_warehouse(spark, args))
    _show_or_write(spark.sql(args.statement), args)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the files that have landed since its last run, or keep it running."""
    job, dataset = STREAMS[args.job]
    job(
        _create_warehouse(spark, args),
        stream_dataset(spark, args.data_dir, dataset),
        args.every,
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query."""
    _show_or_write(QUERIES[args.name].run(spark, args.data_dir), args)


def _build_input_parser(*formats: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("input", help="file, folder or pattern")
    parser.add_argument(
        "--format", choices=formats, default=formats[0], help="default: %(default)s"
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    response_opts = _build_input_parser("json", "parquet")
    batch_opts = _build_input_parser("csv", "export", "parquet")
    target_opts, date_opts, rate_opts, output_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    target_opts.add_argument(
        "--root", required=True, help="folder that holds all targets"
    )
    target_opts.add_argument(
        "--target", default="dev", help="target environment (default: %(default)s)"
    )
    target_opts.add_argument(
        "--table",
        default="raw_products",
        help="name of the history table (default: %(default)s)",
    )
    date_opts.add_argument(
        "--today",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="default: today in UTC",
    )
    rate_opts.add_argument("--rates", help="Parquet table of category and yearly_rate")
    output_opts.add_argument(
        "--to",
        help="new Parquet folder for the result; without it the first rows are printed",
    )

    parser = argparse.ArgumentParser(
        prog="pricetide", description="Load, check, model and forecast a price history."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    fetch_parser = add_command("fetch", _fetch, response_opts)
    fetch_parser.add_argument(
        "--valid", required=True, help="folder for the CSV export"
    )
    fetch_parser.add_argument(
        "--invalid", required=True, help="folder for the quarantine"
    )
    add_command("ingest", _ingest, batch_opts, target_opts)
    add_command(
        "load", _load, _build_input_parser("json", "lines", "parquet"), target_opts
    )
    add_command("adopt", _adopt, target_opts).add_argument("path")
    add_command("models", _models, target_opts, date_opts)
    add_command("test", _test, target_opts)
    add_command("refresh", _refresh, response_opts, target_opts, date_opts)
    add_command("clean", _clean, target_opts, date_opts)
    add_command("replay", _replay, _build_input_parser("lines"), target_opts)
    add_command("retired", _retired, target_opts).add_argument(
        "name", help="name of a table of the target"
    )
    forecast_parser = add_command("forecast", _forecast, target_opts)
    forecast_parser.add_argument("ids", nargs="*", type=int, metavar="product_id")
    forecast_parser.add_argument(
        "--model",
        default=forecast.DEFAULT_INPUT,
        help="input model (default: %(default)s)",
    )
    backcast_parser = add_command(
        "backcast", _backcast, batch_opts, target_opts, rate_opts
    )
    backcast_parser.add_argument(
        "--noise",
        type=float,
        default=DAILY_NOISE,
        help="largest daily noise (default: %(default)s)",
    )
    backcast_parser.add_argument("--seed", type=int, default=0)
    add_command("backfill", _backfill, batch_opts, target_opts, rate_opts)
    add_command("compact", _compact, target_opts)
    add_command("daily-prices", _daily_prices, target_opts)
    add_command("sql", _sql, target_opts, output_opts).add_argument("statement")
    stream_parser = add_command("stream", _stream, target_opts)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running, with a micro-batch this often, such as '1 hour'"
    )
    query_parser = add_command("query", _query, output_opts)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    for command_parser in (stream_parser, query_parser):
        command_parser.add_argument(
            "data_dir", help="folder with one <name>.parquet per dataset"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    return args.run(build_session(), args) or 0
