"""Tests for the CSV interchange format. All files are synthetic, and many are intentionally malformed."""

import random
from datetime import datetime
from decimal import Decimal
from itertools import accumulate

import pytest

from pricetide.operators import csv_files
from pricetide.queries import loading, validation
from pricetide.schemas import BATCH, DATASET_SCHEMAS
from pricetide.sources import handover
from tests import brute_force
from tests.awkward import HEADER
from tests.support import assert_same_rows, read_dataset_rows, make_dataframe, make_row


def make_csv_files_df(spark, *contents):
    return make_dataframe(
        spark,
        [(n, datetime(2025, 4, 1), text) for n, text in enumerate(contents)],
        DATASET_SCHEMAS["csv_files"],
    )


def test_fields_are_unquoted_and_cast_by_position(spark):
    content = 'any,header\r\n120.5,"a ""q""\r\nb",109.955,"", c\\ ,lone\rreturn,1e0,120.0,2025-04-01 06:00:00\r\n\r\n'
    expected = (
        121,
        'a "q"\r\nb',
        Decimal("109.96"),
        None,
        " c\\ ",
        "lone\rreturn",
        1,
        120,
        datetime(2025, 4, 1, 6),
    )
    assert_same_rows(
        csv_files.parse_typed_rows(make_csv_files_df(spark, content)).select(*BATCH),
        [expected],
    )


def test_reports_all_load_errors_per_file(spark):
    content = f"{HEADER}\n1,,123456789,,,,xx,,2025-02-30 00:00:00\n1.0,a,1,,,,,,\n1,a\n"
    errors = [
        (1, "id", "repeated_id"),
        (1, "title", "required"),
        (1, "price", "out_of_range"),
    ]
    errors += [(1, "rating_rate", "unreadable"), (1, "loaded_at", "unreadable")]
    errors += [(2, "id", "repeated_id"), (3, "row", "field_count")]
    expected = [(0, *error) for error in errors] + [(1, 0, "file", "missing_file")]
    assert_same_rows(
        csv_files.find_load_errors(make_csv_files_df(spark, content, None, "", HEADER)),
        expected,
    )


def test_text_scan_matches_python_csv_module(spark, data_dir):
    expected = []
    for file in read_dataset_rows(data_dir, "csv_files"):
        header, *rows = brute_force.parse_csv_rows(file["content"]) or [[]]
        for row_number, fields in enumerate(rows, 1):
            record = dict(zip(header, fields + [""] * len(header)))
            expected.append(
                (
                    file["file_id"],
                    row_number,
                    *(record.get(name) or None for name in BATCH),
                )
            )
    assert_same_rows(validation.csv_text_scan(spark, data_dir), expected)


def test_errors_and_loaded_rows_match_reference_implementation(spark, data_dir):
    expected_rows, expected_errors = [], []
    for file in read_dataset_rows(data_dir, "csv_files"):
        rows, errors = brute_force.validate_file(file["content"])
        expected_errors += [(file["file_id"], *error) for error in errors]
        expected_rows += [
            (file["file_id"], *row.values()) for row in rows if not errors
        ]
    assert_same_rows(validation.csv_load_errors(spark, data_dir), expected_errors)
    assert_same_rows(loading.ingest_csv_files(spark, data_dir), expected_rows)


def test_restarted_ingest_log_matches_uninterrupted_run(spark, data_dir):
    entries = []
    for file in sorted(
        read_dataset_rows(data_dir, "csv_files"),
        key=lambda file: (file["arrived_at"], file["file_id"]),
    ):
        rows, errors = brute_force.validate_file(file["content"])
        entries.append(
            (file["file_id"], "refused", 0)
            if errors
            else (file["file_id"], "loaded", len(rows))
        )
    expected = [
        (*entry, total)
        for entry, total in zip(entries, accumulate(entry[2] for entry in entries))
    ]
    assert_same_rows(loading.ingest_with_restart(spark, data_dir), expected)


def test_export_round_trips_special_characters(spark, tmp_path):
    rng = random.Random(3)
    tokens = [*"\",\\\n\r\t #'\0\ufeff\u2028\x85é🎁a", "NULL", "\r\n", '""', "\\N"]

    def random_text():
        return "".join(rng.choices(tokens, k=rng.randint(1, 4)))

    text_columns = ("title", "category", "description", "image")
    df = make_dataframe(
        spark,
        [
            make_row(
                n, n, "2025-04-01", **{name: random_text() for name in text_columns}
            )
            for n in range(3000)
        ],
        BATCH,
    )
    assert_same_rows(
        handover.read_csv(spark, handover.write_csv(df, str(tmp_path))), df
    )


def test_export_replaces_previous_export(spark, tmp_path):
    for product_id in (1, 2):
        handover.write_csv(
            make_dataframe(spark, [make_row(product_id, 1, None)], BATCH), str(tmp_path)
        )
    assert_same_rows(
        handover.read_csv(
            spark, handover.get_latest_export_path(spark, str(tmp_path))
        ).select("id"),
        [(2,)],
    )


@pytest.mark.parametrize(
    "line",
    [
        "1,a,xx,,,,,,",
        '1,a,"1,5",,,,,,',
        "1,a,123456789.00,,,,,,",
        "1,a,1,,,,,,today",
        "1,a",
    ],
)
def test_read_csv_raises_on_malformed_export(spark, tmp_path, line):
    (tmp_path / "products.csv").write_text(f"{HEADER}\n{line}\n")
    with pytest.raises(Exception, match="Cannot read|MALFORMED|FAILED_READ_FILE"):
        handover.read_csv(spark, str(tmp_path)).collect()
