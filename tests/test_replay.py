"""Tests for replaying quarantined records. The records are synthetic and intentionally invalid."""

import re
from collections import Counter
from datetime import datetime
from decimal import Decimal

from pricetide.operators import records
from pricetide.plans import fetch, replay
from pricetide.queries import validation
from pricetide.schemas import BATCH, DATASET_SCHEMAS
from tests import brute_force
from tests.support import assert_same_rows, read_dataset_rows, make_dataframe

NUMBER_PATTERN = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?")


def repair_record(record: object) -> object:
    def repair_fields(fields: dict, numeric_keys: tuple, optional_keys: tuple) -> dict:
        castable_keys = {
            key
            for key in numeric_keys
            if NUMBER_PATTERN.fullmatch(str(fields.get(key)))
        }
        retained_fields = {
            key: value
            for key, value in fields.items()
            if value is not None or key not in optional_keys
        }
        return {
            key: Decimal(value) if key in castable_keys else value
            for key, value in retained_fields.items()
        }

    if not isinstance(record, dict):
        return record
    if isinstance(record.get("rating"), dict):
        record = record | {
            "rating": repair_fields(
                record["rating"], ("rate", "count"), ("rate", "count")
            )
        }
    return repair_fields(
        record, ("id", "price"), ("description", "image", "category", "rating")
    )


def test_replay_repairs_only_quoted_numbers_and_optional_nulls_and_is_idempotent(
    spark, warehouse
):
    outcomes = {
        '{"id":1,"title":"a","price":1}': None,
        '{"id":"1.0","title":"a","price":1}': "repeated_id",
        '{"id":"\\u0032","title":"7","price":"1.005","image":null,"category":"","rating":{"rate":null}}': "recovered",
        '{"id":3,"title":"a","price":1,"rating":null}': "recovered",
        '{"id":3,"title":null,"price":1}': "still_invalid",
        '{"id":4,"title":"a","price":" 1"}': "still_invalid",
        '{"id":"4.5","title":"a","price":1}': "still_invalid",
        '{"id":5,"title":"a","price":"1e9"}': "unloadable",
        '{"id":5,"title":"a","price":"1"}': "repeated_id",
        '"7"': "still_invalid",
    }
    lines = [
        (record_id, 1, datetime(2025, 4, 1), payload)
        for record_id, payload in enumerate(outcomes)
    ]
    validated_df = records.validate_lines(
        make_dataframe(spark, lines, DATASET_SCHEMAS["product_records"])
    )
    fetch.quarantine_invalid(warehouse, validated_df)
    for _ in range(2):
        replayed_df = replay.replay_quarantine(
            warehouse, records.select_valid_records(validated_df, "batch_id")
        )
        assert_same_rows(
            replayed_df.select("record_id", "outcome"),
            [*enumerate(outcomes.values())][1:],
        )
    loaded_df = warehouse.history.read().select("id", "title", "price", "category")
    assert_same_rows(loaded_df, [(2, "7", Decimal("1.01"), None), (3, "a", 1, None)])
    assert_same_rows(
        fetch.invalid_lines(warehouse).read().select("payload"),
        [line[3:] for line in lines[1:]],
    )


def test_replay_matches_reference_implementation(spark, data_dir):
    lines = [
        (line, brute_force.parse_json(line["payload"]))
        for line in read_dataset_rows(data_dir, "product_records")
    ]
    valid_after_repair = [
        (line, repair_record(record))
        for line, record in lines
        if not brute_force.record_errors(repair_record(record))
    ]
    id_counts = Counter(
        (line["batch_id"], record["id"]) for line, record in valid_after_repair
    )
    expected = []
    for line, record in lines:
        if not brute_force.record_errors(record):
            continue
        outcome, row = "still_invalid", {}
        if not brute_force.record_errors(repair_record(record)):
            row, loadable = brute_force.flatten(
                repair_record(record), line["fetched_at"]
            )
            is_duplicate = id_counts[line["batch_id"], repair_record(record)["id"]] > 1
            outcome = (
                "unloadable"
                if not loadable
                else "repeated_id" if is_duplicate else "recovered"
            )
        output_values = (
            row[name] if outcome == "recovered" and row[name] != "" else None
            for name in BATCH
        )
        expected.append((line["record_id"], line["batch_id"], outcome, *output_values))
    assert_same_rows(validation.quarantine_replay(spark, data_dir), expected)
