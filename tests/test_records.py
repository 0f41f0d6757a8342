"""Tests for record schema validation. All JSON is synthetic, and much of it is intentionally invalid."""

import json
import random
import zlib
from datetime import datetime
from decimal import Decimal

from pricetide.operators import records
from pricetide.queries import loading, validation
from pricetide.schemas import DATASET_SCHEMAS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_dataset_rows,
    make_dataframe,
    to_sorted_tuples,
)

FETCHED_AT = datetime(2025, 4, 1, 6, 0, 0, 999999)
RECORD = (
    '{"id":12,"title":"a\\"b","price":1.25,"rating":{"rate":4.5,"count":3},"x":[1]}'
)
NESTED_RECORD = '{"x":[0,[[{"a":[[{}]],"b":[[[[1]]]]}],"]"]],"id":1,"rating":{"y":[[[[]]]],"rate":"4"}}'


def generate_mutations(valid_json: str) -> set[str]:
    """Return the distinct results of 5,000 random single-position edits to the JSON string."""
    rng, mutations = random.Random(1), set()
    for _ in range(5000):
        position = rng.randrange(len(valid_json) + 1)
        replacement = rng.choice(["", "null", "NaN", *"\"'\\,:{}[] \n.e-+01"])
        mutations.add(
            valid_json[:position]
            + replacement
            + valid_json[position + rng.randint(0, 2) :]
        )
    return mutations


def validate_payloads(spark, *payloads):
    lines = [
        (record_id, 1, FETCHED_AT, payload)
        for record_id, payload in enumerate(payloads)
    ]
    return records.validate_lines(
        make_dataframe(spark, lines, DATASET_SCHEMAS["product_records"])
    )


def test_validation_reports_each_error_type(spark):
    expected = {
        '{"id":1,"title":"a","price":1.5,"rating":{"rate":3,"count":4}}': "",
        '{"id":1e2,"title":"","price":1,"rating":{},"extra":[1]}': "",
        '{"id":"x","id":100.0,"title":"a","price":1}': "",
        '{"id":1,"title":"a","price":1,"price":null}': "price",
        '{"id":1.5,"title":"a","price":1}': "id",
        '{"id":true,"title":null,"price":"1"}': "id,title,price",
        '{"ID":1,"title":"a","price":1,"category":null,"image":4}': "id,image,category",
        '{"id":1,"title":"a","price":1,"rating":[]}': "rating",
        '{"id":1,"title":"a","price":1,"rating":{"rate":"x","count":0.5}}': "rating.rate,rating.count",
        '{"id":1,"title":"a","price":1} {}': "unparseable",
        "": "unparseable",
        None: "unparseable",
        "null": "not_object",
        "[1]": "not_object",
    }
    assert_same_rows(
        validate_payloads(spark, *expected).select("payload", "errors"),
        expected.items(),
    )


def test_fuzzed_record_validation_matches_json_module(spark):
    payloads = generate_mutations(RECORD) | generate_mutations(NESTED_RECORD)
    expected = [
        (payload, ",".join(brute_force.record_errors(brute_force.parse_json(payload))))
        for payload in payloads
    ]
    assert_same_rows(
        validate_payloads(spark, *payloads).select("payload", "errors"), expected
    )


def test_fuzzed_response_splitting_matches_json_module(spark):
    bodies = [
        *generate_mutations(f'[{RECORD}, null,"",[],-1]'),
        *generate_mutations(f"[{NESTED_RECORD},2]"),
        '""',
        "null",
        "[]",
    ]
    responses_df = make_dataframe(
        spark,
        [(n, FETCHED_AT, 200, body) for n, body in enumerate(bodies)],
        DATASET_SCHEMAS["api_responses"],
    )
    elements_df = records.validate_responses(responses_df, with_payload=True)
    actual = {}
    for response_id, _, outcome, payload in to_sorted_tuples(
        elements_df.select("response_id", "record_index", "outcome", "payload")
    ):
        if outcome == "ok":
            actual.setdefault(response_id, []).extend(
                [] if payload is None else [brute_force.parse_json(payload)]
            )
    arrays = {
        n: body
        for n, body in enumerate(map(brute_force.parse_json, bodies))
        if isinstance(body, list)
    }
    assert actual == {
        n: [*filter(brute_force.record_errors, body)] for n, body in arrays.items()
    }


def test_prices_use_exact_decimal_rounding_and_are_null_on_overflow(spark):
    prices = ["1.005", "-1.005", "1.005e0", "99999999.994", "99999999.995"]
    valid_df = records.select_valid_records(
        validate_payloads(
            spark, *(f'{{"id":1,"title":"a","price":{price}}}' for price in prices)
        )
    )
    expected = [
        (Decimal(price), True) for price in ("1.01", "-1.01", "1.01", "99999999.99")
    ] + [(None, False)]
    assert_same_rows(valid_df.select("price", "loadable"), expected)
    assert valid_df.first().loaded_at == datetime(2025, 4, 1, 6)


def test_invalid_elements_preserve_raw_payload(spark):
    payloads = [
        '{"z": 1.50, "id" : "a,]\\"", "z":1e400}',
        '"x"',
        "null",
        "-1.0E2",
        "[ 1,\n{} ]",
    ]
    payloads += ['[ {"a]" :' * 25 + "1.50" + "} ]" * 25, *payloads]
    body = f' [ {" ,\n".join(payloads)} ] '
    elements_df = records.validate_responses(
        make_dataframe(
            spark, [(1, FETCHED_AT, 200, body)], DATASET_SCHEMAS["api_responses"]
        ),
        True,
    )
    assert_same_rows(elements_df.select("record_index", "payload"), enumerate(payloads))


def test_numbers_are_typed_by_exact_value_regardless_of_notation(spark):
    ids = {
        "9007199254740993e0": 9007199254740993,
        "9.223372036854775807e18": 2**63 - 1,
        "9.223372036854775808e18": None,
        "-1200E-2": -12,
        "0.0e-99999999999": 0,
        f"7.{'0' * 2000}": 7,
        f"1{'0' * 1000}": None,
    }
    fractions = ["1e-400", "1.00000000000000000001e0", "1201e-2", f"1.{'0' * 50}1"]
    other_fields = '"title":"a","price":1.00499999999999999999e0'
    validated_df = validate_payloads(
        spark, *(f'{{"id":{literal},{other_fields}}}' for literal in [*ids, *fractions])
    )
    assert_same_rows(
        records.select_valid_records(validated_df).select("id", "price"),
        [(product_id, 1) for product_id in ids.values()],
    )
    assert_same_rows(
        records.invalid_records(validated_df).select("errors"),
        [("id",)] * len(fractions),
    )


def test_oversized_or_deeply_nested_fields_do_not_drop_any_records(spark):
    extras = [
        f'"n":{"9" * 1001}',
        f'"deep":{"[" * 5000}{"]" * 5000}',
        f'"{"k" * 60_000}":null',
        '"\\u0069d":4',
    ]
    payloads = [
        f'{{"id":{product_id},"title":"a","price":1,{extra}}}'
        for product_id, extra in enumerate(extras)
    ]
    responses_df = make_dataframe(
        spark,
        [(1, FETCHED_AT, 200, f"[{','.join(payloads)}]")],
        DATASET_SCHEMAS["api_responses"],
    )
    for validated_df in (
        validate_payloads(spark, *payloads),
        records.validate_responses(responses_df),
    ):
        assert_same_rows(
            records.select_valid_records(validated_df).select("id"),
            [(0,), (1,), (2,), (4,)],
        )
    undeclared_df = (
        records.detect_schema_drift(validate_payloads(spark, *payloads))
        .filter("NOT declared")
        .select("field", "json_type")
    )
    assert_same_rows(
        undeclared_df, [("n", "number"), ("deep", "array"), ("k" * 60_000, "json_null")]
    )


def test_long_string_is_decoded_without_truncation(spark):
    title = "é😀\n" * 1500 + "x" * 21_000_000
    valid_df = records.select_valid_records(
        validate_payloads(spark, json.dumps({"id": 1, "title": title, "price": 1}))
    )
    assert valid_df.selectExpr("crc32(title)").first()[0] == zlib.crc32(title.encode())


def test_valid_and_quarantined_records_match_reference_implementation(spark, data_dir):
    valid, invalid = [], []
    for line in read_dataset_rows(data_dir, "product_records"):
        record = brute_force.parse_json(line["payload"])
        if errors := brute_force.record_errors(record):
            invalid.append(
                (line["record_id"], line["batch_id"], line["payload"], ",".join(errors))
            )
        else:
            row, loadable = brute_force.flatten(record, line["fetched_at"])
            valid.append((line["record_id"], *row.values(), loadable))
    assert_same_rows(validation.records_valid(spark, data_dir), valid)
    assert_same_rows(validation.records_quarantined(spark, data_dir), invalid)


def test_response_ingestion_matches_reference_implementation(spark, data_dir):
    expected = []
    for response in read_dataset_rows(data_dir, "api_responses"):
        body = brute_force.parse_json(response["body"])
        if response["status_code"] != 200 or not isinstance(body, list):
            continue
        flattened = [
            brute_force.flatten(item, response["fetched_at"])
            for item in body
            if not brute_force.record_errors(item)
        ]
        if all(loadable for _, loadable in flattened) and len(
            {row["id"] for row, _ in flattened}
        ) == len(flattened):
            expected += [
                (
                    response["response_id"],
                    *(None if v == "" else v for v in row.values()),
                )
                for row, _ in flattened
            ]
    assert_same_rows(loading.fetch_and_ingest(spark, data_dir), expected)
