"""Synthetic edge-case datasets with many ties, nulls, duplicates, boundary timestamps and malformed text values."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from pricetide.schemas import BATCH
from tests.support import make_row

TODAY = datetime(2025, 3, 31)
HEADER = ",".join(BATCH)

_SKEWED_PRODUCT_ID = 7
_TEXTS = ["", " ", "NULL", "a", "B", "\u00e9", "e\u0301", "\uffee", "🎁"]
_TEXTS += ['say "hi"', "x,y", "two\nlines", "a\r\nb", "end\\", " pad "]
_CATEGORIES = [None, "tea", "Tea", " tea ", "clocks", "bikes", ""]
_RATES = {
    "tea": "0.220",
    "TEA": "0.100",
    "clocks": "-0.365",
    "sails": "0.000",
    "bikes": "2.500",
}

# JSON literals that are valid and invalid under the record schema, by field.
_JSON_TEXT = [
    '""',
    '"a"',
    '"caf\\u00e9 \\ud83c\\udf81"',
    '"q\\"[,]}\\\\"',
    '"12"',
    '" x\\n"',
    '"null"',
]
_VALID_JSON_VALUES = dict.fromkeys(
    ["title", "description", "image", "category"], _JSON_TEXT
) | {
    "id": [
        "1.0",
        "1e1",
        "120E-1",
        "-0",
        "100.00",
        "9223372036854775807",
        "9223372036854775808",
    ],
    "price": [
        "1.005",
        "-2.675",
        "1.2345e1",
        "0",
        "99999999.994",
        "99999999.995",
        "1e30",
        "1e-30",
    ],
    "rating": [
        "{}",
        '{"rate":4.125,"count":2.0}',
        '{"rate":999.995}',
        '{"count":2147483648}',
        '{"count":1e25}',
        '{"rate":"x","rate":1,"Count":""}',
    ],
}
_INVALID_JSON_VALUES = dict.fromkeys(
    _VALID_JSON_VALUES, ["null", "5", "true", '["a"]', "{}"]
) | {
    "id": ["1.5", '"7"', "true", "null", "15e-1"],
    "price": ['"1"', "false", "null", "[1]"],
    "rating": [
        "null",
        "[]",
        "4.5",
        '"{}"',
        '{"rate":null,"count":1.5}',
        '[{"rate":"x"}]',
        '{"count":true}',
    ],
}
_EXTRA_JSON_FIELDS = [
    '"ID":"x"',
    '"rating.rate":"x"',
    '"rating_rate":true',
    '"tags":[1,{"id":null}]',
    '"":null',
]
_EXTRA_JSON_FIELDS += ['"pric\\u0065":3', '"title":null', '"id":3']
_VALID_RECORD = '{"id":1,"title":"a","price":1}'
_NON_OBJECT_JSON = ["17", '"text"', "null", "true", "[]", f"[{_VALID_RECORD}]"]
_MALFORMED_JSON = [
    *(
        None,
        "",
        " \n",
        "<html>",
        _VALID_RECORD[:-1],
        _VALID_RECORD.replace('"', "'"),
        _VALID_RECORD.replace(":1}", ":NaN}"),
    ),
    *(
        _VALID_RECORD.replace("}", ",}"),
        _VALID_RECORD.replace(":1,", ":01,"),
        _VALID_RECORD.replace('"a"', '"a\tb"'),
        "/* c */" + _VALID_RECORD,
    ),
    *(
        _VALID_RECORD + suffix
        for suffix in (" x", _VALID_RECORD, "]", ",1", ",1]", "}")
    ),
]

_CSV_NUMBERS = [
    *(
        "120.0",
        "120.5",
        "-120.5",
        "+3",
        "1e2",
        ".5",
        "5.",
        "1.005",
        "0e99",
        "1e-99999999",
        "0.0000000001",
    ),
    *(
        "999.995",
        "2147483647.5",
        "99999999.995",
        "9223372036854775807",
        "9223372036854775807.5",
        "1e99999999",
    ),
    *("", " 1", "1d", "NaN", "0x1", "٣"),
]
_CSV_TIMES = [
    *(
        "",
        "2025-02-30 00:00:00",
        "2025-03-09 02:30:00",
        "2024-02-29 23:59:59",
        "2025-04-01 24:00:00",
        "2025-04-01",
    ),
    *(
        "2025-04-01T01:02:03",
        "2025-04-01 01:02:03.5",
        "2025-4-1 1:2:3",
        "2025-04-01 01:02:60",
        "0000-01-01 00:00:00",
    ),
]


def generate_datasets(seed: int = 1) -> dict[str, list]:
    """Generate the rows of every dataset, keyed by dataset name."""
    rng = random.Random(seed)
    history = _generate_history(rng)
    return {
        "raw_products": history,
        "product_batch": _generate_batch(rng, history),
        "api_responses": _generate_responses(rng),
        "product_records": _generate_json_lines(rng),
        "csv_files": _generate_csv_files(rng),
        "forecast_requests": _requests(rng, history),
        "category_rates": [
            (category, Decimal(rate)) for category, rate in _RATES.items()
        ],
    }


def _weighted_choice(rng: random.Random, *options: tuple[float, object]):
    weights, values = zip(*options)
    return rng.choices(values, weights)[0]


def _generate_row(
    rng: random.Random, product_id: int, loaded_at: datetime | None
) -> dict:
    base_price = Decimal(abs(product_id) % 50 + 10)
    jittered_price = base_price + Decimal(rng.randint(-200, 200)) / 100
    outlier_price = _weighted_choice(
        rng, (2, 3 * base_price), (3, 0), (3, -5), (1, "0.01"), (0.2, "99999999.99")
    )
    sync_lag = timedelta(
        seconds=rng.choice([0, 0, 0, 3600, -3600.5, 86400, 86400.000001, 86400 * 40])
    )
    text_fields = {
        name: rng.choice([*_TEXTS, None])
        for name in ("description", "image")
        if rng.random() < 0.1
    }
    return make_row(
        product_id,
        _weighted_choice(rng, (3, base_price), (6, jittered_price), (1, outlier_price)),
        loaded_at,
        _synched=min(
            (loaded_at or TODAY - timedelta(50)) + sync_lag, TODAY + timedelta(hours=23)
        ),
        title=rng.choice(_TEXTS) if rng.random() < 0.2 else "plain",
        category=(
            rng.choice(_CATEGORIES)
            if rng.random() < 0.2
            else _CATEGORIES[product_id % 3]
        ),
        rating_rate=rng.choice([None, Decimal("4.50"), Decimal("1.25")]),
        rating_count=rng.choice([None, 0, -1, 3, 2**31 - 1]),
        **text_fields,
    )


def _generate_product_rows(rng: random.Random, product_id: int) -> list[dict]:
    times_of_day = [
        timedelta(0),
        timedelta(hours=2, minutes=30),
        timedelta(days=1, microseconds=-1),
    ]
    rows = []
    days_ago = rng.choice([-2, 0, 0, 0, 1, 8, 29, 30, 31, 40, 200])
    for _ in range(rng.choice([1, 2, 10, 20, 25, 60, 90, 90])):
        loaded_at = TODAY - timedelta(days_ago) + rng.choice(times_of_day)
        for _ in range(rng.choice([1, 1, 3])):
            rows.append(
                _generate_row(
                    rng, product_id, None if rng.random() < 0.03 else loaded_at
                )
            )
        days_ago += _weighted_choice(rng, (80, 1), (14, 2), (2, 30), (2, 31), (2, 32))
    return rows


def _generate_history(rng: random.Random) -> list[dict]:
    rows = [
        row
        for product_id in [-3, 0, 2**63 - 1, *range(1, 80)]
        for row in _generate_product_rows(rng, product_id)
    ]
    # Boundary cases on either side of the forecast eligibility rules.
    rows += (
        [make_row(100, 5, TODAY)] * 30
        + [make_row(101, 5, None)] * 31
        + [make_row(102, 0, TODAY)] * 31
    )
    rows += [make_row(103, 5, None)] * 30 + [make_row(103, 0, TODAY)]
    rows += [make_row(104, 7, TODAY - timedelta(day % 2)) for day in range(30)]
    rows += rng.sample(rows, 100)
    for _ in range(max(len(rows) // 2, 2400)):
        rows.append(
            _generate_row(
                rng, _SKEWED_PRODUCT_ID, TODAY - timedelta(hours=rng.randrange(1500))
            )
        )
    rng.shuffle(rows)
    return rows


def _generate_batch(rng: random.Random, history: list[dict]) -> list[dict]:
    existing_by_id = {row["id"]: row for row in history}
    rows = []
    for product_id in [*range(35), 100, 101, 200, 201, 202]:
        existing_row = existing_by_id.get(product_id, make_row(product_id, 1, None))
        edge_case_time = rng.choice(
            [TODAY + timedelta(days=31), TODAY, existing_row["loaded_at"], None]
        )
        new_row = _generate_row(
            rng,
            product_id,
            rng.choice([TODAY + timedelta(days=1, hours=6), edge_case_time]),
        )
        rows.append(existing_row if rng.random() < 0.2 else new_row)
    return [
        *rows,
        make_row(203, "99999999.99", TODAY, category="clocks"),
        make_row(204, "0.01", TODAY, category="bikes"),
    ]


def _requests(rng: random.Random, history: list[dict]) -> list[tuple]:
    requests = [
        (product_id, TODAY)
        for product_id in (None, 999, 100, 101, 103, *[_SKEWED_PRODUCT_ID] * 60)
    ]
    requests.append((1, datetime(2000, 1, 1)))
    for row in rng.sample(history, 150):
        timestamp = rng.choice([row["_synched"], row["loaded_at"] or TODAY])
        requests.append(
            (
                row["id"],
                timestamp
                + timedelta(
                    seconds=rng.choice([0, 0, -0.000001, 86400 * 30, 86400 * 31])
                ),
            )
        )
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def _record(rng: random.Random, edge_case_rate: float) -> str:
    fields = {
        "id": str(rng.randrange(60)),
        "title": '"plain"',
        "price": f"{rng.uniform(5, 60):.2f}",
    }
    for name in _VALID_JSON_VALUES:
        if rng.random() < edge_case_rate:
            fields[name] = rng.choice(
                _weighted_choice(
                    rng,
                    (6, _VALID_JSON_VALUES[name]),
                    (2, _INVALID_JSON_VALUES[name]),
                    (1, [None]),
                )
            )
    colon = rng.choice([":", " :\n"])
    members = [f'"{name}"{colon}{value}' for name, value in fields.items() if value]
    if rng.random() < edge_case_rate:
        members.insert(rng.randint(0, len(members)), rng.choice(_EXTRA_JSON_FIELDS))
    return "{" + ",".join(members) + "}"


def _generate_fetch_time(rng: random.Random) -> datetime:
    dst_start = datetime(2025, 3, 9, 2)
    return rng.choice([TODAY, dst_start]) + timedelta(
        seconds=rng.choice([0, 1800.999999, 86400 * 3.1])
    )


def _generate_json_lines(rng: random.Random) -> list[tuple]:
    payloads = [
        *_MALFORMED_JSON,
        *_NON_OBJECT_JSON,
        f" {_VALID_RECORD}\r\n",
        "{}",
        *(_record(rng, 0.3) for _ in range(900)),
    ]
    # Generate a few large batches, each containing duplicate ids, and many small ones.
    batch_ids = [rng.randrange(rng.choice([8, 200])) for _ in payloads]
    return [
        (i, batch_ids[i], _generate_fetch_time(rng), payload)
        for i, payload in enumerate(payloads)
    ]


def _generate_responses(rng: random.Random) -> list[tuple]:
    invalid_arrays = (
        _VALID_RECORD,
        f"[{_VALID_RECORD}] x",
        f"[{_VALID_RECORD}],[1]",
        f"[{_VALID_RECORD},]",
    )
    responses = [
        (200, body) for body in (*_MALFORMED_JSON, *_NON_OBJECT_JSON, *invalid_arrays)
    ]
    responses += [
        (status, f"[{_VALID_RECORD}]") for status in (None, 206, 500, 200, 200)
    ]
    for _ in range(200):
        size, comma = rng.randint(1, 6), rng.choice([",", " ,\n  "])
        elements = (
            _record(rng, 0.1) if rng.random() < 0.9 else rng.choice(_NON_OBJECT_JSON)
            for _ in range(size)
        )
        responses.append((200, f" [{comma.join(elements)}\n]"))
    return [
        (response_id, _generate_fetch_time(rng), *response)
        for response_id, response in enumerate(responses)
    ]


def _generate_csv_line(rng: random.Random) -> str:
    def format_field(text: str) -> str:
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set('",\n') or rng.random() < 0.2
            else text
        )

    fields = [
        str(rng.randrange(80)),
        "plain",
        "9.99",
        *rng.choices(_TEXTS, k=3),
        "4.5",
        "12",
        "2025-04-01 06:00:00",
    ]
    for i, data_type in enumerate(BATCH.values()):
        if rng.random() < 0.08:
            fields[i] = rng.choice(
                {"string": _TEXTS, "timestamp_ntz": _CSV_TIMES}.get(
                    data_type, _CSV_NUMBERS
                )
            )
    return ",".join(
        map(
            format_field,
            _weighted_choice(rng, (48, fields), (1, fields[:5]), (1, [*fields, ""])),
        )
    )


def _generate_csv_files(rng: random.Random) -> list[tuple]:
    long_title = 'a,""\n' * 8000
    bodies = [
        "\n",
        '""\n',
        " \n",
        '1,a,2,,,,,,"',
        '1,5" nail,2,"a"b"c,,,,,\n2,b,3,,,,,,',
        f'1,"{long_title}",2,,,,,,',
    ]
    contents = [
        None,
        "",
        "\n\n",
        HEADER,
        f"\n{HEADER}\n",
        *(f"{HEADER}\n{body}" for body in bodies),
    ]
    for _ in range(400):
        header = _weighted_choice(
            rng, (4, HEADER), (1, "ID,Name,Cost"), (1, 'price,"id",id,"x\ny",title')
        )
        newline = rng.choice(["\n", "\r\n"])
        content = newline.join(
            [header, *(_generate_csv_line(rng) for _ in range(rng.randint(1, 4)))]
        ) + newline * rng.randrange(3)
        contents.append(
            content[: rng.randrange(len(content))].rstrip("\r")
            if rng.random() < 0.1
            else content
        )
    contents.append(contents[-1])
    return [
        (file_id, TODAY + timedelta(hours=rng.randrange(3)), content)
        for file_id, content in enumerate(contents)
    ]
