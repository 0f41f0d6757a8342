"""Synthetic training data for teams without labels: PII values and hard negatives inserted into corpus passages."""

import random
import re
import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.batches import map_batches
from pricetide.llm.documents import top_k_prefilter, sanitize_text
from pricetide.llm.pii_candidates import (
    CARD,
    CONTEXT_KEYWORDS,
    EMAIL,
    NON_PII_KEYWORDS,
    IP,
    KINDS,
    PHONE,
    PREFILTER_PATTERN,
    passes_luhn,
)

LABELLED_SCHEMA = "text string, spans array<struct<kind:string,start:int,end:int>>"

# Uppercase letters are placeholders for random values: D a digit, N a digit from 1 to 9, B a number up to 255, H up to
# four hex digits, W a word, U an accented word, T a top-level domain, Y a year and M a month or day.
PII_TEMPLATES = {
    EMAIL: (
        *(
            "W@W.T",
            "W.WDD@W.W.T",
            "U@W.T",
            "W.U@U.T",
            "W @ W.T",
            "W [at] W [dot] T",
            "W.W(at)W.T",
            "W[at]W[dot]T",
        ),
        *("W at W dot T", "W dot W at W dot T", "WD (at) W (dot) T"),
    ),
    IP: (
        "B.B.B.B",
        "B[.]B[.]B[.]B",
        "B.B.B[.]B",
        "2DDD:H:H:H:H:H:H:H",
        "2DDD:H:H::H",
        "fe80::H:H:H:H",
    ),
    CARD: (
        *(
            "4DDDDDDDDDDDDDDD",
            "5DDDDDDDDDDDDDDD",
            "4DDD DDDD DDDD DDDD",
            "5DDD DDDD DDDD DDDD",
            "37DD DDDDDD DDDDD",
        ),
        *(
            "4DDD-DDDD-DDDD-DDDD",
            "6DDD-DDDD-DDDD-DDDD",
            "5DDD.DDDD.DDDD.DDDD",
            "4DDD  DDDD  DDDD  DDDD",
        ),
    ),
    PHONE: (
        *(
            "+1 (NDD) NDD-DDDD",
            "+ND ND DDDD DDDD",
            "+NDNDDDDDDDD",
            "(NDD) NDD-DDDD",
            "NDD-NDD-DDDD",
            "NDD.NDD.DDDD",
        ),
        *(
            "1-800-NDD-DDDD",
            "0N DD DD DD DD",
            "0N.DD.DD.DD.DD",
            "0ND DDDD DDDD",
            "0NDD/NDDDDDD",
            "(0ND) NDDDDDDD",
        ),
    ),
}
# Ambiguous formats that count as phone numbers only after a context keyword.
PLAIN_NUMBER_TEMPLATES = ("NDDDDDDDDD", "0NDDDDDDDDD", "NDD DDD DDD", "NDD-DDDD")
HARD_NEGATIVE_TEMPLATES = (
    *PLAIN_NUMBER_TEMPLATES,
    *(
        "W@N.D.DD",
        "W @ N.DD",
        "U@Nx.png",
        "W @ W.js",
        "N.D.B.B.D",
        "1.3.6.1.D.B.D",
        "ND.D.NDD.9DD",
        "M:M:M",
        "W::W",
    ),
    *(
        "Y-M-M",
        "M.M.Y",
        "M/M/Y",
        "Y-M-M M:M:M",
        "Y-Y",
        "(Y) NDD-NDD",
        "N.DDD.DDD",
        "ND DDD DDD.DD",
        "ND.DDDDDD",
    ),
    *("978-D-DD-DDDDDD-D", "D-DDD-DDDDD-D", "NDDDD-DDDD", "NDD-DDDDDDD-DDDDDDD"),
    *("NDDDDDD", "NDDDDDDD", "NDDDDDDDDDDDD", "DDDDDDDDDDDDDDDDDDDDDD"),
    *(
        "B B B B B B B B",
        "N N N N N N N N N N N N N",
        "Y Y Y Y Y",
        "ND.D ND.D ND.D ND.D",
    ),
    *("HHDDDDDDDDDDDDaHH", "HaDDDDDDDDDDfH", "DDDDDDDDDaHHH", "HHHfDDDDDDDDDD"),
)
_CARD_SUFFIXES = ("", "", " M/DD", " DDD", " M Y")
_PASSAGE_CHARS = 200


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 12_000, max_passages: int = 1_000, seed: int = 0
) -> DataFrame:
    """Generate `LABELLED_SCHEMA` rows, each with one value inserted into one of up to `max_passages` sampled passages.

    Potential PII in the passages is blanked out first so that the labels are complete.
    """
    sample = (
        docs.select(
            F.left(sanitize_text(), F.lit(_PASSAGE_CHARS)).alias("text"),
            F.xxhash64("doc_id").alias("draw"),
        )
        .filter(top_k_prefilter("draw", 2 * max_passages, docs.count()))
        .orderBy("draw", "text")
        .limit(max_passages)
    )
    contexts = [
        re.sub(PREFILTER_PATTERN, " ", row.text).split(" ") for row in sample.collect()
    ] or [[]]

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            yield [
                *zip(
                    *(
                        _generate_example(random.Random(f"{seed}:{row_id}"), contexts)
                        for row_id in batch["id"].to_pylist()
                    )
                )
            ]

    return map_batches(
        docs.sparkSession.range(n_examples), LABELLED_SCHEMA, generate_batches
    )


def _generate_example(
    rng: random.Random, contexts: Sequence[Sequence[str]]
) -> tuple[str, list[tuple]]:
    kind = rng.choice([EMAIL, IP, CARD, PHONE, PHONE])
    is_pii = rng.random() < 0.45
    suffix = ""
    noise_rate = rng.choice([0, 0, 0.2, 0.6])
    keyword = rng.choice(
        [
            "",
            rng.choice(
                (CONTEXT_KEYWORDS[kind] if is_pii else NON_PII_KEYWORDS).split()
            ),
        ]
    )
    if is_pii:
        value = _fill_template(
            rng,
            rng.choice(
                PII_TEMPLATES[kind]
                + (PLAIN_NUMBER_TEMPLATES if kind == PHONE and keyword else ())
            ),
        )
    else:
        kind = CARD if rng.random() < 0.15 else None
        value = _fill_template(
            rng,
            rng.choice(
                (*PII_TEMPLATES[CARD], "D" * 16)
                if kind == CARD
                else HARD_NEGATIVE_TEMPLATES
            ),
        )
    if kind == CARD:
        digits = re.sub("[^0-9]", "", value)[:-1]
        value = value[:-1] + rng.choice(
            [
                check_digit
                for check_digit in string.digits
                if passes_luhn(digits + check_digit) == is_pii
            ]
        )
        suffix = _fill_template(rng, rng.choice(_CARD_SUFFIXES))
    # Numbers also appear near real PII, so add numeric noise to stop the model learning them as a negative signal.
    words = [
        str(rng.getrandbits(12)) + word if rng.random() < noise_rate else word
        for word in rng.choice(contexts)
    ]
    insert_at, (opening, closing) = rng.randint(0, len(words)), rng.choice(
        [("", "")] * 4 + [("", "."), ("", ","), '""']
    )
    keyword_prefix = keyword and keyword + rng.choice([": ", " ", " is ", ". "])
    prefix = (
        "".join(f"{word} " for word in words[:insert_at]) + keyword_prefix + opening
    )
    spans = [(KINDS[kind], len(prefix), len(prefix) + len(value))] if is_pii else []
    return f"{prefix}{value}{suffix}{closing} {' '.join(words[insert_at:])}", spans


def _fill_template(rng: random.Random, template: str) -> str:
    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))

    generators = {
        "D": lambda: rng.randint(0, 9),
        "N": lambda: rng.randint(1, 9),
        "B": lambda: rng.randint(0, 255),
        "H": lambda: f"{rng.getrandbits(16):x}",
        "W": random_word,
        "U": lambda: random_word()
        + rng.choice("éüñøå")
        + random_word()[: rng.randint(0, 3)],
        "T": lambda: rng.choice(["com", "org", "net", "de", "fr", "es", "info"]),
        "Y": lambda: rng.randint(1950, 2030),
        "M": lambda: f"{rng.randint(1, 12):02d}",
    }
    return "".join(
        str(generators[symbol]()) if symbol in generators else symbol
        for symbol in template
    )
