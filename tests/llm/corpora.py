"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}
SYLLABLES = {
    "en": "th er on an re he in ed ing ly",
    "de": "sch ei ung ke it ver zu pf ä ß",
    "fr": "eau oi é que ou ment ç aux è le",
}
# Intermediate and output column names that could collide with columns in a caller's table.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "_salt",
    "_weight",
    "count",
    "kept",
    "language",
    "n_tokens",
    "epoch",
    "leaf",
    "digest",
)


def generate_text(seed: object, n_words: int, lang: str = "en") -> str:
    """Generate random text in a synthetic language, giving shorter words higher weights."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[lang].split()
    vocabulary = [
        "".join(parts)
        for size in (1, 2, 3)
        for parts in product(syllables, repeat=size)
    ]
    return " ".join(
        rng.choices(
            vocabulary, [1 / (rank + 30) for rank in range(len(vocabulary))], k=n_words
        )
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with random tokens."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows(first_id: int = 900_000) -> list[tuple]:
    """Build rows covering nulls in each column, blank and very long text, unusual characters, and duplicate rows and ids."""
    texts = [
        None,
        None,
        "",
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "ONE",
        "É é 😀\xa0a\x00b \x85",
        "12 ++ 3",
    ]
    texts.append(generate_text("long", 400_000))
    return [
        *((first_id + i, text, "en", "a") for i, text in enumerate(texts)),
        (None, generate_text("no id", 80), "en", "a"),
        (None, generate_text("no id either", 80), "en", "b"),
        (first_id + 20, generate_text("no language", 80), None, "a"),
        (first_id + 21, generate_text("no source", 80), "en", None),
        *[(first_id + 22, generate_text("twice", 80), "en", "b")] * 2,
        *(
            (first_id + 23, generate_text(seed, 80), "en", "b")
            for seed in ("same id", "other text")
        ),
        (-5, generate_text("negative id", 80), "en", "b"),
        (None, None, None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame with `CONFLICTING_COLUMNS` added. Rows may omit trailing `DOCUMENTS_SCHEMA` columns."""
    return with_conflicting_columns(
        make_dataframe(spark, rows, DOCUMENTS_SCHEMA).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def to_document_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the tuples that `documents` produces for rows that supply every schema column."""
    return [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows]
