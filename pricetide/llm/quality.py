"""Filter out documents that are too short, too repetitive, or perplexity outliers for their language.

Perplexity comes from an n-gram model trained on the corpus itself. Since the model also learns the corpus's noise,
bits are normalised by alphanumeric bytes: markup adds bits but no content. Text above a language's upper bound tends
to be gibberish, markup or in another language; text below the lower bound is too predictable.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm import kneser_ney, near_duplicates
from pricetide.llm.documents import (
    doc_id,
    deduplicate_by_key_ordered,
    row_key,
    sanitize_text,
    exclude_by_key,
)
from pricetide.llm.words import WHITESPACE, Hashes, hash_words, rolling_hash
from pricetide.operators.skew import Lookup

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
_NON_WORD_BYTES = WHITESPACE + bytes(range(0x80, 0xC0))
_NON_CONTENT_BYTES = bytes(range(0x21)) + string.punctuation.encode()
_REPEAT_NGRAM_SIZE = 3
_BINS_PER_BIT = 1000
# No natural language reaches this many bits per byte. Higher rates are clamped to bound the histogram size.
_MAX_BITS_PER_BYTE = 64
# Converts a median absolute deviation to a standard deviation, assuming a normal distribution.
_MAD_TO_STDDEV = 1.4826
# Misses are cheap: a missed pair is only counted twice, and members of a large cluster have many chances to match.
_NEAR_DUPLICATE_CONFIG = near_duplicates.NearDuplicateConfig(miss_rate=1e-3)


class QualityThresholds(NamedTuple):
    """Thresholds a document must meet to pass the quality filter.

    A language's bounds lie `deviations` robust standard deviations either side of its median bits per byte, with
    minimum margins of `least_below` and `least_above` as fractions of that median. The lower margin is wider because
    good text has lower perplexity when other documents quote or nearly duplicate it.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    deviations: float = 4.0
    least_below: float = 0.22
    least_above: float = 0.12
    order: int = kneser_ney.ORDER


def assess_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return each document's `doc_id`, `COUNT_COLUMNS`, `base_failed`, `kept`, `perplexity` and language bounds.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_dup_lines` the non-blank lines that
    duplicate an earlier line, and `n_repeat_words` the words covered by a trigram that repeats within the text.
    A document is kept if it meets the word count and repetition thresholds and `lower_perplexity <= perplexity <=
    upper_perplexity`. The model and bounds are fitted on full texts. Exact duplicates count once and share a result.
    A near-duplicate cluster also counts once, via its most central member, but each member is scored on its own text.

    Returns one row per input row, including null and duplicate ids. Null text is treated as empty. Text without
    content has null perplexity and is not kept. A null `lang` is a separate language. Other columns are ignored.
    """
    return _compute_quality_metrics(docs, thresholds).drop("row_key")


def drop_low_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows that `assess_quality` marks as `kept`, with all columns unchanged."""
    return exclude_by_key(
        docs,
        row_key("lang"),
        _compute_quality_metrics(docs, thresholds).filter(~F.col("kept")),
    )


def _compute_quality_metrics(
    docs: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    content_hash = F.xxhash64("lang", "text").alias("content")
    texts = docs.select(
        doc_id(),
        row_key("lang"),
        content_hash,
        kneser_ney.language_key("lang"),
        sanitize_text(),
    )
    duplicates = Lookup.of(
        near_duplicates.find_likely_duplicates(
            texts, "content", "language", _NEAR_DUPLICATE_CONFIG
        )
    )
    training_df = duplicates.join(
        texts.select("content", "doc_id", "language", "text"), ["content"], "left_anti"
    )
    model = kneser_ney.train(
        deduplicate_by_key_ordered(training_df, "content", "doc_id"), thresholds.order
    )
    scored_df = kneser_ney.score(
        texts,
        model,
        kneser_ney.ExtraMetrics(
            (*COUNT_COLUMNS, "content_bytes"), _compute_text_counts
        ),
    )
    bits_per_byte = F.try_divide("bits", "content_bytes")
    scored_df = scored_df.withColumn(
        "rate",
        F.when(bits_per_byte > _MAX_BITS_PER_BYTE, _MAX_BITS_PER_BYTE).otherwise(
            bits_per_byte
        ),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    in_bounds = F.coalesce(
        F.col("rate").between(F.col("lower"), F.col("upper")), F.lit(False)
    )
    return (
        Lookup.of(
            _compute_language_bounds(
                duplicates.join(scored_df, ["content"], "left_anti"), thresholds
            )
        )
        .join(scored_df, ["language"])
        .select(
            "doc_id",
            *COUNT_COLUMNS,
            base_failed.alias("base_failed"),
            (~base_failed & in_bounds).alias("kept"),
            F.pow(2, "rate").alias("perplexity"),
            F.pow(2, "lower").alias("lower_perplexity"),
            F.pow(2, "upper").alias("upper_perplexity"),
            "row_key",
        )
    )


def _compute_language_bounds(
    scored_df: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Compute `lower` and `upper` bits-per-byte bounds per language, using medians from a bounded-size histogram."""
    histogram = (
        scored_df.filter(F.col("rate").isNotNull())
        .select(
            "language",
            "content",
            (F.round(F.col("rate") * _BINS_PER_BIT) / _BINS_PER_BIT).alias("rate"),
        )
        .distinct()
        .groupBy("language", "rate")
        .count()
        .withColumn(
            "median",
            F.percentile("rate", 0.5, F.col("count")).over(
                Window.partitionBy("language")
            ),
        )
    )
    median = F.col("median")
    margin = (
        thresholds.deviations
        * _MAD_TO_STDDEV
        * F.percentile(F.abs(F.col("rate") - median), 0.5, F.col("count"))
    )
    return histogram.groupBy("language", "median").agg(
        (median - F.greatest(margin, thresholds.least_below * median)).alias("lower"),
        (median + F.greatest(margin, thresholds.least_above * median)).alias("upper"),
    )


def _compute_text_counts(piece: pa.RecordBatch) -> Sequence:
    """Compute the `COUNT_COLUMNS` and the number of content bytes for each text."""
    texts = piece["text"].cast(pa.binary()).to_pylist()
    words = hash_words(piece["text"])
    nonblank_lines = (
        [line for line in text.split(b"\n") if line.strip(WHITESPACE)] for text in texts
    )
    return (
        words.sizes(),
        [len(text.translate(None, _NON_WORD_BYTES)) for text in texts],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        [len(lines) - len({*lines}) for lines in nonblank_lines],
        _count_repeated_words(words),
        [len(text.translate(None, _NON_CONTENT_BYTES)) for text in texts],
    )


def _count_repeated_words(words: Hashes) -> np.ndarray:
    text_indices = np.repeat(np.arange(len(words.sizes())), words.sizes())
    ngram_hashes = rolling_hash(
        words.values ^ text_indices.view(np.uint64), _REPEAT_NGRAM_SIZE
    )
    # Word hashes are salted with the text index, so n-grams only match within a text, never across a text boundary.
    order = np.argsort(ngram_hashes)
    duplicate_positions = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    is_repeated = np.zeros(len(text_indices), bool)
    for offset in range(_REPEAT_NGRAM_SIZE):
        is_repeated[order[duplicate_positions] + offset] = is_repeated[
            order[duplicate_positions + 1] + offset
        ] = True
    return np.bincount(text_indices[is_repeated], minlength=len(words.sizes()))
