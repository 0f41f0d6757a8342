"""Compression-based language identification: a text compresses best with a dictionary built from its own language."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.batches import expand_runs, map_texts, get_string_buffers
from pricetide.llm.documents import top_k_prefilter, doc_id, sanitize_text
from pricetide.operators.skew import Lookup

UNDETERMINED = "und"
MIN_MARGIN = 0.02
MAX_LANGUAGES = 400
# Compress long texts in passages; otherwise they would match their own earlier content instead of the dictionary.
PASSAGE_BYTES = 4096
# Short matches provide most of the language signal, so the match search is tuned to find them.
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 4,
    "search_log": 2,
    "hash_log": 17,
    "window_log": 19,
}
# Zero padding appended to each passage. Without it, short passages are stored uncompressed with any dictionary.
_PADDING = bytes(48)
_EXCERPT_CHARS = 512


def learn_dictionaries(
    labelled_docs: DataFrame, sample_size: int = 320, dictionary_bytes: int = 1 << 17
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each non-null `lang` from a bounded sample of texts that contain a letter.

    Samples up to `sample_size` documents per language by hash and takes one excerpt from the middle of each. Raises
    `ValueError` if there are more than `MAX_LANGUAGES` labels.
    """
    texts = labelled_docs.select(
        F.xxhash64("doc_id", "text").alias("draw"),
        sanitize_text(),
        F.col("lang").cast("string"),
    )
    texts = texts.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    language_counts = Lookup.of(texts.groupBy("lang").count())
    if language_counts.size > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} language labels.")
    excerpt_offset = F.greatest(
        ((F.length("text") - _EXCERPT_CHARS) / 2).cast("int"), F.lit(0)
    )
    sampled = (
        language_counts.join(texts, ["lang"], "inner")
        .filter(top_k_prefilter("draw", 2 * sample_size + 20, F.col("count")))
        .select(
            "draw",
            "lang",
            F.substring("text", excerpt_offset + 1, _EXCERPT_CHARS).alias("excerpt"),
        )
        .select(
            F.row_number()
            .over(Window.partitionBy("lang").orderBy("draw"))
            .alias("place"),
            "lang",
            "excerpt",
        )
        .filter(F.col("place") <= sample_size)
    )
    excerpts_by_lang = defaultdict(dict)
    for _, lang, excerpt in sorted(sampled.collect()):
        excerpts_by_lang[lang].setdefault(excerpt.lower())
    return {
        lang: "".join(f" {text}" for text in texts).encode()[:dictionary_bytes]
        for lang, texts in excerpts_by_lang.items()
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return each document's `doc_id`, `nearest` language, confidence `margin` and predicted `language`.

    The prediction uses only the full, lowercased text. The margin, from 0 to 1, is the fraction of bytes saved over
    the second-best language, or over no dictionary if there is only one language. Below `min_margin` the prediction
    is rejected and `language` is "und". Ties are broken alphabetically and have margin 0. If the text is null or has
    no letters, or there are no dictionaries, both language columns are "und" and the margin is 0.

    Returns one row per input row, including rows with null or duplicate ids. Other columns are ignored.
    """
    languages = sorted(dictionaries)
    labels = np.array(languages or [UNDETERMINED], object)
    contents = [dictionaries[lang] for lang in languages] + [b""] * (2 - len(languages))
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(contents)

    def classify_batch(batch: pa.RecordBatch) -> Sequence:
        sizes = _compressed_sizes(batch["text"], broadcast_dictionaries.value)
        best_indices = sizes[: len(labels)].argmin(axis=0)
        text_indices = np.arange(batch.num_rows)
        best_sizes = sizes[best_indices, text_indices]
        sizes[best_indices, text_indices] = np.inf
        has_letter = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
            zero_copy_only=False
        )
        margin = (
            np.clip(1 - best_sizes / np.maximum(sizes.min(axis=0), 1), 0, 1)
            * has_letter
        )
        nearest = np.where(has_letter, labels[best_indices], UNDETERMINED)
        return nearest, margin, np.where(margin >= min_margin, nearest, UNDETERMINED)

    return map_texts(
        docs.select(doc_id(), sanitize_text()),
        "nearest string, margin double, language string",
        classify_batch,
    )


def _compressed_sizes(texts: pa.Array, dictionaries: Sequence[bytes]) -> np.ndarray:
    """Return a matrix of compressed sizes with one row per dictionary and one column per text."""
    data, offsets = get_string_buffers(pc.utf8_lower(texts))
    text_indices, passage_indices = expand_runs(-(-np.diff(offsets) // PASSAGE_BYTES))
    starts = offsets[text_indices] + passage_indices * PASSAGE_BYTES
    stops = np.minimum(starts + PASSAGE_BYTES, offsets[text_indices + 1])
    passages = [
        b"".join([b" ", data[start:stop], _PADDING])
        for start, stop in zip(starts, stops)
    ]
    parameters = zstandard.ZstdCompressionParameters(
        **_ZSTD_PARAMS, write_content_size=False
    )
    sizes = np.zeros((len(dictionaries), len(texts)))
    for row, content in zip(sizes, dictionaries):
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )
        row[:] = np.bincount(
            text_indices,
            [len(compressor.compress(passage)) for passage in passages],
            len(texts),
        )
    return sizes
