"""Detect training documents that contain benchmark items.

The items are the indexed collection, and every passage of every document is a query. An item's BM25 score is
normalized by the score of its own text, so a single threshold applies to all items. Retrieval ignores word order, so
each candidate is then verified by the n-gram overlap of its question and answer with the document.
"""

import string
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm import bm25
from pricetide.llm.batches import (
    to_list_array,
    materialize_in_small_batches,
    map_batches,
    sizes_to_offsets,
    chunk_batches,
    run_start_mask,
)
from pricetide.llm.documents import doc_id, row_key, sanitize_text, exclude_by_key
from pricetide.llm.words import Hashes, hash_words, rolling_hash
from pricetide.operators.skew import Lookup, salted_join
from pricetide.session import materialized

# Items are indexed in entries of up to this many words. Passages are twice as long and use this as their stride, so a
# copy of an entry always fits within one passage.
ENTRY_WORDS = 32
MATCH_SCHEMA = (
    "row_key string, doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double, "
    "leaked boolean"
)
_SEPARATORS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters + string.digits
)


class DecontaminationConfig(NamedTuple):
    """Matching settings. `threshold` is the minimum normalized BM25 score; `k1` and `b` are the usual BM25 parameters.

    The overlap of a part (question or answer) is the fraction of its words covered by n-grams of length `run_words`
    that also occur in the document. An item has leaked if every non-empty part reaches `min_overlap`, if a part of at
    least `long_part` words reaches `part_alone`, or if the document contains `long_run` consecutive words of the item.
    Items shorter than `min_words` words are ignored because they occur in ordinary text by chance.
    Each index holds about `index_words` words; larger benchmarks are sharded, which does not affect the result.
    """

    threshold: float = 0.5
    k1: float = 1.2
    b: float = 0.75
    run_words: int = 3
    min_overlap: float = 0.5
    part_alone: float = 0.8
    long_part: int = 13
    long_run: int = 13
    min_words: int = 5
    index_words: int = 1_000_000


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's `text`, returning `item_id`, `question` and `answer`.

    The question ends at the last question mark followed by more text, falling back to the first whitespace after the
    midpoint of the text.
    """
    text = F.col("text")
    midpoint = (F.length(text) / 2).cast("int")
    question_mark_pos = F.length(F.regexp_substr(text, F.lit(r"(?s)^.*\?(?=\s+\S)")))
    whitespace_pos = midpoint + F.length(
        F.regexp_extract(F.substr(text, midpoint + 1), r"^\S*", 0)
    )
    split_pos = F.coalesce(question_mark_pos, whitespace_pos)
    return benchmark.select(
        "item_id",
        F.left(text, split_pos).alias("question"),
        F.substr(text, split_pos + 1).alias("answer"),
    )


def find_matches(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one `MATCH_SCHEMA` row per document and retrieved `item_id`, with the maximum of each metric.

    `items` has an integer `item_id`, a `question` and an `answer`. Text is tokenized into lowercase alphanumeric
    words. A null question or answer is treated as empty and has a null overlap. Duplicate documents or items produce
    a single row.
    """
    items = materialized(
        _tokenize_items(items).filter(F.size("words") >= max(config.min_words, 1))
    )
    n_shards = -(
        -(items.agg(F.sum(F.size("words"))).first()[0] or 0) // config.index_words
    )
    if not n_shards:
        return docs.sparkSession.createDataFrame([], MATCH_SCHEMA)
    postings = materialized(_build_postings(items, config))
    texts = docs.select(row_key(), doc_id(), sanitize_text())
    shard_id = F.pmod(F.xxhash64("item"), n_shards)
    shard_matches = (
        _search_index(
            texts, items.filter(shard_id == i), postings.filter(shard_id == i), config
        )
        for i in range(n_shards)
    )
    max_metrics = (
        F.max(name).alias(name)
        for name in ("score", "question_overlap", "answer_overlap", "leaked")
    )
    return (
        reduce(DataFrame.union, shard_matches)
        .groupBy("row_key", "doc_id", "item_id")
        .agg(*max_metrics)
    )


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return each document's `doc_id`, a `contaminated` flag, the leaked `item_ids` and their maximum metrics.

    Returns one row per input row, even for null or duplicate ids. Texts are never truncated. Null or empty texts are
    not flagged, and nothing is flagged if `items` is empty. Other columns are ignored.
    """
    metric_cols = ("score", "question_overlap", "answer_overlap")
    leaks = Lookup.of(
        find_matches(docs, items, config)
        .filter("leaked")
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_list("item_id")).alias("item_ids"),
            *(F.max(name).alias(name) for name in metric_cols),
        )
    )
    return leaks.join(docs.select(doc_id(), row_key()), ["row_key"]).select(
        "doc_id",
        F.col("score").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        *metric_cols,
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, leaving all columns unchanged."""
    return exclude_by_key(
        docs, row_key(), find_matches(docs, items, config).filter("leaked")
    )


def _hash_normalized_words(texts: pa.Array) -> Hashes:
    cleaned_texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return hash_words(pc.utf8_lower(cleaned_texts), _SEPARATORS)


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Return each distinct item's `item_id`, surrogate key `item`, hashed `words` and question word count."""

    @F.arrow_udf("array<bigint>")
    def tokenize(texts: pa.Array) -> pa.Array:
        words = _hash_normalized_words(texts)
        return to_list_array(words.values.view(np.int64), words.offsets)

    token_cols = (
        tokenize(sanitize_text(name)).alias(name) for name in ("question", "answer")
    )
    return (
        items.select(F.col("item_id").cast("bigint"), *token_cols)
        .distinct()
        .select(
            "item_id",
            F.monotonically_increasing_id().alias("item"),
            F.concat("question", "answer").alias("words"),
            F.size("question").alias("question_words"),
        )
    )


def _build_postings(items: DataFrame, config: DecontaminationConfig) -> DataFrame:
    """Compute the normalized BM25 `impact` per `term`, `item` and `entry`, using benchmark-wide statistics."""
    n_words = F.size("words")
    # The last entry of a long item is shifted back to overlap the previous one, so all entries have the same length.
    starts = F.transform(
        F.sequence(F.lit(0), n_words - 1, F.lit(ENTRY_WORDS)),
        lambda start: F.greatest(F.least(start, n_words - ENTRY_WORDS), F.lit(0)),
    )
    entries = items.select(
        "item",
        F.posexplode(
            F.transform(starts, lambda start: F.slice("words", start + 1, ENTRY_WORDS))
        ),
    ).toDF("item", "entry", "terms")
    n_entries, mean_length = entries.agg(F.count("*"), F.avg(F.size("terms"))).first()
    term_counts = materialized(
        entries.select(
            "item",
            "entry",
            F.size("terms").alias("length"),
            F.explode("terms").alias("term"),
        )
        .groupBy("item", "entry", "length", "term")
        .count()
    )
    doc_freq, term_freq = F.count("*"), F.col("count")
    term_idf = term_counts.groupBy("term").agg(
        F.log1p((n_entries - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    )
    length_norm = config.k1 * (1 - config.b + config.b * F.col("length") / mean_length)
    weight = F.col("idf") * term_freq * (config.k1 + 1) / (term_freq + length_norm)
    impact = weight / F.sum(weight).over(Window.partitionBy("item", "entry"))
    return salted_join(term_counts, term_idf, ["term"]).select(
        "term", "item", "entry", impact.alias("impact")
    )


def _search_index(
    texts: DataFrame,
    items: DataFrame,
    postings: DataFrame,
    config: DecontaminationConfig,
) -> DataFrame:
    """Match all texts against one size-bounded index shard, which is broadcast for this pass only."""
    items, postings = items.toArrow().sort_by("item"), postings.toArrow()
    if not items.num_rows:
        return texts.sparkSession.createDataFrame([], MATCH_SCHEMA)
    term, item, entry, impact = (column.to_numpy() for column in postings.columns)
    entry_offsets = sizes_to_offsets(
        -(-pc.list_value_length(items["words"]).to_numpy() // ENTRY_WORDS)
    )
    entry_ids = entry_offsets[np.searchsorted(items["item"].to_numpy(), item)] + entry
    index_arrays = [*bm25.build_index(term.view(np.uint64), entry_ids, impact)]
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        (index_arrays, items, entry_offsets)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        index_arrays, items, entry_offsets = broadcast_index.value
        index = bm25.InvertedIndex(*index_arrays)
        for chunk in chunk_batches(batches):
            words = _hash_normalized_words(chunk["text"])
            passage_offsets, *queries = _extract_passage_terms(words, index)
            row_indices, results = [], []
            for passage_id, entry_id, score in bm25.retrieve(
                index, *queries, config.threshold
            ):
                row_idx = (
                    int(np.searchsorted(passage_offsets, passage_id, side="right")) - 1
                )
                item_idx = (
                    int(np.searchsorted(entry_offsets, entry_id, side="right")) - 1
                )
                item_words = items["words"][item_idx].values.to_numpy().view(np.uint64)
                passage_start = (passage_id - passage_offsets[row_idx]) * ENTRY_WORDS
                context_words = words.of(row_idx)[
                    max(passage_start - len(item_words), 0) : passage_start
                    + 2 * ENTRY_WORDS
                    + len(item_words)
                ]
                overlap_result = _verify_overlap(
                    *np.split(item_words, [items["question_words"][item_idx].as_py()]),
                    context_words,
                    config,
                )
                row_indices.append(row_idx)
                results.append(
                    (
                        items["item_id"][item_idx].as_py(),
                        round(score, 6),
                        *overlap_result,
                    )
                )
            if row_indices:
                yield chunk["row_key"].take(row_indices), chunk["doc_id"].take(
                    row_indices
                ), *zip(*results)

    matches = materialize_in_small_batches(
        map_batches(texts, MATCH_SCHEMA, search_partition)
    )
    broadcast_index.destroy()
    return matches


def _extract_passage_terms(
    words: Hashes, index: bm25.InvertedIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage offsets per text, each passage's distinct indexed terms, and the term offsets per passage."""
    passage_offsets = sizes_to_offsets(
        np.maximum((words.sizes() - 1) // ENTRY_WORDS, 1)
    )
    term_ids = pc.index_in(words.values, pa.array(index.terms)).fill_null(-1).to_numpy()
    positions = np.flatnonzero(term_ids >= 0)
    text_idx = np.repeat(
        np.arange(len(passage_offsets) - 1),
        np.diff(np.searchsorted(positions, words.offsets)),
    )
    later_passage = (
        passage_offsets[text_idx] + (positions - words.offsets[text_idx]) // ENTRY_WORDS
    )
    # Passages overlap: a word falls in the first half of one passage and the second half of the previous one.
    passage_ids = np.minimum(
        later_passage, passage_offsets[text_idx + 1] - 1
    ), np.maximum(later_passage - 1, passage_offsets[text_idx])
    packed_pairs = np.sort(
        np.concatenate(
            [passage_id << 32 | term_ids[positions] for passage_id in passage_ids]
        )
    )
    packed_pairs = packed_pairs[run_start_mask(packed_pairs)]
    return (
        passage_offsets,
        packed_pairs & 0xFFFFFFFF,
        np.searchsorted(packed_pairs, np.arange(passage_offsets[-1] + 1) << 32),
    )


def _verify_overlap(
    question: np.ndarray,
    answer: np.ndarray,
    context_words: np.ndarray,
    config: DecontaminationConfig,
) -> tuple:
    """Return the question and answer overlap with a document's `context_words`, and whether the item has leaked."""

    def compute_overlap(part: np.ndarray) -> float | None:
        if not (ngram_size := min(config.run_words, len(part))):
            return None
        context_ngrams = {*rolling_hash(context_words, ngram_size).tolist()}
        match_mask = [
            ngram in context_ngrams for ngram in rolling_hash(part, ngram_size).tolist()
        ]
        return np.count_nonzero(np.convolve(match_mask, np.ones(ngram_size))) / len(
            part
        )

    overlaps = compute_overlap(question), compute_overlap(answer)
    all_parts_match = all(
        overlap is None or overlap >= config.min_overlap for overlap in overlaps
    )
    long_part_matches = any(
        len(part) >= config.long_part and overlap >= config.part_alone
        for part, overlap in zip((question, answer), overlaps)
    )
    long_ngrams = rolling_hash(np.concatenate([question, answer]), config.long_run)
    return *overlaps, bool(
        all_parts_match
        or long_part_matches
        or np.isin(long_ngrams, rolling_hash(context_words, config.long_run)).any()
    )
