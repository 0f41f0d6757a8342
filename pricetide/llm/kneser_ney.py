"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998) of each language's UTF-8 bytes.

Spark counts every n-gram in the corpus, without pruning. A byte-level model needs no tokenizer and has no
out-of-vocabulary tokens, and a document cannot deflate its own score as it can in a word model trained on it.

N-grams are encoded as little-endian integers. The model maps the 64-bit hash of a language and an n-gram to that
n-gram's discounted probability, and the hash of a context to its backoff weight.

Texts are scored without being shuffled. The most frequent entries are broadcast, and only n-grams that need other
entries are joined with the full model, which stays distributed regardless of its size.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.batches import (
    to_list_array,
    materialize_in_small_batches,
    map_batches,
    map_texts,
    sizes_to_offsets,
    chunk_batches,
    get_string_buffers,
    run_start_mask,
)
from pricetide.llm.words import SPARK_SEED, byte_windows, xxhash64
from pricetide.operators.skew import Lookup, salted_join
from pricetide.session import materialized

ORDER = 5
# At 12 bytes per entry, this caps the broadcast at 96 MB.
BROADCAST_ENTRIES = 8_000_000
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_SHARD_ENTRIES = 1 << 12
_STEP = 2 << 20
_START = 0xFF
_TEXT_BITS = 24
_CONTEXT = 1 << 48
# Fixed-point units per bit. Costs are rounded to whole units so that sums do not depend on summation order.
_COST_UNITS = 1 << 20
_TIERS_PER_DOUBLING = 8


class KneserNeyModel(NamedTuple):
    """A trained model. `shards` has one row per hash range: the `shard` id, sorted `hashes`, `values` and `tiers`.

    An entry's tier is its corpus frequency, bucketed on a log scale.
    """

    shards: DataFrame
    order: int


class ExtraMetrics(NamedTuple):
    """Additional integer metrics to compute for each text during the scoring pass."""

    names: Sequence[str]
    compute: Callable[[pa.RecordBatch], Sequence]


def language_key(lang: Column | str) -> Column:
    """Build the `language` key column used by `train` and `score`. Null is treated as a separate language."""
    return F.xxhash64(lang).alias("language")


def train(texts: DataFrame, order: int = ORDER) -> KneserNeyModel:
    """Train a byte-level model of order 1 to 5 on rows of `language` and non-null `text`."""
    if not 1 <= order <= 5:
        raise ValueError("The order must be from 1 to 5.")
    counts = _adjusted_counts(texts, order)
    count, total = F.col("count"), F.col("total")
    discount = F.get("discounts", F.least(count, F.lit(3)).cast("int") - 1)
    # A context has at most 256 continuations, which bounds the size of each window partition.
    context_window = Window.partitionBy("language", "n", "context")
    context_stats = counts.withColumn(
        "context", F.expr("gram & (shiftleft(1L, 8 * (n - 1)) - 1)")
    ).withColumns(
        {
            "total": F.sum(count).over(context_window),
            "context_uses": F.sum("uses").over(context_window),
            "is_first": F.col("gram") == F.min("gram").over(context_window),
        }
    )
    # Join the discounts after the window to avoid shuffling them with every n-gram.
    weights = (
        Lookup.of(_estimate_discounts(counts))
        .join(context_stats, ["language", "n"], "inner")
        .withColumns(
            {
                "share": (count - discount) / total,
                "backoff": F.sum(discount).over(context_window) / total,
            }
        )
    )

    def build_entry(code: Column, value_col: str, frequency_col: str) -> Column:
        tier = (
            (F.log2(frequency_col) * _TIERS_PER_DOUBLING).cast("smallint").alias("tier")
        )
        return F.struct(
            _hash_ngram(code, F.col("n")).alias("hash"),
            F.col(value_col).cast("float").alias("value"),
            tier,
        )

    ngram_entry = build_entry(F.col("gram"), "share", "uses")
    context_entry = build_entry(F.col("context") + _CONTEXT, "backoff", "context_uses")
    entries = weights.select(
        F.explode(
            F.when(F.col("is_first"), F.array(ngram_entry, context_entry)).otherwise(
                F.array(ngram_entry)
            )
        )
    )
    shard_bits = max((counts.count() // _SHARD_ENTRIES).bit_length(), 10)
    shards = (
        entries.select(F.shiftright("col.hash", 64 - shard_bits).alias("shard"), "col")
        .repartition("shard")
        .groupBy("shard")
        .agg(F.sort_array(F.collect_list("col")).alias("entries"))
        .selectExpr(
            "shard",
            "entries.hash AS hashes",
            "entries.value AS values",
            "entries.tier AS tiers",
        )
    )
    return KneserNeyModel(materialized(shards), order)


def score(
    texts: DataFrame,
    model: KneserNeyModel,
    extra_metrics: ExtraMetrics = ExtraMetrics((), lambda batch: ()),
) -> DataFrame:
    """Replace each row's non-null `text` with `bits`, its negative log2 likelihood under the model for its `language`.

    Texts are read once and never shuffled, and the result is materialized to the shared directory. Scores do not
    depend on how much of the model fits within `BROADCAST_ENTRIES`.
    """
    order = model.order
    min_tier = _lowest_broadcast_tier(model)
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        _collect_model_arrays(model, min_tier)
    )

    def score_batch(batch: pa.RecordBatch) -> Sequence:
        return *_lookup_ngram_costs(
            batch, order, *broadcast_model.value, is_whole=not min_tier
        ), *extra_metrics.compute(batch)

    output_fields = [
        "_cost bigint",
        "_rare array<struct<gram:bigint,uses:bigint>>",
        *(f"{name} bigint" for name in extra_metrics.names),
    ]
    partial_scores = map_texts(texts, ", ".join(output_fields), score_batch, _STEP)
    scored = materialize_in_small_batches(
        partial_scores.withColumn("_row", F.monotonically_increasing_id())
    )
    broadcast_model.destroy()
    if min_tier:
        rare_ngrams = scored.select("_row", "language", F.inline("_rare"))
        ngram_counts = materialized(
            rare_ngrams.groupBy("language", "gram").agg(F.count("*").alias("_weight"))
        )
        ngram_costs = salted_join(
            rare_ngrams,
            _join_ngram_costs(ngram_counts, model),
            ["language", "gram"],
            weights=ngram_counts,
        )
        remaining_costs = ngram_costs.groupBy("_row").agg(
            F.sum(F.col("cost") * F.col("uses")).alias("_rest")
        )
        total_cost = F.col("_cost") + F.coalesce("_rest", F.lit(0))
        scored = materialized(
            scored.drop("_rare")
            .join(remaining_costs, "_row", "left")
            .withColumn("_cost", total_cost)
        )
    return scored.withColumn("bits", F.col("_cost") / _COST_UNITS).drop(
        "_cost", "_rare", "_row", "_rest"
    )


def _lowest_broadcast_tier(model: KneserNeyModel) -> int:
    """Return the lowest tier with at most `BROADCAST_ENTRIES` entries at or above it, or 0 if the full model fits."""
    tier_sizes = (
        model.shards.select(F.explode("tiers").alias("tier"))
        .groupBy("tier")
        .count()
        .collect()
    )
    remaining_capacity = BROADCAST_ENTRIES
    for tier, size in sorted(tier_sizes, reverse=True):
        remaining_capacity -= size
        if remaining_capacity < 0:
            return tier + 1
    return 0


def _collect_model_arrays(model: KneserNeyModel, min_tier: int) -> list[np.ndarray]:
    """Collect the sorted hashes and the values of all entries at or above `min_tier` to the driver.

    Shards are already sorted and only need concatenating. Columns are collected separately, so only one is ever
    duplicated in memory.
    """

    def collect_column(col_name: str, dtype: type) -> np.ndarray:
        filtered = F.filter(col_name, lambda _, i: F.col("tiers")[i] >= min_tier).alias(
            col_name
        )
        shard_ids, arrays = (
            model.shards.select("shard", filtered)
            .filter(F.size(col_name) > 0)
            .toArrow()
            .columns
        )
        return np.concatenate(
            [
                np.empty(0, dtype),
                *(arrays[i].values for i in np.argsort(shard_ids.to_numpy())),
            ]
        )

    return [collect_column("hashes", np.int64), collect_column("values", np.float32)]


def _hash_ngram(code: Column, n: Column) -> Column:
    """Hash an n-gram, or a context flagged with `_CONTEXT`, into its model key for the row's `language`."""
    return F.xxhash64("language", code + F.shiftleft(n.cast("bigint"), 40))


def _join_ngram_costs(ngrams: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Compute the `cost` of each distinct `language` and `gram` by joining with the full model."""

    def register_lookup(code: Column, n: int, default: float) -> Column:
        keys.append(_hash_ngram(code, F.lit(n)))
        matched_value = F.max(F.when(F.col("place") == len(keys) - 1, F.col("value")))
        return F.coalesce(matched_value.cast("double"), F.lit(default))

    keys, probability = [], F.lit(1 / 256)
    for n in range(1, model.order + 1):
        suffix = F.shiftright("gram", 8 * (model.order - n))
        context = suffix.bitwiseAND((1 << 8 * (n - 1)) - 1) + _CONTEXT
        probability = (
            register_lookup(suffix, n, 0.0)
            + register_lookup(context, n, 1.0) * probability
        )
    lookup_keys = ngrams.select(
        "language", "gram", F.posexplode(F.array(*keys)).alias("place", "hash")
    )
    entries = model.shards.select(F.inline(F.arrays_zip("hashes", "values"))).toDF(
        "hash", "value"
    )
    cost = F.rint(-F.log2(probability) * _COST_UNITS).cast("bigint").alias("cost")
    return (
        salted_join(lookup_keys, entries, ["hash"], "left")
        .groupBy("language", "gram")
        .agg(cost)
    )


def _adjusted_counts(texts: DataFrame, order: int) -> DataFrame:
    """Compute each `gram`'s `count`: the raw count at the highest order, the continuation count at each lower `n`.

    A continuation count is the number of distinct preceding bytes. `uses` is the raw count at every order. Each order
    is materialized to the shared directory, and the next lower order is aggregated from it.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in chunk_batches(batches, _STEP):
            for language, ngrams, _, _ in _iter_sorted_ngrams(batch, order):
                starts = np.flatnonzero(run_start_mask(ngrams))
                yield np.full(len(starts), language), ngrams[starts].view(
                    np.int64
                ), np.diff(starts, append=len(ngrams))

    partial_counts = map_batches(
        texts.select("language", "text"),
        "language bigint, gram bigint, count bigint",
        count_ngrams,
    )
    highest_order_counts = materialize_in_small_batches(
        partial_counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))
    )
    counts_by_order = [highest_order_counts.withColumn("uses", F.col("count"))]
    for _ in range(order - 1):
        by_suffix = counts_by_order[-1].groupBy(
            "language", F.shiftright("gram", 8).alias("gram")
        )
        counts_by_order.append(
            materialized(
                by_suffix.agg(F.count("*").alias("count"), F.sum("uses").alias("uses"))
            )
        )
    return reduce(
        DataFrame.union,
        (
            counts.withColumn("n", F.lit(order - i))
            for i, counts in enumerate(counts_by_order)
        ),
    )


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the three `discounts` per language and order from the numbers of n-grams with counts 1 to 4."""
    count_of_counts = {k: F.count_if(F.col("count") == k) for k in range(1, 5)}
    scale = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )

    def estimate_discount(k: int, fallback: float) -> Column:
        estimate = k - (k + 1) * scale * F.try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        return F.when((estimate > 0) & (estimate < k), estimate).otherwise(fallback)

    discounts = F.array(
        *(
            estimate_discount(k, fallback)
            for k, fallback in enumerate(FALLBACK_DISCOUNTS, 1)
        )
    )
    return counts.groupBy("language", "n").agg(discounts.alias("discounts"))


def _iter_sorted_ngrams(
    batch: pa.RecordBatch, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded chunks of (language, sorted n-grams, row indices, text indices), with one n-gram per text byte.
    Row indices locate the language's texts in the batch, and text indices map each n-gram to one of those rows.
    """
    languages = batch["language"].to_numpy()
    texts = batch["text"].cast(pa.binary())
    for language in np.unique(languages).tolist():
        row_indices = np.flatnonzero(languages == language)
        data, offsets = get_string_buffers(
            pc.binary_join_element_wise(
                bytes([_START]) * 7, texts.take(row_indices), b""
            )
        )
        for start in range(0, len(data) - 7, _STEP):
            windows = byte_windows(data)[start : start + _STEP]
            sizes = np.diff(np.clip(offsets, start, start + len(windows)))
            packed = windows >> 64 - 8 * order
            packed <<= _TEXT_BITS
            packed |= np.repeat(np.arange(len(row_indices), dtype=np.uint32), sizes)
            packed.sort()
            # Drop the windows that end in a text's leading padding, which sort last.
            packed = packed[
                : np.searchsorted(
                    packed, np.uint64(_START << 8 * (order - 1) + _TEXT_BITS)
                )
            ]
            text_indices = packed.astype(np.uint32) & (1 << _TEXT_BITS) - 1
            packed >>= _TEXT_BITS
            yield language, packed, row_indices, text_indices


def _iter_ngram_orders(
    language: int, ngrams: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each order from 1 up, yield each n-gram's index into the distinct suffixes, the hashes of those suffixes
    and the hashes of their contexts. `ngrams` must be sorted."""
    seed = xxhash64(np.array([language]).view(np.uint64), SPARK_SEED)
    for n in range(1, order + 1):
        suffixes = ngrams >> 8 * (order - n)
        is_run_start = run_start_mask(suffixes)
        codes = (
            suffixes[is_run_start],
            suffixes[is_run_start] & (1 << 8 * (n - 1)) - 1 | _CONTEXT,
        )
        yield np.cumsum(is_run_start) - 1, *(
            xxhash64(code | n << 40, seed).view(np.int64) for code in codes
        )


def _lookup_ngram_costs(
    batch: pa.RecordBatch,
    order: int,
    hashes: np.ndarray,
    values: np.ndarray,
    is_whole: bool,
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's cost for the n-grams resolved from the arrays, and its unresolved n-grams with their counts.

    If the arrays hold the full model (`is_whole`), a missing key is unseen. Otherwise its n-gram stays unresolved.
    """

    def lookup_values(keys: np.ndarray, unseen_value: float) -> np.ndarray:
        default = unseen_value if is_whole else np.nan
        result = np.full(len(keys), default)
        if len(hashes):
            sort_order = np.argsort(keys)
            indices = np.minimum(
                np.searchsorted(hashes, keys[sort_order]), len(hashes) - 1
            )
            result[sort_order] = np.where(
                hashes[indices] == keys[sort_order], values[indices], default
            )
        return result

    costs = np.zeros(batch.num_rows)
    unresolved = [np.empty(0, np.int64)]
    for language, ngrams, row_indices, text_indices in _iter_sorted_ngrams(
        batch, order
    ):
        starts = np.flatnonzero(run_start_mask(ngrams))
        probability = np.full(len(starts), 1 / 256)
        counts = np.diff(starts, append=len(ngrams))
        for suffix_indices, suffix_hashes, context_hashes in _iter_ngram_orders(
            language, ngrams[starts], order
        ):
            probability = (
                lookup_values(suffix_hashes, 0.0)[suffix_indices]
                + lookup_values(context_hashes, 1.0)[suffix_indices] * probability
            )
        if (is_unresolved := np.isnan(probability)).any():
            positions = np.flatnonzero(np.repeat(is_unresolved, counts))
            unresolved.append(
                row_indices[text_indices[positions]] << 8 * order
                | ngrams[positions].view(np.int64)
            )
            probability[is_unresolved] = 1
        costs[row_indices] += np.bincount(
            text_indices,
            np.repeat(np.rint(-np.log2(probability) * _COST_UNITS), counts),
            len(row_indices),
        )
    pairs, counts = np.unique(np.concatenate(unresolved), return_counts=True)
    text_indices, ngrams = np.divmod(pairs, 1 << 8 * order)
    rare_ngrams = pa.StructArray.from_arrays([ngrams, counts], ["gram", "uses"])
    return costs.astype(np.int64), to_list_array(
        rare_ngrams,
        sizes_to_offsets(np.bincount(text_indices, minlength=batch.num_rows)),
    )
