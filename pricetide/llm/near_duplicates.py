"""Group near-duplicate documents by min-max hashing, verifying every edge against the full shingle sets.

1. Documents with identical sets collapse into one node, so any number of exact duplicates costs one aggregation.
2. LSH banding assigns nodes to buckets. Each bucket's best-connected node is its pivot, and buckets with the same
   pivot are merged into one neighbourhood, which avoids shuffling a set once per band.
3. Each neighbourhood is partitioned into bounded-size tiles that all include the pivot. A task compares a tile's sets
   and returns a spanning forest instead of all pairs, so a large group of close duplicates takes linear work.
4. If a multi-tile neighbourhood is still disconnected, members outside the pivot's component are compared with all
   other members, tile by tile. Members with too many unique shingles to match anything are pruned first.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm import shingles
from pricetide.llm.batches import (
    to_list_array,
    materialize_in_small_batches,
    map_texts,
    sizes_to_offsets,
)
from pricetide.llm.components import connected_components
from pricetide.llm.documents import (
    doc_id,
    wrap_rows_with_key,
    deduplicate_by_key,
    row_key,
    sanitize_text,
    exclude_by_key,
)
from pricetide.llm.words import Hashes
from pricetide.operators.skew import Lookup, bloom_prefilter, salted_join
from pricetide.session import materialized


class NearDuplicateConfig(NamedTuple):
    """Deduplication settings. Sets of `words`-word shingles match at a Jaccard similarity of at least `percent`.

    The false negative rate is about `miss_rate` for pairs exactly at the threshold, and far lower above it.
    A tile holds about `tile_sets` sets or `tile_shingles` shingles; these two affect performance but not results.
    """

    percent: int = 80
    words: int = 5
    miss_rate: float = 1e-6
    tile_sets: int = 512
    tile_shingles: int = 1 << 20


def find_duplicate_groups(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` (its connected component's smallest id) and `kept`.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size becomes a
    single shingle. A null text, or one without words, has no shingles and matches nothing, not even its exact
    duplicates. Texts are never truncated.

    Returns one row per input row, with `kept` true where `doc_id` equals `component_id`. Rows that share an id are
    matched by text only. `component_id` is null only if the component has no non-null id. Other columns are ignored.
    """
    return _assign_groups(docs, config).select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep the row with the smallest id per `find_duplicate_groups` group, unchanged and only once if repeated."""
    groups = materialized(_assign_groups(docs, config).select("row_key", "first_key"))
    is_canonical = F.col("row_key") == F.col("first_key")
    canonical_rows = wrap_rows_with_key(
        exclude_by_key(docs, row_key(), groups.filter(~is_canonical)), row_key()
    )
    return deduplicate_by_key(
        canonical_rows, "row_key", groups.filter(is_canonical)
    ).select("row.*")


def find_likely_duplicates(
    texts: DataFrame,
    key_col: str,
    group_col: str,
    config: NearDuplicateConfig = NearDuplicateConfig(),
) -> DataFrame:
    """Return the `key_col` of each non-null `text` that shares a bucket with a better-connected one in its `group_col`.

    Equal keys must imply equal texts. The most central member of a near-duplicate cluster is not returned. Candidates
    are not verified, so the work is linear, and large clusters with similarity somewhat below `percent` are found too.
    """
    signatures = _compute_signatures(
        texts.select(F.col(key_col).alias("node"), group_col, "text"), config
    )
    buckets = F.transform(
        "buckets", lambda bucket: F.xxhash64(group_col, bucket)
    ).alias("buckets")
    nodes = materialize_in_small_batches(
        signatures.select("node", buckets).dropDuplicates(["node"])
    )
    return (
        _neighbourhoods(nodes)
        .filter(F.col("node") != F.col("pivot"))
        .select(F.col("node").alias(key_col))
        .distinct()
    )


def _assign_groups(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    texts = docs.select(doc_id(), row_key(), sanitize_text())
    signatures = materialize_in_small_batches(_compute_signatures(texts, config))
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    nodes = materialized(
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(
            F.min(sort_key).alias("first"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = materialized(_neighbourhoods(nodes, "n_shingles"))
    shingle_sets = materialize_in_small_batches(
        _recompute_shingles(
            texts, nodes.join(members.select("node").distinct(), "node"), config
        )
    )
    roots = _find_components(members, shingle_sets, config)

    connected_nodes = roots.union(roots.select("root", "root").distinct())
    duplicate_nodes = materialized(
        nodes.join(connected_nodes, "node", "left")
        .filter((F.col("copies") > 1) | F.col("root").isNotNull())
        .select("digest", "first", F.coalesce("root", "node").alias("root"))
    )
    canonical_by_root = Lookup.of(
        duplicate_nodes.groupBy("root").agg(F.min("first").alias("first"))
    )
    canonical_by_digest = Lookup.of(
        canonical_by_root.join(duplicate_nodes.drop("first"), ["root"]).drop("root")
    )
    canonical = F.coalesce("first", sort_key)
    return canonical_by_digest.join(signatures.drop("buckets"), ["digest"]).withColumns(
        {"component_id": canonical["doc_id"], "first_key": canonical["row_key"]}
    )


def _compute_signatures(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    num_bands = shingles.required_band_count(config.percent, config.miss_rate)

    def compute_batch_signatures(batch: pa.RecordBatch) -> Sequence:
        shingle_sets = shingles.shingle_sets(batch["text"], config.words)
        digests = [
            xxhash.xxh3_128_digest(shingle_sets.of(i)) for i in range(batch.num_rows)
        ]
        return (
            shingle_sets.sizes(),
            digests,
            _hashes_to_arrow(shingles.band_keys(shingle_sets, num_bands)),
        )

    return map_texts(
        texts,
        "n_shingles bigint, digest binary, buckets array<bigint>",
        compute_batch_signatures,
    )


def _recompute_shingles(
    texts: DataFrame, nodes: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Recompute the full `shingles` of each given node from one representative text."""
    node_lookup = Lookup.of(nodes.select("first.row_key", "node"))
    node_texts = (
        node_lookup.join(texts, ["row_key"], "inner")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return map_texts(
        node_texts,
        "shingles array<bigint>",
        lambda batch: [
            _hashes_to_arrow(shingles.shingle_sets(batch["text"], config.words))
        ],
    )


def _hashes_to_arrow(hashes: Hashes) -> pa.Array:
    return to_list_array(hashes.values.view(np.int64), hashes.offsets)


def _neighbourhoods(nodes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return rows of `pivot`, `node` and `passthrough_cols`. Any two nodes that share a bucket share a pivot."""
    node_buckets = nodes.select(
        "node", *passthrough_cols, F.explode("buckets").alias("bucket")
    )
    bucket_sizes = materialized(
        node_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    weights = bucket_sizes.toDF("bucket", "_weight")
    # Most buckets hold a single node. The Bloom filter drops these before the join's shuffle.
    candidates = bloom_prefilter(node_buckets, bucket_sizes, ["bucket"])
    collisions = materialized(
        salted_join(candidates, bucket_sizes, ["bucket"], weights=weights).withColumn(
            "reach", F.sum("count").over(Window.partitionBy("node"))
        )
    )
    pivots = collisions.groupBy("bucket").agg(
        F.max(F.struct("reach", "node"))["node"].alias("pivot")
    )
    return (
        salted_join(collisions, pivots, ["bucket"], weights=weights)
        .select("pivot", "node", *passthrough_cols)
        .distinct()
    )


def _find_components(
    members: DataFrame, shingle_sets: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return the component `root` of every connected `node`, excluding the roots themselves."""
    is_pivot = F.col("node") == F.col("pivot")
    partition_counts = (
        members.filter(~is_pivot).groupBy("pivot").agg(_parts(config).alias("parts"))
    )
    members = Lookup.of(partition_counts).join(members, ["pivot"], "inner")
    tile_ids = F.when(is_pivot, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
        F.array(_node_partition("parts"))
    )
    roots = connected_components(
        _find_verified_edges(
            members.withColumn("tile", F.explode(tile_ids)), shingle_sets, config
        )
    )
    multi_tile_members = members.filter(F.col("parts") > 1)
    if multi_tile_members.isEmpty():
        return roots
    remaining_edges = _find_verified_edges(
        _build_unlinked_member_tiles(multi_tile_members, roots, shingle_sets, config),
        shingle_sets,
        config,
    )
    return connected_components(roots.toDF("node", "other").union(remaining_edges))


def _parts(config: NearDuplicateConfig, condition: Column | None = None) -> Column:
    """Build an aggregate for the number of bounded-size partitions needed by the members matching `condition`."""
    tile_fraction = F.greatest(
        F.col("n_shingles") / config.tile_shingles, F.lit(1 / config.tile_sets)
    )
    is_included = F.lit(True) if condition is None else condition
    return F.ceil(
        F.sum(F.when(is_included, F.least(tile_fraction, F.lit(1))).otherwise(0))
    )


def _node_partition(num_partitions_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), num_partitions_col)


def _build_unlinked_member_tiles(
    members: DataFrame,
    roots: DataFrame,
    shingle_sets: DataFrame,
    config: NearDuplicateConfig,
) -> DataFrame:
    """Build tiles that pair each member outside its pivot's component with every other member that could match."""
    labelled_members = members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    unresolved_neighbourhoods = (
        labelled_members.groupBy("pivot")
        .agg(
            F.max(F.when(F.col("node") == F.col("pivot"), F.col("root"))).alias("main"),
            F.min("n_shingles").alias("smallest"),
            (F.min("root") < F.max("root")).alias("in_pieces"),
        )
        .filter("in_pieces")
    )
    unresolved_members = materialized(
        Lookup.of(unresolved_neighbourhoods).join(labelled_members, ["pivot"], "inner")
    )
    unique_shingle_counts = (
        unresolved_members.select("node")
        .distinct()
        .join(shingle_sets, "node")
        .select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
        .filter(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    # Jaccard upper bound: a member shares all its non-unique shingles with the smallest set the neighbourhood allows.
    max_intersection = F.col("n_shingles") - F.coalesce("own", F.lit(0))
    min_union = F.col("n_shingles") + F.greatest(
        F.col("smallest") - max_intersection, F.lit(0)
    )
    is_unlinked = F.col("root") != F.col("main")
    candidates = materialized(
        unresolved_members.join(unique_shingle_counts, "node", "left").filter(
            100 * max_intersection >= config.percent * min_union
        )
    )
    partition_counts = candidates.groupBy("pivot").agg(
        _parts(config, is_unlinked).alias("outer"),
        _parts(config, ~is_unlinked).alias("inner"),
    )
    # Unlinked partitions are numbered first and pair with every partition; the rest pair only with unlinked ones.
    partition_id = F.when(is_unlinked, _node_partition("outer")).otherwise(
        F.col("outer") + _node_partition("inner")
    )
    paired_partitions = F.sequence(
        F.lit(0), F.col("outer") + F.when(is_unlinked, F.col("inner")).otherwise(0) - 1
    )
    return (
        Lookup.of(partition_counts.filter(F.col("outer") > 0))
        .join(candidates, ["pivot"], "inner")
        .select(
            "pivot",
            "node",
            partition_id.alias("part"),
            F.explode(paired_partitions).alias("met"),
        )
        .withColumn(
            "tile", F.shiftleft(F.least("part", "met"), 32) + F.greatest("part", "met")
        )
    )


def _find_verified_edges(
    tiles: DataFrame, shingle_sets: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return (`node`, `other`) edges that form the same connected components as the verified matches in each tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        shingle_lists = tile["shingles"]
        shingle_hashes = Hashes(
            pc.list_flatten(shingle_lists).to_numpy(),
            sizes_to_offsets(pc.list_value_length(shingle_lists).to_numpy()),
        )
        roots = nodes[shingles.cluster_by_jaccard(shingle_hashes, config.percent)]
        return pa.table({"node": nodes[nodes != roots], "other": roots[nodes != roots]})

    tiles_with_shingles = salted_join(
        materialized(tiles.select("pivot", "tile", "node")), shingle_sets, ["node"]
    )
    return tiles_with_shingles.groupBy("pivot", "tile").applyInArrow(
        find_tile_edges, "node bigint, other bigint"
    )
