"""Mix a corpus to target weights over a tree of domains, languages and sources, with built-in functions only.

A node's budget goes to its children in proportion to their weights, but no child gets more than its documents can
give. What a child cannot take goes to its siblings, and moves up a level only when all of them are exhausted. Each
leaf then reads its documents epoch after epoch, each epoch in a new seeded order, until its budget is spent.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.words import WORD_PATTERN
from pricetide.operators.skew import Lookup
from pricetide.session import materialized

LEVELS = ("domain", "lang", "source")
OTHER_DOMAIN = "other"


@dataclass(frozen=True)
class MixtureConfig:
    """The weights of each level, relative to a node's siblings. A name without a weight, null included, has 1.

    `domains` gives each source's domain; any other source is in `OTHER_DOMAIN`. The mix has `total_tokens`, or else
    the `corpus_share` of all tokens, as far as `max_epochs` readings of every document allow.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = (
            *self.domain_weights.values(),
            *self.language_weights.values(),
            *self.source_weights.values(),
        )
        if (
            min(self.total_tokens or 0, self.corpus_share, self.max_epochs, *weights)
            < 0
        ):
            raise ValueError("Weights, budgets and epochs cannot be negative.")


class Mixture:
    """The budgets and the selection for a table of `doc_id`, `text`, `lang` and `source`.

    `tokens` gives a row's size, by default its number of words. A document is selected, whole, if the tokens before
    it in its leaf's stream are fewer than the budget. Only that cut-off is computed for each leaf, so the texts are
    filtered where they lie, and no task sorts more than about the square root of a leaf's documents.

    A null `lang` or `source` is a node of its own. A row without tokens, such as a null or empty text, is never
    selected. Rows with equal id (null too) and text tie in every order and are selected together. No rows give none.
    """

    def __init__(
        self, docs: DataFrame, recipe: MixtureConfig, tokens: Column | None = None
    ):
        size = F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens
        lang, source = (
            F.col(name).cast("string").alias(name) for name in ("lang", "source")
        )
        # The first word settles whether a text has any, so the words are counted only once.
        has_tokens = (
            F.col("text").rlike(WORD_PATTERN)
            if tokens is None
            else size.cast("bigint") > 0
        )
        self._recipe = recipe
        self._rows = docs.filter(has_tokens).select(
            F.struct("*").alias("row"),
            F.struct(
                _lookup_or_default(recipe.domains, source, OTHER_DOMAIN).alias(
                    "domain"
                ),
                lang,
                source,
            ).alias("leaf"),
            F.xxhash64("doc_id", "text").alias("identity"),
            size.cast("bigint").alias("n_tokens"),
        )
        self._sizes = materialized(
            self._rows.select("row.doc_id", "leaf", "identity", "n_tokens")
        )
        self._leaves = Lookup.of(_compute_leaf_budgets(self._sizes, recipe))
        self._cutoffs = Lookup.of(self._find_cutoffs())

    def budgets(self) -> DataFrame:
        """Each leaf's `domain`, `lang` and `source`, its `n_documents` and `available` tokens, and its `budget`."""
        return self._leaves.rows.select("leaf.*", "n_documents", "available", "budget")

    def selection(self) -> DataFrame:
        """One row for each reading of a document: `doc_id`, `epoch` (from 0), its leaf and its `n_tokens`."""
        return self._readings(self._sizes).select(
            "doc_id", "epoch", "leaf.*", "n_tokens"
        )

    def documents(self) -> DataFrame:
        """The selected rows with all their columns unchanged, once for each reading."""
        return self._readings(self._rows).select("row.*")

    def _draw(self, epoch: str) -> Column:
        """A document's place in the order of an epoch."""
        return F.xxhash64(
            F.lit(self._recipe.seed).cast("bigint"),
            F.col(epoch).cast("int"),
            "identity",
        )

    def _readings(self, rows: DataFrame) -> DataFrame:
        in_last_epoch = self._draw("last_epoch") <= F.col("cutoff")
        readings = F.col("last_epoch") + in_last_epoch.cast("int")
        epochs = F.when(readings > 0, F.sequence(F.lit(0), readings - 1))
        return self._cutoffs.join(rows, ["leaf"], "inner").withColumn(
            "epoch", F.explode(epochs)
        )

    def _find_cutoffs(self) -> DataFrame:
        """For each leaf with a budget, its `last_epoch` and the last draw of that epoch that is read, `cutoff`."""
        slices = F.ceil(F.sqrt("n_documents"))
        drawn = (
            self._leaves.join(self._sizes, ["leaf"], "inner")
            .filter(F.col("budget") > 0)
            .withColumn("last_epoch", F.expr("int((budget - 1) div available)"))
            .withColumn(
                "rest", F.col("budget") - F.col("last_epoch") * F.col("available")
            )
            .withColumn("draw", self._draw("last_epoch"))
            .withColumn("slice", F.floor(F.col("draw") / 2.0**64 * slices))
        )
        by_slice = drawn.groupBy("leaf", "rest", "slice").agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        last_slices = Lookup.of(
            _find_budget_cutoffs(by_slice, "slice").select("leaf", "slice", "rest")
        )
        by_draw = (
            last_slices.join(drawn.drop("rest"), ["leaf", "slice"], "inner")
            .groupBy("leaf", "last_epoch", "rest", "draw")
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        return _find_budget_cutoffs(by_draw, "draw").select(
            "leaf", "last_epoch", F.col("draw").alias("cutoff")
        )


def _find_budget_cutoffs(rows: DataFrame, order: str) -> DataFrame:
    """Each leaf's row whose tokens use up its `rest`, with the `rest` that the rows before it leave."""
    before = F.sum("n_tokens").over(Window.partitionBy("leaf").orderBy(order)) - F.col(
        "n_tokens"
    )
    return rows.withColumn("rest", F.col("rest") - before).filter(
        F.col("rest").between(1, F.col("n_tokens"))
    )


def _lookup_or_default(
    values: Mapping[str, object], name: Column, default: object
) -> Column:
    table = F.create_map(*(F.lit(part) for pair in values.items() for part in pair))
    return (
        F.coalesce(F.try_element_at(table, name), F.lit(default))
        if values
        else F.lit(default)
    )


def _compute_leaf_budgets(sizes: DataFrame, recipe: MixtureConfig) -> DataFrame:
    named = (recipe.domain_weights, recipe.language_weights, recipe.source_weights)
    # Whole billionths in a decimal keep all the arithmetic on budgets exact.
    weights = [
        (_lookup_or_default(of_level, F.col(level), 1.0) * 1e9).cast("decimal(19,0)")
        for level, of_level in zip(LEVELS, named)
    ]
    leaves = materialized(
        sizes.groupBy(*(f"leaf.{level}" for level in LEVELS))
        .agg(F.count("*").alias("n_documents"), F.sum("n_tokens").alias("available"))
        .withColumn(
            "capacity",
            F.when(
                F.least(*weights) > 0, F.col("available") * recipe.max_epochs
            ).otherwise(0),
        )
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("n_documents", "available", "capacity")
    ]
    root = leaves.agg(*totals).first()
    wanted = (
        int(root.available * recipe.corpus_share)
        if recipe.total_tokens is None
        else recipe.total_tokens
    )
    domains = (
        leaves.groupBy("domain")
        .agg(*totals)
        .withColumn("parent_budget", F.lit(min(wanted, root.capacity)))
    )
    # The recipe names all domains but one, which bounds the window over them.
    nodes = _allocate_budget(
        domains.withColumns({"parent": F.lit("corpus"), "weight": weights[0]}), "domain"
    )
    for depth in (1, 2):
        parent = F.struct(*LEVELS[:depth]).alias("parent")
        children = (
            leaves.groupBy(*LEVELS[: depth + 1])
            .agg(*totals)
            .select("*", parent, weights[depth].alias("weight"))
        )
        parents = nodes.select(parent, F.col("budget").alias("parent_budget"))
        nodes = _allocate_budget(children.join(parents, "parent"), LEVELS[depth])
    return nodes.select(
        F.struct(*LEVELS).alias("leaf"), "n_documents", "available", "budget"
    )


def _allocate_budget(children: DataFrame, name: str) -> DataFrame:
    """Divide each `parent_budget` into whole `budget`s by weight, with none above its `capacity`.

    Siblings are ordered by how soon they run out. One is exhausted if its share of what the earlier ones leave would
    exceed its capacity. The others divide the remainder, rounded so that the budgets add up exactly.
    """
    siblings = Window.partitionBy("parent")
    in_order = siblings.orderBy(F.try_divide("capacity", "weight"), name).rowsBetween(
        Window.unboundedPreceding, 0
    )
    capacity = F.col("capacity")
    weight = F.col("weight")
    budget = F.col("parent_budget")
    left = budget - (F.sum(capacity).over(in_order) - capacity)
    weight_left = F.sum(weight).over(siblings) - (F.sum(weight).over(in_order) - weight)
    exhausted = F.col("exhausted")
    open_weight = F.when(exhausted, 0).otherwise(weight)
    remainder = budget - F.sum(F.when(exhausted, capacity).otherwise(0)).over(siblings)

    def part(weights: Column) -> Column:
        return F.call_function("div", F.col("remainder") * weights, F.col("all_open"))

    own = part(F.col("open_so_far")) - part(F.col("open_so_far") - weight)
    return (
        children.withColumn("exhausted", capacity * weight_left <= left * weight)
        .withColumns(
            {
                "remainder": remainder,
                "open_so_far": F.sum(open_weight).over(in_order),
                "all_open": F.sum(open_weight).over(siblings),
            }
        )
        .withColumn("budget", F.when(exhausted, capacity).otherwise(own))
    )
