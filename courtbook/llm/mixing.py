"""Mix documents to target weights by allocating tokens down a tree (e.g. domain, language, source).

Each node splits its budget among its children by weight. Budget that exceeds a child's capacity is
redistributed to its siblings, and only goes to the parent's siblings once all children are at
capacity. Each leaf then samples its documents epoch by epoch, in a seeded order, up to its budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtbook.llm.expressions import words
from courtbook.llm.rows import pack_columns, checkpoint_and_free_shuffle, unpack_columns
from courtbook.operators.joins import lookup
from courtbook.runtime.scratch import release

# Number of leading hash bits used in each successive pass of the sampling cutoff search.
_SLICE_BITS = (7, 14)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree: a grouping expression, ``value``, and the weight of each group.

    Weights are relative among siblings. Null and unlisted values get the default weight, and a
    weight of zero excludes a value.
    """

    value: Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self) -> None:
        if min([self.default_weight, *self.weights.values()]) < 0:
            raise ValueError("Weights cannot be negative")

    def weight_of(self, value: Column) -> Column:
        cases = [
            F.when(value == name, float(weight))
            for name, weight in self.weights.items()
        ]
        return F.coalesce(*cases, F.lit(float(self.default_weight)))


def mix_to_weights(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | None = None,
    corpus_share: float = 1.0,
    max_epochs: int = 2,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row once per zero-based ``epoch`` in which it is sampled, with its ``n_tokens``.

    The target size is ``budget`` tokens if given, otherwise ``corpus_share`` of the corpus, capped
    at ``max_epochs`` passes. ``tokens`` is the per-row token count and defaults to the word count
    of ``text``. Documents are never split, so each leaf may overshoot by part of its last document.

    The result depends on the rows and the seed, not on partitioning. Rows without tokens, such as
    null texts, are never sampled. Rows with the same ``doc_id`` and ``text`` tie in the sampling
    order and are included or excluded together. A null value at a level forms a regular node.
    Empty input gives empty output, and added columns overwrite input columns of the same name.
    """
    if max_epochs < 1 or corpus_share < 0 or (budget or 0) < 0:
        raise ValueError(
            "A mix needs at least one epoch and a budget that is not negative"
        )
    token_count = F.size(words("text")) if tokens is None else tokens
    packed = pack_columns(
        docs,
        path=F.array(*[level.value.cast("string") for level in levels]),
        identity=F.xxhash64("doc_id", "text"),
        tokens=F.greatest(token_count.cast("long"), F.lit(0)),
    )
    doc_sizes = checkpoint_and_free_shuffle(packed.drop("row"))
    leaves = checkpoint_and_free_shuffle(
        doc_sizes.groupBy("path").agg(F.sum("tokens").alias("tokens"))
    )
    if budget is None:
        budget = round(corpus_share * (leaves.agg(F.sum("tokens")).first()[0] or 0))
    capacities = leaves.select("path", (F.col("tokens") * max_epochs).alias("capacity"))
    epochs = checkpoint_and_free_shuffle(
        leaves.join(
            allocate_leaf_budgets(capacities, levels, budget), "path"
        ).selectExpr(
            "path", "budget DIV tokens AS full_epochs", "budget % tokens AS wanted"
        )
    )
    sample_hash = F.xxhash64(F.lit(seed), "full_epochs", "identity")
    last_epoch = lookup(doc_sizes, epochs, ["path"], "inner").withColumn(
        "draw", sample_hash
    )
    sampling_plan = checkpoint_and_free_shuffle(
        epochs.join(_find_cutoff_draws(last_epoch), "path", "left")
    )
    release(doc_sizes, leaves, epochs)

    num_epochs = F.col("full_epochs") + F.when(
        sample_hash <= F.col("last_draw"), 1
    ).otherwise(0)
    repeated = F.array_repeat(
        "tokens", F.when(F.col("tokens") > 0, num_epochs).cast("int")
    )
    sampled = lookup(packed, sampling_plan, ["path"], "inner").select(
        "row", F.posexplode(repeated)
    )
    return unpack_columns(sampled, epoch=F.col("pos"), n_tokens=F.col("col"))


def allocate_leaf_budgets(
    leaves: DataFrame, levels: Sequence[MixtureLevel], budget: int
) -> DataFrame:
    """Split ``budget`` into integer token budgets for leaves with a ``path`` and a ``capacity``."""
    weights = [
        level.weight_of(F.col("path")[depth]) for depth, level in enumerate(levels)
    ]
    eligible = leaves.filter(F.least(F.col("capacity"), *weights) > 0)
    level_budgets = None
    for depth, weight in enumerate(weights):
        subtrees = eligible.groupBy(F.slice("path", 1, depth + 1).alias("path"))
        nodes = subtrees.agg(F.sum("capacity").alias("capacity")).withColumns(
            {"parent": F.slice("path", 1, depth), "weight": weight}
        )
        if level_budgets is None:
            with_parent_budget = nodes.withColumn("to_share", F.lit(budget))
        else:
            with_parent_budget = nodes.join(
                level_budgets.toDF("parent", "to_share"), "parent"
            )
        level_budgets = _allocate_sibling_budgets(with_parent_budget)
    return level_budgets


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by weight, capped at capacity (water-filling)."""
    sibling_window = Window.partitionBy("parent")
    asc_window = sibling_window.orderBy(F.col("capacity") / F.col("weight"), "path")
    preceding_capacity = F.sum("capacity").over(asc_window) - F.col("capacity")
    desc_window = sibling_window.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("path")
    )
    # Tokens per unit weight if this were the first uncapped node. The actual rate is the maximum.
    rate = (F.col("to_share") - preceding_capacity) / F.sum("weight").over(desc_window)
    share = F.least(
        F.col("capacity"), F.max("rate").over(sibling_window) * F.col("weight")
    )
    allocated = nodes.withColumn("rate", rate).withColumn("share", share)

    floor_share = F.floor("share")
    has_capacity = floor_share < F.col("capacity")
    unallocated = F.col("to_share") - F.sum(floor_share).over(sibling_window)
    remainder_window = sibling_window.orderBy(
        has_capacity.desc(), (F.col("share") - floor_share).desc(), "path"
    )
    rounds_up = has_capacity & (F.row_number().over(remainder_window) <= unallocated)
    return allocated.select(
        "path", (floor_share + rounds_up.cast("long")).alias("budget")
    )


def _find_cutoff_draws(df: DataFrame) -> DataFrame:
    """Find the ``draw`` at which each leaf's cumulative token count reaches ``wanted``.

    Tokens are first aggregated over progressively finer hash ranges, so no task sorts a whole leaf.
    """
    candidates = df
    for bits in _SLICE_BITS:
        hash_prefix = F.shiftright("draw", 64 - bits)
        cutoff_slices = _find_cutoff_step(
            candidates.withColumn("slice", hash_prefix), "slice"
        )
        sliced = df.drop("wanted").withColumn("slice", hash_prefix)
        candidates = lookup(
            sliced,
            checkpoint_and_free_shuffle(cutoff_slices),
            ["path", "slice"],
            "inner",
        )
    return _find_cutoff_step(candidates, "draw").select(
        "path", F.col("draw").alias("last_draw")
    )


def _find_cutoff_step(df: DataFrame, step_col: str) -> DataFrame:
    """Find the step that exhausts each leaf's budget, with the tokens needed from it as ``wanted``."""
    step_totals = df.groupBy("path", "wanted", step_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(step_col)
    ) - F.col("tokens")
    remaining = step_totals.withColumn("wanted", F.col("wanted") - preceding_tokens)
    return remaining.filter(F.col("wanted").between(1, F.col("tokens"))).drop("tokens")
