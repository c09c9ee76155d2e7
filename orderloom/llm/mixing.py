"""Mix sources to target weights by hierarchical budget allocation, using only DataFrame operations.

A token budget is allocated top-down over a hierarchy such as domain, language and source. If a node
cannot fill its share, the shortfall is redistributed to its siblings. It only reaches an ancestor's
siblings once that ancestor's whole subtree is exhausted. Each leaf then samples documents epoch by
epoch until its budget is met, where each epoch is a seeded permutation of the leaf's documents.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.runtime import store
from orderloom.llm.words import WORD_PATTERN
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranking import running_totals_by_range
from orderloom.session import configure


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the weight of each value of `column`, relative to its siblings.

    Unlisted values, including null, get the `default` weight. A weight of 0 excludes a node.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (self.default, *self.weights.values())
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def weight_of(self, value: Column) -> Column:
        cases = (
            F.when(value == name, float(weight))
            for name, weight in self.weights.items()
        )
        return F.coalesce(*cases, F.lit(float(self.default)))


@dataclass(frozen=True)
class MixtureRecipe:
    """Hierarchy levels (top-down) and the budget: `tokens` if set, else a `share` of all tokens."""

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs < 1
            or min(self.tokens or 0, self.share) < 0
        ):
            raise ValueError(
                "a recipe needs a level, an epoch and a budget that is not negative"
            )


def mix_sources(
    documents: DataFrame, recipe: MixtureRecipe, tokens: Column | None = None
) -> DataFrame:
    """Return the rows sampled by the recipe, once per zero-based `epoch` that includes them.

    Preserves the input columns and adds or overwrites `epoch`, `n_tokens` and `leaf_budget`.
    `tokens` is a row's token count (word count by default); rows with no tokens are never sampled.
    Documents are not truncated, so a leaf's last document may overshoot its budget. Duplicate rows
    each count toward the budget and are included or excluded together. If the budget exceeds what
    `max_epochs` can supply, every epoch is included in full.
    """
    configure(documents.sparkSession)
    token_count = (
        F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens
    )
    path = F.array(*(F.col(level.column).cast("string") for level in recipe.levels))
    keyed = documents.select(
        F.xxhash64("doc_id", "text").alias("identity"),
        F.to_json(path).alias("leaf"),
        F.greatest(token_count.cast("bigint"), F.lit(0)).alias("n_tokens"),
        F.struct("*").alias("row"),
    )
    lengths = store(keyed.drop("row"))
    non_empty = lengths.filter(F.col("n_tokens") > 0)
    leaves = non_empty.groupBy("leaf").agg(
        F.sum("n_tokens").alias("supply"), F.count("*").alias("documents")
    )
    budgets = store(_with_budgets(leaves, recipe))
    plan = store(
        budgets.join(
            _find_sampling_cutoffs(non_empty, budgets, recipe.seed), "leaf", "left"
        )
    )

    in_last_epoch = F.coalesce(
        _sampling_hash(recipe.seed) <= F.col("last_draw"), F.lit(False)
    )
    n_epochs = F.when(
        F.col("n_tokens") > 0, F.col("full_epochs") + in_last_epoch.cast("int")
    )
    sampled = lookup_join(keyed, plan, "leaf", origin=lengths).withColumn(
        "epoch",
        F.explode(F.when(n_epochs > 0, F.sequence(F.lit(0), n_epochs.cast("int") - 1))),
    )
    row = F.col("row")
    for name in ("epoch", "n_tokens", "leaf_budget"):
        row = row.withField(name, F.col(name))
    return sampled.select(row.alias("row")).select("row.*")


def _with_budgets(leaves: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Add `leaf_budget` and the number of `full_epochs` it covers. Expects one row per leaf."""
    leaves = store(leaves)
    budget = recipe.tokens
    if budget is None:
        budget = round(recipe.share * (leaves.agg(F.sum("supply")).first()[0] or 0))

    tree = leaves.withColumn("path", F.from_json("leaf", "array<string>"))
    for depth, level in enumerate(recipe.levels):
        tree = tree.filter(level.weight_of(F.col("path")[depth]) > 0)

    allocations = budget
    for depth, level in enumerate(recipe.levels):
        nodes = tree.groupBy(F.slice("path", 1, depth + 1).alias("path")).agg(
            (F.sum("supply") * recipe.max_epochs).alias("capacity")
        )
        nodes = nodes.withColumns(
            {
                "parent": F.slice("path", 1, depth),
                "weight": level.weight_of(F.col("path")[depth]),
            }
        )
        allocations = _allocate_budget(nodes, allocations)
    budgeted = tree.join(allocations.toDF("path", "leaf_budget"), "path").drop("path")
    return budgeted.withColumn("full_epochs", F.expr("leaf_budget DIV supply"))


def _allocate_budget(nodes: DataFrame, parent_budgets: DataFrame | int) -> DataFrame:
    """Return each node's `path` and token allocation, given per-parent budgets or the root budget.

    A parent may have millions of children, so siblings with equal `weight` and `capacity` are
    budgeted as one group, keyed by `kind`. Distinct capacities that sum to n tokens form at most
    sqrt(2n) groups per weight. Each group's tokens are then split evenly among its members, which
    are numbered using range buckets.
    """
    group_cols = ["parent", "weight", "capacity"]
    nodes = nodes.withColumn("kind", F.to_json(F.struct(*group_cols)))
    groups = nodes.groupBy("kind", *group_cols).agg(F.count("*").alias("members"))
    if isinstance(parent_budgets, DataFrame):
        groups = groups.join(parent_budgets.toDF("parent", "available"), "parent")
    else:
        groups = groups.withColumn("available", F.lit(parent_budgets))
    members = lookup_join(nodes.drop(*group_cols), store(_water_fill(groups)), "kind")
    path_hash = F.xxhash64("path")
    bucketed = members.withColumn("range", _range_bucket(path_hash, "members"))
    numbered = running_totals_by_range(
        bucketed, ["kind"], "range", [path_hash, "path"], {"nth": F.lit(1)}
    )
    return numbered.select("path", F.expr("(tokens + members - nth) DIV members"))


def _water_fill(groups: DataFrame) -> DataFrame:
    """Compute the total `tokens` for all `members` of each `kind` by water-filling.

    Every child gets the same rate per unit of `weight`, capped at its `capacity`. Children saturate
    in order of capacity per weight. Assuming that any prefix of them is saturated gives a lower
    bound on the rate for the rest, so the true rate is the maximum of these bounds.
    """
    parent_window = Window.partitionBy("parent")
    ordered_window = parent_window.orderBy("dry_at", "kind")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    reverse_window = parent_window.orderBy(F.desc("dry_at"), F.desc("kind"))
    remaining = (
        F.col("available") - F.sum("capacity").over(running_window) + F.col("capacity")
    )
    exact_share = F.least(
        "capacity", F.col("weight") * F.max("rate").over(parent_window)
    )
    # Round the running sum instead of each share, so that no tokens are lost to rounding.
    tokens = F.col("handed_out") - F.lag("handed_out", default=0).over(ordered_window)
    return (
        groups.withColumn("dry_at", F.col("capacity") / F.col("weight"))
        .withColumns(
            {name: F.col(name) * F.col("members") for name in ("capacity", "weight")}
        )
        .withColumn("rate", remaining / F.sum("weight").over(reverse_window))
        .withColumn("exact", exact_share)
        .withColumn(
            "handed_out", F.round(F.sum("exact").over(running_window)).cast("bigint")
        )
        .select("kind", "members", tokens.alias("tokens"))
    )


def _range_bucket(hash_value: Column, count: str) -> Column:
    """Split a group of `count` hashes into about sqrt(count) ranges to avoid oversized tasks."""
    return F.floor(hash_value / 2.0**64 * F.sqrt(count))


def _sampling_hash(seed: int) -> Column:
    """Return a row's pseudo-random sort key within its leaf's final, partial epoch."""
    return F.xxhash64(F.lit(seed), "full_epochs", "identity")


def _find_sampling_cutoffs(
    lengths: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Find the sampling hash at which each leaf's final, partial epoch reaches the budget."""
    remainder = F.col("leaf_budget") % F.col("supply")
    hashed = (
        lookup_join(lengths, budgets, "leaf")
        .filter(remainder > 0)
        .withColumn("draw", _sampling_hash(seed))
    )
    bucket = _range_bucket(F.col("draw"), "documents")
    bucketed = hashed.select(
        "leaf", "draw", "n_tokens", remainder.alias("rest"), bucket.alias("range")
    )
    sum_cols = {"reached": F.col("n_tokens")}
    cumulative = running_totals_by_range(
        bucketed, ["leaf"], "range", ["draw"], sum_cols
    )
    cutoff_candidates = cumulative.filter(F.col("reached") >= F.col("rest"))
    return cutoff_candidates.groupBy("leaf").agg(F.min("draw").alias("last_draw"))
