"""Sample sources to target weights with hierarchical token budgets, using only the DataFrame API.

Documents are grouped into a hierarchy, such as domain, language and source. The token budget is
allocated top-down by weight. A node's shortfall is redistributed to its siblings, and propagates
upward only if they can't cover it. Each leaf is then sampled in seeded epochs up to its budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from lapcast.llm.corpus import WORD_PATTERN, row_key, text_or_empty
from lapcast.llm.staging import Workspace, join_broadcast_or_salted
from lapcast.operators.skew import Groups, join_lookup

_MAX_SHUFFLE_KEY = 2**62


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: its grouping column and the relative weights of sibling nodes.

    Weights are keyed by node name, which applies under any parent, or by full path tuple, which
    takes precedence. Other nodes use ``default``. Weight 0 excludes a node, even in a shortfall.
    """

    name: Column | str
    weights: Mapping[str | tuple[str | None, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def weight(self, path: Column) -> Column:
        """Return the weight of the node identified by ``path``."""
        weight = lit(float(self.default))
        for key, value in sorted(
            self.weights.items(), key=lambda item: isinstance(item[0], tuple)
        ):
            if isinstance(key, tuple):
                matches = path == lit(list(key)).cast("array<string>")
            else:
                matches = element_at(path, -1) == key
            weight = when(matches, float(value)).otherwise(weight)
        return weight


@dataclass(frozen=True)
class Mixture:
    """Mixture config: levels (root first) and a budget of ``tokens``, or else a corpus ``share``.

    Each document is sampled at most ``max_epochs`` times, so the budget may not be fully met.
    """

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def count_tokens() -> Column:
    """Return a document's word count plus one end-of-sequence token."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)) + 1


def sample_mixture(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled occurrence, adding ``n_tokens``, 0-based ``epoch`` and ``draw``.

    Within a leaf, each epoch is ordered by ``draw``, a hash of the seed, epoch, id and text.
    Whole documents are selected until the leaf's budget is met, so a larger budget only adds rows.
    ``tokens`` is each document's size (default ``count_tokens``); null or below 1 counts as 1.

    A null group name forms its own node, and null texts and ids are sampled normally. Duplicate
    rows all count toward the budget and share a ``draw``, so they are selected or skipped together.
    Existing columns with the three output names are replaced. Empty input returns no rows.
    """
    workspace = Workspace(docs.sparkSession)
    level_cols = [
        F.col(level.name) if isinstance(level.name, str) else level.name
        for level in mixture.levels
    ]
    token_count = greatest(
        (count_tokens() if tokens is None else tokens).cast("bigint"), lit(1)
    )
    keyed_docs = docs.select(
        struct("*").alias("doc"),
        array(*[col.cast("string") for col in level_cols]).alias("path"),
        xxhash64(row_key()).alias("ticket"),
        token_count.alias("n_tokens"),
    )
    doc_sizes = workspace.keep("sizes", keyed_docs.drop("doc"))
    leaf_stats = doc_sizes.groupBy("path").agg(
        expr("count(*) n_docs"), expr("sum(n_tokens) stock")
    )
    budgets = workspace.keep(
        "budgets", allocate_leaf_budgets(workspace.keep("leaves", leaf_stats), mixture)
    )
    plan = workspace.keep(
        "plan", _build_sampling_plan(doc_sizes, budgets, mixture.seed)
    )
    workspace.drop("sizes", "leaves", "budgets")

    in_partial_epoch = _shuffle_key(mixture.seed, F.col("full_epochs")) <= F.col(
        "last_draw"
    )
    n_epochs = F.col("full_epochs") + when(in_partial_epoch, 1).otherwise(0)
    sampled_docs = (
        join_broadcast_or_salted(keyed_docs, plan, "path", "ticket")
        .where(n_epochs > 0)
        .withColumn("epoch", explode(sequence(lit(0), n_epochs - 1)))
        .withColumn("draw", _shuffle_key(mixture.seed, F.col("epoch")))
    )
    added_cols = ["n_tokens", "epoch", "draw"]
    passthrough_cols = [
        F.col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return sampled_docs.select(*passthrough_cols, *added_cols)


def allocate_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Add an integer token ``budget`` per leaf, given its ``path`` and token count (``stock``)."""
    is_eligible = lit(True)
    for depth, level in enumerate(mixture.levels, 1):
        is_eligible &= level.weight(F.slice("path", 1, depth)) > 0
    capacity = when(is_eligible, F.col("stock") * mixture.max_epochs)
    total_tokens, total_capacity = leaves.agg(F.sum("stock"), F.sum(capacity)).first()
    target_tokens = (
        round((total_tokens or 0) * mixture.share)
        if mixture.tokens is None
        else mixture.tokens
    )

    parent_budgets = None
    for depth, level in enumerate(mixture.levels, 1):
        nodes = (
            leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg(F.sum(capacity).alias("supply"))
            .where(F.col("supply") > 0)
            .withColumn("parent", F.slice("path", 1, depth - 1))
            .withColumn("weight", level.weight(F.col("path")))
        )
        siblings = Groups.measure(nodes, "parent")
        if parent_budgets is None:
            nodes = nodes.withColumn(
                "to_share", lit(max(min(target_tokens, total_capacity or 0), 0))
            )
        else:
            nodes = join_lookup(
                nodes, parent_budgets.toDF("parent", "to_share"), ["parent"]
            )
        parent_budgets = siblings.apply(nodes, _allocate_sibling_budgets).select(
            "path", "budget"
        )
    return leaves.join(parent_budgets, "path", "left").fillna({"budget": 0})


def _allocate_sibling_budgets(nodes: DataFrame, siblings: Groups) -> DataFrame:
    """Split a parent's budget by water-filling: proportional to weight, capped at node capacity."""
    capacity = F.col("supply")
    weight = F.col("weight")
    parent_budget = F.col("to_share")
    sort_keys = [(capacity / weight).desc(), "path"]
    nodes = siblings.with_running_sums(
        nodes, sort_keys, place=lit(1), weight_so_far=weight, supply_so_far=capacity
    )
    nodes = siblings.with_totals(nodes, all_supply=F.sum(capacity))
    # Each node's candidate rate assumes all later nodes are saturated. The true rate is the max.
    remaining_budget = parent_budget - (F.col("all_supply") - F.col("supply_so_far"))
    nodes = siblings.with_totals(
        nodes, rate=F.max(remaining_budget / F.col("weight_so_far"))
    )
    base_budget = floor(least(F.col("rate") * weight, capacity))
    nodes = siblings.with_totals(nodes, dealt=F.sum(base_budget))
    gets_extra_token = F.col("place") <= parent_budget - F.col("dealt")
    return nodes.withColumn(
        "budget", least(base_budget + gets_extra_token.cast("int"), capacity)
    )


def _build_sampling_plan(
    doc_sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Compute each leaf's ``full_epochs`` and the ``last_draw`` cutoff for its partial epoch.

    To avoid sorting a whole leaf, its n documents are aggregated into about sqrt(n) buckets by
    shuffle key, and only the bucket that contains the cutoff is searched.
    """
    epochs = budgets.select(
        "path",
        expr("budget div stock").cast("int").alias("full_epochs"),
        (F.col("budget") % F.col("stock")).alias("unmet"),
        expr(f"{_MAX_SHUFFLE_KEY} div ceil(sqrt(n_docs))").alias("range_width"),
    )
    candidates = (
        join_broadcast_or_salted(doc_sizes, epochs.where("unmet > 0"), "path", "ticket")
        .withColumn("draw", _shuffle_key(seed, F.col("full_epochs")))
        .withColumn("range", expr("draw div range_width"))
    )
    cutoff_buckets = _find_budget_cutoff(candidates, "range")
    cutoff_keys = _find_budget_cutoff(
        candidates.drop("unmet").join(cutoff_buckets, ["path", "range"]), "draw"
    )
    cutoff_keys = cutoff_keys.select("path", F.col("draw").alias("last_draw"))
    return epochs.select("path", "full_epochs").join(cutoff_keys, "path", "left")


def _find_budget_cutoff(candidates: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each leaf's running token total reaches ``unmet``.

    In the result, ``unmet`` is the budget remaining just before that value.
    """
    running_tokens = F.sum("n_tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    )
    return (
        candidates.groupBy("path", "unmet", order_col)
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("unmet", F.col("unmet") - running_tokens + F.col("n_tokens"))
        .where("unmet BETWEEN 1 AND n_tokens")
        .select("path", order_col, "unmet")
    )


def _shuffle_key(seed: int, epoch: Column) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed).cast("bigint"), epoch, "ticket"), 2)
