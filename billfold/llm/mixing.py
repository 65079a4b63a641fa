"""Mix sources to target weights by allocating token budgets down a hierarchy such as domain, language, source.

A node's budget is split among its children by weight, capped at the tokens available in each child's leaves. Any
surplus is redistributed to siblings, and goes to other branches only once all siblings are exhausted. Each leaf
then samples its documents in seeded epochs until its budget is reached.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    array_repeat,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    regexp_replace,
    size,
    split,
    when,
)

from billfold.llm.rows import (
    nest_columns,
    row_checksum,
    text_or_empty,
    unnest_columns,
    hash_uniform,
)
from billfold.llm.running import (
    assign_bucket,
    compute_bucket_offsets,
    apply_bucket_offsets,
)
from billfold.session import cut_lineage


@dataclass(frozen=True)
class MixtureConfig:
    """Weights and token budget for a data mixture.

    ``weights`` maps each hierarchy column, from the root down, to the weights of its values relative to their
    siblings. Unlisted values and nulls get ``default_weight``; a weight of 0 excludes a branch. The total budget is
    ``tokens`` if set, otherwise ``share`` times the corpus token count. Each document is sampled at most
    ``max_epochs`` times.
    """

    weights: Mapping[str, Mapping[str, float]]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    default_weight: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if (
            not self.weights
            or min(self.default_weight, self.share, self.tokens or 0, *weights) < 0
        ):
            raise ValueError(
                "a mixture needs a level, and no weight or budget may be negative"
            )
        if self.max_epochs < 1:
            raise ValueError("a mixture needs at least one epoch")


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, as a token count that needs no tokenizer."""
    return size(array_remove(split(regexp_replace(text, r"[\t-\r]", " "), " "), ""))


def mix_documents(
    documents: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, with ``n_tokens``, a zero-based ``epoch`` and ``leaf_budget``.

    Ordered by ``epoch`` and ``epoch_order``, a leaf's rows are the shortest prefix of its epochs that reaches its
    budget. If the corpus is too small for the total budget, every document is sampled ``max_epochs`` times.

    ``tokens`` defaults to the text's ``word_count``. Null and empty texts have zero tokens and are included if they
    fall within the prefix; a leaf with no tokens gets no budget. Documents are never truncated, so a leaf's last one
    can exceed its budget. Null values form their own branch, and duplicate rows or ids are separate documents. Other
    columns pass through unless an output column has the same name, and empty input gives an empty result.
    """
    token_count = (
        word_count(text_or_empty()) if tokens is None else greatest(tokens, lit(0))
    )
    rows = nest_columns(
        documents,
        group=array(*(col(level).cast("string") for level in config.weights)),
        tokens=token_count.cast("long"),
        draw=_epoch_order(config, lit(0), col("doc_id")),
        tie=row_checksum(documents),
    ).withColumn("bucket", assign_bucket(documents.sparkSession, col("draw")))
    bucket_offsets = cut_lineage(compute_bucket_offsets(rows, "tokens"))
    budgets = cut_lineage(
        _compute_leaf_budgets(
            bucket_offsets.select("group", "tokens_total").distinct(), config
        )
    )
    with_offsets = apply_bucket_offsets(
        rows, bucket_offsets.join(budgets, "group"), ["draw", "tie"], "tokens"
    )

    full_epochs = expr("budget div tokens_total")
    num_repeats = full_epochs + (
        col("tokens_before") < col("budget") % col("tokens_total")
    ).cast("int")
    sampled = with_offsets.select(
        "*",
        posexplode(array_repeat(lit(0), num_repeats.cast("int"))).alias(
            "epoch", "unused"
        ),
    )
    return unnest_columns(
        sampled,
        n_tokens=col("tokens"),
        epoch=col("epoch"),
        epoch_order=_epoch_order(config, full_epochs - col("epoch"), col("row.doc_id")),
        leaf_budget=col("budget"),
    )


def _epoch_order(
    config: MixtureConfig, remaining_epochs: Column, doc_id: Column
) -> Column:
    """Return a random sort key, seeded by remaining epochs so the partial epoch's order is independent of the budget."""
    return hash_uniform(config.seed, remaining_epochs.cast("int"), doc_id)


def _compute_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each leaf's ``budget``, if positive, keyed by ``group`` (its path from the root)."""
    weights = [
        coalesce(
            *(
                when(col("group")[depth] == value, float(weight))
                for value, weight in level.items()
            ),
            lit(float(config.default_weight)),
        )
        for depth, level in enumerate(config.weights.values())
    ]
    total_budget = (
        F.round(F.sum("tokens_total") * config.share)
        if config.tokens is None
        else lit(config.tokens)
    )
    budgets = leaves.groupBy(F.slice("group", 1, 0).alias("group")).agg(
        total_budget.cast("long").alias("budget")
    )
    eligible_leaves = leaves.filter(array_min(array(*weights)) > 0)
    for depth, weight in enumerate(weights):
        children = eligible_leaves.groupBy(
            F.slice("group", 1, depth + 1).alias("child"), weight.alias("weight")
        ).agg((F.sum("tokens_total") * config.max_epochs).alias("supply"))
        budgets = _allocate_child_budgets(
            children.withColumn("group", F.slice("child", 1, depth)).join(
                budgets, "group"
            )
        )
    return budgets.filter(col("budget") > 0)


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` by water-filling: a child gets ``water_level * weight``, capped at its supply."""
    supply, weight = col("supply"), col("weight")
    ascending_window = Window.partitionBy("group").orderBy(supply / weight, "child")
    cumulative_window = ascending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    descending_window = Window.partitionBy("group").orderBy(
        (supply / weight).desc(), desc("child")
    )

    # Assuming only siblings with lower supply per weight are exhausted gives a lower bound; the largest bound is exact.
    lower_bound = (
        col("budget") - F.sum(supply).over(cumulative_window) + supply
    ) / F.sum(weight).over(descending_window)
    water_level = F.max("bound").over(Window.partitionBy("group"))
    shares = children.withColumn("bound", lower_bound).withColumn(
        "share", least(supply, water_level * weight)
    )
    # Round the running total so that the children's integer budgets sum to the parent's.
    running_totals = shares.withColumn(
        "reached", F.round(F.sum("share").over(cumulative_window)).cast("long")
    )
    budget = least(
        supply, col("reached") - lag("reached", default=0).over(ascending_window)
    )
    return running_totals.withColumn("budget", budget).select(
        col("child").alias("group"), "budget"
    )
