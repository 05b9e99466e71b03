"""Weighted source mixing in native Spark using a hypergeometric splitting tree.

1. Compute each source's target word count from its weight, capped by the epoch limit.
2. Permute the source's documents and concatenate them across epochs up to that target. Split the
   sequence into blocks; the block count is the source's exact quota.
3. Split the quotas over a binary tree of output shards using multivariate hypergeometric sampling,
   which avoids a global sort of the blocks; see :mod:`headwire.llm.quota_tree`.
4. Assign each shard a range of each source's permuted blocks and shuffle its documents.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from headwire.llm.columns import (
    ROW_KEY,
    unpack_row,
    row_key,
    get_shuffle_partitions,
    deterministic_uniform,
    pack_row,
    with_prefix_sum,
    word_count,
)
from headwire.llm.quota_tree import split_quotas
from headwire.operators.ordered import OrderedGroups, running_sum
from headwire.operators.skew import dimension_join
from headwire.workspace import materialize, materialize_with_metrics

# A prime larger than any quota, so multiplying by it modulo the quota permutes the block indices.
_PRIME = 2**61 - 1
_UNIQUE_ROW_KEY = [*ROW_KEY, "copy_no"]


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix.

    ``weights`` maps sources to weights; unlisted sources get zero weight. A sequence is instead
    assigned round-robin to the sources in code point order, nulls last. The total word budget is
    ``total_share`` times the corpus word count. Each source is capped at ``max_epochs`` times its
    own word count, and the excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: int = 1
    block_words: int = 4_096
    shard_blocks: int = 1_024
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in (*weights, self.total_share)
        ):
            raise ValueError(
                "A mix needs weights and a total share, all finite and not negative."
            )
        if min(self.max_epochs, self.block_words, self.shard_blocks) < 1:
            raise ValueError(
                "Epochs, words per block and blocks per shard must be at least one."
            )

    def weight(self) -> Column:
        """Return each row's weight, looked up by ``source`` or by its index ``source_no``."""
        if not isinstance(self.weights, Mapping):
            weights = lit([float(weight) for weight in self.weights])
            return weights[col("source_no") % len(self.weights)]
        names = lit(list(self.weights)).cast("array<string>")
        matches = transform(names, lambda name: name.eqNullSafe(col("source")))
        return lit([0.0, *map(float, self.weights.values())])[
            array_position(matches, True)
        ]


class MixPlan(NamedTuple):
    """All input rows with their source targets, and the shard assignment of each sampled row."""

    documents: DataFrame
    placements: DataFrame
    n_shards: int


def plan_mix(docs: DataFrame, recipe: Recipe) -> MixPlan:
    """Assign documents a ``shard``, ``epoch`` and ``position`` sort key without shuffling text.

    Documents are never split, so a source misses its target by at most half a document. A null
    ``source`` is treated as a separate source. Text that is null or has no words has size 0 and is
    never sampled. Duplicate rows count separately, ``doc_id`` may be null, and empty input gives an
    empty mix. Other columns are not read. Ties are broken by hash, so the plan depends only on the
    rows and the seed, not on row order or partitioning. Any number of sources is supported.
    """
    source_key = concat(lit("="), "source")
    doc_sizes = materialize(
        docs.select(
            *row_key("source", "text"),
            "doc_id",
            coalesce(source_key, lit("null")).alias("source_key"),
            word_count(col("text")).alias("size"),
        )
    )
    sources = _compute_source_targets(doc_sizes, recipe)
    n_sources, n_blocks = sources.agg(count("*"), zeroifnull(F.sum("quota"))).first()
    n_shards = max(1, math.ceil(n_blocks / recipe.shard_blocks))

    random_key = deterministic_uniform(*ROW_KEY, lit(recipe.seed))
    n_slices = 8 * get_shuffle_partitions(docs.sparkSession)
    candidates = dimension_join(doc_sizes, sources, ["source_key"], "inner", n_sources)
    candidates = candidates.withColumns(
        {"draw": random_key, "slice": floor(random_key * n_slices)}
    )
    duplicate_window = Window.partitionBy("source_no", "slice", *ROW_KEY).orderBy(
        "before"
    )
    documents = materialize(
        with_prefix_sum(
            candidates, "source_no", ["draw", *ROW_KEY], col("size")
        ).withColumn("copy_no", row_number().over(duplicate_window))
    )

    epochs = explode(sequence(lit(0), lit(recipe.max_epochs - 1)))
    midpoint = col("epoch") * col("source_size") + col("before") + col("size") / 2
    sampled = (
        documents.where("size > 0")
        .withColumn("epoch", epochs)
        .where(midpoint < col("target"))
    )
    shard_quotas = split_quotas(sources, n_blocks, n_shards, recipe.seed)
    assigned = sampled.withColumn("block", floor(midpoint / recipe.block_words)).join(
        _assign_blocks_to_shards(shard_quotas, recipe.seed), ["source_no", "block"]
    )
    position = xxhash64(*_UNIQUE_ROW_KEY, "epoch", lit(recipe.seed)).alias("position")
    return MixPlan(
        documents,
        assigned.select(*_UNIQUE_ROW_KEY, "size", "epoch", "shard", position),
        n_shards,
    )


def mix_sources(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Build the corpus planned by :func:`plan_mix`, with one shuffled shard per partition.

    A document appears once for each time it is sampled, with its columns unchanged. Rows with the
    same ID, source and text all take their remaining columns from one of those rows.
    """
    plan = plan_mix(docs, recipe)
    deduped = docs.select(*row_key("source", "text"), pack_row()).dropDuplicates(
        ROW_KEY
    )
    shards = deduped.join(plan.placements, ROW_KEY).repartitionById(
        plan.n_shards, "shard"
    )
    return unpack_row(shards.sortWithinPartitions("position"))


def compute_mix_usage(plan: MixPlan) -> DataFrame:
    """Compute usage statistics for each input row.

    Includes the row's ``size``, its source's size and ``target``, the number of words sampled
    across all epochs (``taken``) and the ``shards`` that contain it.
    """
    usage = plan.placements.groupBy(_UNIQUE_ROW_KEY).agg(
        F.sum("size").alias("taken"), sort_array(collect_list("shard")).alias("shards")
    )
    return plan.documents.join(usage, _UNIQUE_ROW_KEY, "left").select(
        *("doc_id", "size", "source_size", "target"),
        zeroifnull("taken").alias("taken"),
        "source",
        coalesce("shards", array()).alias("shards"),
    )


def _compute_source_targets(doc_sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Return one row per source with its ``target`` word count and block ``quota``."""
    size = col("source_size")
    weight = col("weight")
    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    indexed = (
        OrderedGroups.of(source_sizes, [], ["source_key"])
        .scan(source_no=running_sum())
        .rows
    )
    sources, metrics = materialize_with_metrics(
        indexed.withColumn("source_no", col("source_no") - 1)
        .withColumn(
            "source", expr("if(source_key = 'null', NULL, substr(source_key, 2))")
        )
        .withColumn("weight", recipe.weight())
        .withColumn("limit", when(weight > 0, size * recipe.max_epochs).otherwise(0)),
        n_words=zeroifnull(F.sum(size)),
    )
    words_per_weight = _solve_words_per_weight(
        sources, recipe.total_share * metrics["n_words"]
    )
    return (
        sources.withColumn("target", least("limit", weight * words_per_weight))
        .withColumn("quota", ceil(col("target") / recipe.block_words))
        .drop("limit", "weight")
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the words per unit ``weight`` that allocate ``budget``, capping sources at ``limit``.

    Uses water-filling: each iteration redistributes the remaining budget among uncapped sources.
    It collects one row of integer totals per distinct weight, so the result does not depend on
    summation order.
    """
    words_per_weight = 0.0
    while True:
        is_uncapped = col("limit") > col("weight") * words_per_weight
        capped_words = F.sum(when(is_uncapped, 0).otherwise(col("limit")))
        totals = (
            sources.groupBy("weight").agg(count_if(is_uncapped), capped_words).collect()
        )
        uncapped_weight = math.fsum(
            weight * n_uncapped for weight, n_uncapped, _ in totals
        )
        remaining_budget = budget - sum(n_words for *_, n_words in totals)
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = remaining_budget / uncapped_weight


def _assign_blocks_to_shards(quotas: DataFrame, seed: int) -> DataFrame:
    """Assign each ``block`` of each source to a ``shard`` using an affine permutation."""
    indices = explode(sequence("first", col("first") + col("count") - 1))
    ranges = quotas.repartition(
        get_shuffle_partitions(quotas.sparkSession), "shard", "source_no"
    )
    permuted = col("turn").cast("decimal(18)") * _PRIME + xxhash64(
        "source_no", lit(seed)
    )
    block = pmod(permuted, "quota").cast("long").alias("block")
    return ranges.withColumn("turn", indices).select("source_no", block, "shard")
