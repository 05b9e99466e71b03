"""Allocate exact per-source block quotas to shards using a hypergeometric splitting tree.

Each node covers a range of shards and assigns a multivariate hypergeometric sample of its blocks to
its left child. This gives evenly sized shards with the same distribution as a global shuffle.

Each row holds at most one bundle of sources. With multiple bundles, a coarser tree first allocates
the bundle totals, treating each bundle as a single source. Each bundle then samples that many of
its own blocks. This two-stage sampling has the same distribution as sampling all sources at once.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from headwire.llm.columns import let, get_shuffle_partitions, deterministic_uniform
from headwire.workspace import materialize

SOURCES_PER_BUNDLE = 256
_LEVELS_PER_STAGE = 6


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the population's ``successes`` occur in ``draws`` without replacement.

    Uses single-pass weighted reservoir sampling over the possible outcomes. Outcomes more than
    eight standard deviations from the mean are too unlikely to be drawn at double precision.
    """
    mean = successes * try_divide(draws, population)
    margin = 8 + 8 * sqrt(
        mean * (1 - successes / population) * (1 - draws / population)
    )
    lower = greatest(lit(0), draws + successes - population, floor(mean - margin))
    upper = least(draws, successes, ceil(mean + margin))

    def update_reservoir(state: Column, outcome: Column) -> Column:
        total = state["total"] + state["weight"]
        is_selected = deterministic_uniform(seed, outcome) * total < state["weight"]
        undrawn_failures = population - successes - draws + outcome + 1
        pmf_ratio = (
            (successes - outcome) / (outcome + 1) * (draws - outcome) / undrawn_failures
        )
        return struct(
            (state["weight"] * pmf_ratio).alias("weight"),
            total.alias("total"),
            when(is_selected, outcome).otherwise(state["kept"]).alias("kept"),
        )

    initial_state = struct(
        lit(1.0).alias("weight"), lit(0.0).alias("total"), lower.alias("kept")
    )
    return aggregate(sequence(lower, upper), initial_state, update_reservoir)["kept"]


def split_quotas(
    sources: DataFrame,
    n_blocks: int,
    n_shards: int,
    seed: int,
    bundle_sources: int = SOURCES_PER_BUNDLE,
) -> DataFrame:
    """Split each source's ``quota`` of blocks across shards.

    Each output row assigns ``count`` blocks of ``source_no``, starting at ``first``, to a ``shard``.
    Sources must be numbered from 0, with quotas that sum to ``n_blocks``. A source's ranges are
    disjoint and cover its quota, and shard totals differ by at most one block.
    """
    if bundle_sources < 2:
        raise ValueError("A bundle holds at least two sources.")
    quotas = sources.where("quota > 0").select("source_no", "quota")
    (max_source_no,) = quotas.agg(zeroifnull(F.max("source_no"))).first()
    leaves = _QuotaTree(n_blocks, n_shards, seed, bundle_sources).levels(
        quotas, max_source_no
    )[-1]
    return leaves.select("shard", inline("shares"))


@dataclass(frozen=True)
class _QuotaTree:
    """Splitting tree in which a node holds one ``bundle``'s ``shares`` for shards ``[shard, end)``.

    ``tier`` is the number of finer trees below this one. Each tier must sample independently.
    """

    n_blocks: int
    n_shards: int
    seed: int
    bundle_sources: int
    tier: int = 0

    def levels(self, quotas: DataFrame, max_source_no: int) -> list[DataFrame]:
        """Build the nodes of each level, root first, for sources numbered up to ``max_source_no``."""
        share = expr("struct(source_no, quota, 0L AS first, quota AS count)")
        bundles = quotas.groupBy(
            expr(f"source_no div {self.bundle_sources}").alias("bundle")
        )
        roots = bundles.agg(sort_array(collect_list(share)).alias("shares"))
        levels = [roots.withColumns({"shard": lit(0), "end": lit(self.n_shards)})]

        coarse_levels = []
        if max_bundle_no := max_source_no // self.bundle_sources:
            totals = bundles.sum("quota").toDF("source_no", "quota")
            coarse_levels = replace(self, tier=self.tier + 1).levels(
                totals, max_bundle_no
            )

        n_partitions = get_shuffle_partitions(quotas.sparkSession)
        for level in range(1, (self.n_shards - 1).bit_length() + 1):
            nodes = levels[-1].withColumn("middle", expr("shiftright(shard + end, 1)"))
            sized = (
                self._as_dealt(nodes, coarse_levels[level])
                if coarse_levels
                else self._evenly(nodes)
            )
            children = sized.select("bundle", inline(self._halves())).where(
                "size(shares) > 0"
            )
            if coarse_levels or level % _LEVELS_PER_STAGE == 0:
                children = materialize(
                    children.repartition(n_partitions, "bundle", "shard")
                )
            levels.append(children)
        return levels

    def _evenly(self, nodes: DataFrame) -> DataFrame:
        """Add ``to_left``, the left child's block count, for nodes that contain all sources."""
        per_shard, remainder = divmod(self.n_blocks, self.n_shards)

        def blocks_before(shard_col: str) -> Column:
            return col(shard_col).cast("long") * per_shard + least(
                shard_col, lit(remainder)
            )

        return nodes.withColumn(
            "to_left", blocks_before("middle") - blocks_before("shard")
        )

    @staticmethod
    def _as_dealt(nodes: DataFrame, coarse_children: DataFrame) -> DataFrame:
        """Add ``to_left``, the block count the coarser tree allocated to the bundle's left child."""
        allocations = coarse_children.select(
            "shard", "end", inline("shares")
        ).selectExpr(
            "source_no AS bundle", "shard", "end AS middle", "count AS to_left"
        )
        return nodes.join(allocations, ["bundle", "shard", "middle"], "left").fillna(
            {"to_left": 0}
        )

    def _halves(self) -> Column:
        """Split a node in two, sampling ``to_left`` blocks for the left child, source by source."""
        begin, middle, end, shares = map(col, ("shard", "middle", "end", "shares"))
        population = aggregate(
            shares, lit(0).cast("long"), lambda acc, share: acc + share["count"]
        )

        def sample_share(state: Column, share: Column) -> Column:
            seed = xxhash64(
                lit(self.seed), lit(self.tier), begin, end, share["source_no"]
            )
            return let(
                sample_hypergeometric(
                    state["population"], share["count"], state["to_draw"], seed
                ),
                lambda n_drawn: struct(
                    (state["population"] - share["count"]).alias("population"),
                    (state["to_draw"] - n_drawn).alias("to_draw"),
                    array_append(state["counts"], n_drawn).alias("counts"),
                ),
            )

        def to_left_share(share: Column, n_drawn: Column) -> Column:
            return share.withField("count", n_drawn)

        def to_right_share(share: Column, n_drawn: Column) -> Column:
            shifted = share.withField("first", share["first"] + n_drawn)
            return shifted.withField("count", share["count"] - n_drawn)

        def build_node(
            start_shard: Column, end_shard: Column, node_shares: Column
        ) -> Column:
            non_empty = F.filter(node_shares, lambda share: share["count"] > 0)
            return struct(
                start_shard.alias("shard"),
                end_shard.alias("end"),
                non_empty.alias("shares"),
            )

        initial_state = struct(
            population.alias("population"),
            col("to_left").alias("to_draw"),
            array().cast("array<long>").alias("counts"),
        )
        return let(
            aggregate(shares, initial_state, sample_share)["counts"],
            lambda counts: array(
                build_node(begin, middle, zip_with(shares, counts, to_left_share)),
                build_node(middle, end, zip_with(shares, counts, to_right_share)),
            ),
        )
