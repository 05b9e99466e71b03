"""Connected components and PageRank on edge tables. Each iteration is written to shared storage."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    when,
    zeroifnull,
)

from headwire.operators.skew import dimension_join, salted_join
from headwire.sources.folders import write_new_folder
from headwire.workspace import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    observe_metrics,
)

DAMPING = 0.85


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row.

    ``input_edges`` has two columns, the endpoints of an undirected edge. The alternating large-star
    and small-star steps (Kiveris et al., 2014) shorten paths geometrically and never add edges.
    """
    edges, n_edges = _canonicalize_edges(input_edges)
    while True:
        neighbours = edges.union(edges.select("root", "node"))
        nodes, metrics = materialize_with_metrics(
            neighbours.groupBy("node").agg(
                least("node", F.min("root")).alias("lowest"), count("*").alias("degree")
            ),
            n_unsettled=count_if((col("lowest") < col("node")) & (col("degree") > 1)),
        )
        if not metrics["n_unsettled"]:
            return edges

        # Large star: connect each node's larger neighbours to the minimum of its neighbourhood.
        targets = nodes.select(col("node").alias("root"), "lowest")
        new_edges = salted_join(edges, targets, ["root"], "inner", n_edges).select(
            "node", "lowest"
        )
        edges, n_edges = _canonicalize_edges(new_edges)

        # Small star: connect each node and its smaller neighbours to the smallest of them.
        targets = edges.groupBy("node").agg(F.min("root").alias("lowest"))
        new_edges = salted_join(edges, targets, ["node"], "inner", n_edges).select(
            "root", "lowest"
        )
        edges, n_edges = _canonicalize_edges(new_edges.union(targets))


def _canonicalize_edges(input_edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct edges, oriented so that ``node`` > ``root``, and their count.

    The edges are written to a table so that Spark knows their actual size. A checkpoint would keep
    the size estimate, which every join squares until arithmetic on it stalls the planner.
    """
    endpoints = input_edges.toDF("a", "b").where("a != b")
    edges = endpoints.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    deduplicated, metrics = observe_metrics(edges.distinct(), n_edges=count("*"))
    return (
        write_new_folder(
            deduplicated, new_scratch_path(input_edges.sparkSession, "edges")
        ),
        metrics.get["n_edges"],
    )


def pagerank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = 1e-10
) -> DataFrame:
    """Compute weighted PageRank over edges with ``src``, ``dst`` and ``weight`` columns.

    Returns each ``node`` with its ``in_weight``, ``out_weight`` and ``rank``. Ranks sum to 1, and a
    node without outgoing edges distributes its rank evenly. Iteration stops when the total absolute
    change in rank is below ``tolerance``.
    """
    rank = col("rank")
    is_sink = col("out_weight") == 0
    transitions, counts = materialize_with_metrics(
        _build_transition_edges(materialize(edges)),
        n_nodes=count("out_weight"),
        n_sinks=count_if(is_sink),
    )
    n_nodes = max(counts["n_nodes"], 1)
    is_self_loop = isnotnull("out_weight")
    nodes = transitions.where(is_self_loop).withColumn("rank", lit(1 / n_nodes))
    sink_rank = counts["n_sinks"] / n_nodes

    incoming_rank = damping * F.sum(rank * col("share"))
    weights = [F.max(column).alias(column) for column in ("in_weight", "out_weight")]
    previous_rank = F.max(when(is_self_loop, rank)).alias("before")
    metric_exprs = {
        "change": zeroifnull(F.sum(F.abs(rank - col("before")))),
        "in_sinks": zeroifnull(F.sum(when(is_sink, rank))),
    }
    # The error starts below 2 and shrinks by at least a factor of ``damping`` per iteration.
    for _ in range(math.ceil(math.log(tolerance / 2, damping))):
        src_ranks = nodes.selectExpr("node AS src", "rank")
        base_rank = (1 - damping + damping * sink_rank) / n_nodes
        nodes, metrics = materialize_with_metrics(
            dimension_join(transitions, src_ranks, ["src"], "inner", n_nodes)
            .groupBy("node")
            .agg(*weights, (incoming_rank + base_rank).alias("rank"), previous_rank),
            **metric_exprs,
        )
        sink_rank = metrics["in_sinks"]
        if metrics["change"] < tolerance:
            break
    return nodes.drop("before")


def _build_transition_edges(edges: DataFrame) -> DataFrame:
    """Compute ``share``, the transition probability from each ``src`` to a ``node``.

    Every node also gets a self-loop with zero probability. It holds the node's total weights and
    keeps nodes without incoming edges in every iteration.
    """
    stack_expr = (
        "stack(2, dst, weight, 0L, src, 0L, weight) AS (src, incoming, outgoing)"
    )
    totals = (
        edges.selectExpr(stack_expr)
        .groupBy("src")
        .agg(
            F.sum("incoming").alias("in_weight"), F.sum("outgoing").alias("out_weight")
        )
    )
    transitions = salted_join(edges, totals, ["src"], "inner").selectExpr(
        "src", "dst AS node", "weight / out_weight AS share"
    )
    self_loops = totals.withColumns({"node": col("src"), "share": lit(0.0)})
    return transitions.unionByName(self_loops, allowMissingColumns=True)
